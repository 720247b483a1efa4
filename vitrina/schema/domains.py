"""Allowed values for categorical columns. Comparisons are case- and accent-sensitive."""

TICKET_TYPES = ("niño", "adulto", "tercera edad")
REDUCED_TICKET_TYPES = ("niño", "tercera edad")
ISO_WEEKDAYS = (1, 2, 3, 4, 5, 6, 7)
PLACE_TYPES = ("ciudad", "pais")

WORK_TYPES = ("pintura", "escultura")
ACQUISITION_TYPES = (
    "comprado",
    "donado",
    "comprado a otro museo",
    "donado de otro museo",
)
PURCHASE_TYPES = ("comprado", "comprado a otro museo")
YES_NO = ("si", "no")
LINK_OPERATIONS = ("alta", "cambio", "baja")

STAFF_ROLES = ("curador", "restaurador", "administrativo", "director")
MAINTENANCE_ROLES = ("curador", "restaurador")
PLAN_ROLES = ("curador", "restaurador", "otro")
SERVICE_STAFF_TYPES = ("vigilancia", "mantenimiento")
LANGUAGE_CODES = range(1, 25)

# Existing rosters spell the afternoon shift without its "t", so only that spelling is valid.
SHIFTS = ("matutino", "vesperino", "nocturno")

# Unit levels and space types are listed in hierarchy order, from root to leaf.
UNIT_LEVELS = ("Nivel 1", "Nivel 2", "Nivel 3", "Nivel 4")
UNIT_TYPES = ("direccion", "departamento", "seccion", "subdepartamento", "subseccion")
SPACE_TYPES = ("edificio", "piso", "area seccion")
