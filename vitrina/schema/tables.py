"""Schemas for the twelve required tables and four optional supplementary tables.

Small child records (hours, prices, artists, plans) are nested in their parent row. In tables
with a ``pendiente`` column, false marks a stored row and true marks a request that is pending
validation.
"""

from pyspark.sql.types import ArrayType, BooleanType, LongType

from vitrina.schema import domains
from vitrina.schema.spec import (
    Field,
    Table,
    time_of_day,
    day,
    entries,
    timestamp,
    money,
    number,
    foreign_key,
    text,
)

IS_UNIT = "clase = 'organizacional'"
IS_SPACE = "clase = 'fisica'"

_PENDING_FIELD = Field("pendiente", BooleanType())
_MUSEUM_FK = foreign_key("museo", "id_museo")
_UNIT_FK = foreign_key(
    "estructura", "id_museo", id_estructura_org="id_estructura", where=IS_UNIT
)
_SPACE_FK = foreign_key(
    "estructura", "id_museo", id_estructura_fisica="id_estructura", where=IS_SPACE
)
_COLLECTION_FK = foreign_key(
    "coleccion_permanente",
    "id_estructura_org",
    "id_coleccion",
    id_museo_coleccion="id_museo",
)

HOURS_FIELDS = (
    number("dia", allowed=domains.ISO_WEEKDAYS),
    time_of_day("hora_apertura"),
    time_of_day("hora_cierre"),
)

ARTIST_FIELDS = (
    number("id_artista"),
    text("nombre_artista", 60, optional=True),
    text("apellido_artista", 60, optional=True),
    day("fecha_nacimiento", optional=True),
    text("apodo_artista", 60, optional=True),
    day("fecha_muerte", optional=True),
    text("descripcion_estilo_tecnicas", 300),
)

PLAN_FIELDS = (
    number("id_mantenimiento_obra"),
    text("actividad", 250),
    number("frecuencia"),
    text("tipo_resposable", 15, optional=True, allowed=domains.PLAN_ROLES),
)

MUSEUMS = Table(
    "museo",
    fields=(
        number("id_museo"),
        text("nombre", 50),
        text("mision", 350, optional=True),
        day("fecha_fundacion"),
        text("ciudad", 50),
        text("pais", 50, optional=True),
        entries("horario", *HOURS_FIELDS),
        entries(
            "tarifas",
            timestamp("fecha_inicio"),
            money("precio"),
            text("tipo_ticket"),
            day("fecha_fin", optional=True),
        ),
    ),
    key=("id_museo",),
    row_id="id_museo",
)

TICKETS = Table(
    "ticket",
    fields=(
        number("id_museo"),
        number("id_ticket"),
        money("precio"),
        text("tipo_ticket", 20, allowed=domains.TICKET_TYPES),
        day("fecha_hora_ticket"),
    ),
    key=("id_museo", "id_ticket"),
    foreign_keys=(_MUSEUM_FK,),
    row_id="id_ticket",
)

TICKET_REQUESTS = Table(
    "solicitud_ticket",
    fields=(
        number("seq"),
        number("id_museo"),
        text("tipo_ticket", 20, allowed=domains.TICKET_TYPES),
        timestamp("fecha_hora_ticket"),
    ),
    key=("seq",),
    foreign_keys=(_MUSEUM_FK,),
    row_id="seq",
    redelivered=True,
    requests_only=True,
)

EVENTS = Table(
    "evento",
    fields=(
        number("seq"),
        number("id_museo"),
        number("id_evento", optional=True),
        day("fecha_inicio_evento"),
        day("fecha_fin_evento"),
        text("nombre_evento", 150),
        text("institucion_educativa", 150, optional=True),
        number("cantidad_asistentes", optional=True),
        text("lugar_exposicion", 100, optional=True),
        money("costo_persona", optional=True),
        _PENDING_FIELD,
    ),
    key=("id_museo", "id_evento"),
    foreign_keys=(_MUSEUM_FK,),
    row_id="seq",
)

WORKS = Table(
    "obra",
    fields=(
        number("id_obra"),
        text("nombre_obra", 250),
        text("fecha_periodo", 100),
        text("tipo_obra", 9, allowed=domains.WORK_TYPES),
        text("dimensiones", 80),
        text("estilo_descripcion", 80),
        text("descripcion_materiales_tecnicas", 300),
        entries("artistas", *ARTIST_FIELDS),
        _PENDING_FIELD,
    ),
    key=("id_obra",),
    row_id="id_obra",
)

PLACEMENTS = Table(
    "historico_obra_movimiento",
    fields=(
        number("seq"),
        number("id_obra"),
        number("id_historico_obra_movimiento", optional=True),
        day("fecha_inicio"),
        text("tipo_obtencion", allowed=domains.ACQUISITION_TYPES),
        text("destacada", 2, allowed=domains.YES_NO),
        number("id_museo_sala"),
        number("id_estructura_fisica"),
        number("id_sala"),
        number("id_museo_coleccion"),
        number("id_estructura_org_coleccion"),
        number("id_coleccion"),
        number("id_museo_empleado"),
        number("id_estructura_org_empleado"),
        number("id_empleado"),
        day("fecha_inicio_empleado"),
        day("fecha_fin", optional=True),
        money("valor_obra"),
        number("orden_recomendado", optional=True),
        entries("planes", *PLAN_FIELDS),
        _PENDING_FIELD,
    ),
    key=("id_obra", "id_historico_obra_movimiento"),
    foreign_keys=(
        foreign_key("obra", "id_obra"),
        foreign_key(
            "sala_exposicion",
            "id_estructura_fisica",
            "id_sala",
            id_museo_sala="id_museo",
        ),
        foreign_key(
            "coleccion_permanente",
            "id_coleccion",
            id_museo_coleccion="id_museo",
            id_estructura_org_coleccion="id_estructura_org",
        ),
        foreign_key(
            "historico_empleado",
            "id_empleado",
            id_museo_empleado="id_museo",
            id_estructura_org_empleado="id_estructura_org",
            fecha_inicio_empleado="fecha_inicio",
        ),
    ),
    row_id="seq",
)

MAINTENANCE = Table(
    "historico_mantenimiento_realizado",
    fields=(
        number("id_historico_mant_re"),
        number("id_obra"),
        number("id_historico_obra_movimiento"),
        number("id_mantenimiento_obra"),
        day("fecha_inicio"),
        text("observaciones", 250),
        number("id_empleado"),
        number("id_museo"),
        number("id_estructura_org"),
        day("fecha_inicio_hist_empleado", optional=True),
        day("fecha_fin", optional=True),
        _PENDING_FIELD,
    ),
    key=("id_historico_mant_re",),
    foreign_keys=(
        foreign_key(
            "historico_obra_movimiento",
            "id_obra",
            "id_historico_obra_movimiento",
            id_mantenimiento_obra="explode(planes.id_mantenimiento_obra)",
        ),
        foreign_key(
            "historico_empleado",
            "id_empleado",
            "id_museo",
            "id_estructura_org",
            fecha_inicio_hist_empleado="fecha_inicio",
        ),
    ),
    row_id="id_historico_mant_re",
    redelivered=True,
)

EMPLOYEES = Table(
    "empleado_profesional",
    fields=(
        number("id_empleado_prof"),
        text("primer_nombre", 20),
        text("segundo_nombre", 20, optional=True),
        text("primer_apellido", 20),
        text("segundo_apellido", 20),
        day("fecha_nacimiento"),
        number("doc_identidad"),
        text("dato_contacto", 100, optional=True),
        Field("idiomas", ArrayType(LongType()), optional=True),
        text("formaciones", optional=True),
        _PENDING_FIELD,
    ),
    key=("id_empleado_prof",),
    row_id="id_empleado_prof",
)

STINTS = Table(
    "historico_empleado",
    fields=(
        number("seq"),
        number("id_empleado"),
        number("id_museo"),
        number("id_estructura_org"),
        day("fecha_inicio"),
        text("rol_empleado", 70, allowed=domains.STAFF_ROLES),
        day("fecha_fin", optional=True),
        _PENDING_FIELD,
    ),
    key=("id_empleado", "id_museo", "id_estructura_org", "fecha_inicio"),
    foreign_keys=(
        foreign_key("empleado_profesional", id_empleado="id_empleado_prof"),
        _UNIT_FK,
    ),
    row_id="seq",
)

STRUCTURE = Table(
    "estructura",
    fields=(
        number("id_estructura"),
        text("clase"),
        number("id_museo"),
        text("nombre"),
        text("nivel", optional=True),
        text("tipo", optional=True),
        text("descripcion", optional=True),
        text("direccion", optional=True),
        number("id_jerarquia_museo", optional=True),
        number("id_jerarquia_estructura", optional=True),
        _PENDING_FIELD,
    ),
    conditional_rules=(
        text("nombre", 100, optional=True, when=IS_UNIT),
        text("nivel", 50, allowed=domains.UNIT_LEVELS, when=IS_UNIT),
        text("tipo", 50, allowed=domains.UNIT_TYPES, when=IS_UNIT),
        text("nombre", 50, optional=True, when=IS_SPACE),
        text("tipo", 15, optional=True, allowed=domains.SPACE_TYPES, when=IS_SPACE),
        text("descripcion", 150, optional=True, when=IS_SPACE),
        text("direccion", 250, optional=True, when=IS_SPACE),
    ),
    key=("clase", "id_estructura"),
    foreign_keys=(
        _MUSEUM_FK,
        foreign_key(
            "estructura",
            "clase",
            id_jerarquia_museo="id_museo",
            id_jerarquia_estructura="id_estructura",
        ),
    ),
    row_id="id_estructura",
)

ROOMS = Table(
    "sala_exposicion",
    fields=(
        number("id_museo"),
        number("id_estructura_fisica"),
        number("id_sala"),
        text("nombre_sala", 50, optional=True),
        text("descripcion", 250, optional=True),
        day("fecha_ini_cierre", optional=True),
        day("fecha_fin_cierre", optional=True),
        number("id_museo_coleccion", optional=True),
        number("id_estructura_org", optional=True),
        number("id_coleccion", optional=True),
        number("orden_recorrido", optional=True),
    ),
    key=("id_museo", "id_estructura_fisica", "id_sala"),
    foreign_keys=(_SPACE_FK, _COLLECTION_FK),
    row_id="id_sala",
)

COLLECTIONS = Table(
    "coleccion_permanente",
    fields=(
        number("id_coleccion"),
        number("id_museo"),
        number("id_estructura_org"),
        text("nombre_coleccion", 80),
        text("descripcion_caracteristica", 300),
        text("palabra_clave", 50),
        number("orden_recorrido"),
        _PENDING_FIELD,
    ),
    key=("id_coleccion",),
    foreign_keys=(_UNIT_FK,),
    row_id="id_coleccion",
)

LANGUAGES = Table(
    "idioma",
    fields=(number("id_idioma"), text("nombre", 50)),
    key=("id_idioma",),
    row_id="id_idioma",
)

HISTORY_NOTES = Table(
    "resumen_hist",
    fields=(number("id_museo"), day("ano"), text("hechos_hist", 350)),
    key=("id_museo", "ano"),
    foreign_keys=(_MUSEUM_FK,),
    row_id="ano",
    redelivered=True,
)

WORKER_ID = "id_empleado_mantenimiento_vigilancia"
WORKER_DETAILS = ("nombre_empleado_mv", "apellido_empleado_mv", "doc_identidad", "tipo")

ASSIGNMENTS = Table(
    "asignacion_mensual",
    fields=(
        number("seq"),
        number("id_museo"),
        number("id_estructura_fisica"),
        number(WORKER_ID),
        day("mes_ano"),
        text("turno", 15, optional=True, allowed=domains.SHIFTS),
        text("nombre_empleado_mv", optional=True),
        text("apellido_empleado_mv", optional=True),
        number("doc_identidad", optional=True),
        text("tipo", optional=True),
        _PENDING_FIELD,
    ),
    key=("id_museo", "id_estructura_fisica", WORKER_ID, "mes_ano"),
    foreign_keys=(_SPACE_FK,),
    row_id="seq",
)

_LINK_KEY = (
    "id_museo_sala",
    "id_estructura_fisica",
    "id_sala",
    "id_museo_coleccion",
    "id_estructura_org",
    "id_coleccion",
)

ROOM_LINKS = Table(
    "sala_coleccion",
    fields=(
        number("seq"),
        *map(number, _LINK_KEY),
        number("orden_recorrido"),
        text("operacion", optional=True, allowed=domains.LINK_OPERATIONS),
        _PENDING_FIELD,
    ),
    key=_LINK_KEY,
    foreign_keys=(
        foreign_key(
            "sala_exposicion",
            "id_estructura_fisica",
            "id_sala",
            id_museo_sala="id_museo",
        ),
        _COLLECTION_FK,
    ),
    row_id="seq",
)

SUPPLEMENTARY_TABLES = {
    table.name: table for table in (LANGUAGES, HISTORY_NOTES, ASSIGNMENTS, ROOM_LINKS)
}

TABLES = {
    table.name: table
    for table in (
        MUSEUMS,
        TICKETS,
        TICKET_REQUESTS,
        EVENTS,
        WORKS,
        PLACEMENTS,
        MAINTENANCE,
        EMPLOYEES,
        STINTS,
        STRUCTURE,
        ROOMS,
        COLLECTIONS,
    )
}

ALL_TABLES = TABLES | SUPPLEMENTARY_TABLES
