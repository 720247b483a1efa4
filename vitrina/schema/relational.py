"""The normalised museum schema: 26 flat tables for export to relational tools."""

from dataclasses import replace

from vitrina.schema import domains, tables
from vitrina.schema.spec import (
    Field,
    Table,
    day,
    timestamp,
    money,
    number,
    foreign_key,
    text,
)


def _flat_fields(table: Table, *, without: tuple[str, ...] = ()) -> tuple[Field, ...]:
    """Return an input table's fields, excluding intake metadata and the columns in ``without``."""
    return table.without("seq", "pendiente", *without).fields


def _with_required_field(fields: tuple[Field, ...], name: str) -> tuple[Field, ...]:
    """Return ``fields`` with ``name`` marked required: requests may omit it, stored rows may not."""
    return tuple(replace(f, optional=False) if f.name == name else f for f in fields)


_MUSEUM_FK = foreign_key("museo", "id_museo")
_UNIT_FK = foreign_key("estructura_organizacional", "id_museo", "id_estructura_org")
_SPACE_FK = foreign_key("estructura_fisica", "id_museo", "id_estructura_fisica")
_EMPLOYEE_FK = foreign_key("empleado_profesional", "id_empleado_prof")
_PLACEMENT_KEY = ("id_obra", "id_historico_obra_movimiento")
_PLAN_KEY = (*_PLACEMENT_KEY, "id_mantenimiento_obra")
_ROOM_KEY = ("id_museo", "id_estructura_fisica", "id_sala")

COLLECTION_ROOMS = Table(
    "col_sal",
    fields=_flat_fields(tables.ROOM_LINKS, without=("operacion",)),
    key=tables.ROOM_LINKS.key,
    foreign_keys=tables.ROOM_LINKS.foreign_keys,
)

WORKERS = Table(
    "empleado_mantenimiento_vigilancia",
    fields=(
        number(tables.WORKER_ID),
        text("nombre_empleado_mv", 20),
        text("apellido_empleado_mv", 20),
        number("doc_identidad"),
        text("tipo", 20, allowed=domains.SERVICE_STAFF_TYPES),
    ),
    key=(tables.WORKER_ID,),
)

ROSTER = Table(
    "asignacion_mensual",
    fields=_flat_fields(tables.ASSIGNMENTS, without=tables.WORKER_DETAILS),
    key=tables.ASSIGNMENTS.key,
    foreign_keys=(_SPACE_FK, foreign_key(WORKERS.name, tables.WORKER_ID)),
)

ARTISTS = Table("artista", tables.ARTIST_FIELDS, key=("id_artista",))

DEGREES = Table(
    "formacion_profesional",
    fields=(
        number("id_empleado_prof"),
        number("id_formacion"),
        text("nombre_titulo", 100),
        day("ano"),
        text("descripcion_especialidad", 200),
    ),
    key=("id_empleado_prof", "id_formacion"),
    foreign_keys=(_EMPLOYEE_FK,),
)

_MUSEUM_TABLES = (
    Table(
        "lugar",
        fields=(
            number("id_lugar"),
            text("nombre_lugar", 50),
            text("tipo", 20, optional=True, allowed=domains.PLACE_TYPES),
            number("id_jerarquia", optional=True),
        ),
        key=("id_lugar",),
        foreign_keys=(foreign_key("lugar", id_jerarquia="id_lugar"),),
    ),
    Table(
        "museo",
        fields=(
            *_flat_fields(
                tables.MUSEUMS, without=("ciudad", "pais", "horario", "tarifas")
            ),
            number("id_lugar"),
        ),
        key=("id_museo",),
        foreign_keys=(foreign_key("lugar", "id_lugar"),),
    ),
    tables.HISTORY_NOTES,
    Table(
        "horario",
        fields=(number("id_museo"), *tables.HOURS_FIELDS),
        key=("id_museo", "dia"),
        foreign_keys=(_MUSEUM_FK,),
    ),
    Table(
        "tipo_ticket_historico",
        fields=(
            number("id_museo"),
            timestamp("fecha_inicio"),
            money("precio"),
            text("tipo_ticket", 15, allowed=domains.TICKET_TYPES),
            day("fecha_fin", optional=True),
        ),
        key=("id_museo", "fecha_inicio"),
        foreign_keys=(_MUSEUM_FK,),
    ),
    tables.TICKETS,
    Table(
        "evento",
        fields=_with_required_field(_flat_fields(tables.EVENTS), "id_evento"),
        key=tables.EVENTS.key,
        foreign_keys=(_MUSEUM_FK,),
    ),
)

_STRUCTURE_TABLES = (
    Table(
        "estructura_organizacional",
        fields=(
            number("id_museo"),
            number("id_estructura_org"),
            text("nombre", 100),
            text("nivel", 50, allowed=domains.UNIT_LEVELS),
            text("tipo", 50, allowed=domains.UNIT_TYPES),
            number("id_jerarquia_estructura", optional=True),
            number("id_jerarquia_museo", optional=True),
        ),
        key=("id_museo", "id_estructura_org"),
        foreign_keys=(
            _MUSEUM_FK,
            foreign_key(
                "estructura_organizacional",
                id_jerarquia_museo="id_museo",
                id_jerarquia_estructura="id_estructura_org",
            ),
        ),
    ),
    Table(
        "estructura_fisica",
        fields=(
            number("id_museo"),
            number("id_estructura_fisica"),
            text("nombre", 50),
            text("tipo_estructura", 15, optional=True, allowed=domains.SPACE_TYPES),
            text("descripcion", 150, optional=True),
            text("direccion", 250, optional=True),
            number("id_jerarquia_museo", optional=True),
            number("id_jerarquia_estructura", optional=True),
        ),
        key=("id_museo", "id_estructura_fisica"),
        foreign_keys=(
            _MUSEUM_FK,
            foreign_key(
                "estructura_fisica",
                id_jerarquia_museo="id_museo",
                id_jerarquia_estructura="id_estructura_fisica",
            ),
        ),
    ),
    Table(
        "sala_exposicion",
        fields=(
            *map(number, _ROOM_KEY),
            text("nombre_sala", 50, optional=True),
            text("descripcion", 250, optional=True),
        ),
        key=_ROOM_KEY,
        foreign_keys=(_SPACE_FK,),
    ),
    Table(
        "hist_cierre",
        fields=(
            *map(number, _ROOM_KEY),
            day("fecha_ini"),
            day("fecha_fin", optional=True),
        ),
        key=_ROOM_KEY,
        foreign_keys=(foreign_key("sala_exposicion", *_ROOM_KEY),),
    ),
    Table(
        "coleccion_permanente",
        fields=(
            number("id_museo"),
            number("id_estructura_org"),
            *_flat_fields(
                tables.COLLECTIONS, without=("id_museo", "id_estructura_org")
            ),
        ),
        key=("id_museo", "id_estructura_org", "id_coleccion"),
        foreign_keys=(_UNIT_FK,),
    ),
    COLLECTION_ROOMS,
)

_STAFF_TABLES = (
    Table(
        "empleado_profesional",
        fields=_flat_fields(tables.EMPLOYEES, without=("idiomas", "formaciones")),
        key=tables.EMPLOYEES.key,
    ),
    DEGREES,
    tables.LANGUAGES,
    Table(
        "emp_idi",
        fields=(number("id_idioma"), number("id_empleado_prof")),
        key=("id_idioma", "id_empleado_prof"),
        foreign_keys=(foreign_key("idioma", "id_idioma"), _EMPLOYEE_FK),
    ),
    Table(
        "historico_empleado",
        fields=_flat_fields(tables.STINTS),
        key=tables.STINTS.key,
        foreign_keys=(
            foreign_key("empleado_profesional", id_empleado="id_empleado_prof"),
            _UNIT_FK,
        ),
    ),
    WORKERS,
    ROSTER,
)

_CATALOGUE_TABLES = (
    Table(
        "obra",
        fields=_flat_fields(tables.WORKS, without=("artistas",)),
        key=tables.WORKS.key,
    ),
    ARTISTS,
    Table(
        "art_obra",
        fields=(number("id_artista"), number("id_obra")),
        key=("id_artista", "id_obra"),
        foreign_keys=(
            foreign_key("artista", "id_artista"),
            foreign_key("obra", "id_obra"),
        ),
    ),
    Table(
        "historico_obra_movimiento",
        fields=_with_required_field(
            _flat_fields(tables.PLACEMENTS, without=("planes",)),
            "id_historico_obra_movimiento",
        ),
        key=_PLACEMENT_KEY,
        foreign_keys=tables.PLACEMENTS.foreign_keys,
    ),
    Table(
        "mantenimiento_obra",
        fields=(*map(number, _PLACEMENT_KEY), *tables.PLAN_FIELDS),
        key=_PLAN_KEY,
        foreign_keys=(foreign_key("historico_obra_movimiento", *_PLACEMENT_KEY),),
    ),
    Table(
        "historico_mantenimiento_realizado",
        fields=_with_required_field(
            _flat_fields(tables.MAINTENANCE), "fecha_inicio_hist_empleado"
        ),
        key=(*_PLAN_KEY, "id_historico_mant_re"),
        foreign_keys=(
            foreign_key("mantenimiento_obra", *_PLAN_KEY),
            foreign_key(
                "historico_empleado",
                "id_empleado",
                "id_museo",
                "id_estructura_org",
                fecha_inicio_hist_empleado="fecha_inicio",
            ),
        ),
    ),
)

RELATIONAL_TABLES = {
    table.name: table
    for table in _MUSEUM_TABLES + _STRUCTURE_TABLES + _STAFF_TABLES + _CATALOGUE_TABLES
}
