"""Normalize a dataset's stored rows into the 26 relational tables in plain Python."""

from tests.support.row_rules import (
    parse_degree,
    distinct,
    parse_json_array,
    select_columns,
    stored,
)
from vitrina.schema.relational import RELATIONAL_TABLES, WORKERS
from vitrina.schema.tables import WORKER_DETAILS

_DEGREE_COLUMNS = ("nombre_titulo", "ano", "descripcion_especialidad")


def get_room_links(tables):
    """Return the collection links embedded in room rows, then additional links in ``seq`` order."""
    rooms = stored(tables, "sala_exposicion")
    embedded_links = [{**row, "id_museo_sala": row["id_museo"]} for row in rooms]
    additional_links = sorted(
        stored(tables, "sala_coleccion"), key=lambda row: row["seq"]
    )
    return [
        row for row in embedded_links if row["id_coleccion"] is not None
    ] + additional_links


def to_relational_tables(tables):
    db = {name: stored(tables, name) for name in tables}

    def explode(table_name, column):
        return [
            {**row, **(element or {})}
            for row in db[table_name]
            for element in row[column] or ()
        ]

    def get_nodes(clase, id_column):
        matching_rows = (row for row in db["estructura"] if row["clase"] == clase)
        return [
            {**row, id_column: row["id_estructura"], "tipo_estructura": row["tipo"]}
            for row in matching_rows
        ]

    def parse_degrees(text):
        elements = [] if text is None else parse_json_array(text)
        return [
            dict(zip(_DEGREE_COLUMNS, parse_degree(element)))
            for element in ([None] if elements is None else elements)
        ]

    cities = {(row["pais"], row["ciudad"]) for row in db["museo"]}
    places = [(city, city[1], "ciudad", city[0]) for city in cities]
    places += {
        (country, country, "pais", None) for country, _ in cities if country is not None
    }
    employees = db["empleado_profesional"]
    workers = distinct(
        select_columns(row, *WORKERS.columns) for row in db["asignacion_mensual"]
    )
    db |= {
        "lugar": [
            dict(zip(RELATIONAL_TABLES["lugar"].columns, place)) for place in places
        ],
        "museo": [
            {**row, "id_lugar": (row["pais"], row["ciudad"])} for row in db["museo"]
        ],
        "horario": explode("museo", "horario"),
        "tipo_ticket_historico": explode("museo", "tarifas"),
        "estructura_organizacional": get_nodes("organizacional", "id_estructura_org"),
        "estructura_fisica": get_nodes("fisica", "id_estructura_fisica"),
        "hist_cierre": [
            {**row, "fecha_ini": row["fecha_ini_cierre"]}
            for row in db["sala_exposicion"]
            if row["fecha_ini_cierre"]
        ],
        "col_sal": get_room_links(tables),
        "emp_idi": [
            {**row, "id_idioma": language_id}
            for row in employees
            for language_id in row["idiomas"] or ()
        ],
        "formacion_profesional": [
            {**row, **degree, "id_formacion": index}
            for row in employees
            for index, degree in enumerate(parse_degrees(row["formaciones"]))
        ],
        WORKERS.name: [
            row
            for row in workers
            if {*select_columns(row, *WORKER_DETAILS).values()} != {None}
        ],
        "artista": distinct(
            artist for row in db["obra"] for artist in row["artistas"] or () if artist
        ),
        "art_obra": explode("obra", "artistas"),
        "mantenimiento_obra": explode("historico_obra_movimiento", "planes"),
    }
    return {
        name: [select_columns(row, *table.columns) for row in db[name]]
        for name, table in RELATIONAL_TABLES.items()
    }
