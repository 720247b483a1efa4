"""Physical file layout of each table in a dataset, designed for data skipping."""

from __future__ import annotations

from dataclasses import dataclass

from vitrina.schema import tables
from vitrina.schema.relational import COLLECTION_ROOMS, DEGREES

# Index of all ``(id_artista, id_obra)`` pairs. Filters on a work's nested artist array cannot be
# pushed down to Parquet.
ARTIST_INDEX = "artist_index"


@dataclass(frozen=True)
class Layout:
    """Partitioning, sort order and indexing options for a table's files.

    Files are range-partitioned by ``order``, with one directory per year of the ``by_year_of`` date
    column, if set. The ``searched`` columns get Bloom filters for lookups that cannot use the sort
    order. The maximum of ``serial`` is recorded on write, so new IDs can be assigned without a
    scan. ``file_rows`` and ``n_ranges`` override the session's maximum rows per file and Spark's
    number of range partitions.
    """

    order: tuple[str, ...]
    by_year_of: str | None = None
    searched: tuple[str, ...] = ()
    serial: str | None = None
    file_rows: int | None = None
    n_ranges: int | None = None

    @property
    def lookups(self) -> tuple[str, ...]:
        """Columns that support efficient lookups: the leading sort key and Bloom filter columns."""
        return self.order[0], *self.searched


# Sort keys cluster rows that are updated together, e.g. a move renumbers a museum's whole tour.
LAYOUTS = {
    tables.MUSEUMS.name: Layout(("id_museo",)),
    tables.TICKETS.name: Layout(
        ("id_museo", "id_ticket"), by_year_of="fecha_hora_ticket", serial="id_ticket"
    ),
    tables.EVENTS.name: Layout(("id_museo", "seq"), serial="id_evento"),
    tables.WORKS.name: Layout(("id_obra",), searched=("nombre_obra",)),
    tables.PLACEMENTS.name: Layout(
        ("id_museo_coleccion", "id_obra", "seq"),
        searched=("id_obra", "id_sala"),
        serial="id_historico_obra_movimiento",
    ),
    tables.EMPLOYEES.name: Layout(("id_empleado_prof",), searched=("doc_identidad",)),
    tables.STINTS.name: Layout(("id_empleado", "seq")),
    tables.STRUCTURE.name: Layout(("id_museo", "clase", "id_estructura")),
    tables.ROOMS.name: Layout(tables.ROOMS.key),
    tables.COLLECTIONS.name: Layout(("id_museo", "id_coleccion")),
    tables.ASSIGNMENTS.name: Layout((tables.WORKER_ID, "seq")),
    COLLECTION_ROOMS.name: Layout(("id_sala", "id_museo_sala", "id_coleccion")),
    "emp_idi": Layout(("id_empleado_prof", "id_idioma")),
    DEGREES.name: Layout(DEGREES.key, serial="id_formacion"),
    ARTIST_INDEX: Layout(("id_artista", "id_obra")),
}
