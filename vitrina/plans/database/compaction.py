"""Compact the parts appended to a snapshot by successive runs into fewer, sorted files."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.money import sum_amount
from vitrina.operators.skew import union_by_name
from vitrina.plans.views import artist_links
from vitrina.schema.layouts import ARTIST_INDEX, LAYOUTS, Layout
from vitrina.schema.tables import TICKETS, WORKS
from vitrina.sources.dataset import Dataset
from vitrina.sources.parallel import map_concurrently
from vitrina.sources.parts import DEFAULT_FILE_ROWS, Parts, uri_to_path, partition_year
from vitrina.sources.scratch import output_folder
from vitrina.sources.snapshot import Snapshot, Tables, publish

_FILE_PATH_EXPR = "_metadata.file_path AS file"
# Each task writes about this many full files, which limits the number of partially filled files.
_FILES_PER_RANGE = 4


def compact_snapshot(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tables: str | None = None,
    file_rows: int = DEFAULT_FILE_ROWS,
) -> DataFrame:
    """Compact a snapshot into files of at most ``file_rows`` rows, sorted and indexed for lookups.

    ``tables`` is a comma-separated list of tables and request logs to compact, defaulting to all.
    Tickets are partitioned by year. Each table or partition ends up with at most twice the minimum
    number of files, and those that are already compact are not rewritten. Pending and processed
    requests keep their status. ``source`` is not modified, and an interrupted run skips completed
    tables on resume. Returns each table's row and file counts, and its part count before and after.
    """
    db = Dataset(spark, source, verify=True)
    names = (
        list(filter(db.has, db.names))
        if tables is None
        else sorted(set(tables.split(",")))
    )
    if unknown := [name for name in names if name not in db.names]:
        raise ValueError(f"{source} has no table {', '.join(unknown)}")
    if file_rows < 1:
        raise ValueError("file_rows must be positive")
    folder = output_folder(spark, output, "compact_snapshot")
    parameters = {
        "source": db.folder,
        "tables": ",".join(names),
        "file_rows": str(file_rows),
    }

    def compact(name: str) -> Snapshot:
        return _compacted(db, name, file_rows, f"{folder}/{name}", parameters)

    table_parts = [(name, db.parts(name)) for name in db.names if name not in names]
    for compacted in map_concurrently(spark, compact, names):
        table_parts += compacted.tables.items()
    snapshot = publish(spark, folder, dict, carried=table_parts, parameters=parameters)
    return union_by_name(
        snapshot.tables[name]
        .read(spark, _FILE_PATH_EXPR)
        .selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS n_rows",
            "count(DISTINCT file) AS n_files",
            f"{len(db.parts(name).paths)} AS n_parts_before",
            f"{len(snapshot.tables[name].paths)} AS n_parts",
        )
        for name in names
    )


def ticket_files_by_year(before: Dataset, after: Dataset) -> DataFrame:
    """Return yearly ticket file counts before and after compaction, with the resulting totals."""

    def summarize_by_year(db: Dataset) -> DataFrame:
        tickets = db.parts(TICKETS.name).read(
            db.spark, _FILE_PATH_EXPR, "year(fecha_hora_ticket) AS anio"
        )
        return tickets.groupBy("anio").agg(
            F.count("*").alias("n_tickets"),
            sum_amount("precio").alias("total_ingresos"),
            F.max("id_ticket").alias("max_id_ticket"),
            F.count_distinct("file").alias("n_files"),
        )

    file_counts_before = summarize_by_year(before).selectExpr(
        "anio", "n_files AS n_files_before"
    )
    return file_counts_before.join(summarize_by_year(after), "anio")


def _compacted(
    db: Dataset, name: str, file_rows: int, folder: str, parameters: dict[str, str]
) -> Snapshot:
    parts = db.parts(name)
    # Request logs are looked up by their first column, the request id.
    layout = LAYOUTS.get(name) or Layout(tuple(parts.schema.names[:1]))
    compacted_folders, n_rows_to_rewrite = _find_compacted_folders(
        db.spark, parts, layout, file_rows
    )
    parts_to_rewrite = parts.only(lambda path: path not in compacted_folders)

    def build() -> Tables:
        tables = (
            {name: parts_to_rewrite.read(db.spark)}
            if n_rows_to_rewrite or not compacted_folders
            else {}
        )
        if name == WORKS.name and not db.has(ARTIST_INDEX):
            tables[ARTIST_INDEX] = artist_links(db.stored(WORKS))
        return tables

    n_ranges = max(1, n_rows_to_rewrite // (_FILES_PER_RANGE * file_rows))
    layouts = {
        ARTIST_INDEX: LAYOUTS[ARTIST_INDEX],
        name: replace(layout, n_ranges=n_ranges),
    }
    return publish(
        db.spark,
        folder,
        build,
        carried=[
            (
                name,
                replace(
                    parts.only(compacted_folders.__contains__), highest=parts.highest
                ),
            )
        ],
        parameters=parameters,
        layouts={
            table: replace(table_layout, file_rows=file_rows)
            for table, table_layout in layouts.items()
        },
    )


def _find_compacted_folders(
    spark: SparkSession, parts: Parts, layout: Layout, file_rows: int
) -> tuple[set[str], int]:
    """Return the folders that are already compact and the row count of all other parts.

    Collects one row per file and year to the driver, which is no more than a manifest may list.
    """
    year = f"year({layout.by_year_of})" if layout.by_year_of else "int(NULL)"
    file_stats = (
        parts.read(spark, _FILE_PATH_EXPR, f"{year} AS year")
        .groupBy("year", "file")
        .count()
    )
    folders_by_year = defaultdict(set)
    row_counts_by_year = defaultdict(list)
    for year, file, n_rows in file_stats.collect():
        folders_by_year[year].add(uri_to_path(file).rpartition("/")[0])
        row_counts_by_year[year].append(n_rows)

    reusable_paths = set(parts.paths).difference(parts.delivered, parts.retired)
    compacted_folders, n_rows_to_rewrite = set(), 0
    for year, (folder, *other_folders) in folders_by_year.items():
        n_rows = sum(row_counts_by_year[year])
        n_files = len(row_counts_by_year[year])
        is_well_sized = max(
            row_counts_by_year[year]
        ) <= file_rows and n_files <= 2 * ceil(n_rows / file_rows)
        if (
            is_well_sized
            and not other_folders
            and folder in reusable_paths
            and partition_year(folder) == year
        ):
            compacted_folders.add(folder)
        else:
            n_rows_to_rewrite += n_rows
    return compacted_folders, n_rows_to_rewrite
