"""Import the 26 relational tables, enforcing their constraints so that the result is consistent."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.rules import (
    ACCEPTED,
    REJECTED,
    any_of,
    first_failure_code,
    has_missing_required,
    violates_domain,
    too_long,
)
from vitrina.operators.constraints import flag_orphans, split_off_orphans
from vitrina.operators.reach import flag_by_bloom_filters
from vitrina.operators.skew import skew_join, spread, union_by_name
from vitrina.plans.database.relational import to_relational_tables
from vitrina.schema.relational import ARTISTS, RELATIONAL_TABLES, WORKERS
from vitrina.schema.spec import ForeignKey, Table
from vitrina.schema.tables import MAINTENANCE
from vitrina.sources import files
from vitrina.sources.dataset import Dataset, validate_schema
from vitrina.sources.parallel import map_concurrently
from vitrina.sources.parts import Parts
from vitrina.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    output_folder,
    scratch_tables,
)
from vitrina.sources.snapshot import Snapshot, Tables, find_snapshot, publish

Reader = Callable[[str], DataFrame]

# Only a dump has a places table; a dataset denormalises places into its museums.
_DUMP_MARKER_TABLE = "lugar"
# A dump may use the column names of ``estructura`` in the two hierarchy tables.
_COLUMN_ALIASES = {
    "estructura_organizacional": {"id_estructura_org": "id_estructura"},
    "estructura_fisica": {
        "id_estructura_fisica": "id_estructura",
        "tipo_estructura": "tipo",
    },
}
# Deriving these from a dataset needs a shuffle, so they are materialised once and reused by each pass.
_DEDUPLICATED_TABLES = (ARTISTS.name, WORKERS.name, MAINTENANCE.name)


def import_database(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load all 26 tables, rejecting rows that violate a constraint and all their dependent rows.

    ``source`` is a dump, or a dataset whose stored rows are normalised first. Rows are deduplicated
    by primary key, and no value is repaired. Rejected rows go to ``quarantine_<table>`` with their
    reject code. An interrupted run skips completed tables when resumed, and all tables are
    published atomically. Returns row counts per table and outcome, read back from the output.
    """
    run_parameters = {"source": files.resolve_existing_path(spark, source)}
    folder = output_folder(spark, output, "import_database")
    read = relational_reader(spark, source)
    tables_to_materialise = () if is_dump(spark, source) else _DEDUPLICATED_TABLES
    snapshots: dict[str, Snapshot] = {}

    def import_table(name: str) -> Snapshot:
        loaded = {
            target: snapshots[target].read(target)
            for target in _get_referenced_tables(name)
        }
        table = RELATIONAL_TABLES[name]
        with scratch_tables(spark, "import_database") as materialise:

            def build_tables() -> Tables:
                rows = (
                    materialise(read(name))
                    if name in tables_to_materialise
                    else read(name)
                )
                return _sorted_out(rows, table, loaded)

            return publish(
                spark, f"{folder}/{name}", build_tables, parameters=run_parameters
            )

    sorter = TopologicalSorter(
        {name: _get_referenced_tables(name) for name in RELATIONAL_TABLES}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        snapshots.update(zip(ready, map_concurrently(spark, import_table, ready)))
        sorter.done(*ready)

    written_tables = [
        table for snapshot in snapshots.values() for table in snapshot.tables.items()
    ]
    snapshot = publish(
        spark, folder, dict, carried=written_tables, parameters=run_parameters
    )
    outcomes = (
        snapshot.read(table).selectExpr(
            f"'{name}' AS table_name", f"{outcome} AS outcome"
        )
        for name in RELATIONAL_TABLES
        for table, outcome in (
            (name, "'loaded'"),
            (f"quarantine_{name}", "reject_code"),
        )
    )
    return (
        union_by_name(outcomes)
        .groupBy("table_name", "outcome")
        .agg(F.count("*").alias("n_rows"))
    )


def is_dump(spark: SparkSession, source: str) -> bool:
    """Return whether ``source`` is a relational dump rather than a dataset."""
    return _find_dump_parts(spark, source, _DUMP_MARKER_TABLE) is not None


def relational_reader(spark: SparkSession, source: str) -> Reader:
    """Return a function that reads the 26 tables from a dump, or derives them from a dataset."""
    if is_dump(spark, source):
        return dump_reader(spark, source)
    return to_relational_tables(Dataset(spark, source, verify=True)).__getitem__


def dump_reader(spark: SparkSession, folder: str) -> Reader:
    """Return a function that reads a dump's tables by name, using their declared schemas.

    A dump is the output of ``dump_database``, ``build_database`` or ``import_database``, or a
    folder with each table as ``<table>.parquet`` or as an output of ``load_table`` named after it.
    Missing tables are read as empty. The id column of either hierarchy table may be named
    ``id_estructura``, and the space type column ``tipo``.
    """

    def read_table(name: str) -> DataFrame:
        table = RELATIONAL_TABLES[name]
        parts = _find_dump_parts(spark, folder, name) or Parts(table.schema, ())
        source_table = (
            _resolve_column_aliases(spark, parts, table)
            if name in _COLUMN_ALIASES
            else table
        )
        if parts.delivered:
            validate_schema(spark, source_table, *parts.delivered)
        return (
            replace(parts, schema=source_table.schema).read(spark).toDF(*table.columns)
        )

    return read_table


def _resolve_column_aliases(spark: SparkSession, parts: Parts, table: Table) -> Table:
    source_columns = spark.read.parquet(*parts.paths).columns if parts.paths else []
    aliases = {
        name: alias
        for name, alias in _COLUMN_ALIASES[table.name].items()
        if alias in source_columns
    }
    fields = (
        replace(field, name=aliases.get(field.name, field.name))
        for field in table.fields
    )
    return replace(table, fields=tuple(fields))


def _find_dump_parts(spark: SparkSession, folder: str, name: str) -> Parts | None:
    if snapshot := find_snapshot(spark, folder) or find_snapshot(
        spark, f"{folder}/{name}"
    ):
        return snapshot.tables.get(name)
    path = f"{files.resolve_existing_path(spark, folder)}/{name}.parquet"
    return (
        Parts(RELATIONAL_TABLES[name].schema, (path,))
        if files.exists(spark, path)
        else None
    )


def _get_referenced_tables(name: str) -> set[str]:
    return {fk.target for fk in RELATIONAL_TABLES[name].foreign_keys} - {name}


def _sorted_out(rows: DataFrame, table: Table, loaded: Tables) -> Tables:
    """Split ``rows`` into valid and quarantine tables, checking foreign keys against ``loaded``."""
    if any(fk.target == table.name for fk in table.foreign_keys):
        # In a self-referencing table, a rejected ancestor can invalidate any row.
        valid_df = rows.limit(0)
        suspect_df = flag_orphans(rows, table, loaded)
    else:
        valid_df, suspect_df = _prevalidate_rows(rows, table, loaded)
    checked_df = _with_reject_code(suspect_df, table)
    return {
        table.name: valid_df.unionByName(
            checked_df.filter(ACCEPTED).drop("reject_code")
        ),
        f"quarantine_{table.name}": checked_df.filter(REJECTED),
    }


def _prevalidate_rows(
    rows: DataFrame, table: Table, loaded: Tables
) -> tuple[DataFrame, DataFrame]:
    """Return the rows known to be valid, and the remaining rows with an ``orphan`` flag.

    The duplicate key and foreign key checks read only the key columns, so valid rows are copied
    from input to output without a shuffle.
    """
    key_counts = (
        spread(rows.select(*table.key).dropna(), table.key, rows)
        .groupBy(*table.key)
        .count()
    )
    duplicate_keys, n_duplicate_keys = checkpoint_with_count(
        key_counts.filter("count > 1").drop("count")
    )
    rows = flag_by_bloom_filters(
        rows, [duplicate_keys] if n_duplicate_keys else [], "contested"
    )
    is_suspect = any_of(
        [
            "contested",
            too_long(table),
            has_missing_required(table),
            violates_domain(table),
        ]
    )
    valid_df, suspect_df = split_off_orphans(rows, table, loaded, also=is_suspect)
    return valid_df.select(*table.columns), suspect_df


def _with_reject_code(rows: DataFrame, table: Table) -> DataFrame:
    """Add ``reject_code``. ``rows`` must have an ``orphan`` flag and all rows of each duplicate key."""
    reject_code = first_failure_code(
        ("too_long", too_long(table)),
        ("required", has_missing_required(table)),
        ("domain", violates_domain(table)),
        ("orphan", "orphan"),
    )
    # Rank duplicates by a hash of their values, so that deduplication is deterministic across reruns.
    tiebreaker = F.struct(
        F.xxhash64(*table.columns), F.monotonically_increasing_id()
    ).alias("claim")
    checked_df = checkpoint(
        rows.select(*table.columns, reject_code.alias("reject_code"), tiebreaker)
    )
    for parent_fk in (fk for fk in table.foreign_keys if fk.target == table.name):
        valid_keys = _find_surviving_keys(checked_df.filter(ACCEPTED), parent_fk)
        checked_df = _reject_where(
            flag_orphans(checked_df, table, {table.name: valid_keys}),
            "orphan",
            "orphan",
        )

    key_stats = (
        checked_df.filter(ACCEPTED)
        .groupBy(*table.key)
        .agg(F.min("claim").alias("winner"), F.count("*").alias("n"))
    )
    checked_df = _reject_where(
        skew_join(checked_df, key_stats.filter("n > 1"), table.key),
        "duplicate_key",
        "claim <> winner",
    )
    return checkpoint(checked_df.select(*table.columns, "reject_code"))


def _reject_where(rows: DataFrame, reject_code: str, condition: str) -> DataFrame:
    return rows.withColumn(
        "reject_code",
        F.coalesce("reject_code", first_failure_code((reject_code, condition))),
    )


def _find_surviving_keys(rows: DataFrame, parent_fk: ForeignKey) -> DataFrame:
    """Return the keys that remain after recursively removing orphaned rows.

    Uses pointer jumping: a key with a single row is valid exactly when that row's parent is, so
    its children are repointed to that parent. A chain therefore takes a logarithmic number of
    passes, and rows in a cycle are never removed.
    """
    key_columns = parent_fk.columns.values()
    parent_key = F.struct(
        *(F.col(fk_col).alias(key_col) for fk_col, key_col in parent_fk.columns.items())
    )
    has_parent_key = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in parent_fk.columns)
    )
    edges = rows.select(
        F.struct(*key_columns).alias("key"),
        F.when(has_parent_key, parent_key).alias("needs"),
    )
    n_orphans = None
    while n_orphans != 0:
        parents = edges.groupBy(F.col("key").alias("needs")).agg(
            F.count("*").alias("n_rows"), F.first("needs").alias("further")
        )
        next_edges = skew_join(edges, parents, ["needs"]).selectExpr(
            "key",
            "needs IS NOT NULL AND n_rows IS NULL AS falls",
            "if(n_rows = 1, further, needs) AS needs",
        )
        next_edges, n_orphans = checkpoint_with_count(next_edges, "falls")
        edges = next_edges.filter("NOT falls").select("key", "needs")
    return edges.select("key.*")
