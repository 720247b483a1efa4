"""Change data capture: compute and apply inserts, updates and deletes between database states.

Rows are first reduced to their key and two hashes, so full rows are shuffled only for changed keys.
Rows are counted per key and never collected, however many there are. When two snapshots share
files, only the keys in their unshared files are compared. When they share none, hashes are first
summed per key bucket, and only the buckets that differ are compared further.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.reach import prune_by_batch_keys
from vitrina.operators.skew import (
    broadcast_if_small,
    skew_join,
    repeat_rows,
    spread,
    union_by_name,
    anti_join,
)
from vitrina.plans.database.importing import is_dump, relational_reader
from vitrina.plans.database.relational import SOURCE_TABLE_LINEAGE, row_counts
from vitrina.schema.relational import RELATIONAL_TABLES
from vitrina.schema.spec import Table
from vitrina.sources import files
from vitrina.sources.dataset import Dataset
from vitrina.sources.parallel import map_concurrently
from vitrina.sources.parts import diff_parts
from vitrina.sources.scratch import checkpoint, checkpoint_with_count, output_folder
from vitrina.sources.snapshot import Tables, find_snapshot, publish

SUMMARY_TABLE = "change_summary"

_CHANGE_TYPES = ("inserted", "deleted", "updated")
_IS_UNCHANGED = " AND ".join(
    ["n_old = n_new", *(f"drift_{index} = 0" for index in range(4))]
)
_CHANGE_TYPE_EXPR = f"""CASE WHEN n_old = 0 THEN 'inserted' WHEN n_new = 0 THEN 'deleted'
    WHEN {_IS_UNCHANGED} THEN 'unchanged' ELSE 'updated' END"""
_N_BUCKETS = 1 << 12


def diff_snapshots(
    spark: SparkSession,
    old: str,
    new: str,
    output: str | None = None,
    earlier: str | None = None,
) -> DataFrame:
    """Run a null-safe diff of the 26 relational tables of two datasets or dumps by primary key.

    For each table that differs, ``changes_<table>`` holds every distinct row of a changed key, with
    its occurrence counts before (``n_old``) and after (``n_new``). ``change`` is inserted, deleted
    or updated. For updates, ``changed_columns`` lists the columns whose values differ for that key.
    All tables are published atomically. Returns key counts by table, change type and changed
    columns, including unchanged keys.

    Files shared by both snapshots are read only to count their keys. To skip that scan, set
    ``earlier`` to the output of the previous diff, whose new state was ``old``.
    """
    input_paths = {
        "old": files.resolve_existing_path(spark, old),
        "new": files.resolve_existing_path(spark, new),
    }

    def build() -> Tables:
        key_counts = (
            {}
            if earlier is None
            else _read_key_counts(spark, earlier, input_paths["old"])
        )
        read_old, read_new = map_concurrently(
            spark, partial(relational_reader, spark), [old, new]
        )
        affected_by_table = _find_affected_ids(spark, old, new)

        def compare(table: Table) -> tuple[DataFrame | None, DataFrame]:
            old_df = read_old(table.name)
            new_df = read_new(table.name)
            affected_ids = affected_by_table.get(table.name)
            if old_df.sameSemantics(new_df):
                affected_ids = old_df.select(table.key[0]).limit(0)
            return compare_table(
                old_df, new_df, table, affected_ids, key_counts.get(table.name)
            )

        changes, summaries = zip(
            *map_concurrently(spark, compare, RELATIONAL_TABLES.values())
        )
        named_changes = zip(map(changes_table_name, RELATIONAL_TABLES), changes)
        change_tables = {name: df for name, df in named_changes if df is not None}
        return {SUMMARY_TABLE: union_by_name(summaries), **change_tables}

    folder = output_folder(spark, output, "diff_snapshots")
    return publish(spark, folder, build, parameters=input_paths).read(SUMMARY_TABLE)


def apply_changes(
    spark: SparkSession, source: str, changes: str, output: str | None = None
) -> DataFrame:
    """Write a dump of ``source`` with ``diff_snapshots`` output applied and return its row counts.

    The operation is idempotent: each changed key is overwritten with its new rows.
    """
    change_feed = find_snapshot(spark, changes)
    if change_feed is None or SUMMARY_TABLE not in change_feed.tables:
        raise FileNotFoundError(f"No changes are published in {changes}")
    input_paths = {
        "source": files.resolve_existing_path(spark, source),
        "changes": files.resolve_existing_path(spark, changes),
    }

    def build() -> Tables:
        read_table = relational_reader(spark, source)
        tables = {name: read_table(name) for name in RELATIONAL_TABLES}
        for name, table in RELATIONAL_TABLES.items():
            if changes_table_name(name) in change_feed.tables:
                tables[name] = _apply_table_changes(
                    tables[name], change_feed.read(changes_table_name(name)), table
                )
        return tables

    folder = output_folder(spark, output, "apply_changes")
    return row_counts(publish(spark, folder, build, parameters=input_paths))


def changes_table_name(name: str) -> str:
    return f"changes_{name}"


def compare_table(
    old_df: DataFrame,
    new_df: DataFrame,
    table: Table,
    affected_ids: DataFrame | None = None,
    n_old_keys: int | None = None,
) -> tuple[DataFrame | None, DataFrame]:
    """Return the rows of a table's changed keys (None if there are none) and a key count summary.

    If given, ``affected_ids`` lists all values of one key column for which the inputs can differ.
    The remaining keys are only counted, and that count is skipped if ``n_old_keys`` is provided.
    """
    sides = [
        old_df.selectExpr(*table.columns, "1 AS n_old", "0 AS n_new"),
        new_df.selectExpr(*table.columns, "0 AS n_old", "1 AS n_new"),
    ]
    combined = union_by_name(sides).withColumn("key", F.struct(*table.key))
    if affected_ids is None:
        combined = _filter_changed_buckets(combined, table)
    else:
        combined = prune_by_batch_keys(combined, affected_ids, *affected_ids.columns)
    changed_keys = None
    key_counts = dict.fromkeys(_CHANGE_TYPES, 0)
    if combined is not None:
        changed_keys, key_counts = _find_changed_keys(combined, table)
    n_changed = sum(key_counts.values())
    if n_old_keys is None:
        n_old_keys = (
            spread(old_df.select(*table.key), table.key, old_df).distinct().count()
        )
    n_unchanged = n_old_keys - key_counts["updated"] - key_counts["deleted"]
    summary = old_df.sparkSession.range(
        min(n_unchanged, 1), numPartitions=1
    ).selectExpr(
        "'unchanged' AS change", "'' AS changed_columns", f"{n_unchanged}L AS n_keys"
    )
    changes = None
    if n_changed:
        changes = skew_join(
            combined, broadcast_if_small(changed_keys, n_changed), ["key"], "inner"
        )
        changes = changes.groupBy("key", "change", *table.columns)
        changes = checkpoint(
            changes.agg(F.sum("n_old").alias("n_old"), F.sum("n_new").alias("n_new"))
        )
        changed_keys = changed_keys.join(
            _find_changed_columns(changes, table), "key", "left"
        )
        changed_keys = checkpoint(changed_keys.fillna("", ["changed_columns"]))
        summary = summary.union(
            changed_keys.groupBy("change", "changed_columns").count()
        )
        changes = skew_join(changes, changed_keys.drop("change"), ["key"]).select(
            *table.columns, "change", "changed_columns", "n_old", "n_new"
        )
    return changes, summary.select(F.lit(table.name).alias("table_name"), "*")


def _find_affected_ids(spark: SparkSession, old: str, new: str) -> Tables:
    """Return the ids of added or removed rows for tables whose source table has shared files."""
    if is_dump(spark, old) or is_dump(spark, new):
        return {}
    datasets = [Dataset(spark, path) for path in (old, new)]
    affected_by_table = {}
    for (source_table, column), derived_tables in SOURCE_TABLE_LINEAGE.items():
        old_parts, new_parts = (db.parts(source_table).pinned(spark) for db in datasets)
        old_df = old_parts.read(spark)
        if not set(old_df.inputFiles()).isdisjoint(new_parts.read(spark).inputFiles()):
            diff = diff_parts(spark, old_parts, new_parts)
            ids = (old_df.limit(0) if diff is None else diff).select(column)
            affected_by_table |= dict.fromkeys(derived_tables, ids)
    return affected_by_table


def _read_key_counts(
    spark: SparkSession, earlier: str, snapshot_path: str
) -> dict[str, int]:
    """Read the key count of each table in ``snapshot_path`` from the previous diff's summary."""
    change_feed = find_snapshot(spark, earlier)
    if change_feed is None or change_feed.parameters.get("new") != snapshot_path:
        raise ValueError(
            f"{earlier} does not hold the changes that led to {snapshot_path}"
        )
    key_counts = (
        change_feed.read(SUMMARY_TABLE)
        .filter("change <> 'deleted'")
        .groupBy("table_name")
        .sum("n_keys")
    )
    return dict.fromkeys(RELATIONAL_TABLES, 0) | dict(key_counts.collect())


def _build_diff_aggregates(table: Table) -> list[Column]:
    """Build aggregates for each side's row count and the differences between their hash sums."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(f"{name}, isnull({name})" for name in table.columns)
    # Sum 32-bit hash halves as longs, which is several times faster than using a wide decimal.
    hash_halves = (
        f"shiftright(shiftleft(xxhash64({seed}, {hash_inputs}), {bits}), 32)"
        for seed in range(2)
        for bits in (0, 32)
    )
    hash_deltas = (
        f"sum((n_new - n_old) * {half}) AS drift_{n}"
        for n, half in enumerate(hash_halves)
    )
    return [
        F.expr(expr)
        for expr in ("sum(n_old) AS n_old", "sum(n_new) AS n_new", *hash_deltas)
    ]


def _filter_changed_buckets(combined: DataFrame, table: Table) -> DataFrame | None:
    """Return the rows in key buckets that differ between the two sides, or None if all match."""
    bucket = F.pmod(F.xxhash64(*table.key), F.lit(_N_BUCKETS))
    buckets = combined.groupBy(bucket.alias("_bucket")).agg(
        *_build_diff_aggregates(table)
    )
    changed_buckets, n_changed = checkpoint_with_count(
        buckets.filter(f"NOT ({_IS_UNCHANGED})").select("_bucket")
    )
    return (
        combined.join(F.broadcast(changed_buckets), bucket == F.col("_bucket"), "semi")
        if n_changed
        else None
    )


def _find_changed_keys(
    combined: DataFrame, table: Table
) -> tuple[DataFrame, dict[str, int]]:
    """Return each changed ``key`` with its ``change``, and the key count per change type."""
    keys = combined.groupBy(*table.key).agg(*_build_diff_aggregates(table))
    keys = keys.select(
        F.struct(*table.key).alias("key"), F.expr(_CHANGE_TYPE_EXPR).alias("change")
    )
    observation = Observation()
    change = F.col("change")
    observed = keys.observe(
        observation, *(F.count_if(change == kind).alias(kind) for kind in _CHANGE_TYPES)
    )
    return checkpoint(observed.filter(change != "unchanged")), dict(observation.get)


def _find_changed_columns(changes: DataFrame, table: Table) -> DataFrame:
    stack_args = ", ".join(f"'{name}', string({name})" for name in table.columns)
    unpivoted = changes.filter("change = 'updated' AND n_old <> n_new").selectExpr(
        "key",
        "n_new - n_old AS gain",
        f"stack({len(table.columns)}, {stack_args}) AS (name, value)",
    )
    count_deltas = unpivoted.groupBy("key", "name", "value").agg(
        F.sum("gain").alias("gain")
    )
    column_names = F.array_join(F.sort_array(F.collect_set("name")), ",")
    return (
        count_deltas.filter("gain <> 0")
        .groupBy("key")
        .agg(column_names.alias("changed_columns"))
    )


def _apply_table_changes(df: DataFrame, changes: DataFrame, table: Table) -> DataFrame:
    key = F.struct(*table.key)
    unchanged = anti_join(
        df.withColumn("key", key), changes.withColumn("key", key), ["key"]
    )
    return unchanged.select(*table.columns).union(
        repeat_rows(changes, "n_new").select(*table.columns)
    )
