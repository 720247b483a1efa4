"""Copy-on-write updates and deletes that rewrite only the files containing changed rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.operators.reach import prune_by_batch_keys
from vitrina.operators.skew import semi_join, union_by_name, anti_join
from vitrina.schema.layouts import LAYOUTS
from vitrina.schema.spec import Table
from vitrina.sources.parts import Parts, uri_to_path
from vitrina.sources.scratch import checkpoint
from vitrina.sources.snapshot import Revision

IS_STORED = "NOT pendiente"

_FILE_PATH_EXPR = "_metadata.file_path AS file"


def revise(
    parts: Parts, table: Table, rows: DataFrame, changing: Sequence[str]
) -> Revision:
    """Build a revision that upserts ``rows`` into ``table``.

    Updates match stored rows by id and may differ from them only in the ``changing`` columns.
    Unchanged rows do not trigger a rewrite, so callers need not filter them out.
    """
    rows, replaced_parts = _with_touched_files(parts, table, rows, changing)
    stored_df = replaced_parts.read(rows.sparkSession).filter(IS_STORED)
    unchanged_df = stored_df.join(rows, table.row_id, "left_anti")
    return Revision(
        rows.unionByName(unchanged_df).select(*table.columns), replaced_parts.paths
    )


def patch(
    parts: Parts, table: Table, rows: DataFrame, changing: Sequence[str]
) -> Revision:
    """Upsert like ``revise``, but allow partial updates for wide tables.

    An update needs only its id, the table's sort columns and the ``changing`` columns; the rest may
    be null. The merge reuses the shuffle that lays out the new files, so stored rows are shuffled
    only once.
    """
    rows, replaced_parts = _with_touched_files(parts, table, rows, changing)
    stored_df = replaced_parts.read(rows.sparkSession, "true AS _stored").filter(
        IS_STORED
    )
    row_window = Window.partitionBy(
        *dict.fromkeys([*LAYOUTS[table.name].order, table.row_id])
    )
    update_struct = F.when(F.isnull("_stored"), F.struct(*changing))
    window_aggs = {
        "_version": F.first(update_struct, ignorenulls=True),
        "_is_known": F.max("_stored"),
    }
    update_exprs = {
        name: f"if(_version IS NULL, {name}, _version.{name})" for name in changing
    }

    def merge_updates(combined_df: DataFrame) -> DataFrame:
        combined_df = combined_df.withColumns(
            {name: agg.over(row_window) for name, agg in window_aggs.items()}
        )
        retained_df = combined_df.filter("_stored OR _is_known IS NULL")
        return retained_df.selectExpr(
            *(f"{update_exprs.get(name, name)} AS {name}" for name in table.columns)
        )

    return Revision(
        union_by_name([stored_df, rows.select(*table.columns)]),
        replaced_parts.paths,
        merge_updates,
    )


def _with_touched_files(
    parts: Parts, table: Table, rows: DataFrame, changing: Sequence[str]
) -> tuple[DataFrame, Parts]:
    """Return the ``rows`` that are new or belong to files needing a rewrite, and those files."""
    spark = rows.sparkSession
    row_id = table.row_id
    rows = checkpoint(rows)
    stored_df = parts.read(spark, _FILE_PATH_EXPR).filter(IS_STORED)
    touched_files = stored_df.inputFiles()
    if len(touched_files) > 1:
        pruning_key = LAYOUTS[table.name].order[0]
        candidates_df = prune_by_batch_keys(
            stored_df, rows.select(pruning_key).distinct(), pruning_key
        )
        updates_df = rows.select(row_id, F.struct(*changing).alias("version"))
        is_changed = (F.struct(*changing) != F.col("version")).alias("differs")
        matched_df = checkpoint(
            candidates_df.join(updates_df, row_id).select(row_id, "file", is_changed)
        )
        file_changes = (
            matched_df.groupBy("file").agg(F.max("differs").alias("differs")).collect()
        )
        touched_files = [row.file for row in file_changes if row.differs]
        if len(touched_files) < len(file_changes):
            untouched_df = anti_join(matched_df, matched_df.filter("differs"), ["file"])
            rows = rows.join(untouched_df, row_id, "left_anti")
    return rows, _select_files(spark, parts, touched_files)


def find_matching_files(
    spark: SparkSession, parts: Parts, *key_dfs: DataFrame, or_where: str = "false"
) -> Parts:
    """Return the files with a row matching any of ``key_dfs`` or the SQL predicate ``or_where``.

    Each key DataFrame has a subset of the table's columns, starting with the one used for file
    pruning, and should be cheap to recompute. Null keys never match. Retired rows are included,
    since their values are still in the files. A single-file table is returned without a scan.
    """
    df = Parts(parts.schema, parts.paths).read(spark, _FILE_PATH_EXPR)
    touched_files = df.inputFiles()
    if len(touched_files) > 1:
        matched_dfs = (
            semi_join(
                prune_by_batch_keys(df, key_df, *key_df.columns), key_df, key_df.columns
            )
            for key_df in key_dfs
        )
        files_df = (
            union_by_name([df.filter(or_where), *matched_dfs]).select("file").distinct()
        )
        touched_files = [row.file for row in files_df.collect()]
    return _select_files(spark, parts, touched_files)


def _select_files(spark: SparkSession, parts: Parts, uris: Iterable[str]) -> Parts:
    requested_paths = set(map(uri_to_path, uris))
    selected_parts = parts.naming(spark, requested_paths).only(
        requested_paths.__contains__
    )
    if unlisted_paths := requested_paths.difference(selected_parts.paths):
        raise FileNotFoundError(
            f"{min(unlisted_paths)} holds rows of a table but is no part of it"
        )
    return selected_parts
