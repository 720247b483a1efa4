"""Incrementally update a dataset audit from the parts that were added or removed.

Each audit persists its counts, its orphaned foreign keys and the list of parts it covered. The next
audit reads the parts that differ. From unchanged parts it reads only key columns, and only where a
changed row may share a key or a deleted row may have been referenced.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.rules import has_missing_required, violates_domain, too_long
from vitrina.operators.constraints import flag_orphans, split_off_orphans
from vitrina.operators.reach import prune_by_batch_keys
from vitrina.operators.skew import semi_join, spread, union_by_name, anti_join
from vitrina.schema.spec import ForeignKey, Table
from vitrina.schema.tables import TABLES
from vitrina.sources.dataset import Dataset
from vitrina.sources.journal import in_batch_key_range
from vitrina.sources.parallel import map_concurrently
from vitrina.sources.parts import Parts, diff_parts
from vitrina.sources.scratch import checkpoint, checkpoint_with_count, output_folder
from vitrina.sources.snapshot import Snapshot, Tables, find_snapshot, publish

_ROW_RULES = {
    "too_long": too_long,
    "required": has_missing_required,
    "domain": violates_domain,
}
_RULES = [*_ROW_RULES, "orphan", "duplicate_key"]


def audit_snapshot(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    earlier: str | None = None,
) -> DataFrame:
    """Compute the ``audit_dataset`` report incrementally from the changes since a previous audit.

    ``earlier`` is this job's ``output`` for an older snapshot, whose files must still exist
    unmodified. Without it, all tables are fully scanned. A table is opened only if it, a table it
    references, or a table that references it has changed.
    """
    return _build_report(
        _publish_audit(Dataset(spark, source, verify=True), output, earlier)
    )


def list_orphans(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    earlier: str | None = None,
) -> DataFrame:
    """Compute the ``check_foreign_keys`` report at a cost that scales with changes and orphans.

    ``output`` and ``earlier`` work as in ``audit_snapshot``, and each job can reuse an audit
    published by the other. Tables are searched only for orphaned foreign key values.
    """
    audit = _publish_audit(Dataset(spark, source, verify=True), output, earlier)

    def find_orphan_rows(reference: tuple[Table, ForeignKey]) -> DataFrame:
        table, fk = reference
        orphan_keys = audit.read(f"orphans_{table.name}").filter(f"no_{fk.target}")
        candidates = prune_by_batch_keys(
            audit.read(table.name), orphan_keys, *fk.columns
        )
        orphans = semi_join(candidates, orphan_keys, list(fk.columns)).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.row_id} AS row_id",
            f"'{fk.target}' AS target_table",
        )
        return orphans.distinct() if table.redelivered else orphans

    references = [(table, fk) for table in TABLES.values() for fk in table.foreign_keys]
    return union_by_name(map_concurrently(spark, find_orphan_rows, references))


def _publish_audit(db: Dataset, output: str | None, earlier: str | None) -> Snapshot:
    spark = db.spark
    parameters = {"audit_of": db.folder}
    folder = output_folder(spark, output, "audit_snapshot")
    if find_snapshot(spark, folder):
        return publish(spark, folder, dict, parameters=parameters)
    baseline = None if earlier is None else find_snapshot(spark, earlier)
    if earlier is not None and (
        baseline is None or "audit_of" not in baseline.parameters
    ):
        raise FileNotFoundError(f"No audit is published in {earlier}")
    parts = {name: db.parts(name).pinned(spark) for name in TABLES}
    changes = _diff_tables(db, parts, baseline)
    results = map_concurrently(
        spark, lambda t: _update_findings(db, t, changes, baseline), TABLES.values()
    )
    findings = {name: df for result in results for name, df in result.items()}
    existing = {**baseline.tables, **parts} if baseline else parts
    carried = [
        (name, table_parts)
        for name, table_parts in existing.items()
        if name not in findings
    ]
    return publish(
        spark, folder, lambda: findings, carried=carried, parameters=parameters
    )


def _diff_tables(
    db: Dataset, parts: Mapping[str, Parts], baseline: Snapshot | None
) -> Tables:
    """Return inserted and deleted rows per changed table, ignoring rows that only moved files."""
    if baseline is None:
        return {name: db.read(name).withColumn("n_rows", F.lit(1)) for name in parts}

    def compute_net_change(name: str) -> tuple[DataFrame | None, int]:
        if (diff := diff_parts(db.spark, baseline.tables[name], parts[name])) is None:
            return None, 0
        n_diff_rows, net_delta = diff.selectExpr(
            "count(*)", "coalesce(sum(n_rows), 0)"
        ).first()
        if n_diff_rows == abs(net_delta):
            # The diff is insert-only or delete-only, so no rows can cancel out.
            return diff, n_diff_rows
        return checkpoint_with_count(_net_row_counts(diff, parts[name].schema.names))

    diffs = zip(parts, map_concurrently(db.spark, compute_net_change, parts))
    return {name: diff for name, (diff, n_changed) in diffs if n_changed}


def _net_row_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    return (
        df.groupBy(*columns).agg(F.sum("n_rows").alias("n_rows")).filter("n_rows <> 0")
    )


def _update_findings(
    db: Dataset,
    table: Table,
    changes: Mapping[str, DataFrame],
    baseline: Snapshot | None,
) -> Tables:
    """Recompute the table's ``counts_`` and ``orphans_`` outputs if ``changes`` can affect them."""
    findings = {}
    if table.name in changes:
        changed = changes[table.name]
        name = f"counts_{table.name}"
        violation_exprs = (
            f"if({rule(table)}, n_rows, 0) AS {code}"
            for code, rule in _ROW_RULES.items()
        )
        deltas = [
            changed.selectExpr("n_rows", *violation_exprs),
            _duplicate_count_deltas(db, table, changed, baseline),
        ]
        counts = union_by_name(deltas + [baseline.read(name)] if baseline else deltas)
        findings[name] = counts.agg(
            *(F.sum(column).alias(column) for column in counts.columns)
        )
    dependencies = {table.name, *(fk.target for fk in table.foreign_keys)}
    if table.foreign_keys and not dependencies.isdisjoint(changes):
        findings[f"orphans_{table.name}"] = _find_orphans(db, table, changes, baseline)
    return findings


def _duplicate_count_deltas(
    db: Dataset, table: Table, changed: DataFrame, baseline: Snapshot | None
) -> DataFrame:
    """Return the change in the number of duplicates for each key whose row count changed."""
    key = list(table.key)
    df = db.read(table.name)
    changed_keys = changed.select(*key, "n_rows").dropna(subset=key)
    if baseline is None:
        return _net_row_counts(spread(changed_keys, key, df), key).selectExpr(
            "n_rows - 1 AS duplicate_key"
        )
    key_deltas = checkpoint(_net_row_counts(spread(changed_keys, key, changed), key))
    candidates = prune_by_batch_keys(
        df.filter(in_batch_key_range(key_deltas, key)), key_deltas, *key
    )
    counts = union_by_name([key_deltas, candidates.selectExpr(*key, "1 AS held")])
    counts = spread(counts, key, changed).groupBy(*key)
    counts = counts.agg(F.count("held").alias("now"), F.sum("n_rows").alias("gain"))
    delta_expr = "greatest(now - 1, 0) - greatest(now - gain - 1, 0) AS duplicate_key"
    return counts.filter("gain IS NOT NULL").selectExpr(delta_expr)


def _find_orphans(
    db: Dataset,
    table: Table,
    changes: Mapping[str, DataFrame],
    baseline: Snapshot | None,
) -> DataFrame:
    """Return the foreign key combinations with an unmatched reference, each with its ``n_rows``.

    ``no_<target>`` flags the unmatched reference. A combination can be orphaned only if it already
    was, appears on a changed row, or references a deleted row. Only the last case requires
    searching the table.
    """
    fk_columns = list(
        dict.fromkeys(name for fk in table.foreign_keys for name in fk.columns)
    )
    candidates = (
        [changes[table.name].select(*fk_columns, "n_rows")]
        if table.name in changes
        else []
    )
    if baseline is None:
        _, flagged = split_off_orphans(
            union_by_name(candidates), table, db.targets(table)
        )
        flag_columns = [f"no_{fk.target}" for fk in table.foreign_keys]
        orphans = _net_row_counts(flagged.filter("orphan"), fk_columns + flag_columns)
        return orphans.select(*fk_columns, "n_rows", *flag_columns)
    candidates = union_by_name([*candidates, baseline.read(f"orphans_{table.name}")])
    for fk in (fk for fk in table.foreign_keys if fk.target in changes):
        removed_keys, n_removed = checkpoint_with_count(
            _keys_with_removed_rows(changes[fk.target], fk)
        )
        if n_removed:
            df = db.read(table.name).selectExpr(*fk_columns, "1 AS n_rows")
            referencing = semi_join(
                prune_by_batch_keys(df, removed_keys, *fk.columns),
                removed_keys,
                removed_keys.columns,
            )
            candidates = union_by_name(
                [anti_join(candidates, removed_keys, removed_keys.columns), referencing]
            )
    candidates = checkpoint(_net_row_counts(candidates, fk_columns))
    return (
        flag_orphans(candidates, table, db.targets(table, candidates))
        .filter("orphan")
        .drop("orphan")
    )


def _keys_with_removed_rows(changed: DataFrame, fk: ForeignKey) -> DataFrame:
    """Return the values of ``fk`` whose stored row count in the target table decreased."""
    stored = changed.filter(f"NOT {TABLES[fk.target].is_pending} AND ({fk.where})")
    renamed = stored.selectExpr(
        *(f"{target_col} AS {fk_col}" for fk_col, target_col in fk.columns.items()),
        "n_rows",
    )
    return (
        _net_row_counts(renamed.dropna(), list(fk.columns))
        .filter("n_rows < 0")
        .drop("n_rows")
    )


def _build_report(audit: Snapshot) -> DataFrame:
    counts = []
    for name, table in TABLES.items():
        table_name_expr = f"'{name}' AS table_name"
        counts.append(audit.read(f"counts_{name}").selectExpr(table_name_expr, "*"))
        if table.foreign_keys:
            counts.append(
                audit.read(f"orphans_{name}").selectExpr(
                    table_name_expr, "n_rows AS orphan"
                )
            )
    sums = (
        F.expr(f"coalesce(sum({column}), 0) AS {column}")
        for column in ["n_rows", *_RULES]
    )
    totals = union_by_name(counts).groupBy("table_name").agg(*sums)
    by_rule = totals.unpivot(["table_name", "n_rows"], _RULES, "rule", "violations")
    return by_rule.select("table_name", "rule", "n_rows", "violations")
