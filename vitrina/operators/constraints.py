"""Relational key and type constraints, validated over whole DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType

from vitrina.functions.dates import parse_clock
from vitrina.functions.rules import (
    any_of,
    has_missing_required,
    violates_domain,
    too_long,
)
from vitrina.operators.reach import flag_by_bloom_filters, prune_by_batch_keys
from vitrina.operators.skew import skew_join, union_by_name
from vitrina.schema.spec import Field, ForeignKey, Table
from vitrina.sources.parallel import map_concurrently
from vitrina.sources.scratch import checkpoint_with_count

# Patterns that raw strings must match before casting. A plain cast would round a price of 7.505,
# parse "2025" as a date and drop a time zone.
_EXACT_FORMATS = {
    DecimalType: r"[+-]?([0-9]+\.?|[0-9]*\.[0-9]{1,2}0*)",
    DateType: r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}",
    TimestampNTZType: r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9:]+(\.[0-9]{1,6})?)?",
}


def flag_orphans(
    df: DataFrame, table: Table, targets: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``no_<target>`` flag per foreign key into ``targets``, and ``orphan`` if any is set.

    A foreign key with a null in any of its columns is not a violation.
    """
    flag_cols = []
    for fk in table.foreign_keys:
        if fk.target not in targets:
            continue
        target_keys = (
            targets[fk.target]
            .filter(fk.where)
            .selectExpr(
                *(f"{ref_col} AS {fk_col}" for fk_col, ref_col in fk.columns.items())
            )
            .distinct()
            .withColumn("_known", F.lit(True))
        )
        not_null = " AND ".join(f"{name} IS NOT NULL" for name in fk.columns)
        flag_cols.append(f"no_{fk.target}")
        df = skew_join(df, target_keys, list(fk.columns))
        df = df.selectExpr(
            "* EXCEPT (_known)", f"{not_null} AND _known IS NULL AS {flag_cols[-1]}"
        )
    return df.withColumn("orphan", F.expr(any_of(flag_cols)))


def split_off_orphans(
    df: DataFrame, table: Table, targets: Mapping[str, DataFrame], also: str = "false"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows and suspect rows, flagging the latter like ``flag_orphans``.

    Suspect rows are orphans, rows matching the SQL predicate ``also``, and a few Bloom filter false
    positives. Unmatched foreign keys are computed eagerly from the key columns alone, so ``df``
    should be cheap to rescan. Rows in the first result are never shuffled.
    """

    def find_unmatched_keys(fk: ForeignKey) -> tuple[DataFrame, int]:
        aliases = (f"{ref_col} AS {fk_col}" for fk_col, ref_col in fk.columns.items())
        ref_df = (
            targets[fk.target].filter(fk.where).selectExpr(*aliases, "true AS _known")
        )
        fk_df = df.selectExpr(*fk.columns, "false AS _known").dropna()
        keys_df = (
            fk_df.unionByName(ref_df)
            .groupBy(*fk.columns)
            .agg(F.max("_known").alias("_known"))
        )
        cast_cols = (F.col(name).cast(df.schema[name].dataType) for name in fk.columns)
        return checkpoint_with_count(keys_df.filter("NOT _known").select(*cast_cols))

    unmatched = map_concurrently(
        df.sparkSession, find_unmatched_keys, table.foreign_keys
    )
    flagged = flag_by_bloom_filters(
        df, (keys_df for keys_df, n in unmatched if n), "_listed"
    )
    is_suspect = F.expr(any_of(["_listed", also]))
    valid_df, suspect_df = (
        flagged.filter(cond).drop("_listed") for cond in (~is_suspect, is_suspect)
    )
    flag_cols = [f"no_{fk.target}" for fk in table.foreign_keys]
    for flag, (keys_df, n) in zip(flag_cols, unmatched):
        if n:
            suspect_df = skew_join(
                suspect_df, keys_df.withColumn(flag, F.lit(True)), keys_df.columns
            )
        suspect_df = suspect_df.withColumn(
            flag, F.isnotnull(flag) if n else F.lit(False)
        )
    return valid_df, suspect_df.withColumn("orphan", F.expr(any_of(flag_cols)))


def flag_duplicates(
    requests: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    row_id: str,
    valid: str = "true",
) -> DataFrame:
    """Flag requests that violate uniqueness on ``keys``. The first valid request per key wins.

    Adds ``stored_holder`` and ``earlier_holder``, the minimum ``row_id`` with the same key among
    stored rows and earlier ``valid`` requests respectively, and ``duplicate`` if either exists.
    Keys containing a null never match. Stored keys are pruned to possible matches before shuffling.
    """
    key_dfs = [
        prune_by_batch_keys(stored, requests, *keys).selectExpr(
            *keys, f"{row_id} AS stored_holder"
        ),
        requests.selectExpr(*keys, f"if({valid}, {row_id}, NULL) AS earlier_holder"),
    ]
    min_ids = (
        union_by_name(key_dfs)
        .groupBy(*keys)
        .agg(*(F.min(name).alias(name) for name in ("stored_holder", "earlier_holder")))
    )
    earlier_id = F.expr(f"if(earlier_holder < {row_id}, earlier_holder, NULL)")
    return (
        skew_join(requests, min_ids, keys)
        .withColumn("earlier_holder", earlier_id)
        .withColumn(
            "duplicate", F.coalesce("stored_holder", "earlier_holder").isNotNull()
        )
    )


def conform_to_schema(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast string columns to the schema of a flat ``table`` without data loss or cast errors.

    Values that cannot be cast losslessly become null and set ``bad_type``. The ``raw`` struct
    preserves the original row.
    """
    typed_df = raw_df.select(F.struct("*").alias("raw")).select(
        *map(_exact_cast, table.fields), "raw"
    )
    cast_failed = any_of(
        f"raw.{name} IS NOT NULL AND {name} IS NULL" for name in table.columns
    )
    return typed_df.withColumn("bad_type", F.expr(cast_failed))


def count_violations(
    df: DataFrame, table: Table, targets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a ``table_name, rule, n_rows, violations`` row for each of the five rule types."""
    fk_cols = list(
        dict.fromkeys(name for fk in table.foreign_keys for name in fk.columns)
    )
    conditions = {
        "n_rows": "true",
        "too_long": too_long(table),
        "required": has_missing_required(table),
        "domain": violates_domain(table),
    }
    # With a single foreign key (e.g. tickets), pre-aggregate to one row per parent before the join.
    if len(table.foreign_keys) == 1:
        agg_exprs = (
            F.expr(f"count_if({cond}) AS {name}") for name, cond in conditions.items()
        )
        counts = df.groupBy(*fk_cols).agg(*agg_exprs)
    else:
        indicators = (f"bigint({cond}) AS {name}" for name, cond in conditions.items())
        counts = df.selectExpr(*fk_cols, *indicators)
    row_metrics = flag_orphans(counts, table, targets).selectExpr(
        *conditions, "if(orphan, n_rows, 0) AS orphan"
    )
    key_counts = df.dropna(subset=list(table.key)).groupBy(*table.key).count()
    metrics = union_by_name(
        [row_metrics, key_counts.selectExpr("count - 1 AS duplicate_key")]
    )
    totals = metrics.selectExpr(
        *(f"coalesce(sum({c}), 0) AS {c}" for c in metrics.columns)
    )
    return totals.unpivot("n_rows", None, "rule", "violations").select(
        F.lit(table.name).alias("table_name"), "rule", "n_rows", "violations"
    )


def _exact_cast(field: Field) -> Column:
    value = F.col(f"raw.{field.name}")
    pattern = _EXACT_FORMATS.get(type(field.type))
    if pattern is not None:
        value = F.when(value.rlike(rf"\A\s*{pattern}\s*\z"), value)
    typed = value.try_cast(field.type)
    return (F.coalesce(typed, parse_clock(value)) if field.is_clock else typed).alias(
        field.name
    )
