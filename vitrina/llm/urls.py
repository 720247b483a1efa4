"""Allow or block pages by host and path rules, without joining the pages to the rules.

A rule's key is its host and path concatenated, such as ``example.net/en/``. Each URL generates a
few candidate keys that a matching rule could have. The candidate keys of the whole corpus form the
universe of a Bloom filter cascade, which gives an exact membership test for rule keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.bloom import build_cascade
from vitrina.llm.columns import ascii_lower, nest_columns, long_array, unnest_columns
from vitrina.sources.scratch import checkpoint, checkpoint_with_count

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rule table for ``apply_url_rules`` from a short list of (verdict, host, path)."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1).select(F.inline(typed_rows))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    rules_per_pass: int = 2_000_000,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, its ``rule`` and the ``verdict``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host and
    all subdomains, ignoring ASCII case, if its path is a prefix of the URL's path. The longest rule
    takes precedence; ties go to the longer host, then to block. If no rule matches, ``rule`` is
    null and the verdict is ``default``.

    The cascade is serialized with every task, so each is limited to about ``rules_per_pass`` rules.
    Larger rule sets are applied in multiple passes.

    A URL that is null or lacks ``://`` gets an empty host and path and matches no rule. A null rule
    path is treated as empty. Rules with no host, an unknown verdict, or a non-empty path without a
    leading slash are ignored. URLs are never truncated. Duplicate rows get the same verdict, empty
    input gives empty output, and existing columns with these four names are overwritten.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    rule_keys, n_rules = checkpoint_with_count(_build_rule_keys(rules))
    url = F.coalesce(F.col("url"), F.lit(""))
    urls = nest_columns(
        pages,
        host=ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)),
        path=F.regexp_extract(url, _HOST_AND_PATH, 2),
    )
    n_passes = max(1, math.ceil(n_rules / rules_per_pass))
    for pass_index in range(n_passes):
        best_match = _best_matching_rule(
            urls,
            rule_keys.filter(F.pmod(F.xxhash64("key"), F.lit(n_passes)) == pass_index),
        )
        if pass_index:
            urls = checkpoint(urls)
            best_match = F.greatest("fit", best_match)
        urls = urls.withColumn("fit", best_match)
    is_blocked = F.col("fit.blocks")
    verdict = F.when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    with_verdicts = urls.withColumns({"rule": F.col("fit.key"), "verdict": verdict})
    return unnest_columns(with_verdicts, "host", "path", "rule", "verdict")


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return each valid rule's ``key``, ``blocks`` flag, host label count and path length."""
    rules = rules.select(
        "verdict",
        ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    valid = rules.filter(F.col("verdict").isin(ALLOW, BLOCK))
    valid = valid.filter(
        "host <> '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
    )
    return valid.groupBy(
        F.concat("host", "path").alias("key"),
        (F.regexp_count("host", F.lit("[.]")) + 1).alias("n_labels"),
        F.char_length("path").alias("path_length"),
    ).agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))


def _best_matching_rule(urls: DataFrame, rules: DataFrame) -> Column:
    """Return the best matching rule as a struct that sorts by precedence, or null if none match."""
    keys = _candidate_keys(rules)
    rule_filter = build_cascade(rules, urls.select(F.explode(keys).alias("key")))
    block_filter = build_cascade(rules.filter("blocks"), rules)

    def build_match(key: Column) -> Column:
        return F.struct(
            F.char_length(key).alias("length"),
            F.char_length(F.substring_index(key, "/", 1)).alias("host_length"),
            block_filter.contains(key).alias("blocks"),
            key.alias("key"),
        )

    return F.array_max(
        F.transform(F.filter(keys, lambda key: rule_filter.contains(key)), build_match)
    )


def _candidate_keys(rules: DataFrame) -> Column:
    """Build a URL's candidate keys, one per distinct (label count, path length) in ``rules``."""
    shapes = sorted(rules.select("n_labels", "path_length").distinct().collect())

    def build_key(n_labels: Column, path_length: Column) -> Column:
        host = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -n_labels.cast("int")
        )
        path = F.left(F.col("path"), path_length.cast("int"))
        return F.when(path_length <= F.char_length("path"), F.concat(host, path))

    label_counts = long_array(shape.n_labels for shape in shapes)
    return F.zip_with(
        label_counts, long_array(shape.path_length for shape in shapes), build_key
    )
