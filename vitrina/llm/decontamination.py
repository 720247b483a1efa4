"""Detect benchmark contamination in training data and remove the affected spans or documents.

Texts are split into words, with A-Z lowercased. The distinct word windows (n-grams) of benchmark
items are broadcast as a hash table. Documents are scanned window by window without a shuffle, and
each hash match is verified by comparing the words. Only hits are shuffled, and each hit is one row
regardless of how many items share its window.

All functions handle edge cases the same way. Null or empty text has no words, and text is never
truncated. Documents are identified by their nullable ``doc_id`` and their text. An item with a null
``item_id`` still matches words but is not listed. An empty benchmark matches nothing, an empty
corpus gives empty output, and other columns do not affect matching.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.columns import ascii_lower, nest_columns, identity, unnest_columns
from vitrina.operators.skew import (
    broadcast_if_small,
    skew_join,
    repeat_rows,
    union_by_name,
)
from vitrina.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metric,
)

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 256 << 20

# All non-alphanumeric ASCII characters are word separators.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Estimated hash table overhead per row, word and position, excluding the text itself.
_ROW_BYTES = 96
_WORD_BYTES = 16
_POSITION_BYTES = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` per row, keeping duplicates.

    ``benchmark`` needs ``item_id`` and ``text`` columns. A non-empty item shorter than
    ``window_words`` forms a single window. ``hit_words`` holds the zero-based positions of words in
    any matching window, and ``item_ids`` the items containing those windows. Both are ascending.

    If the estimated hash table size exceeds ``max_broadcast_bytes``, the table is partitioned and
    the documents are scanned once per partition.
    """
    item_windows = checkpoint(_build_item_windows(benchmark, window_words))
    windows = _deduplicate_windows(item_windows)
    hits = checkpoint(_find_hits(docs, windows, max_broadcast_bytes))

    # Look up items once per distinct combination of sources instead of once per document.
    source_items = (
        skew_join(item_windows, windows, ["window"])
        .select("source", "item_id")
        .distinct()
    )
    combinations = (
        hits.select("sources").distinct().withColumn("source", F.explode("sources"))
    )
    items = skew_join(combinations, source_items, ["source"], "inner").groupBy(
        "sources"
    )
    items = items.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return repeat_rows(skew_join(hits, items, ["sources"]), "n_rows").selectExpr(
        "document.doc_id",
        "n_words",
        "hit_words",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark window, unchanged."""
    windows = _deduplicate_windows(_build_item_windows(benchmark, window_words))
    scans = _join_windows_by_partition(docs, windows, MAX_BROADCAST_BYTES, "left_semi")
    contaminated, counts = zip(
        *(checkpoint_with_count(s.select("document").distinct()) for s in scans)
    )
    nested = nest_columns(docs, document=identity())
    contaminated = broadcast_if_small(union_by_name(contaminated), sum(counts))
    return unnest_columns(nested.join(contaminated, "document", "left_anti"))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping all rows."""
    hits = _find_hits(
        docs,
        _deduplicate_windows(_build_item_windows(benchmark, window_words)),
        MAX_BROADCAST_BYTES,
    )
    contaminated, n_bytes = checkpoint_with_metric(
        hits.filter("size(hit_words) > 0").select("document", "hit_words"),
        f"coalesce(sum({_ROW_BYTES}L + {_POSITION_BYTES}L * size(hit_words)), 0)",
    )
    contaminated = (
        F.broadcast(contaminated) if n_bytes <= MAX_BROADCAST_BYTES else contaminated
    )
    nested = nest_columns(docs, document=identity(), text=F.col("text")).join(
        contaminated, "document", "left"
    )
    is_contaminated = F.col("hit_words").isNotNull()
    segments = F.regexp_extract_all(
        "text", F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )
    clean_segments = F.expr(
        "transform(array_except(sequence(0, size(pieces) - 1), hit_words), at -> pieces[at])"
    )
    cleaned = F.concat(
        F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0),
        F.array_join(clean_segments, ""),
    )
    nested = nested.withColumn("pieces", F.when(is_contaminated, segments))
    text = F.when(is_contaminated, cleaned).otherwise(F.col("text"))
    return unnest_columns(nested.withColumn("text", text), "text")


def _find_hits(docs: DataFrame, windows: DataFrame, max_bytes: int) -> DataFrame:
    """Return each distinct ``document`` with its ``n_rows``, ``hit_words`` and ``sources``."""
    hits = None
    for scan in _join_windows_by_partition(docs, windows, max_bytes, "left"):
        scan = scan.filter(
            "source IS NOT NULL OR start = 0 AND nth_length = 0"
        ).selectExpr(
            "document", "bigint(size(words)) AS n_words", "start", "length", "source"
        )
        hits = (
            scan
            if hits is None
            else checkpoint(hits).unionByName(scan.filter("start > 0"))
        )

    aggregated = hits.groupBy("document", "n_words").agg(
        F.expr("count_if(start = 0) AS n_rows"),
        F.expr(
            "collect_set(if(start > 0, struct(start, length), NULL)) AS occurrences"
        ),
        F.sort_array(F.collect_set("source")).alias("sources"),
    )
    positions = "transform(occurrences, hit -> sequence(hit.start - 1, hit.start + hit.length - 2))"
    hit_words = F.sort_array(F.array_distinct(F.flatten(F.expr(positions))))
    return aggregated.withColumn("hit_words", hit_words).drop("occurrences")


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    if window_words < 1:
        raise ValueError("window_words must be positive")
    items = benchmark.select("item_id", _words().alias("words")).filter(
        "size(words) > 0"
    )
    starts = (
        f"explode(sequence(1, greatest(1, size(words) - {window_words} + 1))) AS start"
    )
    window = f"slice(words, start, {window_words}) AS window"
    return items.selectExpr("*", starts).selectExpr("item_id", window).distinct()


def _deduplicate_windows(item_windows: DataFrame) -> DataFrame:
    """Return each distinct ``window`` with its ``hash`` and ``source`` (its item id digest)."""
    digest_parts = (
        F.bit_xor(F.xxhash64(F.lit(part), "item_id")).alias(part)
        for part in ("high", "low")
    )
    windows = item_windows.groupBy("window").agg(
        F.struct(*digest_parts).alias("source")
    )
    return checkpoint(windows.withColumn("hash", F.xxhash64("window")))


def _join_windows_by_partition(
    docs: DataFrame, windows: DataFrame, max_bytes: int, how: str
) -> Iterator[DataFrame]:
    """Yield a broadcast join of all document windows with each hash partition of ``windows``.

    ``start`` is one-based. Rows with ``start = 0`` are document-level sentinels that never match.
    """
    text_bytes = "octet_length(concat_ws('', window))"
    lengths, n_bytes = windows.selectExpr(
        "collect_set(size(window))",
        f"coalesce(sum({_ROW_BYTES} + {_WORD_BYTES} * size(window) + {text_bytes}), 0)",
    ).first()
    scan = docs.select(identity().alias("document"), _words().alias("words"))
    lengths = F.lit(sorted(lengths) or [1])
    scan = scan.select("*", F.posexplode(lengths).alias("nth_length", "length"))
    scan = scan.selectExpr(
        "*", "explode(sequence(0, greatest(0, size(words) - length + 1))) start"
    )
    doc_window = F.expr("slice(words, greatest(start, 1), length)")
    # Wrapping the comparison in when() keeps it out of the join key, so it runs after a hash match.
    words_match = F.when(F.col("start") > 0, F.col("window") == doc_window)
    n_partitions = n_bytes // max_bytes + 1
    for partition in range(n_partitions):
        lookup = F.broadcast(
            windows.filter(F.pmod("hash", F.lit(n_partitions)) == partition)
        )
        yield scan.join(
            lookup, (F.xxhash64(doc_window) == F.col("hash")) & words_match, how
        )


def _words() -> Column:
    text = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    return F.regexp_extract_all(text, F.lit(f"[^{_SEPARATORS}]+"), 0)
