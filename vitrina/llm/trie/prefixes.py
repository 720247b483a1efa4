"""Compute a digest for every prefix of every conversation. Texts are hashed before any shuffle.

A prefix's digest is the XOR of the 128-bit hashes of its turns, each hashed with its depth.
XOR can be aggregated by range, so even a very long conversation can be split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.running import with_running_aggregates, with_row_number
from vitrina.operators.skew import skew_join, semi_join, union_by_name
from vitrina.sources.scratch import checkpoint

_ROOT_DIGEST = "named_struct('high', 0L, 'low', 0L)"
# Length-prefix the role so that the boundary between role and text is unambiguous.
_TURN_DIGEST = "unhex(sha2(concat(octet_length(role), ':', role, text), 256))"


def build_prefix_visits(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per conversation and ``depth``, from 0 to the conversation's turn count.

    Each row has the ``node`` and ``parent`` digests, the text size of the prefix's last turn
    (``n_bytes``), and whether more turns follow (``goes_on``).
    """
    cleaned = turns.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id)",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    cleaned = cleaned.withColumn("digest", F.expr(_TURN_DIGEST))
    hashed = checkpoint(
        cleaned.selectExpr("* EXCEPT (role, text)", "octet_length(text) AS n_bytes")
    )

    turn_counts = [hashed.selectExpr("conv_id", "1 AS n_turns")]
    if conversations is not None:
        turn_counts.append(
            conversations.selectExpr("bigint(conv_id)", "0 AS n_turns").dropna()
        )
    lengths = (
        union_by_name(turn_counts)
        .groupBy("conv_id")
        .agg(F.sum("n_turns").alias("n_turns"))
    )

    ranked = with_row_number(
        _with_text_tiebreaker(hashed, cleaned),
        ["conv_id"],
        ["turn", "wording"],
        "depth",
    )
    hash_exprs = {
        half: f"xxhash64('{half}', depth, digest)" for half in ("high", "low")
    }
    ranked = with_running_aggregates(
        ranked.drop("turn", "wording"),
        ["conv_id"],
        ["depth"],
        **{half: (F.bit_xor, expr) for half, expr in hash_exprs.items()},
    ).fillna(0, list(hash_exprs))
    node = F.struct(
        *(F.expr(f"{half} ^ {expr} AS {half}") for half, expr in hash_exprs.items())
    )
    visits = [
        ranked.select(
            "conv_id",
            "depth",
            "n_bytes",
            node.alias("node"),
            F.struct(*hash_exprs).alias("parent"),
        ),
        lengths.selectExpr(
            "conv_id", "0L AS depth", "0 AS n_bytes", f"{_ROOT_DIGEST} AS node"
        ),
    ]
    return skew_join(union_by_name(visits), lengths, ["conv_id"]).selectExpr(
        "* EXCEPT (n_turns)", "depth < n_turns AS goes_on"
    )


def _with_text_tiebreaker(hashed: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the role and text as ``wording``, only where needed to break a tie between turns."""
    tie_flags = hashed.groupBy("conv_id", "turn").agg(
        F.expr("min(xxhash64(digest)) < max(xxhash64(digest)) AS differ")
    )
    tied_keys = tie_flags.filter("differ").selectExpr("struct(conv_id, turn) AS place")
    if tied_keys.isEmpty():
        return hashed.withColumn("wording", F.lit(0))
    turn_key = F.struct("conv_id", "turn")
    tiebreakers = semi_join(turns.withColumn("place", turn_key), tied_keys, ["place"])
    tiebreakers = tiebreakers.selectExpr(
        "place", "digest", "struct(role, text) AS wording"
    ).distinct()
    joined = skew_join(
        hashed.withColumn("place", turn_key), tiebreakers, ["digest", "place"]
    )
    return checkpoint(joined.drop("place"))
