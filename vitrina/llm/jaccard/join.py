"""Near-duplicate detection by Jaccard similarity of word shingles, with no false negatives.

Words are split on ASCII whitespace with A-Z lowercased, and shingles are compared by their 64-bit
hashes. Documents with identical shingle sets form one equivalence class, which is compared once.

All functions here handle edge cases the same way. A null or empty text has an empty set and matches
nothing, and texts are never truncated. The threshold is inclusive. A document is identified by its
``doc_id`` together with its text; a null id is never the smallest of a group unless all are null.
Empty input gives empty output, and other columns do not affect matching.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.columns import nest_columns, identity, unnest_columns
from vitrina.llm.components import find_duplicate_groups
from vitrina.llm.jaccard import tiles
from vitrina.llm.jaccard.families import (
    find_candidate_subgroups,
    find_candidate_groups,
    build_sketches,
)
from vitrina.llm.jaccard.sets import Similarity
from vitrina.operators.skew import (
    broadcast_if_small,
    skew_join,
    semi_join,
    union_by_name,
    anti_join,
)
from vitrina.sources.scratch import (
    Save,
    checkpoint,
    checkpoint_with_count,
    scratch_tables,
)

# Shingles per block of a tile: about 4 MB of hashes, or a thousand short documents.
BLOCK_WEIGHT = 500_000

# Candidate groups of at most this many blocks produce too few tiles to be worth splitting.
_SMALL_GROUP_BLOCKS = 4


@dataclass(frozen=True)
class SimilarPairs:
    """``pairs`` of classes (``src``, ``dst``, ``jaccard``), and each ``doc_id``'s ``class_id``."""

    pairs: DataFrame
    membership: DataFrame


def near_duplicate_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component. The cost of a group of
    near duplicates scales with its size, not with its number of pairs.
    """
    labelled = _compute_components(docs, similarity, block_weight)
    return labelled.selectExpr(
        "document.doc_id", "n_shingles", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, and all unmatched rows.

    Rows with the same id and text are deduplicated too.
    """
    labelled = _compute_components(docs, similarity, block_weight)
    doc_counts = labelled.groupBy(
        "document", F.expr("document = first AS stays")
    ).count()
    duplicates = broadcast_if_small(
        *checkpoint_with_count(doc_counts.filter("NOT stays OR count > 1"))
    )
    rows = nest_columns(docs, document=identity())
    deduplicated = rows.join(
        duplicates.filter("stays"), "document", "left_semi"
    ).dropDuplicates(["document"])
    return unnest_columns(
        rows.join(duplicates, "document", "left_anti").unionByName(deduplicated)
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    block_weight: int = BLOCK_WEIGHT,
) -> SimilarPairs:
    """Return each pair of similar classes once. A class's id is its smallest ``doc_id``."""
    with scratch_tables(docs.sparkSession, "jaccard") as save:
        sketches, classes, members = _prepare(docs, similarity, save)
        candidates = _split_candidate_groups(
            members.drop("text"), sketches, block_weight, save
        )
        blocks = tiles.with_blocks(candidates, block_weight, save)
        candidate_tiles = tiles.all_tiles(blocks, similarity)
        edges = tiles.compare_tiles(
            members, blocks, candidate_tiles, similarity, spanning=False
        ).distinct()
        for endpoint in ("src", "dst"):
            class_ids = classes.selectExpr(
                f"set_id AS {endpoint}", f"first.doc_id AS {endpoint}_id"
            )
            edges = skew_join(edges, class_ids, [endpoint], "inner")
        pairs = edges.selectExpr(
            "least(src_id, dst_id) AS src",
            "greatest(src_id, dst_id) AS dst",
            "n_shared / n_union AS jaccard",
        )
        membership = _label_documents(sketches, classes).selectExpr(
            "document.doc_id", "first.doc_id AS class_id"
        )
        return SimilarPairs(checkpoint(pairs), checkpoint(membership))


def _compute_components(
    docs: DataFrame, similarity: Similarity, block_weight: int
) -> DataFrame:
    """Return each row's ``document``, ``n_shingles`` and component representative (``first``)."""
    with scratch_tables(docs.sparkSession, "jaccard") as save:
        sketches, classes, members = _prepare(docs, similarity, save)
        groups = _connect_sets(members, sketches, similarity, block_weight, save)
        grouped = skew_join(classes, groups, ["set_id"])
        grouped = save(grouped.withColumn("group", F.coalesce("group", "set_id")))
        representatives = grouped.groupBy("group").agg(_min_id_document("first"))
        return checkpoint(
            _label_documents(
                sketches, skew_join(grouped.drop("first"), representatives, ["group"])
            )
        )


def _prepare(
    docs: DataFrame, similarity: Similarity, save: Save
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return row sketches, equivalence classes, and one text per class in a candidate group."""
    sketches = save(
        build_sketches(docs, similarity).withColumn(
            "row_id", F.monotonically_increasing_id()
        )
    )
    classes = sketches.filter("n_shingles > 0").groupBy("digest", "node", "n_shingles")
    classes = save(
        classes.agg(F.min("row_id").alias("set_id"), _min_id_document("document"))
    )
    candidates = classes.join(find_candidate_groups(sketches, save), "node")
    candidates = save(
        candidates.selectExpr("first AS document", "set_id", "n_shingles", "family")
    )
    texts = docs.select(identity().alias("document"), "text")
    members = texts.join(
        broadcast_if_small(candidates, candidates.count()), "document"
    ).drop("document")
    members = members.dropDuplicates(["set_id"]).withColumn(
        "group", F.lit(None).cast("long")
    )
    return sketches, classes, save(members)


def _connect_sets(
    members: DataFrame,
    sketches: DataFrame,
    similarity: Similarity,
    block_weight: int,
    save: Save,
) -> DataFrame:
    """Return the connected component (``group``) of every ``set_id`` that matches another.

    Tiles along the diagonal fully resolve small candidate groups and connect most of a large one.
    The second pass skips pairs already connected, which is nearly all in a near-duplicate group.
    """
    blocks = tiles.with_blocks(members, block_weight, save)
    diagonal_tiles = tiles.neighbouring_tiles(blocks)
    edges = save(
        tiles.compare_tiles(members, blocks, diagonal_tiles, similarity, spanning=True)
    )
    groups = find_duplicate_groups(edges, save).toDF("set_id", "group")
    spans = blocks.groupBy("family").agg(
        (F.max("block") - F.min("block")).alias("span")
    )
    unresolved = spans.filter("span > 1").select("family")
    if unresolved.isEmpty():
        return groups

    pending = skew_join(
        blocks.drop("group", "block"), unresolved, ["family"], "left_semi"
    )
    pending = _split_candidate_groups(
        save(skew_join(pending, groups, ["set_id"])), sketches, block_weight, save
    )
    weights = pending.groupBy("family", "group").agg(_weight())
    # Treat components smaller than a block as unlabelled, to limit the number of tiles.
    pending = skew_join(
        pending, weights.filter(F.col("weight") >= block_weight), ["family", "group"]
    )
    pending = pending.withColumn(
        "group", F.when(F.col("weight").isNotNull(), F.col("group"))
    )
    blocks = tiles.with_blocks(pending, block_weight, save)
    remaining_tiles = tiles.all_tiles(blocks, similarity)
    new_edges = tiles.compare_tiles(
        members, blocks, remaining_tiles, similarity, spanning=True
    )
    return find_duplicate_groups(edges.unionByName(new_edges), save).toDF(
        "set_id", "group"
    )


def _split_candidate_groups(
    sets: DataFrame, sketches: DataFrame, block_weight: int, save: Save
) -> DataFrame:
    """Replace each candidate group in ``sets`` with its subgroups where that needs fewer tiles.

    Groups and subgroups whose sets are all known to be connected are dropped.
    """

    def estimate_costs(df: DataFrame, *keys: str) -> DataFrame:
        label = F.coalesce("group", "set_id")
        weights = df.groupBy(*keys).agg(
            _weight(), (F.min(label) < F.max(label)).alias("is_open")
        )
        cost_expr = f"weight * (1 + weight / {block_weight}) AS cost"
        return save(weights.filter("is_open").selectExpr(*keys, "weight", cost_expr))

    group_costs = estimate_costs(sets, "family")
    large_groups = group_costs.filter(
        F.col("weight") > _SMALL_GROUP_BLOCKS * block_weight
    )
    if large_groups.isEmpty():
        return semi_join(sets, group_costs, ["family"])
    subgroups = find_candidate_subgroups(
        sketches, semi_join(sets, large_groups, ["family"]), save
    )
    subgroups = save(sets.join(subgroups, "set_id"))
    subgroup_costs = estimate_costs(subgroups, "family", "circle")
    split_costs = subgroup_costs.groupBy("family").agg(
        F.sum("cost").alias("cost_in_circles")
    )
    groups_to_split = large_groups.join(split_costs, "family", "left").filter(
        "coalesce(cost_in_circles, 0) < cost"
    )
    subgroups = semi_join(
        subgroups, semi_join(subgroup_costs, groups_to_split, ["family"]), ["circle"]
    )
    regrouped = [
        semi_join(
            sets, anti_join(group_costs, groups_to_split, ["family"]), ["family"]
        ),
        subgroups.drop("family").withColumnRenamed("circle", "family"),
    ]
    return save(union_by_name(regrouped))


def _weight() -> Column:
    return F.sum(F.col("n_shingles") + tiles.SET_WEIGHT).alias("weight")


def _min_id_document(document_col: str) -> Column:
    """Aggregate to the document with the smallest id, nulls last, aliased as ``first``."""
    sort_key = F.struct(
        F.col(f"{document_col}.doc_id").isNull(), F.col(document_col).alias("document")
    )
    return F.min(sort_key)["document"].alias("first")


def _label_documents(sketches: DataFrame, classes: DataFrame) -> DataFrame:
    rows = sketches.select("document", "n_shingles", "digest")
    labelled = skew_join(rows, classes.select("digest", "first"), ["digest"])
    return labelled.selectExpr(
        "document", "n_shingles", "coalesce(first, document) AS first"
    )
