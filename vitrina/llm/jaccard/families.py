"""Candidate generation: split a corpus into groups so that no similar pair spans two of them.

Tiles compare all sets within a size band, which would be quadratic over the whole corpus. Most
documents, though, share no signature with any other and need no comparison at all. Candidate groups
(the ``family`` column) are connected components over shared signatures, so one can grow far beyond
any two similar documents. Such a group is covered by subgroups (the ``circle`` column) instead,
which overlap but extend only one hop from their representative.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.columns import identity
from vitrina.llm.components import find_duplicate_groups
from vitrina.llm.jaccard.sets import FREQUENT_SLOTS, Similarity, part_signatures
from vitrina.llm.tasks import Columns, map_batches
from vitrina.operators.skew import skew_join, union_by_name
from vitrina.sources.scratch import Save

# Frequent shingles only affect which signatures are selected, never which pairs are found.
_MAX_FREQUENT_SHINGLES = 500_000


def build_sketches(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``document``, ``n_shingles``, 128-bit set ``digest`` and signatures.

    ``node``, half of the digest, identifies the set during candidate grouping. Within a batch, only
    the first document with a given signature lists it in ``signatures``. Later documents list it in
    ``borrowed``, and the first document's node in ``relatives``.
    """
    texts = docs.select(
        identity().alias("document"), F.col("text").cast("binary").alias("text")
    )
    frequent_slots = _find_frequent_slots(texts.select("text"), similarity)
    ratio = similarity.ratio

    def sketch_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        is_frequent = np.zeros(FREQUENT_SLOTS, dtype=bool)
        is_frequent[frequent_slots] = True
        sizes, digests, signatures = [], [], []
        for text in batch["text"]:
            shingles = similarity.shingles(text.as_py())
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles))
            signatures.append(part_signatures(shingles, ratio, is_frequent))
        nodes = np.frombuffer(b"".join(digests), np.int64)[::2].copy()
        yield [
            batch["document"],
            sizes,
            digests,
            nodes,
            *_split_signatures_by_owner(signatures, nodes),
        ]

    document_type = texts.schema["document"].dataType.simpleString()
    schema = f"""document {document_type}, n_shingles long, digest binary, node long,
        signatures array<long>, borrowed array<long>, relatives array<long>"""
    return map_batches(texts, sketch_batch, schema)


def find_candidate_groups(sketches: DataFrame, save: Save) -> DataFrame:
    """Return the candidate group (``family``) of every ``node`` with a shared signature."""
    node_signatures = sketches.select(
        "node", F.explode("signatures").alias("signature")
    )
    shared_signatures = node_signatures.groupBy("signature").agg(
        F.min("node").alias("src"), F.max("node").alias("dst"), F.count("*").alias("n")
    )
    shared_signatures = save(shared_signatures.filter("src < dst"))
    frequent_signatures = shared_signatures.filter("n > 2").select("signature", "src")
    edges = [
        shared_signatures.select("src", "dst"),
        skew_join(
            node_signatures, frequent_signatures, ["signature"], "inner"
        ).selectExpr("src", "node AS dst"),
        sketches.selectExpr("explode(relatives) AS src", "node AS dst"),
    ]
    groups = find_duplicate_groups(union_by_name(edges).filter("src <> dst"), save)
    return groups.withColumnRenamed("component", "family")


def find_candidate_subgroups(
    sketches: DataFrame, sets: DataFrame, save: Save
) -> DataFrame:
    """Return the subgroups (``circle``) of each ``set_id`` in ``sets``.

    Each shared signature is represented by its smallest node, and a subgroup holds all sets with a
    signature that node represents. Two sets that share a signature therefore share a subgroup.
    """
    signatures = sketches.withColumnRenamed("row_id", "set_id").join(
        sets, "set_id", "left_semi"
    )
    signatures = save(
        signatures.selectExpr(
            "set_id", "node", "explode(signatures || borrowed) AS signature"
        )
    )
    representatives = signatures.groupBy("signature").agg(
        F.min("node").alias("circle"), F.count("*").alias("n")
    )
    assignments = skew_join(
        signatures, representatives.filter("n > 1"), ["signature"], "inner"
    )
    return assignments.select("set_id", "circle").distinct()


def _find_frequent_slots(texts: DataFrame, similarity: Similarity) -> np.ndarray:
    """Return the lookup table slots of the shingles with the most within-batch repeats overall."""

    def count_repeated_shingles(batch: pa.RecordBatch) -> Iterator[Columns]:
        shingles = [
            similarity.shingles(text.as_py()) for text in batch["text"].unique()
        ]
        shingles = np.concatenate(shingles).view(np.int64)
        shingles.sort()
        yield np.unique(shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True)

    counts = map_batches(
        texts, count_repeated_shingles, "shingle long, n long"
    ).groupBy("shingle")
    ranked = counts.agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle")
    slots = ranked.limit(_MAX_FREQUENT_SHINGLES).select(
        F.pmod("shingle", F.lit(FREQUENT_SLOTS))
    )
    return slots.toArrow().column(0).to_numpy().astype(np.int32)


def _split_signatures_by_owner(
    signatures: list[np.ndarray], nodes: np.ndarray
) -> list[pa.Array]:
    """Return each row's owned signatures, its other signatures, and the nodes that own those.

    A signature's owner is the first row in the batch that contains it.
    """
    n_rows = len(nodes)
    rows = np.repeat(np.arange(n_rows), list(map(len, signatures)))
    values = np.concatenate(signatures).view(np.int64)
    _, first_indices, inverse = np.unique(
        values, return_index=True, return_inverse=True
    )
    owners = rows[first_indices][inverse]
    is_owner = owners == rows
    non_owner_rows, owner_rows = np.divmod(
        np.unique(rows[~is_owner] * n_rows + owners[~is_owner]), n_rows
    )

    def group_by_row(row_indices: np.ndarray, entries: np.ndarray) -> pa.Array:
        offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, entries)

    signature_lists = [
        group_by_row(rows[mask], values[mask]) for mask in (is_owner, ~is_owner)
    ]
    return [*signature_lists, group_by_row(non_owner_rows, nodes[owner_rows])]
