"""Encode and decode a DataFrame of documents.

A single scan splits each text into chunks and shuffles only their digests to count occurrences.
Each repeated chunk is encoded once, and its tokens are joined to every text that contains it.
A size-limited Bloom filter selects the documents for that join, and the rest are encoded without
a shuffle. False positives increase once tens of millions of texts share chunks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.bpe.chunks import Chunk, find_chunk_boundaries, merge_chunk_tokens
from vitrina.llm.bpe.vocabulary import ID_BYTES, Vocabulary, unpack_tokens
from vitrina.llm.columns import nest_columns, unnest_columns
from vitrina.llm.tasks import Columns, map_batches, map_columns, iter_text_slices
from vitrina.operators.reach import split_by_bloom_filter
from vitrina.operators.skew import skew_join, union_by_name
from vitrina.sources.scratch import checkpoint

CHUNK_BYTES = 1024

_DIGEST_BYTES = 16
_CONTENT_EXPR = "binary(make_valid_utf8(coalesce(row.text, '')))"
_TEXT_DIGEST_EXPR = f"substring(unhex(sha2({_CONTENT_EXPR}, 256)), 1, {_DIGEST_BYTES})"
# The short hash is a cheap prefilter, and the digest resolves its collisions.
_TEXT_KEY = ["text_hash", "text_digest"]


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    chunk_bytes: int = CHUNK_BYTES,
    decode: bool = False,
) -> DataFrame:
    """Tokenize the ``text`` column of ``docs``, adding ``tokens`` and ``n_tokens``.

    Tokens are packed as little-endian unsigned 32-bit ids and exactly match the tokenizers library
    output for the full text, regardless of length. ``chunk_bytes`` is the average chunk size and
    only affects how much work is reused. ``decode`` adds the round-tripped text as ``decoded``.

    Null or empty text has no tokens. Duplicate rows are preserved and get identical tokens, and
    empty input gives empty output. New columns overwrite existing columns of the same name.
    """
    nested = nest_columns(docs, text_hash=F.xxhash64("text"))
    vocabulary = vocabulary.kept_between_tasks(docs.sparkSession)
    repeated_chunks = checkpoint(_find_repeated_chunks(nested, chunk_bytes))

    candidates, unmatched = split_by_bloom_filter(
        nested, repeated_chunks.select("text_hash")
    )
    candidates = candidates.withColumn("text_digest", F.expr(_TEXT_DIGEST_EXPR))
    candidates = skew_join(
        candidates,
        _encode_repeated_chunks(repeated_chunks, nested, vocabulary),
        _TEXT_KEY,
    )

    def encode(contents: pa.Array, chunks: pa.Array) -> pa.Array:
        merged_tokens = (
            merge_chunk_tokens(
                text, (Chunk(**chunk) for chunk in encoded_chunks or ()), vocabulary
            )
            for text, encoded_chunks in zip(contents.to_pylist(), chunks.to_pylist())
        )
        tokens = pa.array(merged_tokens, pa.binary())
        texts = (
            vocabulary.decode(tokens) if decode else pa.nulls(len(tokens), pa.string())
        )
        return pa.StructArray.from_arrays([tokens, texts], ["tokens", "decoded"])

    schema = "struct<tokens: binary, decoded: string>"
    result = map_columns(encode, schema, F.expr(_CONTENT_EXPR), "chunks").alias(
        "result"
    )
    encoded = (
        union_by_name([unmatched, candidates])
        .select("row", result)
        .select("row", "result.*")
    )
    encoded = encoded.withColumn(
        "n_tokens", F.expr(f"octet_length(tokens) DIV {ID_BYTES}")
    )
    return unnest_columns(
        encoded, "tokens", "n_tokens", *(["decoded"] if decode else [])
    )


def decode_tokens(tokens: Column, vocabulary: Vocabulary) -> Column:
    """Decode packed ``tokens``, including special tokens; null gives an empty string."""
    return map_columns(vocabulary.decode, "string", tokens)


def token_ids(tokens: Column) -> Column:
    """Unpack ``tokens`` into an array of ids."""
    return map_columns(unpack_tokens, "array<int>", tokens)


def _select_contents(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        f"{_CONTENT_EXPR} AS content",
        "text_hash",
        f"{_TEXT_DIGEST_EXPR} AS text_digest",
    )


def _find_repeated_chunks(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return the offsets of each repeated ``chunk`` in each distinct text.

    ``is_source`` marks the one occurrence of each chunk that will be encoded.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")

    def split_into_chunks(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row_slice in iter_text_slices(batch["content"]):
            texts = batch["content"][row_slice].to_pylist()
            boundaries, concatenated = find_chunk_boundaries(
                texts, chunk_bytes
            ), b"".join(texts)
            text_starts = np.cumsum([0, *map(len, texts)])
            text_indices = (
                np.searchsorted(text_starts, boundaries[:-1], side="right") - 1
            )
            digests = [
                hashlib.sha256(concatenated[start:end]).digest()[:_DIGEST_BYTES]
                for start, end in pairwise(boundaries.tolist())
            ]
            keys = (batch[name][row_slice].take(text_indices) for name in _TEXT_KEY)
            yield *keys, boundaries[:-1] - text_starts[text_indices], boundaries[
                1:
            ] - text_starts[text_indices], digests

    schema = "text_hash long, text_digest binary, start int, end int, chunk binary"
    occurrences = checkpoint(
        map_batches(_select_contents(docs), split_into_chunks, schema)
    )
    location = F.struct("text_digest", "start")
    counts = occurrences.groupBy("chunk").agg(
        F.count("*").alias("n"), F.min(location).alias("source")
    )
    repeated_chunks = skew_join(occurrences, counts.filter("n > 1"), ["chunk"], "inner")
    return repeated_chunks.select(
        *occurrences.columns, (location == F.col("source")).alias("is_source")
    ).distinct()


def _encode_repeated_chunks(
    repeated_chunks: DataFrame, docs: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return each distinct text's repeated ``chunks`` with their tokens, sorted by offset."""
    spans = repeated_chunks.filter("is_source").groupBy(*_TEXT_KEY)
    spans = spans.agg(F.collect_list(F.struct("start", "end", "chunk")).alias("places"))
    candidates, _ = split_by_bloom_filter(
        docs, repeated_chunks.filter("is_source").select("text_hash")
    )
    sources = (
        _select_contents(candidates).dropDuplicates(_TEXT_KEY).join(spans, _TEXT_KEY)
    )
    chunk_text = F.expr("substring(content, start + 1, end - start)")
    source_chunks = sources.select("content", F.inline("places")).select(
        "chunk", chunk_text.alias("piece")
    )

    def encode(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield batch["chunk"], list(map(vocabulary.encode, batch["piece"].to_pylist()))

    tokens = map_batches(source_chunks, encode, "chunk binary, tokens binary")
    by_text = skew_join(repeated_chunks, tokens, ["chunk"], "inner").groupBy(*_TEXT_KEY)
    return by_text.agg(
        F.sort_array(F.collect_list(F.struct(*Chunk._fields))).alias("chunks")
    )
