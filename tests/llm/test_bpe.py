"""Test chunked encoding against the tokenizers library on full texts. All text is synthetic."""

import hashlib
import os
import random
import struct
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_partitioned_df,
    random_words,
    with_conflicting_columns,
)
from tests.support.tables import capture_row_metrics
from vitrina.llm import queries
from vitrina.llm.bpe.chunks import Chunk, find_chunk_boundaries, merge_chunk_tokens
from vitrina.llm.bpe.encoding import decode_tokens, encode_documents, token_ids
from vitrina.llm.bpe.vocabulary import DEFAULT_FILE, Vocabulary
from vitrina.operators import reach, skew

TOKENIZER_FILES = [DEFAULT_FILE, "byte_bpe_50k.json"]
EDGE_CASE_TEXTS = [
    *[
        " ",
        "  ",
        "\n",
        "\t\r\n",
        "\x0b",
        "\x1c",
        "\x85",
        " ",
        "　",
        "\x00",
        " the",
        " a",
    ],
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'s",
        "'ll",
        "'",
        "!!",
        "12345",
        "Word",
    ],
    *["é", "́", "̣̇", "ΟΔΟΣ", "İ", "ß", "한", "今天天气", "🙂"],
]


def get_tokenizer_path(file):
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_merge_repairs_tokens_at_arbitrary_chunk_boundaries(file):
    rng = random.Random(1)
    vocabulary = Vocabulary(get_tokenizer_path(file))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(file))
    n_naive_mismatches = 0
    for _ in range(1500):
        text = "".join(rng.choices(EDGE_CASE_TEXTS, k=rng.randint(1, 60)))
        boundaries = sorted(
            {0, len(text), *rng.choices(range(len(text)), k=rng.randint(1, 8))}
        )
        chunks = [
            Chunk(
                len(text[:a].encode()),
                len(text[:b].encode()),
                pack_token_ids(reference_token_ids(tokenizer, text[a:b])),
            )
            for a, b in pairwise(boundaries)
        ]
        expected = pack_token_ids(reference_token_ids(tokenizer, text))
        n_naive_mismatches += b"".join(chunk.tokens for chunk in chunks) != expected
        sampled_chunks = [chunk for chunk in chunks if rng.random() < 0.8]
        assert (
            merge_chunk_tokens(text.encode(), sampled_chunks, vocabulary) == expected
        ), text
    assert n_naive_mismatches > 1000


def test_chunk_boundaries_are_shift_invariant():
    rng = random.Random(2)
    passage, prefix = (" é".join(random_words(rng, n)).encode() for n in (3000, 77))
    boundaries = find_chunk_boundaries([passage], 128)
    shifted = (
        find_chunk_boundaries([b"other text", prefix + passage], 128) - len(prefix) - 10
    )
    assert 100 < len(boundaries) < 300
    assert boundaries[boundaries >= 64].tolist() == shifted[shifted >= 64].tolist()
    assert all(passage[start:end].decode() for start, end in pairwise(boundaries))


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_tokenizer(spark, file):
    rng = random.Random(3)
    shared = "".join(rng.choices(EDGE_CASE_TEXTS, k=3000))
    unspaced = "".join(random_words(rng, 20_000))
    texts = [
        None,
        "",
        " \n",
        shared,
        shared,
        unspaced,
        unspaced + "!",
        "long text " * 100_000,
    ]
    texts += [" ".join(random_words(rng, n)) + shared[n:] + "end" for n in range(20)]
    rows = [*enumerate(texts), (None, shared), (3, shared)]
    vocabulary = Vocabulary(get_tokenizer_path(file))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(file))

    docs = with_conflicting_columns(
        create_partitioned_df(spark, rows), "tokens", "content", "chunks"
    )
    encoded_df = encode_documents(docs, vocabulary, chunk_bytes=64)
    tokens = F.col("tokens")
    actual = encoded_df.withColumns(
        {"ids": token_ids(tokens), "back": decode_tokens(tokens, vocabulary)}
    )
    actual = actual.collect()

    assert sorted(map(repr, rows)) == sorted(
        repr((row.doc_id, row.text)) for row in actual
    )
    assert_conflicting_columns_preserved(actual)
    for row in actual:
        ids = reference_token_ids(tokenizer, row.text)
        assert (row.ids, row.tokens, row.n_tokens) == (
            ids,
            pack_token_ids(ids),
            len(ids),
        )
        assert row.back == tokenizer.decode(ids, skip_special_tokens=False)


def test_encodes_shared_passage_once(spark):
    encoded_bytes = spark.sparkContext.accumulator(0)

    class CountingVocabulary(Vocabulary):
        def encode(self, text):
            encoded_bytes.add(len(text))
            return Vocabulary.encode(self, text)

    rng = random.Random(4)
    passage = " ".join(random_words(rng, 10_000))
    docs = create_partitioned_df(
        spark, [(n, " ".join(random_words(rng, n)) + passage) for n in range(50)]
    )
    encode_documents(docs, CountingVocabulary()).select("tokens").collect()
    assert len(passage) < encoded_bytes.value < 50 * len(passage) / 6


def test_unique_texts_are_not_shuffled_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "_MAX_BROADCAST_ROWS", 0)
    session = spark.newSession()
    rng = random.Random(5)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    texts = [" ".join(random_words(rng, 1000)) for _ in range(100)]
    docs = create_partitioned_df(
        session, enumerate([*texts, texts[0], texts[1] + " and more"])
    )
    with capture_row_metrics(session) as metrics:
        assert len(encode_documents(docs, Vocabulary()).collect()) == 102
    assert metrics.shuffled_bytes < sum(map(len, texts)) / 3


def test_saturated_bloom_filter_does_not_change_tokens(spark, monkeypatch):
    monkeypatch.setattr(reach, "_FILTER_WORDS", 1)
    rng = random.Random(6)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(DEFAULT_FILE))
    texts = [None, "", *(" ".join(random_words(rng, 30)) for _ in range(400))]
    texts += texts[2:200]
    encoded_df = encode_documents(
        create_partitioned_df(spark, enumerate(texts)), Vocabulary()
    )
    expected = [
        (n, pack_token_ids(reference_token_ids(tokenizer, text)))
        for n, text in enumerate(texts)
    ]
    assert sorted(encoded_df.select("doc_id", "tokens").collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_documents(create_partitioned_df(spark, []), Vocabulary()).collect() == []
    )


def test_document_tokens_returns_digests_of_ids_and_decoded_text(spark, folder_of):
    sf_dir = folder_of("sf0.001")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(DEFAULT_FILE))
    expected = []
    for doc in pq.read_table(f"{sf_dir}/documents.parquet").to_pylist():
        ids = reference_token_ids(tokenizer, doc["text"])
        contents = (
            pack_token_ids(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(c).hexdigest() for c in contents),
            )
        )
    assert sorted(queries.document_tokens(spark, sf_dir).collect()) == sorted(expected)
