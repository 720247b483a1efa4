"""Queries that run the corpus operators on whole tables with production settings.

The input folder contains ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels``,
each stored as ``<table>.parquet``.
"""

from __future__ import annotations

import hashlib
from datetime import datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.bpe.encoding import encode_documents
from vitrina.llm.bpe.vocabulary import Vocabulary
from vitrina.llm.decontamination import find_contamination
from vitrina.llm.digests import digest_of_ids
from vitrina.llm.embeddings.dedup import find_near_duplicate_vectors
from vitrina.llm.extraction.density import extract_main_text
from vitrina.llm.jaccard.join import near_duplicate_components
from vitrina.llm.jaccard.sets import Similarity
from vitrina.llm.packing import plan_batches
from vitrina.llm.pii.detection import load_default_model, find_personal_data
from vitrina.llm.pii.patterns import PATTERN_KINDS
from vitrina.llm.quantization.codebooks import encode_vectors, train_codebooks
from vitrina.llm.sharding import assign_shards, links_by_key
from vitrina.llm.tokens import Tokenizer
from vitrina.llm.toxicity.severity import (
    SeverityModel,
    score_severity,
    train_severity_model,
)
from vitrina.llm.trie.nodes import PrefixTrie
from vitrina.llm.urls import ALLOW, BLOCK, apply_url_rules, create_rule_table
from vitrina.llm.warc.files import read_warc_files, write_warc_files
from vitrina.llm.warc.records import (
    PAGE_ID_FIELD,
    sha1_to_base32,
    get_header_field,
    build_response_records,
)
from vitrina.llm.warc.store import Archive
from vitrina.operators.skew import skew_join
from vitrina.sources import files
from vitrina.sources.scratch import checkpoint, estimated_bytes, shared_folder

N_SHARDS = 40
# Bytes used to store a document's id and length in a shard, in addition to its text.
RECORD_OVERHEAD_BYTES = 16
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
# WARC records require a date, but pages have no fetch timestamp.
UNKNOWN_FETCH_TIME = datetime(1970, 1, 1)
N_TOXIC_GRADES = 3

# A Parquet file up to this size is usually one row group, which only one task can read.
_SMALL_FILE_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_texts(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a text table, repartitioning it across all cores if it is a single small file.

    Processing the text costs far more than shuffling it.
    """
    df = read_table(spark, folder, name)
    n_cores = spark.sparkContext.defaultParallelism
    is_small = len(df.inputFiles()) == 1 and estimated_bytes(df) <= _SMALL_FILE_BYTES
    return df.repartition(n_cores) if is_small else df


def get_equivalent_sql(query_name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query function."""
    return (Path(__file__).parent / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to slots in 40 shards balanced by row count, co-locating identical texts.

    ``law`` names the balancing criterion. ``grown_shard`` is null because adding a shard would
    redistribute the documents from scratch.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    docs = checkpoint(
        read_table(spark, folder, "documents").select(
            "doc_id",
            (F.octet_length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias(
                "size"
            ),
            F.crc32(text_bytes).alias("text_crc32"),
            F.unhex(F.md5("text")).alias("text_digest"),
        )
    )
    sharded_df = assign_shards(docs, links_by_key(docs, "text_digest"), N_SHARDS)
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's record after a round trip through an archive and deduplicated WARC files.

    Sizes and digests are computed from the bytes read back. Revisit records take theirs from the
    response they refer to.
    """
    pages = read_table(spark, folder, "pages")
    header = F.col("warc_header")
    response_id = F.coalesce(
        get_header_field(header, "WARC-Refers-To"),
        get_header_field(header, "WARC-Record-ID"),
    )
    with files.temporary_folder(spark, shared_folder(spark), "archive") as temp_dir:
        archive = Archive.write(
            build_response_records(pages, UNKNOWN_FETCH_TIME), f"{temp_dir}/store"
        )
        write_warc_files(archive.deduplicated_records(), f"{temp_dir}/warc")
        record_index = checkpoint(
            read_warc_files(spark, f"{temp_dir}/warc").select(
                get_header_field(header, PAGE_ID_FIELD).cast("long").alias("page_id"),
                get_header_field(header, "WARC-Type").alias("record_type"),
                response_id.alias("response_id"),
                F.octet_length("payload").cast("long").alias("payload_bytes"),
                F.sha1("payload").alias("sha1"),
            )
        )
    responses = (
        record_index.filter("record_type = 'response'")
        .distinct()
        .select(
            "response_id",
            F.col("page_id").alias("response_page"),
            "payload_bytes",
            sha1_to_base32(F.col("sha1")).alias("payload_digest"),
        )
    )
    resolved_df = skew_join(
        record_index.drop("payload_bytes", "sha1"), responses, ["response_id"]
    )
    return resolved_df.selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', response_page, NULL) AS refers_to",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    verdicts = apply_url_rules(
        read_table(spark, folder, "pages"), create_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""

    def serialize_spans(spans_col: str) -> Column:
        span_expr = "concat_ws(':', span.kind, span.start, span.end)"
        return F.expr(f"array_join(transform({spans_col}, span -> {span_expr}), ',')")

    pii_df = find_personal_data(read_texts(spark, folder), load_default_model())
    pii_df = pii_df.withColumn("base", F.expr("filter(spans, span -> span.by_pattern)"))
    counts = (
        F.expr(f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in PATTERN_KINDS
    )
    digest = F.sha2(serialize_spans("base"), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id", *counts, digest, serialize_spans("spans").alias("spans")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: words covered and items matched."""
    docs = read_texts(spark, folder)
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def training_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Split documents into sequences of up to 2,048 tokens and assign each a batch and row."""
    return plan_batches(read_texts(spark, folder), Tokenizer())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    similarity = Similarity(shingle_words=3, threshold=0.9)
    return near_duplicate_components(read_texts(spark, folder), similarity)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(read_texts(spark, folder, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(char_length(text)) AS n_chars"
    )


def build_severity_model(docs: DataFrame, folder: str) -> SeverityModel:
    """Train a model of mild, moderate and severe toxicity from the folder's binary labels."""
    labels = read_table(docs.sparkSession, folder, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return train_severity_model(docs, labels, toxic_grades=N_TOXIC_GRADES)


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's expected severity from 0 to 3 and flag toxic documents."""
    docs = read_texts(spark, folder)
    scored_df = score_severity(docs, build_severity_model(docs, folder))
    return scored_df.select("doc_id", "severity", "grade", "toxic_probability", "toxic")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vectors linked by cosine similarity >= 0.95 and pick one to keep per cluster."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_texts(spark, folder).select("doc_id", "text")
    return encode_documents(docs, Vocabulary(), decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each node of ``trie`` with a digest of the ids of conversations that end there.

    Each byte of text counts as one token.
    """
    end_digests = digest_of_ids(trie.ends, "node", "conv_id")
    return trie.nodes.join(end_digests, "node", "left").selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_bytes AS saved_tokens",
        "coalesce(sha256, sha2('', 256)) AS ends_sha256",
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's four-byte code, error, per-label total error and codebook digest."""
    vectors = read_table(spark, folder, "embeddings")
    codebooks = train_codebooks(vectors)
    encoded_df = encode_vectors(vectors, codebooks)
    # Wrap the label in a struct to make the join key null-safe.
    encoded_df = checkpoint(
        encoded_df.select("vec_id", "code", "error", F.struct("label").alias("label"))
    )
    label_errors = encoded_df.groupBy("label").agg(
        F.try_sum("error").alias("label_error")
    )
    serialized_codebooks = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return skew_join(encoded_df, label_errors, ["label"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )
