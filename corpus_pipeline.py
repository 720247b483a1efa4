"""Convert raw documents into training batches in five stages.

Each stage takes the Spark session, the documents output by the previous stage, and the source
table directory. Every stage except the last returns a DataFrame of documents.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.columns import nest_columns, unnest_columns
from vitrina.llm.decontamination import drop_contaminated
from vitrina.llm.jaccard.join import drop_near_duplicates
from vitrina.llm.jaccard.sets import Similarity
from vitrina.llm.packing import plan_batches
from vitrina.llm.pii.detection import load_default_model, redact_personal_data
from vitrina.llm.queries import read_table, read_texts, build_severity_model
from vitrina.llm.tokens import Tokenizer
from vitrina.llm.toxicity.severity import drop_toxic
from vitrina.session import build_session
from vitrina.sources import files
from vitrina.sources.scratch import output_folder
from vitrina.sources.snapshot import Tables, publish

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity probability above 0.5, using a model fit on the labelled ones.

    A long text is dropped if any passage is toxic, and null text is scored as empty. A document at
    exactly 0.5 is kept, and duplicate rows get the same result. Nothing is dropped unless both
    label classes are present.
    """
    return drop_toxic(docs, build_severity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of near-duplicates.

    Two documents are linked if their five-word shingles have a Jaccard similarity of at least 0.8.
    Texts are never truncated. Documents with no words are not clustered and are kept. Duplicate
    rows are reduced to one.
    """
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Texts are never truncated, and duplicate rows get the same result. Documents with no words are
    kept, and nothing is dropped if the benchmark is empty.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type, and recompute ``n_chars``, if present, for changed texts.

    All rows are kept, including duplicates, and null text stays null. Every token is scored
    regardless of text length. Overlapping spans are merged and take the type of the first span.
    """
    nested_df = nest_columns(docs, text=F.col("text"))
    masked_df = redact_personal_data(nested_df, load_default_model())
    if "n_chars" not in docs.columns:
        return unnest_columns(masked_df, "text")
    n_chars = F.expr("if(text <=> row.text, row.n_chars, char_length(text))")
    return unnest_columns(masked_df.withColumn("n_chars", n_chars), "text", "n_chars")


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into padded batches; null or empty text becomes one end-of-text token.

    Long texts span as many sequences as needed, and duplicate rows are packed separately.
    Sequences of equal length are batched in id order.
    """
    return plan_batches(docs, Tokenizer())


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the batch plan.

    Each stage publishes Parquet to ``<output>/<name>``, which the next stage reads, so the cleaned
    corpus is the snapshot ``<output>/personal_data``. An interrupted run resumes after its last
    completed stage when given the same ``output``. Empty input produces an empty result, and extra
    document columns are passed through unchanged, regardless of their names.
    """
    output = output_folder(spark, output, "corpus")
    source_params = {"source": files.resolve_existing_path(spark, sf_dir)}
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        build = partial(_run_stage, name, stage, docs, sf_dir)
        docs = publish(spark, f"{output}/{name}", build, parameters=source_params).read(
            name
        )
    return docs


def _run_stage(name: str, stage: Stage, docs: DataFrame, sf_dir: str) -> Tables:
    return {name: stage(docs.sparkSession, docs, sf_dir)}


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="folder with documents, labels and benchmark")
    parser.add_argument(
        "output", help="folder for the stages; name the same one again to resume"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.source, arguments.output)
