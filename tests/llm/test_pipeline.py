"""Each pipeline stage removes exactly the test data that targets it. All documents are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_partitioned_df,
    random_words,
    with_conflicting_columns,
)
from vitrina.sources.snapshot import find_snapshot

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_input_tables(spark, folder, docs, labels, benchmark_items):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in docs
    ]
    tables = {
        "documents": with_conflicting_columns(
            create_partitioned_df(spark, rows, DOCUMENTS_SCHEMA), "toxic", "spans"
        ),
        "labels": create_partitioned_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_partitioned_df(
            spark, benchmark_items, "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_removes_expected_rows_across_restart(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    vocabulary = random_words(rng, 500)

    def random_text(length=100):
        return " ".join(rng.choices(vocabulary, k=length))

    benchmark_text = random_text(20)
    clean = [(doc_id, random_text()) for doc_id in range(200)]
    edge_cases = [
        (500, None),
        (501, ""),
        (None, random_text()),
        (502, random_text(50_000)),
    ]
    toxic = [(doc_id, f"{random_text()} blorf blorfing") for doc_id in range(200, 260)]
    duplicates = [(300, clean[0][1]), (301, clean[1][1] + " more"), clean[2]]
    contaminated = [(400, f"{random_text()} {benchmark_text.upper()}")]
    pii_doc = (401, "write to ada@example.org today")
    docs = [*clean, *edge_cases, *toxic, *duplicates, *contaminated, pii_doc]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(50, 240)]
    source = write_input_tables(
        spark, tmp_path, docs, labels, [(1, benchmark_text), (2, None)]
    )
    output = str(tmp_path / "output")

    def fail_stage(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(corpus_pipeline, "drop_contaminated", fail_stage)
        corpus_pipeline.run(spark, source, output)
    monkeypatch.setattr(corpus_pipeline, "drop_toxic", fail_stage)
    plan = corpus_pipeline.run(spark, source, output)

    schema = spark.read.parquet(f"{source}/documents.parquet").schema
    expected = Counter(docs)
    for (name, _), removed in zip(
        corpus_pipeline.STAGES, [toxic, duplicates, contaminated, [pii_doc]]
    ):
        stage_df = find_snapshot(spark, f"{output}/{name}").read(name)
        expected -= Counter(removed)
        expected += Counter(
            [(401, "write to [EMAIL] today")] if name == "personal_data" else []
        )
        rows = stage_df.collect()
        assert stage_df.schema == schema
        assert Counter((row.doc_id, row.text) for row in rows) == expected, name
        assert all(row.n_chars == (len(row.text or "") or None) for row in rows)
        assert_conflicting_columns_preserved(rows)
    assert {row.doc_id for row in plan.collect()} == {doc_id for doc_id, _ in expected}


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
