"""Tests that the severity model learns from graded labels and generalizes to held-out documents.

The insults here are nonsense words, made up for the tests.
"""

import math
import random
from collections import Counter
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_partitioned_df,
    get_executed_plan,
    random_words,
    with_conflicting_columns,
)
from vitrina.llm.queries import (
    N_TOXIC_GRADES,
    document_severity,
    read_table,
    build_severity_model,
)
from vitrina.llm.toxicity.ordinal import SparseRows, fit
from vitrina.llm.toxicity.severity import (
    drop_toxic,
    score_severity,
    train_severity_model,
)
from vitrina.llm.toxicity.terms import Terms

LABELS_SCHEMA = "doc_id long, grade int"
STEMS = [None, "blorf", "snarg", "vrexl"]


@pytest.fixture(scope="module")
def graded(spark):
    """Return documents with grade `doc_id % 4` and a model trained on the first 800."""
    rng = random.Random(0)
    vocabulary = random_words(rng, 300)

    def generate_text(grade):
        words = rng.choices(vocabulary, k=rng.randint(60, 120))
        insults = (
            [STEMS[grade] + suffix for suffix in random_words(rng, 3)] if grade else []
        )
        return " ".join(rng.sample(words + insults, len(words) + len(insults)))

    docs = create_partitioned_df(
        spark, [(doc_id, generate_text(doc_id % 4)) for doc_id in range(1_200)]
    )
    labels = [(doc_id, doc_id % 4) for doc_id in range(800)] + [
        (None, 1),
        (0, None),
        (3, 0),
        (-1, 9),
    ]
    return docs, train_severity_model(
        docs,
        with_conflicting_columns(
            create_partitioned_df(spark, labels, LABELS_SCHEMA), "text"
        ),
    )


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(40_000, 3))
    weights = [2.0, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 3.0]
    grades = np.searchsorted(thresholds, matrix @ weights + rng.logistic(size=40_000))
    features = SparseRows(*np.nonzero(matrix), matrix.ravel(), matrix.shape)
    model = fit(features, grades, penalty=0.5)
    assert model.weights == pytest.approx(weights, abs=0.07)
    assert model.thresholds == pytest.approx(thresholds, abs=0.07)


def terms_by_word(*texts):
    extracted = Terms(pa.array(texts))
    terms = [[] for _ in extracted.rows]
    for word_indices, hashes in extracted:
        for word_index, term in zip(word_indices, hashes.tolist()):
            terms[word_index].append(term)
    return terms


def test_terms_ignore_case_and_punctuation_and_do_not_span_texts():
    texts = ["¡Él, «ÉL» él!", "", "él", "unabridged unabridging"]
    assert Terms(pa.array(texts)).n_words.tolist() == [3, 0, 1, 2]
    first, second, third, standalone, abridged, abridging = terms_by_word(*texts)
    assert first == second and third == standalone == first[:1] and len(first) == 2
    assert (len(abridged), len(abridging), len({*abridged} & {*abridging})) == (7, 6, 5)


@pytest.mark.parametrize(
    ("run", "harmless", "rude"),
    [
        ("今天天气很好你是一个{}我们一起去公园散步", "好人", "白痴"),
        ("whatalovelydayyou{}letuswalkinthepark", "angel", "blorf"),
    ],
)
def test_extracts_terms_of_words_inside_unsegmented_text(run, harmless, rude):
    benign_terms, toxic_terms, insult_terms = (
        {term for word_terms in terms_by_word(text) for term in word_terms}
        for text in (run.format(harmless), run.format(rude), rude)
    )
    assert insult_terms & toxic_terms and not insult_terms & benign_terms


def test_model_learns_context_from_bigrams_and_benign_terms(spark):
    rng = random.Random(1)
    vocabulary = random_words(rng, 200)
    phrases = {
        "you snarg": 1,
        "snarg you": 0,
        "a blorf": 1,
        "a blorf is quoted": 0,
        "a you": 0,
    }
    cases = list(enumerate(list(phrases.items()) * 150))
    docs = create_partitioned_df(
        spark,
        [(n, " ".join([*rng.choices(vocabulary, k=30), s])) for n, (s, _) in cases],
    )
    labels = create_partitioned_df(
        spark, [(n, grade) for n, (_, grade) in cases[:600]], LABELS_SCHEMA
    )
    model = train_severity_model(docs, labels, max_cells=1_500)
    rows = score_severity(docs.filter("doc_id >= 600"), model).collect()
    assert all(row.toxic == cases[row.doc_id][1][1] for row in rows)


def test_document_severity_matches_per_passage_reference(spark, folder_of):
    folder = folder_of("sf0.01")
    docs = read_table(spark, folder, "documents")
    model = build_severity_model(docs, folder)
    weights = dict(zip(model.terms.tolist(), model.regression.weights))

    def score_passage(words, length):
        counts = Counter(term for word in words for term in word if term in weights)
        return sum(
            weights[term] * math.sqrt(n * 250 / (length + 250))
            for term, n in counts.items()
        )

    actual = {row.doc_id: row for row in document_severity(spark, folder).collect()}
    for doc_id, text in docs.select("doc_id", "text").collect():
        words = terms_by_word(text)
        starts = range(0, len(words) - 125, 125) if len(words) > 250 else []
        max_score = max(
            [
                score_passage(words, len(words)),
                *(score_passage(words[start : start + 250], 250) for start in starts),
            ]
        )
        exceedance_probs = [
            1 / (1 + math.exp(threshold - max_score))
            for threshold in model.regression.thresholds
        ]
        grade = sum(prob > 0.5 for prob in exceedance_probs)
        assert actual[doc_id] == pytest.approx(
            (doc_id, sum(exceedance_probs), grade, exceedance_probs[0], grade > 0)
        )
    assert any(row.toxic for row in actual.values())


def test_predicts_held_out_grades_from_unseen_inflections(graded):
    docs, model = graded
    scored_df = score_severity(docs.filter("doc_id >= 800"), model)
    rows = scored_df.collect()
    assert mean(row.grade == row.doc_id % 4 for row in rows) > 0.95
    assert mean(abs(row.severity - row.doc_id % 4) for row in rows) < 0.15
    assert "Exchange" not in get_executed_plan(scored_df)


def test_model_trained_on_binary_labels_generalizes_to_held_out_documents(
    spark, folder_of
):
    docs, labels = (
        read_table(spark, folder_of("sf0.1"), name) for name in ("documents", "labels")
    )
    is_held_out = F.xxhash64("text") % 4 == 0
    labels = labels.selectExpr("doc_id", "toxic AS grade", "toxic = 1 AS truth")
    model = train_severity_model(
        docs.filter(~is_held_out), labels, toxic_grades=N_TOXIC_GRADES
    )
    rows = score_severity(
        docs.filter(is_held_out).join(labels, "doc_id"), model
    ).collect()
    assert mean(row.toxic for row in rows if row.truth) > 0.88
    assert mean(row.toxic for row in rows if not row.truth) < 0.01
    assert {row.grade for row in rows} == {0, 1, 2, 3}


def test_scores_and_filters_edge_case_rows(spark, graded):
    _, model = graded
    text_with_toxic_suffix = "calm " * 200_000 + "vrexlish " * 3
    rows = [
        (1, None),
        (2, ""),
        (None, "Vrexlish, vrexled!"),
        (None, "Vrexlish, vrexled!"),
        (3, text_with_toxic_suffix),
    ]
    docs = with_conflicting_columns(
        create_partitioned_df(spark, rows, partitions=1), "toxic", "above", "GRADE"
    )
    scored = score_severity(docs, model).collect()
    assert [row.toxic for row in scored] == [False, False, True, True, True]
    assert scored[0].severity == scored[1].severity and scored[2] == scored[3]
    assert_conflicting_columns_preserved(scored)
    assert drop_toxic(docs, model).collect() == docs.take(2)
    filtered_df = drop_toxic(docs, model, cutoff=scored[2].toxic_probability)
    assert filtered_df.filter("doc_id IS NULL").count() == 2
    assert score_severity(create_partitioned_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 1), (2, 0)]])
def test_uninformative_labels_drop_no_documents(spark, labels):
    docs = create_partitioned_df(spark, [(1, "blorf"), (2, None), (3, "calm")])
    model = train_severity_model(
        docs, create_partitioned_df(spark, labels, LABELS_SCHEMA), toxic_grades=3
    )
    assert drop_toxic(docs, model).count() == 3
