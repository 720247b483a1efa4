"""Train a toxicity severity model on labelled documents and score a corpus with it.

Spark counts all terms in the training documents by grade and keeps those significantly associated
with either toxic or non-toxic documents. Only these features are collected to the driver for
fitting, where L1 regularization selects among them. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.columns import nest_columns, unnest_columns
from vitrina.llm.jaccard.sets import Similarity
from vitrina.llm.tasks import (
    Columns,
    map_batches,
    map_texts,
    find_sorted_matches,
    iter_text_slices,
)
from vitrina.llm.toxicity.ordinal import OrdinalRegression, SparseRows, fit
from vitrina.llm.toxicity.terms import Terms
from vitrina.operators.running import with_running_aggregates
from vitrina.operators.skew import broadcast_if_small
from vitrina.sources.scratch import Save, scratch_tables

# Minimum G-test statistic for a term to be a candidate feature (p = 0.001).
_MIN_EVIDENCE = 10.8
_L1_PENALTY = 0.5
# Passages are sliding windows of up to this many words, with 50% overlap.
_PASSAGE_WORDS = 250
_SKETCH_SHINGLES = 2


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal regression over the selected ``terms``, stored as hashes in ascending order."""

    terms: np.ndarray
    regression: OrdinalRegression

    def exceedance(self, text: Column) -> Column:
        """Return the probability that ``text`` exceeds each grade except the highest.

        A text's score is the maximum over the full text and each of its passages.
        """

        def predict(texts: pa.Array) -> list[list[float]]:
            occurrences = _TermOccurrences(texts, self.terms)
            weights = self.regression.weights
            passage_features, offsets = occurrences.by_passage()
            max_passage_scores = np.maximum.reduceat(
                passage_features.times(weights), offsets
            )
            scores = np.maximum(
                max_passage_scores, occurrences.by_text().times(weights)
            )
            return self.regression.exceedance(scores).tolist()

        return map_texts(text, predict, "array<double>")


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    toxic_grades: int | None = None,
    max_rows: int = 50_000,
    max_cells: int = 10_000_000,
) -> SeverityModel:
    """Train a model from ``labels``, which has ``doc_id`` and ``grade`` (0 for non-toxic texts).

    At most ``max_rows`` labelled documents are sampled by hash. The sample is further limited to
    ``max_cells`` non-zero feature values in total, at 12 bytes each. For binary labels,
    ``toxic_grades`` splits the toxic documents into that many equal-sized grades, based on their
    density of terms associated with toxicity.

    Null or negative labels and labels with no matching document are ignored. A document with
    multiple labels gets the highest, and duplicate texts count once. If no term discriminates
    between toxic and non-toxic examples, e.g. when either class is missing, the model predicts
    non-toxic for every text.
    """
    valid_labels = (
        labels.filter("grade >= 0")
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    with scratch_tables(docs.sparkSession, "toxicity") as save:
        sample = save(
            matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
        )
        labelled = docs.select("doc_id", "text").join(
            broadcast_if_small(sample, max_rows), "doc_id"
        )
        examples = save(_deduplicate_texts(labelled))
        terms = _select_significant_terms(save(_compute_document_frequencies(examples)))
        features, grades = _collect_training_data(examples, terms, max_cells, save)

    if len(terms) == 0 or not grades.any():
        return SeverityModel(
            terms[:0], OrdinalRegression(np.empty(0), np.array([np.inf]))
        )
    if toxic_grades is not None:
        grades = _assign_grades_by_score(features, grades > 0, toxic_grades)
    fitted = fit(features, grades, _L1_PENALTY)
    active = np.flatnonzero(fitted.weights)
    return SeverityModel(
        terms[active], OrdinalRegression(fitted.weights[active], fitted.thresholds)
    )


def score_severity(
    docs: DataFrame, model: SeverityModel, *, cutoff: float = 0.5
) -> DataFrame:
    """Add ``severity``, ``grade``, ``toxic_probability`` and ``toxic`` columns to ``docs``.

    ``severity`` is the expected grade and ``grade`` is the median. A document is ``toxic`` if the
    probability of a grade above 0 is strictly greater than ``cutoff``.

    Texts are never truncated, and surrounding non-toxic text cannot mask a toxic 250-word passage.
    Null text is scored as empty. Duplicate rows get the same scores, empty input gives empty
    output, and existing columns with these four names are overwritten.
    """
    scored = nest_columns(docs, above=model.exceedance(F.col("text"))).withColumns(
        {
            "severity": F.expr("aggregate(above, 0D, (total, each) -> total + each)"),
            "grade": F.expr("size(filter(above, each -> each > 0.5))"),
            "toxic_probability": F.col("above")[0],
            "toxic": F.col("above")[0] > cutoff,
        }
    )
    return unnest_columns(scored, "severity", "grade", "toxic_probability", "toxic")


def drop_toxic(
    docs: DataFrame, model: SeverityModel, *, cutoff: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_severity`` flags as toxic, leaving the rest unchanged."""
    return docs.filter(model.exceedance(F.col("text"))[0] <= cutoff)


def _deduplicate_texts(labelled: DataFrame) -> DataFrame:
    """Keep one ``text`` per ``grade`` and ``sketch``.

    Exact duplicates and most near-duplicates share a sketch. Without deduplication, every word of
    a heavily duplicated toxic text would appear to predict toxicity.
    """

    def compute_sketches(texts: pa.Array) -> list[int]:
        shingle_sets = map(Similarity().shingles, texts.cast(pa.binary()).to_pylist())
        return [
            int(shingles[:_SKETCH_SHINGLES].sum()) >> 1 for shingles in shingle_sets
        ]

    sketched = labelled.withColumn(
        "sketch", map_texts(F.col("text"), compute_sketches, "long")
    )
    return sketched.groupBy("sketch", "grade").agg(
        F.expr("coalesce(max(text), '') AS text")
    )


class _TermOccurrences:
    """Occurrences of ``terms`` in a batch of texts.

    Each feature is the square root of a term's density, damped for short texts.
    """

    def __init__(self, texts: pa.Array, terms: np.ndarray):
        tokenized = Terms(texts)
        word_ids = []
        columns = []
        for term_word_ids, hashes in tokenized:
            matches, term_indices = find_sorted_matches(terms, hashes)
            word_ids.append(term_word_ids[matches])
            columns.append(term_indices)
        word_ids = np.concatenate(word_ids)
        self._columns = np.concatenate(columns)
        self._n_words = tokenized.n_words
        self._n_terms = len(terms)
        self._rows = tokenized.rows[word_ids]
        self._places = (
            word_ids - (np.cumsum(tokenized.n_words) - tokenized.n_words)[self._rows]
        )

    def by_text(self) -> SparseRows:
        return self._densities(self._rows, self._columns, self._n_words)

    def by_passage(self) -> tuple[SparseRows, np.ndarray]:
        """Return one feature row per passage, and the row index of each text's first passage."""
        stride = _PASSAGE_WORDS // 2
        n_passages = np.maximum((self._n_words - 1) // stride, 1)
        offsets = np.cumsum(n_passages) - n_passages
        local_ids = self._places // stride - [[0], [1]]
        half, hit = np.nonzero((local_ids >= 0) & (local_ids < n_passages[self._rows]))
        n_words = np.repeat(np.minimum(self._n_words, _PASSAGE_WORDS), n_passages)
        passage_ids = offsets[self._rows[hit]] + local_ids[half, hit]
        return self._densities(passage_ids, self._columns[hit], n_words), offsets

    def _densities(
        self, rows: np.ndarray, columns: np.ndarray, n_words: np.ndarray
    ) -> SparseRows:
        flat_indices, counts = np.unique(
            rows * self._n_terms + columns, return_counts=True
        )
        rows, columns = np.divmod(flat_indices, self._n_terms)
        values = np.sqrt(counts * _PASSAGE_WORDS / (n_words[rows] + _PASSAGE_WORDS))
        return SparseRows(rows, columns, values, (len(n_words), self._n_terms))


def _compute_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the documents containing each ``term``: in total (``n``) and toxic (``n_toxic``)."""

    def count_terms(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in iter_text_slices(batch["text"]):
            yield _count_batch_terms(
                batch["text"][chunk], batch["grade"][chunk].to_numpy() > 0
            )

    counts = map_batches(
        examples.select("text", "grade"), count_terms, "term long, n long, n_toxic long"
    )
    return counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
    )


def _count_batch_terms(texts: pa.Array, is_toxic: np.ndarray) -> Columns:
    tokenized = Terms(texts)
    word_ids, hashes = map(np.concatenate, zip(*tokenized))
    terms, term_ids = np.unique(hashes.view(np.int64), return_inverse=True)
    flat_indices = np.sort(term_ids * len(texts) + tokenized.rows[word_ids])
    term_ids, rows = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(texts)
    )
    return (
        terms,
        np.bincount(term_ids),
        np.bincount(term_ids[is_toxic[rows]], minlength=len(terms)),
    )


def _select_significant_terms(counts: DataFrame) -> np.ndarray:
    """Select terms significantly over- or under-represented in toxic documents, using a G-test."""
    base_rate = counts.agg(F.try_divide(F.sum("n_toxic"), F.sum("n"))).first()[0] or 0.0

    def g_component(observed: Column, expected: Column) -> Column:
        return F.coalesce(
            observed * F.log(F.try_divide(observed, expected)), F.lit(0.0)
        )

    n, n_toxic = F.col("n"), F.col("n_toxic")
    g_stat = 2 * (
        g_component(n_toxic, n * base_rate)
        + g_component(n - n_toxic, n * (1 - base_rate))
    )
    significant = counts.filter(g_stat >= _MIN_EVIDENCE).select("term").toArrow()
    return np.sort(significant["term"].to_numpy().view(np.uint64))


def _collect_training_data(
    examples: DataFrame, terms: np.ndarray, max_cells: int, save: Save
) -> tuple[SparseRows, np.ndarray]:
    """Collect the examples' features and grades in an order independent of partitioning."""

    def featurize(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in iter_text_slices(batch["text"]):
            matrix = _TermOccurrences(batch["text"][chunk], terms).by_text()
            offsets = np.searchsorted(
                matrix.rows, np.arange(matrix.shape[0] + 1)
            ).astype(np.int32)
            list_arrays = (
                pa.ListArray.from_arrays(offsets, data)
                for data in (matrix.columns, matrix.values)
            )
            yield batch["sketch"][chunk], batch["grade"][chunk], *list_arrays

    schema = "sketch long, grade int, columns array<int>, values array<double>"
    features = save(
        map_batches(examples, featurize, schema).withColumn("sample", F.lit(0))
    )
    if (features.agg(F.sum(F.size("columns"))).first()[0] or 0) > max_cells:
        features = with_running_aggregates(
            features, ["sample"], ["sketch", "grade"], used=(F.sum, "size(columns)")
        )
        features = features.filter(f"coalesce(used, 0) + size(columns) <= {max_cells}")
    table = features.toArrow().sort_by(
        [("sketch", "ascending"), ("grade", "ascending")]
    )
    table = table.combine_chunks()
    rows = pc.list_parent_indices(table["columns"]).to_numpy()
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    return (
        SparseRows(rows, columns, values, (len(table), len(terms))),
        table["grade"].to_numpy(),
    )


def _assign_grades_by_score(
    features: SparseRows, is_toxic: np.ndarray, n_grades: int
) -> np.ndarray:
    """Bucket the toxic rows into grades by quantiles of a binary classifier's score."""
    scores = features.times(fit(features, is_toxic.astype(int), _L1_PENALTY).weights)
    bin_edges = np.quantile(scores[is_toxic], np.arange(1, n_grades) / n_grades)
    return np.where(is_toxic, 1 + np.searchsorted(bin_edges, scores), 0)
