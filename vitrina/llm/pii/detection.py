"""PII detection and redaction for a DataFrame of documents. Nothing here shuffles the documents."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from vitrina.llm.pii.patterns import Span, find_pattern_spans
from vitrina.llm.pii.semi_crf import SemiCrf
from vitrina.llm.pii.training import fit
from vitrina.llm.tasks import map_texts

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
DEFAULT_MODEL_FILE = Path(__file__).with_name("default_model.npz")

# Every pattern needs one of these characters to match.
_PATTERN_PREFILTER = "[0-9@]"

Finding = tuple[str, int, int, bool]


@cache
def load_default_model() -> SemiCrf:
    """Load the bundled model of common PII formats, trained by ``python -m vitrina.llm.pii``.

    Its entity kinds are email, ip, card, phone, person, address, identity, account and secret.
    """
    return SemiCrf.from_bytes(DEFAULT_MODEL_FILE.read_bytes())


def train_model(annotated: DataFrame, *, max_rows: int = 20_000) -> SemiCrf:
    """Train on sentences with a ``text`` and its ``spans`` (``kind``, ``start`` and ``end``).

    At most ``max_rows`` rows are sampled, by hash. Rows with null text and spans with a null field
    are ignored, and null ``spans`` are treated as empty. Serialise the model with ``to_bytes``.
    """
    rows = annotated.select("text", "spans").filter("text IS NOT NULL")
    sample = rows.orderBy(F.xxhash64("text", "spans")).limit(max_rows).collect()
    return fit((row.text, _drop_incomplete_spans(row.spans)) for row in sample)


def find_personal_data(docs: DataFrame, model: SemiCrf) -> DataFrame:
    """Add a ``spans`` column with the PII found in ``text``, ordered by start offset.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Pattern matches
    (``by_pattern``) are always kept, and the model adds every span that they do not fully cover.

    Texts are never truncated, and a null or empty text has no spans. Among spans with the same
    start, pattern matches come first, in the order email, ip, card, phone. Duplicate rows get the
    same spans, empty input gives empty output, and an existing ``spans`` column is overwritten.
    """
    return docs.withColumn(
        "spans",
        map_texts(F.col("text"), lambda texts: _find(texts, model), SPANS_SCHEMA),
    )


def redact_personal_data(docs: DataFrame, model: SemiCrf) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null texts and texts without PII
    are left unchanged.
    """

    def redact(texts: pa.Array) -> list[str]:
        return list(map(_mask_text, texts.to_pylist(), _find(texts, model)))

    text = F.col("text")
    return docs.withColumn(
        "text", F.when(text.isNotNull(), map_texts(text, redact, "string"))
    )


def _drop_incomplete_spans(span_rows: list[Row | None] | None) -> list[Span]:
    spans = (Span(row.kind, row.start, row.end) for row in span_rows or [] if row)
    return [span for span in spans if None not in span]


def _find(texts: pa.Array, model: SemiCrf) -> list[list[Finding]]:
    text_list, findings = texts.to_pylist(), []
    prefilter_mask = pc.match_substring_regex(texts, _PATTERN_PREFILTER).to_pylist()
    for text, may_match, predicted in zip(
        text_list, prefilter_mask, model.find(text_list)
    ):
        matches, covered = find_pattern_spans(text) if may_match else [], bytearray(
            len(text)
        )
        for span in matches:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        text_findings = [(*span, True) for span in matches]
        text_findings += [
            (*span, False) for span in predicted if 0 in covered[span.start : span.end]
        ]
        findings.append(sorted(text_findings, key=lambda finding: finding[1]))
    return findings


def _mask_text(text: str, findings: Sequence[Finding]) -> str:
    segments, cursor = [], 0
    for kind, start, end, _ in findings:
        if start >= cursor:
            segments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])
