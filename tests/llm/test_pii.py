"""Test PII patterns against reference regexes, and the CRF against brute force and held-out text.

All names, addresses, numbers and credentials here are synthetic test data.
"""

import hashlib
import math
import random
import re
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_partitioned_df,
    get_executed_plan,
    with_conflicting_columns,
)
from vitrina.llm import queries
from vitrina.llm.pii.detection import (
    load_default_model,
    find_personal_data,
    redact_personal_data,
    train_model,
)
from vitrina.llm.pii.examples import generate_synthetic_examples
from vitrina.llm.pii.patterns import find_pattern_spans
from vitrina.llm.pii.segments import SLOT_BITS, Features
from vitrina.llm.pii.semi_crf import IMPOSSIBLE_SCORE, SemiCrf
from vitrina.llm.pii.tokens import MAX_TOKENS, Tokens
from vitrina.llm.pii.training import compute_expectations


def digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(text):
    weighted = (digit * (1 + pos % 2) for pos, digit in enumerate(digits(text)[::-1]))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= len(digits(text)) <= 15),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def score_all_segments(model, text):
    """Return segment scores indexed by last token, length and label, plus a segment-to-span mapper."""
    tokens = Tokens([text])
    features = Features(tokens, model.vocabulary)
    inner = tokens.inner
    last, lookback = np.indices((len(inner), MAX_TOKENS)).reshape(2, -1)
    scores = np.full(
        (len(inner) + 1, MAX_TOKENS, len(model.kinds) + 1), IMPOSSIBLE_SCORE, np.float32
    )
    scores[:, 0, 0] = 0
    scores[:-1, :, 1:] = model.token_scores(features, inner).ending_at(
        np.arange(len(inner))
    )
    span_features = features.of_spans(inner.start + last - lookback, inner.start + last)
    scores[last, lookback, 1:] += model.span_scores(span_features)
    starts, ends = (
        offsets[inner.start :] - tokens.text_starts[0]
        for offsets in (tokens.starts, tokens.ends)
    )
    return scores, lambda first, last, label: (
        model.kinds[label - 1],
        starts[first],
        ends[last],
    )


def reference_viterbi(model, text):
    scores, to_span = score_all_segments(model, text)
    start_scores = [model.transitions[0].astype(float)]
    backpointers = []
    for step in scores:
        end_scores = (
            np.array(start_scores[: -MAX_TOKENS - 1 : -1]) + step[: len(start_scores)]
        )
        next_scores = end_scores.max(axis=0)[:, None] + model.transitions
        backpointers.append((end_scores.argmax(axis=0), next_scores.argmax(axis=0)))
        start_scores.append(next_scores.max(axis=0))
    spans, last, label = [], len(scores) - 1, 0
    while last >= 0:
        first = last - backpointers[last][0][label]
        spans += [to_span(first, last, label)] if label else []
        last = first - 1
        label = backpointers[first - 1][1][label]
    return spans[::-1]


def test_patterns_match_reference_regexes():
    rng, seen_kinds = random.Random(0), set()
    fragments = [
        *"@@...+ -_(é",
        "a",
        "b.c",
        "0",
        "1.2",
        "255",
        "0256",
        ".7",
        "+49",
        "4111",
        "11111111",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        expected = reference_spans(text)
        assert find_pattern_spans(text) == expected, text
        seen_kinds |= {kind for kind, *_ in expected}
    assert seen_kinds == set(REFERENCE_PATTERNS)


def test_patterns_scan_repeated_characters_in_linear_time():
    start_time = time.process_time()
    assert (
        find_pattern_spans("a" * 300_000 + "@ " + "1" * 300_000 + " +1" + "(" * 300_000)
        == []
    )
    assert time.process_time() - start_time < 5


def test_dynamic_programming_matches_brute_force():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.3, (2, 1 << SLOT_BITS, 2)).astype(np.float32)
    text = "a 12 Mr b-3"
    transitions = rng.normal(size=(3, 3)).astype(np.float32)
    transitions[0, 0] = 0
    model = SemiCrf(
        ("one", "other"), np.unique(Tokens([text]).hashes), *weights, transitions
    )
    (scores, to_span), n_steps = score_all_segments(model, text), 7

    def enumerate_paths(first, prev_label):
        if first == n_steps:
            yield 0.0, []
        for last in range(first, n_steps):
            for label in np.flatnonzero(scores[last, last - first] > -1e3):
                score = (
                    model.transitions[prev_label, label]
                    + scores[last, last - first, label]
                )
                for suffix_score, segments in enumerate_paths(last + 1, label):
                    yield score + suffix_score, [(first, last, label), *segments]

    paths = list(enumerate_paths(0, 0))
    assert (
        model.find([text])
        == [[to_span(*seg) for seg in max(paths)[1] if seg[2]]]
        != [[]]
    )

    expected = np.zeros(scores.shape)
    for score, segments in paths:
        for first, last, label in segments:
            expected[last, last - first, label] += math.exp(score)
    normalizer = sum(math.exp(score) for score, _ in paths)
    actual = compute_expectations(scores[None], model.transitions)[0][0]
    assert actual == pytest.approx(expected / normalizer, abs=1e-4)


def test_segment_pruning_preserves_viterbi_result():
    text = " ".join(text for text, _ in generate_synthetic_examples(600, seed=5))
    assert len(Tokens([text]).inner) > 10_000
    assert load_default_model().find(["other", text])[1] == reference_viterbi(
        load_default_model(), text
    )


def test_personal_data_query_matches_reference_regexes_and_viterbi(spark, folder_of):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    folder, expected = folder_of("sf0.001"), []
    for doc in pq.read_table(f"{folder}/documents.parquet").to_pylist():
        pattern_spans = reference_spans(doc["text"])
        covered = {pos for _, start, end in pattern_spans for pos in range(start, end)}
        model_spans = [
            s
            for s in reference_viterbi(load_default_model(), doc["text"])
            if set(range(*s[1:])) - covered
        ]
        counts = (
            sum(span[0] == kind for span in pattern_spans)
            for kind in REFERENCE_PATTERNS
        )
        digest = hashlib.sha256(format_spans(pattern_spans).encode()).hexdigest()
        spans = format_spans(
            sorted(pattern_spans + model_spans, key=lambda span: span[1])
        )
        expected.append((doc["doc_id"], *counts, digest, spans))
    assert sorted(queries.personal_data(spark, folder).collect()) == sorted(expected)


def test_exact_match_precision_and_recall_on_held_out_examples():
    texts, gold = zip(*generate_synthetic_examples(1_000, seed=99))
    predicted = load_default_model().find(texts)
    n_correct = sum(
        len(set(actual) & set(expected)) for actual, expected in zip(predicted, gold)
    )
    assert (
        n_correct / sum(map(len, predicted)) > 0.93
        and n_correct / sum(map(len, gold)) > 0.93
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Yesterday Mrs. Ada Quill opened the gallery.", [("person", "Ada Quill")]),
        (
            "You can reach the office on (212) 555-0187 after nine.",
            [("phone", "(212) 555-0187")],
        ),
        (
            "Just write to ada at example dot org today.",
            [("email", "ada at example dot org")],
        ),
        ("She moved to 41 Larch Street in 2019.", [("address", "41 Larch Street")]),
        (
            "Log in with password=f3a9c0d2e8b7a1 and retry.",
            [("secret", "f3a9c0d2e8b7a1")],
        ),
        ("Her number is 078-05-1120, she said.", [("identity", "078-05-1120")]),
        (
            "Use password=f3a9c0d2e8b7a1 Then it all works as well as ever",
            [("secret", "f3a9c0d2e8b7a1")],
        ),
        ("Please contact John Smith", [("person", "John Smith")]),
        ("He lives at 221B Baker Street.", [("address", "221B Baker Street")]),
        ("my password is hunter2", [("secret", "hunter2")]),
        ("Ring me on 020 7946 0958", [("phone", "020 7946 0958")]),
        ("MS Word is an editor", []),
        ("Windows build 10.0.19041.1 is out", []),
        ("Title\n" + "-" * 40 + "\n" + "at " * 40, []),
        ("Licensed under the Apache License, Version 2.0.", []),
        ("On 2024-03-18 at 10:30 we sold 1,250 tickets for $9.50 each.", []),
        ("Copyright (C) 2011 Amber Lantern Society, Inc.", []),
        ('If bit "0x40" is set, try to match "Q2" instead.', []),
        ("The call format(2147483648) gives a string.", []),
        ("The name of the Original Author may not be used.", []),
        ("The name of the game is a well-kept secret. Nobody knows.", []),
    ],
)
def test_detects_expected_spans_in_example_sentences(text, expected):
    (spans,) = load_default_model().find([text])
    assert [(kind, text[start:end]) for kind, start, end in spans] == expected


def test_detects_and_redacts_edge_case_rows_without_truncation(spark):
    long_text = "word " * 200_000 + "7 " * 6_000 + "then Dr. Ada Quill"
    mixed = "😀 1.2.3.4@a.bc or call 212-555-0187"
    rows = [
        (1, None),
        (2, ""),
        (None, mixed),
        (None, mixed),
        (3, long_text),
        (4, "nothing here"),
    ]
    docs = with_conflicting_columns(
        create_partitioned_df(spark, rows, partitions=1), "spans"
    )

    detected = find_personal_data(docs, load_default_model())
    spans = [list(map(tuple, row.spans)) for row in detected.collect()]
    expected = [("email", 2, 14, True), ("ip", 2, 9, True), ("phone", 23, 35, False)]
    assert spans[:4] == [[], [], expected, expected] and spans[5] == []
    assert spans[4][-1] == ("person", len(long_text) - 9, len(long_text), False)
    assert "Exchange" not in get_executed_plan(detected)

    redacted = redact_personal_data(docs, load_default_model()).collect()
    assert [row.text for row in redacted[:3]] == [
        None,
        "",
        "😀 [EMAIL] or call [PHONE]",
    ]
    assert (
        redacted[4].text.endswith("then Dr. [PERSON]")
        and redacted[5].text == "nothing here"
    )
    assert_conflicting_columns_preserved(redacted)
    assert (
        find_personal_data(
            create_partitioned_df(spark, []), load_default_model()
        ).collect()
        == []
    )


def test_model_learns_new_entity_type_from_annotated_rows(spark):
    rng = random.Random(0)
    rows = [
        (f"see badge K-{rng.randint(100, 999)} now", [("badge", 10, 15)])
        for _ in range(150)
    ]
    rows += [(f"see page {rng.randint(100, 999)} now", None) for _ in range(150)]
    rows += [(None, []), ("see 1", [None, ("badge", None, 2)])]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = train_model(create_partitioned_df(spark, rows, schema), max_rows=250)
    restored_model = SemiCrf.from_bytes(model.to_bytes())
    assert restored_model.find(["page 12, badge K-777."]) == [[("badge", 15, 20)]]
    assert train_model(create_partitioned_df(spark, [], schema)).find(
        ["badge K-777"]
    ) == [[]]
