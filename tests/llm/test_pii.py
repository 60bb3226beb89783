"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    INVALID_UTF8_SQL,
    collect_by_id,
    sort_rows,
    create_documents_df,
    table,
)
from tillhouse.llm.pii.boosting import (
    fit_platt,
    fit_trees,
    margin_column,
    predict_margins,
    sigmoid,
)
from tillhouse.llm.pii.candidates import find_candidates
from tillhouse.llm.pii.detection import (
    find_personal_data,
    fit_span_model,
    find_threshold_for_precision,
    redact,
)
from tillhouse.llm.pii.examples import generate_synthetic_examples
from tillhouse.session import create_small_df

SENTENCES = {
    "😀 Write to a.b@mail.example, or call (202) 555-0143.": [
        "a.b@mail.example",
        "(202) 555-0143",
    ],
    "Call +1 (202) 555-0143 from 192.0.2.7": ["+1 (202) 555-0143", "192.0.2.7"],
    "Paid with 4111 1111 1111 1111 today": ["4111 1111 1111 1111"],
    "It is fern [at] moss [dot] org now": ["fern [at] moss [dot] org"],
    "phone: 2025550143 and order: 2025550144": ["2025550143"],
    "born on 03/04/1985, published 03/04/2015": ["03/04/1985"],
    'token = "0a1b2c3d4e5f60718293a4b5" in commit 9f8e7d6c5b4a': [
        "0a1b2c3d4e5f60718293a4b5"
    ],
    "In 1990-1995 some 12.500.000 people met at 10:30:15": [],
}


def is_luhn_valid(digits):
    values = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def reference_pii_spans(text):
    def get_digits(value):
        return re.findall("[0-9]", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 14 <= len(get_digits(v)) <= 19 and is_luhn_valid(get_digits(v)),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 10 <= len(get_digits(v)) <= 15),
    }
    return sorted(
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


TEXT_FRAGMENTS = [
    *"@._+- (é1",
    *"a@b.c @d.e 1.2 .0255 .256 4111111111111111 55501".split(),
    " " * 150,
]


@settings(max_examples=2_000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_certain_candidates_match_reference_spans(text):
    assert [
        span[:3] for span in find_candidates(text) if span.certain
    ] == reference_pii_spans(text)


def test_candidate_search_is_linear_on_long_repetitive_input():
    for fragment in ("a", "1", "1.", "1 ", "+1", "a at ", "@", "a1-"):
        candidates = find_candidates(fragment * 100_000 + " dot a@b.example")
        assert sum(span.certain and span.kind == "email" for span in candidates) == 1


def test_detects_pii_by_format_and_context(spark, model):
    texts = [*SENTENCES, *EDGE_CASE_TEXTS]
    detections = collect_by_id(
        find_personal_data(create_documents_df(spark, texts), model)
    )
    values = {
        text: [text[s.start : s.end] for s in detections[n].spans]
        for n, text in enumerate(texts)
    }
    assert values == SENTENCES | {text: [] for text in EDGE_CASE_TEXTS}


def test_detects_full_span_of_long_secrets_and_mixed_case_emails(spark, model):
    values = [
        "0a1b2c3d4e5f6071" * 8,
        "ghp_" + "aB3x" * 50,
        "jane [At] example [Dot] com",
    ]
    texts = [f"token = {values[0]}", f"use {values[1]} here", f"It is {values[2]} now"]
    detections = collect_by_id(
        find_personal_data(create_documents_df(spark, texts), model)
    )
    assert [
        text[s.start : s.end]
        for n, text in enumerate(texts)
        for s in detections[n].spans
    ] == values


def test_secret_candidates_span_full_token_regardless_of_digit_position():
    for token in ("x" * 500 + "1" + "y" * 500, "1-" * 100_000 + "a", "AKIA-" * 100_000):
        assert (4, 4 + len(token), "secret", False) in find_candidates(
            f"key {token} end"
        )


@pytest.mark.parametrize(
    "at", [" [At] ", "(aT)", "{AT}", "[at)", " At ", " at ", " @ "]
)
@pytest.mark.parametrize("dot", [" [Dot] ", "{dot}", " Dot ", "."])
def test_obfuscated_emails_are_candidates(at, dot):
    address = f"jane{at}example{dot}com"
    assert (0, len(address), "email", False) in find_candidates(address)


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(spark, 2_000, seed=1).collect()
    detections = collect_by_id(
        find_personal_data(
            create_documents_df(spark, [row.text for row in examples]), model
        )
    )
    expected = {(n, *span) for n, row in enumerate(examples) for span in row.spans}
    predicted = {(n, *span[:3]) for n, row in detections.items() for span in row.spans}
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_redaction_masks_all_spans_and_preserves_duplicates_and_nulls(spark, model):
    rows = [
        (1, "😀 a@b.example!"),
        (1, "😀 a@b.example!"),
        (None, "192.0.2.7@b.example"),
        (1, None),
    ]
    documents_df = table(spark, rows)
    redacted_df = redact(documents_df, find_personal_data(documents_df, model))
    expected = [
        (1, "😀 [EMAIL]!"),
        (1, "😀 [EMAIL]!"),
        (None, "[EMAIL][IP]"),
        (1, None),
    ]
    assert redacted_df.columns == documents_df.columns
    assert sort_rows(redacted_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_empty_tables(spark, model):
    assert find_personal_data(table(spark, []), model).isEmpty()
    with pytest.raises(ValueError, match="too few"):
        fit_span_model(generate_synthetic_examples(spark, 0))


def test_redaction_offsets_are_correct_after_invalid_utf8(spark, model):
    documents_df = spark.range(1).selectExpr(
        "id AS doc_id", f"{INVALID_UTF8_SQL} AS text"
    )
    redacted_df = redact(documents_df, find_personal_data(documents_df, model))
    assert redacted_df.first().text == "caf\ufffd \ufffd! [EMAIL] MIT license"


def test_trees_learn_feature_interaction_and_spark_margins_match_numpy(spark):
    features = np.random.default_rng(0).random((2_000, 3))
    labels = (features[:, 0] > 0.3) != (features[:, 1] > 0.6)
    trees = fit_trees(features[200:], labels[200:], count=20, depth=3)
    margins = predict_margins(trees, features[:200])
    assert np.mean((margins > 0) == labels[:200]) > 0.93
    features_df = create_small_df(
        spark, [[row] for row in features[:200].tolist()], "x array<double>"
    )
    assert np.allclose(
        np.ravel(features_df.select(margin_column(trees, F.col("x"))).collect()),
        margins,
    )


def test_platt_scaling_recovers_parameters_and_threshold_meets_target_precision():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 6, 20_000)
    probs = sigmoid(0.5 * margins - 1)
    labels = rng.random(len(margins)) < probs
    assert fit_platt(margins, labels) == pytest.approx((0.5, -1), abs=0.06)
    threshold = find_threshold_for_precision(probs, labels, 0.9)
    assert (
        labels[probs >= threshold].mean()
        >= 0.9
        > labels[probs >= threshold - 0.01].mean()
    )
    assert find_threshold_for_precision(probs, np.zeros(len(labels), bool), 0.9) > 1
