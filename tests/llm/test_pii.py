"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termtide.llm import pii, queries
from termtide.llm.boosting import fit_boosted_trees, fit_calibration, sigmoid
from termtide.llm.pii_candidates import (
    BASE_KINDS,
    find_base_spans,
    find_candidate_spans,
    extract_span_features,
)
from termtide.llm.pii_examples import LABELLED_SCHEMA, generate_labelled_examples
from tests.llm.support import (
    assert_clashing_columns_survive,
    documents,
    make_text,
    write_dataset,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a_@@..+-( )é🙂\n07",
    "1.2",
    "256",
    "0000",
    "x.y",
    "4111111111111111",
    "+1 555",
    "::",
    "AB12",
]


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        valid_by_kind = {
            "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }
        return valid_by_kind.get(kind, True)

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model(spark) -> pii.PiiModel:
    return pii.fit_pii_model(generate_labelled_examples(spark))


def redacted(spark, model, texts) -> list[str]:
    return [
        row.redacted
        for row in sorted(pii.redact_pii(documents(spark, texts), model).collect())
    ]


@settings(max_examples=1_500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert find_base_spans(text) == reference_spans(text)
    assert (
        len(
            {
                len(extract_span_features(text, span))
                for span in find_candidate_spans(text)
            }
        )
        <= 1
    )


def test_boosted_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.random((12_000, 4))
    probabilities = np.where((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6), 0.9, 0.2)
    labels = (rng.random(len(features)) < probabilities).astype(float)
    trees = fit_boosted_trees(features[:6_000], labels[:6_000], trees=20, depth=3)
    slope, intercept = fit_calibration(
        trees.margins(features[6_000:9_000]), labels[6_000:9_000]
    )
    predicted = sigmoid(slope * trees.margins(features[9_000:]) + intercept)
    assert np.abs(predicted - probabilities[9_000:]).mean() < 0.05


def test_high_precision_and_recall_on_held_out_examples(spark, model):
    rows = pii.redact_pii(
        generate_labelled_examples(spark, 3_000, seed=1), model
    ).collect()
    true_spans = [(row, span) for row in rows for span in row.spans]
    is_detected = [
        any(p.start <= s.start and s.end <= p.end for p in row.pii)
        for row, s in true_spans
    ]
    is_true_positive = [
        bool(row.spans) for row in rows for span in row.pii if not span.base
    ]
    assert np.mean(is_detected) > 0.97
    assert len(is_true_positive) > 500 and np.mean(is_true_positive) > 0.97


def test_non_strict_matches_are_classified_by_format_and_context(spark, model):
    redactions = {
        "Write to jo.doe [at] example [dot] org today": "Write to [EMAIL] today",
        "Ring (415) 555-0132 after six": "Ring [PHONE] after six",
        "Use +1 (415) 555-0132 4111111111111111 now": "Use [PHONE] [CARD] now",
        "My mobile is 4155550132, thanks": "My mobile is [PHONE], thanks",
        "Pay to DE89 3704 0044 0532 0130 00 by Monday": "Pay to [IBAN] by Monday",
        "Her SSN is 219-45-6789.": "Her SSN is [SSN].",
        "Seen from 2001:db8:85a3::8a2e twice": "Seen from [IP] twice",
        "My credit card 4111111111111112 was refused": "My credit card [CARD] was refused",
    }
    non_pii = [
        "Your order 4155550132 has shipped",
        "Tracking 4111111111111112 is on its way",
        "It opened on 2021-03-14 at 12:30:05",
        "Run install left-pad@latest first",
        "The war lasted 1939-1945 in all",
        "ISBN 978-3-161-48410-1 is in stock",
    ]
    assert redacted(spark, model, [*redactions, *non_pii]) == [
        *redactions.values(),
        *non_pii,
    ]


def test_overlapping_spans_merge_into_one_placeholder(spark, model):
    assert redacted(spark, model, ["🙂 root@10.0.0.1, a@b.io"]) == [
        "🙂 [EMAIL], [EMAIL]"
    ]


def test_long_and_repetitive_texts_are_fully_scanned_in_linear_time(spark, model):
    prefixes = [fragment * 200_000 for fragment in ("a", "7", "7 ", "+1(", "a.", "a@")]
    texts = [
        f"{prefix} ; jo@example.org" for prefix in (*prefixes, make_text(200_000, 0))
    ]
    assert all(text.endswith(" ; [EMAIL]") for text in redacted(spark, model, texts))


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = [(None, None), (1, ""), (2, "a@b.io"), (2, "a@b.io")]
    docs = with_clashing_columns(table(spark, rows, "doc_id bigint, text string"))
    result = pii.redact_pii(pii.redact_pii(docs, model), model)
    assert_same_rows(
        result.select("redacted"), [(None,), ("",), ("[EMAIL]",), ("[EMAIL]",)]
    )
    assert_clashing_columns_survive(result)
    assert pii.redact_pii(documents(spark, []), model).collect() == []


def test_training_requires_positive_and_negative_examples(spark):
    with pytest.raises(ValueError, match="both personal and harmless"):
        pii.fit_pii_model(
            table(spark, [(None, None), ("call 4155550132", [])], LABELLED_SCHEMA)
        )


def test_query_reports_base_spans_and_includes_them_in_full_span_list(spark, tmp_path):
    rng = Random(3)
    texts = [
        None,
        "",
        *["".join(rng.choices(TEXT_FRAGMENTS, k=60)) for _ in range(300)],
    ]
    result = queries.personal_data_spans(
        spark, write_dataset(documents(spark, texts), tmp_path)
    )
    for text, row in zip(texts, sorted(result.collect()), strict=True):
        spans = sorted(reference_spans(text or ""), key=lambda span: span[1])
        serialized = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized
