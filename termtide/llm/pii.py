"""Detect and redact PII by classifying candidate spans with boosted trees.

Validated matches of the strict patterns are always redacted. Loose patterns generate additional,
overlapping candidates, which are scored on format and context and redacted if their calibrated
probability meets the threshold for their kind. Detection runs map-side, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.llm.batches import chunked_udf
from termtide.llm.boosting import (
    BoostedTrees,
    fit_boosted_trees,
    fit_calibration,
    sigmoid,
)
from termtide.llm.columns import text_or_empty, with_derived_columns
from termtide.llm.pii_candidates import (
    KINDS,
    Span,
    find_base_spans,
    find_candidate_spans,
    extract_span_features,
)

_FINDINGS_DDL = (
    "struct<pii array<struct<kind string, start int, end int, probability double, base boolean>>,"
    " redacted string>"
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "probability": pa.float64(),
        "base": pa.bool_(),
    }
)
_FINDINGS_TYPE = pa.struct({"pii": pa.list_(_SPAN_TYPE), "redacted": pa.string()})

_CANDIDATE_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with a calibration slope and intercept, and a decision threshold per kind."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: Mapping[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        slope, intercept = self.calibration
        return sigmoid(slope * self.trees.margins(features) + intercept)


def fit_pii_model(
    labelled: DataFrame, min_precision: float = 0.98, max_candidates: int = 50_000
) -> PiiModel:
    """Fit a model on rows of ``text`` and ground-truth ``spans``, each a ``(kind, start, end)``.

    Executors generate candidates and extract features. A hash-based sample of at most
    ``max_candidates`` is collected to the driver and split 75/25 by text into training and
    calibration sets. Each kind's threshold is the lowest value, starting at 0.5, that achieves
    ``min_precision`` on the calibration set.
    """

    def featurize_batches(batches):
        for batch in batches:
            for row in batch.to_pylist():
                true_spans = {Span(**span) for span in row["spans"] or () if span}
                if spans := find_candidate_spans(row["text"]):
                    yield pa.record_batch(
                        {
                            "draw": [row["draw"]] * len(spans),
                            "kind": [span.kind for span in spans],
                            "label": [float(span in true_spans) for span in spans],
                            "features": list(
                                _build_feature_matrix(
                                    [(row["text"], span) for span in spans]
                                )
                            ),
                        }
                    )

    texts = labelled.select(
        text_or_empty("text").alias("text"), "spans", F.xxhash64("text").alias("draw")
    )
    schema = "draw bigint, kind string, label double, features array<double>"
    candidates = texts.mapInArrow(featurize_batches, schema)
    sample = (
        candidates.orderBy("draw", "features", "label").limit(max_candidates).toArrow()
    )
    kinds = sample["kind"].to_numpy()
    labels = sample["label"].to_numpy()
    held_out = sample["draw"].to_numpy() % 4 == 0
    if len(set(labels[held_out])) < 2 or len(set(labels[~held_out])) < 2:
        raise ValueError(
            "the labelled texts must hold both personal and harmless candidates"
        )
    features = np.stack(sample["features"].to_numpy())

    trees = fit_boosted_trees(features[~held_out], labels[~held_out])
    calibration = fit_calibration(trees.margins(features[held_out]), labels[held_out])
    probabilities = PiiModel(trees, calibration, {}).probabilities(features)
    thresholds = {
        kind: _select_threshold(probabilities[mask], labels[mask], min_precision)
        for kind in KINDS
        for mask in [held_out & (kinds == kind)]
    }
    return PiiModel(trees, calibration, thresholds)


def redact_pii(docs: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """Add ``pii`` (the spans detected in the full text) and ``redacted`` (the masked text).

    Each span is ``(kind, start, end, probability, base)``, with end-exclusive code point offsets.
    Spans are sorted by start, then in ``KINDS`` order. Base spans have probability one and may
    overlap. A candidate is added if it covers new characters and overlaps no higher-probability
    selected candidate; ties go to the earliest. Each run of overlapping spans is replaced by one
    tag, such as ``[EMAIL]``. Text without spans, including null and empty text, is unchanged.
    """

    def build_output_columns(findings: Column) -> dict[str, Column]:
        return {
            "pii": findings["pii"],
            "redacted": F.coalesce(findings["redacted"], F.col(text)),
        }

    detect_udf = chunked_udf(
        lambda texts: _detect_pii(texts.to_pylist(), model), _FINDINGS_DDL
    )
    return with_derived_columns(
        docs, detect_udf(F.make_valid_utf8(text_or_empty(text))), build_output_columns
    )


def _build_feature_matrix(candidates: list[tuple[str, Span]]) -> np.ndarray:
    return np.array(
        [extract_span_features(text, span) for text, span in candidates], np.float64
    )


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        selected_labels = labels[probabilities >= threshold]
        if selected_labels.sum() >= min_precision * len(selected_labels):
            return float(threshold)
    return 1.0


def _detect_pii(texts: list[str], model: PiiModel) -> pa.Array:
    accepted: list[list[tuple[float, Span]]] = [[] for _ in texts]
    candidates = (
        (row, span)
        for row, text in enumerate(texts)
        for span in find_candidate_spans(text)
    )
    while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
        probabilities = model.probabilities(
            _build_feature_matrix([(texts[row], span) for row, span in batch])
        )
        for (row, span), probability in zip(batch, probabilities.tolist()):
            if probability >= model.thresholds[span.kind]:
                accepted[row].append((probability, span))

    findings = []
    for text, scored_spans in zip(texts, accepted):
        spans = _select_spans(text, scored_spans)
        findings.append(
            {"pii": spans, "redacted": _redact_spans(text, spans) if spans else None}
        )
    return pa.array(findings, _FINDINGS_TYPE)


def _select_spans(text: str, scored_spans: list[tuple[float, Span]]) -> list[tuple]:
    uncovered = b"\0"
    base_marker = b"\1"
    model_marker = b"\2"
    selected, coverage = [], bytearray(len(text))
    for span in find_base_spans(text):
        selected.append((*span, 1.0, True))
        coverage[span.start : span.end] = base_marker * (span.end - span.start)
    for probability, span in sorted(
        scored_spans, key=lambda pair: (-pair[0], pair[1].start)
    ):
        span_coverage = coverage[span.start : span.end]
        if uncovered in span_coverage and model_marker not in span_coverage:
            selected.append((*span, probability, False))
            coverage[span.start : span.end] = model_marker * len(span_coverage)
    return sorted(selected, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _redact_spans(text: str, spans: list[tuple]) -> str:
    segments, offset = [], 0
    for kind, start, end, *_ in spans:
        if start >= offset:
            segments += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*segments, text[offset:]])
