"""Detect and redact PII using weak supervision, with no labelled training data.

The labelers vote on every candidate span in the corpus, and Spark counts each combination of kind, votes and traits.
There are at most 70,000 combinations regardless of corpus size. Expectation-maximisation estimates each labeler's
reliability from those counts, and its soft labels train the logistic classifier that accepts or rejects each span.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eyescreen.llm.columns import (
    Fields,
    summarize_texts,
    unique_column_name,
    sanitized_text,
    with_fields,
)
from eyescreen.llm.pii_labelers import (
    KINDS,
    LABELERS,
    Candidate,
    Span,
    find_base_spans,
    find_candidate_spans,
    extract_traits,
)
from eyescreen.runtime import broadcast_model

# Priors: the probability that a candidate with no votes is PII, and a labeler's reliability along with its pseudo-count
# in votes. Reliabilities are clipped so that no labeler is treated as worse than chance or as always correct.
_PRIOR_PROBABILITY = 0.3
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.9, 20
_RELIABILITY_RANGE = 0.55, 0.99
_L2_PENALTY = 1.0
_TOLERANCE = 1e-7
_KIND_INDEX = {name: index for index, name in enumerate(KINDS)}
_NUM_TRAITS = len(extract_traits(Candidate("", "", "", "")))
_VOTE_SLICE = slice(1, 1 + len(LABELERS))
_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"


def _logit(prob: np.ndarray | float) -> np.ndarray:
    return np.log(prob / (1 - prob))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _extract_evidence(text: str, span: Span) -> tuple[int, ...]:
    """Return the span's kind index, labeler votes and traits as a flat tuple."""
    candidate = Candidate.of(text, span)
    return (
        _KIND_INDEX[span.kind],
        *(labeler(candidate) for labeler in LABELERS),
        *map(int, extract_traits(candidate)),
    )


def _build_features(evidence: list) -> np.ndarray:
    """Build the feature matrix with one row per candidate: intercept, votes, traits and one-hot encoded kind."""
    rows = np.array(evidence, np.int64).reshape(-1, _VOTE_SLICE.stop + _NUM_TRAITS)
    return np.hstack(
        (np.ones((len(rows), 1)), rows[:, 1:], np.eye(len(KINDS))[rows[:, 0]])
    )


def _posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return _sigmoid(_logit(_PRIOR_PROBABILITY) + votes @ _logit(reliabilities))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's probability of voting correctly, by expectation-maximisation over vote rows and counts.

    Only rows with at least two votes are used, since a single vote gives no evidence about its labeler's reliability.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    while True:
        posteriors = _posteriors(votes, reliabilities)
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        estimates = (expected_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            counts @ np.abs(votes) + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(estimates, *_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            return reliabilities


def _fit_classifier(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft labels by Newton's method with step halving, L2-regularised towards ``prior``."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - labels * logits)
            + _L2_PENALTY * np.sum((weights - prior) ** 2) / 2
        )

    weights = prior
    while True:
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + _L2_PENALTY * (
            weights - prior
        )
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + _L2_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() >= _TOLERANCE and loss(weights - step) >= loss(
            weights
        ):
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            return weights
        weights = weights - step


@dataclass(frozen=True)
class SpanClassifier:
    """A trained PII span classifier: estimated reliabilities by labeler name, and the weights fitted from them."""

    reliabilities: dict[str, float]
    weights: np.ndarray

    def spans(self, text: str) -> list[Span]:
        base_spans = find_base_spans(text)
        candidates = list(find_candidate_spans(text, base_spans))
        if not candidates:
            return base_spans
        logits = (
            _build_features([_extract_evidence(text, span) for span in candidates])
            @ self.weights
        )
        return base_spans + [
            span
            for span, accepted in zip(candidates, logits > 0, strict=True)
            if accepted
        ]


def _count_evidence(batch: pa.RecordBatch) -> Fields:
    texts = batch["text"].to_pylist()
    counts = Counter(
        _extract_evidence(text, span)
        for text in texts
        for span in find_candidate_spans(text, find_base_spans(text))
    )
    return {"evidence": list(counts), "n": list(counts.values())}


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Train on the candidate spans in every ``text``. If there are none, the labelers keep their prior reliability."""
    batch_counts = summarize_texts(
        docs.select(sanitized_text().alias("text")),
        _count_evidence,
        "evidence array<int>, n long",
    )
    rows = sorted(batch_counts.groupBy("evidence").sum("n").collect())
    features = _build_features([evidence for evidence, _ in rows])
    counts = np.array([n for _, n in rows], np.float64)
    votes = features[:, _VOTE_SLICE]
    reliabilities = estimate_reliabilities(votes, counts)
    prior = np.zeros(features.shape[1])
    prior[0], prior[_VOTE_SLICE] = _logit(_PRIOR_PROBABILITY), _logit(reliabilities)
    # Sharpen the soft labels halfway towards the hard labels, as in self-training. Log-scale the counts so that one
    # heavily duplicated text cannot outweigh the rest of the corpus.
    posteriors = _posteriors(votes, reliabilities)
    weights = _fit_classifier(
        features, (posteriors + (posteriors > 0.5)) / 2, np.log1p(counts), prior
    )
    labeler_names = [labeler.__name__ for labeler in LABELERS]
    return SpanClassifier(
        dict(zip(labeler_names, reliabilities.tolist(), strict=True)), weights
    )


def with_spans(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Add the PII ``spans`` found in each full ``text``, as ``kind`` plus ``start`` and ``end`` offsets in code points.

    Emails, IP addresses, card numbers and international phone numbers come first, in that order; they are detected by
    format alone and labelers cannot reject them. Spans accepted by the classifier follow. Each kind is sorted by start.
    If no ``classifier`` is given, one is trained on ``docs``. A null or empty text has no spans, a candidate with a
    probability of exactly 0.5 is rejected, and duplicate rows get the same spans.
    """
    classifier_bc = broadcast_model(
        docs.sparkSession, classifier or train_span_classifier(docs)
    )

    def detect_spans(texts: pa.Array) -> Fields:
        return {
            "spans": [classifier_bc.value.spans(text) for text in texts.to_pylist()]
        }

    return with_fields(docs, sanitized_text(), detect_spans, _SPANS_SCHEMA)


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def redact(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Replace each span that :func:`with_spans` finds in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null texts stay null, and everything else is unchanged.
    """
    classifier_bc = broadcast_model(
        docs.sparkSession, classifier or train_span_classifier(docs)
    )
    masked_col = unique_column_name(docs, "masked")

    def mask_texts(texts: pa.Array) -> Fields:
        detections = (
            (text, classifier_bc.value.spans(text)) for text in texts.to_pylist()
        )
        return {
            masked_col: [
                _mask_spans(text, spans) if spans else None
                for text, spans in detections
            ]
        }

    masked_docs = with_fields(
        docs, sanitized_text(), mask_texts, f"{masked_col} string"
    )
    return masked_docs.withColumn("text", F.coalesce(masked_col, "text")).drop(
        masked_col
    )
