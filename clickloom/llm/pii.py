"""Detect and redact PII with weak supervision, using only DataFrame operations.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. Spark counts each
combination of votes and span features across the corpus (at most 864 per PII kind). Expectation-maximisation
estimates each labeler's reliability from those counts, and its soft labels train the final classifier. Candidates
are processed within their row, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clickloom.llm.columns import let, sigmoid, text_or_empty
from clickloom.llm.label_model import fit_label_model
from clickloom.llm.logistic import Feature, fit_logistic
from clickloom.llm.pii_labelers import (
    PII_KINDS,
    LABELERS,
    SPAN_FEATURES,
    PiiKind,
    extract_span_features,
)
from clickloom.llm.spans import regex_matches, replace_spans

RIDGE = 5.0


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic model and labeler accuracies for one PII kind. Weights cover the labelers, then the span features."""

    kind: PiiKind
    intercept: float
    weights: Sequence[float]
    reliabilities: dict[str, float]

    def confidence(self, features: Column) -> Column:
        return sigmoid(
            sum(
                (weight * features[n] for n, weight in enumerate(self.weights)),
                F.lit(self.intercept),
            )
        )


def fit_pii(
    docs: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS
) -> list[SpanClassifier]:
    """Fit one classifier per PII kind on ``text``. Kinds with no candidates fall back to their labelers' priors."""
    candidate_spans = _process_candidates_by_kind(
        text_or_empty("text"), kinds, lambda kind, candidates: candidates
    )
    counts = (
        docs.select(F.inline(candidate_spans))
        .groupBy("kind", "certain", "features")
        .count()
    )
    feature_counts = sorted(counts.collect())
    return [
        _fit_kind(kind, [row for row in feature_counts if row.kind == kind.name])
        for kind in kinds
    ]


def detect_pii_spans(
    text: Column | str, model: Sequence[SpanClassifier], threshold: float = 0.5
) -> Column:
    """Return PII spans as (``kind``, ``start``, ``end``, ``certain``, ``confidence``), ordered by kind, then start.

    A span is kept if its format alone makes it ``certain`` or its confidence exceeds ``threshold``. Spans of different
    kinds may overlap. A null or empty text has no spans.
    """
    classifiers = {classifier.kind.name: classifier for classifier in model}

    def filter_candidates(kind: PiiKind, candidates: Column) -> Column:
        def score_span(span: Column) -> Column:
            confidence = F.when(span["certain"], 1.0).otherwise(
                classifiers[kind.name].confidence(span["features"])
            )
            return span.withField("confidence", confidence).dropFields("features")

        spans = F.transform(candidates, score_span)
        return F.filter(
            spans, lambda span: span["certain"] | (span["confidence"] > threshold)
        )

    return _process_candidates_by_kind(
        text_or_empty(text),
        [classifier.kind for classifier in model],
        filter_candidates,
    )


def redact_pii(
    docs: DataFrame, model: Sequence[SpanClassifier], threshold: float = 0.5
) -> DataFrame:
    """Replace each span that `detect_pii_spans` finds in ``text`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    All rows are preserved, including duplicates. Other columns, null texts and texts without PII are unchanged.
    """
    spans = detect_pii_spans("text", model, threshold)
    redacted = replace_spans(
        F.col("text"),
        spans,
        lambda span: F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")),
    )
    return docs.withColumn("text", redacted)


def _process_candidates_by_kind(
    text: Column, kinds: Sequence[PiiKind], process: Callable[[PiiKind, Column], Column]
) -> Column:
    """Apply ``process`` to each kind's candidates and concatenate the results. Shared prefilters run only once."""
    prefilters = list(dict.fromkeys(kind.needs for kind in kinds))

    def concat_candidates(prefilter_flags: Column) -> Column:
        candidates_by_kind = (
            F.when(
                prefilter_flags[prefilters.index(kind.needs)],
                process(kind, _find_candidates(text, kind)),
            )
            for kind in kinds
        )
        return F.flatten(
            F.filter(
                F.array(*candidates_by_kind), lambda candidates: candidates.isNotNull()
            )
        )

    return let(
        F.array(*(prefilter(text) for prefilter in prefilters)), concat_candidates
    )


def _find_candidates(text: Column, kind: PiiKind) -> Column:
    def build_candidate(match: Column) -> Column:
        return let(
            kind.votes(match),
            lambda votes: F.struct(
                F.lit(kind.name).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                (F.lit(kind.certain) & (votes[LABELERS.index("regex")] > 0)).alias(
                    "certain"
                ),
                F.concat(votes, extract_span_features(match)).alias("features"),
            ),
        )

    plausible_matches = F.filter(
        regex_matches(text, kind.pattern), lambda match: kind.plausible(match["value"])
    )
    return F.transform(plausible_matches, build_candidate)


def _fit_kind(kind: PiiKind, feature_counts: Sequence[Row]) -> SpanClassifier:
    """Fit one kind's classifier with the label model as its prior, so it generalizes to unseen feature combinations."""
    features = np.array([row.features for row in feature_counts], float).reshape(
        -1, len(LABELERS) + len(SPAN_FEATURES)
    )
    counts, certain = (
        np.array([row[name] for row in feature_counts], float)
        for name in ("count", "certain")
    )
    votes = features[:, : len(LABELERS)]
    label_model = fit_label_model(votes, counts, certain)
    priors = [*label_model.vote_weights, *[0.0] * len(SPAN_FEATURES)]
    intercept, weights = fit_logistic(
        [
            Feature.of(column, prior)
            for column, prior in zip(features.T, priors, strict=True)
        ],
        label_model.posteriors(votes, certain),
        counts,
        ridge=RIDGE,
        prior_intercept=label_model.intercept,
    )
    return SpanClassifier(
        kind,
        intercept,
        weights,
        dict(zip(LABELERS, label_model.accuracies.tolist(), strict=True)),
    )
