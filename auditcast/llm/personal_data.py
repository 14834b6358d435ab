"""Personal data (PII) detection by weak supervision, using only built-in Spark functions.

Regex patterns generate candidate spans, and labelers vote on them. A single aggregation counts candidates by votes
and features. From those counts, expectation-maximisation estimates each labeler's reliability (Ratner et al.
2016), and the resulting soft labels train a classifier that runs as a column expression. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exp,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from auditcast.functions.arrays import array_literal, dot
from auditcast.functions.values import as_column
from auditcast.llm.logistic import fit_logistic, log_odds
from auditcast.llm.personal_labelers import FINDERS, LABELER_PRIORS, SpanFinder
from auditcast.llm.spans import let, find_matches, redact
from auditcast.models.descent import stable_sigmoid

CONTEXT_CHARS = 40
# Classifier features in addition to the votes, as (match field, regex) pairs.
FEATURE_PATTERNS = {
    "constant": ("value", ""),
    "is_long": ("value", "^.{16}"),
    "has_three_words": ("value", r"^\S++ \S++ "),
    "opens_sentence": ("before", r"(^|[.!?\n])\s*$"),
    "follows_colon": ("before", r"[:=]\s*$"),
    "closes_clause": ("after", r"^($|[.,;!?\n])"),
}
# Strength of the prior reliabilities, as a pseudo-count of observed votes.
PRIOR_VOTES = 20
RELIABILITY_RANGE = (0.55, 0.99)
EM_STEPS = 200


@dataclass(frozen=True)
class PersonalDataModel:
    """Labeler reliabilities and classifier weights, with one row per finder in ``FINDERS``."""

    reliabilities: np.ndarray
    weights: np.ndarray

    def spans(self, text: Column | str, min_score: float = 0.7) -> Column:
        """Return the PII spans in the full text as a sorted array of ``start, finder, kind, end, base, score`` structs.

        Well-formed e-mail and IP addresses, card numbers and international phone numbers are ``base`` and always
        reported. Other candidates are reported if they score at least ``min_score``. Spans from different
        finders may overlap. A null or empty text has no spans.
        """

        def score_candidate(finder_idx: int, match: Column, features: Column) -> Column:
            margin = dot(features, array_literal(self.weights[finder_idx].tolist()))
            return struct(
                match["start"].alias("start"),
                lit(finder_idx).alias("finder"),
                lit(FINDERS[finder_idx].kind).alias("kind"),
                match["end"].alias("end"),
                ((features[0] == 1) & FINDERS[finder_idx].is_base).alias("base"),
                (1 / (1 + exp(-margin))).alias("score"),
            )

        scored_spans = _extract_candidates(as_column(text), score_candidate)
        return sort_array(
            F.filter(
                scored_spans, lambda span: span["base"] | (span["score"] >= min_score)
            )
        )


def fit_personal_data_model(
    docs: DataFrame, text_column: str = "text"
) -> PersonalDataModel:
    """Estimate labeler reliabilities and train the classifier on all candidates in ``docs``, without manual labels.

    Only counts are collected to the driver, at most one per combination of finder, votes and features. A finder with
    no candidates keeps the prior reliabilities.
    """

    def to_observation(finder_idx: int, _: Column, features: Column) -> Column:
        return struct(lit(finder_idx).alias("finder"), features.alias("evidence"))

    counts = (
        docs.select(inline(_extract_candidates(col(text_column), to_observation)))
        .groupBy("finder", "evidence")
        .count()
    )
    rows = sorted([row.finder, row["count"], *row.evidence] for row in counts.collect())
    table = np.array(rows, float).reshape(
        len(rows), 2 + len(LABELER_PRIORS) + len(FEATURE_PATTERNS)
    )
    fits = [
        _fit_finder(group[:, 2:], group[:, 1])
        for group in (table[table[:, 0] == idx] for idx in range(len(FINDERS)))
    ]
    return PersonalDataModel(*map(np.array, zip(*fits)))


def redact_personal_data(
    docs: DataFrame, model: PersonalDataModel, text_column: str = "text"
) -> DataFrame:
    """Replace the PII in each text with placeholders such as ``[EMAIL]``. Null texts stay null."""
    return docs.withColumn(
        text_column,
        let(model.spans(text_column), lambda spans: redact(text_column, spans)),
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, labeler_priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy when it doesn't abstain, given the count of each row of ``votes``.

    Assumes that labeler errors are independent and that a candidate with no votes is PII with probability 0.5.
    """
    reliabilities = labeler_priors
    for _ in range(EM_STEPS):
        posterior = stable_sigmoid(votes @ log_odds(reliabilities))[:, None]
        agreement = counts @ (posterior * (votes > 0) + (1 - posterior) * (votes < 0))
        accuracies = (agreement + PRIOR_VOTES * labeler_priors) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        reliabilities = np.clip(accuracies, *RELIABILITY_RANGE)
    return reliabilities


def _fit_finder(
    features: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labeler_priors = np.array(list(LABELER_PRIORS.values()))
    votes = features[:, : len(LABELER_PRIORS)]
    reliabilities = estimate_reliabilities(votes, counts, labeler_priors)
    soft_labels = stable_sigmoid(votes @ log_odds(reliabilities))
    prior_weights = np.concatenate(
        [log_odds(labeler_priors), np.zeros(len(FEATURE_PATTERNS))]
    )
    return reliabilities, fit_logistic(
        features, soft_labels, counts, prior_weights, penalty=1.0
    )


def _extract_candidates(
    text: Column, map_candidate: Callable[[int, Column, Column], Column]
) -> Column:
    """Return an array with ``map_candidate(finder_idx, match, features)`` for each candidate span in the text."""

    def apply_finder(finder_idx: int, finder: SpanFinder) -> Column:
        def map_match(match: Column) -> Column:
            flags = array(
                *(
                    match[field].rlike(pattern).cast("int")
                    for field, pattern in FEATURE_PATTERNS.values()
                )
            )
            return let(
                concat(finder.votes(match), flags),
                lambda features: map_candidate(finder_idx, match, features),
            )

        return transform(find_matches(text, finder.pattern, CONTEXT_CHARS), map_match)

    def apply_triggered_finders(trigger: str) -> Column:
        candidates = [
            apply_finder(idx, finder)
            for idx, finder in enumerate(FINDERS)
            if finder.trigger == trigger
        ]
        return when(text.rlike(trigger), concat(*candidates)).otherwise(array())

    return concat(
        *map(
            apply_triggered_finders, dict.fromkeys(finder.trigger for finder in FINDERS)
        )
    )
