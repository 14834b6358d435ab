"""A text quality classifier trained by positive-unlabelled (PU) learning, with trusted documents as positives.

Unlabelled text is a mixture of high and low quality. Given the class prior (the high-quality fraction), the risk on
negatives can be estimated without negative labels by subtracting the risk on the trusted documents. The estimate is
kept non-negative, since negative values would reward overfitting (Kiryo, Niu, du Plessis and Sugiyama 2017).
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, count, lit, stddev_pop, when

from auditcast.llm.frames import bounded_sample, join_by_id, checkpoint_to_storage
from auditcast.llm.logistic import fit_logistic, log_odds
from auditcast.llm.texts import GOLDEN, TokenizedTexts, map_texts, run_starts
from auditcast.models.descent import init_adam_state, adam_step, stable_sigmoid
from auditcast.operators.batches import from_matrix, to_matrix, to_vector

FEATURE_NAMES = (
    "log_word_length",
    "log_words_per_line",
    "short_words",
    "doubled_words",
    "commonest_word",
    "repeated_trigrams",
    "capitals",
    "digits",
    "prose_marks",
    "other_symbols",
)
PROSE_PUNCTUATION = ".,;:?'\"()-"
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    PROSE_PUNCTUATION,
    set(string.punctuation) - set(PROSE_PUNCTUATION),
)
BYTE_CLASSES = np.array(
    [[chr(byte) in members for byte in range(256)] for members in CHARACTER_CLASSES],
    float,
)
# Additive smoothing: ratios include this many extra plain words, which stabilises them for very short texts.
EXTRA_WORDS, BYTES_PER_WORD = 8, 6

# Each feature is encoded as ramps that start this many standard deviations either side of the median (both computed
# on trusted documents) and saturate at twice that distance. This avoids fitting noise within the normal range.
RAMP_STARTS = (3, 4.5, 7, 10)
MIN_DEVIATION = 0.005
SCORE_BINS = 1000
N_STEPS, LEARNING_RATE = 400, 0.05


@dataclass(frozen=True)
class QualityModel:
    """A linear model over the ramp-encoded features in ``FEATURE_NAMES``, with the corpus's estimated class prior."""

    medians: np.ndarray
    deviations: np.ndarray
    weights: np.ndarray
    class_prior: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is of trusted quality, or 0 if it is null or has no words."""
        return map_texts(
            text, lambda texts: pa.array(self.chances(measure(texts))), "double"
        )

    def chances(self, raw_features: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each row of raw features."""
        return stable_sigmoid(self.features(raw_features) @ self.weights) * (
            raw_features[:, 0] > 0
        )

    def features(self, raw_features: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept column followed by the ramp features."""
        z_scores = (raw_features - self.medians) / self.deviations
        ramps = [
            np.clip(sign * z_scores / start - 1, 0, 1)
            for sign in (1, -1)
            for start in RAMP_STARTS
        ]
        return np.column_stack([np.ones(len(raw_features)), *ramps])


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    class_prior: float | None = None,
    sample_docs: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a quality classifier on ``docs``, using the documents in ``trusted_ids`` as positives.

    All ``docs``, including the trusted ones, form the unlabelled set. Weights are fitted on at most
    ``sample_docs`` documents from each set. Feature standard deviations and, unless provided, ``class_prior``
    are computed without sampling. Duplicate and unknown trusted ids are ignored. If no trusted document
    contains words, every text with words scores 0.5.
    """
    raw_features = map_texts(
        text_column, lambda texts: from_matrix(measure(texts)), "array<double>"
    )
    doc_features = docs.select(
        col(id_column).alias("id"), raw_features.alias("measures")
    ).filter(col("measures")[0] > 0)
    trusted_flags = trusted_ids.select(
        col(id_column).alias("id"), lit(True).alias("trusted")
    ).distinct()
    corpus = checkpoint_to_storage(
        join_by_id(doc_features, trusted_flags, "id", "left")
    )
    trusted_features = when(col("trusted"), col("measures"))
    stddevs = array(
        *(stddev_pop(trusted_features[idx]) for idx in range(len(FEATURE_NAMES)))
    )
    n_total, n_trusted, deviations = corpus.agg(
        count("*"), count("trusted"), stddevs
    ).first()
    zero_weights = np.zeros(1 + 2 * len(RAMP_STARTS) * len(FEATURE_NAMES))
    if not n_trusted:
        return QualityModel(
            np.zeros(len(FEATURE_NAMES)), np.ones(len(FEATURE_NAMES)), zero_weights, 0.5
        )

    def sample_features(df: DataFrame, n_rows: int) -> np.ndarray:
        return to_matrix(
            bounded_sample(df, sample_docs, n_rows, "id")
            .select("measures")
            .toArrow()["measures"]
        )

    trusted_sample = sample_features(corpus.filter("trusted"), n_trusted)
    corpus_sample = sample_features(corpus, n_total)
    model = QualityModel(
        np.median(trusted_sample, axis=0),
        np.round(deviations, 9).clip(MIN_DEVIATION),
        zero_weights,
        0.5,
    )
    positives = model.features(trusted_sample)
    unlabelled = model.features(corpus_sample)
    if class_prior is None:
        class_prior = _estimate_class_prior(
            corpus, replace(model, weights=_fit_ranking_weights(positives, unlabelled))
        )
    return replace(
        model,
        weights=minimise_non_negative_risk(positives, unlabelled, class_prior),
        class_prior=class_prior,
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``."""
    return docs.filter(model.score(text_column) >= min_score)


def measure(texts: pa.Array) -> np.ndarray:
    """Compute the language- and length-agnostic features in ``FEATURE_NAMES`` per text; all zeros if it has no words."""
    words = TokenizedTexts.of(texts)
    codes = words.codes.astype(np.uint64)
    lengths = to_vector(pc.utf8_length(words.vocabulary))[words.codes]
    text_inputs = zip(
        texts.cast(pa.binary()).to_pylist(),
        words.by_text(codes),
        words.by_text(lengths),
    )
    return np.array([_extract_text_features(*args) for args in text_inputs]).reshape(
        len(texts), len(FEATURE_NAMES)
    )


def minimise_non_negative_risk(
    positives: np.ndarray, unlabelled: np.ndarray, class_prior: float
) -> np.ndarray:
    """Fit linear weights that minimise ``class_prior * positive_risk + max(0, negative_risk)``.

    When the estimated negative risk is below zero, take a gradient ascent step on it instead. Feature 0 is the intercept.
    """
    init_weights = np.zeros(positives.shape[1])
    init_weights[0] = log_odds(np.clip(class_prior, 0.01, 0.99))
    state = init_adam_state(init_weights)
    penalty = 0.05 / math.sqrt(len(positives))
    for step in range(1, N_STEPS + 1):
        positive_logits = positives @ state[0]
        unlabelled_logits = unlabelled @ state[0]
        correction_grad = (
            class_prior * (stable_sigmoid(positive_logits) @ positives) / len(positives)
        )
        negative_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - class_prior * np.logaddexp(0, positive_logits).mean()
        )
        negative_risk_grad = (
            stable_sigmoid(unlabelled_logits) @ unlabelled / len(unlabelled)
            - correction_grad
        )
        if negative_risk < 0:
            gradient = -negative_risk_grad
        else:
            gradient = (
                correction_grad
                - class_prior * positives.mean(axis=0)
                + negative_risk_grad
                + penalty * (state[0] - init_weights)
            )
        adam_step(state, gradient, step, LEARNING_RATE * (1 - step / (N_STEPS + 1)))
    return state[0].copy()


def _extract_text_features(
    text_bytes: bytes, codes: np.ndarray, lengths: np.ndarray
) -> list[float]:
    n_words = len(codes)
    n_smoothed = len(codes) + EXTRA_WORDS
    if not n_words:
        return [0.0] * len(FEATURE_NAMES)
    byte_counts = np.bincount(np.frombuffer(text_bytes, np.uint8), minlength=256)
    word_counts = np.diff(run_starts(np.sort(codes)), append=n_words)
    trigrams = np.sort((codes[:-2] * GOLDEN + codes[1:-1]) * GOLDEN + codes[2:])
    return [
        math.log((lengths.sum() + EXTRA_WORDS * (BYTES_PER_WORD - 1)) / n_smoothed),
        math.log(n_words / (byte_counts[ord("\n")] + 1)),
        (np.count_nonzero(lengths <= 3) + EXTRA_WORDS / 3) / n_smoothed,
        np.count_nonzero(codes[1:] == codes[:-1]) / n_smoothed,
        word_counts.max() / n_smoothed,
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / n_smoothed,
        *(
            BYTE_CLASSES
            @ byte_counts
            / (len(text_bytes) + EXTRA_WORDS * BYTES_PER_WORD)
        ),
    ]


def _fit_ranking_weights(positives: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Fit class-balanced logistic weights that rank texts by their trusted-to-unlabelled likelihood ratio."""
    sizes = [len(positives), len(unlabelled)]
    targets = np.repeat([1.0, 0.0], sizes)
    sample_weights = np.repeat([1.0, len(positives) / len(unlabelled)], sizes)
    return fit_logistic(
        np.vstack([positives, unlabelled]),
        targets,
        sample_weights,
        np.zeros(positives.shape[1]),
        penalty=10.0,
    )


def _estimate_class_prior(corpus: DataFrame, ranking_model: QualityModel) -> float:
    """Estimate the fraction of high-quality text by best-bin estimation over all documents (Garg et al. 2021).

    Above a high enough score threshold all text is positive, so the ratio of the corpus's tail fraction to that of the
    trusted documents equals the class prior. Uses the threshold with the lowest upper confidence bound on this ratio.
    """

    def compute_score_bins(raw_features: pa.Array) -> pa.Array:
        return pa.array(
            (ranking_model.chances(to_matrix(raw_features)) * SCORE_BINS).astype(
                np.int64
            )
        )

    bins = corpus.groupBy(
        arrow_udf(compute_score_bins, "long")("measures").alias("bin")
    )
    counts = np.array(
        sorted(bins.agg(count("*"), count("trusted")).collect(), reverse=True)
    )[:, 1:]
    tail_fractions = counts.cumsum(axis=0) / counts.sum(axis=0)
    corpus_tail, trusted_tail = tail_fractions[tail_fractions[:, 1] > 0].T
    margin = np.sqrt(math.log(40) / (2 * counts.sum(axis=0))).sum()
    best_idx = np.argmin((corpus_tail + margin) / trusted_tail)
    return float(corpus_tail[best_idx] / trusted_tail[best_idx])
