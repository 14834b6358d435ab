"""Detect credentials in text using regex rules, plus a character-level network for formats the rules miss."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    greatest,
    inline,
    left,
    lit,
    log2,
    right,
    struct,
    substring,
)

from auditcast.functions.draws import random_index
from auditcast.llm import char_network
from auditcast.llm.char_network import Snippet
from auditcast.llm.frames import bounded_sample, checkpoint_to_storage
from auditcast.llm.logistic import fit_logistic
from auditcast.llm.secret_candidates import Candidate, find_candidates
from auditcast.llm.secret_examples import generate_synthetic_findings
from auditcast.llm.spans import redact
from auditcast.llm.texts import map_texts
from auditcast.models.descent import stable_sigmoid
from auditcast.operators.batches import flat_map_batches
from auditcast.runtime import create_small_df

FINDING_SCHEMA = "before string, value string, after string, is_secret boolean"
SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, base: boolean, score: double>>"
)
# Known non-secret values: hostnames, file names and UUIDs.
ALLOWLIST_PATTERN = r"^[\w./-]+\.(com|net|org|edu|gov|io|html?|jpe?g|png|pdf|txt)$|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"

CALIBRATION_FOLDS = 4
# Bin resolution and clipping bound for the histogram of held-out log-odds.
BINS_PER_UNIT, MAX_MARGIN = 20, 50
TRAINING_VALUE_CHARS = 4 * char_network.VALUE_CHARS


@dataclass(frozen=True)
class SecretModel:
    """A trained secret detector: network weights, log-odds calibration (slope, intercept) and decision threshold."""

    weights: np.ndarray
    calibration: np.ndarray
    threshold: float

    def spans(self, text: Column | str) -> Column:
        """Return the secrets in the full text as structs of ``kind, start, end, base, score``, sorted by start.

        Base rule matches are flagged ``base`` and always reported. Other candidates are reported if their calibrated
        score meets the threshold. Spans of different kinds may overlap. Null or empty text yields no spans.
        """
        return map_texts(text, self._scan, SPANS_SCHEMA)

    def scores(self, snippets: list[Snippet]) -> np.ndarray:
        """Return the calibrated probability that each snippet's value is a secret."""
        slope, intercept = self.calibration
        return stable_sigmoid(
            slope * char_network.margins(self.weights, snippets) + intercept
        )

    def _scan(self, texts: pa.Array) -> list[list[tuple]]:
        per_text = find_candidates(texts)
        scores = iter(
            self.scores(
                [
                    candidate.snippet
                    for candidates in per_text
                    for candidate in candidates
                ]
            ).tolist()
        )

        def select_spans(candidates: list[Candidate]) -> list[tuple]:
            scored = zip(candidates, scores)
            return [
                (*candidate[:4], score)
                for candidate, score in scored
                if candidate.base or score >= self.threshold
            ]

        return list(map(select_spans, per_text))


def bootstrap_findings(
    docs: DataFrame, n_synthetic: int = 8000, text_column: str = "text", seed: int = 0
) -> DataFrame:
    """Build weakly labelled findings (``before, value, after, is_secret``) for a corpus without reviewed ones.

    Base rule matches are labelled positive, and other candidates that match the allowlist are labelled negative.
    Adds ``n_synthetic`` synthetic examples covering other secret formats and hard negatives.
    """

    def extract_snippets(texts: pa.Array) -> list[list[tuple]]:
        return [
            [(*candidate.snippet, candidate.base) for candidate in group]
            for group in find_candidates(texts)
        ]

    candidates = docs.select(
        inline(
            map_texts(text_column, extract_snippets, f"array<struct<{FINDING_SCHEMA}>>")
        )
    )
    labelled = checkpoint_to_storage(
        candidates.filter(
            col("is_secret") | col("value").rlike(ALLOWLIST_PATTERN)
        ).distinct()
    )
    context_df = labelled.select("before", lit("").alias("value"), "after")
    contexts = bounded_sample(
        context_df, n_synthetic, labelled.count(), "before", "after"
    ).collect()
    synthetic_rows = generate_synthetic_findings(
        [Snippet(*context) for context in contexts], n_synthetic, seed
    )
    return labelled.union(
        create_small_df(docs.sparkSession, synthetic_rows, FINDING_SCHEMA)
    )


def fit_secret_model(
    findings: DataFrame,
    min_recall: float = 0.99,
    max_samples: int = 16_000,
    seed: int = 0,
) -> SecretModel:
    """Train the network on labelled findings and calibrate it on the full held-out set, which is split by value.

    Training uses at most ``max_samples`` findings, stratified evenly by class and value shape so that no frequent
    format dominates. The threshold is 0.5, lowered if needed to reach ``min_recall`` on the held-out secrets.
    Findings with a null value or label are dropped, duplicates are removed, and null context is treated as empty.
    Raises ``ValueError`` unless the training and calibration sets each contain both classes.
    """
    valid = findings.select("before", "value", "after", "is_secret").dropna(
        subset=["value", "is_secret"]
    )
    deduplicated = checkpoint_to_storage(valid.fillna("").distinct())
    is_held_out = random_index(CALIBRATION_FOLDS, seed, "calibration", "value") == 0
    sample = _sample_training_findings(
        deduplicated.filter(~is_held_out), max_samples, seed
    )
    labels = np.array([row.is_secret for row in sample], np.float32)
    _require_both_classes(labels)
    weights = char_network.train([Snippet(*row[:3]) for row in sample], labels, seed)

    margins, labels, counts = _compute_margin_histogram(
        deduplicated.filter(is_held_out), weights
    )
    _require_both_classes(labels)
    features = np.column_stack([margins, np.ones(len(margins))])
    calibration = fit_logistic(
        features, labels, counts, prior=np.array([1.0, 0.0]), penalty=1.0
    )
    scores = stable_sigmoid(features @ calibration)
    return SecretModel(
        weights,
        calibration,
        min(threshold_for_recall(scores, labels * counts, min_recall), 0.5),
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, text_column: str = "text"
) -> DataFrame:
    """Replace secrets with placeholders such as ``[ACCESS]``. Texts without secrets, including nulls, are unchanged."""
    scanned = docs.select(
        struct("*").alias("row"), model.spans(text_column).alias("spans")
    )
    redacted_row = col("row").withField(
        text_column, redact(col("row")[text_column], "spans")
    )
    return scanned.select(redacted_row.alias("row")).select("row.*")


def threshold_for_recall(
    scores: np.ndarray, n_secrets: np.ndarray, min_recall: float
) -> float:
    """Return the highest threshold that achieves ``min_recall``, given the number of secrets at each score."""
    order = np.argsort(-scores)
    return float(
        scores[order][
            np.searchsorted(np.cumsum(n_secrets[order]), min_recall * n_secrets.sum())
        ]
    )


def _sample_training_findings(findings: DataFrame, limit: int, seed: int) -> list:
    """Collect a stratified sample, randomly cropping long values so that its size in bytes is also bounded."""
    length = F.length("value")
    char_classes = (
        col("value").rlike(pattern)
        for pattern in ("[a-f]", "[g-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]")
    )
    with_shape = findings.withColumn(
        "shape", F.hash("is_secret", floor(log2(length + 1)), *char_classes)
    )
    start = (
        random_index(
            greatest(length - TRAINING_VALUE_CHARS + 1, lit(1)),
            seed,
            "stretch",
            "value",
        )
        + 1
    )
    cropped = with_shape.join(
        broadcast(with_shape.groupBy("shape").count()), "shape"
    ).select(
        right("before", lit(char_network.BEFORE_CHARS)).alias("before"),
        substring("value", start.cast("int"), TRAINING_VALUE_CHARS).alias("value"),
        left("after", lit(char_network.AFTER_CHARS)).alias("after"),
        "is_secret",
        "count",
    )
    return bounded_sample(
        cropped, limit, col("count"), lit(seed), "before", "value", "after"
    ).collect()


def _compute_margin_histogram(findings: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Count findings by log-odds bin and label. Returns three rows: lower bin edges, labels and counts."""

    def score_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        snippets = list(
            map(Snippet, *(batch[name].to_pylist() for name in Snippet._fields))
        )
        margins = np.clip(
            char_network.margins(weights, snippets), -MAX_MARGIN, MAX_MARGIN
        )
        binned_margins = np.floor(margins * BINS_PER_UNIT) / BINS_PER_UNIT
        yield pa.record_batch({"margin": binned_margins, "label": batch["is_secret"]})

    counts = (
        flat_map_batches(findings, score_batch, "margin double, label boolean")
        .groupBy("margin", "label")
        .count()
    )
    return np.array(sorted(counts.collect()), float).reshape(-1, 3).T


def _require_both_classes(labels: np.ndarray) -> None:
    if len(np.unique(labels)) < 2:
        raise ValueError(
            "Too few findings: both secrets and harmless values are needed to train and to calibrate on"
        )
