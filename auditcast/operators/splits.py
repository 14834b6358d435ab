"""Reproducible random splits of exact size. They depend on the seed and the row ids, never on row order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, when

from auditcast.functions.draws import random_bits
from auditcast.operators.ordering import exact_sample_condition, with_random_position

TRAIN, VALID, SCORE = "train", "valid", "score"


def holdout_cohort(df: DataFrame, valid_share: float = 0.2, seed: int = 42) -> Column:
    """Return each row's cohort: ``score`` if ``label`` is null, otherwise ``train`` or ``valid``.

    Exactly ``ceil(valid_share * n)`` of the n labelled rows are sampled for validation, without stratification.
    The result is an expression over ``row_id`` and ``label``, so applying it needs no shuffle.
    """
    if not 0 <= valid_share <= 1:
        raise ValueError(f"valid_share must lie between 0 and 1, not {valid_share}")
    random_key = random_bits(seed, "holdout", "row_id")
    has_label = col("label").isNotNull()
    is_holdout = exact_sample_condition(
        df.filter(has_label),
        random_key,
        lambda n: math.ceil(Fraction(str(valid_share)) * n),
    )
    return when(~has_label, SCORE).when(is_holdout, VALID).otherwise(TRAIN)


def with_folds(
    df: DataFrame, n_folds: int = 5, n_repeats: int = 3, seed: int = 1
) -> DataFrame:
    """Assign folds for repeated stratified k-fold cross-validation.

    Each row is replicated per ``repeat_no`` and given the ``fold`` that holds it out, both one-based. Within a
    repeat and a ``label``, fold sizes differ by at most one.
    """
    if n_folds < 2 or n_repeats < 1:
        raise ValueError("Cross-validation needs at least two folds and one repeat")
    repeated = df.withColumn("repeat_no", explode(sequence(lit(1), lit(n_repeats))))
    random_key = random_bits(seed, "fold", "repeat_no", "row_id")
    ranked = with_random_position(repeated, random_key, by=["repeat_no", "label"])
    return ranked.withColumn("fold", (col("position") % n_folds + 1).cast("int")).drop(
        "position"
    )
