"""Feature engineering for classifiers: fit on one set of reports, then transform any set."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, rint

from auditcast.functions.values import (
    FRAUD,
    OK,
    UNINSPECTED,
    fraud_label,
    is_finite,
    truncate_to_integer,
    unit_price,
)
from auditcast.operators.encoding import KEYS, Vocabulary
from auditcast.operators.joins import lookup_join, estimate_row_bytes
from auditcast.operators.scaling import Scaler
from auditcast.runtime import materialize

SCALED_COLUMNS = ("quant", "val", "price")
PAIR_MEAN_COLUMNS = tuple(f"avg_{name}" for name in SCALED_COLUMNS)
DEGREE_2_COLUMNS = tuple(f"feature{number}" for number in range(1, 6))


@dataclass(frozen=True)
class FeatureOptions:
    """Optional features beyond the two keys and the three standardised measures.

    Attributes:
        one_hot: One-hot encode both keys.
        pair_means: Add the mean of each measure per seller-product pair.
        poly: Add degree-2 polynomial features of quantity and value.
        scale_keys: Standardise the key codes when they are used as numeric features.
    """

    one_hot: bool = False
    pair_means: bool = False
    poly: bool = False
    scale_keys: bool = False

    @property
    def number_columns(self) -> tuple[str, ...]:
        """The names of the numeric feature columns."""
        keys = () if self.one_hot else KEYS
        return (
            keys
            + SCALED_COLUMNS
            + (PAIR_MEAN_COLUMNS if self.pair_means else ())
            + (DEGREE_2_COLUMNS if self.poly else ())
        )


def is_complete() -> Column:
    """Return a filter for encoded reports whose ``id``, ``prod``, ``quant`` and ``val`` are finite."""
    return is_finite("id") & is_finite("prod") & is_finite("quant") & is_finite("val")


def get_priced_reports(encoded_df: DataFrame) -> DataFrame:
    """Keep complete reports with a valid inspection status and non-zero quantity, and add ``price`` and ``label``."""
    filtered_df = encoded_df.filter(
        col("insp").isin(OK, FRAUD, UNINSPECTED) & is_complete() & (col("quant") != 0)
    )
    return filtered_df.withColumns({"price": unit_price(), "label": fraud_label()})


def get_usable_reports(encoded_df: DataFrame) -> DataFrame:
    """Return :func:`get_priced_reports` with both keys truncated to integers, for classifier training and scoring."""
    return get_priced_reports(encoded_df).withColumns(
        {key: truncate_to_integer(key) for key in KEYS}
    )


@dataclass(frozen=True)
class FeatureModel:
    """Fitted statistics used to derive features."""

    options: FeatureOptions
    scaler: Scaler
    pair_means: DataFrame | None = None
    pair_means_bytes: int = 0
    vocabulary: Vocabulary | None = None

    @classmethod
    def fit(cls, reports: DataFrame, options: FeatureOptions) -> FeatureModel:
        """Fit the feature statistics on the output of :func:`get_usable_reports`."""
        scaler = Scaler.fit(
            reports, SCALED_COLUMNS + KEYS if options.scale_keys else SCALED_COLUMNS
        )
        means, means_bytes = None, 0
        if options.pair_means:
            mean_exprs = (
                _deterministic_mean(scaler.scaled(name)).alias(alias)
                for name, alias in zip(SCALED_COLUMNS, PAIR_MEAN_COLUMNS)
            )
            means = materialize(
                reports.groupBy(*KEYS).agg(*mean_exprs, count("*").alias("n_reports"))
            )
            means_bytes = means.agg(F.sum(estimate_row_bytes(means))).first()[0] or 0
        return cls(
            options,
            scaler,
            means,
            means_bytes,
            Vocabulary.fit(reports) if options.one_hot else None,
        )

    @property
    def slots_per_key(self) -> tuple[int, ...]:
        """The number of one-hot slots per key, or an empty tuple if one-hot encoding is disabled."""
        return (
            tuple(size + 1 for size in self.vocabulary.sizes.values())
            if self.vocabulary
            else ()
        )

    @property
    def n_slots(self) -> int:
        """The length of the one-hot vector passed to models."""
        return sum(self.slots_per_key)

    def transform(self, reports: DataFrame) -> DataFrame:
        """Standardise the measures and add the optional features as named columns."""
        features = reports.withColumns(
            {name: self.scaler.scaled(name) for name in SCALED_COLUMNS}
        )
        if self.options.pair_means:
            features = lookup_join(
                features, self.pair_means, KEYS, self.pair_means_bytes
            )
            features = features.fillna(0.0, list(PAIR_MEAN_COLUMNS))
        if self.options.poly:
            q, v = col("quant"), col("val")
            features = features.withColumns(
                dict(zip(DEGREE_2_COLUMNS, (q, v, q * q, q * v, v * v)))
            )
        if self.options.one_hot:
            features = self.vocabulary.with_slots(features)
        return features

    def examples(self, reports: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Convert reports to model input: ``row_id``, ``label``, the ``passthrough_cols`` and the features.

        ``numbers`` holds the numeric features. ``slots`` holds the active indices of the sparse one-hot
        vector, and is empty if one-hot encoding is disabled.
        """
        slot_cols = [col(f"{key}_slot") for key in KEYS] if self.vocabulary else []
        scaled_keys = {
            key: self.scaler.scaled(key) for key in KEYS if self.options.scale_keys
        }
        numeric_cols = (
            scaled_keys.get(name, name) for name in self.options.number_columns
        )
        return self.transform(reports).select(
            "row_id",
            "label",
            *passthrough_cols,
            array(*numeric_cols).alias("numbers"),
            array(*slot_cols).cast("array<int>").alias("slots"),
        )


def _deterministic_mean(scaled_col: Column) -> Column:
    """Average values rounded to multiples of ``2**-40``, so sums are exact and row order can't affect a model."""
    return avg(rint(scaled_col * 2.0**40)) / 2.0**40
