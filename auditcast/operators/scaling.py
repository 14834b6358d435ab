"""Standardisation using the mean and population standard deviation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, struct, var_pop, when


def moments(value: Column | str) -> Column:
    """Return a ``(mean, variance)`` aggregate that has no floating-point error for a constant column."""
    is_nonconstant = F.min(value) < F.max(value)
    mean = when(is_nonconstant, avg(value)).otherwise(F.min(value))
    variance = when(is_nonconstant, var_pop(value)).otherwise(0.0)
    return struct(mean.alias("mean"), variance.alias("variance"))


@dataclass(frozen=True)
class Scaler:
    """Per-column means and standard deviations, ignoring nulls. Constant columns use a standard deviation of 1.

    MLlib's scaler is unsuitable here because it uses the sample standard deviation and rejects nulls.
    """

    n_rows: int
    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Compute the statistics for ``columns`` in a single pass."""
        n_rows, *column_stats = df.agg(count("*"), *map(moments, columns)).first()
        means, stddevs = zip(
            *(
                _round_statistics(stats.mean or 0.0, stats.variance**0.5)
                for stats in column_stats
            )
        )
        return cls(n_rows, dict(zip(columns, means)), dict(zip(columns, stddevs)))

    def scaled(self, column: str) -> Column:
        """Return the standardised value of one fitted column."""
        return (col(column) - self.means[column]) / self.deviations[column]

    def vector(self) -> Column:
        """Return all fitted columns as one array of standardised values."""
        return array(*map(self.scaled, self.means))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their standardised values."""
        return df.withColumns({column: self.scaled(column) for column in self.means})


def _round_statistics(mean: float, stddev: float) -> tuple[float, float]:
    """Round off the low-order bits, which depend on summation order and would make tie-breaking nondeterministic."""
    if not 0 < stddev < math.inf:
        return mean, 1.0
    step = math.ulp(stddev) * 2**12
    return mean - math.remainder(mean, step), stddev - math.remainder(stddev, step)
