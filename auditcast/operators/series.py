"""Preprocessing for yearly time series: points, histories, time splits, windows and panel vectors.

A series is keyed by an exact ``(panel_id, series)`` pair, and its points are its distinct rows with a finite reading.
Duplicates are removed map-side, so the data one task receives for a series is bounded by the number of years.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from auditcast.functions.arrays import align_values_by_name
from auditcast.functions.values import as_column, is_finite
from auditcast.operators.splits import TRAIN, VALID

SERIES_KEY = ("panel_id", "series")
POINT_KEY = (*SERIES_KEY, "yr")
TRAIN_FRACTION = Decimal("0.8")


@dataclass(frozen=True)
class WindowShape:
    """A supervised window: ``n_in`` consecutive points as inputs, and the next ``n_out`` as targets."""

    n_in: int = 3
    n_out: int = 2

    def __post_init__(self):
        if self.n_in < 1 or self.n_out < 1:
            raise ValueError("A window needs at least one input and one target")

    @property
    def length(self) -> int:
        """The number of points in one window."""
        return self.n_in + self.n_out


def train_size(n_points: Column | str) -> Column:
    """Return the number of leading points in a series used for training: 80%, rounded down."""
    return floor(as_column(n_points) * lit(TRAIN_FRACTION)).cast("int")


def get_finite_points(points: DataFrame) -> DataFrame:
    """Return the distinct points with a finite reading."""
    return points.filter(is_finite("reading")).select(*POINT_KEY, "reading").distinct()


def filter_series_by_name(points: DataFrame, name: str | None) -> DataFrame:
    """Filter to the series called ``name``, or return all rows for ``None``. Raises ``ValueError`` if not found."""
    if name is None:
        return points
    filtered = points.filter(col("series") == name)
    if filtered.isEmpty():
        raise ValueError(f"There is no series named {name!r}")
    return filtered


def build_histories(points: DataFrame) -> DataFrame:
    """Return one row per series with time-ordered ``yrs`` and ``readings``, both empty if no reading is finite."""
    point = when(is_finite("reading"), struct("yr", "reading"))
    ordered = points.groupBy(*SERIES_KEY).agg(
        sort_array(collect_set(point)).alias("points")
    )
    return ordered.select(
        *SERIES_KEY,
        col("points.yr").alias("yrs"),
        col("points.reading").alias("readings"),
    )


def has_missing_years(yrs: Column | str = "yrs") -> Column:
    """Return whether a history has gaps in its years."""
    return array_max(yrs).cast("bigint") - array_min(yrs) + 1 != size(yrs)


def with_time_split(points: DataFrame, context: int) -> DataFrame:
    """Add a one-based ``point_no`` per series, and split chronologically into ``cohort`` train and valid.

    ``in_context`` flags the validation points and the last ``context`` training points before them.
    """
    time_window = Window.partitionBy(*SERIES_KEY).orderBy("yr")
    series_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = get_finite_points(points).withColumns(
        {
            "point_no": row_number().over(time_window),
            "n_train": train_size(count("*").over(series_window)),
        }
    )
    split_offset = col("point_no") - col("n_train")
    return numbered.withColumns(
        {
            "cohort": when(split_offset > 0, VALID).otherwise(TRAIN),
            "in_context": split_offset > -context,
        }
    ).drop("n_train")


def build_supervised_windows(
    df: DataFrame, by: Sequence[str], value_col: str, shape: WindowShape
) -> DataFrame:
    """Replace ``value_col`` with the ``inputs`` and ``targets`` of every complete sliding window, in ``yr`` order.

    ``end_yr`` is the year of the last input. Windows can span missing years.
    """
    frame = (
        Window.partitionBy(*by).orderBy("yr").rowsBetween(1 - shape.n_in, shape.n_out)
    )
    spans = df.withColumn("span", collect_list(value_col).over(frame)).filter(
        size("span") == shape.length
    )
    return spans.select(
        *by,
        col("yr").alias("end_yr"),
        *df.drop(*by, "yr", value_col).columns,
        F.slice("span", 1, shape.n_in).alias("inputs"),
        F.slice("span", shape.n_in + 1, shape.n_out).alias("targets"),
    )


def get_latest_inputs(points: DataFrame, n_in: int) -> DataFrame:
    """Return the last ``n_in`` readings of each series as ``inputs``, with ``first_yr`` and ``last_yr``.

    All three are null for a series with fewer points.
    """
    has_enough_points = size("yrs") >= n_in
    return build_histories(points).select(
        *SERIES_KEY,
        when(has_enough_points, element_at("yrs", -n_in)).alias("first_yr"),
        when(has_enough_points, element_at("yrs", -1)).alias("last_yr"),
        when(has_enough_points, F.slice("readings", -n_in, n_in)).alias("inputs"),
    )


def build_year_vectors(
    values_df: DataFrame, series_df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and ``yr``, with sorted ``series_names`` and an aligned ``<value_col>s`` array.

    The names come from ``series_df``. A series with no value for that year gets a null element.
    """
    names = series_df.groupBy(*by).agg(
        sort_array(collect_set("series")).alias("series_names")
    )
    group_years = values_df.groupBy(*by).agg(collect_set("yr").alias("yrs"))
    # Replicate the names per year so that a large group's vectors are not all shuffled to one task.
    names_by_year = names.join(group_years, list(by)).select(
        *by, "series_names", explode("yrs").alias("yr")
    )
    entry = struct(col("series").alias("name"), col(value_col).alias("value"))
    entries_by_year = values_df.groupBy(*by, "yr").agg(
        collect_set(entry).alias("entries")
    )
    vector = align_values_by_name("series_names", "entries").alias(f"{value_col}s")
    return entries_by_year.join(names_by_year, [*by, "yr"]).select(
        *by, "yr", "series_names", vector
    )


def build_panel_vectors(points: DataFrame) -> DataFrame:
    """Return ``panel_id, yr, series_names, readings``, with one array element per series in the panel."""
    finite_points = points.filter(is_finite("reading"))
    return build_year_vectors(finite_points, finite_points, ["panel_id"], "reading")


def build_panel_windows(points: DataFrame, shape: WindowShape) -> DataFrame:
    """Like :func:`build_supervised_windows` for panel vectors, using only years in which every series has a reading.

    Only the years are collected and indexed per panel. Each vector is then replicated to the windows that contain
    it, so the windows of a large panel are built across many tasks.
    """
    finite_points = points.filter(is_finite("reading"))
    entries = sort_array(collect_set(struct("series", "reading"))).alias("entries")
    vectors = finite_points.groupBy("panel_id", "yr").agg(entries)
    widths = finite_points.groupBy("panel_id").agg(
        count_distinct("series").alias("width")
    )
    complete = vectors.select("panel_id", "yr", size("entries").alias("width")).join(
        widths, ["panel_id", "width"]
    )
    panel_years = complete.groupBy("panel_id").agg(
        sort_array(collect_list("yr")).alias("yrs")
    )

    last_window = size("yrs") - shape.length
    pos = col("place")
    numbered = panel_years.filter(last_window >= 0).select(
        "*", posexplode("yrs").alias("place", "yr")
    )
    windows = sequence(
        greatest(pos - shape.length + 1, lit(0)), least(pos, last_window)
    ).alias("windows")
    joined = vectors.join(
        numbered.select("panel_id", "yr", "place", windows), ["panel_id", "yr"]
    )
    names_at_start = when(pos == col("window_no"), col("entries.series")).alias(
        "series"
    )
    span = sort_array(
        collect_list(
            struct("yr", col("entries.reading").alias("readings"), names_at_start)
        )
    )
    spans = (
        joined.withColumn("window_no", explode("windows"))
        .groupBy("panel_id", "window_no")
        .agg(span.alias("span"))
    )
    return spans.select(
        "panel_id",
        col("span.yr")[shape.n_in - 1].alias("end_yr"),
        col("span.series")[0].alias("series_names"),
        F.slice("span.readings", 1, shape.n_in).alias("inputs"),
        F.slice("span.readings", shape.n_in + 1, shape.n_out).alias("targets"),
    )
