"""k-nearest-neighbor (kNN) joins and classification against inspected reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, sqrt

from auditcast.functions.values import is_inspected, is_uninspected
from auditcast.operators.encoding import KEYS
from auditcast.operators.features import SCALED_COLUMNS, is_complete, get_priced_reports
from auditcast.operators.neighbors import (
    nearest_neighbors,
    nearest_neighbors_excluding_self,
    count_neighbor_votes,
)
from auditcast.operators.scaling import Scaler
from auditcast.runtime import ensure_min_partitions
from auditcast.sources.tables import read_table

APPROX_SEARCH_RADIUS_FRACTION = 0.25


def knn_join(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the exact ``k`` nearest inspected neighbors of each uninspected report, using unscaled features."""
    complete_reports = read_table(spark, data_dir, "coded_reports").filter(
        is_complete()
    )
    reports = complete_reports.select(
        "row_id", "insp", array("id", "prod", "quant", "val").alias("point")
    )
    queries = ensure_min_partitions(reports.filter(is_uninspected()).drop("insp"))
    candidates = reports.filter(is_inspected()).toDF(
        "neighbor_id", "neighbor_insp", "point"
    )
    return nearest_neighbors(queries, candidates, k).select(
        "row_id",
        "neighbor_no",
        "neighbor_id",
        "neighbor_insp",
        sqrt("squared_distance").alias("distance"),
    )


def knn_vote(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Classify uninspected reports by majority vote of the ``k`` nearest inspected ones, on standardized features."""
    reports = get_priced_reports(read_table(spark, data_dir, "coded_reports"))
    scaled = reports.withColumn(
        "point", Scaler.fit(reports.filter(is_inspected()), SCALED_COLUMNS).vector()
    )
    queries = ensure_min_partitions(
        scaled.filter(is_uninspected()).select("row_id", "point")
    )
    majority_vote = (2 * col("fraud_votes") > col("n_voters")).cast("int")
    votes = count_neighbor_votes(queries, scaled.filter(is_inspected()), k)
    return votes.select(
        "row_id", "fraud_votes", majority_vote.alias("prediction"), "radius"
    )


def approx_knn_join(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the approximate ``k`` nearest neighbors of each inspected report within its class.

    On tables large enough to be partitioned into cells, the search radius across cell boundaries is limited,
    which avoids most of the exact join's shuffle. The returned distances are always exact.
    """
    reports = get_priced_reports(read_table(spark, data_dir, "coded_reports")).filter(
        is_inspected()
    )
    scaled = reports.select(
        "row_id",
        "label",
        Scaler.fit(reports, KEYS + SCALED_COLUMNS).vector().alias("point"),
    )
    candidates = scaled.withColumnRenamed("row_id", "neighbor_id")
    neighbors = nearest_neighbors_excluding_self(
        ensure_min_partitions(scaled),
        candidates,
        k,
        ["label"],
        APPROX_SEARCH_RADIUS_FRACTION,
    )
    return neighbors.select(
        "row_id",
        "neighbor_no",
        "neighbor_id",
        sqrt("squared_distance").alias("distance"),
    )
