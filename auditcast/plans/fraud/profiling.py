"""Profile the data quality, distributions and key cardinality of raw reports before cleaning and training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from auditcast.functions.values import (
    finite_or_null,
    is_inspected,
    is_uninspected,
    label_group,
    unit_price,
)
from auditcast.operators.imputation import has_keys, with_gaps_as_null
from auditcast.sources.tables import read_table

QUANTILE_ACCURACY = 10_000
DISTINCT_COUNT_RSD = 0.01


def report_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, zero quantities, null keys and duplicate reports per label."""
    reports = with_gaps_as_null(read_table(spark, data_dir, "reports"))
    report_counts = reports.groupBy(
        label_group().alias("label_group"), "id", "prod", "quant", "val"
    ).count()
    row_count = col("count")
    quant_is_null = col("quant").isNull()
    val_is_null = col("val").isNull()
    quality_checks = {
        "n_null_key": ~has_keys(),
        "n_no_quant": quant_is_null,
        "n_no_val": val_is_null,
        "n_no_both": quant_is_null & val_is_null,
        "n_zero_quant": col("quant") == 0,
    }
    return report_counts.groupBy("label_group").agg(
        F.sum(row_count).alias("n_reports"),
        *(
            F.sum(when(condition, row_count).otherwise(0)).alias(name)
            for name, condition in quality_checks.items()
        ),
        F.sum(row_count - 1).alias("n_repeats"),
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 1 to 99 of each numeric feature, to compare the labelled and scoring cohorts."""
    cohort = when(is_inspected(), "labelled").when(is_uninspected(), "scoring")
    measures = {
        "quant": finite_or_null("quant"),
        "val": finite_or_null("val"),
        "price": unit_price(),
    }
    values = (
        read_table(spark, data_dir, "reports")
        .withColumns({"cohort": cohort, **measures})
        .unpivot("cohort", list(measures), "measure", "value")
        .dropna()
    )
    percentiles = percentile_approx(
        "value", [pct / 100 for pct in range(1, 100)], QUANTILE_ACCURACY
    )
    return (
        values.groupBy("cohort", "measure")
        .agg(count("*").alias("n"), percentiles.alias("percentiles"))
        .select("*", posexplode("percentiles").alias("position", "estimate"))
        .select(
            "cohort", "measure", (col("position") + 1).alias("pct"), "n", "estimate"
        )
    )


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seller, product and seller-product cardinality per label and overall, to size the feature tables."""
    reports = read_table(spark, data_dir, "reports").filter(has_keys())
    keys = {
        "n_sellers": col("id"),
        "n_products": col("prod"),
        "n_pairs": xxhash64("id", "prod"),
    }
    estimates = (
        approx_count_distinct(key, DISTINCT_COUNT_RSD).alias(name)
        for name, key in keys.items()
    )
    exploded = reports.withColumn(
        "label_group", explode(array(label_group(), lit("all")))
    )
    return exploded.groupBy("label_group").agg(
        count("*").alias("n_reports"), *estimates
    )
