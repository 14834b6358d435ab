import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, spark_partition_id, when

from auditcast.functions.draws import random_bits
from auditcast.operators import joins, ordering
from auditcast.operators.encoding import Vocabulary
from auditcast.operators.features import FeatureModel, FeatureOptions
from auditcast.plans.fraud import cleaning, monitoring, preparation
from tests.support import assert_matches_sql, to_pandas


def test_prefix_sums_span_partitions_of_skewed_group(spark, many_partitions):
    group_col = (
        when(col("id") % 10 < 7, "hot").when(col("id") % 10 < 9, "cold").alias("group")
    )
    df = spark.range(3000).select("id", group_col, (col("id") % 7).alias("amount"))
    actual = to_pandas(
        ordering.with_exclusive_prefix_sums(
            df, ["group"], ["id"], {"before": col("amount")}
        ),
        "id",
    )
    assert len(actual) == 3000
    assert (
        actual.before
        == actual.groupby("group", dropna=False).amount.cumsum() - actual.amount
    ).all()


@pytest.mark.parametrize("wanted", [0, 1, 777, 2000])
def test_exact_sample_selects_lowest_random_keys(spark, monkeypatch, wanted):
    monkeypatch.setattr(ordering, "DRAW_RANGE_BITS", 3)
    monkeypatch.setattr(ordering, "MAX_SORTED_DRAWS", 100)
    df = spark.range(2000)
    random_key = random_bits(1, "test", "id")
    is_sampled = ordering.exact_sample_condition(df, random_key, lambda _: wanted)
    actual = to_pandas(
        df.select(random_key.alias("draw"), is_sampled.alias("chosen")), "draw"
    )
    assert (actual.chosen == (np.arange(2000) < wanted)).all()


@pytest.mark.parametrize(
    "job",
    [cleaning.label_encode_keys, monitoring.score_auc, monitoring.best_cost_threshold],
)
def test_ranking_jobs_match_sql_across_partitions(
    spark, medium_dir, many_partitions, job
):
    assert_matches_sql(job(spark, medium_dir), job, medium_dir)


@pytest.mark.parametrize("job", [preparation.one_hot_keys, preparation.fraud_features])
def test_lookup_joins_match_sql_above_broadcast_threshold(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    assert_matches_sql(job(spark, awkward_dir), job, awkward_dir)


def test_shuffle_join_spreads_hot_and_null_keys_across_partitions(
    spark, monkeypatch, shuffled_joins
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 1)
    seller_id = when(col("row_id") % 3 == 0, -1).when(
        col("row_id") % 3 == 1, col("row_id")
    )
    df = spark.range(9000).toDF("row_id").withColumn("id", seller_id)
    vocabulary = Vocabulary.fit(df, ["id"])
    actual = to_pandas(
        vocabulary.with_codes(df).withColumn("task", spark_partition_id())
    )
    assert actual.task.value_counts().max() < 1500
    assert actual.id_code.equals(actual.id.rank(method="dense") - 1)


def test_high_cardinality_keys_get_unique_one_hot_indices(spark):
    constant_cols = dict.fromkeys(("quant", "val", "price"), lit(1.0)) | {
        "label": lit(0)
    }
    reports_df = spark.range(300_000).withColumns(
        {"row_id": col("id"), "prod": col("id") % 3, **constant_cols}
    )
    model = FeatureModel.fit(reports_df, FeatureOptions(one_hot=True))
    slots_df = model.examples(reports_df).select(explode("slots")).distinct()
    assert slots_df.count() == 300_003 and model.n_slots == 300_005


def test_optional_features_can_be_disabled(spark, small_dir):
    features_df = preparation.fraud_features(
        spark, small_dir, pair_means=False, poly=False
    )
    assert features_df.columns == [
        "row_id",
        "label",
        "id",
        "prod",
        "quant",
        "val",
        "price",
    ]
