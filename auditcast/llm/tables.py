"""Corpus table schemas and readers. Table ``t`` is the Parquet file or directory ``<data_dir>/t.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from auditcast.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
}
N_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_min_partitions(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning only if it has fewer partitions than cores."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout excluded from all model training. Null ids are held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % N_FOLDS == 0, lit(True))
