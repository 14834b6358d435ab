"""Training corpus pipeline: language ID, quality filtering, near deduplication, secret redaction and packing.

Every stage takes ``(spark, docs, sf_dir)`` and uses the previous stage's full output, both to process and to fit
its models. All but the last return only the ``documents`` columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from auditcast.llm import jaccard_join, language, packing, quality, secret_scan
from auditcast.llm.frames import checkpoint_to_storage
from auditcast.llm.jobs import MIN_QUALITY, WORD_TOKENIZER, select_trusted_ids
from auditcast.llm.tables import is_held_out, read_with_min_partitions, read_table
from auditcast.llm.token_cache import resolve_tokenizer_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no dominant language.

    ``lang`` is left unchanged. If there are no language labels to train on, only documents without letters are dropped.
    """
    docs = docs.select(*COLUMNS)
    model = language.fit_language_model(docs.filter(~is_held_out()))
    return (
        language.filter_by_language(docs, model)
        if model.languages
        else docs.filter(col("text").rlike(r"\p{L}"))
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or a low quality score. ``labels`` provides the positive training examples."""
    docs = docs.select(*COLUMNS)
    model = quality.fit_quality_model(
        docs.filter(~is_held_out()),
        select_trusted_ids(read_table(spark, sf_dir, "labels")),
    )
    return quality.filter_by_quality(docs, model, MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest ``doc_id``, per cluster of exact and near duplicates. Null IDs are dropped."""
    return jaccard_join.drop_near_duplicates(docs.select(*COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. No documents are dropped."""
    docs = docs.select(*COLUMNS)
    model = secret_scan.fit_secret_model(secret_scan.bootstrap_findings(docs))
    return secret_scan.redact_secrets(docs, model).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a sequence of at most 2,048 tokens."""
    chunks = packing.tokenize_and_split(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    packed = packing.pack(chunks.withColumn("ids_crc32", crc32("ids")))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", identify_languages),
    ("quality_classifier", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to shared storage as Parquet."""
    docs = read_with_min_partitions(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = checkpoint_to_storage(apply_stage(spark, docs, sf_dir))
    return docs
