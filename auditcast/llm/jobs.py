"""Jobs that run each corpus operator on its full table with production settings and return a flat report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length, sha2, size

from auditcast.llm import bpe, packing, spans
from auditcast.llm.embedding_dedup import find_near_duplicate_vectors
from auditcast.llm.jaccard_join import find_similar_documents
from auditcast.llm.language import fit_language_model
from auditcast.llm.main_text import extract_main_text
from auditcast.llm.personal_data import fit_personal_data_model
from auditcast.llm.personal_labelers import BASE_KINDS
from auditcast.llm.quality import fit_quality_model
from auditcast.llm.secret_candidates import BASE_RULES
from auditcast.llm.secret_scan import bootstrap_findings, fit_secret_model
from auditcast.llm.tables import is_held_out, read_with_min_partitions, read_table
from auditcast.llm.token_cache import ID_TYPE, resolve_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
MIN_QUALITY = 0.3


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's link count, component and kept flag at a cosine threshold of 0.98 within its label."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's five-word shingle count, component and link count at a Jaccard threshold of 0.75."""
    components = find_similar_documents(
        read_with_min_partitions(spark, data_dir, "documents")
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's primary language, the fraction of words in that language, and its segment count.

    ``held_out`` documents are excluded from training.
    """
    docs = read_with_min_partitions(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out()))
    return docs.select("doc_id", model.identify("text").alias("found")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        size("found.segments").alias("n_segments"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte-level BPE token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_with_min_partitions(spark, data_dir, "documents")
    round_trip_col = bpe.encode_and_decode(
        "text", resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return docs.select("doc_id", round_trip_col.alias("coded")).select(
        "doc_id",
        (octet_length("coded.ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's email, IP address, card and phone number counts, along with all its PII spans."""
    docs = read_table(spark, data_dir, "documents")
    findings = docs.select(
        "doc_id", fit_personal_data_model(docs).spans("text").alias("found")
    )
    return findings.select("doc_id", *spans.span_report_columns("found", BASE_KINDS))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's main text and its length in code points."""
    pages = read_with_min_partitions(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being high quality and whether it is at least ``MIN_QUALITY``.

    Training excludes ``held_out`` documents and uses only positive labels.
    """
    docs = read_with_min_partitions(spark, data_dir, "documents")
    model = fit_quality_model(
        docs.filter(~is_held_out()),
        select_trusted_ids(read_table(spark, data_dir, "labels")),
    )
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document chunk's token id checksum and its position in a packed sequence of up to 2,048 tokens."""
    docs = read_with_min_partitions(spark, data_dir, "documents")
    chunks = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret assignment, access key and long hex string counts, and all its secret spans."""
    docs = read_with_min_partitions(spark, data_dir, "documents")
    findings = docs.select(
        "doc_id",
        fit_secret_model(bootstrap_findings(docs)).spans("text").alias("found"),
    )
    return findings.select(
        "doc_id", *spans.span_report_columns("found", list(BASE_RULES))
    )


def select_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents that are labelled high quality and not held out."""
    return labels.filter((col("quality") == 1) & ~is_held_out()).select("doc_id")
