"""Queries that run each operator with production settings on a directory of ``<name>.parquet`` tables."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    decontamination,
    language_model,
    near_duplicates,
    pieces,
    repeats,
    style_tree,
    surrogates,
    toxicity,
    warc,
)
from tickloom.sources.scratch import create_scratch_dir

SURROGATE_SECRET_SETTING = "spark.tickloom.surrogates.secret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. The default is public: set your own before publishing a corpus."""
    return spark.conf.get(SURROGATE_SECRET_SETTING, "not a secret")


def is_held_out(num_folds: int) -> Column:
    """Flag documents in the holdout fold, one of ``num_folds`` deterministic folds. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a classifier trained on the labels of 80% of the ids."""
    documents = read_table(spark, data_dir, "documents")
    classifier = toxicity.fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out(5))
    )
    scores = toxicity.score_toxicity(documents, classifier)
    return scores.select(
        "doc_id", is_held_out(5).alias("held_out"), "score", "predicted"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark items, either verbatim or with different numbers, names and units."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.detect_contamination(documents, benchmark)


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's likelihood under a hidden Markov model and a unigram model trained on 90% of the ids."""
    documents = read_table(spark, data_dir, "documents")
    model = language_model.fit_language_model(documents.filter(~is_held_out(10)))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return language_model.score_documents(documents, model).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50 or more bytes that occur in an earlier document, and return per-document statistics."""
    deduplicated = repeats.find_repeats(
        read_table(spark, data_dir, "documents"), min_length=50
    ).remove_later_copies()
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate group, using five-word shingles and a similarity threshold of 0.85."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with surrogates, and count the replaced mentions."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.pseudonymize_pii(
        texts, get_surrogate_secret(spark), count_as="n_replaced"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, dropping navigation, ads and other boilerplate."""
    return style_tree.extract_main_text(read_table(spark, data_dir, "pages"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC, with revisit records for duplicate payloads, and read back the record metadata."""
    archive_dir = f"{create_scratch_dir(spark, 'warc')}/archives"
    warc.write_warc(
        read_table(spark, data_dir, "pages"),
        archive_dir,
        f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    is_revisit = F.col("record_type") == "revisit"
    content_length = warc.header_field("http_header", "Content-Length").cast("long")
    header_digest = F.substring_index(
        warc.header_field("header", "WARC-Payload-Digest"), ":", -1
    )
    return warc.read_warc(spark, archive_dir).select(
        warc.header_field("header", "Page-ID").cast("long").alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.octet_length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, header_digest)
        .otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        warc.header_field("header", "Refers-To-Page-ID")
        .cast("long")
        .alias("refers_to"),
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids, and report whether they decode back to the original text."""
    return pieces.encode_documents(
        read_table(spark, data_dir, "documents"),
        pieces.default_model_path(),
        verify=True,
    )
