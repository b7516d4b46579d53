"""Corpus preprocessing pipeline: filter toxic, near-duplicate and contaminated documents, pseudonymize PII, tokenize.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All stages except the last preserve the input columns. Null and empty texts pass every filter and produce
no token IDs; see the individual operators for how null and duplicate IDs are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import decontamination, near_duplicates, pieces, surrogates, toxicity
from tickloom.llm.queries import read_table, get_surrogate_secret
from tickloom.llm.steps import set_default_arrow_batch_limit, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labeled documents in ``sf_dir`` and drop the documents it predicts as toxic."""
    set_default_arrow_batch_limit(spark)
    classifier = toxicity.fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, classifier)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and, if ``n_chars`` is present, recompute it for the modified rows."""
    if "n_chars" not in docs.columns:
        return surrogates.pseudonymize_pii(docs, get_surrogate_secret(spark))
    temp_count_col = "_" * (max(map(len, docs.columns)) + 1)
    pseudonymized_df = surrogates.pseudonymize_pii(
        docs, get_surrogate_secret(spark), count_as=temp_count_col
    )
    n_chars = F.when(F.col(temp_count_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return pseudonymized_df.withColumn("n_chars", n_chars).drop(temp_count_col)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they decode back to the original text."""
    set_default_arrow_batch_limit(spark)
    return pieces.encode_documents(docs, pieces.default_model_path(), verify=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
