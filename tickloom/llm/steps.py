"""Query plan helpers shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.scratch import create_scratch_dir

BROADCAST_LIMIT_SETTING = "spark.tickloom.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 16 << 20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_LIMIT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_GROUP_BYTES = 8 << 20


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory and read it back.

    The result survives executor loss, so the upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = create_scratch_dir(spark, "text")
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, "append", compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_cleanup)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Estimate a materialized DataFrame's size and hint a broadcast join if within the limit, else sort-merge."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )
    estimated_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return df.hint("broadcast" if estimated_bytes <= max_bytes else "merge")


def set_default_arrow_batch_limit(spark: SparkSession) -> None:
    """Set an Arrow batch size limit suited to long texts, if unset. A task keeps several copies of each batch."""
    if spark.conf.get(_ARROW_BATCH_LIMIT_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_LIMIT_SETTING, "7m")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def row_key(documents: DataFrame) -> Column:
    """Build a null-safe join key that distinguishes different texts with the same id."""
    text_hash = F.xxhash64(F.coalesce(documents["text"], F.lit("")))
    return F.struct(
        documents["doc_id"].cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select the join ``key`` and the full ``row``, nested in a struct to avoid column name collisions in joins."""
    return documents.select(row_key(documents).alias("key"), F.struct("*").alias("row"))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        row_key(documents).alias("key"), F.coalesce("text", F.lit("")).alias("text")
    )
