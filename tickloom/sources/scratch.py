"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources import filesystem


def _get_shared_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    scratch_dir = (
        f"{_get_shared_scratch_root(spark)}/tickloom-{label}-{uuid.uuid4().hex}"
    )
    filesystem.create_temp_dir(spark, scratch_dir)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    This truncates lineage, and the result survives executor loss. Downstream steps can use column
    pruning and choose join strategies based on the actual data size.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "step")
    df.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)
