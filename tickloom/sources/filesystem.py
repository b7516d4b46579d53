"""Hadoop FileSystem helpers for operations that Spark's reader and writer do not provide."""

import uuid
from contextlib import closing

from pyspark.sql import DataFrameWriter, SparkSession

# Marts are mostly high-cardinality doubles, which Spark's default codec fails to compress.
MART_COMPRESSION = "zstd"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted basenames of the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
    )


def get_last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the last name in :func:`list_matching_names` without fetching the rest. Hadoop sorts the matches."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def create_temp_dir(spark: SparkSession, folder: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def claim_output_dir(spark: SparkSession, folder: str) -> None:
    """Mark a directory as managed by this library. Raise ``FileExistsError`` if it holds unmanaged data.

    The marker file is stored in the parent directory so that it survives overwrites.
    """
    parent, _, name = qualified(spark, folder).rpartition("/")
    marker_path = f"{parent}/.{name}.tickloom"
    if exists(spark, marker_path):
        return
    if has_glob_match(spark, f"{folder}/*") or _is_file(spark, folder):
        raise FileExistsError(f"{folder} holds files that this library did not write")
    touch(spark, marker_path)


def overwrite(spark: SparkSession, writer: DataFrameWriter, folder: str) -> None:
    """Overwrite a managed output directory with Parquet. A mistyped path fails instead of deleting unrelated data."""
    claim_output_dir(spark, folder)
    writer.mode("overwrite").parquet(folder)
