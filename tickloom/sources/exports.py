"""Plain Parquet exports of the marts, for consumers without warehouse access."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import run_in_parallel
from tickloom.sources import filesystem
from tickloom.sources.commits import CommitLog


def export_marts(
    spark: SparkSession, marts: Mapping[str, DataFrame], folder: str
) -> dict[str, int]:
    """Overwrite ``<folder>/<name>`` for each mart and return the row counts read back from the written files.

    All marts are written to a staging directory before being renamed into place, so a failed write changes nothing.
    """
    for name in marts:
        filesystem.claim_output_dir(spark, f"{folder}/{name}")
    commit_log = _get_export_commit_log(spark, folder)
    write_id = commit_log.next_write()
    staging_dir = commit_log.path_of(write_id)

    def write_and_count(name: str) -> int:
        marts[name].write.parquet(
            f"{staging_dir}/{name}", compression=filesystem.MART_COMPRESSION
        )
        return spark.read.parquet(f"{staging_dir}/{name}").count()

    row_counts = run_in_parallel(
        spark, *[partial(write_and_count, name) for name in marts]
    )
    for name in marts:
        if filesystem.exists(spark, f"{folder}/{name}"):
            filesystem.move(spark, f"{folder}/{name}", f"{staging_dir}/{name}.replaced")
        filesystem.move(spark, f"{staging_dir}/{name}", f"{folder}/{name}")
    commit_log.publish(write_id)
    return dict(zip(marts, row_counts, strict=True))


def read_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an export with its file schema, falling back to the previous version if an export failed between renames."""
    path = f"{folder}/{name}"
    if not filesystem.exists(spark, path):
        backup_paths = (
            f"{staging_dir}/{name}.replaced"
            for staging_dir in reversed(obsolete_folders(spark, folder))
        )
        path = next(
            (
                backup_path
                for backup_path in backup_paths
                if filesystem.exists(spark, backup_path)
            ),
            path,
        )
    return spark.read.parquet(path)


def obsolete_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the directories that hold superseded and failed exports, oldest first."""
    commit_log = _get_export_commit_log(spark, folder)
    return [commit_log.path_of(write_id) for write_id in commit_log.writes()]


def _get_export_commit_log(spark: SparkSession, folder: str) -> CommitLog:
    return CommitLog(spark, f"{folder}/_attempts")
