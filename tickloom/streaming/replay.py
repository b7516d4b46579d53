"""Replay historical data through a streaming job to preview its output before it goes live.

The replayed input files are temporary and last only as long as the Spark application,
so use a scratch directory for the job's root as well.
"""

from datetime import UTC, datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.time import parse_load_timestamp
from tickloom.session import run_in_parallel
from tickloom.sources import filesystem
from tickloom.sources.scratch import create_scratch_dir
from tickloom.streaming.job import StreamJob, read_file_stream

DEFAULT_NUM_DELIVERIES = 3


def replay(
    job: StreamJob, *tables: DataFrame, deliveries: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Replay the tables through the job and return its final output.

    Each table is split by load time into ``deliveries`` chunks, which are moved one at a time into that
    table's input directory. After each delivery, the job resumes from its checkpoint, processes all
    available files and stops.
    """
    spark = job.spark
    staging_dirs = run_in_parallel(
        spark, *[partial(_stage_deliveries, table, deliveries) for table in tables]
    )
    input_dirs = [create_scratch_dir(spark, "inbox") for _ in tables]
    streams = [
        read_file_stream(spark, input_dir, table.schema)
        for table, input_dir in zip(tables, input_dirs, strict=True)
    ]
    for delivery_id in range(deliveries):
        for staging_dir, input_dir in zip(staging_dirs, input_dirs, strict=True):
            filesystem.move(
                spark, f"{staging_dir}/{delivery_id}", f"{input_dir}/{delivery_id}"
            )
        job.drain(*streams)
    return job.read()


def _stage_deliveries(table: DataFrame, deliveries: int) -> str:
    """Write each delivery to a numbered subdirectory of a new staging directory and return that directory's path."""
    staging_dir = create_scratch_dir(table.sparkSession, "depot")
    delivery_dfs = [
        table.filter(condition)
        for condition in _build_delivery_filters(table, deliveries)
    ]
    run_in_parallel(
        table.sparkSession,
        *[
            partial(df.write.parquet, f"{staging_dir}/{i}")
            for i, df in enumerate(delivery_dfs)
        ],
    )
    return staging_dir


def _build_delivery_filters(table: DataFrame, deliveries: int) -> list[Column]:
    """Build filters that split a table into consecutive load-time ranges with roughly equal row counts."""
    quantiles = [i / deliveries for i in range(1, deliveries)]
    cutoffs_expr = F.percentile(
        F.unix_seconds(parse_load_timestamp()), quantiles, frequency=F.col("count")
    )
    cutoff_seconds = table.groupBy("_loaded_at").count().agg(cutoffs_expr).first()[
        0
    ] or [0] * len(quantiles)
    # ISO timestamps sort lexicographically, and string comparisons let predicate pushdown skip other deliveries' row groups.
    cutoff_filters = [
        F.col("_loaded_at") < datetime.fromtimestamp(int(cutoff) + 1, UTC).isoformat()
        for cutoff in cutoff_seconds
    ]
    return [
        ~before_start & before_end
        for before_start, before_end in pairwise(
            [F.lit(False), *cutoff_filters, F.lit(True)]
        )
    ]
