"""Base classes and the file source shared by all streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tickloom.operators.keyed import union_batches
from tickloom.sources import filesystem
from tickloom.sources.tables import Grain

SOURCE_FILE_COLUMN = "_file"


def read_file_stream(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType, **options: str
) -> DataFrame:
    """Stream Parquet files at or under ``paths``, adding each row's source file path as ``_file``.

    The paths do not need to exist yet. Pass ``maxBytesPerTrigger`` to limit the batch size.
    """

    def read_path(path: str) -> DataFrame:
        # Use a glob pattern, which Spark accepts even if it matches nothing yet or only a single file.
        parent, _, name = filesystem.qualified(spark, path).rpartition("/")
        reader = spark.readStream.schema(schema).options(
            recursiveFileLookup="true", **options
        )
        return reader.parquet(f"{parent}/{{{name}}}").select(
            *schema.names, F.col("_metadata.file_path").alias(SOURCE_FILE_COLUMN)
        )

    return union_batches(*map(read_path, [paths] if isinstance(paths, str) else paths))


class StreamJob(ABC):
    """A streaming job with its checkpoints and tables under ``root``. A new job with the same root resumes from them."""

    def __init__(self, spark: SparkSession, root: str, grain: Grain = "month"):
        self.spark = spark
        self.root = root
        self.grain = grain

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start or resume the queries with a Spark trigger, such as ``processingTime="1 minute"``."""
        return [
            writer.option("checkpointLocation", f"{self.root}/progress/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self.writers(*streams).items()
        ]

    def drain(self, *streams: DataFrame) -> None:
        """Process all data available since the last checkpoint, then stop."""
        queries = self.start(*streams, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


class MicroBatchJob(StreamJob):
    """A streaming job that applies each micro-batch to its tables with ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. After a failure, Spark retries with the same rows and batch ID."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"batches": stream.writeStream.foreachBatch(self.apply)}
