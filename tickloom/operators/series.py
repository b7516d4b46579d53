"""Per-coin daily series packed into arrays, for recurrences and kernels that window functions cannot express.

Each array has at most one element per calendar day, regardless of the coin's sampling frequency.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.session import get_task_count


def pack_series(daily_df: DataFrame, *value_cols: str) -> DataFrame:
    """Return one row per coin, with ``price_date`` and each of ``value_cols`` collected into date-ordered arrays."""
    columns = ("price_date", *value_cols)
    packed = daily_df.groupBy("coin_id").agg(
        F.sort_array(F.collect_list(F.struct(*columns))).alias("_days")
    )
    return packed.select(
        "coin_id", *[F.col(f"_days.{name}").alias(name) for name in columns]
    )


@dataclass(frozen=True)
class SeriesBatch:
    """An Arrow batch of packed series, exposed as flat arrays concatenated across coins."""

    coins: pa.RecordBatch

    def lengths(self) -> np.ndarray:
        return self.coins["price_date"].value_lengths().to_numpy().astype(np.int64)

    def starts(self) -> np.ndarray:
        """Return the offset of each coin's first day in the flattened arrays."""
        return np.cumsum(self.lengths()) - self.lengths()

    def owners(self) -> np.ndarray:
        """Return the parent row index of each element in the flattened arrays."""
        return np.repeat(np.arange(self.coins.num_rows), self.lengths())

    def values(self, name: str) -> np.ndarray:
        """Return a column as a flattened array, with nulls converted to NaN."""
        return self.coins[name].flatten().to_numpy(zero_copy_only=False)

    def later_days(self) -> list[np.ndarray]:
        """Return the flat indices of each time step after the first, for vectorizing a recurrence across coins."""
        starts, lengths = self.starts(), self.lengths()
        return [starts[lengths > step] + step for step in range(1, lengths.max())]

    def day_keys(self) -> dict[str, pa.Array]:
        """Return the key columns for a result with one row per coin and day."""
        return {
            "coin_id": self.coins["coin_id"].take(self.owners()),
            "price_date": self.coins["price_date"].flatten(),
        }


def map_series(
    series: DataFrame, func: Callable[[SeriesBatch], dict], schema: StructType
) -> DataFrame:
    """Repartition packed series and apply ``func`` to each batch to build the output columns. NaN becomes null."""
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = func(SeriesBatch(batch))
                arrays = [
                    pa.array(columns[field.name], field.type, from_pandas=True)
                    for field in arrow_schema
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)

    return series.repartition(get_task_count(series.sparkSession)).mapInArrow(
        process_batches, schema
    )
