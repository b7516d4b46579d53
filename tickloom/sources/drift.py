"""Read Parquet files with schema drift, where column types differ between files.

Tools that infer a schema per file store an integer column as a double if it contains a null,
and give an all-null column the null type. Spark can neither merge these schemas nor read the files
with a single schema, so files are grouped by physical schema and each group is scanned separately.
"""

import json
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_type

from tickloom.operators.keyed import union_batches
from tickloom.schemas import build_schema
from tickloom.session import create_small_dataframe
from tickloom.sources import filesystem
from tickloom.sources.tables import read_parquet_dirs

# Spark widens Parquet unsigned integers to these types on read.
_UNSIGNED_TYPE_WIDENING = {
    pa.uint8(): pa.int16(),
    pa.uint16(): pa.int32(),
    pa.uint32(): pa.int64(),
    pa.uint64(): pa.decimal128(20),
}
# A Parquet file ends with a 4-byte little-endian footer length followed by 4 magic bytes.
_TRAILER_BYTES = 8


def scan_mixed_types(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read all files under ``path`` and cast them to ``schema``. Values that do not fit the target type become null.

    Schema discovery requires an extra pass over the files, each of which must be under 2 GB. Compact
    archives that are read frequently.
    """
    dfs = [create_small_dataframe(spark, [], schema)]
    if filesystem.exists(spark, path):
        for file_schema, file_paths in _group_files_by_schema(
            spark, schema.names, path
        ):
            cast_cols = [
                _cast_to_field_type(file_schema, field).alias(field.name)
                for field in schema
            ]
            dfs.append(
                read_parquet_dirs(spark, file_schema, file_paths).select(cast_cols)
            )
    return union_batches(*dfs)


def _group_files_by_schema(
    spark: SparkSession, names: list[str], path: str
) -> Iterator[tuple[StructType, list[str]]]:
    """Yield each distinct file schema with the glob-escaped paths of its files.

    Files are opened through Spark, so the session's credentials apply. The collected result is about
    the size of a normal scan's file listing.
    """
    length_bytes = [
        F.conv(F.hex(F.substring("content", n - _TRAILER_BYTES, 1)), 16, 10).cast("int")
        for n in range(4)
    ]
    footer_length = sum(byte * 256**i for i, byte in enumerate(length_bytes))
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup="true")
    footers_df = files_df.select(
        "path", F.substr("content", -(footer_length + _TRAILER_BYTES)).alias("footer")
    )
    file_schemas_df = footers_df.mapInArrow(
        partial(_read_footers, names), "path string, schema string"
    )
    for schema_json, paths in sorted(
        file_schemas_df.groupBy("schema").agg(F.collect_list("path")).collect()
    ):
        yield StructType.fromJson(json.loads(schema_json)), [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in paths
        ]


def _read_footers(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def extract_schema_json(footer: pa.BinaryScalar) -> str:
        arrow_types = {
            field.name: field.type
            for field in pq.read_schema(pa.BufferReader(footer.as_buffer()))
        }
        typed_names = [
            name for name in names if arrow_types.get(name, pa.null()) != pa.null()
        ]
        return build_schema(
            **{
                name: from_arrow_type(
                    _UNSIGNED_TYPE_WIDENING.get(arrow_types[name], arrow_types[name])
                )
                for name in typed_names
            }
        ).json()

    for batch in batches:
        yield batch.select(["path"]).append_column(
            "schema", pa.array(map(extract_schema_json, batch["footer"]), pa.string())
        )


def _cast_to_field_type(file_schema: StructType, field: StructField) -> Column:
    if field.name not in file_schema.names:
        return F.lit(None).cast(field.dataType)
    value = F.col(field.name)
    if isinstance(field.dataType, IntegralType) and isinstance(
        file_schema[field.name].dataType, FractionalType
    ):
        value = F.when(value == F.rint(value), value)
    return value.try_cast(field.dataType)
