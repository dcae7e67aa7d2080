"""Batch and streaming readers for Parquet tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careledger import storage
from careledger.layouts import TABLE_SCHEMAS


def table_location(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``: a single Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_location(data_dir, table_name)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream of incoming Parquet files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    location = table_location(data_dir, table_name)
    if storage.is_file(spark, location):
        # The streaming file source needs a directory or a glob, so match a single file with a glob.
        location = table_location(data_dir, "{" + table_name + "}")
    return reader.parquet(location)
