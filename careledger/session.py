"""SparkSession configuration and helpers for job code."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # The JVM does not JIT-compile larger methods, so fall back from whole-stage codegen above this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs generate more classes than the default cache size of 100, and streams reuse them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds artifacts, and per-session class loaders recompile the same code for each session.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the call site of each column expression costs several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Results do not depend on its settings, so any session works."""
    builder = SparkSession.builder.appName("careledger")
    if master:
        builder = builder.master(master)
    return builder.config(map=DEFAULT_SETTINGS | dict(settings or {})).getOrCreate()


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame via Arrow, so it has exact size statistics and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
