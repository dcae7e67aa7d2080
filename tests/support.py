"""Test helpers for building small tables and comparing results as multisets of rows."""

from __future__ import annotations

import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from careledger.layouts import TABLE_SCHEMAS
from careledger.operators.skew import MIN_CHUNK_ROWS, SMALL_INPUT_BYTES
from careledger.sinks.publication import Publication

LARGE_INPUT_CONF = {
    SMALL_INPUT_BYTES: 0,
    MIN_CHUNK_ROWS: 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def get_schema(name: str) -> StructType:
    schema = TABLE_SCHEMAS[name]
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema.

    Omitted columns default to null, except the first, which defaults to the 1-based row number.
    """
    schema = to_arrow_schema(get_schema(name))
    return pa.Table.from_pylist(
        [{schema.names[0]: n} | r for n, r in enumerate(rows, 1)], schema
    )


def table(spark, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), get_schema(name))


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Count occurrences of each row, rounding floats to ten significant digits."""
    arrow = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in zip(*[column.to_pylist() for column in arrow.columns])
    )


def values(df: DataFrame, column) -> list:
    return df.select(column).toArrow().column(0).to_pylist()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    actual = df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert to_multiset(actual) == to_multiset(expected)


def local_files(publication: Publication, name: str) -> list[Path]:
    return [
        Path(location.removeprefix("file:"))
        for location in publication.locations()[name]
    ]


def physical_plan(df: DataFrame) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        return df._jdf.queryExecution().executedPlan().toString()


def record_plans(monkeypatch) -> list[str]:
    """Patch collect, count, toArrow and Parquet writes to record physical plans in the returned list."""
    plans = []

    def patch_action(target_class, action: str, get_df) -> None:
        original_action = getattr(target_class, action)

        def record_and_run(self, *args, **kwargs):
            plans.append(physical_plan(get_df(self)))
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(target_class, action, record_and_run)

    for action in ("collect", "count", "toArrow"):
        patch_action(ClassicDataFrame, action, lambda df: df)
    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    return plans


def count_file_scans(plans: list[str], location_pattern: str) -> int:
    """Count the FileScan nodes in the plans whose location matches the given regex."""
    return len(
        re.findall(
            rf"FileScan .*Location: \S+ paths\)\[[^]]*{location_pattern}",
            "\n".join(plans),
        )
    )


@contextmanager
def settings(spark, changes: dict):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class Stopped(Exception):
    pass


@contextmanager
def stop_at_commit(monkeypatch, number: int = 1):
    """Simulate a job failure just before commit `number` (1-based), after its files are written."""
    original_commit, calls = Publication.commit, []

    def commit_or_fail(self, *args, **kwargs):
        calls.append(self.root)
        if len(calls) >= number:
            raise Stopped("stopped by the test")
        original_commit(self, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(Publication, "commit", commit_or_fail)
        yield
