"""Read and write datasets as CSV files with headers, preserving free text on a round trip."""

from __future__ import annotations

import csv
import io
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from careledger import storage
from careledger.operators.skew import is_small
from careledger.sinks.parts import PART_COLUMN, in_parts, rows_per_file
from careledger.sinks.publication import (
    DEFAULT_PARTITION,
    Segment,
    Publication,
    new_run,
    serialise_schema,
)

_MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 200
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Without these two, Spark drops a NUL next to a quote and rewrites line endings inside quotes.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "mode": "FAILFAST",
    "multiLine": True,
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@contextmanager
def writing_in_place(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so that writes need no shuffle or sort.

    Each task keeps one file open per dataset, so a dataset gets a file from every task that holds
    some of its rows. A writer limit already set on the session is not overridden.
    """
    if spark.conf.get(_MAX_OPEN_FILES_CONF, None) is not None:
        yield
        return
    spark.conf.set(_MAX_OPEN_FILES_CONF, str(_MAX_OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.unset(_MAX_OPEN_FILES_CONF)


class CsvDatasets(Publication):
    """UTF-8 CSV with a header in every file. Lossless, except empty strings read back as null."""

    def write(self, rows: DataFrame, names: Collection[str] = ()) -> list[Segment]:
        run_dir = new_run()
        partitioned_df = rows if len(names) == 1 else self._gather(rows, names)
        # Multiline CSV is not splittable (one task reads each file), so cap the rows per file.
        writer = partitioned_df.write.options(
            **_CSV_OPTIONS, maxRecordsPerFile=rows_per_file(self.spark)
        )
        writer.partitionBy(self.key).csv(f"{self.root}/{run_dir}")
        segments = self._partition_pieces(run_dir, rows.schema)
        for name in sorted(set(names) - {segment.dataset for segment in segments}):
            segments.append(self._header_only(run_dir, name, rows.schema))
        return segments

    def _gather(self, rows: DataFrame, names: Collection[str]) -> DataFrame:
        skip_shuffle = 0 < len(names) < int(
            self.spark.conf.get(_MAX_OPEN_FILES_CONF)
        ) and not is_small(rows)
        return rows if skip_shuffle else super()._gather(rows, names)

    def _header_only(self, run_dir: str, name: str, schema: StructType) -> Segment:
        folder = f"{run_dir}/{self.key}={quote(name, safe='') or DEFAULT_PARTITION}"
        columns = [column for column in schema.names if column != self.key]
        _write_header(self.spark, f"{self.root}/{folder}", columns)
        return Segment(name, folder, serialise_schema(schema), rows=0)

    def _scan(self, pieces: list[Segment], schema: StructType) -> DataFrame:
        return self._scan_partitions(pieces, schema, format="csv", **_CSV_OPTIONS)


def write_files(rows: DataFrame, key: str, folder: str) -> list[str]:
    """Write the single dataset named by ``key`` to as few files as possible; return their paths."""
    spark = rows.sparkSession
    max_rows = rows_per_file(rows.sparkSession)
    with in_parts(rows, key, (), max_rows) as partitioned_df:
        writer = partitioned_df.drop(key).write.options(
            **_CSV_OPTIONS, maxRecordsPerFile=max_rows
        )
        writer.partitionBy(PART_COLUMN).csv(folder)
    part_count = sum(
        name.startswith(f"{PART_COLUMN}=") for name in storage.list_names(spark, folder)
    )
    part_dirs = [f"{folder}/{PART_COLUMN}={number}" for number in range(part_count)]
    files = [
        f"{part_dir}/{name}"
        for part_dir in part_dirs
        for name in storage.list_names(spark, part_dir)
    ]
    return files or [_write_header(spark, folder, rows.drop(key).columns)]


def read_files(
    spark: SparkSession, locations: Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV files this module wrote with the given schema, even if they have been moved."""
    return spark.read.load(list(locations), "csv", schema, **_CSV_OPTIONS)


def _write_header(spark: SparkSession, folder: str, columns: Sequence[str]) -> str:
    header = io.StringIO()
    location = f"{folder}/part-00000.csv"
    csv.writer(header, quoting=csv.QUOTE_ALL, lineterminator="\n").writerow(columns)
    storage.create_text(spark, location, header.getvalue())
    return location
