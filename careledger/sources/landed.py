"""Parse a DataFrame of CSV and XLSX files into a DataFrame of records.

The input has one row per file, with its bytes in ``content``; Spark distributes the files across
executors. Each file is accepted or rejected as a whole, and a malformed file never fails the job.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careledger import storage
from careledger.operators.skew import repartition_to_cores
from careledger.session import create_literal_df
from careledger.sources import csv_text
from careledger.sources.sheet_reader import READ_ERRORS, read_first_sheet

FORMATS = ("csv", "xlsx")

_PARSE_RESULT_SCHEMA = (
    "verdict string, row_count bigint, row_no bigint, cells array<string>"
)
_RECORDS_PER_BATCH = 5000


def read_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read a directory, returning each file's relative ``path`` and ``content``."""
    directory = storage.qualify_location(spark, directory)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    # Spark lists zero-byte files but returns no rows for them. Add them so they can be rejected.
    paths_df = create_literal_df(
        spark, [(unquote(uri),) for uri in list_input_files(files)], "path string"
    )
    empty_files_df = paths_df.join(files, "path", "left_anti").withColumn(
        "content", F.lit(b"")
    )
    relative_path = F.substr("path", F.lit(len(directory.rstrip("/")) + 2))
    return (
        files.select("path", "content")
        .unionByName(empty_files_df)
        .withColumn("path", relative_path)
    )


def list_input_files(df: DataFrame) -> list[str]:
    """Return a DataFrame's sorted input file URIs, normalised to match ``_metadata.file_path``."""
    return sorted(uri.replace(":///", ":/", 1) for uri in df.inputFiles())


def parse_files(files: DataFrame, with_records: bool = True) -> DataFrame:
    """Validate each file and parse its data records.

    ``files`` has ``content``, ``format`` and the expected column count in ``width``; its other
    columns are passed through. The result adds ``verdict`` (``ok``, ``wrong_width`` or
    ``unreadable``), the ``row_count`` of an accepted file, and each record's 1-based ``row_no``
    and ``cells``. A file with no records still produces one row, with a null ``row_no``.
    """
    return parse_csv(files, with_records).unionByName(
        parse_workbooks(files, with_records)
    )


def get_file_verdicts(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file from a :func:`parse_files` result."""
    return parsed_df.filter("row_no IS NULL OR row_no = 1").drop("row_no", "cells")


def bind_records(
    parsed_df: DataFrame, leading_columns: Sequence[str], layout: Sequence[str]
) -> DataFrame:
    """Map :func:`parse_files` records to the layout's columns by position. Empty cells are null."""
    cell_exprs = [f"get(cells, {index}) AS {name}" for index, name in enumerate(layout)]
    return parsed_df.filter("row_no IS NOT NULL").selectExpr(
        *leading_columns, *cell_exprs
    )


def _get_passthrough_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name not in ("content", "width")]


def parse_csv(files: DataFrame, with_records: bool = True) -> DataFrame:
    """Parse the CSV files using only built-in Spark functions. See :func:`parse_files`."""
    text = F.col("text")
    verdict = (
        F.when(text.isNull() | csv_text.is_blank(text), "unreadable")
        .when(csv_text.is_well_formed(text, F.col("width")), "ok")
        .when(csv_text.is_well_formed(text), "wrong_width")
        .otherwise("unreadable")
    )
    validated_df = (
        files.filter("format = 'csv'")
        .withColumn("text", csv_text.decode(F.col("content")))
        .withColumn("verdict", verdict)
        .withColumn(
            "records", F.when(F.col("verdict") == "ok", csv_text.split_records(text))
        )
        .withColumn("row_count", F.expr("array_size(records) - 1L"))
    )
    file_columns = [*_get_passthrough_columns(files), "verdict", "row_count"]
    if not with_records:
        return validated_df.selectExpr(
            *file_columns,
            "CAST(NULL AS bigint) AS row_no",
            "CAST(NULL AS array<string>) AS cells",
        )
    data_records_expr = "slice(records, 2, int(row_count))"
    exploded_df = validated_df.selectExpr(
        *file_columns, f"posexplode_outer({data_records_expr}) AS (index, record)"
    )
    cells = csv_text.parse_fields(F.col("record")).alias("cells")
    return exploded_df.select(*file_columns, F.expr("index + 1L AS row_no"), cells)


def parse_workbooks(files: DataFrame, with_records: bool = True) -> DataFrame:
    """Parse only the first sheet of each XLSX file. See :func:`parse_files`."""
    files, passthrough_columns = files.filter(
        "format = 'xlsx'"
    ), _get_passthrough_columns(files)
    schema = StructType(
        [
            *files.select(*passthrough_columns).schema,
            *StructType.fromDDL(_PARSE_RESULT_SCHEMA),
        ]
    )
    column_names = schema.names

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, (content, width) in enumerate(
                zip(batch["content"], batch["width"])
            ):
                verdict, row_count, blocks = _read_sheet(
                    content.as_py(), width.as_py(), with_records
                )
                for row_no, cells in _add_row_numbers(blocks):
                    size = len(cells)
                    passthrough_arrays = (
                        batch.select(passthrough_columns)
                        .take(pa.repeat(index, size))
                        .columns
                    )
                    validation_arrays = pa.repeat(verdict, size), pa.repeat(
                        pa.scalar(row_count, "int64"), size
                    )
                    yield pa.record_batch(
                        [*passthrough_arrays, *validation_arrays, row_no, cells],
                        column_names,
                    )

    return repartition_to_cores(
        files.select(*passthrough_columns, "width", "content")
    ).mapInArrow(parse_partition, schema)


def _add_row_numbers(blocks: list[pa.Array]) -> Iterator[tuple[pa.Array, pa.Array]]:
    if not blocks:
        yield pa.nulls(1, pa.int64()), pa.nulls(1, pa.list_(pa.string()))
    start_row = 1
    for cells in blocks:
        yield pa.array(range(start_row, start_row + len(cells)), pa.int64()), cells
        start_row += len(cells)


def _read_sheet(
    content: bytes, width: int, with_records: bool
) -> tuple[str, int | None, list[pa.Array]]:
    """Return a workbook's verdict and, if it is valid, its row count and optionally its rows."""
    try:
        rows = filter(any, read_first_sheet(io.BytesIO(content)))
        header = next(rows, None)
        if header is None:
            return "unreadable", None, []
        width_ok = any(header[width - 1 : width]) and not any(header[width:])
        row_count, blocks = 0, []
        while block := list(islice(rows, _RECORDS_PER_BATCH)):
            row_count, width_ok = row_count + len(block), width_ok and not any(
                any(row[width:]) for row in block
            )
            if with_records and width_ok:
                cells = [[cell or None for cell in row[:width]] for row in block]
                blocks.append(pa.array(cells, pa.list_(pa.string())))
    except READ_ERRORS:
        return "unreadable", None, []
    return ("ok", row_count, blocks) if width_ok else ("wrong_width", None, [])
