"""Read and write datasets as compressed XLSX workbooks on the executors.

Executors stream the files through Arrow's file systems: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careledger.functions.expressions import quoted
from careledger.functions.text import nullify_blank_elements
from careledger.operators.bundles import BUNDLE_COLUMN, bundled_columns, with_bundle
from careledger.sinks.cell_values import get_cell_kind, from_cell, to_cell
from careledger.sinks.fixed_names import FixedNameFolder
from careledger.sinks.parts import PART_COLUMN, MAX_SHEET_ROWS, in_parts, rows_per_file
from careledger.sinks.publication import Segment, Publication, new_run, serialise_schema
from careledger.sinks.sheet_markup import (
    TEXT,
    open_file,
    open_filesystem,
    read_sheet,
    render_row_xml,
    write_sheet,
)

_COPY_SUFFIX = ".copy"
_POSITION_COLUMN = "_position"
# Bytes of cell text rendered to XML at a time. The XML is many times larger than the input.
_SLICE_BYTES = 2 << 20


class WorkbookDatasets(Publication):
    """Publish one workbook per dataset, rolling over to a new file every ``sheet_rows`` rows.

    Values round-trip exactly, with microsecond precision. If ``keep_empty_text`` is false, empty
    strings are read as null like any other blank cell. ``headers`` maps column names to their
    published names. ``order`` sorts each dataset across all its files, ascending with nulls last.
    ``hidden`` columns can be used as sort keys but are not written.

    With ``fixed_names``, a copy of each current workbook is kept at ``root/DATASET.xlsx``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str = "dataset",
        *,
        headers: Mapping[str, str] | None = None,
        order: Sequence[str] = (),
        hidden: Sequence[str] = (),
        sheet_rows: int | None = None,
        keep_empty_text: bool = True,
        fixed_names: bool = False,
    ):
        super().__init__(spark, root, key)
        self.fixed_names = fixed_names
        sheet_rows = rows_per_file(spark) if sheet_rows is None else sheet_rows
        if not 0 < sheet_rows <= MAX_SHEET_ROWS:
            raise ValueError(f"a sheet holds from 1 to {MAX_SHEET_ROWS} data rows")
        self.headers = headers or {}
        self.order = order
        self.hidden = hidden
        self.sheet_rows = sheet_rows
        self.keep_empty_text = keep_empty_text

    def write(
        self,
        rows: DataFrame,
        names: Collection[str] = (),
        row_counts: Mapping[str, int] | None = None,
    ) -> list[Segment]:
        """Write the workbooks. Pass exact ``row_counts`` for all datasets to avoid a scan."""
        schema = StructType(
            [field for field in rows.schema if field.name not in self.hidden]
        )
        fields = [field for field in schema if field.name != self.key]
        cell_kinds = [get_cell_kind(field.dataType) for field in fields]
        header_cells = [
            pa.array([self.headers.get(field.name, field.name)]) for field in fields
        ]
        (header,) = render_row_xml(header_cells, [TEXT] * len(header_cells))
        prefix = f"{new_run()}/{self.key}"
        writer = _WorkbookWriter(
            self.root, prefix, header, cell_kinds, self.sheet_rows, self.fixed_names
        )
        cell_exprs = [
            F.expr(to_cell(quoted(field.name), field.dataType)) for field in fields
        ]
        non_sort_columns = [
            field.name for field in fields if field.name not in self.order
        ]

        def bundle_cells(df: DataFrame) -> DataFrame:
            return with_bundle(df, cell_exprs).drop(*non_sort_columns)

        with in_parts(
            rows, self.key, self.order, self.sheet_rows, bundle_cells, row_counts
        ) as partitioned_df:
            written_files = (
                partitioned_df.selectExpr(quoted(self.key), PART_COLUMN, BUNDLE_COLUMN)
                .mapInArrow(
                    writer.write_partition, "name string, path string, rows bigint"
                )
                .collect()
            )
        for name in set(names) - {file.name for file in written_files}:
            written_files.append(writer.write(name, "empty", iter(())))
        serialised_schema = serialise_schema(schema)
        return sorted(
            Segment(name, path, serialised_schema, count)
            for name, path, count in written_files
        )

    def read(
        self, names: Collection[str] | None = None, position: str | None = None
    ) -> DataFrame:
        """Read the current rows. ``position`` names an optional per-dataset row number column."""
        df = super().read(names)
        return (
            df.withColumnRenamed(_POSITION_COLUMN, position)
            if position
            else df.drop(_POSITION_COLUMN)
        )

    def _expose(self, pieces: list[Segment], changed_datasets: set[str]) -> None:
        if self.fixed_names:
            folder = FixedNameFolder(self.spark, self.root)
            for name in changed_datasets:
                copy_paths = [
                    f"{self.root}/{p.path}{_COPY_SUFFIX}"
                    for p in pieces
                    if p.dataset == name
                ]
                folder.place(f"{name}.xlsx", copy_paths)

    def _empty(self, schema: StructType) -> DataFrame:
        return (
            super()
            ._empty(schema)
            .drop(*self.hidden)
            .withColumn(_POSITION_COLUMN, F.expr("0L"))
        )

    def _scan(self, pieces: list[Segment], schema: StructType) -> DataFrame:
        non_empty_segments = [segment for segment in pieces if segment.rows]
        if not non_empty_segments:
            return self._empty(schema)
        row_offsets, starts = Counter(), {}
        for segment in non_empty_segments:
            starts[segment.path] = segment.dataset, row_offsets[segment.dataset] + 1
            row_offsets[segment.dataset] += segment.rows
        fields = [field for field in schema if field.name != self.key]
        files_df = self.spark.read.load(
            [f"{self.root}/{path}" for path in starts], "binaryFile"
        )
        cells_df = files_df.select(
            F.substring_index("path", "/", -4), "path"
        ).mapInArrow(
            partial(_read_files, starts=starts, width=len(fields)),
            "name string, position bigint, cells array<string>",
        )
        if not self.keep_empty_text:
            cells_df = cells_df.withColumn("cells", nullify_blank_elements("cells"))
        value_exprs = {
            f.name: from_cell(f"get(cells, {i})", f.dataType)
            for i, f in enumerate(fields)
        }
        columns = [
            f"{value_exprs.get(name, 'name')} AS {quoted(name)}"
            for name in schema.names
        ]
        return cells_df.selectExpr(*columns, f"position AS {_POSITION_COLUMN}")


def read_files(
    spark: SparkSession, locations: Sequence[str], schema: StructType
) -> DataFrame:
    """Read workbooks that this sink wrote with the given schema, from any location."""
    width = len(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for location in itertools.chain.from_iterable(batch[0] for batch in batches):
            for cells in _read_row_blocks(location.as_py(), width):
                yield pa.record_batch({"cells": cells})

    files_df = spark.read.load(list(locations), "binaryFile").select("path")
    value_exprs = [
        from_cell(f"get(cells, {index})", f.dataType) for index, f in enumerate(schema)
    ]
    return (
        files_df.mapInArrow(read_partition, "cells array<string>")
        .selectExpr(*value_exprs)
        .toDF(*schema.names)
    )


@dataclass(frozen=True)
class _WorkbookWriter:
    """Executor-side writer for one run's workbooks. Emits one metadata row per file."""

    root: str
    prefix: str
    header: bytes
    kinds: Sequence[int | None]
    sheet_rows: int
    with_copy: bool

    def write(
        self, name: str, part_id: str, rows: Iterator[bytes]
    ) -> tuple[str, str, int]:
        safe_name = quote(name, safe="")[:150]
        path = f"{self.prefix}={safe_name}/{safe_name.lstrip('._')}-{part_id}.xlsx"
        row_count = write_sheet(
            f"{self.root}/{path}", self.header, rows, self.sheet_rows
        )
        if self.with_copy:
            filesystem, fs_path = open_filesystem(f"{self.root}/{path}")
            filesystem.copy_file(fs_path, fs_path + _COPY_SUFFIX)
        return name, path, row_count

    def markup(self, bundles: pa.Array) -> list[bytes]:
        return render_row_xml(bundled_columns(bundles, len(self.kinds)), self.kinds)

    def write_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        attempt_id = TaskContext.get().taskAttemptId()
        keyed_rows = itertools.chain.from_iterable(
            zip(batch[0].tolist(), batch[1].tolist(), self.markup(batch[2]))
            for batch in _split_batches(batches)
        )
        for (name, part), group in itertools.groupby(keyed_rows, itemgetter(0, 1)):
            rows = map(itemgetter(2), group)
            # Roll over to a new file when the current one is full. File names include the task
            # attempt ID, so only the files from the successful attempt are committed.
            for sheet_index, first_row in enumerate(rows):
                part_id = f"{part:07}-{sheet_index:05}-{attempt_id}"
                file_info = self.write(
                    name, part_id, itertools.chain([first_row], rows)
                )
                yield pa.record_batch(
                    [[value] for value in file_info], ["name", "path", "rows"]
                )


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Halve batches until each fits in ``_SLICE_BYTES`` or has one row, preserving row order."""
    for batch in batches:
        if batch.nbytes > _SLICE_BYTES and (midpoint := len(batch) // 2):
            yield from _split_batches([batch[:midpoint], batch[midpoint:]])
        else:
            yield batch


def _read_row_blocks(location: str, width: int) -> Iterator[pa.Array]:
    """Stream a workbook's rows in blocks so that task memory does not grow with file size."""
    with open_file(location) as source:
        yield from read_sheet(source, width)


def _read_files(
    batches: Iterator[pa.RecordBatch], starts: Mapping[str, tuple[str, int]], width: int
) -> Iterator[pa.RecordBatch]:
    for path, location in itertools.chain.from_iterable(
        zip(*batch.columns) for batch in batches
    ):
        name, start_row = starts[path.as_py()]
        for cells in _read_row_blocks(location.as_py(), width):
            positions = pa.array(range(start_row, start_row + len(cells)), pa.int64())
            names = pa.repeat(name, len(cells))
            yield pa.record_batch(
                {"name": names, "position": positions, "cells": cells}
            )
            start_row += len(cells)
