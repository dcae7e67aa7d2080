"""Deliver single tables as CSV or XLSX files with fixed names and no manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careledger.sinks import csv_files, workbooks
from careledger.sinks.fixed_names import FixedNameFolder
from careledger.storage import ScratchSpace

_DELIVERY_KEY = "_delivery"


def deliver_file(rows: DataFrame, folder: FixedNameFolder, file_name: str) -> None:
    """Write to a staging folder, then replace the named file once the write is complete."""
    with ScratchSpace(folder.spark, "_drafts", within=folder.folder) as staging:
        keyed_df = rows.withColumn(_DELIVERY_KEY, F.lit("draft"))
        if file_name.endswith(".csv"):
            staged_paths = csv_files.write_files(
                keyed_df, _DELIVERY_KEY, staging.folder
            )
        else:
            sink = workbooks.WorkbookDatasets(
                folder.spark, staging.folder, _DELIVERY_KEY
            )
            staged_paths = [
                f"{sink.root}/{segment.path}"
                for segment in sink.write(keyed_df, ["draft"])
            ]
        folder.place(file_name, staged_paths)


def read_delivered(
    folder: FixedNameFolder, file_name: str, schema: StructType
) -> DataFrame:
    """Read a delivered file, including its numbered continuation files."""
    reader = csv_files if file_name.endswith(".csv") else workbooks
    return reader.read_files(folder.spark, folder.files(file_name), schema)
