"""Read a report or the lookup table from a location. Missing or malformed input raises an error.

Every reader returns ``row_ord``, which increases with a row's position in the input, followed by
the layout's columns as strings. Header names are ignored: columns are mapped by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger import storage
from careledger.layouts import LayoutError, report_schema
from careledger.operators.joins import skew_left_join
from careledger.session import create_literal_df
from careledger.sources import csv_text
from careledger.sources.landed import (
    FORMATS,
    bind_records,
    get_file_verdicts,
    list_input_files,
    parse_workbooks,
)

# `row_ord` is the file's rank by name times this stride, plus the row's position in the file.
_FILE_STRIDE = 1 << 42
_CSV_OPTIONS = {
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    # With line ending auto-detection, Spark would also rewrite line endings inside values.
    "lineSep": "\n",
    "columnNameOfCorruptRecord": "_misshapen",
}


def read_report(spark: SparkSession, location: str, layout: Sequence[str]) -> DataFrame:
    """Read a ``.csv``, ``.xlsx`` or ``.parquet`` file, directory or glob pattern.

    A location without one of these extensions is treated as a stem and resolves to the CSV file
    if it exists, otherwise to the workbook.
    """
    readers = {"csv": csv_scan, "xlsx": workbook_scan, "parquet": parquet_scan}
    location = str(location).rstrip("/")
    if location.rsplit(".", 1)[-1].lower() not in readers:
        location = resolve_preferred_location(spark, location)
    return readers[location.rsplit(".", 1)[-1].lower()](spark, location, layout)


def resolve_preferred_location(
    spark: SparkSession, stem: str, formats: Sequence[str] = FORMATS
) -> str:
    """Return the first existing path, trying each format as an extension of ``stem``."""
    for extension in formats:
        if storage.exists(spark, f"{stem}.{extension}"):
            return f"{stem}.{extension}"
    raise FileNotFoundError(f"{stem} exists as none of {', '.join(formats)}")


def parquet_scan(
    spark: SparkSession, location: str, layout: Sequence[str]
) -> DataFrame:
    """Read a Parquet report, which must have exactly the declared columns and types."""
    df = spark.read.parquet(location)
    expected_schema = report_schema(layout)
    schema_diff = set(df.dtypes) ^ {
        (f.name, f.dataType.simpleString()) for f in expected_schema
    }
    if schema_diff:
        raise LayoutError(
            f"{location} differs from its layout in {sorted(schema_diff)}"
        )
    return df.selectExpr(*expected_schema.names)


def csv_scan(spark: SparkSession, location: str, layout: Sequence[str]) -> DataFrame:
    """Read one or more CSV files, materialising the parsed records in shared scratch space.

    Spark reads each file in a single task because values may contain line breaks. Its reader is
    permissive, so a separate scan of the raw lines checks that no file is empty, truncated inside
    a quoted value, or invalid UTF-8.
    """
    schema_ddl = ", ".join(f"{name} string" for name in [*layout, "_misshapen"])
    file_path = F.col("_metadata.file_path").alias("_file")
    row_id = F.monotonically_increasing_id().alias("_serial")

    def read_csv(**options) -> DataFrame:
        return spark.read.load(
            location, "csv", schema_ddl, **_CSV_OPTIONS, **options
        ).select("*", file_path, row_id)

    scratch = storage.ScratchSpace(spark, "csv")
    source_df = read_csv()
    trimmed_df = read_csv(ignoreTrailingWhiteSpace=True)
    records_df = _strip_trailing_cr(
        scratch.materialise(source_df), trimmed_df, layout, scratch
    )
    lines_df = spark.read.text(location, lineSep="\n").select(
        file_path,
        "value",
        F.struct("_metadata.file_block_start", row_id).alias("place"),
    )
    verdicts_df = scratch.materialise(_validate_csv(records_df, lines_df, layout))
    _require_valid_files(verdicts_df, source_df, layout)
    numbered_df = skew_left_join(
        records_df, verdicts_df.drop("verdict"), ["_file"], row_id=["_serial"]
    )
    numbered_df = numbered_df.withColumn("row_no", F.col("_serial") - F.col("_header"))
    return _with_row_order(numbered_df.filter("row_no > 0"), source_df, layout)


def _strip_trailing_cr(
    records_df: DataFrame,
    trimmed_df: DataFrame,
    layout: Sequence[str],
    scratch: storage.ScratchSpace,
) -> DataFrame:
    """Drop the CR that a CRLF leaves on an unquoted last value, or alone on a blank line.

    Trimming does not affect quoted values, so a CR that remains in ``trimmed_df`` is part of the
    value. That second parse is skipped if no value in the last column ends in a CR.
    """
    (first_col, *_, last_col), join_keys = map(F.col, layout), ["_file", "_serial"]
    if records_df.filter(last_col.endswith("\r")).isEmpty():
        trimmed_df = trimmed_df.limit(0)
    quoted_cr_df = trimmed_df.filter(last_col.endswith("\r")).select(
        *join_keys, F.lit(True).alias("_quoted")
    )
    is_blank = first_col.eqNullSafe("\r") & F.btrim(
        "_misshapen", F.lit("\r\n")
    ).eqNullSafe("")
    flagged_df = skew_left_join(
        records_df.filter(~is_blank),
        scratch.materialise(quoted_cr_df),
        join_keys,
        row_id=join_keys,
    )
    value = F.when(F.col("_quoted"), last_col).otherwise(
        F.regexp_replace(last_col, r"\r\z", "")
    )
    return flagged_df.withColumn(layout[-1], F.when(value != "", value))


def _validate_csv(
    records_df: DataFrame, lines_df: DataFrame, layout: Sequence[str]
) -> DataFrame:
    """Return each file's ``verdict`` and, in ``_header``, the row ID of its header."""
    record_stats_df = records_df.groupBy("_file").agg(
        F.min("_serial").alias("_header"),
        F.count("_misshapen").alias("misshapen"),
        F.max_by(F.concat_ws("", *layout).contains("\n"), "_serial").alias(
            "ends_in_lines"
        ),
        F.max_by(F.col(layout[-1]).contains("\n"), "_serial").alias("ends_in_quotes"),
    )
    line_stats = lines_df.filter(~F.col("value").isin("", "\r")).groupBy("_file")
    line_stats = line_stats.agg(
        F.every(F.is_valid_utf8("value")).alias("is_text"),
        F.max_by("value", "place").alias("last_line"),
    )
    # An unclosed quote consumes the rest of the file, so only the last record needs checking.
    quotes_closed = F.when(
        F.col("ends_in_quotes"), F.col("last_line").rlike(r'"\r?\z')
    ).otherwise(F.col("ends_in_lines") | csv_text.is_well_formed(F.col("last_line")))
    verdict = (
        F.when(~(F.col("is_text") & quotes_closed), "unreadable")
        .when(F.col("misshapen") > 0, "wrong_width")
        .otherwise("ok")
    )
    return record_stats_df.join(line_stats, "_file").select(
        "_file", "_header", verdict.alias("verdict")
    )


def workbook_scan(
    spark: SparkSession, location: str, layout: Sequence[str]
) -> DataFrame:
    """Read each workbook's first sheet, materialising the parsed rows in shared scratch space."""
    source_df = spark.read.load(location, "binaryFile")
    files_df = source_df.selectExpr(
        "_metadata.file_path AS _file",
        "content",
        "'xlsx' AS format",
        f"{len(layout)} AS width",
    )
    parsed_df = storage.ScratchSpace(spark, "xlsx").materialise(
        parse_workbooks(files_df)
    )
    _require_valid_files(get_file_verdicts(parsed_df), source_df, layout)
    return _with_row_order(
        bind_records(parsed_df, ["_file", "row_no"], layout), source_df, layout
    )


def _require_valid_files(
    verdicts_df: DataFrame, source_df: DataFrame, layout: Sequence[str]
) -> None:
    first_error = F.expr("min(concat(_file, ' is ', nullif(verdict, 'ok')))")
    file_count, error = verdicts_df.agg(F.count("*"), first_error).first()
    if error or file_count < max(len(source_df.inputFiles()), 1):
        raise LayoutError(
            f"{error or 'a file is empty'}; expected {len(layout)} columns"
        )


def _with_row_order(
    records_df: DataFrame, source_df: DataFrame, layout: Sequence[str]
) -> DataFrame:
    offsets = [
        (path, rank * _FILE_STRIDE)
        for rank, path in enumerate(list_input_files(source_df))
    ]
    offsets_df = create_literal_df(
        source_df.sparkSession, offsets, "_file string, _base bigint"
    )
    joined_df = skew_left_join(records_df, offsets_df, ["_file"], row_id=["row_no"])
    return joined_df.selectExpr("_base + row_no AS row_ord", *layout)
