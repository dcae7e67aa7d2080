"""Identify, validate and read landed report files.

Every job takes a ``files`` DataFrame with ``path`` and ``content`` columns, from either a table of
landed files or a folder read by :func:`careledger.sources.landed.read_files`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.layouts import REPORTS
from careledger.operators.joins import bloom_inner_join
from careledger.sinks.tables import StoredTable
from careledger.sources.landed import (
    FORMATS,
    bind_records,
    get_file_verdicts,
    parse_csv,
    parse_files,
    parse_workbooks,
)
from careledger.storage import ScratchSpace

INVALID_FILE_CONDITION = "verdict IN ('unreadable', 'wrong_width')"


def with_file_metadata(files: DataFrame) -> DataFrame:
    """Add ``folder``, plus ``report``, ``format`` and ``width`` for exact report file names."""
    file_name_expr = "substring_index(path, '/', -1)"
    expected_names = tuple(
        f"{report}.{extension}" for report in REPORTS for extension in FORMATS
    )
    width_cases = " ".join(
        f"WHEN '{report}' THEN {len(layout)}" for report, layout in REPORTS.items()
    )
    return files.selectExpr(
        "path",
        "content",
        f"left(path, length(path) - length({file_name_expr}) - 1) AS folder",
        f"if({file_name_expr} IN {expected_names}, substring_index({file_name_expr}, '.', 1), NULL) AS report",
        f"if({file_name_expr} IN {expected_names}, substring_index({file_name_expr}, '.', -1), NULL) AS format",
    ).withColumn("width", F.expr(f"CASE report {width_cases} END"))


def parse_preferred_format(annotated_files: DataFrame) -> DataFrame:
    """Parse each folder's reports from CSV if present, otherwise from the workbook.

    An invalid CSV does not fall back to the workbook, which may be stale. Files are selected by
    name first, so unused workbooks are neither shuffled nor opened.
    """
    xlsx_files = annotated_files.filter("format = 'xlsx'")
    csv_files = annotated_files.filter("format = 'csv'")
    xlsx_only_paths = xlsx_files.join(
        csv_files, ["folder", "report"], "left_anti"
    ).select("path")
    selected_paths = ScratchSpace(
        annotated_files.sparkSession, "chosen-paths"
    ).materialise(xlsx_only_paths)
    selected_workbooks = bloom_inner_join(xlsx_files, selected_paths, "path")
    return parse_csv(annotated_files).unionByName(parse_workbooks(selected_workbooks))


def find_unusable_reports(
    annotated_files: DataFrame, parsed_df: DataFrame, reports: Sequence[str]
) -> DataFrame:
    """Return the missing or rejected reports for each ``folder``, with the ``reason``."""
    folders = annotated_files.select("folder").distinct()
    expected_df = folders.withColumn("report", F.explode(F.lit(list(reports))))
    joined_df = expected_df.join(
        get_file_verdicts(parsed_df), ["folder", "report"], "left"
    )
    reasons = joined_df.selectExpr(
        "folder", "report", "path", "coalesce(verdict, 'missing') AS reason"
    )
    return reasons.filter("reason <> 'ok'")


def get_invalid_files(files: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the invalid files to quarantine, with their ``content`` and ``verdict``."""
    invalid_df = validation_results.filter(INVALID_FILE_CONDITION).select(
        "path", "verdict"
    )
    return bloom_inner_join(files.select("path", "content"), invalid_df, "path")


def validate_files(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Return each file's ``verdict`` and ``row_count``, and copy invalid files to quarantine."""
    spark = files.sparkSession
    annotated_files = with_file_metadata(files)
    validated_df = parse_files(annotated_files, with_records=False).select(
        "path", "verdict", "row_count"
    )
    ignored_df = annotated_files.filter("report IS NULL").selectExpr(
        "path", "'ignored' AS verdict"
    )
    validation_results = ScratchSpace(spark, "file-check").materialise(
        validated_df.unionByName(ignored_df, allowMissingColumns=True)
    )
    StoredTable(spark, quarantine_path, key="verdict").overwrite(
        get_invalid_files(files, validation_results)
    )
    return validation_results


def scan_format(
    files: DataFrame, report: str, file_format: str, rejects_path: str
) -> DataFrame:
    """Read one report's records in one format, recording invalid files at ``rejects_path``."""
    spark = files.sparkSession
    parse = {"csv": parse_csv, "xlsx": parse_workbooks}[file_format]
    report_files = (
        with_file_metadata(files)
        .filter(F.col("report") == report)
        .drop("folder", "report")
    )
    parsed_df = ScratchSpace(spark, "report-scan").materialise(parse(report_files))
    rejected_df = parsed_df.filter(INVALID_FILE_CONDITION).selectExpr(
        "path", "verdict AS reason"
    )
    StoredTable(spark, rejects_path, key="reason").overwrite(rejected_df)
    return bind_records(parsed_df, ["path", "row_no"], REPORTS[report])


def scan_preferred_format(
    files: DataFrame, report: str, unusable_path: str
) -> DataFrame:
    """Read one report from each folder, recording missing or invalid ones at ``unusable_path``."""
    spark = files.sparkSession
    annotated_files = with_file_metadata(files)
    parsed_df = ScratchSpace(spark, "report-scan").materialise(
        parse_preferred_format(annotated_files.filter(F.col("report") == report))
    )
    StoredTable(spark, unusable_path, key="reason").overwrite(
        find_unusable_reports(annotated_files, parsed_df, [report])
    )
    return bind_records(parsed_df, ["folder", "format", "row_no"], REPORTS[report])
