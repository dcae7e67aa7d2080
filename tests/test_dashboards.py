"""Tests for delivering dashboard datasets under fixed file names."""

import datetime as dt
from pathlib import Path

import pytest

from careledger.plans.extracts import catalogue, queries
from careledger.plans.extracts.dashboards import deliver_nightly_files
from careledger.session import create_literal_df
from careledger.sinks.parts import ROWS_PER_FILE_CONF
from tests.files import csv_rows, sheet_rows
from tests.support import settings, read_stored_rows

MARCH_DATES = [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]
DESCRIPTOR_SCHEMA = """job_id long, name string, source string, format string, cut_text boolean,
                transform string"""
TRANSFORMS = {
    "first": lambda df: df.filter("n = 0").select("n"),
    "none": lambda df: df.filter("false"),
    "broken": lambda df: df.selectExpr("if(n < 4, n, raise_error('broken')) AS n"),
}


def run_delivery(spark, out, run_dates, *jobs):
    descriptors_df = create_literal_df(spark, jobs, DESCRIPTOR_SCHEMA).selectExpr(
        "*",
        "'snapshot' AS grain",
        "false AS monthly",
        *(
            f"int(NULL) AS {name}"
            for name in ("start_day", "end_day", "add_day", "fixed_year")
        ),
    )
    notes_df = spark.range(5).selectExpr(
        "id AS n", "repeat('é\\n', int(id) * 150) AS note"
    )
    extractor = catalogue.with_transforms(
        catalogue.from_tables({"notes": notes_df}), TRANSFORMS
    )
    return sorted(
        deliver_nightly_files(descriptors_df, extractor, out, run_dates).collect()
    )


def read_visible_files(out):
    """Return the row count of each non-hidden output file, excluding the header."""
    readers = {".csv": csv_rows, ".xlsx": sheet_rows}
    files = [file for file in Path(out).iterdir() if file.name[0] not in "._"]
    return {
        file.name: len(readers[file.suffix](file.read_bytes())) - 1 for file in files
    }


def test_last_valid_job_per_file_name_determines_output(spark, out):
    metrics = run_delivery(
        spark,
        out,
        MARCH_DATES,
        (1, "a", "notes", "csv", None, None),
        (2, "a", "notes", "csv", True, None),
        (3, "a", "unknown", "csv", None, None),
        (4, "a", "notes", "CSV", None, None),
        (5, "b", "notes", None, True, "first"),
        (6, None, "notes", "csv", None, None),
    )
    assert metrics == [
        ("a.csv", MARCH_DATES[1], 2, 5, 2, 1800 + 1013),
        ("a.xlsx", MARCH_DATES[1], 4, 5, 2, 3000),
        ("b.xlsx", MARCH_DATES[1], 5, 1, 1, 0),
    ]
    assert read_visible_files(out) == {"a.csv": 5, "a.xlsx": 5, "b.xlsx": 1}


@pytest.mark.parametrize("ending", ["csv", "xlsx"])
def test_rerun_overwrites_files_only_on_success(spark, out, ending, either_size):
    def run(name, transform=None):
        with settings(spark, {ROWS_PER_FILE_CONF: 2}):
            return run_delivery(
                spark, out, MARCH_DATES[:1], (1, name, "notes", ending, None, transform)
            )

    assert run("a")[0].row_count == 5 and run("b", "first")
    expected_counts = {
        f"a.{ending}": 2,
        f"a~2.{ending}": 2,
        f"a~3.{ending}": 1,
        f"b.{ending}": 1,
    }
    with pytest.raises(Exception, match="broken"):
        run("a", "broken")
    assert read_visible_files(out) == expected_counts
    assert run("a", "none")[0][3:] == (0, 2, 0)
    assert read_visible_files(out) == {f"a.{ending}": 0, f"b.{ending}": 1}


def test_monthly_file_metrics_match_source_after_text_truncation(spark, tiny):
    job = next(
        j
        for j in read_stored_rows(tiny, "extract_jobs")
        if j["source"] == "inpatient_consults"
    )
    metrics = {
        row.file_name: row
        for row in queries.dashboard_file_delivery(spark, tiny).collect()
    }
    rows = [
        r
        for r in read_stored_rows(tiny, job["source"])
        if str(r["requested_at"])[:7] == "2026-02"
    ]
    lengths = [
        len(value) for row in rows for value in row.values() if isinstance(value, str)
    ]
    expected = (
        MARCH_DATES[0],
        job["job_id"],
        len(rows),
        9,
        sum(n if n <= 1000 else 1013 for n in lengths),
    )
    assert rows and metrics[f"{job['name']}_20260201_20260228.xlsx"][1:] == expected
