"""Tests for JDBC sources using Spark's bundled in-memory Derby database, which opens no port."""

import datetime as dt
from collections import Counter

import pytest

from careledger.plans.extracts import jobs
from careledger.sources import extracts
from careledger.sources.tables import read_table
from tests.support import to_multiset, physical_plan, settings

FEBRUARY_RANGE = dt.date(2026, 2, 1), dt.date(2026, 2, 28)


@pytest.fixture(scope="module")
def lines(spark, awkward):
    columns = [
        "line_id",
        "served_at",
        "date(served_at) AS served_on",
        "amount",
        "site",
        "recorded_at",
    ]
    return read_table(spark, awkward, "production_lines").selectExpr(*columns)


@pytest.fixture(scope="module")
def database(lines):
    url = "jdbc:derby:memory:hospital"
    lines.write.jdbc(f"{url};create=true", "lines")
    return extracts.Database(url)


@pytest.mark.parametrize("split_column", [None, "line_id"])
@pytest.mark.parametrize("date_column", ["served_at", "served_on"])
def test_window_extract_uses_partitioned_read_and_predicate_pushdown(
    spark, lines, database, date_column, split_column
):
    source = extracts.DatabaseTable(database, "lines", split_column, connections=5)
    df = extracts.extract_window(spark, source, date_column, *FEBRUARY_RANGE)
    expected = to_multiset(
        extracts.extract_window(spark, lines, date_column, *FEBRUARY_RANGE)
    )
    assert expected and to_multiset(df) == expected
    assert "numPartitions=5" in physical_plan(df) and "*LessThan" in physical_plan(df)


def test_adjacent_windows_have_no_gaps_or_overlaps_across_time_zones(
    spark, lines, database
):
    source = extracts.DatabaseTable(database, "lines")
    actual = Counter()
    bounds = [
        dt.date(2000, 1, 1),
        dt.date(2026, 2, 1),
        dt.date(2026, 3, 1),
        dt.date(2027, 1, 1),
    ]
    for time_zone, start, next_start in zip(
        ["UTC", "Asia/Tokyo", "America/Bogota"], bounds, bounds[1:]
    ):
        with settings(spark, {"spark.sql.session.timeZone": time_zone}):
            actual += to_multiset(
                extracts.extract_window(
                    spark, source, "served_at", start, next_start - dt.timedelta(1)
                )
            )
    assert actual == to_multiset(lines.filter("served_at IS NOT NULL"))


def test_snapshot_and_year_extracts_match_source(spark, lines, database):
    source = extracts.DatabaseTable(database, "lines", "line_id", connections=3)
    assert to_multiset(extracts.extract_snapshot(spark, source)) == to_multiset(lines)
    assert to_multiset(
        extracts.extract_year(spark, source, "served_at", 2025)
    ) == to_multiset(lines.filter("year(served_at) = 2025"))


def test_nightly_job_accepts_database_table(spark, lines, database, out):
    run_date = dt.date(2026, 3, 1)
    source = extracts.DatabaseTable(database, "lines")
    expected = to_multiset(
        jobs.publish_production(spark, lines, f"{out}/files", run_date, dict).read()
    )
    published = jobs.publish_production(
        spark, source, f"{out}/database", run_date, dict
    )
    assert expected and to_multiset(published.read()) == expected


def test_stored_procedure_call_uses_sql_template(spark, lines, database):
    # Derby stored procedures require compiled Java, so simulate one by filtering on the arguments.
    template = 'SELECT * FROM {name} WHERE CAST("site" AS VARCHAR(9)) IN ({arguments})'
    df = extracts.DatabaseProcedures(database, template)(
        spark, "LINES", "002", "o'clock"
    )
    assert to_multiset(df) == to_multiset(lines.filter("site = '002'"))


def test_procedure_names_and_arguments_are_quoted(database):
    procedures = extracts.DatabaseProcedures(
        database, "SELECT * FROM OPENQUERY(loopback, {call})"
    )
    assert procedures.statement('dbo.BY "WARD"', "20260201", "20260301") == (
        "SELECT * FROM OPENQUERY(loopback, "
        """'EXEC "dbo"."BY ""WARD\"\"\" ''20260201'', ''20260301''')"""
    )
