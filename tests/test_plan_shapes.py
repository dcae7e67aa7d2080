"""Test the physical plan properties that the jobs rely on at scale."""

import datetime as dt
import re

import pytest
from pyspark.sql.types import IntegerType, StringType

from careledger.operators import skew
from careledger.operators.skew import SMALL_INPUT_BYTES
from careledger.plans.appointments import queries as appointments
from careledger.plans.deliveries.files import with_file_metadata
from careledger.plans.extracts import queries as extracts
from careledger.plans.extracts.jobs import CONSUMPTION
from careledger.plans.extracts.selections import current_issues
from careledger.plans.extracts.windows import Days, plan_runs
from careledger.plans.indicators import queries as indicators
from careledger.sources.extracts import build_partition_predicates
from careledger.sources.landed import parse_csv
from careledger.sources.tables import read_table
from tests.support import physical_plan, record_plans, count_file_scans, settings


def get_scan_column_counts(plan):
    return sorted(
        len(schema.split(","))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    )


def test_summary_prunes_columns_and_joins_only_agenda_and_lookup(spark, tiny):
    plan = physical_plan(appointments.appointment_summary(spark, tiny))
    assert get_scan_column_counts(plan) == [2, 5, 13]
    assert (plan.count("Join"), plan.count("Window ")) == (2, 1)


def test_detail_shuffles_passthrough_strings_as_one_column(spark, tiny, capsys):
    with settings(spark, {SMALL_INPUT_BYTES: 10_000}):
        appointments.appointment_detail(spark, tiny).explain("formatted")
    column_counts = re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out)
    assert max(map(int, column_counts)) <= 13


def test_date_window_filter_is_pushed_down(spark, tiny):
    assert re.search(
        r"PushedFilters: .*LessThan\(served_at",
        physical_plan(extracts.window_extract(spark, tiny)),
    )


def test_single_day_filter_on_string_date_is_pushed_down(spark, tiny):
    plan = physical_plan(
        extracts.window_extract(spark, tiny, "agenda", Days.of(dt.date(2026, 2, 1)))
    )
    assert (
        "PushedFilters: [In(appt_date, [01/02/2026,01/2/2026,1/02/2026,1/2/2026])]"
        in plan
    )


def test_partition_predicates_use_ranges_for_years_and_in_lists_for_string_dates():
    year_bounds = dt.date(2026, 1, 1), dt.date(2026, 12, 31)
    assert build_partition_predicates("year", IntegerType(), *year_bounds, 16) == [
        '"year" >= 2026 AND "year" < 2027'
    ]
    assert build_partition_predicates(
        "day", StringType(), dt.date(2025, 12, 9), dt.date(2025, 12, 11), 2
    ) == [
        """"day" IN ('09/12/2025', '9/12/2025', '10/12/2025')""",
        """"day" IN ('11/12/2025')""",
    ]


def test_current_issues_reads_full_rows_only_within_date_window(spark, tiny):
    runs = plan_runs(spark, CONSUMPTION, Days(dt.date(2026, 2, 1), dt.date(2026, 2, 2)))
    plan = physical_plan(
        current_issues(read_table(spark, tiny, "pharmacy_issues"), "issued_at", runs)
    )
    assert plan.count("FileScan") == 2
    assert (
        "ReadSchema: struct<issue_id:bigint,revision:int,recorded_at:timestamp_ntz>"
        in plan
    )
    assert re.search(
        r"PushedFilters: .*LessThan\(issued_at.*LessThanOrEqual\(recorded_at", plan
    )


def test_each_report_is_sampled_once(spark, tiny, monkeypatch):
    original_sampled, calls = skew._sampled, []
    monkeypatch.setattr(
        skew, "_sampled", lambda df: calls.append(df) or original_sampled(df)
    )
    with settings(spark, {SMALL_INPUT_BYTES: 10_000}):
        appointments.appointment_detail(spark, tiny)
    assert len(calls) == 2


def test_detail_export_scans_agenda_twice_and_staged_rows_once(
    spark, tiny, monkeypatch
):
    plans = record_plans(monkeypatch)
    with settings(spark, {SMALL_INPUT_BYTES: 10_000}):
        appointments.detail_workbook_export(spark, tiny)
    assert (
        count_file_scans(plans, "agenda.parquet"),
        count_file_scans(plans, "/parts-"),
    ) == (2, 1)


def test_reports_job_scans_agenda_twice_with_no_extra_scans_for_counts(
    spark, tiny, monkeypatch
):
    plans = record_plans(monkeypatch)
    with settings(spark, {SMALL_INPUT_BYTES: 10_000}):
        appointments.appointment_reports(spark, tiny)
    assert count_file_scans(plans, "agenda.parquet") == 2
    # Four reports scan the materialised rows. The sample, the join, one report and the review
    # scan the materialised agenda subset.
    assert count_file_scans(plans, "/appointments-") == 8


def test_landed_csv_is_parsed_without_python_or_a_shuffle(spark, tiny):
    plan = physical_plan(
        parse_csv(with_file_metadata(read_table(spark, tiny, "report_files")))
    )
    assert not re.search("Python|Arrow|Exchange", plan)


@pytest.mark.parametrize(
    "query",
    [
        appointments.appointment_detail,
        appointments.summary_monthly_rollup,
        appointments.unmapped_service_worklist,
        extracts.nightly_extract_volumes,
        indicators.cancelled_slot_recovery,
        indicators.patient_rebooking_episodes,
        indicators.locality_access,
        indicators.inpatient_monthly,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cartesian_joins_or_python_udfs(spark, awkward, as_if_large, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow", physical_plan(query(spark, awkward))
    )


@pytest.mark.parametrize(
    "query",
    [
        appointments.appointment_summary,
        appointments.appointment_detail,
        appointments.unmapped_services,
        appointments.visit_type_errors,
    ],
    ids=lambda query: query.__name__,
)
def test_codegen_methods_stay_within_jit_size_limit(spark, tiny, query):
    broadcast_lookup_only_conf = {SMALL_INPUT_BYTES: 10_000}
    with settings(spark, broadcast_lookup_only_conf):
        df = query(spark, tiny)
        df.collect()
    code = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= 8000
