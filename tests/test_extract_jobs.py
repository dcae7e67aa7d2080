"""Tests for extract jobs, covering nightly runs, reruns, interruptions and resumed backfills."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from careledger.operators.skew import SMALL_INPUT_BYTES
from careledger.plans.extracts import catalogue, jobs, publishing
from careledger.plans.extracts.production import production_report
from careledger.plans.extracts.windows import (
    Days,
    plan_runs,
    resolve_windows,
    with_run_dates,
)
from careledger.session import create_literal_df
from careledger.sinks.csv_files import CsvDatasets
from careledger.sinks.publication import Publication
from careledger.sinks.workbooks import WorkbookDatasets
from careledger.sources.extracts import spark_procedures, extract_window
from careledger.sources.tables import read_table
from tests.support import (
    Stopped,
    to_multiset,
    local_files,
    settings,
    stop_at_commit,
    table,
    values,
)

DATE_RANGE = Days(dt.date(2025, 12, 2), dt.date(2026, 4, 1))
NIGHT = dt.date(2026, 2, 2)
YESTERDAY = dt.datetime(2026, 2, 1, 9)


@pytest.mark.parametrize(
    "publish, source",
    [
        (jobs.publish_consults, "inpatient_consults"),
        (jobs.publish_readmissions, "discharges"),
        (jobs.publish_record_usage, "record_usage"),
        (jobs.publish_consumption, "pharmacy_issues"),
    ],
)
def test_backfill_matches_sequential_nightly_runs(spark, small, out, publish, source):
    df = read_table(spark, small, source)
    run_dates = Days(dt.date(2026, 1, 31), dt.date(2026, 2, 3))
    for run_date in run_dates.each():
        sequential = publish(spark, df, f"{out}/singly", run_date)
    expected = to_multiset(sequential.read())
    assert (
        expected
        and to_multiset(publish(spark, df, f"{out}/together", run_dates).read())
        == expected
    )


def test_lookback_includes_previous_month_through_the_15th(spark):
    runs = plan_runs(
        spark, jobs.READMISSIONS, Days(dt.date(2026, 3, 1), dt.date(2026, 3, 16))
    )
    assert [(run.dataset, str(run.instant)) for run in runs] == [
        ("readmissions_20260201_20260228", "2026-03-01 06:10:00"),
        ("readmissions_20260201_20260331", "2026-03-15 06:10:00"),
        ("readmissions_20260301_20260331", "2026-03-16 06:10:00"),
    ]


def test_rerun_with_empty_source_clears_only_its_own_dataset(spark, tiny, out):
    discharges_df = read_table(spark, tiny, "discharges")
    before = to_multiset(
        jobs.publish_discharges(spark, discharges_df, out, DATE_RANGE).read()
    )
    after = to_multiset(
        jobs.publish_discharges(spark, discharges_df.filter("false"), out, NIGHT).read()
    )
    assert {row[0] for row in before - after} == {"discharges_20260201_20260228"}
    assert after == Counter(row for row in before if "202602" not in row[0])


def test_resumed_backfill_processes_only_uncommitted_runs(
    spark, tiny, out, monkeypatch
):
    discharges_df = read_table(spark, tiny, "discharges")
    with stop_at_commit(monkeypatch, 3), pytest.raises(Stopped):
        jobs.publish_discharges(
            spark, discharges_df, out, DATE_RANGE, runs_per_commit=1
        )
    committed = WorkbookDatasets(spark, out).locations()
    assert len(committed) == 2
    resumed = jobs.publish_discharges(
        spark, discharges_df, out, DATE_RANGE, resume=True
    )
    assert all(resumed.locations()[name] == files for name, files in committed.items())
    assert to_multiset(resumed.read()) == to_multiset(
        jobs.publish_discharges(spark, discharges_df, f"{out}2", DATE_RANGE).read()
    )


def make_billing_line(line_id, diagnosis_code, amount, **overrides):
    defaults = {
        "served_at": YESTERDAY,
        "recorded_at": YESTERDAY,
        "quantity": 1,
        "patient_id": "P",
    }
    fields = {
        "line_id": line_id,
        "diagnosis_code": diagnosis_code,
        "amount": Decimal(amount),
    }
    return fields | defaults | overrides


def test_production_deduplicates_services_across_diagnoses(spark):
    lines = [
        make_billing_line(1, "A", 10),
        make_billing_line(1, "B", 10),
        make_billing_line(1, "B", 10),
        make_billing_line(2, None, -4, invoice_no="F1"),
    ]
    (row,) = production_report(table(spark, "production_lines", lines)).collect()
    assert (row.period, row.services, row.reversals, row.patients) == (
        "202602",
        2,
        1,
        1,
    )
    assert (row.diagnoses, row.undiagnosed_services) == (2, 1)
    assert (row.amount, row.uninvoiced_amount) == (6, 10)


def test_transform_runs_per_staged_month_and_failure_preserves_output(spark, out):
    january = {
        "served_at": dt.datetime(2026, 1, 5),
        "recorded_at": dt.datetime(2026, 1, 6),
    }
    lines_df = table(
        spark,
        "production_lines",
        [
            make_billing_line(1, "A", 10),
            make_billing_line(2, "A", 5),
            make_billing_line(3, "A", 1, **january),
        ],
    )
    run_dates = Days(dt.date(2026, 2, 1), NIGHT)

    def count_rows(tables):
        return {
            "other": tables["production"],
            "total": tables["production"].groupBy().count(),
        }

    published = jobs.publish_production(
        spark, lines_df, out, run_dates, count_rows, "total"
    )
    assert sorted(WorkbookDatasets(spark, f"{out}/staging/production").locations()) == [
        "production_20260101_20260131",
        "production_20260201_20260228",
    ]
    with pytest.raises(KeyError, match="absent"):
        jobs.publish_production(spark, lines_df, out, NIGHT, count_rows, "absent")
    with pytest.raises(Exception, match="broken"):
        jobs.publish_production(
            spark,
            lines_df,
            out,
            NIGHT,
            lambda tables: {
                "production": tables["production"].filter(
                    "isnull(raise_error('broken'))"
                )
            },
        )
    assert dict(published.read().collect()) == {
        "production_202601": 1,
        "production_202602": 2,
    }
    default_output = jobs.publish_production(
        spark, lines_df, out, NIGHT, staging_format="csv"
    )
    assert values(default_output.read(["production_202602"]), "amount") == [15]


def test_inventory_is_published_only_after_consumption_succeeds(spark, tiny, out):
    issues_df, stock_df = (
        read_table(spark, tiny, name) for name in ("pharmacy_issues", "pharmacy_stock")
    )
    with pytest.raises(Exception, match="revision"):
        jobs.publish_pharmacy(spark, issues_df.drop("revision"), stock_df, out, NIGHT)
    assert not WorkbookDatasets(spark, out).exists()
    published = jobs.publish_pharmacy(spark, issues_df, stock_df, out, NIGHT)
    assert sorted(published.locations()) == [
        "consumption_20260201_20260228",
        "inventory",
    ]
    jobs.publish_inventory(spark, table(spark, "pharmacy_stock", [{"lot_id": -1}]), out)
    assert values(published.read(["inventory"]), "lot_id") == [-1]


def test_yearly_extract_overwrites_only_its_own_year(spark, out):
    df = table(
        spark,
        "obligations",
        [{"fiscal_year": year} for year in (2025, 2026, 2026, None)],
    )
    for year in (2025, 2026, 2026):
        published = jobs.publish_obligations(spark, df, out, year)
    assert Counter(values(published.read(), "dataset")) == {
        "obligations_2025": 1,
        "obligations_2026": 2,
    }


def test_window_filters_timestamps_in_reporting_time_zone(spark):
    df = spark.sql("""SELECT * FROM VALUES (1, TIMESTAMP '2026-02-02 04:59:59Z'),
                        (2, TIMESTAMP '2026-02-02 05:00:00Z') AS rows(id, at)""")
    assert values(extract_window(spark, df, "at", NIGHT, NIGHT), "id") == [2]


def test_outpatient_job_retains_intermediate_data_and_publishes_only_summary(
    spark, out
):
    visit = {
        "booking_id": "1",
        "payer": "A",
        "site": "S",
        "service": "s",
        "status": "ATENDIDA",
    }
    bookings_df = table(
        spark,
        "bookings",
        [visit | {"appt_date": day} for day in ("1/2/2026", "2/2/2026")],
    )
    agenda_row = {
        "booking_id": "1",
        "booked_on": "x",
        "appt_date": "02/02/2026",
        "assignment_type": "EXTRA",
    }
    agenda_df = table(spark, "agenda", [agenda_row])
    services_df = table(spark, "services", [{"service": "s", "service_class": "C"}])
    first_dataset = "summary_20260201_20260201"
    second_dataset = "summary_20260202_20260202"

    published = jobs.publish_outpatient(
        spark,
        bookings_df,
        agenda_df,
        services_df,
        out,
        Days(NIGHT, dt.date(2026, 2, 3)),
    )
    effective = dict(published.read().select("dataset", "effective").collect())
    assert effective == {first_dataset: None, second_dataset: 0}
    staged = CsvDatasets(spark, f"{out}/staging/agenda")
    assert sorted(staged.locations()) == [
        "agenda_20260201_20260201",
        "agenda_20260202_20260202",
    ]
    audit_df = WorkbookDatasets(spark, f"{out}/work/unmapped").read()
    assert sorted(values(audit_df, "dataset")) == [first_dataset, second_dataset]

    jobs.publish_outpatient(
        spark, bookings_df.filter("false"), agenda_df, services_df, out, NIGHT
    )
    assert values(published.read(), "dataset") == [second_dataset]


def test_large_outpatient_extracts_are_staged_without_a_shuffle(
    spark, out, monkeypatch
):
    days = ["1/2/2026", "2/2/2026"] * 10
    visits = [{"booking_id": str(n), "appt_date": day} for n, day in enumerate(days)]
    report_dfs = [table(spark, name, visits) for name in ("bookings", "agenda")]
    services_df = table(spark, "services", [{"service": "s"}])
    monkeypatch.setattr(
        Publication, "_gather", lambda *_: pytest.fail("an extract was shuffled")
    )
    with settings(spark, {SMALL_INPUT_BYTES: 0}):
        jobs.publish_outpatient(
            spark, *report_dfs, services_df, out, Days(NIGHT, dt.date(2026, 2, 3))
        )
    staged_df = CsvDatasets(spark, f"{out}/staging/agenda").read()
    assert to_multiset(staged_df.select("dataset", "appt_date")) == {
        ("agenda_20260201_20260201", "1/2/2026"): 10,
        ("agenda_20260202_20260202", "2/2/2026"): 10,
    }
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def make_descriptor(source, **overrides):
    return {
        "name": source,
        "source": source,
        "start_day": -1,
        "end_day": -1,
        "add_day": 1,
    } | overrides


def test_job_failures_are_isolated_and_restart_skips_published_jobs(spark, tiny, out):
    descriptors_df = table(
        spark,
        "extract_jobs",
        [
            make_descriptor("record_usage", format="csv", grain="snapshot"),
            make_descriptor("discharges", format="xlsx", monthly=True),
            make_descriptor("discharges", end_day=None),
            make_descriptor("laundry"),
            make_descriptor("record_usage", start_day=-2_000_000_000),
        ],
    )
    usage_df, discharges_df = (
        read_table(spark, tiny, name) for name in ("record_usage", "discharges")
    )

    def run(**sources):
        run_log_df = catalogue.run_catalogue(
            descriptors_df, catalogue.from_tables(sources), out, NIGHT
        )
        return run_log_df.orderBy("job_id").collect()

    first_run = run(record_usage=usage_df, discharges=f"{out}/unreachable")
    assert [job.status for job in first_run] == [
        "published",
        "failed",
        "invalid",
        "unknown_source",
        "invalid",
    ]
    assert "unreachable" in first_run[1].message
    with pytest.raises(catalogue.FailedJobsError, match="job 2.*unreachable"):
        catalogue.raise_on_failed_jobs(catalogue.read_run_log(spark, out, NIGHT))
    second_run = run(record_usage=usage_df.filter("false"), discharges=discharges_df)
    assert second_run[0] == first_run[0] and second_run[0].row_count == usage_df.count()
    assert second_run[1].status == "published"
    assert list(
        local_files(CsvDatasets(spark, f"{out}/job_1"), "record_usage")[0].glob("*.csv")
    )
    (file,) = local_files(
        WorkbookDatasets(spark, f"{out}/job_2"), second_run[1].dataset
    )
    assert file.suffix == ".xlsx"


def test_interrupted_run_keeps_log_entries_for_completed_jobs(spark, out):
    def extract(spark, job):
        if job.source == "stop":
            raise SystemExit
        return spark.range(3)

    descriptors_df = table(
        spark, "extract_jobs", [make_descriptor("done"), make_descriptor("stop")]
    )
    with pytest.raises(SystemExit):
        catalogue.run_catalogue(descriptors_df, extract, out, NIGHT)
    run_log_df = catalogue.read_run_log(spark, out, NIGHT)
    assert run_log_df.select("job_id", "status", "row_count").collect() == [
        (1, "published", 3)
    ]


def test_supports_large_day_offsets_and_open_ended_windows(spark, tiny, out):
    descriptors_df = table(
        spark,
        "extract_jobs",
        [
            make_descriptor("bookings", monthly=True, add_day=2_000_000_000),
            make_descriptor("bookings", end_day=999_999),
            make_descriptor(
                "discharges", start_day=-999_999, end_day=9_999_999, grain="year"
            ),
        ],
    )
    names = values(
        resolve_windows(with_run_dates(descriptors_df, NIGHT)).orderBy("job_id"),
        "dataset",
    )
    end_date = NIGHT + dt.timedelta(999_999)
    assert names[:2] == [
        "bookings_20260201_20260228",
        f"bookings_20260201_{end_date:%Y%m%d}",
    ]
    sources = {
        name: read_table(spark, tiny, name) for name in ("bookings", "discharges")
    }
    run_log_df = catalogue.run_catalogue(
        descriptors_df, catalogue.from_tables(sources), out, NIGHT
    )
    month_count, open_ended_count, all_time_count = values(
        run_log_df.orderBy("job_id"), "row_count"
    )
    assert (
        0 < month_count < open_ended_count
        and all_time_count
        == sources["discharges"].dropna(subset="discharged_at").count()
    )


def test_summary_is_unchanged_without_input_row_numbers(spark, tiny, out):
    numbered_dfs = [
        read_table(spark, tiny, name) for name in ("bookings", "agenda", "services")
    ]
    unnumbered_dfs = [df.orderBy("row_ord").drop("row_ord") for df in numbered_dfs]
    run_dates = Days(NIGHT, NIGHT + dt.timedelta(14))
    expected = to_multiset(
        jobs.publish_outpatient(spark, *numbered_dfs, f"{out}/a", run_dates).read()
    )
    published = jobs.publish_outpatient(spark, *unnumbered_dfs, f"{out}/b", run_dates)
    assert expected and to_multiset(published.read()) == expected


def test_procedures_receive_window_or_year_and_results_are_published(spark, out):
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION
                 echo(a STRING DEFAULT NULL, b STRING DEFAULT NULL)
                 RETURNS TABLE RETURN SELECT a AS low, b AS high""")
    descriptors_df = table(
        spark,
        "extract_jobs",
        [
            make_descriptor("s", add_day=0),
            make_descriptor("s", monthly=True),
            make_descriptor("s", fixed_year=2026),
            make_descriptor("s", fixed_year=2026, grain="snapshot"),
        ],
    )
    catalogue.run_catalogue(
        descriptors_df,
        catalogue.make_procedure_extractor(spark_procedures, {"s": "echo"}),
        out,
        NIGHT,
    )
    published_rows = [
        publishing.FILE_FORMATS["xlsx"](spark, f"{out}/job_{job_id}").read().first()
        for job_id in (1, 2, 3, 4)
    ]
    assert published_rows == [
        ("s_20260201_20260201", "20260201", "20260201"),
        ("s_20260201_20260228", "20260201", "20260301"),
        ("s_2026", "2026", None),
        ("s", None, None),
    ]


@pytest.mark.parametrize(
    "add_day, uppers", [(0, ["0130", "0201"]), (1, ["0131", "0202"])]
)
def test_window_is_split_across_procedure_calls(spark, out, add_day, uppers):
    def echo_bounds(spark, _, low, high):
        return create_literal_df(
            spark, [(low[4:], high[4:])], "low string, high string"
        )

    descriptors_df = table(
        spark, "extract_jobs", [make_descriptor("s", start_day=-5, add_day=add_day)]
    )
    extractor = catalogue.make_procedure_extractor(
        echo_bounds, {"s": "any"}, days_per_call=3
    )
    catalogue.run_catalogue(descriptors_df, extractor, out, NIGHT)
    calls_df = WorkbookDatasets(spark, f"{out}/job_1").read().select("low", "high")
    assert sorted(calls_df.collect()) == list(zip(["0128", "0131"], uppers))
