"""Test that streaming queries match their reference SQL despite out-of-order input and restarts."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from careledger.layouts import BOOKINGS
from careledger.plans.appointments import sql as appointments_sql
from careledger.sinks.tables import StoredTable
from careledger.sources.tables import stream_table
from careledger.streaming import extracts, queries, sql
from tests.files import csv_bytes, workbook_bytes
from tests.support import (
    arrow_table,
    assert_matches_sql,
    to_multiset,
    stop_at_commit,
    read_stored_rows,
    values,
)


def write_input_batch(input_dir, table_name, batch_id, rows):
    (input_dir / f"{table_name}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        input_dir / f"{table_name}.parquet" / f"{batch_id}.parquet",
    )


@pytest.mark.parametrize(
    "query, expected, streamed, commits_per_batch",
    [
        (
            queries.stream_appointment_summary,
            appointments_sql.APPOINTMENT_SUMMARY,
            ["bookings"],
            2,
        ),
        (
            queries.stream_slot_rebookings,
            appointments_sql.SLOT_REBOOKINGS,
            ["bookings"],
            2,
        ),
        (
            queries.stream_agenda_enrich,
            appointments_sql.AGENDA_ENRICH,
            ["bookings", "agenda"],
            2,
        ),
        (queries.stream_booking_audits, sql.BOOKING_EXCEPTIONS, ["bookings"], 1),
        (
            queries.stream_period_refresh,
            sql.CONSULTS_BY_PERIOD,
            ["inpatient_consults"],
            1,
        ),
        (
            queries.stream_record_usage_daily,
            sql.DAILY_RECORD_USAGE,
            ["record_usage"],
            2,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_out_of_order_stream_matches_sql_after_restart_and_replay(
    spark, awkward, tmp_path, monkeypatch, query, expected, streamed, commits_per_batch
):
    rng = random.Random(4)
    output_dir = tmp_path / "out"
    shuffled_rows = {
        name: sorted(read_stored_rows(awkward, name), key=lambda _: rng.random())
        for name in streamed
    }
    for name in {"agenda", "services"} - set(streamed):
        write_input_batch(tmp_path, name, 0, read_stored_rows(awkward, name))

    def run_stream(batch_id=None):
        for name in streamed if batch_id is not None else []:
            write_input_batch(
                tmp_path, name, batch_id, shuffled_rows[name][batch_id::3]
            )
        return query(spark, str(tmp_path), str(output_dir))

    run_stream(0)
    with stop_at_commit(monkeypatch, commits_per_batch), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        run_stream(1)
    assert_matches_sql(run_stream(2), expected, awkward)

    # Simulate a crash after the last batch was written but before Spark updated its commit log.
    for commit_file in (output_dir / "checkpoint" / "commits").glob("*2*"):
        commit_file.unlink()
    assert_matches_sql(run_stream(), expected, awkward)


def test_unmatched_booking_is_retracted_when_matching_agenda_row_arrives(
    spark, tmp_path, out, as_if_large
):
    def run_stream(batch_id, bookings, agenda):
        write_input_batch(
            tmp_path,
            "bookings",
            batch_id,
            [{"row_ord": n, "booking_id": i} for n, i in bookings],
        )
        write_input_batch(
            tmp_path,
            "agenda",
            batch_id,
            [{"row_ord": n, "booking_id": i} for n, i in agenda],
        )
        return to_multiset(
            queries.stream_agenda_enrich(spark, str(tmp_path), out).select(
                "row_ord", "agenda_row_ord"
            )
        )

    assert run_stream(0, [(1, "a"), (2, "")], [(7, "b"), (8, "")]) == Counter(
        [(1, None), (2, None)]
    )
    assert run_stream(1, [(3, "b")], [(9, "a")]) == Counter([(1, 9), (2, None), (3, 7)])


def test_csv_supersedes_workbook_regardless_of_arrival_order(spark, tmp_path, out):
    def run_stream(batch_id, *paths):
        rows = [BOOKINGS, ["x"] * len(BOOKINGS)]
        files = [
            {
                "path": p,
                "content": (csv_bytes if p.endswith("csv") else workbook_bytes)(rows),
            }
            for p in paths
        ]
        # The CSV in the `bad` folder is deliberately malformed.
        files = [
            f | {"content": b"\xff"} if f["path"] == "bad/bookings.csv" else f
            for f in files
        ]
        write_input_batch(tmp_path, "report_files", batch_id, files)
        return to_multiset(
            queries.stream_landed_reports(spark, str(tmp_path), out).select(
                "folder", "format"
            )
        )

    first_result = run_stream(
        0,
        "a/bookings.xlsx",
        "b/bookings.csv",
        "bad/bookings.xlsx",
        "c/bookings.xlsx",
        "c/agenda.csv",
    )
    assert first_result == Counter(
        [("a", "xlsx"), ("b", "csv"), ("bad", "xlsx"), ("c", "xlsx")]
    )
    second_result = run_stream(
        1,
        "a/bookings.csv",
        "b/bookings.xlsx",
        "bad/bookings.csv",
        "d/bookings.csv",
        "d/bookings.xlsx",
    )
    assert second_result == Counter(
        [("a", "csv"), ("b", "csv"), ("c", "xlsx"), ("d", "csv")]
    )
    quarantined_df = StoredTable(spark, f"{out}/quarantine", key="verdict").read()
    assert values(quarantined_df, "path") == ["bad/bookings.csv"]


def test_stream_starts_on_empty_directory_and_polls_for_new_files(
    spark, awkward, tmp_path, out
):
    (tmp_path / "inpatient_consults.parquet").mkdir()
    source_df = stream_table(
        spark, str(tmp_path), "inpatient_consults", files_per_batch=1
    )
    job = extracts.period_stream(source_df, "requested_at", out)
    assert job.catch_up().isEmpty()
    streaming_query = job.start(every="100 milliseconds")
    try:
        for batch_id in (0, 1):
            write_input_batch(
                tmp_path,
                "inpatient_consults",
                batch_id,
                read_stored_rows(awkward, "inpatient_consults")[batch_id::2],
            )
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert_matches_sql(job.catch_up(), sql.CONSULTS_BY_PERIOD, awkward)
