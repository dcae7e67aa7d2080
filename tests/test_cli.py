"""End-to-end tests that each CLI command runs and produces output."""

import shlex
from pathlib import Path

import pytest

from careledger.cli import main
from careledger.sinks.tables import StoredTable
from careledger.sinks.versions import VersionedTable
from careledger.sources.extracts import Database, DatabaseTable
from careledger.sources.tables import read_table
from tests.support import read_stored_rows


@pytest.fixture
def run(spark, tiny, out, tmp_path):
    return lambda command: main(
        [
            *shlex.split(command.format(data=tiny, tmp=tmp_path, out=out)),
            "--output",
            out,
        ]
    )


@pytest.mark.parametrize(
    "command, written",
    [
        (
            "appointments --bookings {data}/bookings.parquet --agenda {data}/agenda.parquet"
            " --services {data}/services.parquet",
            "summary-*.xlsx",
        ),
        ("validate --data {data}", "*.parquet"),
        (
            "nightly consults --data {data} --date 2026-02-01 --until 2026-02-02",
            "consults_20260201_20260228-*.xlsx",
        ),
        (
            "nightly production --data {data} --date 2026-02-01 --resume",
            "production_202601-*.xlsx",
        ),
        ("inventory --data {data}", "inventory-*.xlsx"),
        ("obligations --data {data} --year 2025", "obligations_2025-*.xlsx"),
        ("night --data {data} --date 2026-03-10", "run_record/2026-03-10/job_1/*.json"),
        ("deliver --data {data} --date 2026-03-10", "inventory.xlsx"),
        (
            "window --source {data}/discharges.parquet --column admitted_at --name stays"
            " --date 2026-01-01 --until 2026-01-31 --format csv",
            "dataset=stays_20260101_20260131/*.csv",
        ),
        ("refresh --data {data} --date 2026-03-10 --look-back 15", "period=202602"),
        ("load --data {data} --number 1", "result/data/*/day=2026*"),
        (
            "restate --data {data} --services {data}/services.parquet",
            "moved_groups-empty.xlsx",
        ),
        ("merge --data {data}", "period=202601"),
        (
            "report wait_trend --data {data} --format parquet",
            "dataset=wait_trend/*.parquet",
        ),
        ("stream stream_booking_audits --data {data}", "audit=unmapped"),
    ],
    ids=lambda value: value.split(" --")[0],
)
def test_command_succeeds_and_writes_output(run, out, command, written):
    assert run(command) == 0
    assert list(Path(out).rglob(written))


def test_nightly_job_reads_source_from_jdbc_url(spark, run, tiny, out, monkeypatch):
    requested_tables = []

    def fake_read_window(table, *_):
        requested_tables.append(table)
        return read_table(spark, tiny, table.table)

    monkeypatch.setattr(DatabaseTable, "read_window", fake_read_window)
    options = "--url jdbc:example --split-column stay_id --connections 3"
    assert run(f"nightly discharges --data {{tmp}} {options} --date 2026-02-01") == 0
    assert requested_tables == [
        DatabaseTable(Database("jdbc:example"), "discharges", "stay_id", 3)
    ]
    assert Path(out, "discharges_20260101_20260131.xlsx").is_file()


def test_status_distinguishes_current_files_from_superseded_runs(run, capsys):
    for _ in range(2):
        run("inventory --data {data}")
    run("status")
    dataset, file, heading, old_run = map(
        str.strip, capsys.readouterr().out.splitlines()
    )
    assert (dataset, heading) == ("inventory", "(superseded)")
    assert file.endswith(".xlsx") and not file.startswith(old_run)


def test_user_errors_print_message_and_exit_nonzero(run, capsys):
    assert run("status") == 1
    assert "nothing is published" in capsys.readouterr().err
    assert (
        run("appointments --bookings {data}/agenda.parquet --agenda x --services y")
        == 1
    )
    assert "differs from its layout" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="2"):
        run("nightly consults --data {data} --date 2026-03-10 --until 2026-03-01")


def test_trained_models_score_all_bookings(spark, run, tiny, out):
    run("train --data {data}")
    run("score --data {data} --models '{out}' --format parquet")
    predictions = StoredTable(spark, out)
    assert (
        predictions.size("no_show")[0]
        == predictions.size("wait_days")[0]
        == len(read_stored_rows(tiny, "bookings"))
    )


def test_deliveries_builds_summary_from_landing_files(spark, run, tiny, out, tmp_path):
    for file in read_stored_rows(tiny, "report_files"):
        (tmp_path / "in" / file["path"]).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / file["path"]).write_bytes(file["content"])
    run("deliveries --landing {tmp}/in --services {data}/services.parquet")
    assert not VersionedTable(spark, f"{out}/summary", "folder").read().isEmpty()
