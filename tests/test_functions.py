"""Test the column functions against plain Python equivalents and tables of edge cases."""

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from careledger.functions import calendar, dates, text
from careledger.plans.extracts.windows import resolve_windows, with_run_dates
from careledger.session import create_literal_df
from tests.support import table, values

batch_settings = settings(
    max_examples=15, deadline=None, database=None, derandomize=True
)


def apply(spark, column_fn, texts):
    return values(
        create_literal_df(spark, [(t,) for t in texts], "t string"), column_fn("t")
    )


def text_batch_strategy(*tokens):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=7).map("".join),
        min_size=50,
        max_size=200,
    )


@batch_settings
@given(
    text_batch_strategy(
        "a",
        "Ñ",
        "ó",
        "ß",
        "ǆ",
        "CONTROL",
        "1",
        "-",
        "_",
        "'",
        " ",
        "\t",
        "\xa0",
        "$",
        "\\",
        "😀",
    )
)
def test_title_case_matches_python(spark, texts):
    expected = [t.title() for t in texts]
    assert apply(spark, text.title_case, texts) == expected
    assert (
        apply(spark, lambda column: text.title_case(column, ["Control"]), texts)
        == expected
    )


@batch_settings
@given(
    text_batch_strategy(
        "A",
        "Ñ",
        "í",
        " ",
        "\t",
        "\n",
        "\xa0",
        "\x1c",
        "\x85",
        "\u2003",
        "\u3000",
        "\u200b",
    )
)
def test_normalise_key_matches_python(spark, texts):
    assert apply(spark, text.normalise_key, texts) == [t.lower().strip() for t in texts]


def test_truncation_counts_code_points(spark):
    texts = [None, "", "😀" * 1000, "😀" * 1001]
    assert apply(spark, text.cut_text, texts) == [
        *texts[:3],
        "😀" * 1000 + "...[TRUNCADO]",
    ]


def test_download_url_is_idempotent(spark):
    urls = apply(spark, text.download_url, ["u?e=1?x", "u#f", "", None])
    assert urls == ["u?download=1", "u#f?download=1", "?download=1", None]
    assert apply(spark, text.download_url, urls) == urls


def test_parse_day_first_matches_reference_parser(spark):
    def reference_parse(date_str):
        try:
            day, month, year = re.fullmatch(
                "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", date_str
            ).groups()
            return dt.date(int(year), int(month), int(day))
        except (AttributeError, ValueError):
            return None

    parts = [
        "",
        "0",
        "1",
        "02",
        "10",
        "13",
        "29",
        "31",
        "001",
        " 1",
        "1 ",
        "1T",
        "+1",
        "١",
    ]
    years = [
        "2024",
        "2026",
        "1900",
        "1582",
        "0001",
        "0000",
        "26",
        "20260",
        "2026\n",
        "2026 08:15",
    ]
    texts = [
        f"{day}/{month}/{year}" for day in parts for month in parts for year in years
    ]
    assert apply(spark, dates.parse_day_first, texts) == [
        reference_parse(date_str) for date_str in texts
    ]


def test_duration_minutes_parses_only_valid_durations(spark):
    valid = {"01:20:59": 80, "0:0:0": 0, "23:59:59": 1439}
    invalid = ["24:00:00", "0:60:0", "0:0:60", "00:20", " 0:20:0", "0:20:0\n", "", None]
    assert apply(spark, dates.duration_minutes, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * 8,
    ]


@pytest.mark.parametrize("parse", [dates.parse_day_first, dates.duration_minutes])
def test_strict_parsing_allows_blanks_and_raises_on_invalid_input(spark, parse):
    assert apply(spark, lambda column: parse(column, strict=True), ["", None]) == [
        None,
        None,
    ]
    with pytest.raises(PySparkException, match="invalid"):
        apply(spark, lambda column: parse(column, strict=True), ["31/02/2024"])


@pytest.mark.parametrize(
    "run_date, start_day, add_day, monthly, expected",
    [
        ("2024-03-01", -1, 0, False, ("20240229", "20240229", "20240229", 60)),
        ("2024-03-01", -1, 1, False, ("20240229", "20240229", "20240301", 60)),
        ("2024-03-01", -1, 0, True, ("20240201", "20240229", "20240301", 60)),
        ("2024-03-15", -15, 1, True, ("20240201", "20240331", "20240401", 74)),
        ("2024-03-16", -15, 1, True, ("20240301", "20240331", "20240401", 75)),
        ("2025-01-01", -1, 1, True, ("20241201", "20241231", "20250101", 366)),
    ],
)
def test_extract_windows_at_month_and_year_boundaries(
    spark, run_date, start_day, add_day, monthly, expected
):
    job = {
        "name": "j",
        "start_day": start_day,
        "end_day": -1,
        "add_day": add_day,
        "monthly": monthly,
    }
    jobs_df = with_run_dates(
        table(spark, "extract_jobs", [job]), dt.date.fromisoformat(run_date)
    )
    now = dates.timestamp_ntz_literal(dt.datetime.fromisoformat(f"{run_date} 06:00"))
    *actual, dataset = (
        resolve_windows(jobs_df)
        .select(
            *[
                calendar.day_key(f"window_{bound}")
                for bound in ("start", "end", "upper")
            ],
            calendar.days_since_year_start(now, F.col("window_start")),
            "dataset",
        )
        .first()
    )
    assert tuple(actual) == expected
    assert dataset == f"j_{expected[0]}_{expected[1]}"


def test_local_date_rolls_over_at_0500_utc(spark):
    timestamps = ["2026-03-08 04:59:59.999999", "2026-03-08 05:00:00"]
    local_dates = apply(
        spark,
        lambda column: calendar.local_date(F.col(column).cast("timestamp_ntz")),
        timestamps,
    )
    assert local_dates == [dt.date(2026, 3, 7), dt.date(2026, 3, 8)]


def test_validators_and_parsers_accept_same_inputs(spark):
    numbers = sorted({f"{n:0{width}}" for n in range(33) for width in (1, 2)})
    years = ("0000", "0999", "1900", "2024", "9999", "24", "2024\n")
    date_strings = [
        f"{d}/{m}/{y}" for d in numbers for m in numbers if int(m) < 14 for y in years
    ]
    durations = ["0:0:0", "23:59:59", "24:00:00", "1:60:00", "00:20", " 00:20:00", ""]
    for is_valid, parse, texts in (
        (dates.is_day_first, dates.parse_day_first, date_strings),
        (dates.is_duration, dates.duration_minutes, durations),
    ):
        assert apply(spark, is_valid, texts) == [
            v is not None for v in apply(spark, parse, texts)
        ]
