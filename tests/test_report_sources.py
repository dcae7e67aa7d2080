"""Test reading a report or the service lookup from a path."""

import random
from collections import Counter

import pytest

from careledger.layouts import BOOKINGS, SERVICES, LayoutError
from careledger.plans.appointments.services import load_lookup
from careledger.sources.reports import csv_scan, read_report
from tests.files import csv_bytes, workbook_bytes
from tests.support import to_multiset, settings, values

ENCODERS = {"csv": csv_bytes, "xlsx": workbook_bytes}
parametrize_formats = pytest.mark.parametrize("ending", ENCODERS)


def write(path, *services, width=4):
    rows = [[service] + ["x"] * (width - 1) for service in ("header", *services)]
    path.write_bytes(ENCODERS[path.suffix[1:]](rows))
    return str(path)


def test_csv_text_is_preserved_verbatim(spark, tmp_path, either_size):
    path = tmp_path / "a b é.csv"
    path.write_bytes(
        '\ufeffh,h,"h",h\r\n007,"x""y","1\r\n2",\r\n\r\n b ,"",\\,"4"\r\n'.encode()
    )
    rows = (
        read_report(spark, str(path), SERVICES)
        .orderBy("row_ord")
        .drop("row_ord")
        .collect()
    )
    assert rows == [("007", 'x"y', "1\r\n2", None), (" b ", None, "\\", "4")]


@parametrize_formats
def test_rows_are_ordered_by_file_name_then_position(spark, tmp_path, ending):
    write(tmp_path / f"2.{ending}", *"cdefgh")
    write(tmp_path / f"1.{ending}", *"ab")
    df = read_report(spark, f"{tmp_path}/*.{ending}", SERVICES)
    assert values(df.orderBy("row_ord"), "service") == list("abcdefgh")


def test_csv_preserves_quotes_and_line_breaks_across_splits(
    spark, tmp_path, either_size
):
    rng = random.Random(6)
    fragments = ['"', ",", "\n", "\r\n", "\n\n", "\r", "é", "plain", "plain", "plain"]
    records = [
        tuple(
            "".join(rng.choices(fragments, k=rng.randrange(4))) or None
            for _ in SERVICES
        )
        for _ in range(3000)
    ]
    records.append(("longer than a split\n" * 300, "a", "b", "c"))
    path = tmp_path / "s.csv"
    path.write_bytes(
        b'\xef\xbb\xbf"two\nlines",h,h,h\n5" nail,a,b,c\n' + csv_bytes(records)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        df = csv_scan(spark, str(path), SERVICES)
    assert df.orderBy("row_ord").drop("row_ord").collect() == [
        ('5" nail', *"abc"),
        *records,
    ]


def test_path_without_extension_prefers_csv(spark, tmp_path):
    stem = str(tmp_path / "services")
    with pytest.raises(FileNotFoundError):
        load_lookup(spark, stem)
    write(tmp_path / "services.xlsx", "Sheet", " SHEET")
    assert to_multiset(load_lookup(spark, stem)) == Counter(
        [("sheet", 1, "x", "x", "x", 2, False)]
    )
    write(tmp_path / "services.csv", "text")
    assert values(load_lookup(spark, stem), "service") == ["text"]


@parametrize_formats
@pytest.mark.parametrize("width", [3, 5])
def test_wrong_column_count_fails_fast(spark, tmp_path, ending, width):
    with pytest.raises(LayoutError):
        load_lookup(spark, write(tmp_path / f"s.{ending}", "a", width=width))


@parametrize_formats
def test_empty_file_fails_fast(spark, tmp_path, ending):
    (tmp_path / f"s.{ending}").touch()
    with pytest.raises(LayoutError):
        load_lookup(spark, str(tmp_path / "s"))


# Each record is deliberately malformed.
@pytest.mark.parametrize("record", [b"a,b,c", b'a,b,c,"d', b"a,b,c,\xff"])
def test_one_malformed_record_fails_whole_file(spark, tmp_path, record, either_size):
    (tmp_path / "s.csv").write_bytes(b"h,h,h,h\n" + record + b"\na,b,c,d\n")
    with pytest.raises(LayoutError, match="s.csv"):
        load_lookup(spark, str(tmp_path / "s"))


def test_csv_scan_is_consistent_for_small_and_large_inputs(
    spark, tmp_path, either_size
):
    (tmp_path / "1.csv").write_text(
        'h,h,h,h\naguja 5",b,c,d\n"a\n\ufeffz",b,c,d\n6",b,c,d\n'
    )
    df = csv_scan(spark, f"{tmp_path}/*.csv", SERVICES)
    assert values(df.orderBy("row_ord"), "service") == ['aguja 5"', "a\n\ufeffz", '6"']
    (tmp_path / "2.csv").touch()
    with pytest.raises(LayoutError, match="empty"):
        csv_scan(spark, f"{tmp_path}/*.csv", SERVICES)


# Each CSV body is deliberately malformed.
@pytest.mark.parametrize(
    "ending", ['5",b,c,d,e\n6",b,c,d\n', 'a,b,c,"cut', 'a,b,c,"cut\noff']
)
def test_unbalanced_quotes_do_not_mask_malformed_records(spark, tmp_path, ending):
    (tmp_path / "s.csv").write_text(f"h,h,h,h\n{ending}")
    with pytest.raises(LayoutError):
        load_lookup(spark, str(tmp_path / "s"))


def test_parquet_report_with_wrong_schema_is_rejected(spark, tiny):
    with pytest.raises(LayoutError):
        read_report(spark, f"{tiny}/agenda.parquet", BOOKINGS)
