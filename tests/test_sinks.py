"""Test sinks for atomic, idempotent publishing and lossless round trips."""

import datetime as dt
import itertools
import zipfile
from collections import Counter
from decimal import Decimal
from pathlib import Path
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from careledger import storage
from careledger.operators.skew import estimate_input_bytes, is_parquet_scan
from careledger.session import create_literal_df
from careledger.sinks import parts, workbooks
from careledger.sinks.csv_files import CsvDatasets
from careledger.sinks.delivered import deliver_file, read_delivered
from careledger.sinks.fixed_names import FixedNameFolder
from careledger.sinks.parts import PART_COLUMN, in_parts
from careledger.sinks.publication import Batch
from careledger.sinks.tables import StoredTable
from careledger.sinks.versions import VersionedTable
from careledger.sinks.workbooks import WorkbookDatasets
from careledger.sources.sheet_reader import read_first_sheet
from tests.files import csv_rows, sheet_rows
from tests.support import (
    Stopped,
    to_multiset,
    local_files,
    physical_plan,
    settings,
    stop_at_commit,
    values,
)

parametrize_sinks = pytest.mark.parametrize(
    "sink", [StoredTable, CsvDatasets, WorkbookDatasets]
)

TEXT_FRAGMENTS = [
    '"',
    ",",
    "\\",
    "\r",
    "\n",
    "\t",
    " ",
    "\x00",
    "\x1f",
    "é😀",
    "<>",
    "&amp;",
    "_x0041",
    "_",
    "\uffff",
]
EDGE_CASE_TEXTS = [
    "".join(fragments)
    for size in (1, 2, 3)
    for fragments in itertools.product(TEXT_FRAGMENTS, repeat=size)
]
EDGE_CASE_TEXTS.append("x" * 40_000)
TYPED_SCHEMA = """dataset string, at timestamp_ntz, day date, money decimal(18,2), big bigint,
           ratio double, flag boolean"""
TYPED_ROWS = [
    (
        "d",
        dt.datetime(2026, 3, 8, 2, 30, 0, 1),
        dt.date(2026, 3, 8),
        Decimal("-9999999999999999.99"),
        -(2**63),
        1e-300,
        True,
    ),
    (
        "d",
        dt.datetime(9999, 12, 31, 23, 59, 59, 999999),
        dt.date(1900, 1, 1),
        Decimal("0.00"),
        0,
        float("inf"),
        False,
    ),
    ("d", dt.datetime(1, 1, 1), dt.date(1900, 3, 1), None, None, None, None),
    ("d", None, None, None, None, None, None),
]


def make_numbers_df(spark, **datasets):
    rows = [(name, n) for name, numbers in datasets.items() for n in numbers]
    return create_literal_df(spark, rows, "dataset string, n int")


@parametrize_sinks
def test_replace_affects_only_named_datasets_and_clears_empty_ones(spark, out, sink):
    target = sink(spark, out)
    with pytest.raises(FileNotFoundError):
        target.read()
    target.overwrite(make_numbers_df(spark, a=[1, 1], b=[2], c=[3]))
    original_locations = target.locations()["a"]
    for _ in range(2):
        target.replace(make_numbers_df(spark, b=[4]), ["b", "c"])
    assert to_multiset(target.read()) == to_multiset(
        make_numbers_df(spark, a=[1, 1], b=[4])
    )
    assert target.locations()["a"] == original_locations
    assert (target.size("a"), target.size("c")) == ((2, 1), (0, 1))
    assert len(target.superseded()) == 1
    with pytest.raises(ValueError, match="not requested"):
        target.replace(make_numbers_df(spark, a=[9]), ["b"])
    target.overwrite(make_numbers_df(spark))
    assert target.read().columns == ["dataset", "n"] and target.read().isEmpty()


@parametrize_sinks
def test_interrupted_or_failed_write_leaves_data_unchanged(
    spark, out, sink, monkeypatch
):
    target = sink(spark, out)
    target.overwrite(make_numbers_df(spark, a=[1]))
    with stop_at_commit(monkeypatch), pytest.raises(Stopped):
        target.overwrite(make_numbers_df(spark, a=[2], b=[2]))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        target.overwrite(
            spark.range(9).selectExpr("'a' AS dataset", "int(1 / (id - 8)) AS n")
        )
    assert target.read().collect() == [("a", 1)]


@parametrize_sinks
def test_dataset_names_cannot_escape_output_directory(spark, out, sink):
    names = ["", "../../up", "a=b%20 é:*[x]", "_hidden", "007"]
    target = sink(spark, out)
    target.replace(
        make_numbers_df(spark, **dict.fromkeys(names, [1])), [*names, "no rows?"]
    )
    assert sorted(values(target.read(), "dataset")) == sorted(names)
    assert [path.name for path in Path(out).parent.iterdir()] == [Path(out).name]


def test_second_concurrent_writer_fails_to_commit(spark, out):
    table = StoredTable(spark, out)
    df = make_numbers_df(spark, a=[1])
    base_manifest = table.manifest()
    table.overwrite(df)
    with pytest.raises(FileExistsError):
        table.commit(base_manifest, df.schema, table.write(df), [])


def test_batch_append_is_idempotent_and_compaction_preserves_rows(spark, out):
    table = StoredTable(spark, out)
    for batch_id in (0, 1, 1, 2, 0):
        table.append(make_numbers_df(spark, a=[batch_id]), Batch("w", batch_id))
    table.compact(max_pieces=2)
    table.append(make_numbers_df(spark, a=[9]), Batch("w", 2))
    assert sorted(values(table.read(), "n")) == [0, 1, 2]
    (compacted_location,) = table.locations()["a"]
    for batch_id in (3, 4, 5):
        table.append(make_numbers_df(spark, a=[batch_id]), Batch("w", batch_id))
        table.compact(max_pieces=2)
    assert (
        len(table.locations()["a"]) == 2
        and table.locations()["a"][0] == compacted_location
    )
    assert sorted(values(table.read(), "n")) == list(range(6))
    assert "PartitionFilters: [isnotnull(dataset" in physical_plan(
        table.read().filter("dataset = 'a'")
    )


@pytest.mark.parametrize("sink", [CsvDatasets, WorkbookDatasets])
def test_strings_and_typed_values_round_trip(spark, out, sink):
    text_df = create_literal_df(
        spark,
        [("d", t, t) for t in [*EDGE_CASE_TEXTS, None]],
        "dataset string, `a.b` string, z string",
    )
    for df in (text_df, create_literal_df(spark, TYPED_ROWS, TYPED_SCHEMA)):
        target = sink(spark, out)
        target.overwrite(df)
        assert target.read().dtypes == df.dtypes
        assert to_multiset(target.read()) == to_multiset(df)


def test_non_spark_readers_return_same_text(spark, out):
    df = create_literal_df(
        spark, [("d", t) for t in EDGE_CASE_TEXTS], "dataset string, t string"
    )
    csv_target = CsvDatasets(spark, f"{out}/c")
    workbook_target = WorkbookDatasets(spark, f"{out}/w")
    csv_target.overwrite(df, ["d", "none"])
    workbook_target.overwrite(df)
    expected = Counter(["t", *EDGE_CASE_TEXTS])
    (file,) = local_files(csv_target, "d")[0].glob("*.csv")
    assert Counter(text for (text,) in csv_rows(file.read_bytes())) == expected
    assert (
        local_files(csv_target, "none")[0] / "part-00000.csv"
    ).read_text() == '"t"\n'
    (file,) = local_files(workbook_target, "d")
    assert Counter(text for (text,) in read_first_sheet(file.open("rb"))) == expected
    compression_types = {
        entry.compress_type for entry in zipfile.ZipFile(file).infolist()
    }
    assert compression_types == {zipfile.ZIP_DEFLATED}


def test_workbooks_round_trip_empty_strings_and_non_native_types(spark, out):
    df = spark.sql(
        """SELECT 'd' AS dataset, '' AS blank, x'00ff' AS raw, array(1, NULL) AS list,
                        map('k', 1) AS pairs, TIMESTAMP '2025-11-02 09:30:00.000001Z' AS instant"""
    )
    target = WorkbookDatasets(spark, out)
    target.overwrite(df)
    assert target.read().collect() == df.collect()


def test_sorted_dataset_is_split_in_order_at_sheet_row_limit(spark, out, either_size):
    df = make_numbers_df(
        spark, long=[None, *range(999, 0, -1)], exact=range(100), short=[2, 1]
    ).repartition(5)
    target = WorkbookDatasets(
        spark, out, headers={"n": "Número"}, order=["n"], sheet_rows=100
    )
    target.overwrite(df)
    sheets = [sheet_rows(file.read_bytes()) for file in local_files(target, "long")]
    assert all(sheet[0] == ["Número"] and len(sheet) <= 101 for sheet in sheets)
    assert [piece.rows for piece in target.manifest().pieces] == [100] * 11 + [2]
    assert [int(n) for sheet in sheets for (n,) in sheet[1:]] == list(range(1, 1000))
    assert len(local_files(target, "exact")) == len(local_files(target, "short")) == 1
    positions_df = target.read(["long"], position="at").select("at", "n")
    assert dict(positions_df.collect()) == {n: n for n in range(1, 1000)} | {1000: None}


@pytest.mark.parametrize("order", [["n"], []])
def test_files_fill_to_row_limit_with_one_partition_each(spark, as_if_large, order):
    dataset_expr = (
        "CASE WHEN id < 30 THEN 'c' WHEN id % 2 = 0 THEN 'a' ELSE 'b' END AS dataset"
    )
    df = spark.range(0, 530, 1, 7).selectExpr(
        dataset_expr, "nullif(id % 3, 0) AS n", "id"
    )
    with (
        settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}),
        in_parts(df, "dataset", order, 100) as partitioned_df,
    ):
        partitions = partitioned_df.rdd.glom().collect()
    assert sorted(map(len, partitions)) == [30, 50, 50, 100, 100, 100, 100]
    assert all(
        len({(row.dataset, row[PART_COLUMN]) for row in partition}) == 1
        for partition in partitions
    )
    output_rows = sorted(
        itertools.chain(*partitions), key=lambda row: (row.dataset, row[PART_COLUMN])
    )
    assert sorted(row.id for row in output_rows) == list(range(530))
    sort_keys = [
        (row.dataset, *((row[n] is None, row[n]) for n in order)) for row in output_rows
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("tracked", [2, 100])
def test_datasets_get_separate_partitions_regardless_of_tracking_limit(
    spark, as_if_large, monkeypatch, tracked
):
    monkeypatch.setattr(parts, "_TRACKED_DATASETS", tracked)
    df = spark.range(0, 50, 1, 3).selectExpr(
        "repeat('d', int(id % 20)) AS dataset", "id"
    )
    with in_parts(df, "dataset", ["id"], 2) as partitioned_df:
        partitions = partitioned_df.rdd.glom().collect()
    assert sorted(map(len, partitions)) == [1] * 10 + [2] * 20
    assert all(len({row.dataset for row in partition}) == 1 for partition in partitions)


def test_materialised_input_is_not_recounted_when_counts_are_provided(
    spark, out, as_if_large, monkeypatch
):
    materialised_df = storage.ScratchSpace(spark, "test").materialise(
        make_numbers_df(spark, a=[3, 1, 2], b=[4])
    )
    monkeypatch.setattr(GroupedData, "count", lambda *_: pytest.fail("counted again"))
    target = WorkbookDatasets(spark, out, order=["n"], sheet_rows=2)
    pieces = target.write(materialised_df, ["a", "b", "c"], {"a": 3, "b": 1, "c": 0})
    assert [(p.dataset, p.rows) for p in pieces] == [
        ("a", 2),
        ("a", 1),
        ("b", 1),
        ("c", 0),
    ]


def test_materialised_input_is_not_rematerialised_on_write(
    spark, out, as_if_large, monkeypatch
):
    materialised_df = storage.ScratchSpace(spark, "test").materialise(
        make_numbers_df(spark, a=[3, 1, 2], b=[4])
    )
    assert not is_parquet_scan(materialised_df.distinct()) and not is_parquet_scan(
        materialised_df.filter("rand() < 0.5")
    )
    monkeypatch.setattr(
        storage.ScratchSpace, "materialise", lambda *_: pytest.fail("stored again")
    )
    target = WorkbookDatasets(spark, out, order=["n"])
    target.overwrite(
        materialised_df.filter("n > 1").selectExpr("dataset", "n * 10 AS n")
    )
    result_df = target.read(position="at")
    assert sorted(result_df.collect()) == [("a", 20, 1), ("a", 30, 2), ("b", 40, 1)]


def test_fixed_name_files_reflect_latest_successful_commit(spark, out, monkeypatch):
    def count_rows_by_file():
        files = Path(out).glob("*.xlsx")
        return {file.name: len(sheet_rows(file.read_bytes())) - 1 for file in files}

    target = WorkbookDatasets(spark, out, sheet_rows=2, fixed_names=True)
    target.overwrite(make_numbers_df(spark, a=range(5), **{"../b": [1]}))
    initial_counts = {"a.xlsx": 2, "a~2.xlsx": 2, "a~3.xlsx": 1, "%2E.%2Fb.xlsx": 1}
    assert count_rows_by_file() == initial_counts
    with stop_at_commit(monkeypatch), pytest.raises(Stopped):
        target.replace(make_numbers_df(spark, a=[7]), ["a"])
    assert count_rows_by_file() == initial_counts
    target.replace(make_numbers_df(spark, a=[7]), ["a"])
    assert count_rows_by_file() == {"a.xlsx": 1, "%2E.%2Fb.xlsx": 1}
    target.overwrite(make_numbers_df(spark, a=[]), ["a"])
    assert count_rows_by_file() == {"a.xlsx": 0}


def test_replacing_a_few_keys_does_not_rewrite_existing_files(spark, out, either_size):
    def make_df(num_keys, value):
        return spark.range(num_keys * 3).selectExpr(
            f"string(id % {num_keys}) AS folder", f"{value} AS n"
        )

    table = VersionedTable(spark, out, "folder")
    table.replace(make_df(1000, 1), make_df(1000, 1))
    original_pieces = table.log.manifest().pieces
    table.replace(make_df(20, 2), make_df(30, 2))
    assert set(original_pieces) <= set(table.log.manifest().pieces)
    assert to_multiset(table.read().select("n")) == {(1,): 970 * 3, (2,): 20 * 3}

    table.replace(make_df(1000, 3), make_df(1000, 3))
    table.compact(max_pieces=2)
    assert (
        to_multiset(table.read()) == to_multiset(make_df(1000, 3))
        and table.log.read(["rows"]).count() == 3000
    )


def test_workbook_scan_size_estimate_matches_file_size(spark, out):
    target = WorkbookDatasets(spark, out)
    target.overwrite(make_numbers_df(spark, a=range(5000)))
    assert (
        estimate_input_bytes(target.read())
        == local_files(target, "a")[0].stat().st_size
    )


def test_workbook_is_read_in_blocks_without_loading_whole_file(spark, out):
    df = spark.range(9000).selectExpr(
        "'a' AS dataset", "id", "repeat(md5(string(id)), 9) AS t"
    )
    target = WorkbookDatasets(spark, out, order=["id"])
    target.overwrite(df)
    result_df = target.read(position="at")
    assert "content:binary" not in physical_plan(result_df)
    assert to_multiset(result_df) == to_multiset(df.selectExpr("*", "id + 1"))


def test_delivered_workbook_is_read_without_loading_whole_file(spark, out):
    df = spark.range(9000).selectExpr("id", "repeat(md5(string(id)), 20) AS t")
    folder = FixedNameFolder(spark, out)
    deliver_file(df, folder, "50% é.xlsx")
    result_df = read_delivered(folder, "50% é.xlsx", df.schema)
    assert "content:binary" not in physical_plan(result_df)
    assert to_multiset(result_df) == to_multiset(df)


def test_batches_with_long_strings_are_split_by_byte_size():
    batch = pa.record_batch(
        {"t": ["a"] * 500 + ["b" * 30_000] * 300 + ["c" * 3_000_000]}
    )
    slices = list(workbooks._split_batches([batch]))
    assert all(chunk.nbytes <= 2 << 20 or len(chunk) == 1 for chunk in slices)
    assert pa.Table.from_batches(slices) == pa.table(batch)


def test_orphan_files_from_failed_task_are_ignored(spark, out, monkeypatch):
    write_sheet = workbooks.write_sheet

    def write_then_fail(*args):
        write_sheet(*args)
        raise OSError("executor lost")

    target = WorkbookDatasets(spark, out)
    monkeypatch.setattr(workbooks, "new_run", lambda: "data/run=same")
    with (
        monkeypatch.context() as patch,
        pytest.raises(Exception, match="executor lost"),
    ):
        patch.setattr(workbooks, "write_sheet", write_then_fail)
        target.overwrite(make_numbers_df(spark, a=[1]))
    target.overwrite(make_numbers_df(spark, a=[1]))
    assert len(list(Path(out).rglob("*.xlsx"))) == 2
    assert target.read().collect() == [("a", 1)]


def test_scratch_space_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    retained_df = storage.ScratchSpace(spark, "test").materialise(spark.range(3))
    with storage.ScratchSpace(spark, "test") as scratch:
        file, *_ = scratch.materialise(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(storage.CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert storage.qualify_location(spark, file).startswith(
        storage.qualify_location(spark, checkpoint_dir)
    )
    assert not storage.exists(spark, file) and retained_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_CONF):
        storage.new_scratch_folder(
            SimpleNamespace(sparkContext=context, conf={}), "test"
        )
