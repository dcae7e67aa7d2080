"""Small test corpora for the text operators. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "count",
    "kept",
    "dropped",
    "word",
    "bits",
    "score",
    "spans",
    "shard",
    "offset",
    "root",
    "has_letter",
    "a.b",
)
LONG_DOC_WORD_COUNT = 60_000


def words(seed: int, word_count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ghiklmnoprstu", k=rng.randint(3, 7)))
        for _ in range(word_count)
    ]


def generate_text(seed: int, word_count: int) -> str:
    return " ".join(words(seed, word_count))


EDGE_CASE_ROWS = [
    (-3, None),
    (9001, ""),
    (9002, " \t\n "),
    (9003, "twice the same row"),
    (9003, "twice the same row"),
    (9004, "a lesser text"),
    (9004, "the greater text under one id"),
    (None, "a row without an id"),
    (9005, "Ünï 😀 漢字。\x00 \u00a0É\u0301 x"),
    (2**62, generate_text(9006, LONG_DOC_WORD_COUNT)),
]


def make_documents_df(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame of (doc_id, text[, lang]) rows plus half-null conflicting columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in ("source", *CONFLICTING_COLUMNS):
        column_values = [None if index % 2 else name for index in range(len(rows))]
        table = table.append_column(name, pa.array(column_values, pa.string()))
    return spark.createDataFrame(table).repartition(num_partitions)


def expected_texts_by_id(rows) -> dict[int, str]:
    """Return the expected text per id after corpus cleaning and deduplication, sorted by id."""
    return dict(sorted((row[0], row[1] or "") for row in rows if row[0] is not None))


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop("doc_id"): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
