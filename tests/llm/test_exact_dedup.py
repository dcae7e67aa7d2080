import hashlib

import pytest

from careledger.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_copies,
    build_duplicate_filter,
)
from careledger.operators import bloom
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    expected_texts_by_id,
)
from tests.support import settings, values

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (n, "a third of all rows" if n % 3 == 0 else f"text {n % 250}")
        for n in range(300)
    ),
    (400, "Text 1"),
    (401, "text 1 "),
]


def expected_dedup_results():
    texts_by_id = expected_texts_by_id(ROWS)
    groups = {
        text: [doc_id for doc_id in texts_by_id if texts_by_id[doc_id] == text]
        for text in texts_by_id.values()
    }
    return {
        doc_id: {
            "keep_id": max(groups[text]),
            "group_size": len(groups[text]),
            "kept": doc_id == max(groups[text]),
            "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for doc_id, text in texts_by_id.items()
    }


def test_duplicate_groups_match_grouping_by_text(spark, either_size):
    assert (
        collect_by_id(mark_copies(make_documents_df(spark, ROWS)))
        == expected_dedup_results()
    )


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    assert (
        collect_by_id(mark_copies(make_documents_df(spark, ROWS)))
        == expected_dedup_results()
    )


def test_drop_exact_duplicates_preserves_columns(spark):
    docs = make_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_by_id(deduped_df).keys() == {
        doc_id for doc_id, row in expected_dedup_results().items() if row["kept"]
    }


def test_duplicate_filter_has_few_false_positives_and_no_false_negatives(spark):
    df = spark.range(0, 21_000, numPartitions=7).selectExpr("id % 20000 AS value")
    candidates_df, unique_df = build_duplicate_filter(df, "value").split(df, "value")
    unique_values = values(unique_df, "value")
    assert min(unique_values) >= 1000 and len(unique_values) > 18_900
    assert candidates_df.count() + len(unique_values) == 21_000


@pytest.mark.parametrize(
    "value", ["id DIV 2", "id % 1500"], ids=["adjacent", "far apart"]
)
def test_duplicate_filter_flags_duplicates_within_and_across_batches(spark, value):
    df = spark.range(0, 3000, numPartitions=1).selectExpr(f"{value} AS value")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        candidates_df, _ = build_duplicate_filter(df, "value").split(df, "value")
    assert candidates_df.count() == 3000
