"""Tests for corpus normalization and for each operator's handling of empty input."""

import pytest
from pyspark.sql import functions as F

from careledger.llm import corpus, language, sharding
from careledger.llm.decontamination import find_contamination
from careledger.llm.exact_dedup import mark_copies
from careledger.llm.near_dedup import mark_near_copies
from careledger.llm.queries import packing_plan
from careledger.llm.running import running_total
from careledger.llm.secret_scan import find_secrets
from careledger.llm.sentence_dedup import remove_repeated_sentences
from careledger.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    expected_texts_by_id,
)
from tests.support import values


def test_select_texts_returns_one_text_per_id_for_edge_cases(spark, either_size):
    actual = collect_by_id(
        corpus.select_texts(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert {
        doc_id: row["text"] for doc_id, row in actual.items()
    } == expected_texts_by_id(EDGE_CASE_ROWS)


@pytest.mark.parametrize("again", [[], [63], [-(2**63)]])
def test_deduplicate_by_id_distinguishes_ids_at_bitmask_boundaries(spark, again):
    ids = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**63 - 1]
    docs = make_documents_df(spark, [(doc_id, "text") for doc_id in ids + again])
    assert sorted(values(corpus.deduplicate_by_id(docs), "doc_id")) == ids


def test_deduplicate_by_id_does_not_shuffle_unique_rows(spark):
    docs = spark.range(0, 3000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id) AS doc_id", "string(id) AS text", "id DIV 1000 AS home"
    )
    rows = (
        corpus.deduplicate_by_id(docs)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len(rows) == 2001
    assert [row.text for row in rows if row.doc_id == -1] == ["999"]
    partition_pairs = {(row.home, row.task) for row in rows if row.doc_id != -1}
    assert len(partition_pairs) == len({task for _, task in partition_pairs}) == 3


def test_exclude_documents_preserves_all_columns(spark, either_size):
    docs = make_documents_df(spark, [(n, str(n)) for n in range(200)])
    filtered_df = corpus.exclude_documents(docs, spark.range(0, 400, 3).toDF("doc_id"))
    assert collect_by_id(filtered_df) == {
        doc_id: row for doc_id, row in collect_by_id(docs).items() if doc_id % 3
    }


def test_running_total_accumulates_across_ranges_per_key(spark):
    df = spark.range(40).selectExpr("id", "id % 2 AS side", "id DIV 7 AS part")
    totals_df = running_total(
        df, "before", F.col("id"), keys=["side"], ranges=["part"], order=["id"]
    )
    assert values(totals_df.orderBy("id"), "before") == [
        sum(range(n % 2, n, 2)) for n in range(40)
    ]


def sharded(docs):
    nodes_df = sharding.measure_documents(docs)
    return sharding.assign_shards(nodes_df, sharding.group_links(nodes_df, "digest"), 3)


def identified(docs):
    return language.identify_language(docs, language.fit(docs))


def decontaminated(docs):
    return find_contamination(docs, docs.selectExpr("doc_id AS item_id", "text"))


@pytest.mark.parametrize(
    "operator",
    [
        find_secrets,
        packing_plan,
        sharded,
        mark_near_copies,
        mark_copies,
        identified,
        remove_repeated_passages,
        decontaminated,
        remove_repeated_sentences,
    ],
)
def test_empty_input_returns_no_rows(spark, operator):
    assert values(operator(make_documents_df(spark, [])), "doc_id") == []
