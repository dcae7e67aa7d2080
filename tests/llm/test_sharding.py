import random
from collections import Counter, defaultdict

from careledger.llm import sharding
from careledger.session import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    generate_text,
    expected_texts_by_id,
)


def shard_texts(spark, rows, num_shards):
    nodes_df = sharding.measure_documents(make_documents_df(spark, rows))
    return sharding.assign_shards(
        nodes_df, sharding.group_links(nodes_df, "digest"), num_shards
    )


def get_shard_sizes(assignments):
    """Assert that each shard's slots are contiguous from zero and return the shard sizes."""
    rows_by_shard = defaultdict(list)
    for row in assignments.values():
        rows_by_shard[row["shard"]].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    return [
        sum(row["size"] for row in rows_by_shard[shard])
        for shard in sorted(rows_by_shard)
    ]


def test_colocates_duplicates_in_balanced_shards_and_splits_only_oversized_groups(
    spark, either_size
):
    rows = [
        (
            n,
            (
                generate_text(0, 20)
                if n % 3 == 0
                else generate_text(n % 1000, 5 + n % 1000 % 30)
            ),
        )
        for n in range(1200)
    ]
    assignments = collect_by_id(shard_texts(spark, rows, 8))
    shard_sizes = get_shard_sizes(assignments)
    shards_by_text = defaultdict(set)
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.06 * min(shard_sizes)
    for doc_id, text in rows:
        shards_by_text[text].add(assignments[doc_id]["shard"])
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        generate_text(0, 20)
    ]


def test_edge_case_rows_are_measured_assigned_and_written(spark, out):
    assignments_df = shard_texts(spark, EDGE_CASE_ROWS, 3)
    assignments = collect_by_id(assignments_df)
    expected_sizes = {
        doc_id: len(text.encode()) + 1
        for doc_id, text in expected_texts_by_id(EDGE_CASE_ROWS).items()
    }
    assert {
        doc_id: row["size"] for doc_id, row in assignments.items()
    } == expected_sizes and get_shard_sizes(assignments)
    sharding.write_shards(make_documents_df(spark, EDGE_CASE_ROWS), assignments_df, out)
    assert collect_by_id(spark.read.parquet(out)) == {
        doc_id: {
            "text": text,
            "slot": assignments[doc_id]["slot"],
            "shard": assignments[doc_id]["shard"],
        }
        for doc_id, text in expected_texts_by_id(EDGE_CASE_ROWS).items()
    }


def test_colocates_communities_when_every_node_has_edges(spark):
    rng = random.Random(10)
    edges = [
        (n, n // 10 * 10 + (n + rng.randint(1, 9)) % 10)
        for n in range(1000)
        for _ in range(3)
    ]
    edges_df = create_literal_df(
        spark, [*edges, (1, 1), (2, None), (3, -1)], "doc_id long, neighbour long"
    )
    nodes_df = spark.range(1000).selectExpr(
        "id AS doc_id", "10 + id % 3 AS size", "'old' AS shard"
    )
    assignments = collect_by_id(
        sharding.assign_shards(nodes_df, edges_df, 4, slack=0.05, max_steps=6)
    )
    shard_sizes = get_shard_sizes(assignments)
    assert len(assignments) == 1000 and max(shard_sizes) <= 1.06 * sum(shard_sizes) / 4
    # Random assignment would cut 75% of the edges.
    assert sum(
        assignments[a]["shard"] != assignments[b]["shard"] for a, b in edges
    ) < 0.25 * len(edges)


def test_quotas_offset_opposing_moves_and_allocate_spare_capacity():
    demand = Counter({(0, 1): 100, (1, 0): 40, (2, 1): 20, (0, 2): 5})
    assert sharding.compute_quotas(demand, [0, 40, -3]) == [
        [0, 70, 0],
        [40, 0, 0],
        [0, 10, 0],
    ]
