"""Sharding by balanced label propagation, co-locating linked documents in equal-sized shards.

Linked documents start evenly distributed across shards. In each iteration, every document proposes
a move to the shard with most of its neighbours, and per-shard-pair quotas limit the bytes moved.
Isolated documents do not affect the edge cut, so they are assigned last to balance shard sizes.

Only aggregates per shard or per shard pair are collected to the driver.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.llm import corpus
from careledger.llm.running import running_total, stripe_count
from careledger.operators.joins import skew_left_join
from careledger.storage import ScratchSpace


def measure_documents(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Return a materialised table of ``doc_id``, ``size``, text ``digest`` and any ``extra_cols``.

    Size is the text's length in UTF-8 bytes plus one separator, so null or empty text has size 1.
    See ``corpus`` for how other edge cases are handled.
    """
    size = F.octet_length("text").cast("long") + 1
    digest = F.unhex(F.sha2("text", 256))
    doc_stats = corpus.select_texts(docs).withColumns(
        {"size": size, "digest": digest, **extra_cols}
    )
    return ScratchSpace(docs.sparkSession, "sizes").materialise(doc_stats.drop("text"))


def group_links(nodes: DataFrame, key: str) -> DataFrame:
    """Link each document to the smallest ``doc_id`` with the same non-null ``key``.

    This produces a star graph per key rather than all pairs.
    """
    hubs = nodes.groupBy(key).agg(
        F.min("doc_id").alias("neighbour"), F.count("*").alias("members")
    )
    hubs = ScratchSpace(nodes.sparkSession, "hubs").materialise(
        hubs.filter("members > 1")
    )
    links = skew_left_join(nodes.select("doc_id", key), hubs, [key], row_id=["doc_id"])
    return links.filter("doc_id != neighbour").select("doc_id", "neighbour")


def assign_shards(
    nodes: DataFrame,
    links: DataFrame,
    num_shards: int,
    *,
    slack: float = 0.01,
    max_steps: int = 12,
) -> DataFrame:
    """Assign each node a ``shard`` and a ``slot`` within it, numbered consecutively from 0.

    ``nodes`` must have a unique ``doc_id`` and a positive ``size``, as returned by
    :func:`measure_documents`. Extra columns are preserved unless they share a name with an output
    column. ``links`` holds undirected edges between ``doc_id`` and ``neighbour``. Edges are
    deduplicated, and self-loops and edges to null or unknown documents are ignored. Empty input
    returns no rows.

    Moves cannot grow a shard beyond an equal share plus ``slack``, apart from overshoot by the last
    document admitted, so larger groups are split. Ties prefer the current shard, then the lowest
    shard number. Iteration stops on convergence or after ``max_steps``.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    links = links.select("doc_id", "neighbour").filter("doc_id != neighbour")
    with ScratchSpace(nodes.sparkSession, "sharding") as scratch:
        edges = scratch.materialise(
            links.union(links.select("neighbour", "doc_id")).distinct()
        )
        linked_ids = edges.select("doc_id").distinct().withColumn("linked", F.lit(True))
        node_sizes = scratch.materialise(
            nodes.select("doc_id", "size").join(linked_ids, "doc_id", "left")
        )
        total_size, mean_size = node_sizes.agg(
            F.zeroifnull(F.sum("size")), F.zeroifnull(F.avg("size"))
        ).first()

        labels = scratch.materialise(
            _balance_shards(node_sizes.filter("linked"), [0] * num_shards)
        )
        capacity = int(total_size / num_shards * (1 + slack))
        for step in range(max_steps):
            free_space = [
                capacity - load for load in _get_shard_loads(labels, num_shards)
            ]
            if (
                new_labels := _propagate_labels(
                    labels, edges, free_space, step, scratch
                )
            ) is None:
                break
            labels = new_labels

        # Assign small documents last to correct the imbalance left by large ones.
        for size_filter in (F.col("size") > mean_size, F.col("size") <= mean_size):
            isolated_labels = _balance_shards(
                node_sizes.filter(F.isnull("linked") & size_filter),
                _get_shard_loads(labels, num_shards),
            )
            labels = labels.union(scratch.materialise(isolated_labels))
        with_slots = _with_cumulative_weight(
            labels, "slot", F.lit(1), num_shards, keys=["shard"]
        )
        assignments = nodes.drop("shard", "slot").join(
            with_slots.drop("size", "stripe"), "doc_id"
        )
        return ScratchSpace(nodes.sparkSession, "shards").materialise(assignments)


def write_shards(docs: DataFrame, assignments: DataFrame, output_path: str) -> None:
    """Write ``doc_id``, ``slot`` and ``text`` to a new directory, as sorted Parquet files per shard."""
    sharded_docs = corpus.select_texts(docs).join(
        assignments.select("doc_id", "shard", "slot"), "doc_id"
    )
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )


def _get_shard_loads(labels: DataFrame, num_shards: int) -> list[int]:
    loads = dict(labels.groupBy("shard").sum("size").collect())
    return [loads.get(shard, 0) for shard in range(num_shards)]


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<long>")


def _with_cumulative_weight(
    df: DataFrame,
    output_col: str,
    weight: Column,
    lines: int,
    keys=(),
    priority_cols=(),
) -> DataFrame:
    """Add the total weight of preceding rows, ordered by ``priority_cols`` and then by hash bucket.

    ``lines`` is the approximate number of ``keys`` groups, used to set the stripes per group.
    """
    stripe = F.pmod(
        F.xxhash64("doc_id", F.lit(output_col)), F.lit(-(-stripe_count(df) // lines))
    )
    range_cols = [*priority_cols, "stripe"]
    striped = df.withColumn("stripe", stripe)
    return running_total(
        striped, output_col, weight, keys=keys, ranges=range_cols, order=["doc_id"]
    )


def _balance_shards(nodes: DataFrame, loads: Sequence[int]) -> DataFrame:
    """Assign nodes so the least-loaded shards reach a common target load (water-filling)."""
    added_size = nodes.agg(F.zeroifnull(F.sum("size"))).first()[0]
    target_load = min(
        (added_size + cumulative_load) / n
        for n, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
    )
    bounds = [
        round(bound)
        for bound in accumulate(max(target_load - load, 0) for load in loads[:-1])
    ]
    midpoint = F.col("before") + F.col("size") / 2
    shard = F.size(
        F.filter(_long_array_literal(bounds), lambda bound: bound < midpoint)
    )
    with_offsets = _with_cumulative_weight(nodes, "before", F.col("size"), lines=1)
    return with_offsets.select("doc_id", "size", shard.alias("shard"))


def _propagate_labels(
    labels: DataFrame,
    edges: DataFrame,
    free_space: Sequence[int],
    step: int,
    scratch: ScratchSpace,
) -> DataFrame | None:
    """Run one iteration and return the updated labels, or None if no node can move."""
    proposals = scratch.materialise(_propose_moves(labels, edges, free_space, step))
    if proposals.isEmpty():
        return None
    moves = scratch.materialise(
        _select_moves_within_quota(
            scratch.materialise(_resolve_move_conflicts(proposals, edges)), free_space
        )
    )
    if moves.isEmpty():
        return None
    with_targets = skew_left_join(labels, moves, ["doc_id"], row_id=["doc_id"])
    return scratch.materialise(
        with_targets.selectExpr("doc_id", "size", "coalesce(target, shard) AS shard")
    )


def _propose_moves(
    labels: DataFrame, edges: DataFrame, free_space: Sequence[int], step: int
) -> DataFrame:
    """Propose a ``target`` shard for each node with more neighbours there than in its own shard."""
    neighbour_labels = labels.selectExpr("doc_id AS neighbour", "shard AS target")
    votes = (
        skew_left_join(edges, neighbour_labels, ["neighbour"], row_id=["doc_id"])
        .filter("target IS NOT NULL")
        .groupBy("doc_id", "target")
        .agg(F.count("*").alias("votes"))
    )
    is_target_full = _long_array_literal(free_space)[F.col("target")] < F.col("size")
    return (
        votes.join(labels, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.expr("max_by(target, struct(votes, -target)) AS target"),
            F.expr("max(votes) - max(if(target = shard, votes, 0)) AS gain"),
            F.sum("votes").alias("degree"),
        )
        .filter("gain > 0")
        .withColumn(
            "turn",
            F.struct(is_target_full, "degree", F.xxhash64("doc_id", F.lit(step))),
        )
    )


def _resolve_move_conflicts(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Filter proposals so that no two adjacent nodes move in the same iteration.

    Priority goes to the node whose target has free space, then to the one with lower degree. Its
    neighbours keep their current shards, so every move reduces the edge cut.
    """
    neighbour_priorities = proposals.selectExpr("doc_id AS neighbour", "turn")
    conflicts = skew_left_join(
        edges, neighbour_priorities, ["neighbour"], row_id=["doc_id"]
    ).filter("turn IS NOT NULL")
    top_conflicts = conflicts.groupBy("doc_id").agg(F.min("turn").alias("rival"))
    with_conflicts = proposals.join(top_conflicts, "doc_id", "left")
    return with_conflicts.filter("rival IS NULL OR turn < rival").drop("turn", "rival")


def compute_quotas(
    demand: Mapping[tuple[int, int], int], free_space: Sequence[int]
) -> list[list[int]]:
    """Return the number of bytes allowed to move from each source shard to each target shard.

    Opposite flows between two shards cancel out and need no free space. The target's free space is
    split proportionally across the remaining demand.
    """
    demand, shards = Counter(demand), range(len(free_space))
    net_demand = [
        sum(max(demand[src, dst] - demand[dst, src], 0) for src in shards)
        for dst in shards
    ]

    def compute_pair_quota(source: int, target: int) -> int:
        swapped = min(demand[source, target], demand[target, source])
        granted = min(max(free_space[target], 0), net_demand[target])
        return swapped + (demand[source, target] - swapped) * granted // max(
            net_demand[target], 1
        )

    return [
        [compute_pair_quota(source, target) for target in shards] for source in shards
    ]


def _select_moves_within_quota(
    proposals: DataFrame, free_space: Sequence[int]
) -> DataFrame:
    """Select the moves that fit their quota, prioritising the largest reductions in edge cut."""
    demand_rows = proposals.groupBy("shard", "target").sum("size").collect()
    quotas = compute_quotas(
        {(source, target): size for source, target, size in demand_rows}, free_space
    )
    quota_matrix = F.from_json(F.lit(json.dumps(quotas)), "array<array<long>>")
    ranked = proposals.withColumn("rank", -F.floor(F.log2("gain")))
    with_offsets = _with_cumulative_weight(
        ranked, "before", F.col("size"), len(free_space), ["shard", "target"], ["rank"]
    )
    within_quota = (
        F.col("before") + F.col("size") / 2
        <= quota_matrix[F.col("shard")][F.col("target")]
    )
    return with_offsets.filter(within_quota).select("doc_id", "target")
