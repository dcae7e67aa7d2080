"""Resolve parent links to root nodes by pointer jumping, in O(log depth) passes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from careledger.operators.joins import skew_left_join
from careledger.storage import ScratchSpace

# Each pass doubles the distance covered, so exceeding this limit implies a cycle.
_MAX_PASSES = 48


def find_roots(edges: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return ``node_col``, ``root`` and ``depth`` below the root for each node that has a parent.

    ``edges`` must have one row per node. Each pass points a node at its ancestor's ancestor and
    checkpoints to shared storage, which truncates lineage so a lost executor costs only one pass.
    """
    spark = edges.sparkSession
    with ScratchSpace(spark, "ancestry") as scratch:
        return ScratchSpace(spark, "roots").materialise(
            _jump_to_roots(edges, node_col, parent_col, scratch)
        )


def _jump_to_roots(
    edges: DataFrame, node_col: str, parent_col: str, scratch: ScratchSpace
) -> DataFrame:
    ancestors = scratch.materialise(
        edges.filter(f"{parent_col} IS NOT NULL").selectExpr(
            node_col, f"{parent_col} AS root", "1L AS depth", "false AS settled"
        )
    )
    for _ in range(_MAX_PASSES):
        next_hops = ancestors.selectExpr(
            f"{node_col} AS root", "struct(root, depth, settled) AS next"
        )
        updated = skew_left_join(
            ancestors.filter("NOT settled"), next_hops, ["root"], row_id=[node_col]
        ).selectExpr(
            node_col,
            "coalesce(next.root, root) AS root",
            "depth + coalesce(next.depth, 0) AS depth",
            "coalesce(next.settled, true) AS settled",
        )
        ancestors = scratch.materialise(
            ancestors.filter("settled").unionByName(updated)
        )
        if ancestors.filter("NOT settled").isEmpty():
            return ancestors.drop("settled")
    raise ValueError(f"the links from {node_col} to {parent_col} contain a cycle")
