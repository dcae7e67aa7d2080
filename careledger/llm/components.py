"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.operators.joins import skew_left_join
from careledger.storage import ScratchSpace

_LINK_SCHEMA = "doc_id long, root long"
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root ``doc_id`` to its ``root``, the smallest id in its component.

    ``edges`` has two id columns. Each iteration contracts the edges within each partition, then
    uses pointer jumping to redirect every edge to its root's smallest parent. Components are never
    collected, and each iteration is materialised, so losing an executor costs only that iteration.
    """
    edges = edges.toDF("doc_id", "root").mapInArrow(_contract_edges, _LINK_SCHEMA)
    while True:
        forest = scratch.materialise(
            edges.repartition("doc_id").mapInArrow(_contract_edges, _LINK_SCHEMA)
        )
        candidate_roots = forest.union(forest.select("root", "root"))
        min_roots = scratch.materialise(
            candidate_roots.groupBy("doc_id")
            .agg(
                F.min("root").alias("root"),
                (F.min("root") < F.max("root")).alias("disputed"),
            )
            .filter("root < doc_id")
        )
        if min_roots.filter("disputed").count() == 0:
            return min_roots.drop("disputed")
        root_parents = min_roots.selectExpr("doc_id AS root", "root AS beyond")
        joined = skew_left_join(forest, root_parents, ["root"], row_id=["doc_id"])
        edges = joined.select("doc_id", F.coalesce("beyond", "root").alias("root"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded chunk of edges into star graphs with the same connectivity."""
    for chunk in batched(filter(len, batches), _BATCHES_PER_CHUNK):
        table = pa.Table.from_batches(chunk)
        ids, endpoints = np.unique(
            [column.to_numpy() for column in table.columns], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(ids))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        is_non_root = ids[roots] < ids
        yield pa.record_batch(
            {"doc_id": ids[is_non_root], "root": ids[roots][is_non_root]}
        )
