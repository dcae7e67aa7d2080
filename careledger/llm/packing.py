"""Best-fit bin packing of document pieces into sequences, in bulk-synchronous iterations.

Each iteration sorts pending pieces and gaps (the free space in each sequence) together by
descending size. Matching them is then a balanced-parentheses problem: a gap opens a parenthesis
and a piece closes one, so each piece gets the smallest gap that fits and is not taken by an earlier
piece. Nesting depth is a running total and matching rows are adjacent at the same depth, so all
matches can be found in parallel. Each gap then shrinks by the size of its assigned pieces before
the next iteration.

Only the counts per size (at most 2 * capacity rows) are collected to the driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger.llm.running import running_total, stripe_count
from careledger.storage import ScratchSpace

# Predicates for the three row types in the iteration state.
_IS_PENDING = "sequence_id IS NULL"
_IS_GAP = "doc_id IS NULL"
_IS_PLACED = "sequence_id IS NOT NULL AND doc_id IS NOT NULL"


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from 0.

    ``pieces`` must have one row per ``doc_id`` and ``piece``, with ``length`` between 1 and
    ``capacity``. ``tokens.token_pieces`` guarantees this even for malformed documents. Extra
    columns are preserved unless they share a name with an output column. Ties on size are broken
    by a hash of the id. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    with ScratchSpace(spark, "packing") as scratch:
        pieces = scratch.materialise(pieces.drop("sequence_id", "offset"))
        packed = pieces.join(
            _compute_placements(pieces, capacity, scratch), ["doc_id", "piece"]
        )
        return ScratchSpace(spark, "packed").materialise(packed)


def _compute_placements(
    pieces: DataFrame, capacity: int, scratch: ScratchSpace
) -> DataFrame:
    """Iterate until every piece is placed.

    Each iteration is materialised, so losing an executor only recomputes that iteration.
    """
    state = pieces.selectExpr(
        "doc_id",
        "piece",
        "length AS size",
        "bigint(NULL) AS sequence_id",
        "0L AS offset",
    )
    placements, num_sequences = [], 0
    while True:
        placements.append(state.filter(_IS_PLACED).drop("size"))
        state = state.filter(f"NOT ({_IS_PLACED})").drop("offset")
        pending_counts, gap_counts = _counts_by_size(state, capacity)
        if not pending_counts.any():
            return reduce(DataFrame.unionByName, placements)
        num_new = sequences_needed(pending_counts, gap_counts)
        new_sequences = pieces.sparkSession.range(
            num_sequences, num_sequences + num_new
        ).select(F.col("id").alias("sequence_id"), F.lit(capacity).alias("size"))
        num_sequences, gap_counts[capacity] = (
            num_sequences + num_new,
            gap_counts[capacity] + num_new,
        )
        events = _build_events(
            state.unionByName(new_sequences, allowMissingColumns=True),
            pending_counts,
            gap_counts,
        )
        state = scratch.materialise(
            _fill_gaps(_match_pieces_to_slots(events), capacity)
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into one row per sequence.

    ``pieces`` records document boundaries, for masking cross-document attention.
    """
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def _counts_by_size(state: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return histograms of pending pieces and of gaps, indexed by size from 0 to ``capacity``."""
    valid_size = F.when(F.col("size").between(1, capacity), F.col("size"))
    histogram = state.groupBy(valid_size).agg(
        F.count_if(F.expr(_IS_PENDING)), F.count_if(F.expr(_IS_GAP))
    )
    counts = np.zeros((2, capacity + 1), np.int64)
    for size, *size_counts in histogram.collect():
        if size is None:
            raise ValueError(f"the length of a piece must be from 1 to {capacity}")
        counts[:, size] = size_counts
    return counts[0], counts[1]


def sequences_needed(pending_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the additional sequences required, so none is over-allocated.

    For each size, pieces at least that large must fit in gaps at least that large, both by total
    size and by count.
    """
    capacity = len(pending_counts) - 1
    sizes = np.arange(len(pending_counts))
    lower_bound = 0
    for size in np.flatnonzero(pending_counts):
        excess_size = (pending_counts[size:] - gap_counts[size:]) @ sizes[size:]
        excess_count = pending_counts[size:].sum() - gap_counts[size:] @ (
            sizes[size:] // size
        )
        lower_bound = max(
            lower_bound,
            -(-excess_size // capacity),
            -(-excess_count // (capacity // size)),
        )
    return int(lower_bound)


def _build_events(
    state: DataFrame, pending_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Return one row per piece and per gap slot, tagged with its range in the sort order.

    A gap gets one slot for each time the longest pending piece fits in it (at least one), so its
    assigned pieces cannot overflow it. Frequent sizes are salted into several stripes to avoid
    skewed ranges.
    """
    min_size, max_size = np.flatnonzero(pending_counts)[[0, -1]].tolist()
    row_counts = pending_counts + gap_counts * np.maximum(
        np.arange(len(gap_counts)) // max_size, 1
    )
    stripes_by_size = (
        row_counts * stripe_count(state) // row_counts.sum() + 1
    ).tolist()
    num_stripes = F.get(
        F.from_json(F.lit(str(stripes_by_size)), "array<int>"), F.expr("int(size)")
    )
    return (
        state.filter(F.col("size") >= min_size)
        .withColumn(
            "slot", F.expr(f"explode(sequence(1L, greatest(size DIV {max_size}, 1L)))")
        )
        .withColumn("tier", F.expr(f"-2 * size + int({_IS_PENDING})"))
        .withColumn(
            "stripe", F.pmod(F.hash("doc_id", "piece", "sequence_id"), num_stripes)
        )
    )


def _match_pieces_to_slots(events: DataFrame) -> DataFrame:
    """Assign each piece to the sequence of the preceding slot at the same depth, if any.

    Each depth is crossed at most twice per size, so the capacity bounds the window partition size.
    """
    range_cols = ["tier", "stripe"]
    order_cols = ["sequence_id", "slot", "doc_id", "piece"]
    with_depth = running_total(
        events,
        "depth",
        F.expr(f"if({_IS_GAP}, 1, -1)"),
        ranges=range_cols,
        order=order_cols,
    )
    depth_window = Window.partitionBy(F.expr(f"depth + int({_IS_GAP})")).orderBy(
        *range_cols, *order_cols
    )
    matched_sequence_id = F.coalesce(
        "sequence_id", F.lag("sequence_id").over(depth_window)
    )
    return with_depth.withColumn("sequence_id", matched_sequence_id).filter("slot = 1")


def _fill_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign contiguous offsets to each sequence's new pieces and update its remaining gap."""
    pending_salt = F.expr(f"if({_IS_PENDING}, hash(doc_id, piece), 0)")
    sequence_window = Window.partitionBy("sequence_id", "alone").orderBy(
        "doc_id", "piece"
    )
    # The gap row has a null doc_id, so it sorts before the pieces that fill it.
    free_space = F.sum(F.expr(f"if({_IS_GAP}, size, -size)"))
    running_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        matched.withColumn("alone", pending_salt)
        .select(
            "doc_id",
            "piece",
            F.when(F.expr(_IS_GAP), free_space.over(full_window))
            .otherwise(F.col("size"))
            .alias("size"),
            "sequence_id",
            (capacity - free_space.over(running_window) - F.col("size")).alias(
                "offset"
            ),
        )
        .filter("size > 0")
    )
