"""Left joins that handle key skew on either side.

Adaptive query execution cannot split the right side of a left join, or either side of a join that
follows an aggregate or a window, so hot keys are salted explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.operators.bloom import BloomFilter, prefilter_by_keys
from careledger.operators.columns import union_by_name, drop_null_keys, ensure_columns
from careledger.operators.skew import Sample, find_hot_keys, is_small


def skew_left_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    *,
    row_id: Sequence[str],
    other_id: Sequence[str] = (),
    nulls_match: bool = False,
    sample: Sample | None = None,
    other_sample: Sample | None = None,
) -> DataFrame:
    """Left-join ``rows`` to ``other``, salting hot keys to avoid skewed tasks.

    ``row_id`` and ``other_id`` name the columns that distinguish rows with the same join key and
    are hashed into a deterministic salt. Leave ``other_id`` empty if ``other`` has one row per key.

    ``other`` is broadcast only if its source files are small, never based on a size estimate.
    Otherwise a sort-merge join is used, and each hot key is spread over a grid of tasks that each
    join one left slice with one right slice. Hot keys are detected from a sample of each side,
    which is computed here if not provided.
    """
    if not nulls_match:
        other = drop_null_keys(other, on)
    if is_small(other):
        return _left_join(rows, F.broadcast(other), on, nulls_match)
    right_hot_keys = find_hot_keys(other, on, other_sample) if other_id else None
    salt_grid = _hot_key_grid(find_hot_keys(rows, on, sample), right_hot_keys, on)
    if salt_grid is None:
        return _left_join(rows, other.hint("merge"), on, nulls_match)

    left = _add_salt(
        rows, salt_grid, on, row_id, own="_left_slice", repeated="_right_slice"
    )
    right = _add_salt(
        other, salt_grid, on, other_id or on, own="_right_slice", repeated="_left_slice"
    )
    right = right.drop("_copies").withColumn("_matched", F.lit(True)).hint("merge")
    joined = _left_join(left, right, [*on, "_left_slice", "_right_slice"], nulls_match)
    # A key that is hot on the right always has a match, so unmatched replicas just hit an empty slice.
    return joined.filter("_matched OR _copies = 1").drop(
        "_left_slice", "_right_slice", "_copies", "_matched"
    )


def having_partner(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    *,
    row_id: Sequence[str],
    keep: bool = True,
) -> DataFrame:
    """Semi-join ``rows`` to ``other``, or anti-join if ``keep`` is false."""
    keys = other.select(*on).distinct().withColumn("_found", F.lit(True))
    joined = skew_left_join(rows, keys, on, row_id=row_id)
    return joined.filter(F.isnotnull("_found") == keep).drop("_found")


def bloom_inner_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Inner-join to a table with one row per key, pruning unmatched rows before any shuffle."""
    if is_small(other):
        return rows.join(F.broadcast(other), key)
    return prefilter_by_keys(rows, other, key).join(other, key)


def bloom_anti_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is not in ``other``. Only possible matches are shuffled."""
    if is_small(other):
        return rows.join(F.broadcast(other), key, "left_anti")
    candidates, unmatched = BloomFilter.of(other, key).split(rows, key)
    return candidates.join(other, key, "left_anti").unionByName(unmatched)


def prune_to_batch_keys(
    history: DataFrame, batch: DataFrame, key: str, many_keys: bool = False
) -> DataFrame:
    """Prune rows of a large table that cannot match any key in ``batch``, without shuffling it.

    The batch's key range is pushed down to the scan, which skips most files when keys increase over
    time. Remaining rows are filtered by the exact keys, or by a Bloom filter for large key sets, so
    false positives may remain. ``many_keys`` forces the Bloom filter even if the batch's files are
    small, as happens when they hold only a few well-compressed columns.
    """
    if is_small(history):
        return history
    keys = batch.select(key)
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    in_range = history.filter(F.col(key).between(F.lit(min_key), F.lit(max_key)))
    if many_keys:
        return BloomFilter.of(keys, key).split(in_range, key)[0]
    return prefilter_by_keys(in_range, keys, key)


def _left_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], nulls_match: bool
) -> DataFrame:
    def keys_equal(left_key: str, right_key: str) -> Column:
        return (
            F.equal_null(left_key, right_key)
            if nulls_match
            else F.col(left_key) == F.col(right_key)
        )

    key_aliases = {key: f"_other_{key}" for key in on}
    condition = [
        keys_equal(left_key, right_key) for left_key, right_key in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), condition, "left").drop(
        *key_aliases.values()
    )


def _hot_key_grid(
    left_hot_keys: DataFrame | None, right_hot_keys: DataFrame | None, on: Sequence[str]
) -> DataFrame | None:
    """Return each hot key's slice count on both sides (at most a few rows per shuffle partition)."""
    sides = {"_left_slices": left_hot_keys, "_right_slices": right_hot_keys}
    slice_counts = [
        df.withColumnRenamed("chunks", name)
        for name, df in sides.items()
        if df is not None
    ]
    if not slice_counts:
        return None
    combined = ensure_columns(union_by_name(*slice_counts), sides, 1)
    return combined.groupBy(*on).agg(*[F.max(name).alias(name) for name in sides])


def _add_salt(
    rows: DataFrame,
    salt_grid: DataFrame,
    on: Sequence[str],
    id_cols: Sequence[str],
    own: str,
    repeated: str,
) -> DataFrame:
    """Hash each row to a slice on its own side and replicate it for each slice of the other side."""
    return (
        _left_join(rows, F.broadcast(salt_grid), on, nulls_match=True)
        .withColumn(own, F.pmod(F.hash(*id_cols), F.coalesce(f"{own}s", F.lit(1))))
        .withColumn("_copies", F.coalesce(f"{repeated}s", F.lit(1)))
        .withColumn(repeated, F.expr("explode(sequence(0, _copies - 1))"))
        .drop("_left_slices", "_right_slices")
    )


def merge_measures(
    base: DataFrame, aggregates: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left-join each aggregate onto ``base`` by ``keys``. Groups missing from one get nulls."""
    return reduce(lambda acc, df: acc.join(df, list(keys), "left"), aggregates, base)
