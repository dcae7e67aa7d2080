"""Near-duplicate detection using similarity sketches, LSH banding and exact Jaccard verification.

Documents with identical shingle sets are collapsed to one representative. Representatives are
bucketed by sketch band, and each is verified only against the bucket's leader (its smallest id).
This resolves nearly every bucket, regardless of size, with one comparison per member.

If a bucket's other members (its followers) still span several components, edges may be missing.
These members go through an exact search with prefix filtering: similar sets must share one of their
rarest shingles. Only cross-component pairs that pass this filter are verified, so no edge that
would change a component is lost, and no group needs an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.llm import corpus, sketches
from careledger.llm.components import connected_components
from careledger.operators.bloom import prefilter_by_keys
from careledger.operators.joins import skew_left_join, bloom_inner_join
from careledger.operators.sequences import preceding_count, look_back
from careledger.operators.skew import repartition_to_cores
from careledger.storage import ScratchSpace

_PIVOT_GROWTH = 8


def mark_near_copies(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``,
    using integer arithmetic. Each component is identified by its smallest id, which is the one kept.
    The band count is chosen so that a pair at the threshold is missed with probability ``miss_rate``.

    Text that is null or has no words has no shingles and matches nothing. Rows are deduplicated by
    id, null ids are dropped, other columns are ignored and empty input returns no rows
    (see ``corpus``).
    """
    if not 0.5 <= threshold <= 1:
        raise ValueError("the threshold must be from 0.5 to 1")
    texts = corpus.select_texts(docs)
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    num_bands = sketches.required_band_count(threshold, miss_rate)
    with ScratchSpace(docs.sparkSession, "near-dedup") as scratch:
        doc_sketches = sketches.sketch_table(
            repartition_to_cores(texts), shingle_words, num_bands
        )
        doc_sketches = _with_representatives(scratch.materialise(doc_sketches), scratch)
        followers = _bucket_followers(
            doc_sketches.filter("size > 0 AND doc_id = representative"), scratch
        )
        candidate_ids = followers.selectExpr(
            "explode(array(doc_id, leader)) AS doc_id"
        ).distinct()
        candidate_texts = bloom_inner_join(
            texts, scratch.materialise(candidate_ids), "doc_id"
        )
        shingle_sets = scratch.materialise(
            sketches.build_shingle_table(candidate_texts, shingle_words)
        )

        edges = scratch.materialise(
            _verify_candidate_pairs(followers.drop("bucket"), shingle_sets, min_jaccard)
        )
        roots = connected_components(edges, scratch)
        unresolved_ids = scratch.materialise(_find_mixed_bucket_ids(followers, roots))
        prefix_index = _build_prefix_index(
            bloom_inner_join(shingle_sets, unresolved_ids, "doc_id"),
            min_jaccard,
            scratch,
        )
        roots = _link_remaining(prefix_index, shingle_sets, roots, min_jaccard, scratch)

        roots = roots.withColumnRenamed("doc_id", "representative")
        results = skew_left_join(
            doc_sketches, roots, ["representative"], row_id=["doc_id"]
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(root, representative) AS component_id",
            "doc_id = coalesce(root, representative) AS kept",
        )
        return ScratchSpace(docs.sparkSession, "near-copies").materialise(results)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Drop the near-duplicates flagged by :func:`mark_near_copies`, preserving all columns."""
    return corpus.exclude_documents(
        docs, mark_near_copies(docs, threshold, shingle_words).filter("NOT kept")
    )


def _with_representatives(doc_sketches: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add ``representative``, the smallest id with the same non-empty shingle set."""
    groups = doc_sketches.filter("size > 0").groupBy("digest")
    representatives = groups.agg(
        F.min("doc_id").alias("first"), F.count("*").alias("members")
    )
    representatives = scratch.materialise(
        representatives.filter("members > 1").drop("members")
    )
    joined = skew_left_join(
        doc_sketches, representatives, ["digest"], row_id=["doc_id"]
    )
    return joined.withColumn("representative", F.coalesce("first", "doc_id"))


def _bucket_followers(doc_sketches: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``leader`` for every bucket member except the leader."""
    members = doc_sketches.select(F.explode("buckets").alias("bucket"), "doc_id")
    leaders = members.groupBy("bucket").agg(
        F.expr("min(doc_id) AS leader"), F.expr("count(*) AS n")
    )
    leaders = scratch.materialise(leaders.filter("n > 1").drop("n"))
    candidates = prefilter_by_keys(members, leaders, "bucket")
    return scratch.materialise(
        skew_left_join(candidates, leaders, ["bucket"], row_id=["doc_id"]).filter(
            "doc_id > leader"
        )
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = skew_left_join(df, roots, ["doc_id"], row_id=df.columns)
    return joined.withColumn("component", F.coalesce("root", "doc_id")).drop("root")


def _find_mixed_bucket_ids(followers: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the ids of followers that share a bucket with a follower from another component."""
    mixed_buckets = (
        _with_component(followers, roots)
        .groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    joined = skew_left_join(followers, mixed_buckets, ["bucket"], row_id=["doc_id"])
    return joined.filter("mixed").select("doc_id").distinct()


def _build_prefix_index(
    shingle_sets: DataFrame, min_jaccard: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Index each shingle that could be the rarest one its set shares with a similar set.

    In that case, the overlap is limited to this shingle and those after it in rarest-first order.
    This gives an upper bound on the other set's size, stored as ``reach``.
    """
    doc_shingles = shingle_sets.select(
        "doc_id", F.size("shingles").alias("size"), "shingles"
    )
    doc_shingles = doc_shingles.select(
        "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    doc_frequencies = scratch.materialise(
        doc_shingles.groupBy("shingle").count().filter("count > 1")
    )
    numerator, denominator = min_jaccard.as_integer_ratio()
    return scratch.materialise(
        skew_left_join(doc_shingles, doc_frequencies, ["shingle"], row_id=["doc_id"])
        .filter("count IS NOT NULL")
        .groupBy("doc_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")), asc=False).alias(
                "shared"
            )
        )
        .select(
            "doc_id",
            "size",
            F.posexplode("shared.shingle").alias("commoner", "shingle"),
        )
        .withColumn(
            "reach",
            F.expr(
                f"(commoner + 1L) * {numerator + denominator} DIV {numerator} - size"
            ),
        )
        .filter(f"reach * {denominator} >= size * {numerator}L")
        .drop("commoner")
    )


def _link_remaining(
    entries: DataFrame,
    shingle_sets: DataFrame,
    roots: DataFrame,
    min_jaccard: Fraction,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compare each shingle's entries with a growing number of pivots until no candidates remain.

    Pivots are the entries most likely to match. Components are updated between iterations, which
    usually resolves a large group immediately.
    """
    num_pivots = _PIVOT_GROWTH
    pivot_order = [F.expr("size - reach"), "doc_id"]
    while True:
        linkable_entries = _filter_linkable_entries(
            _with_component(entries, roots), scratch
        )
        entries = scratch.materialise(
            look_back(
                linkable_entries, ["shingle"], pivot_order, rank=preceding_count()
            )
        )
        if entries.count() == 0:
            return roots
        pivots = entries.filter(F.col("rank") < num_pivots).selectExpr(
            "shingle", "struct(*) AS pivot"
        )
        pairs = skew_left_join(
            entries, pivots, ["shingle"], row_id=["doc_id"], other_id=["pivot"]
        ).filter(
            """pivot.rank < rank AND pivot.component != component
               AND size <= pivot.reach AND pivot.size <= reach"""
        )
        edges = scratch.materialise(
            _verify_candidate_pairs(
                pairs.select("doc_id", "pivot.doc_id"), shingle_sets, min_jaccard
            )
        )
        if edges.count():
            roots = connected_components(roots.union(edges), scratch)
        entries = entries.filter(F.col("rank") >= num_pivots)
        num_pivots = num_pivots * _PIVOT_GROWTH


def _filter_linkable_entries(entries: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Keep entries whose shingle spans multiple components and whose size bounds allow a match."""
    bounds = entries.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("mixed"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    bounds = scratch.materialise(bounds.filter("mixed"))
    joined = skew_left_join(entries, bounds, ["shingle"], row_id=["doc_id"])
    return joined.filter("least_size <= reach AND size <= most_reach").select(
        *entries.columns
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the distinct id pairs whose exact Jaccard similarity is at least ``min_jaccard``."""

    def is_similar(left: pa.ListScalar, right: pa.ListScalar) -> bool:
        merged = np.sort(
            np.concatenate([left.values.to_numpy(), right.values.to_numpy()])
        )
        overlap = int(np.count_nonzero(merged[1:] == merged[:-1]))
        return (
            overlap * min_jaccard.denominator
            >= (len(merged) - overlap) * min_jaccard.numerator
        )

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar_mask = pa.array(
                map(is_similar, batch["shingles"], batch["others"]), pa.bool_()
            )
            yield batch.select(["doc_id", "other"]).filter(similar_mask)

    pairs = pairs.toDF("doc_id", "other").distinct()
    pairs = skew_left_join(
        pairs, shingle_sets.toDF("other", "others"), ["other"], row_id=["doc_id"]
    )
    pairs = skew_left_join(pairs, shingle_sets, ["doc_id"], row_id=["other"])
    return pairs.mapInArrow(filter_similar_pairs, "doc_id long, other long")
