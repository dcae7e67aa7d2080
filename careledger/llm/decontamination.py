"""Benchmark contamination detection in training documents, using positional phrase search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.llm import corpus
from careledger.llm.inverted_index import (
    build_index,
    document_lengths,
    search,
    split_words,
)
from careledger.operators.joins import skew_left_join
from careledger.storage import ScratchSpace


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_positions`` and the matched ``item_ids`` per document.

    Each word n-gram of a benchmark item's ``text`` is searched as a phrase. An item shorter than
    ``ngram_size`` is a single phrase. Every word within a match is a hit; ``slop`` allows
    proximity matches.

    Null and empty texts have no words in either table. Duplicate items count once, and an item
    with a null ``item_id`` produces hits but is not listed. An empty benchmark produces no hits.
    Rows are deduplicated by ``doc_id``, null ids are dropped, other columns are ignored and empty
    input returns no rows (see ``corpus``).
    """
    with ScratchSpace(docs.sparkSession, "index") as scratch:
        ngrams = scratch.materialise(_benchmark_ngrams(benchmark, ngram_size))
        vocabulary = ngrams.select(F.explode("words").alias("word"))
        postings = build_index(corpus.select_texts(docs), scratch, vocabulary)
        matches = search(
            postings, ngrams.select("phrase_id", "words").distinct(), scratch, slop
        )
        hits = scratch.materialise(
            _aggregate_hits(matches, ngrams.select("phrase_id", "item_id"))
        )
        results = corpus.left_join_findings(
            document_lengths(postings), hits
        ).withColumns(
            {
                name: F.coalesce(name, F.array())
                for name in ("hit_positions", "item_ids")
            }
        )
        return ScratchSpace(docs.sparkSession, "contamination").materialise(results)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents with any hit from :func:`find_contamination`, preserving all columns."""
    contamination = find_contamination(docs, benchmark, ngram_size, slop)
    return corpus.exclude_documents(
        docs, contamination.filter(F.size("hit_positions") > 0)
    )


def _benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each item's distinct n-grams. Identical n-grams share a ``phrase_id`` across items."""
    starts_sql = f"sequence(1, greatest(size(item) - {width} + 1, 1))"
    ngrams_sql = (
        f"array_distinct(transform({starts_sql}, start -> slice(item, start, {width})))"
    )
    return (
        benchmark.select("item_id", split_words(F.col("text")).alias("item"))
        .filter("size(item) > 0")
        .selectExpr("item_id", f"explode({ngrams_sql}) AS words")
        .withColumn("phrase_id", F.xxhash64(F.concat_ws(" ", "words")))
    )


def _aggregate_hits(matches: DataFrame, phrase_items: DataFrame) -> DataFrame:
    """Aggregate hit positions and item ids into one row per matching document."""
    positions_sql = "flatten(collect_set(sequence(start, end - 1)))"
    return (
        skew_left_join(
            matches,
            phrase_items,
            ["phrase_id"],
            row_id=["doc_id"],
            other_id=["item_id"],
        )
        .groupBy("doc_id")
        .agg(
            F.expr(f"sort_array(array_distinct({positions_sql})) AS hit_positions"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
