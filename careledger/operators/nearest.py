"""Exact nearest-neighbour search over a vocabulary by edit distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.operators.joins import skew_left_join
from careledger.storage import ScratchSpace

BLOCK_WORDS = 2000

_CLOSEST_IN_BLOCK = """
    array_min(transform(words, w -> struct(levenshtein(text, w) AS distance, w AS word)))"""


def with_nearest_word(
    df: DataFrame, vocabulary: DataFrame, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Add the vocabulary ``word`` nearest to each row's ``text`` and its Levenshtein ``distance``.

    Rows must be distinct. Ties go to the word that sorts first; null text or an empty vocabulary
    yields nulls. Each text is first compared with one block of ``block_words`` words sent to all
    tasks, which is enough if the vocabulary fits in it. Otherwise, the best distance so far bounds
    the length of any closer word, and the blocks in that length range are searched as well.
    """
    vocabulary = vocabulary.select("word").filter("word IS NOT NULL").distinct()
    vocab_size = vocabulary.count()
    first_block = vocabulary.orderBy(F.xxhash64("word"), "word").limit(block_words)
    best_matches = (
        df.withColumn("words", first_block.agg(F.collect_list("word")).scalar())
        .withColumn("best", F.expr(f"if(text IS NULL, NULL, {_CLOSEST_IN_BLOCK})"))
        .drop("words")
    )
    if vocab_size > block_words:
        best_matches = ScratchSpace(df.sparkSession, "nearest").materialise(
            best_matches
        )
        best_matches = _search_similar_lengths(
            best_matches, vocabulary, parts=vocab_size // block_words + 1
        )
    return best_matches.select(*df.columns, "best.word", "best.distance")


def _search_similar_lengths(
    best_matches: DataFrame, vocabulary: DataFrame, parts: int
) -> DataFrame:
    blocks = vocabulary.groupBy(
        F.length("word").alias("length"),
        F.pmod(F.xxhash64("word"), parts).alias("part"),
    ).agg(F.collect_list("word").alias("words"))
    candidate_lengths = best_matches.selectExpr(
        "*",
        """explode_outer(sequence(greatest(length(text) - best.distance, 0),
                                  length(text) + best.distance)) AS length""",
    )
    return (
        skew_left_join(
            candidate_lengths, blocks, ["length"], row_id=["text"], other_id=["part"]
        )
        .groupBy(*best_matches.drop("best").columns)
        .agg(F.expr(f"min(least(best, {_CLOSEST_IN_BLOCK})) AS best"))
    )
