"""A materialised positional inverted index, with phrase search by joining posting lists.

Uses only built-in Spark functions. Each posting is a row, so posting lists are never collected.
Lists are intersected on document and position, so frequent terms do not become hot keys. A term is
the 64-bit hash of a word.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger.operators.bloom import prefilter_by_keys
from careledger.operators.joins import skew_left_join
from careledger.operators.skew import repartition_to_cores
from careledger.storage import ScratchSpace

_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words are never empty, so the empty string is a safe end-of-document sentinel.
_END_MARKER = ""


def split_words(text: Column) -> Column:
    """Lowercase only A-Z, then tokenise into runs of digits, a-z and non-ASCII characters."""
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.array_remove(F.split(lowercased, _WORD_SEPARATOR_PATTERN), "")


def build_index(
    texts: DataFrame, scratch: ScratchSpace, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Materialise one posting (``doc_id``, ``position``, ``term``) per word, without shuffling them.

    If given, ``vocabulary`` must list every ``word`` that later searches will use. Postings for
    other words can never be queried and are pruned.
    """
    words = F.posexplode(F.array_append(split_words(F.col("text")), _END_MARKER)).alias(
        "position", "word"
    )
    term = F.xxhash64("word").alias("term")
    postings = (
        repartition_to_cores(texts)
        .select("doc_id", words)
        .select("doc_id", "position", term)
    )
    if vocabulary is not None:
        query_terms = vocabulary.select("word").union(
            texts.sparkSession.range(1).select(F.lit(_END_MARKER))
        )
        query_terms = scratch.materialise(query_terms.select(term).distinct())
        postings = prefilter_by_keys(postings, query_terms, "term")
    return scratch.materialise(postings)


def document_lengths(postings: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``n_words`` for every indexed document."""
    end_markers = postings.filter(F.col("term") == F.xxhash64(F.lit(_END_MARKER)))
    return end_markers.select("doc_id", F.col("position").cast("long").alias("n_words"))


def search(
    postings: DataFrame, phrases: DataFrame, scratch: ScratchSpace, slop: int = 0
) -> DataFrame:
    """Return every phrase match as ``phrase_id``, ``doc_id`` and word offsets ``start`` and ``end``.

    ``phrases`` has a unique ``phrase_id`` and its ``words``. The posting list of a phrase's rarest
    term gives the candidate start positions. The second-rarest term eliminates nearly all of them,
    and the other posting lists are read only for the remaining documents.

    Each term may be up to ``slop`` words from the position implied by the rarest term, and the
    match spans all such words. Frequency ties are broken by offset within the phrase.
    """
    terms = scratch.materialise(_rank_terms_by_rarity(postings, phrases, scratch))
    rarest_terms = terms.filter("rarity = 1")
    rarest_postings = prefilter_by_keys(postings, rarest_terms, "term")
    matches = (
        skew_left_join(
            rarest_postings,
            rarest_terms,
            ["term"],
            row_id=["doc_id"],
            other_id=["phrase_id"],
        )
        .filter("phrase_id IS NOT NULL")
        .selectExpr(
            "phrase_id", "doc_id", "position - offset AS origin", "position AS start"
        )
        .withColumn("last", F.col("start"))
    )
    # If a phrase has no terms left for a step, its last-ranked term is checked again.
    second_terms = terms.filter("rarity = least(2, length)").withColumn(
        "needed", F.lit(1)
    )
    remaining_terms = terms.filter("rarity >= least(3, length)").withColumn(
        "needed", F.col("length") - 2
    )
    matches = scratch.materialise(
        _intersect_postings(matches, postings, second_terms, slop)
    )
    matches = _intersect_postings(
        matches, prefilter_by_keys(postings, matches, "doc_id"), remaining_terms, slop
    )
    return scratch.materialise(
        matches.selectExpr("phrase_id", "doc_id", "start", "last + 1 AS end")
    )


def _rank_terms_by_rarity(
    postings: DataFrame, phrases: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each phrase's terms and their ``offset``, ranked from 1 by posting list length."""
    explode_terms_sql = (
        "posexplode(transform(words, word -> xxhash64(word))) AS (offset, term)"
    )
    terms = scratch.materialise(
        phrases.selectExpr("phrase_id", "size(words) AS length", explode_terms_sql)
    )
    counts = prefilter_by_keys(postings, terms, "term").groupBy("term").count()
    terms_with_counts = skew_left_join(
        terms, scratch.materialise(counts), ["term"], row_id=["phrase_id"]
    )
    rarity_window = Window.partitionBy("phrase_id").orderBy("count", "offset")
    return terms_with_counts.withColumn(
        "rarity", F.row_number().over(rarity_window)
    ).drop("count")


def _intersect_postings(
    candidates: DataFrame, postings: DataFrame, terms: DataFrame, slop: int
) -> DataFrame:
    """Intersect candidate matches with the posting lists of ``terms``, each shifted by its offset."""
    probes = (
        skew_left_join(
            candidates, terms, ["phrase_id"], row_id=["doc_id"], other_id=["offset"]
        )
        .withColumn("shift", F.explode(F.sequence(F.lit(-slop), F.lit(slop))))
        .withColumn("position", F.expr("origin + offset + shift"))
    )
    return (
        probes.join(
            prefilter_by_keys(postings, terms, "term"), ["doc_id", "position", "term"]
        )
        .groupBy("phrase_id", "doc_id", "origin")
        .agg(
            F.min(F.least("start", "position")).alias("start"),
            F.max(F.greatest("last", "position")).alias("last"),
            (F.size(F.collect_set("offset")) >= F.max("needed")).alias("complete"),
        )
        .filter("complete")
        .drop("complete")
    )
