"""Helpers for reading a document table and joining operator results back to it.

``doc_id`` is the key. These *corpus rules* apply unless an operator documents otherwise:

- Null text is treated as an empty string. Text is never truncated.
- Rows with a null ``doc_id`` cannot be identified in a result and are dropped.
- Rows are deduplicated by ``doc_id``, keeping the one whose text sorts last.
- Other columns are ignored, so they may be null or have any name.
- Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.expressions import quoted
from careledger.llm.batches import limit_arrow_batch_size
from careledger.operators.bloom import BloomFilter, prefilter_by_keys
from careledger.sources.tables import table_location
from careledger.storage import ScratchSpace


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_location(data_dir, name))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one full row per non-null ``doc_id``. Only potential duplicates are shuffled."""
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if _ids_are_unique(valid_docs):
        return valid_docs
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    duplicate_ids = ScratchSpace(docs.sparkSession, "repeated-ids").materialise(
        duplicate_ids
    )
    candidates, unique = BloomFilter.of(duplicate_ids, "doc_id").split(
        valid_docs, "doc_id"
    )
    row = F.struct(*map(quoted, docs.columns))
    max_row = F.max_by(row, F.struct("text", F.to_json(row)))
    return (
        candidates.groupBy("doc_id")
        .agg(max_row.alias("row"))
        .select("row.*")
        .union(unique)
    )


def _ids_are_unique(docs: DataFrame) -> bool:
    """Check uniqueness by comparing row counts with bitmaps that pack 64 ids per shuffled row."""
    ids = docs.select(F.col("doc_id").cast("long"))
    duplicate_count = F.expr(
        "count(*) - bit_count(bit_or(shiftleft(1L, int(doc_id & 63)))) AS surplus"
    )
    return (
        ids.groupBy(F.shiftright("doc_id", 6))
        .agg(duplicate_count)
        .filter("surplus > 0")
        .count()
        == 0
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` under the corpus rules: unique ids and no nulls."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def encode_utf8(texts: DataFrame) -> DataFrame:
    """Limit the Arrow batch size and cast ``text`` to UTF-8 bytes so Python tasks skip decoding."""
    return limit_arrow_batch_size(texts).withColumn(
        "text", F.col("text").cast("binary")
    )


def inner_join_findings(df: DataFrame, findings: DataFrame) -> DataFrame:
    """Inner join to materialised findings (one row per ``doc_id``), prefiltering to reduce the shuffle."""
    return prefilter_by_keys(df, findings, "doc_id").join(findings, "doc_id")


def left_join_findings(df: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join to materialised findings (one row per ``doc_id``), shuffling only potential matches.

    Findings contain arrays whose in-memory size cannot be estimated from the file size, so only
    their Bloom filter is broadcast.
    """
    candidates, unmatched = BloomFilter.of(findings, "doc_id").split(df, "doc_id")
    return candidates.join(findings, "doc_id", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, preserving all columns."""
    drop_flags = excluded.select("doc_id", F.lit(True).alias("dropped"))
    drop_flags = ScratchSpace(docs.sparkSession, "dropped").materialise(drop_flags)
    packed_docs = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    )
    return (
        left_join_findings(packed_docs, drop_flags)
        .filter("dropped IS NULL")
        .select("row.*")
    )
