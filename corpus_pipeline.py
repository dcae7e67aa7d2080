"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the input columns,
regardless of their names, and empty input produces empty output. The first stage drops null and
empty texts, and long texts are never truncated. The second stage drops rows without a ``doc_id``
and deduplicates by id (see ``careledger.llm.corpus``). Nulls in other columns are preserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careledger.llm import language
from careledger.llm.corpus import read_table
from careledger.llm.decontamination import drop_contaminated
from careledger.llm.exact_dedup import drop_exact_duplicates
from careledger.llm.near_dedup import drop_near_duplicates
from careledger.llm.queries import packing_plan
from careledger.storage import ScratchSpace


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the language labels and drop texts with no confident prediction."""
    return language.filter_by_language_score(docs, language.fit(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 80% five-word shingle similarity and keep the smallest id per cluster."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and assign each chunk a position in a 4,096-token sequence."""
    return packing_plan(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet."""
    scratch = ScratchSpace(spark, "corpus-pipeline")
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = scratch.materialise(stage(spark, df, sf_dir))
    return df
