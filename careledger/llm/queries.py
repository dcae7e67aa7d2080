"""Queries that run each operator on the full tables in a data directory, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm import chat, language, packing, secret_scan, sharding, tokens
from careledger.llm.corpus import read_table
from careledger.llm.decontamination import find_contamination
from careledger.llm.exact_dedup import mark_copies
from careledger.llm.near_dedup import mark_near_copies
from careledger.llm.sentence_dedup import remove_repeated_sentences
from careledger.llm.suffix_dedup import remove_repeated_passages

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
SHARDS = 8


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def chat_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversations with a valid turn order as text segments with loss flags."""
    return chat.filter_valid_conversations(
        chat.format_segments(read_table(spark, data_dir, "conversations"))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``.

    Also returns counts per kind and a digest of the spans matched by known patterns.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    known_kinds = [rule.kind for rule in secret_scan.KNOWN_SECRET_RULES]
    return secret_scan.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_by_kind(secret_scan.RANDOM)).cast("long").alias("n_random"),
    )


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    path = tokens.resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    return tokens.token_pieces(docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum of its token ids."""
    pieces = _tokenize_documents(docs, tokenizer_dir)
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing plan for all documents."""
    return packing_plan(_read_documents(spark, data_dir))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed sequences with their token ids and document boundaries."""
    pieces = _tokenize_documents(_read_documents(spark, data_dir), tokenizer_dir)
    return packing.assemble_sequences(packing.pack(pieces, SEQUENCE_TOKENS))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    nodes = sharding.measure_documents(
        _read_documents(spark, data_dir), text_crc32=F.crc32("text")
    )
    assignments = sharding.assign_shards(
        nodes, sharding.group_links(nodes, "digest"), SHARDS
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at 85% similarity of five-word shingles."""
    return mark_near_copies(_read_documents(spark, data_dir), threshold=0.85)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which member is retained."""
    return mark_copies(_read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = language.identify_language(
        docs, language.fit(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words, keeping the first occurrence."""
    return remove_repeated_passages(_read_documents(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's 10-gram benchmark overlap: word counts and matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = find_contamination(_read_documents(spark, data_dir), benchmark)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_positions").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_positions") > 0).alias("contaminated"),
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate sentence spans, keeping the first occurrence."""
    return remove_repeated_sentences(_read_documents(spark, data_dir))
