"""Tests for the built-in queries and the corpus pipeline."""

import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from careledger.llm import queries, sql, tokens
from careledger.llm.__main__ import main
from careledger.session import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tests.llm.test_secret_scan import expected_secret_spans
from tests.support import to_multiset, read_stored_rows, values


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copies, sql.EXACT_DUPLICATES),
        (queries.near_copies, sql.NEAR_DUPLICATES),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
    ],
    ids=["exact", "near", "benchmark"],
)
def test_query_matches_reference_sql(spark, small, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{small}/{name}.parquet'"
        )
    actual = query(spark, small).toArrow()
    expected = connection.sql(statement).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_predicts_language_of_held_out_documents(spark, small):
    predictions = collect_by_id(queries.predicted_languages(spark, small))
    docs = read_stored_rows(small, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0]
    assert {doc_id for doc_id in predictions if predictions[doc_id]["held_out"]} == {
        doc["doc_id"] for doc in held_out
    }
    assert (
        np.mean(
            [predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out]
        )
        > 0.98
    )


def test_secret_spans_reports_known_patterns(spark, small):
    actual = collect_by_id(queries.secret_spans(spark, small))
    for doc in read_stored_rows(small, "documents"):
        row, expected = actual[doc["doc_id"]], [
            ":".join(map(str, s)) for s in expected_secret_spans(doc["text"])
        ]
        assert [
            s for s in row["spans"].split(",") if s and not s.startswith("random")
        ] == expected
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(expected)


def test_cli_writes_query_output(spark, tiny, out):
    main(["chat_segments", "--data", tiny, "--output", out])
    assert spark.read.parquet(out).count() == 3 * len(
        read_stored_rows(tiny, "conversations")
    )


def test_pipeline_packs_token_ids_of_retained_documents(spark, tiny):
    texts_by_id = {
        doc["doc_id"]: doc["text"] for doc in read_stored_rows(tiny, "documents")
    }
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path(queries.TOKENIZER))
    pieces = corpus_pipeline.run(spark, tiny).collect()
    retained_ids = {piece.doc_id for piece in pieces}
    assert (
        0.8 * len(texts_by_id)
        < len(retained_ids)
        == len({texts_by_id[doc_id] for doc_id in retained_ids})
        < len(texts_by_id)
    )
    for piece in pieces:
        token_ids = tokenizer.encode(
            texts_by_id[piece.doc_id], add_special_tokens=False
        ).ids + [1]
        assert (
            zlib.crc32(np.array(token_ids[piece.start :][: piece.length], "<u4"))
            == piece.ids_crc32
        )


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    data_dir = str(tmp_path)
    benchmark_text = generate_text(1, 12)
    benchmark_df = create_literal_df(
        spark, [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    texts = [
        generate_text(2, 90),
        generate_text(2, 90),
        generate_text(3, 90),
        generate_text(3, 85),
        f"{generate_text(4, 50)} {benchmark_text}",
    ]
    docs = make_documents_df(
        spark, [*((n, text, "xx") for n, text in enumerate(texts)), *EDGE_CASE_ROWS]
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, [{-3, 9001, 9002}, {0, None}, {3}, {4}], strict=True
    ):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        filtered_df = spark.read.parquet(f"{data_dir}/{name}")
        assert filtered_df.dtypes == docs.dtypes and to_multiset(
            filtered_df
        ) <= to_multiset(docs)
        assert (
            set(values(docs, "doc_id")) - set(values(filtered_df, "doc_id"))
            == dropped_ids
        )
        docs = filtered_df
    first_pieces_df = pack(spark, docs, data_dir).filter("piece = 0")
    assert sorted(values(first_pieces_df, "doc_id")) == [1, 2, 9003, 9004, 9005, 2**62]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = create_literal_df(spark, [(1, "words")], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
