import bisect
import functools
import random
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from careledger.llm import packing, tokens
from careledger.llm.queries import TOKENIZER
from careledger.session import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    expected_texts_by_id,
)

FRAGMENTS = [
    *"   \t\n\x0b\x1c\x85\u00a0\u0301\u030c\u0323aeJÉµªİΣß'.,$7😀漢\u1100\u1161",
    "'s",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@functools.cache
def encoders(name):
    path = tokens.resolve_tokenizer_path(name)
    return Tokenizer.from_file(path), tokens.Encoder(
        Path(path).read_text(encoding="utf-8")
    )


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=300, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join), min_size=1
    )
)
def test_word_cache_does_not_change_token_ids(name, texts):
    tokenizer, encoder = encoders(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.by_word == (name == TOKENIZER)
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_packed_sequences_round_trip_every_document(spark):
    rows = [
        *((n, generate_text(n, n * 9)) for n in range(40)),
        (50, "a " * 511),
        *EDGE_CASE_ROWS,
    ]
    capacity = 512
    pieces_df = tokens.token_pieces(
        make_documents_df(spark, rows),
        tokens.resolve_tokenizer_path(TOKENIZER),
        capacity,
        1,
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in packing.assemble_sequences(
        packing.pack(pieces_df, capacity)
    ).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) == sequence.length <= capacity
        for part in sequence.pieces:
            pieces_by_doc[part.doc_id][part.piece] = token_ids[
                part.offset : part.offset + part.length
            ]
    for doc_id, text in expected_texts_by_id(rows).items():
        token_ids = encoders(TOKENIZER)[0].encode(
            text, add_special_tokens=False
        ).ids + [1]
        expected_pieces = [
            token_ids[start : start + capacity]
            for start in range(0, len(token_ids), capacity)
        ]
        assert pieces_by_doc.pop(doc_id) == dict(enumerate(expected_pieces))
    assert not pieces_by_doc


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def make_pieces_df(spark, lengths):
    rows = [(n, 0, length, "clash") for n, length in enumerate(lengths)]
    return create_literal_df(
        spark, rows, "doc_id long, piece int, length long, offset string"
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: min(int(rng.lognormvariate(3.5, 1)) + 1, 256),
        lambda rng: rng.choice([1, 1, 90, 129, 256]),
    ],
    ids=["spread", "tied"],
)
def test_packing_is_contiguous_and_as_efficient_as_sequential_best_fit(spark, draw):
    rng = random.Random(9)
    lengths = [draw(rng) for _ in range(3000)]
    sequences = defaultdict(list)
    packed_rows = (
        packing.pack(make_pieces_df(spark, lengths), 256).orderBy("offset").collect()
    )
    for row in packed_rows:
        sequences[row.sequence_id].append(row)
    assert sorted(row.doc_id for row in packed_rows) == list(range(3000))
    for sequence_rows in sequences.values():
        *offsets, total_length = accumulate(
            (row.length for row in sequence_rows), initial=0
        )
        assert [row.offset for row in sequence_rows] == offsets and total_length <= 256
    assert len(sequences) <= 1.005 * sequential_best_fit(lengths, 256)


@pytest.mark.parametrize("length", [0, 9, None])
def test_pack_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack(make_pieces_df(spark, [3, length]), 8)
