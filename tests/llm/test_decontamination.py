import random
import re

from careledger.llm import corpus
from careledger.llm.decontamination import find_contamination
from careledger.llm.inverted_index import build_index, search
from careledger.session import create_literal_df
from careledger.storage import ScratchSpace
from tests.llm.corpora import (
    LONG_DOC_WORD_COUNT,
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    generate_text,
    expected_texts_by_id,
    words,
)


def split(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(rows, items, width):
    item_ids_by_ngram = {}
    for item_id, text in items:
        tokens = split(text)
        for start in range(max(len(tokens) - width + 1, 1) if tokens else 0):
            item_ids_by_ngram.setdefault(
                tuple(tokens[start : start + width]), set()
            ).add(item_id)
    result = {}
    for doc_id, text in expected_texts_by_id(rows).items():
        tokens = split(text)
        hit_positions = set()
        matched_ids = set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(tokens) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        result[doc_id] = {
            "n_words": len(tokens),
            "hit_positions": sorted(hit_positions),
            "item_ids": sorted(matched_ids),
        }
    return result


def test_contamination_matches_brute_force_ngram_scan(spark, either_size):
    rng = random.Random(5)

    def generate_random_text(word_count):
        return "".join(
            word + rng.choice(" ,_\n") for word in rng.choices("aAb", k=word_count)
        )

    rows = [(n, generate_random_text(n)) for n in range(40)] + EDGE_CASE_ROWS
    rows += [
        (50, f"x {generate_text(1, 10).upper()}!"),
        (51, generate_text(1, 9)),
        (52, "été ÉTÉ 7"),
        (53, "Été 7"),
    ]
    items = [(n, generate_random_text(14)) for n in range(4)]
    items += [
        (10, generate_text(1, 25)),
        (10, generate_text(1, 25)),
        (9, generate_text(1, 10)),
        (11, "été"),
        (12, "Été 7"),
    ]
    items += [
        (13, None),
        (14, "?!"),
        (None, "the same row"),
        (15, "absent from all documents"),
    ]
    items.append((16, " ".join(words(9006, LONG_DOC_WORD_COUNT)[-11:])))
    benchmark_df = create_literal_df(spark, items, "item_id long, text string")
    actual = collect_by_id(
        find_contamination(make_documents_df(spark, rows), benchmark_df)
    )
    assert actual == brute_force(rows, items, 10)
    assert [actual[doc_id]["item_ids"] for doc_id in (50, 51, 52, 53)] == [
        [9, 10],
        [],
        [11],
        [12],
    ]


def test_proximity_search_matches_words_within_slop(spark):
    rows = enumerate(
        ["a rare b c", "a x rare b c", "a rare c b", "a rare b x x c", "a b c " * 9]
    )
    scratch = ScratchSpace(spark, "test")
    postings = build_index(
        corpus.select_texts(make_documents_df(spark, list(rows))), scratch
    )
    phrases_df = create_literal_df(
        spark, [(1, "a rare b c".split())], "phrase_id long, words array<string>"
    )
    matches_df = search(postings, phrases_df, scratch, slop=1).select(
        "doc_id", "start", "end"
    )
    assert sorted(matches_df.collect()) == [(0, 0, 4), (1, 0, 5), (2, 0, 4)]
