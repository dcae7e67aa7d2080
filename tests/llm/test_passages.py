"""Test suffix-based and sentence-based passage deduplication against a brute-force reference."""

import random
from collections import Counter
from itertools import groupby

import pytest

from careledger.llm.sentence_dedup import SENTENCE, SpanRule, remove_repeated_sentences
from careledger.llm.suffix_dedup import WORD, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    generate_text,
    expected_texts_by_id,
)
from tests.support import settings


def brute_force(rows, unit_pattern, extract_runs):
    """Compute expected results by comparing all qualifying runs and removing repeats by character."""
    matches_by_id = {
        doc_id: list(unit_pattern.finditer(text))
        for doc_id, text in expected_texts_by_id(rows).items()
    }
    runs_by_id = {
        doc_id: list(extract_runs([match[0] for match in matches]))
        for doc_id, matches in matches_by_id.items()
    }
    counts = Counter(run for runs in runs_by_id.values() for _, run in runs)
    seen = set()
    result = {}
    for doc_id, text in expected_texts_by_id(rows).items():
        bounds = [match.start() for match in matches_by_id[doc_id]] + [len(text)]
        removed, shared = set(), set()
        for start, run in runs_by_id[doc_id]:
            char_range = range(bounds[start], bounds[start + len(run)])
            shared.update(char_range if counts[run] > 1 else ())
            removed.update(char_range if run in seen else ())
            seen.add(run)
        removed_spans = [
            list(span)
            for is_removed, span in groupby(range(len(text)), removed.__contains__)
            if is_removed
        ]
        result[doc_id] = {
            "text": "".join(
                char for offset, char in enumerate(text) if offset not in removed
            ),
            "removed_chars": len(removed),
            "shared_chars": len(shared),
            "removed_spans": [
                {"start": span[0], "end": span[-1] + 1} for span in removed_spans
            ],
        }
    return result


def make_window_extractor(width):
    return lambda units: (
        (n, tuple(units[n : n + width])) for n in range(len(units) - width + 1)
    )


def make_duplicate_passage_rows():
    passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    rows = [
        (
            n,
            f"{generate_text(100 + n, n)} {passage}\n{generate_text(200 + n, 70)} {short_passage} x{n}",
        )
        for n in range(30)
    ]
    return [
        *rows,
        (40, rows[7][1].replace(" ", " \t")),
        (41, "é😀 " * 400),
        (42, short_passage),
        *EDGE_CASE_ROWS,
    ]


def test_removes_only_duplicate_passages_of_at_least_fifty_words(spark):
    rows = make_duplicate_passage_rows()
    actual = collect_by_id(remove_repeated_passages(make_documents_df(spark, rows)))
    assert actual == brute_force(rows, WORD, make_window_extractor(50))
    assert [
        doc_id
        for doc_id in sorted(actual)
        if generate_text(1, 50) in actual[doc_id]["text"]
    ] == [0]
    assert generate_text(2, 49) in actual[29]["text"] and actual[41]["text"] == "é😀 "


@pytest.mark.parametrize(("seed_words", "slice_rows"), [(3, 10_000), (2, 7), (9, 2)])
def test_finds_all_duplicate_windows_regardless_of_suffix_partitioning(
    spark, as_if_large, seed_words, slice_rows
):
    rng = random.Random(3)
    rows = [(n, " ".join(rng.choices("aabc", k=rng.randrange(70)))) for n in range(60)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 13}):
        actual = collect_by_id(
            remove_repeated_passages(
                make_documents_df(spark, rows), 9, seed_words, slice_rows
            )
        )
    assert actual == brute_force(rows, WORD, make_window_extractor(9))
    assert 10 < sum(row["removed_chars"] > 0 for row in actual.values()) < 55


def test_sentences_split_on_terminal_punctuation_and_newlines():
    text = ' Pi is 3.14. "Really?!" Yes\n\nno stop \n...and 漢字。次? '
    expected = ["Pi is 3.14.", '"Really?!"', "Yes", "no stop ", "...and 漢字。", "次?"]
    assert SENTENCE.findall(text) == expected


def make_qualifying_run_extractor(rule):
    def extract_runs(units):
        sentences = [tuple(unit.split()) for unit in units]
        for start in range(len(units)):
            for end in range(start + 1, len(units) + 1):
                word_count = sum(map(len, sentences[start:end]))
                if (
                    word_count >= rule.long_words
                    or end - start >= rule.sentences
                    and word_count >= rule.words
                ):
                    yield start, tuple(sentences[start:end])

    return extract_runs


def test_finds_all_duplicate_sentence_runs(spark, either_size):
    rng = random.Random(4)
    sentences = [
        generate_text(n, size) + "."
        for n, size in enumerate([1, 1, 2, 4, 6, 9, 9, 12, 16, 30])
    ]
    rows = [
        (
            n,
            "".join(
                s + rng.choice([" ", "\n", "  "])
                for s in rng.choices(sentences, k=n % 17)
            ),
        )
        for n in range(90)
    ]
    rows += [
        (100, "Yes. No. Why?"),
        (101, "Yes. No. Why?"),
        (102, "On. " * 60),
        *EDGE_CASE_ROWS,
    ]
    actual = collect_by_id(remove_repeated_sentences(make_documents_df(spark, rows)))
    assert actual == brute_force(
        rows, SENTENCE, make_qualifying_run_extractor(SpanRule())
    )
    assert actual[101]["text"] == "Yes. No. Why?" and actual[102]["text"] == "On. "
