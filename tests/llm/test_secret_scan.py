"""Secret scanning tests. All keys, tokens and passwords in this module are fake."""

import random
import re

import numpy as np
import pytest

from careledger.llm import randomness
from careledger.llm.secret_scan import find_secrets
from careledger.session import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    expected_texts_by_id,
)
from tests.support import values

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def expected_secret_spans(text):
    matches = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def generate_random_token(rng, encoding, length):
    return "".join(rng.choices(randomness.ALPHABETS[encoding], k=length))


def test_known_patterns_match_reference_regex_search(spark):
    rng = random.Random(6)
    parts = ["token", "API_KEY", "Paſſwd", "=", ": ", '"', " ", "😀", "\n"]
    parts += ["AKIA", "ABCDEFGH", "0a1b2c3d4e5f"]
    rows = [(n, "".join(rng.choices(parts, k=120))) for n in range(60)]
    rows += [
        (60, "token=token:abcdefg"),
        (61, "secret=" + "ab" * 12),
        (62, "é passwd:123456" * 3000),
    ]
    actual = collect_by_id(
        find_secrets(make_documents_df(spark, rows + EDGE_CASE_ROWS))
    )
    spans = {
        doc_id: [
            (s["kind"], s["start"], s["end"])
            for s in row["spans"]
            if s["kind"] != "random"
        ]
        for doc_id, row in actual.items()
    }
    assert spans == {
        doc_id: expected_secret_spans(text)
        for doc_id, text in expected_texts_by_id(rows + EDGE_CASE_ROWS).items()
    }
    assert spans[60] == [] and spans[61] == [("assign", 0, 31), ("hex", 7, 31)]


def test_assignment_span_includes_keyword_but_min_length_applies_to_value(spark):
    rows = [
        (1, '😀 Api_Key" : "abcdef" x'),
        (2, "password = abcde"),
        (3, "token=AKIA" + "Z" * 16),
    ]
    actual = collect_by_id(find_secrets(make_documents_df(spark, rows)))
    spans = {
        doc_id: [
            (s["kind"], s["start"], s["end"])
            for s in row["spans"]
            if s["kind"] != "random"
        ]
        for doc_id, row in actual.items()
    }
    assert spans == {
        1: [("assign", 2, 20)],
        2: [],
        3: [("assign", 0, 26), ("access", 6, 26)],
    }


def test_flags_random_tokens_but_not_identifiers(spark):
    rng = random.Random(7)
    random_tokens = [
        generate_random_token(rng, encoding, length)
        for encoding in randomness.ALPHABETS
        for length in (24, 40, 90) * 8
    ]
    non_secrets = [
        "AbstractSingletonProxyFactoryBean",
        "get_user_profile_by_account_id",
        "-" * 40,
        "0123456789abcdefghijklmn",
        "a1a1a1a1a1a1a1a1a1a1a1",
        "docs/reference/configuration/index",
        "Donaudampfschifffahrtsgesellschaft",
        "MAXIMUM_NUMBER_OF_OPEN_FILES",
        "state-of-the-art-results-2024",
        "QUFBQUFB" * 20_000,
    ]
    rows = [
        (n, f"😀 see {token}, then")
        for n, token in enumerate(random_tokens + non_secrets)
    ]
    actual = collect_by_id(find_secrets(make_documents_df(spark, rows), rules=()))
    reported = {
        text[s["start"] : s["end"]]
        for doc_id, text in rows
        for s in actual[doc_id]["spans"]
    }
    assert reported <= set(random_tokens) and len(reported) >= 0.97 * len(random_tokens)


def test_long_token_is_fully_covered_by_block_spans(spark):
    blob = generate_random_token(random.Random(0), "base64", 2 * 4096 + 7)
    (row,) = find_secrets(
        make_documents_df(spark, [(1, f"é {blob}==")]), rules=()
    ).collect()
    assert [(span.start, span.end) for span in row.spans] == [(2, 4098), (4098, 8201)]


def run_randomness_tests(spark, tokens):
    tokens_df = create_literal_df(spark, [(token,) for token in tokens], "token string")
    return randomness.with_randomness_tests(tokens_df).toArrow()


def test_randomness_test_rejection_rates_match_significance_level(spark):
    rng = random.Random(8)
    results = run_randomness_tests(
        spark,
        [
            generate_random_token(rng, encoding, 200)
            for encoding in ("hex", "base64") * 500
        ],
    )
    for test in randomness.TESTS:
        assert np.mean(results[test].to_numpy() < 0.1) == pytest.approx(
            0.1, abs=0.035
        ), test


def test_each_randomness_test_detects_its_target_pattern(spark):
    hex_alphabet = randomness.ALPHABETS["hex"]
    tokens = ["".join(sorted(hex_alphabet * 4)), "0a" * 32, "a+b-c", None]
    ordered, low_entropy, mixed_encoding, null_token = run_randomness_tests(
        spark, tokens
    ).to_pylist()
    assert ordered["encoding"] == "hex" and ordered["p_symbols"] > 0.99
    assert max(ordered["p_runs"], ordered["p_serial"], low_entropy["p_symbols"]) < 1e-9
    assert mixed_encoding["p_value"] is null_token["p_value"] is None


def test_step_up_fdr_thresholds_apply_per_token_length(spark):
    # With ten tests at a false discovery rate of 0.1, p=0.02 is significant at rank 5 but not alone.
    short_p_values = [0.02] + [0.5] * 9
    long_p_values = [1e-9] * 4 + [0.02] + [0.5] * 5
    rows = [
        ("hex", length, p, n)
        for length, p_values in ((20, short_p_values), (40, long_p_values))
        for n, p in enumerate(p_values)
    ]
    candidates_df = create_literal_df(
        spark, rows, "encoding string, length int, p_value double, fingerprint long"
    )
    random_tokens_df = randomness.filter_random_tokens(candidates_df, 0.1)
    assert random_tokens_df.count() == 15 and values(
        random_tokens_df.filter("p_value < 0.5"), "length"
    ) == [20]
