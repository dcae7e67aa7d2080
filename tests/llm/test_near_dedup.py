import random
from itertools import combinations

import numpy as np
import pytest

from careledger.llm import sketches
from careledger.llm.components import connected_components
from careledger.llm.near_dedup import mark_near_copies
from careledger.session import create_literal_df
from careledger.storage import ScratchSpace
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    generate_text,
    expected_texts_by_id,
    words,
)
from tests.support import settings


def shingles(text):
    tokens = text.encode().lower().split()
    return (
        {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted([roots[a], roots[b]])
        if low < high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force(rows, percent):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in expected_texts_by_id(rows).items()
    }

    def meets_jaccard_threshold(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    roots = find_connected_components(
        shingle_sets,
        [
            pair
            for pair in combinations(shingle_sets, 2)
            if meets_jaccard_threshold(*pair)
        ],
    )
    return {
        doc_id: {
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": root,
            "kept": doc_id == root,
        }
        for doc_id, root in roots.items()
    }


def apply_random_edits(rng, base_words, num_edits):
    result = list(base_words)
    for _ in range(num_edits):
        result[rng.randrange(len(base_words))] = f"edit{rng.randrange(4)}"
    return result


def make_near_duplicate_rows():
    """Build a cluster near the similarity threshold, a chain of cumulative edits, and edge cases."""
    rng = random.Random(1)
    base_words = words(1, 110)
    chain_words = words(2, 100)
    texts = [
        " ".join(apply_random_edits(rng, base_words, rng.randint(1, 3)))
        for _ in range(70)
    ]
    for _ in range(25):
        chain_words = apply_random_edits(rng, chain_words, 1)
        texts.append(" ".join(chain_words))
    texts += [
        generate_text(3, 24),
        generate_text(3, 21),
        generate_text(4, 24),
        generate_text(4, 20),
        generate_text(5, 24),
        generate_text(5, 19),
    ]
    texts += ["Few WORDS", "few\twords\n", "few words more", "É a b c d", "é a b c d"]
    texts += [generate_text(6, 30)] * 40
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    ("percent", "either_size"), [(85, "small"), (80, "large")], indirect=["either_size"]
)
def test_components_match_all_pairs_comparison(spark, percent, either_size):
    rows = make_near_duplicate_rows()
    assert collect_by_id(
        mark_near_copies(make_documents_df(spark, rows), percent / 100)
    ) == brute_force(rows, percent)


def test_finds_near_duplicates_that_do_not_match_bucket_representative(
    spark, monkeypatch
):
    original_sketch_table = sketches.sketch_table

    def sketch_into_single_bucket(*args):
        return original_sketch_table(*args).selectExpr(
            "* EXCEPT (buckets)", "array(0L) AS buckets"
        )

    monkeypatch.setattr(sketches, "sketch_table", sketch_into_single_bucket)
    rows = [(-9, "a leader unlike all the others"), *make_near_duplicate_rows()]
    assert collect_by_id(
        mark_near_copies(make_documents_df(spark, rows), 0.85)
    ) == brute_force(rows, 85)


def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity():
    rng, estimates = np.random.default_rng(0), []
    for size in [4, 40, 4000] * 20:
        hashes = rng.integers(2**64, size=size, dtype=np.uint64)
        hash_sets = [hashes[: size * 3 // 4], hashes[size // 4 :], hashes[:1]]
        signatures = sketches.similarity_sketches(hash_sets, 256)
        assert (signatures < np.iinfo(np.uint64).max).all()
        assert (
            signatures[:1] == sketches.similarity_sketches([hash_sets[0][::-1]], 256)
        ).all()
        estimates.append((signatures[0] == signatures[1]).mean())
    assert (
        abs(np.mean(estimates) - 0.5) < 0.015
        and np.std(estimates) < 1.2 * (0.25 / 256) ** 0.5
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    ids = random.Random(2).sample(range(1000), 400)
    edges = [*zip(ids[:200], ids[1:201]), *((2000, leaf) for leaf in ids[201:])]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        edges_df = create_literal_df(spark, edges, "a long, b long").repartition(5)
        actual = dict(
            connected_components(edges_df, ScratchSpace(spark, "test")).collect()
        )
    expected = find_connected_components([*ids, 2000], edges)
    assert actual == {node: root for node, root in expected.items() if root < node}
