"""Test the generic operators against brute-force results, with and without skewed keys."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from careledger.layouts import LayoutError
from careledger.operators import bloom, bundles, columns, joins, pivots, sequences, skew
from careledger.operators.ancestry import find_roots
from careledger.operators.nearest import with_nearest_word
from careledger.session import create_literal_df
from tests.support import to_multiset, physical_plan, settings


@pytest.fixture
def unmerged_tasks(spark):
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32}
    ):
        yield


def max_partition_fraction(df):
    sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def test_bundled_strings_round_trip(spark):
    texts = [None, "", " ", "é😀", "\x1f", "\x1b", "\x1b41", "a\x1fb", "\x00\n"]
    pairs = [(a, b) for a in texts for b in texts]
    df = create_literal_df(spark, pairs, "a string, b string")
    bundled_df = bundles.with_bundle(df, ["a", "b"]).drop("a", "b")
    assert to_multiset(
        bundles.unbundle(bundled_df.repartition(2), ["a", "b"])
    ) == Counter(pairs)
    arrow_columns = bundles.bundled_columns(bundled_df.toArrow()[0].combine_chunks(), 2)
    assert Counter(zip(*(column.to_pylist() for column in arrow_columns))) == Counter(
        pairs
    )

    # Synthetic case: a two-byte UTF-8 character split into two invalid strings.
    invalid_utf8_df = bundles.with_bundle(
        spark.sql("SELECT string(x'c3') a, string(x'a9') b"), ["a", "b"]
    )
    assert bundles.unbundle(invalid_utf8_df, ["c", "d"]).selectExpr(
        "hex(c)", "hex(d)"
    ).first() == ("C3", "A9")


def test_column_projections(spark):
    df = create_literal_df(
        spark,
        [("", " ", "abc", 12345), ("x", None, None, 1)],
        "`a.b` string, b string, c string, n int",
    )
    assert to_multiset(columns.truncate_long_text(df, 2, "~")) == Counter(
        [("", " ", "ab~", 12345), ("x", None, None, 1)]
    )
    renamed_df = columns.blank_to_null(
        columns.positional_rename(df, "abcn"), ["a", "b"]
    )
    assert columns.filter_incomplete_rows(renamed_df, ["a", "n"]).collect() == [
        (None, " ", "abc", 12345)
    ]
    assert columns.fill_nulls_from(renamed_df, ["a", "b"], "c").first() == (
        "abc",
        " ",
        "abc",
        12345,
    )
    assert columns.ensure_columns(renamed_df, ["n", "z"]).first()[-2:] == (12345, 0)
    aliased_df = columns.select_rename(renamed_df, [("n", "x"), ("n", "y z")])
    assert aliased_df.first().asDict() == {"x": 12345, "y z": 12345}
    with pytest.raises(LayoutError):
        columns.positional_rename(df, "abc")


def test_look_back_matches_loop_over_sorted_groups(spark, either_size):
    rng = random.Random(1)
    # The hash skips nulls, so the first two group keys collide on purpose.
    groups = (
        [("hot", None)] * 10
        + [(None, "hot")] * 5
        + [(None, None)] * 5
        + [("k", str(n)) for n in range(9)]
    )
    rows = [
        (
            *rng.choice(groups),
            rng.choice([None, "9", "10", "é"]),
            n,
            rng.choice([None, 1, 2, n]),
        )
        for n in range(1500)
    ]
    result_df = sequences.look_back(
        create_literal_df(
            spark, rows, "a string, b string, rank string, id int, v int"
        ),
        ["a", "b"],
        [*sequences.nulls_last("rank"), "id"],
        before=sequences.previous_row("id", "v"),
        ones=sequences.preceding_count(F.col("v") == 1),
        top=sequences.preceding_max("v"),
    )
    expected, rows_by_group = Counter(), {}
    for a, b, _, n, v in sorted(
        rows, key=lambda row: (row[2] is None, row[2] or "", row[3])
    ):
        preceding = rows_by_group.setdefault((a, b), [(None, None)])
        non_null = [value for _, value in preceding if value is not None]
        expected[n, *preceding[-1], non_null.count(1), max(non_null, default=None)] += 1
        preceding.append((n, v))
    assert (
        to_multiset(
            result_df.selectExpr("id", "before.id AS b", "before.v", "ones", "top")
        )
        == expected
    )


def test_skewed_group_is_spread_across_partitions(spark, as_if_large, unmerged_tasks):
    df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, -1, id) AS key")
    numbered_df = sequences.look_back(
        df, ["key"], ["id"], n=sequences.preceding_count()
    )
    assert max_partition_fraction(numbered_df) < 0.1
    assert numbered_df.filter("n <> if(key = -1, id / 2, 0)").isEmpty()


def test_skewed_groups_with_hash_collision_are_both_split(
    spark, as_if_large, unmerged_tasks
):
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 2 = 0, 'hot', NULL) AS a", "if(id % 2 = 1, 'hot', NULL) AS b"
    )
    assert df.select(F.xxhash64("a", "b")).distinct().count() == 1
    numbered_df = sequences.look_back(
        df, ["a", "b"], ["id"], n=sequences.preceding_count()
    )
    assert max_partition_fraction(numbered_df) < 0.1
    assert numbered_df.filter("n <> id DIV 2").isEmpty()


@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_left_join_matches_nested_loop_join(spark, either_size, nulls_match):
    rng = random.Random(2)
    left = [(rng.choice(["both", "left", None, str(n % 40)]), n) for n in range(300)]
    left.append(("right", 300))
    right = [(rng.choice(["both", "right", None, str(n)]), n) for n in range(120)]
    joined_df = joins.skew_left_join(
        create_literal_df(spark, left, "k string, l int"),
        create_literal_df(spark, right, "k string, r int"),
        ["k"],
        row_id=["l"],
        other_id=["r"],
        nulls_match=nulls_match,
    )
    assert to_multiset(joined_df) == Counter(
        (key, n, right_id)
        for key, n in left
        for right_id in [
            r for k, r in right if k == key and (nulls_match or k is not None)
        ]
        or [None]
    )


@pytest.mark.parametrize(
    "left_key, right_key",
    [
        ("if(id % 2 = 0, 1, id)", "id"),
        ("if(id % 2 = 0, NULL, id)", "id"),
        ("id", "if(id % 2 = 0, 1, id)"),
    ],
)
def test_skewed_join_key_is_spread_across_partitions(
    spark, as_if_large, unmerged_tasks, left_key, right_key
):
    left_df = spark.range(30_000).selectExpr("id AS l", f"{left_key} AS k")
    right_df = spark.range(30_000).selectExpr("id AS r", f"{right_key} AS k")
    assert (
        max_partition_fraction(
            joins.skew_left_join(left_df, right_df, ["k"], row_id=["l"], other_id=["r"])
        )
        < 0.1
    )


def test_join_broadcasts_only_small_inputs(spark):
    df = spark.range(10)
    assert "BroadcastHashJoin" in physical_plan(
        joins.skew_left_join(df, spark.range(1000), ["id"], row_id=["id"])
    )
    with settings(spark, {skew.SMALL_INPUT_BYTES: 1000}):
        assert "Broadcast" not in physical_plan(
            joins.skew_left_join(df, spark.range(1000), ["id"], row_id=["id"])
        )


@pytest.mark.parametrize(
    "words, least, most", [(1, 20_000, 20_000), (1000, 2000, 2200)]
)
def test_larger_bloom_filter_is_more_selective_without_false_negatives(
    spark, words, least, most
):
    probe_df = spark.range(20_000)
    build_df = spark.range(0, 20_000, 10)
    with settings(spark, {bloom.MAX_FILTER_WORDS: words}):
        candidates_df, _ = bloom.BloomFilter.of(build_df, "id").split(probe_df, "id")
    candidates = to_multiset(candidates_df)
    assert to_multiset(build_df) <= candidates and least <= candidates.total() <= most


@pytest.mark.parametrize("small_bytes, strays", [(10_000, 0), (0, 1000)])
def test_prunes_to_sparse_batch_keys_without_shuffling_history(
    spark, small_bytes, strays
):
    history_df = spark.range(100_000)
    batch_df = spark.range(50, 100_000, 100)
    with settings(spark, {skew.SMALL_INPUT_BYTES: small_bytes}):
        pruned_df = joins.prune_to_batch_keys(history_df, batch_df, "id")
        assert joins.prune_to_batch_keys(
            history_df, batch_df.filter("false"), "id"
        ).isEmpty()
    assert (
        to_multiset(pruned_df) >= to_multiset(batch_df)
        and pruned_df.count() <= 1000 + strays
    )
    assert "hashpartitioning(id" not in physical_plan(pruned_df)


def test_many_keys_are_not_broadcast_even_from_a_small_batch(spark):
    history_df = spark.range(100_000)
    batch_df = spark.range(50, 100_000, 100)
    with settings(spark, {skew.SMALL_INPUT_BYTES: 10_000}):
        pruned_df = joins.prune_to_batch_keys(
            history_df, batch_df, "id", many_keys=True
        )
    assert to_multiset(pruned_df) >= to_multiset(batch_df) and pruned_df.count() <= 2000
    assert "LeftSemi" not in physical_plan(pruned_df)


def test_bloom_inner_and_anti_joins_are_exact(spark, either_size):
    left_df = spark.range(5000).selectExpr("nullif(id, 7) AS id", "id AS word")
    right_df = spark.range(0, 9000, 3)
    assert to_multiset(joins.bloom_inner_join(left_df, right_df, "id")) == to_multiset(
        left_df.filter("word % 3 = 0")
    )
    assert to_multiset(joins.bloom_anti_join(left_df, right_df, "id")) == to_multiset(
        left_df.filter("word % 3 != 0")
    )


def test_first_and_last_per_key_return_whole_rows(spark):
    df = create_literal_df(
        spark,
        [(2, None, "b"), (1, None, None), (3, "k", "c")],
        "n int, key string, v string",
    )
    assert to_multiset(sequences.first_per_key(df, ["key"], "n")) == Counter(
        [(1, None, None), (3, "k", "c")]
    )
    assert to_multiset(sequences.last_per_key(df, ["key"], "n")) == Counter(
        [(2, None, "b"), (3, "k", "c")]
    )


def test_crosstab_fills_missing_cells_and_resolves_column_name_collisions(spark):
    rows = [
        ("g", "a", 1),
        ("g", "A", 2),
        ("g", "A", 3),
        ("h", "K", None),
        ("i", None, 1),
        (None, "z", 1),
    ]
    df = create_literal_df(spark, rows, "k string, category string, v int")
    counts = pivots.crosstab(df, ["k"], "category", required=["x.y"])
    (wide_df,) = counts.wide_tables()
    assert wide_df.columns == ["k", "A", "K_", "a_", "x.y"]
    assert to_multiset(wide_df) == Counter([("g", 2, 0, 1, 0), ("h", 0, 1, 0, 0)])
    sums = pivots.crosstab(df, ["k"], "category", value="v")
    merged_df = joins.merge_measures(
        pivots.group_count(df, ["k"]), [*sums.wide_tables()], ["k"]
    )
    assert merged_df.filter("k = 'i'").collect() == [("i", 1, None, None, None)]
    with settings(spark, {"spark.sql.pivotMaxValues": 2}):
        assert [wide_df.columns for wide_df in sums.wide_tables()] == [
            ["k", "A", "K_"],
            ["k", "a"],
        ]
        assert {row[:2]: row[2] for row in sums.long("v").collect()} == {
            ("g", "A"): 5,
            ("g", "K"): 0,
            ("g", "a"): 1,
            ("h", "A"): 0,
            ("h", "K"): 0,
            ("h", "a"): 0,
        }


def test_find_roots_handles_long_chain_and_high_fan_out(spark, either_size):
    edges = [
        (0, None),
        *[(n, n - 1) for n in range(1, 40)],
        *[(n, 7) for n in range(100, 200)],
        (500, None),
    ]
    roots_df = find_roots(
        create_literal_df(spark, edges, "id bigint, parent bigint"), "id", "parent"
    )
    assert to_multiset(roots_df) == Counter(
        [*[(n, 0, n) for n in range(1, 40)], *[(n, 0, 8) for n in range(100, 200)]]
    )


@pytest.mark.parametrize("block_words", [3, 1000])
def test_nearest_word_is_exact_for_any_vocabulary_size(spark, block_words):
    def levenshtein(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            prev_row, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(
                    min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y))
                )
        return row[-1]

    rng = random.Random(3)
    texts, words = (
        {"".join(rng.choices("abé😀", k=rng.randrange(12))) for _ in range(60)}
        for _ in "12"
    )
    result_df = with_nearest_word(
        create_literal_df(spark, [(t,) for t in [*texts, None]], "text string"),
        create_literal_df(spark, [(w,) for w in [*words, None]], "word string"),
        block_words,
    )
    expected = [(t, *min((levenshtein(t, w), w) for w in words)) for t in texts] + [
        (None, None, None)
    ]
    assert to_multiset(result_df.select("text", "distance", "word")) == Counter(
        expected
    )
