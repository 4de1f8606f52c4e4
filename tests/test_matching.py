"""Validate substring, edit-distance and set-similarity joins against brute-force comparison of random texts."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from ardoise.operators import expansion
from ardoise.operators.matching import (
    find_fuzzy_matches,
    find_substring_matches,
    find_edit_candidates,
)
from ardoise.operators.similarity import (
    find_lsh_candidates,
    find_most_similar_sets,
    join_similar_texts,
    encode_trigrams,
)
from tests.brute_force.terms import edit_distance, jaccard
from tests.compare import collect_sorted_tuples


def add_typos(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "x", "😀"]) + text[pos + rng.randrange(2) :]
    return text


def to_dataframe(spark, rows):
    return spark.createDataFrame(sorted(rows), "area int, text string")


def test_substring_join_matches_brute_force(spark):
    rng = random.Random(3)
    queries, texts = (
        {
            (
                rng.randrange(2),
                "".join(rng.choices("ab\n😀", k=rng.randrange(length_limit))),
            )
            for _ in range(300)
        }
        for length_limit in (8, 14)
    )
    expected = {
        (area, a, b)
        for area, a in queries
        for text_area, b in texts
        if area == text_area and a and a in b
    }
    assert collect_sorted_tuples(
        find_substring_matches(
            to_dataframe(spark, queries), to_dataframe(spark, texts), "area"
        )
    ) == sorted(expected)


def test_fuzzy_join_matches_brute_force(spark):
    rng = random.Random(4)
    base_texts = [
        "".join(rng.choices("abc é\n", k=rng.randrange(1, 70))) for _ in range(30)
    ]
    queries, texts = (
        {
            (rng.randrange(2), add_typos(base, rng.randrange(5), rng))
            for base in base_texts * 4
        }
        for _ in range(2)
    )
    pairs = (
        (area, query, text)
        for area, query in queries
        for text_area, text in texts
        if area == text_area and query
    )
    scored_pairs = ((*pair, edit_distance(*pair[1:])) for pair in pairs)
    expected = [
        (area, a, b, distance)
        for area, a, b, distance in scored_pairs
        if 10 * distance <= max(len(a), len(b))
    ]

    texts_df = to_dataframe(spark, texts).selectExpr("*", "text AS found")
    assert collect_sorted_tuples(
        find_fuzzy_matches(to_dataframe(spark, queries), texts_df, "area", ratio=10)
    ) == sorted(expected)


def test_common_prefix_does_not_cause_candidate_explosion(spark):
    rng = random.Random(7)
    rows = [
        (1, "tres bon restaurant, " + "".join(rng.choices("abcdefghij ", k=50)))
        for _ in range(1000)
    ]
    queries = [(area, add_typos(text, 3, rng)) for area, text in rows[:300]]
    assert (
        300
        <= find_edit_candidates(
            to_dataframe(spark, queries), to_dataframe(spark, rows), "area", ratio=10
        ).count()
        < 6000
    )


def test_skewed_lsh_buckets_are_split_and_filtered_per_tile(spark, monkeypatch):
    monkeypatch.setattr(expansion, "ROWS_PER_STRIPE", 20)
    rng = random.Random(8)

    def count_pairs_per_partition(addresses):
        texts_df = to_dataframe(
            spark,
            enumerate(
                f"la grande brasserie de la gare {address}" for address in addresses
            ),
        )
        sets_df = texts_df.select(
            col("area").alias("id"), encode_trigrams("text").alias("set")
        )
        pairs_df = find_lsh_candidates(
            sets_df, sets_df, threshold=0.7, miss=0.8, width=1
        )
        return [
            count
            for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
        ]

    pair_counts = count_pairs_per_partition(["tours"] * 300)
    assert sum(pair_counts) == 300 * 300 and max(pair_counts) < 0.45 * sum(pair_counts)
    assert (
        sum(
            count_pairs_per_partition(
                "".join(rng.choices("abcdefghijklmnop", k=25)) for _ in range(300)
            )
        )
        < 2 * 300
    )


def test_similarity_join_has_high_recall_and_exact_scores(spark):
    rng = random.Random(5)
    base_texts = ["".join(rng.choices("abcdefgh ", k=40)) for _ in range(150)]
    left, right = (
        [*(add_typos(base, rng.randrange(3), rng) for base in base_texts * 2), "", "ab"]
        for _ in range(2)
    )
    trigrams = {
        text: {text[pos : pos + 3] for pos in range(len(text) - 2)}
        for text in left + right
    }
    scored_pairs = {
        (i, j, jaccard(trigrams[a], trigrams[b]))
        for i, a in enumerate(left)
        for j, b in enumerate(right)
    }
    expected = {pair for pair in scored_pairs if pair[2] >= 0.7}

    left_df, right_df = (
        spark.createDataFrame(enumerate(side), "i int, text string")
        for side in (left, right)
    )
    actual = collect_sorted_tuples(
        join_similar_texts(left_df, right_df.toDF("j", "text"), threshold=0.7),
        "i",
        "j",
        "similarity",
    )
    assert set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.98 * len(expected)


@pytest.mark.parametrize(
    "liked, other", [(0.5, 0.02), (0.1, 0.1)], ids=["clustered", "without structure"]
)
def test_most_similar_sets_approximate_exact_top_k(spark, liked, other):
    """One third of the sets are identical; the rest far exceed the capacity of a single block."""
    rng = np.random.default_rng(6)
    cluster_probs = np.where(rng.random((20, 150)) < 0.12, liked, other)
    random_sets = rng.random((4000, 150)) < cluster_probs[rng.integers(20, size=4000)]
    membership = np.vstack([random_sets, np.eye(150, dtype=bool)[[0] * 2000]])
    intersection = membership.astype(np.float32) @ membership.T.astype(np.float32)
    exact = (
        intersection
        / np.maximum(
            membership.sum(axis=1)[:, None] + membership.sum(axis=1) - intersection, 1
        )
        * (1 - np.eye(len(membership)))
    )

    sets_df = spark.createDataFrame(
        enumerate(np.flatnonzero(row).tolist() for row in membership),
        "id bigint, items array<int>",
    )
    actual = find_most_similar_sets(sets_df, limit=5).toPandas()
    assert np.allclose(actual.similarity, exact[actual.id, actual.other])
    assert (
        actual.groupby("id").size().max() == 5
        and not actual.duplicated(["id", "other"]).any()
    )
    assert (
        actual.similarity[actual.id < 4000].sum()
        >= 0.9 * np.sort(exact[:4000])[:, -5:].sum()
    )
