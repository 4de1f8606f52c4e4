"""Tests for top-k matching across multiple shards and blocks. All documents and searches are synthetic."""

import random
from collections import Counter

import pytest

from ardoise.operators import ranking
from tests.compare import collect_sorted_tuples


@pytest.mark.parametrize("unit", [1, 2**31])
def test_top_matches_are_exact_across_passes_with_ties_and_duplicates(
    spark, monkeypatch, unit
):
    monkeypatch.setattr(ranking, "POSTINGS_PER_SHARD", 50)
    monkeypatch.setattr(ranking, "SEARCHES_PER_BLOCK", 15)
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(40)]
    words = rng.choices(
        vocabulary, [1 / word_rank**2 for word_rank in range(1, 41)], k=1000
    )
    postings = [
        (word, rng.randrange(-300, 300), unit * rng.randint(1, 3)) for word in words
    ]
    searches = [
        (bytes([key]), rng.sample([*vocabulary, "absent"], rng.randint(1, 6)), None)
        for key in range(40)
    ]

    expected = []
    for key, query_words, _ in searches:
        scores = Counter()
        for word, doc_id, weight in postings:
            if word in query_words:
                scores[doc_id] += weight
        top_matches = sorted(scores.items(), key=lambda match: (-match[1], match[0]))[
            :3
        ]
        expected += [(key, rank, *match) for rank, match in enumerate(top_matches, 1)]

    matches_df = ranking.find_top_matches(
        spark.createDataFrame(
            searches, "search binary, words array<string>, floor bigint"
        ),
        spark.createDataFrame(postings, "word string, id bigint, weight bigint"),
        3,
    )
    assert (
        sorted(collect_sorted_tuples(matches_df, "search", "rank", "id", "total"))
        == expected
    )
