"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from ardoise.llm import jaccard, shingles
from ardoise.llm.jaccard import drop_near_duplicates, find_jaccard_components
from ardoise.llm.set_skipping import TileIndex
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    replace_random_words,
)


def brute_force_components(texts, percent, width):
    """Return each document's ID, shingle set size, connected component ID and number of neighbors."""
    tokenized = [(text or "").encode().lower().split() for text in texts]
    sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in tokenized
    ]
    neighbors = [
        [
            other_id
            for other_id, b in enumerate(sets)
            if a and a is not b and 100 * len(a & b) >= percent * len(a | b)
        ]
        for a in sets
    ]
    roots = {}
    for root in range(len(sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbors[node]
    return [
        (doc_id, len(sets[doc_id]), roots[doc_id], len(neighbors[doc_id]))
        for doc_id in range(len(sets))
    ]


def make_overlapping_texts():
    """Generate duplicates, near-duplicates, sliding windows, texts with a shared prefix, and threshold edge cases."""
    rng = random.Random(3)
    base, prefix, long_text = (
        generate_text(rng, num_words) for num_words in (120, 90, 400)
    )
    numbered_words = [f"w{i}" for i in range(14)]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        *[base, base.upper(), base.replace(" ", "\t ")] * 10,
        *(
            replace_random_words(
                base, rng, generate_text(rng, rng.randint(1, 3)).split()
            )
            for _ in range(150)
        ),
        *(
            " ".join(long_text.split()[start : start + 100])
            for start in range(0, 300, 9)
        ),
        *(f"{prefix} {generate_text(rng, rng.randrange(30))}" for _ in range(60)),
        *(
            f"{long_text[::-1][:400]} {' '.join(f'own{variant}-{n}' for n in range(11))}"
            for variant in range(3)
        ),
        *(" ".join(numbered_words[:length]) for length in (11, 12, 14)),
        *(generate_text(rng, rng.randrange(60)) for _ in range(40)),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "percent, width, sets_per_block",
    [(80, 5, 1024), (80, 5, 16), (50, 2, 32), (100, 5, 16)],
)
def test_components_and_link_counts_match_brute_force(
    spark, side_by_side, percent, width, sets_per_block
):
    def collect_components(percent, width, sets_per_block):
        docs = with_conflicting_columns(
            documents(spark, make_overlapping_texts()),
            "size shingles block component_id count twins",
        )
        return collect_sorted_tuples(
            find_jaccard_components(docs, percent / 100, width, sets_per_block)
        )

    assert side_by_side(collect_components) == brute_force_components(
        make_overlapping_texts(), percent, width
    )


def test_hot_shingles_and_many_buckets_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 500)
    monkeypatch.setattr(shingles, "NOTE_ONE_IN", 4)
    assert collect_sorted_tuples(
        find_jaccard_components(documents(spark, make_overlapping_texts()))
    ) == brute_force_components(make_overlapping_texts(), 80, 5)


def test_shingles_and_sizes_are_each_shuffled_once_per_step(spark, capsys):
    docs = documents(spark, ["a", "a"])
    shingles.find_shared_shingles(
        docs, shingles.compute_set_sizes(docs, 5), 5, Fraction(1)
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 3


def test_near_duplicate_cluster_skips_pairwise_comparisons(spark, monkeypatch):
    rng = random.Random(5)
    visits = []
    plan_visits = jaccard._visits
    monkeypatch.setattr(
        jaccard, "_visits", lambda *args: visits.append(plan_visits(*args)) or visits[0]
    )
    base = generate_text(rng, 150)
    replacements = generate_text(rng, 20).split()
    docs = documents(
        spark,
        [
            replace_random_words(base, rng, [rng.choice(replacements)])
            for _ in range(3000)
        ],
    )

    actual = collect_sorted_tuples(
        find_jaccard_components(docs, sets_per_block=64), "component_id", "n_links"
    )
    assert actual == [(0, 2999)] * 3000 and visits[0].isEmpty()


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 3), Fraction(1)])
def test_skipping_and_overlap_reuse_find_all_similar_pairs(threshold, monkeypatch):
    rng = random.Random(4)
    carry_over_results = []
    carry_over = TileIndex._carry_over

    def spy_carry_over(*args, **kwargs):
        carry_over_results.append(carry_over(*args, **kwargs))
        return carry_over_results[-1]

    monkeypatch.setattr(TileIndex, "_carry_over", spy_carry_over)
    base_sets = [set(rng.sample(range(150), rng.randint(5, 60))) for _ in range(8)]
    shared = [
        base ^ set(rng.sample(range(150), rng.randrange(4)))
        for base in base_sets
        for _ in range(30)
    ]
    sizes = [len(shingle_set) + rng.randrange(3) for shingle_set in shared]
    index = TileIndex(
        np.array(sizes),
        pa.array(map(sorted, shared)),
        np.ones(len(sizes), bool),
        threshold,
    )

    actual = {
        (a, b)
        for a, similar in index.links(np.arange(len(sizes)))
        for b in similar.tolist()
    }
    overlaps = {
        (a, b): len(shared[a] & shared[b]) for b in range(len(sizes)) for a in range(b)
    }
    assert actual == {
        (a, b)
        for (a, b), n in overlaps.items()
        if Fraction(n, sizes[a] + sizes[b] - n) >= threshold
    }
    assert any(carry_over_results)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a"),
        (None, "a"),
        (1, "b"),
        (1, "a"),
        (2, "a"),
        (3, "c"),
        (3, "c"),
        (4, None),
        (5, None),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string"), "row component_id"
    )
    assert collect_sorted_tuples(find_jaccard_components(docs)) == [
        (1, 1, 1, 1),
        (2, 1, 1, 1),
        (3, 1, 3, 0),
        (4, 0, 4, 0),
        (5, 0, 5, 0),
    ]

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (None, "a"),
        (None, "a"),
        (1, "a"),
        (3, "c"),
        (4, None),
        (5, None),
    ]


@pytest.mark.parametrize("texts", [[], [None, " "]], ids=["no rows", "no words"])
def test_handles_input_without_shingles(spark, side_by_side, texts):
    actual = side_by_side(
        lambda texts: collect_sorted_tuples(
            find_jaccard_components(documents(spark, texts))
        )
    )
    assert actual == brute_force_components(texts, 80, 5)
