"""Test document statistics against a reference implementation, and boosted trees on held-out documents."""

import random
from collections import Counter

import numpy as np
import pytest

from ardoise.llm.quality import drop_low_quality, score_quality, train_quality
from ardoise.llm.samples import sample_labelled_docs
from ardoise.llm.trees import fit_boosted_trees, fit_random_forest
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    junk,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def untrained(spark):
    return train_quality(documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA))


def compute_reference_statistics(text):
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_and_base_rules_match_reference(spark, untrained):
    rng = random.Random(0)
    phrase = [f"r{i}" for i in range(9)]
    filler = [f"f{i}" for i in range(42)]
    boundary_cases = [
        filler[:19],
        filler[:20],
        phrase + filler + phrase,
        phrase + filler[1:] + phrase,
        *[phrase] * 2,
    ]
    random_texts = (
        "".join(rng.choices(["a ", "b ", "a\n", "\r"], k=rng.randrange(200)))
        for _ in range(60)
    )
    texts = [*EDGE_CASE_TEXTS, *map(" ".join, boundary_cases), *random_texts]

    scored_df = score_quality(
        with_conflicting_columns(documents(spark, texts), "n_words kept features"),
        untrained,
    )
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    rows = collect_sorted_by_id(scored_df)
    assert [tuple(row[column] for column in columns) for row in rows] == [
        compute_reference_statistics(text or "") for text in texts
    ]
    assert all(row.kept != row.base_failed and row.features == "clash" for row in rows)


def test_drops_only_low_quality_held_out_documents(spark):
    rng = random.Random(1)
    is_clean = [rng.random() < 0.7 for _ in range(600)]
    texts = [generate_text(rng, rng.randint(30, 300)) for _ in is_clean]
    docs = documents(
        spark,
        [text if clean else junk(text, rng) for text, clean in zip(texts, is_clean)],
    )
    model = train_quality(
        docs,
        spark.createDataFrame(enumerate(map(int, is_clean[:400])), LABEL_SCHEMA),
        most_rows=300,
    )

    filtered_df = drop_low_quality(
        with_conflicting_columns(docs.where("doc_id >= 400"), "kept"), model
    )
    assert collect_sorted_tuples(filtered_df, "doc_id", "kept") == [
        (doc_id, "clash") for doc_id in range(400, 600) if is_clean[doc_id]
    ]


def test_handles_empty_input_and_duplicate_rows(spark, untrained):
    assert score_quality(documents(spark, []), untrained).isEmpty()
    duplicates_df = spark.createDataFrame(
        [(None, generate_text(random.Random(2), 40))] * 2, "doc_id bigint, text string"
    )
    assert drop_low_quality(duplicates_df, untrained).count() == 2


def test_sample_respects_size_limit_and_skips_invalid_labels(spark):
    labels = spark.createDataFrame(
        [(0, 0), (0, 1), (1, None), (2, 7), (None, 1), (3, 0), (3, 0), (4, 1)],
        LABEL_SCHEMA,
    )
    docs = with_conflicting_columns(
        documents(spark, ["a", "b", "c", None, "e"]), "label quality"
    )
    assert collect_sorted_tuples(sample_labelled_docs(docs, labels, "quality", 9)) == [
        (0, "a", 1),
        (3, "", 0),
        (4, "e", 1),
    ]
    assert sample_labelled_docs(docs, labels, "quality", 2).count() == 2


def test_boosted_trees_stay_monotonic_with_non_monotonic_labels():
    rng = np.random.default_rng(3)
    features = rng.random((2000, 3))
    labels = (
        np.sin(9 * features[:, 0])
        + np.sin(9 * features[:, 1])
        + 2 * np.sin(9 * features[:, 2])
        > 0
    )
    trees = fit_boosted_trees(features, labels.astype(float), directions=[1, -1, 0])

    def compute_score_deltas(feature_index):
        increased_features = features + np.eye(3)[feature_index] * rng.random((2000, 1))
        return trees.total(increased_features) - trees.total(features)

    assert compute_score_deltas(0).min() >= 0 >= compute_score_deltas(1).max()
    assert compute_score_deltas(2).min() < 0 < compute_score_deltas(2).max()
    assert ((trees.total(features) > 0) == labels).mean() > 0.8


def test_random_forest_learns_feature_interaction():
    features = np.random.default_rng(4).random((3000, 6))
    labels = (features[:, 0] > 0.4) ^ (features[:, 1] > 0.6)
    probabilities = fit_random_forest(features[:2000], labels[:2000]).total(
        features[2000:]
    )
    assert (
        0 <= probabilities.min()
        and probabilities.max() <= 1
        and ((probabilities > 0.5) == labels[2000:]).mean() > 0.95
    )
