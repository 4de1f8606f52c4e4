"""Tests for shuffles and broadcasts in keyword extraction, which must not affect results. All texts are synthetic."""

import math
import random
from itertools import product

import pytest

from ardoise.operators import joins
from ardoise.plans import profiles
from ardoise.queries.reports import establishment_keywords
from ardoise.schemas import REVIEWS
from ardoise.sources.scratch import materialize_unmerged
from tests.brute_force import reports
from tests.brute_force.terms import Directory
from tests.compare import assert_same_rows
from tests.made_up import day, make_dataframe
from tests.test_search_index import get_shuffle_write_bytes


def test_words_are_not_shuffled_individually(spark, tables):
    vocabulary = list(map("".join, product("abcdefghijkl", repeat=3)))
    rng = random.Random(1)
    texts = [" ".join(rng.sample(vocabulary, 500)) for _ in range(100)]
    inputs = tables(etab=[{"description": text} for text in texts])

    bytes_before = get_shuffle_write_bytes(spark)
    keywords_df = establishment_keywords(spark, inputs.folder)
    assert_same_rows(
        keywords_df, reports.establishment_keywords(Directory(inputs.folder))
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 2 * sum(map(len, texts))


@pytest.mark.parametrize("common_words", [1, 100])
def test_scores_for_skewed_duplicate_and_empty_rows_are_independent_of_common_key_limit(
    spark, tables, monkeypatch, common_words
):
    monkeypatch.setattr(joins, "COMMON_KEYS", common_words)
    descriptions = [
        (1, "Bar"),
        (2, "bar à vin"),
        (2, "bar à vin"),
        (3, None),
        (4, "42 !"),
        (None, "bar"),
    ]
    reviews = [(1, f"key {number}", "Soupe") for number in range(8)] + [
        (1, "key 0", "copie"),
        (1, "erased", "bof"),
    ]
    reviews += [
        (3, None, "Vin"),
        (3, None, "copie"),
        (4, "a", None),
        (4, "b", ""),
        (9, "c", "vin"),
        (None, "d", "vin"),
    ]
    inputs = tables(
        etab=[
            {"id_etab": id_etab, "description": text} for id_etab, text in descriptions
        ],
        reviews=[
            {"id_etab": id_etab, "author": author, "original_text": text}
            for id_etab, author, text in reviews
        ],
        tombstone=[{"review_key": "erased", "created_at": day(1)}],
    )
    unique_etab_keywords = [
        (1, 1, "soupe", 8, 1),
        (1, 2, "bar", 1, 3),
        (3, 1, "vin", 1, 3),
    ]
    duplicate_etab_keywords = [
        (2, 1, "a", 2, 2),
        (2, 2, "a", 2, 2),
        (2, 3, "bar", 2, 3),
        (2, 4, "bar", 2, 3),
    ]
    duplicate_etab_keywords += [(2, 5, "vin", 2, 3), (2, 6, "vin", 2, 3)]
    expected = [
        {
            "id_etab": id_etab,
            "rank": rank,
            "word": word,
            "n": n,
            "score": n * math.log(3 / doc_freq),
        }
        for id_etab, rank, word, n, doc_freq in unique_etab_keywords
        + duplicate_etab_keywords
    ]
    assert_same_rows(establishment_keywords(spark, inputs.folder), expected)


def test_establishment_too_large_for_one_task_is_flagged_as_skewed(spark):
    reviews_df = make_dataframe(
        spark,
        REVIEWS,
        [
            {"id_etab": id_etab}
            for id_etab in (1, 1, 1, 2, 2, 3, None, None, None, None)
        ],
    )
    assert profiles.find_skewed_establishments(reviews_df) == [1]
    assert profiles.find_skewed_establishments(REVIEWS.empty(spark)) == []


def test_materialize_unmerged_preserves_partition_count_and_session(spark):
    df = materialize_unmerged(spark.range(100, numPartitions=10))
    assert df.rdd.getNumPartitions() == 10 and df.count() == 100
    assert df.sparkSession is spark
