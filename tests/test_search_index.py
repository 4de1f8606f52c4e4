"""Tests comparing free-text search with brute-force scoring. All establishments and searches are synthetic."""

import random
from collections import Counter
from itertools import combinations

from ardoise.learning.search_index import (
    CHAMPIONS_PER_WORD,
    POSTINGS,
    WEIGHT_SCALE,
    answer_searches,
    build_index,
)
from ardoise.schemas import ETAB, REVIEWS, SEARCH_CALLS, TOMBSTONE
from tests.compare import collect_sorted_tuples
from tests.faults import session_settings


def indexed(tables, descriptions, queries):
    inputs = tables(
        etab=[{"description": text} for text in descriptions],
        search_calls=[{"query_text": query} for query in queries],
    )
    store = inputs.store(ETAB, REVIEWS, TOMBSTONE)
    build_index(store)
    return inputs[SEARCH_CALLS], store


def get_shuffle_write_bytes(spark):
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorList(True).head().totalShuffleWrite()


def test_common_words_do_not_shuffle_every_matching_pair(spark, tables):
    vocabulary = "bar pizza vin midi soir mer four bio pain sel riz eau".split()
    queries = [" ".join(query_words) for query_words in combinations(vocabulary, 4)]
    num_documents = 2000
    calls_df, store = indexed(tables, [" ".join(vocabulary)] * num_documents, queries)
    bytes_before = get_shuffle_write_bytes(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        results = collect_sorted_tuples(
            answer_searches(calls_df, store), "rank", "id_etab"
        )
    assert Counter(results) == {(rank, rank): len(queries) for rank in range(1, 11)}
    assert (
        0 < get_shuffle_write_bytes(spark) - bytes_before < len(queries) * num_documents
    )


def test_finds_top_match_outside_champion_lists(tables):
    descriptions = ["pizza", "terrasse"] * (CHAMPIONS_PER_WORD + 1) + ["pizza terrasse"]
    results_df = answer_searches(*indexed(tables, descriptions, ["pizza terrasse"]))
    assert collect_sorted_tuples(results_df.where("rank = 1"), "id_etab") == [
        (len(descriptions),)
    ]


def test_search_results_match_brute_force_scoring(tables):
    rng = random.Random(0)
    vocabulary = "bar pizza vin midi soir mer four bio".split()
    descriptions = [
        " ".join(rng.choices(vocabulary, range(8, 0, -1), k=rng.randint(1, 9)))
        for _ in range(900)
    ]
    queries = [" ".join(rng.sample(vocabulary, rng.randint(1, 6))) for _ in range(30)]
    queries += ["yuzu", "yuzu bar", "inconnu", "inconnu vin"]
    calls_df, store = indexed(tables, [*descriptions, "yuzu"], queries)
    postings = collect_sorted_tuples(store.read(POSTINGS), "word", "id_etab", "weight")

    for limit in (10, CHAMPIONS_PER_WORD + 20):
        expected = []
        for call_id, query in enumerate(queries, 1):
            scores = Counter()
            for word, id_etab, weight in postings:
                if word in query.split():
                    scores[id_etab] += weight
            top_matches = sorted(
                scores.items(), key=lambda match: (-match[1], match[0])
            )[:limit]
            expected += [
                (call_id, rank, id_etab, score / WEIGHT_SCALE)
                for rank, (id_etab, score) in enumerate(top_matches, 1)
            ]
        assert (
            sorted(
                collect_sorted_tuples(
                    answer_searches(calls_df, store, limit).where("score > 0")
                )
            )
            == expected
        )
