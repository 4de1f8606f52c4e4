"""Test top-k search against a brute-force reference."""

import math
from operator import mul

import numpy as np
import pytest

from ardoise.llm.search import assign_groups, quantize, top_k_join
from ardoise.llm.voronoi import Sphere
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def clustered(chance, count=900):
    centres = chance.normal(size=(9, 8))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    return (
        centres[chance.integers(9, size=count)] + chance.normal(0, 15, (count, 8))
    ).astype(int)


VECTOR_GENERATORS = {
    "clustered": clustered,
    "of any length": lambda chance: chance.integers(-9, 10, (600, 5))
    * chance.integers(0, 40, (600, 1)),
    "a third alike and all tied": lambda chance: chance.integers(2, size=(600, 3))
    | (np.arange(600)[:, None] < 200),
    "beyond doubles": lambda chance: 2**30 + chance.integers(-3, 3, (200, 3)),
}


def brute_force_top_k(queries, candidates, k):
    for query_id, query_vector in sorted(queries):
        scored = sorted(
            (-sum(map(mul, query_vector, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_top_k_matches_brute_force(spark, side_by_side, shape):
    def generate_rows(shape):
        return list(
            enumerate(VECTOR_GENERATORS[shape](np.random.default_rng(0)).tolist())
        )

    def run_search(shape):
        vectors = with_conflicting_columns(
            spark.createDataFrame(generate_rows(shape), VECTOR_SCHEMA),
            "score rank cell group length",
        )
        return collect_sorted_tuples(
            top_k_join(
                vectors.where("vec_id % 10 = 0"), vectors, k=7, pivots=40, block=200
            )
        )

    assert side_by_side(run_search) == list(
        brute_force_top_k(generate_rows(shape)[::10], generate_rows(shape), 7)
    )


def test_clustered_candidates_are_replicated_to_few_groups(spark):
    points = clustered(np.random.default_rng(1))
    vectors = spark.createDataFrame(enumerate(points.tolist()), VECTOR_SCHEMA)
    sphere = Sphere(8, np.linalg.norm(points, axis=1).max())
    grouped_queries, grouped_candidates = assign_groups(
        vectors.where("vec_id % 5 = 0"), vectors, sphere, 6, most_pivots=60, capacity=10
    )
    assert (
        grouped_candidates.count()
        < 0.3 * len(points) * grouped_queries.select("group").distinct().count()
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_embeddings = {
        0: [1.0, -0.01],
        1: [0.5],
        2: [],
        3: [0.0, 0.0, 9.0],
        4: [-0.5, 0.5],
    }
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (9, [3e38]),
        (None, [1.0]),
        (1, [2.0]),
    ]
    rows = [*valid_embeddings.items(), (0, valid_embeddings[0]), *invalid_rows]
    vectors = quantize(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), 64
    )
    quantized = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in valid_embeddings.items()
    ]
    assert collect_sorted_tuples(top_k_join(vectors, vectors, k=20)) == list(
        brute_force_top_k(quantized, quantized, 20)
    )


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = spark.createDataFrame([(0, [1])], VECTOR_SCHEMA)
    for queries, candidates in (
        (single_row_df.limit(0), single_row_df),
        (single_row_df, single_row_df.limit(0)),
        (single_row_df, single_row_df),
    ):
        result = top_k_join(queries, candidates, k=3)
        assert result.isEmpty() and [dtype for _, dtype in result.dtypes] == [
            "bigint",
            "int",
            "bigint",
            "bigint",
        ]
