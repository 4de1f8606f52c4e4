"""Tests for joins, ranking, numbering and expansion, mainly on skewed data where one key holds a third of the rows."""

from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from ardoise.operators.expansion import tiled_cross_join, explode_range, salted_join
from ardoise.operators.joins import anti_join, join_null_safe, lookup, semi_join
from ardoise.operators.numbering import (
    assign_surrogate_ids,
    number_rows,
    with_running_total,
)
from ardoise.operators.rows import deduplicate_new_rows
from tests.compare import collect_sorted_tuples


@pytest.fixture
def cluster(spark):
    """Return a session that mimics a cluster on small tables by using shuffle joins and splitting skewed partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


def make_skewed_dataframe(spark, num_rows):
    ids_df = spark.range(0, num_rows, numPartitions=16)
    return ids_df.selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "sha(string(id)) AS x"
    )


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    counts = (
        df.select("*", spark_partition_id().alias("task"))
        .toArrow()["task"]
        .value_counts()
        .field("counts")
    )
    return max(counts.to_pylist()) / sum(counts.to_pylist())


@pytest.mark.parametrize("join", [lookup, join_null_safe])
def test_join_with_aggregate_splits_skewed_key(cluster, join):
    df = make_skewed_dataframe(cluster, 60_000)
    counts_df = df.groupBy("key").count()
    assert max_partition_fraction(df.join(counts_df, "key")) > 1 / 3
    assert max_partition_fraction(join(df, counts_df, ["key"])) < 0.1
    assert (
        join(df, counts_df, ["key"]).agg(F.sum("count")).first()[0]
        == 20_000**2 + 40_000
    )


def test_null_keys_match_only_in_null_safe_joins(spark):
    df = spark.createDataFrame(
        [("a", 1, None), ("b", 1, 2), ("c", None, None)], "name string, x int, y int"
    )
    keys_df = spark.createDataFrame([(1, None), (1, None), (None, 2)], "x int, y int")
    assert collect_sorted_tuples(semi_join(df, keys_df)) == [("a", 1, None)]
    assert collect_sorted_tuples(anti_join(df, keys_df), "name") == [("b",), ("c",)]
    assert lookup(df, keys_df, ["x", "y"]).isEmpty()


def test_deduplicate_new_rows_keeps_one_row_per_new_key(spark):
    incoming_df = spark.createDataFrame(
        [(1, "b"), (1, "a"), (2, "a"), (None, "c"), (3, None)], "key int, value string"
    )
    existing_df = spark.createDataFrame([(2,), (2,), (None,), (4,)], "key int")
    assert collect_sorted_tuples(
        deduplicate_new_rows(incoming_df, existing_df, ["key"], ["value"])
    ) == [(1, "a"), (3, None)]


def test_surrogate_ids_are_unique_above_offset_and_independent_of_partitioning(spark):
    df = make_skewed_dataframe(spark, 5000)
    numbered_dfs = (
        assign_surrogate_ids(input_df, "new", ["id"], above=70)
        for input_df in (df, df.coalesce(3))
    )
    original_rows, coalesced_rows = (
        collect_sorted_tuples(numbered_df, "new", "id") for numbered_df in numbered_dfs
    )
    assert original_rows == coalesced_rows
    assert len(dict(original_rows)) == 5000 and original_rows[0][0] > 70


def test_number_rows_splits_skewed_group(cluster):
    numbered_df = number_rows(
        make_skewed_dataframe(cluster, 30_000), "nth", [desc("id")], by=["key"]
    )
    assert numbered_df.where("nth != if(key = 0, (30000 - id) / 3, 1)").isEmpty()
    assert max_partition_fraction(numbered_df) < 0.2


def test_running_total_over_whole_table(spark):
    totals_df = with_running_total(spark.range(1000), col("id") % 7, "total", ["id"])
    assert collect_sorted_tuples(totals_df) == list(
        enumerate(accumulate(i % 7 for i in range(1000)))
    )


@pytest.mark.parametrize("n_requests, n_answers", [(20_000, 3), (3, 20_000)])
def test_salted_join_handles_skew_on_either_side(cluster, n_requests, n_answers):
    requests_df = cluster.range(-1, n_requests).selectExpr(
        "id AS request", "if(id < 0, NULL, 1) AS key"
    )
    responses_df = cluster.range(-1, n_answers).selectExpr(
        "id AS answer", "if(id < 0, NULL, 1) AS key"
    )
    joined_df = salted_join(requests_df, responses_df, "key")
    assert collect_sorted_tuples(joined_df, "request", "answer") == list(
        product(range(n_requests), range(n_answers))
    )
    assert max_partition_fraction(joined_df) < 0.2


def test_explode_range_handles_empty_and_large_ranges(spark):
    df = spark.createDataFrame([(-1,), (0,), (None,), (2,), (25_001,)], "last int")
    exploded_rows = collect_sorted_tuples(explode_range(df, col("last"), "nth"))
    assert exploded_rows == [
        (last, nth) for last in (2, 25_001) for nth in range(1, last + 1)
    ]


def test_tiled_cross_join_returns_cartesian_product(cluster):
    joined_df = tiled_cross_join(
        cluster.range(30).toDF("a"), cluster.range(200).toDF("b")
    )
    assert collect_sorted_tuples(joined_df) == list(product(range(30), range(200)))
