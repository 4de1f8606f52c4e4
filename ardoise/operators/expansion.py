"""High fan-out operators, whose output is far larger than their input.

Adaptive query execution (AQE) detects skew from the bytes a task reads, so it misses cases where a few rows
explode into many. These operators distribute that work explicitly.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    xxhash64,
)

from ardoise.operators.joins import lookup
from ardoise.session import get_shuffle_partitions

RANGE_CHUNK_SIZE = 10_000
ROWS_PER_STRIPE = 500


def explode_with_position(rows: DataFrame, array_col: str, name: str) -> DataFrame:
    """Explode `array_col` into the column `name`, with each element's 1-based position in `pos`.

    With a plain explode, the optimiser would add an empty-array filter that evaluates the array two more times.
    """
    exploded = rows.select("*", posexplode_outer(array_col).alias("pos", name)).drop(
        array_col
    )
    return exploded.where("pos IS NOT NULL").withColumn("pos", col("pos") + 1)


def join_exploded(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner join exploded DataFrames, forcing a sort-merge join across all shuffle partitions.

    The planner estimates each side's size from its rows before the explode, and would broadcast far too much data.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    return left.repartition(num_partitions, *key).join(
        right.repartition(num_partitions, *key).hint("merge"), list(key)
    )


def salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join on `key`, salting both sides to handle skew in either.

    Each side of a key is split into salt buckets according to its row count. Each pair of buckets forms a
    tile that any task can join. Most keys need only one tile, so their rows aren't replicated.
    """

    def count_buckets(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(key).agg(ceil(count("*") / ROWS_PER_STRIPE).alias(name))

    grid_sizes = count_buckets(left, "_rows").join(
        count_buckets(right, "_columns"), key
    )
    return _join_in_tiles(
        lookup(left, grid_sizes, key), lookup(right, grid_sizes, key), [key]
    )


def explode_range(rows: DataFrame, last: Column, name: str) -> DataFrame:
    """Explode each row into one row per integer from 1 to `last`, dropping rows where `last` is below 1."""
    chunk_starts = explode(sequence(lit(1), last, lit(RANGE_CHUNK_SIZE)))
    chunks = rows.where(last >= 1).withColumn("_start", chunk_starts)
    numbers = sequence("_start", least(last, col("_start") + (RANGE_CHUNK_SIZE - 1)))
    repartitioned = chunks.repartition(
        get_shuffle_partitions(rows.sparkSession), *chunks.columns
    )
    return repartitioned.withColumn(name, explode(numbers)).drop("_start")


def tiled_cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join two DataFrames, for jobs that need the full Cartesian product.

    The product is split into about one tile per task and computed by an equi-join on the tile, so neither side
    has to fit in a single task.
    """
    grid_size = lit(math.isqrt(get_shuffle_partitions(left.sparkSession)) + 1).cast(
        "bigint"
    )
    grid_cols = {"_rows": grid_size, "_columns": grid_size}
    return _join_in_tiles(left.withColumns(grid_cols), right.withColumns(grid_cols), [])


def _join_in_tiles(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Join on `key` and tile. Both sides must carry the tile grid's dimensions in `_rows` and `_columns`."""

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        salted = rows.withColumn(salt_col, pmod(xxhash64(*rows.columns), salt_col))
        return salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )

    tile = ["_rows", "_columns"]
    return join_exploded(
        salt_and_replicate(left, *tile),
        salt_and_replicate(right, *reversed(tile)),
        [*key, *tile],
    ).drop(*tile)
