"""Surrogate ids, row numbers and running totals, without moving a table or a skewed group to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from ardoise.operators.rows import SortOrder
from ardoise.session import get_shuffle_partitions
from ardoise.sources.scratch import materialize

# Buckets are hash-partitioned, so using several per task keeps the load balanced.
BUCKETS_PER_TASK = 4


def assign_surrogate_ids(
    rows: DataFrame, name: str, key: Sequence[str], above: int
) -> DataFrame:
    """Add a column `name` of unique ids that are greater than `above`.

    Rows must be unique on `key`. They are hashed into n buckets, and bucket i assigns the offsets i, i + n,
    i + 2n and so on. This needs one shuffle and no counting pass, and is deterministic across task
    retries. As with a database sequence, the ids may have gaps.
    """
    num_buckets = BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("_lane").orderBy(*key)).cast("bigint")
        - 1
    )
    return (
        rows.withColumn("_lane", pmod(xxhash64(*key), lit(num_buckets)) + 1)
        .withColumn(name, above + index_in_bucket * num_buckets + col("_lane"))
        .drop("_lane")
    )


def number_rows(
    rows: DataFrame, name: str, order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group. The `by` columns must be non-null."""
    row_number = col("_carried") + col("_row") - col("_first_row") + 1
    return _range_partition_with_offsets(rows, lit(1), order, by).select(
        *rows.columns, row_number.alias(name)
    )


def with_running_total(
    rows: DataFrame, weight: Column, name: str, order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add the inclusive running total of `weight` within each group. The `by` columns must be non-null."""
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = col("_carried") + F.sum(weight).over(running_window)
    return _range_partition_with_offsets(rows, weight, order, by).select(
        *rows.columns, total.alias(name)
    )


def _range_partition_with_offsets(
    rows: DataFrame, weight: Column, order: SortOrder, by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort the rows, adding `_carried`, the group's total `weight` in preceding partitions.

    A group may be split at any row. Partitions are materialized so that their boundaries stay stable after executor
    loss. The only step that processes a whole group handles one subtotal per partition.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    partitioned = materialize(
        rows.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(position_cols)
    )
    range_key = [*by, "_range"]
    preceding = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*range_key)
        .agg(F.sum(weight).alias("_subtotal"), F.min("_row").alias("_first_row"))
        .select(
            *range_key,
            "_first_row",
            coalesce(F.sum("_subtotal").over(preceding), lit(0)).alias("_carried")
        )
    )
    # Without grouping there is one offset per shuffle partition regardless of row count, so broadcasting is safe.
    return partitioned.join(offsets if by else broadcast(offsets), range_key)
