"""Top-N selection and deduplication by rank within a group."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

SortOrder = Sequence[Column | str]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, limit: int, rank: str = "rank"
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in the column `rank`.

    Spark applies a row-number limit both before and after the shuffle, so each task emits at
    most `limit` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank, row_number).where(col(rank) <= limit)


def keep_first(df: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group. Null keys are grouped together."""
    return top_n_per_group(df, by, order, 1, rank="_rank").drop("_rank")


def deduplicate_new_rows(
    df: DataFrame, existing: DataFrame, key: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row for each `key` that is not already in `existing`. Nulls compare equal.

    Existing keys are unioned with the new rows and always sort first. A single shuffle therefore does both the
    deduplication and the anti join, and duplicates on either side are collapsed map-side.
    """
    existing_keys = existing.selectExpr(*key, "false AS _is_new")
    combined = df.withColumn("_is_new", lit(True)).unionByName(
        existing_keys, allowMissingColumns=True
    )
    return (
        keep_first(combined, key, ["_is_new", *order]).where("_is_new").drop("_is_new")
    )
