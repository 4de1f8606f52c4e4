"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, struct, xxhash64

COMMON_KEYS = 20_000


def lookup(
    rows: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be skewed on `key`, with a lookup `table` that has few rows per key.

    Adaptive query execution splits a hot key across tasks, but only if both sides come directly from the join's
    own shuffle and no later step relies on that partitioning. A plain join with an aggregate on the same key doesn't
    qualify, so one task processes the hot key. Adding the key's hash to the join keys ensures that it qualifies.
    """
    key = [key] if isinstance(key, str) else list(key)
    key_hash = xxhash64(
        *(_cast_to_common_type(rows, table, name) for name in key)
    ).alias("_hash")
    return (
        rows.select("*", key_hash)
        .join(table.select("*", key_hash), [*key, "_hash"], how)
        .drop("_hash")
    )


def skew_aware_lookup(
    rows: DataFrame, table: DataFrame, key: str, frequency_col: str
) -> DataFrame:
    """Run an inner `lookup` on a table with unique keys, broadcasting the hot keys to avoid shuffling their rows.

    At most `COMMON_KEYS` rows are broadcast, regardless of table size. Both sides are read more than once.
    """
    hot_keys = broadcast(table.orderBy(desc(frequency_col), key).limit(COMMON_KEYS))
    return rows.join(hot_keys, key).unionByName(
        lookup(rows.join(hot_keys, key, "left_anti"), table, key)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe equi-join by packing the join keys into a struct. Hot keys are split as in `lookup`."""

    def pack_key(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", struct(*key)).drop(*key)

    return (
        pack_key(left)
        .join(pack_key(right), "_key", how)
        .select("_key.*", "*")
        .drop("_key")
    )


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys`, using a null-safe join on all columns of `keys`."""
    return join_null_safe(rows, keys.distinct(), keys.columns, "left_anti").select(
        *rows.columns
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a match in `keys`, using a null-safe join on all columns of `keys`."""
    return join_null_safe(rows, keys.distinct(), keys.columns, "left_semi").select(
        *rows.columns
    )


def _cast_to_common_type(left: DataFrame, right: DataFrame, name: str) -> Column:
    """Cast a join column to the common type of both sides, since equal values of different types hash differently."""
    if left.schema[name].dataType == right.schema[name].dataType:
        return col(name)
    return col(name).cast(
        left.select(name).union(right.select(name)).schema[name].dataType
    )
