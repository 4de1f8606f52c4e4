"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, supports column pruning, and gives the planner
accurate size statistics.
"""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ardoise.session import is_single_machine, with_settings
from ardoise.sources.filesystem import NO_SUCCESS_MARKER_OPTIONS, FileSystem

SCRATCH_ENV_VAR = "ARDOISE_SCRATCH"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scope: ContextVar[list[tuple[FileSystem, str]] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str | None:
    """Return the session's checkpoint directory, or None if it is not configured."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def get_scratch_root(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`.

    Only a single-machine session may leave that unset. It then uses the folder in ARDOISE_SCRATCH, or its warehouse.
    """
    if root := get_checkpoint_dir(spark):
        return root
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return (
        os.environ.get(SCRATCH_ENV_VAR)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    )


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return an unused scratch directory that is accessible to all executors."""
    fs = FileSystem(spark, get_scratch_root(spark))
    path = fs.new_folder(f"ardoise-{label}-")
    if (created_dirs := _scope.get()) is not None:
        created_dirs.append((fs, path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block. DataFrames backed by them become unusable."""
    created_dirs: list[tuple[FileSystem, str]] = []
    token = _scope.set(created_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for fs, path in created_dirs:
            fs.remove_if_own(path)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch directory as Parquet and read them back, using `spark` if provided."""
    spark = spark or rows.sparkSession
    path = new_scratch_folder(spark, "rows")
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_unmerged(rows: DataFrame) -> DataFrame:
    """Materialize `rows` so that no read task gets more rows than a single write task produced.

    Spark packs files into partitions by size, which would give one task far too many rows if they compress well.
    """
    spark = rows.sparkSession
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    materialized_df = materialize(
        rows,
        with_settings(spark, {"spark.sql.files.openCostInBytes": max_partition_bytes}),
    )
    # A union uses the session of its first DataFrame, which binds the result to the original session.
    return spark.createDataFrame([], rows.schema).limit(0).union(materialized_df)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle cleanup, so each write in the block frees its shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        if previous_value == "false":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, False)


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and immediately free the shuffle files used to compute them."""
    with shuffles_released(rows.sparkSession):
        return materialize(rows)


def measure(rows: DataFrame, /, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute the named aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get
