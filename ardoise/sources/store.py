"""A directory-based table store with atomic commits.

Spark writes each change to a new directory, `<root>/<table>/write=<id>`, with a subdirectory per table partition
(see `Table.sections`): an id bucket or a date. A small JSON manifest, `<root>/_versions/<n>.json`, then lists the
live directories. Changes replace whole partitions and never overwrite files in place, so a crash at any point leaves
the previous version readable. Only one writer at a time is supported.

Superseded directories are deleted immediately if the current run wrote them. Those from earlier runs are never
deleted here: `Store.superseded` lists them for the storage owner to clean up.
"""

import json
import threading
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ardoise.operators.joins import anti_join, semi_join
from ardoise.operators.numbering import assign_surrogate_ids
from ardoise.operators.rows import union_all
from ardoise.schemas import LOADED_TABLES, Table
from ardoise.session import run_concurrently
from ardoise.sources.filesystem import (
    NO_SUCCESS_MARKER_OPTIONS,
    FileSystem,
    iter_path_and_parents,
    literal,
)

# One string value for each partition column in a table's `sections`.
PartitionKey = tuple[str, ...]

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}
_OPTIONS = {"parquet": {}, "json": _JSON_OPTIONS}
# Spark's placeholder for a null or empty value in a partition directory name.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_GENERATED_IDS = [table.id for table in LOADED_TABLES if table.generated_id]


@dataclass(frozen=True)
class WriteResult:
    """The rows produced by a write, read back from the output files, and their count."""

    rows: DataFrame
    count: int


def count_rows_by_partition(
    table: Table, df: DataFrame, weight_col: str | None = None
) -> dict[PartitionKey, int]:
    """Return the row count, or the sum of `weight_col`, for each table partition present in `df`."""
    partition_cols = (
        F.expr(f"coalesce(string({expr}), '')") for expr in table.sections.values()
    )
    counts_df = df.groupBy(*partition_cols).agg(
        F.sum(weight_col) if weight_col else F.count("*")
    )
    return {
        tuple(partition): count for *partition, count in counts_df.collect() if count
    }


class Store:
    """A snapshot of the tables under `root` at the time of opening, plus the changes made through this instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.root
        latest_version = _find_last_sequence_number(
            lambda version: self._files.exists(self._version_file(version))
        )
        initial_state = {"version": 0, "tables": {}, "progress": {}, "highest_ids": {}}
        self._state = (
            json.loads(self._files.read_text(self._version_file(latest_version)))
            if latest_version
            else initial_state
        )
        self._published = deepcopy(self._state)
        self._added: list[str] = []
        self._dropped: list[str] = []
        self._scanned_ids: dict[str, int] | None = None
        self._in_transaction = False
        self._lock = threading.RLock()

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    def reopened(self) -> "Store":
        """Open a new instance at the latest committed version."""
        return Store(self.spark, self.root)

    def has(self, table: Table) -> bool:
        return table.name in self._state["tables"]

    def read(
        self, table: Table, partitions: Collection[PartitionKey] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to the directories that may contain `partitions`.

        Pruned directories are never listed, but the result may still include rows from other partitions.
        A table that was never created reads as empty; corrupt files raise an error.
        """
        return self._scan(table, self.paths(table, partitions))

    def paths(
        self, table: Table, partitions: Collection[PartitionKey] | None = None
    ) -> list[str]:
        """Return a table's directories, or only those that may contain `partitions`, for use by any reader."""
        paths = self._folders(table.name)
        if partitions is None:
            return paths
        partition_keys = {*partitions, None} if partitions else ()
        return [
            path
            for path in paths
            if _parse_partition_key(table, path) in partition_keys
        ]

    def sections(self, table: Table) -> set[PartitionKey]:
        """Return the keys of the partitions that the store has written rows to."""
        return {_parse_partition_key(table, path) for path in self.paths(table)} - {
            None
        }

    def progress(self, name: str, default: Any = None) -> Any:
        """Return the value last recorded under `name`."""
        return self._state["progress"].get(name, default)

    def superseded(self, table: Table | None = None) -> list[str]:
        """List the directories still in storage that no table references. Call only while no job is writing."""
        live_paths = {
            path for name in self._state["tables"] for path in self._folders(name)
        }
        live_paths_and_parents = {
            ancestor for path in live_paths for ancestor in iter_path_and_parents(path)
        }

        def find_unreferenced(pattern: str) -> Iterator[str]:
            for path in self._files.glob(pattern):
                if path not in live_paths_and_parents:
                    yield path
                elif path not in live_paths:
                    yield from find_unreferenced(f"{literal(path)}/[^_]*")

        return list(
            find_unreferenced(
                f"{literal(self.root)}/{table.name if table else '*'}/write=*"
            )
        )

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes in the block atomically, or roll them back on failure. Transactions may be nested."""
        if self._in_transaction:
            yield
            return
        self._in_transaction = True
        try:
            try:
                yield
            except Exception:
                self._discard(self._added)
                raise
            self._publish()
        finally:
            self._state = deepcopy(self._published)
            self._added, self._dropped, self._in_transaction = [], [], False

    def record(self, name: str, value: Any) -> None:
        """Save a small JSON value, such as a job's progress, transactionally with the tables."""
        with self._lock, self.transaction():
            self._state["progress"][name] = value

    def create(self, *tables: Table) -> None:
        """Create each table if it does not already exist."""
        with self._lock, self.transaction():
            for table in tables:
                if not self.has(table):
                    self._set_folders(table, [])

    def borrow(self, table: Table, paths: Sequence[str]) -> None:
        """Create a table as a shallow clone of the files at fully qualified `paths`, which are never modified."""
        if self.has(table):
            raise ValueError(f"the store already has a table {table.name}")
        with self._lock, self.transaction():
            self._set_folders(table, paths)
            if table in LOADED_TABLES:
                self._state["highest_ids"] = self._scanned_ids = None

    def append(self, table: Table, df: DataFrame) -> WriteResult:
        """Append rows, matching columns by name."""
        return self._write(table, df, replaces=lambda partitions: [])

    def insert(self, table: Table, df: DataFrame) -> WriteResult:
        """Append rows with distinct natural keys, first assigning surrogate ids if the table uses them."""
        return self.append(
            table, self.with_new_ids(table, df) if table.generated_id else df
        )

    def with_new_ids(self, table: Table, df: DataFrame) -> DataFrame:
        """Assign surrogate ids above the table's high-water mark. The rows must have distinct natural keys."""
        return assign_surrogate_ids(
            df, table.id, table.natural_key, self.highest_id(table)
        )

    def highest_id(self, table: Table) -> int:
        """Return the highest id ever stored, at least 0. Deleted and orphaned rows count, so ids are never reused."""
        return self._highest_ids().get(table.id, 0)

    def replace(self, table: Table, df: DataFrame) -> WriteResult:
        """Overwrite the entire table with `df`."""
        return self._write(table, df, replaces=lambda partitions: self.paths(table))

    def replace_sections(self, table: Table, df: DataFrame) -> WriteResult:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        if any(_parse_partition_key(table, path) is None for path in self.paths(table)):
            raise ValueError(
                f"the borrowed files of {table.name} are not divided into sections"
            )
        return self._write(
            table, df, replaces=lambda partitions: self.paths(table, partitions)
        )

    def rewrite(
        self,
        table: Table,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> WriteResult:
        """Rewrite only the partitions that contain a key in `keys_df`, applying `transform` to their rows."""
        paths = self.paths(table, self._matches(table, keys_df))
        return self._write(
            table,
            transform(self._scan(table, paths)),
            replaces=lambda partitions: paths,
        )

    def upsert(
        self, table: Table, df: DataFrame, keys_df: DataFrame | None = None
    ) -> WriteResult:
        """Replace the stored rows that match `keys_df` with `df`. The keys default to the natural keys of `df`."""
        keys_df = df.select(*table.natural_key) if keys_df is None else keys_df
        updates_df = df.select(*table.columns)
        return self.rewrite(
            table,
            keys_df,
            lambda existing_df: anti_join(existing_df, keys_df).unionByName(updates_df),
        )

    def delete(
        self, table: Table, keys_df: DataFrame, counts_df: DataFrame | None = None
    ) -> int:
        """Delete the rows that match `keys_df` on all of its columns and return the number deleted.

        Pass precomputed counts as `counts_df` to avoid scanning the table for matches. It must hold the stored
        `n_rows` for at least every key in `keys_df`, grouped by the key columns and those that determine the partition.
        """
        match_counts = self._matches(table, keys_df, counts_df)
        if paths := self.paths(table, match_counts):
            self._write(
                table,
                anti_join(self._scan(table, paths), keys_df),
                replaces=lambda partitions: paths,
            )
        return sum(match_counts.values())

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:012}.json"

    def _folders(self, table_name: str) -> list[str]:
        paths = self._state["tables"].get(table_name, {}).get("parts", [])
        return [path if ":/" in path else f"{self.root}/{path}" for path in paths]

    def _set_folders(self, table: Table, paths: Sequence[str]) -> None:
        relative_paths = [path.removeprefix(f"{self.root}/") for path in paths]
        self._state["tables"][table.name] = {
            "format": table.format,
            "schema": table.ddl,
            "parts": relative_paths,
        }

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return table.empty(self.spark)
        reader = (
            self.spark.read.format(table.format)
            .schema(table.ddl)
            .options(**_OPTIONS[table.format])
        )
        patterns = list(map(literal, paths))
        if table.sections.keys() & table.columns:
            return reader.load(patterns, basePath=f"{self.root}/{table.name}").select(
                *table.columns
            )
        return reader.load(patterns)

    def _matches(
        self, table: Table, keys_df: DataFrame, counts_df: DataFrame | None = None
    ) -> dict[PartitionKey, int]:
        """Count the rows matching `keys_df` per partition, pruning the scan if the keys determine the partition."""
        if not self.paths(table):
            return {}
        if counts_df is not None:
            return count_rows_by_partition(
                table, semi_join(counts_df, keys_df), "n_rows"
            )
        partitions = (
            count_rows_by_partition(table, keys_df)
            if table.is_placed_by(keys_df.columns)
            else None
        )
        return count_rows_by_partition(
            table, semi_join(self.read(table, partitions), keys_df)
        )

    def _highest_ids(self) -> dict[str, int]:
        """Return the id high-water marks maintained by each write. After `borrow`, one scan recomputes them."""
        with self._lock:
            if (recorded_ids := self._state.get("highest_ids")) is not None:
                return recorded_ids
            if self._scanned_ids is None:
                ids_df = union_all(
                    self.read(table).selectExpr(
                        *(
                            c if c in table.columns else f"NULL AS {c}"
                            for c in _GENERATED_IDS
                        )
                    )
                    for table in LOADED_TABLES
                )
                self._scanned_ids = (
                    ids_df.agg(*map(_max_or_zero, _GENERATED_IDS)).first().asDict()
                )
            return self._scanned_ids

    def _write(
        self,
        table: Table,
        df: DataFrame,
        replaces: Callable[[set[PartitionKey]], list[str]],
    ) -> WriteResult:
        """Write `df` to new directories, which supersede those that `replaces` returns for the written partitions."""
        df = df.selectExpr(
            *(
                f"CAST(`{c}` AS {data_type}) AS `{c}`"
                for c, data_type in table.columns.items()
            )
        )
        if table.sections:
            # Unlike a repartition, a rebalance lets adaptive query execution split a skewed partition.
            keyed_df = df.withColumns(
                {name: F.expr(expr) for name, expr in table.sections.items()}
            )
            df = keyed_df.hint("rebalance", *table.sections)
        id_cols = [
            name
            for name in _GENERATED_IDS
            if table in LOADED_TABLES and name in table.columns
        ]
        output_dir = self._files.new_folder(f"{table.name}/write=w")
        observation = Observation()
        df = df.observe(
            observation, F.count("*").alias("rows"), *map(_max_or_zero, id_cols)
        )
        sorted_df = (
            df.sortWithinPartitions(*table.sections, *table.sort_by)
            if table.sort_by
            else df
        )
        writer = sorted_df.write.partitionBy(*table.sections).options(
            **NO_SUCCESS_MARKER_OPTIONS, **_OPTIONS[table.format]
        )
        run_concurrently(
            self.spark,
            [
                partial(writer.save, output_dir, table.format),
                *([self._highest_ids] if id_cols else []),
            ],
        )
        metrics = observation.get
        if not metrics["rows"]:
            self._files.remove_if_own(output_dir)
        added_paths = self._files.glob(
            literal(output_dir) + "/*=*" * len(table.sections)
        )
        with self._lock, self.transaction():
            dropped_paths = set(
                replaces({_parse_partition_key(table, path) for path in added_paths})
            )
            if id_cols and (added_paths or dropped_paths):
                max_ids = self._highest_ids()
                self._state["highest_ids"] = max_ids | {
                    name: max(max_ids.get(name, 0), metrics[name]) for name in id_cols
                }
            self._set_folders(
                table,
                [path for path in self.paths(table) if path not in dropped_paths]
                + added_paths,
            )
            self._added += added_paths
            self._dropped += dropped_paths
        return WriteResult(self._scan(table, added_paths), metrics["rows"])

    def _publish(self) -> None:
        if self._state != self._published:
            self._state["version"] += 1
            self._files.publish(
                self._version_file(self.version),
                json.dumps(self._state, indent=1).encode(),
            )
            self._published = deepcopy(self._state)
        self._discard(self._dropped)

    def _discard(self, paths: Collection[str]) -> None:
        """Delete the `paths` that the current run wrote to this store, and any parent directories left unreferenced."""
        tables = self._published["tables"].values()
        live_paths = {
            ancestor
            for t in tables
            for path in t["parts"]
            for ancestor in iter_path_and_parents(f"{self.root}/{path}")
        }
        candidates = {
            ancestor
            for path in paths
            if path.startswith(f"{self.root}/")
            for ancestor in iter_path_and_parents(path)
        }
        for unreferenced_path in sorted(candidates - live_paths):
            if "/write=" in unreferenced_path.removeprefix(self.root):
                self._files.remove_if_own(unreferenced_path)


def _parse_partition_key(table: Table, path: str) -> PartitionKey | None:
    """Parse the partition key from `path`. Return None for an unpartitioned cloned path, which may hold any rows."""
    segments = [
        segment.partition("=") for segment in path.rsplit("/", len(table.sections))[1:]
    ]
    if [name for name, _, _ in segments] != list(table.sections):
        return None
    return tuple(
        "" if value == _NULL_PARTITION_VALUE else unquote(value)
        for _, _, value in segments
    )


def _max_or_zero(column: str) -> Column:
    return F.expr(f"greatest(max({column}), 0L) AS {column}")


def _find_last_sequence_number(exists: Callable[[int], bool]) -> int:
    """Return the last number of a gapless sequence starting at 1, or 0 if it is empty, using exponential search."""
    last, step = 0, 1
    while exists(last + step):
        last, step = last + step, 2 * step
    while step := step // 2:
        last += step * exists(last + step)
    return last
