"""Job inputs, read from the home folder of a place directory.

    <name>.parquet   the input tables, and the managed tables until a store exists
    raw/             the raw zone's loose files and ingested records
    store/           the tables managed by jobs

Only the paths that a job reads need to exist.
"""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from ardoise.schemas import (
    LISTING_FILES,
    LISTING_SOURCE,
    PLACE_FILES,
    PLACE_SOURCE,
    Table,
)
from ardoise.session import limit_arrow_batch_size
from ardoise.sources.filesystem import FileSystem
from ardoise.sources.raw_zone import RawZone
from ardoise.sources.scratch import new_scratch_folder
from ardoise.sources.store import Store

BATCH_BYTES_PER_CORE = 2**30

_SOURCE_BY_TABLE = {LISTING_FILES: LISTING_SOURCE, PLACE_FILES: PLACE_SOURCE}


class Tables:
    """Read-only access to the current tables in the home `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        limit_arrow_batch_size(spark)
        self.spark = spark
        self._files = FileSystem(spark, folder)
        self.folder = self._files.root
        self.raw_root, self.store_root = f"{self.folder}/raw", f"{self.folder}/store"

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def has_parquet(self, table: Table) -> bool:
        return self._files.exists(self.path(table))

    def __getitem__(self, table: Table) -> DataFrame:
        return self._current(table, spread=False)

    def spread(self, table: Table) -> DataFrame:
        """Read a table for text parsing, repartitioning it if it has fewer input splits than there are cores."""
        return self._current(table, spread=True)

    def parquet(self, table: Table, spread: bool = False) -> DataFrame:
        """Read only `<name>.parquet`, ignoring the raw zone and the store."""
        df = self.spark.read.schema(table.ddl).parquet(self.path(table))
        return self._dealt_out(table, df) if spread else df

    def stream(self, table: Table, spread: bool = False) -> DataFrame:
        """Read a Parquet table as a file stream. Any backlog is processed in size-limited micro-batches."""
        max_batch_bytes = (
            BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        reader = self.spark.readStream.schema(table.ddl).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        # Use a glob pattern so the path can be either a single file or a directory.
        stream_df = reader.parquet(f"{self.folder}/{{{table.name}.parquet}}")
        return self._dealt_out(table, stream_df) if spread else stream_df

    def store(self, *tables: Table) -> Store:
        """Create a store in the scratch directory with shallow clones of `tables`. No data is copied."""
        clone = Store(self.spark, new_scratch_folder(self.spark, "store"))
        with clone.transaction():
            for table in tables:
                clone.borrow(
                    table,
                    (
                        self._store.paths(table)
                        if self._store.has(table)
                        else [self.path(table)]
                    ),
                )
        return clone

    def raw_zone(self, spread: bool = True) -> RawZone:
        """Return a shallow clone of the raw zone that writes new records to the scratch directory."""
        readers = {
            source: partial(self._current, table, spread)
            for table, source in _SOURCE_BY_TABLE.items()
        }
        return RawZone(self.spark, new_scratch_folder(self.spark, "raw"), readers)

    def raw_zone_at(self, root: str, spread: bool = True) -> RawZone:
        """Open the raw zone at `root`, including whichever of the two file tables exist in the home folder."""
        existing_tables = filter(self.has_parquet, _SOURCE_BY_TABLE)
        return RawZone(
            self.spark,
            root,
            {
                _SOURCE_BY_TABLE[table]: partial(self.parquet, table, spread)
                for table in existing_tables
            },
        )

    @cached_property
    def _store(self) -> Store:
        return Store(self.spark, self.store_root)

    def _current(self, table: Table, spread: bool) -> DataFrame:
        if table in _SOURCE_BY_TABLE and self._files.exists(self.raw_root):
            return self.raw_zone_at(self.raw_root, spread).files(
                _SOURCE_BY_TABLE[table]
            )
        return (
            self._store.read(table)
            if self._store.has(table)
            else self.parquet(table, spread)
        )

    def _dealt_out(self, table: Table, df: DataFrame) -> DataFrame:
        num_cores = self.spark.sparkContext.defaultParallelism
        static_df = self.parquet(table) if df.isStreaming else df
        return (
            df.repartition(num_cores, table.id)
            if static_df.rdd.getNumPartitions() < num_cores
            else df
        )
