"""The raw zone: every listing and place document as ingested, organized by source and date.

It supports three storage formats, which may be mixed and are all read as rows of `file_path`, `landed_at` and `body`:

* tables with one row per file;
* loose files, one JSON object each, at `<root>/<source>/<date>/<file key>.json`;
* JSON Lines under `<root>/records`, partitioned by source and date. Jobs write this format,
  because one file per record does not scale.

A record that was compacted, scrubbed or imported from a file takes precedence over any file with the same path.
"""

from collections.abc import Callable, Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ardoise.operators.rows import union_all
from ardoise.schemas import INGEST_DATE_PARTITIONING, PLACE_FILES, Table
from ardoise.sources.documents import canonical_path, with_file_key
from ardoise.sources.loose_files import LooseFiles
from ardoise.sources.store import Store, WriteResult

RECORDS = Table(
    "records",
    {
        "file_key": "string",
        "landed_at": "timestamp_ntz",
        "body": "string",
        "source": "string",
        "ingest_date": "date",
    },
    format="json",
    sections={"source": "source", **INGEST_DATE_PARTITIONING},
)

_HOLDS_COPIES = "holds_copies"


class RawZone:
    """The raw zone under `root`, plus any file `tables`, given as a mapping from source to reader function."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Mapping[str, Callable[[], DataFrame]] | None = None,
    ):
        self.spark = spark
        self.store = Store(spark, root)
        self._loose = LooseFiles(spark, root)
        self._tables = tables or {}

    def files(self, source: str, date_filter: Column | None = None) -> DataFrame:
        """Read all files of `source`, valid or not, optionally applying `date_filter` to their `ingest_date`."""
        dfs = [self._tables[source]()] if source in self._tables else []
        if self._loose.has(source):
            dfs.append(self._loose.all_of(source))
        if date_filter is not None:
            dfs = [with_file_key(df, source).where(date_filter) for df in dfs]
        if self.store.has(RECORDS) or not dfs:
            # Both filters are on partition columns, so all other partitions are pruned.
            records_df = self.store.read(RECORDS).where(col("source") == source)
            records_df = (
                records_df if date_filter is None else records_df.where(date_filter)
            ).withColumn("file_path", canonical_path())
            if self.store.progress(_HOLDS_COPIES):
                dfs = [df.join(records_df, "file_path", "left_anti") for df in dfs]
            dfs.append(records_df)
        return union_all(df.select(*PLACE_FILES.columns) for df in dfs)

    def land(self, records_df: DataFrame) -> WriteResult:
        """Append records of `source`, `ingest_date`, `file_key` and `body`, stamped with the current UTC time."""
        now = lit(datetime.now(timezone.utc).replace(tzinfo=None).isoformat()).cast(
            "timestamp_ntz"
        )
        return self.store.append(RECORDS, records_df.withColumn("landed_at", now))

    def add_copies(self, records_df: DataFrame) -> WriteResult:
        """Append records copied from files, preserving each file's original `landed_at`."""
        with self.store.transaction():
            self.store.record(_HOLDS_COPIES, True)
            return self.store.append(RECORDS, records_df)

    def rewrite_dates(self, records_df: DataFrame) -> int:
        """Overwrite the JSON Lines partitions for the sources and dates in `records_df`."""
        with self.store.transaction():
            self.store.record(_HOLDS_COPIES, True)
            return self.store.replace_sections(RECORDS, records_df).count
