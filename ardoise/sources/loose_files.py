"""Reader for directories with one file per record, using the session's storage configuration.

Spark's file sources skip empty files and names that start with an underscore or a dot, but here those are valid
records. Empty files do not need to be read. Hidden files are mounted under non-hidden names in Hadoop's ViewFs,
which lets executors read them from the same storage as all other files.
"""

import uuid
from collections.abc import Collection, Iterator
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, regexp_replace

from ardoise.operators.rows import union_all
from ardoise.schemas import PLACE_FILES
from ardoise.session import with_settings
from ardoise.sources.filesystem import FileSystem, literal

# Spark's defaults suit large files. With small files they create one listing task per file and one read task per 32.
SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.sources.ignoreDataLocality": True,
    # File listings are used only once, so skip caching them and filter them on the executors.
    "spark.sql.hive.filesourcePartitionFileCacheSize": 0,
    "spark.sql.execution.arrow.localRelationThreshold": 0,
}

_HIDDEN_PATH_PATTERN = "/[_.]"
_LAST_SEGMENT_PATTERN = "/[^/]*$"
_MODIFIED_TIME_EXPR = "unix_millis(modificationTime) AS modified"


class LooseFiles:
    """Reads the files under `root` as rows of `file_path`, `landed_at` and `body`. Paths start with `raw/`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.root
        self._view = uuid.uuid4().hex

    def has(self, source: str) -> bool:
        return self._files.exists(f"{self.root}/{source}")

    def listings(self, source: str) -> Iterator[pa.Table]:
        """Yield a file listing per directory of `source` without reading any file. A missing source yields nothing."""
        return self._files.walk(source) if self.has(source) else iter(())

    def all_of(self, source: str) -> DataFrame:
        """Read all files of `source`, which must exist. A file is opened only if its body is used."""
        is_skipped = (pc.field("size") == 0) | pc.match_substring_regex(
            pc.field("name"), _HIDDEN_PATH_PATTERN
        )
        skipped_files = pa.concat_tables(
            listing.filter(is_skipped) for listing in self.listings(source)
        )
        visible_df = self._by_path([source], recursiveFileLookup=True).where(
            ~col("name").rlike(_HIDDEN_PATH_PATTERN)
        )
        return self._as_records(visible_df).union(self.read(skipped_files))

    def as_rows(self, listing: pa.Table) -> DataFrame:
        """Convert a file listing to a DataFrame."""
        return self._session.createDataFrame(listing.combine_chunks())

    def read(self, listing: pa.Table, complete_dirs: Collection[str] = ()) -> DataFrame:
        """Read the files in `listing`.

        `complete_dirs` are directories for which the listing contains every JSON file and nothing else. They are read
        by directory, which is much faster than by file name but may also pick up JSON files added since the listing.
        """
        empty_files_df = self.as_rows(listing.filter(pc.field("size") == 0))
        dfs = [empty_files_df.selectExpr("name", "modified", "binary('') AS content")]
        names = listing.filter(pc.field("size") > 0)["name"]
        is_hidden = pc.match_substring_regex(names, _HIDDEN_PATH_PATTERN)
        hidden_names = names.filter(is_hidden).to_pylist()
        visible_names = names.filter(pc.invert(is_hidden))
        parent_dirs = pc.replace_substring_regex(
            visible_names, _LAST_SEGMENT_PATTERN, ""
        )
        in_complete_dir = pc.is_in(parent_dirs, pa.array(complete_dirs, pa.string()))
        if dirs := parent_dirs.filter(in_complete_dir).unique().to_pylist():
            scanned_df = self._by_path(
                dirs, recursiveFileLookup=True, pathGlobFilter="*.json"
            )
            top_level_df = scanned_df.where(
                regexp_replace("name", _LAST_SEGMENT_PATTERN, "").isin(dirs)
                & ~col("name").rlike(_HIDDEN_PATH_PATTERN)
            )
            # A file listed as empty may have been written to since, so exclude it to avoid a duplicate.
            dfs.append(
                top_level_df.join(broadcast(empty_files_df), "name", "left_anti")
            )
        if remaining_names := visible_names.filter(
            pc.invert(in_complete_dir)
        ).to_pylist():
            dfs.append(self._by_path(remaining_names))
        if hidden_names:
            dfs.append(self._mounted(hidden_names))
        return self._as_records(union_all(dfs))

    @cached_property
    def _session(self) -> SparkSession:
        """The session used to read the files. Its ViewFs mount exposes each file under its percent-encoded path."""
        settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": self.spark.sparkContext.defaultParallelism,
            f"fs.viewfs.mounttable.{self._view}.linkRegex.^/(?<name>%[^/]+)": f"{self._files.uri(self.root)}/$name",
            "fs.viewfs.enable.inner.cache": False,
        }
        return with_settings(self.spark, SMALL_FILE_SETTINGS | settings)

    def _by_path(self, names: list[str], **options) -> DataFrame:
        files_df = self._session.read.load(
            [literal(f"{self.root}/{name}") for name in names], "binaryFile", **options
        )
        return files_df.selectExpr(
            f"substring(path, {len(self.root) + 2}) AS name",
            _MODIFIED_TIME_EXPR,
            "content",
        )

    def _mounted(self, names: list[str]) -> DataFrame:
        paths = [f"viewfs://{self._view}/%{name.encode().hex('%')}" for name in names]
        name_expr = (
            "string(unhex(replace(substring_index(path, '/', -1), '%'))) AS name"
        )
        return self._session.read.load(paths, "binaryFile").selectExpr(
            name_expr, _MODIFIED_TIME_EXPR, "content"
        )

    def _as_records(self, files_df: DataFrame) -> DataFrame:
        """Convert file rows to raw records bound to the caller's session.

        A union uses the session of its first DataFrame, so the small-file settings do not leak into other scans.
        """
        records_df = files_df.selectExpr(
            "'raw/' || name AS file_path",
            "timestampadd(MILLISECOND, modified, TIMESTAMP_NTZ '1970-01-01') AS landed_at",
            "make_valid_utf8(string(content)) AS body",
        )
        return PLACE_FILES.empty(self.spark).unionByName(records_df)
