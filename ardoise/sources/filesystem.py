"""File system utilities for any storage that Spark can write to."""

import re
import uuid
from collections.abc import Iterator
from functools import partial
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# File path relative to the root, size in bytes, and modification time in epoch milliseconds.
FILE_LISTING_SCHEMA = pa.schema(
    {"name": pa.string(), "size": pa.int64(), "modified": pa.int64()}
)
# Write options that skip the _SUCCESS marker, for folders that are never read before the write completes.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_owned_folders: set[str] = set()


def iter_path_and_parents(path: str) -> Iterator[str]:
    """Yield `path`, then each of its parent folders."""
    while path:
        yield path
        path = path.rpartition("/")[0]


def literal(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._class = partial(getattr, spark._jvm)
        self._path = self._class("org.apache.hadoop.fs.Path")
        root_path = self._path(str(root))
        self._hadoop = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._hadoop.makeQualified(root_path).toString().rstrip("/")

    def uri(self, path: str) -> str:
        """Return `path` as a URI with special characters escaped."""
        return self._path(path).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching `pattern`, in sorted order."""
        return [
            status.getPath().toString()
            for status in self._hadoop.globStatus(self._path(pattern)) or ()
        ]

    def walk(self, folder: str) -> Iterator[pa.Table]:
        """Recursively list files in `folder` (relative to the root), yielding one `FILE_LISTING_SCHEMA` table per folder."""
        getters = ("getPath", "getLen", "getModificationTime", "isDirectory")
        paths, sizes, mtimes, folder_flags = self._entries(
            f"{self.root}/{folder}", *getters
        )
        relative_paths = [f"{folder}/{path.rpartition('/')[2]}" for path in paths]
        entries = pa.table(
            [
                pa.array(values, pa.string())
                for values in (relative_paths, sizes, mtimes)
            ],
            FILE_LISTING_SCHEMA.names,
        ).cast(FILE_LISTING_SCHEMA)
        is_folder = pa.array([flag == "true" for flag in folder_flags], pa.bool_())
        yield entries.filter(pc.invert(is_folder))
        for subfolder in sorted(entries["name"].filter(is_folder).to_pylist()):
            yield from self.walk(subfolder)

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, path: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            raise FileExistsError(f"another writer has created {path}")

    def new_folder(self, prefix: str) -> str:
        """Return a unique folder path under the root, registered as owned by this run so it can be deleted later."""
        folder = f"{self.root}/{prefix}{uuid.uuid4().hex}"
        _owned_folders.add(folder)
        return folder

    def remove_if_own(self, path: str) -> None:
        """Delete `path` only if it is a folder returned by `new_folder` in this run, or is inside one."""
        if not _owned_folders.isdisjoint(iter_path_and_parents(path)):
            self._hadoop.delete(self._path(path), True)
            _owned_folders.discard(path)

    def _entries(self, folder: str, *getters: str) -> Iterator[list[str]]:
        """Yield each getter's values for all folder entries as strings, batched to avoid one Py4J call per file."""
        statuses = self._hadoop.listStatus(self._path(folder))
        for getter in getters:
            iterator = self._class(
                "org.apache.commons.collections4.iterators.ArrayIterator"
            )(statuses)
            values = self._class(
                "org.apache.commons.collections4.CollectionUtils"
            ).collect(iterator, self._getter(getter))
            joined = self._class("org.apache.hadoop.util.StringUtils").join(
                "\0", values
            )
            yield joined.split("\0") if joined else []

    def _getter(self, name: str) -> Any:
        """Build a `Transformer` equivalent to the Java method reference `FileStatus::name`."""
        load_class = self._class("java.lang.Class").forName
        method = load_class("org.apache.hadoop.fs.FileStatus").getMethod(name, None)
        handle = (
            self._class("java.lang.invoke.MethodHandles")
            .publicLookup()
            .unreflect(method)
        )
        create_proxy = self._class(
            "java.lang.invoke.MethodHandleProxies"
        ).asInterfaceInstance
        return create_proxy(
            load_class("org.apache.commons.collections4.Transformer"), handle
        )
