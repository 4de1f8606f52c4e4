"""Fault injection helpers for crashing a job at a chosen write and inspecting the files in storage."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from ardoise.sources.store import Store


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*arguments):
    """Raise SimulatedCrash. Patch this over any step to crash the job there."""
    raise SimulatedCrash("stopped on purpose")


@contextmanager
def stopped_after(
    store: Store, changes: int, once_published: bool = False
) -> Iterator[Store]:
    """Allow `changes` commits, then crash just before the next one, or just after it if `once_published` is set."""
    publish, attempts = store._files.publish, count()

    def publish_or_crash(*arguments):
        should_crash = next(attempts) >= changes
        if once_published or not should_crash:
            publish(*arguments)
        if should_crash:
            stop()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(store._files, "publish", publish_or_crash)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ):
            yield store


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark settings. On exit they are reset to their defaults, not their previous values."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def local_path(uri: str) -> Path:
    return Path(unquote(urlparse(uri).path))


def read_all_text(root: str) -> str:
    """Return the lowercased contents of all files under `root`, including unreferenced ones."""
    files = filter(Path.is_file, local_path(root).rglob("*"))
    contents = (
        (
            pq.ParquetFile(f).read().to_pylist()
            if f.suffix == ".parquet"
            else f.read_bytes()
        )
        for f in files
    )
    return "".join(map(str, contents)).lower()
