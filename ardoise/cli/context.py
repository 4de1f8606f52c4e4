"""Runtime context for CLI commands. Secrets are read from the environment to keep them out of process listings."""

import os
from functools import cached_property

from pyspark.sql import SparkSession

from ardoise.queries import SECRET_ENV_VARS
from ardoise.schemas import DIRECTORY_TABLES, QUOTA_COUNTERS
from ardoise.session import build_session, is_single_machine
from ardoise.sources.database import Database
from ardoise.sources.filesystem import FileSystem
from ardoise.sources.raw_zone import RawZone
from ardoise.sources.scratch import SCRATCH_ENV_VAR, get_checkpoint_dir
from ardoise.sources.store import Store
from ardoise.sources.tables import Tables

SECRET = SECRET_ENV_VARS["secret"]
NEW_SECRET = SECRET_ENV_VARS["new_secret"]
DATABASE_USER = "ARDOISE_DB_USER"
DATABASE_PASSWORD = "ARDOISE_DB_PASSWORD"

# Tables used to seed a new store when they exist in the home folder.
SEEDED_TABLES = (*DIRECTORY_TABLES, QUOTA_COUNTERS)


def secret(env_var: str = SECRET) -> str:
    """Read the review key secret from the environment, exiting if it is unset or empty."""
    if not os.environ.get(env_var):
        raise SystemExit(f"ardoise: set {env_var} to the secret for review keys")
    return os.environ[env_var]


class Context:
    """Lazy access to the input tables, raw zone and store. The raw zone and store may be outside the home folder."""

    def __init__(
        self, home: str, raw_root: str | None = None, store_root: str | None = None
    ):
        self.home = home
        self._raw_root = raw_root
        self._store_root = store_root

    @cached_property
    def spark(self) -> SparkSession:
        spark = SparkSession.getActiveSession() or build_session()
        if is_single_machine(spark) and not get_checkpoint_dir(spark):
            os.environ.setdefault(SCRATCH_ENV_VAR, f"{self.home}/scratch")
        return spark

    @cached_property
    def inputs(self) -> Tables:
        # Fail fast so that a mistyped path isn't treated as an empty dataset.
        if not FileSystem(self.spark, self.home).exists(self.home):
            raise SystemExit(f"ardoise: {self.home} does not exist")
        return Tables(self.spark, self.home)

    @cached_property
    def zone(self) -> RawZone:
        return self.inputs.raw_zone_at(self._raw_root or self.inputs.raw_root)

    @property
    def store_root(self) -> str:
        return self._store_root or self.inputs.store_root

    @cached_property
    def store(self) -> Store:
        store = Store(self.spark, self.store_root)
        # Ignoring an unseeded table would lose its rows, and missing tombstones would let erased reviews be reloaded.
        unseeded_tables = [
            table.name
            for table in SEEDED_TABLES
            if not store.has(table) and self.inputs.has_parquet(table)
        ]
        if unseeded_tables and self._store_root is None:
            raise SystemExit(
                f"ardoise: run `init` first, to copy {', '.join(unseeded_tables)} into the store"
            )
        return store

    def database(self, url: str) -> Database:
        return Database(
            self.spark,
            url,
            os.environ.get(DATABASE_USER),
            os.environ.get(DATABASE_PASSWORD),
        )
