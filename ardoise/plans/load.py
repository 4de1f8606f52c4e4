"""Incrementally load new records from the raw zone into the establishment table and its three child tables.

The load is insert-only and idempotent: each table receives only rows with a new natural key. A second run
inserts nothing, and an interrupted run can be completed by rerunning it.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from ardoise.operators.expansion import explode_with_position
from ardoise.operators.joins import anti_join, lookup
from ardoise.operators.rows import SortOrder, deduplicate_new_rows, union_all
from ardoise.plans.reports import deduplicate_places, with_child_counts
from ardoise.plans.reviews import flatten_reviews, pseudonymize, exclude_tombstoned
from ardoise.schemas import (
    CHILD_TABLES,
    DIRECTORY_TABLES,
    ETAB,
    FLAGS,
    LISTING_SOURCE,
    OPTIONS,
    PERIODS,
    PLACE_SOURCE,
    REVIEWS,
    TOMBSTONE,
    Table,
)
from ardoise.session import Counts, run_concurrently, log_metrics
from ardoise.sources.documents import (
    inspect_listing_files,
    inspect_place_files,
    filter_loadable,
    newest,
    newest_first,
    rejected,
)
from ardoise.sources.raw_zone import RawZone
from ardoise.sources.scratch import materialize, measure
from ardoise.sources.store import Store, WriteResult

# File contents stay in the raw zone, because even a malformed file may contain an author's name.
REJECTED_FILES = Table(
    "set_aside_files", {"source": "string", "file_path": "string", "reason": "string"}
)
INSERT_METRIC_TABLES = {
    "new_options": OPTIONS,
    "new_reviews": REVIEWS,
    "new_periods": PERIODS,
}


class LoadTarget(Protocol):
    """Storage backend for the tables: a file-based `Store` or a SQL `Database`."""

    spark: SparkSession

    def create(self, *tables: Table) -> None: ...

    def read(self, table: Table) -> DataFrame: ...

    def insert(self, table: Table, rows: DataFrame) -> WriteResult: ...


@dataclass(frozen=True)
class StagedBatch:
    """Raw files parsed once for all four tables, with all authors pseudonymized."""

    snapshots: DataFrame
    listings: DataFrame
    set_aside: DataFrame
    counts: Counts


@dataclass(frozen=True)
class LoadResult:
    """The input batch, per-table inserts and metrics of a load."""

    batch: StagedBatch
    inserted: Mapping[Table, WriteResult]
    counts: Counts


def price(column: str) -> Column:
    """Parse a plain decimal price such as 12 or 12.5, returning null for any other format."""
    return when(
        col(column).rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), col(column).try_cast("double")
    )


def with_prices(snapshots: DataFrame) -> DataFrame:
    """Add numeric `start_price` and `end_price` columns."""
    return snapshots.withColumns(
        {"start_price": price("start_units"), "end_price": price("end_units")}
    )


def with_description(snapshots: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the `description` of the latest listing with the same file key; `listed` is null if there is none."""
    descriptions = newest(listings, "file_key").selectExpr(
        "file_key", "description", "true AS listed"
    )
    return snapshots.join(descriptions, "file_key", "left")


def build_place_id_lookup(etab: DataFrame) -> DataFrame:
    """Map each place id to the `id_etab` its child rows reference, using the lowest if the place is duplicated."""
    return etab.groupBy("google_place_id").agg(F.min("id_etab").alias("id_etab"))


def filter_to_snapshot_places(etab: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the stored establishments whose place id appears in `snapshots`."""
    return lookup(
        etab,
        snapshots.select("google_place_id").distinct(),
        "google_place_id",
        "left_semi",
    )


def stating_flags(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots with at least one non-null amenity flag, whether true or false."""
    return snapshots.dropna(how="all", subset=list(FLAGS))


def flatten_periods(snapshots: DataFrame) -> DataFrame:
    """Explode to one row per opening period. Missing closing times are null; overnight periods are not split."""
    return explode_with_position(snapshots, "periods", "period").select(
        "google_place_id", "ingest_date", "period.*"
    )


def get_new_child_rows(
    target: LoadTarget,
    table: Table,
    snapshots: DataFrame,
    id_lookup: DataFrame,
    order_by: SortOrder,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Return new child rows from pseudonymized snapshots, keeping the first per natural key by `order_by`.

    Places missing from `id_lookup` and erased reviews are dropped. Rows are compared with the whole target table,
    unless `stored` supplies the subset of existing rows that could match.
    """
    flatten, order_by = {
        OPTIONS: (stating_flags, order_by),
        REVIEWS: (flatten_reviews, [*order_by, "pos"]),
        PERIODS: (flatten_periods, ["ingest_date"]),
    }[table]
    stored = target.read(table) if stored is None else stored
    new_rows = deduplicate_new_rows(
        lookup(flatten(snapshots), id_lookup, "google_place_id"),
        stored,
        table.natural_key,
        order_by,
    )
    return (
        exclude_tombstoned(new_rows, target.read(TOMBSTONE))
        if table is REVIEWS
        else new_rows
    )


def load_establishments(
    target: LoadTarget, snapshots: DataFrame, listings: DataFrame
) -> WriteResult:
    """Insert each new place from its latest snapshot. Existing places are not updated."""
    new_places = deduplicate_new_rows(
        snapshots, target.read(ETAB), ETAB.natural_key, newest_first()
    )
    return target.insert(ETAB, with_description(with_prices(new_places), listings))


def load_children(
    target: LoadTarget, table: Table, snapshots: DataFrame
) -> WriteResult:
    """Insert missing options, reviews or periods for stored places from all snapshots, including older ones.

    A review with edited text counts as a new review, and changed hours are inserted alongside the old ones.
    """
    id_lookup = build_place_id_lookup(target.read(ETAB))
    return target.insert(
        table, get_new_child_rows(target, table, snapshots, id_lookup, newest_first())
    )


def load_snapshots(
    target: LoadTarget,
    snapshots: DataFrame,
    listings: DataFrame,
    children: Collection[Table] = CHILD_TABLES,
    stored: Callable[
        [Table, DataFrame], DataFrame | None
    ] = lambda table, id_lookup: None,
) -> dict[Table, WriteResult]:
    """Insert establishments, then concurrently load the `children` tables that reference their ids.

    The `stored` callback can restrict a child table's existing rows to those ids.
    """
    etab_result = load_establishments(target, snapshots, listings)
    id_lookup = materialize(
        build_place_id_lookup(filter_to_snapshot_places(target.read(ETAB), snapshots))
    )

    def insert_children(table: Table) -> WriteResult:
        return target.insert(
            table,
            get_new_child_rows(
                target,
                table,
                snapshots,
                id_lookup,
                newest_first(),
                stored(table, id_lookup),
            ),
        )

    tasks = (partial(insert_children, table) for table in children)
    return {
        ETAB: etab_result,
        **dict(zip(children, run_concurrently(target.spark, tasks))),
    }


def parse_places(place_files: DataFrame, secret: str) -> DataFrame:
    """Parse, validate and pseudonymize place files from a batch or streaming DataFrame."""
    return pseudonymize(
        inspect_place_files(place_files).drop("body", "landed_at"), secret
    )


def stage_batch(places: DataFrame, listing_files: DataFrame) -> StagedBatch:
    """Stage parsed places and listings in scratch storage, so each table's load reads only the columns it needs."""
    listings = inspect_listing_files(listing_files, ["description"])
    listings = listings.select(
        *REJECTED_FILES.columns, "ingest_date", "file_key", "description"
    )
    metrics = {"files": count("*"), "set_aside": count("reason")}
    tasks = (partial(measure, df, **metrics) for df in (places, listings))
    (places, place_counts), (listings, listing_counts) = run_concurrently(
        places.sparkSession, tasks
    )
    return StagedBatch(
        snapshots=filter_loadable(places),
        listings=filter_loadable(listings),
        set_aside=union_all(
            rejected(df).select(*REJECTED_FILES.columns) for df in (places, listings)
        ),
        counts={
            "snapshots": place_counts["files"] - place_counts["set_aside"],
            "listings": listing_counts["files"] - listing_counts["set_aside"],
            "set_aside": place_counts["set_aside"] + listing_counts["set_aside"],
        },
    )


def set_aside(target: LoadTarget, files: DataFrame) -> WriteResult:
    """Record rejected files, skipping those already recorded."""
    return target.insert(REJECTED_FILES, anti_join(files, target.read(REJECTED_FILES)))


def get_insert_counts(inserted: Mapping[Table, WriteResult]) -> Counts:
    """Return the number of rows inserted into each table, keyed by metric name."""
    return {
        f"inserted_{table.name}": result.count for table, result in inserted.items()
    }


def load_batch(
    target: LoadTarget, batch: StagedBatch, children: Collection[Table] = CHILD_TABLES
) -> LoadResult:
    """Create any missing tables, load a staged batch and log its metrics."""
    target.create(*DIRECTORY_TABLES, REJECTED_FILES)
    initial_etab_count, tombstone_count = run_concurrently(
        target.spark, (target.read(table).count for table in (ETAB, TOMBSTONE))
    )
    inserted, _ = run_concurrently(
        target.spark,
        [
            partial(load_snapshots, target, batch.snapshots, batch.listings, children),
            partial(set_aside, target, batch.set_aside),
        ],
    )
    totals = {
        "tombstones": tombstone_count,
        "establishments": initial_etab_count + inserted[ETAB].count,
    }
    return LoadResult(
        batch,
        inserted,
        log_metrics("load", {**batch.counts, **get_insert_counts(inserted), **totals}),
    )


def incremental_load(
    raw_zone: RawZone,
    target: LoadTarget,
    secret: str,
    children: Collection[Table] = CHILD_TABLES,
) -> LoadResult:
    """Load all ingest dates in the raw zone. Child tables omitted from `children` are left for a later run."""
    places = parse_places(raw_zone.files(PLACE_SOURCE), secret)
    return load_batch(
        target, stage_batch(places, raw_zone.files(LISTING_SOURCE)), children
    )


def preview_load(raw_zone: RawZone, store: Store, secret: str) -> DataFrame:
    """Dry-run a load and return its metrics as (`metric`, `n`) rows, without modifying the store."""
    batch = stage_batch(
        parse_places(raw_zone.files(PLACE_SOURCE), secret),
        raw_zone.files(LISTING_SOURCE),
    )
    etab = store.read(ETAB).select("google_place_id", "id_etab")
    new_places = deduplicate_new_rows(
        batch.snapshots.select("google_place_id"), etab, ETAB.natural_key, []
    )
    new_places = materialize(store.with_new_ids(ETAB, new_places))
    id_lookup = build_place_id_lookup(etab.union(new_places))
    children = {
        table: get_new_child_rows(store, table, batch.snapshots, id_lookup, [])
        for table in CHILD_TABLES
    }
    metric_dfs = {
        **{name: getattr(batch, name) for name in batch.counts},
        **{
            f"inserted_{table.name}": df
            for table, df in {ETAB: new_places, **children}.items()
        },
        "tombstones": store.read(TOMBSTONE),
        "establishments": etab.union(new_places),
    }
    return union_all(
        df.agg(lit(name), count("*")).toDF("metric", "n")
        for name, df in metric_dfs.items()
    )


def count_inserts_per_place(
    etab: DataFrame, snapshots: DataFrame, inserted: Mapping[Table, WriteResult]
) -> DataFrame:
    """Return the establishment for each place in `snapshots`, with an `is_new` flag and inserted child row counts."""
    places = deduplicate_places(filter_to_snapshot_places(etab, snapshots))
    inserted_rows = {
        name: inserted[table].rows
        for name, table in {"is_new": ETAB, **INSERT_METRIC_TABLES}.items()
    }
    return with_child_counts(places, inserted_rows).withColumn(
        "is_new", col("is_new") > 0
    )
