"""Maintenance jobs that check or modify stored data. Each job commits its changes atomically."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    nanvl,
    struct,
    when,
)

from ardoise.operators.joins import join_null_safe, lookup
from ardoise.operators.rows import union_all
from ardoise.plans.load import (
    flatten_periods,
    build_place_id_lookup,
    with_description,
    with_prices,
)
from ardoise.schemas import (
    DIRECTORY_TABLES,
    ETAB,
    FLAGS,
    LISTING_SOURCE,
    LOADED_TABLES,
    OPTIONS,
    PERIODS,
    PLACE_SOURCE,
    Table,
)
from ardoise.session import Counts, run_concurrently, log_metrics
from ardoise.sources.documents import (
    ESTABLISHMENT_COLUMNS,
    inspect_place_files,
    filter_loadable,
    newest,
    read_listings,
    read_snapshots,
)
from ardoise.sources.raw_zone import RawZone
from ardoise.sources.scratch import materialize, measure, scratch_scope
from ardoise.sources.store import Store

CLOSED = "CLOSED_PERMANENTLY"


def rating_or_null() -> Column:
    """Return the `rating` column with NaN replaced by null."""
    return nanvl("rating", lit(None))


def impute_ratings(etab: DataFrame, mean: Column | None = None) -> DataFrame:
    """Replace null and NaN ratings with the mean of the valid ratings, or with null if there are none.

    Pass a precomputed `mean` to avoid an extra scan.
    """
    mean = etab.agg(avg(rating_or_null())).scalar() if mean is None else mean
    return etab.withColumn("rating", coalesce(rating_or_null(), mean))


def fill_null_flags(options: DataFrame) -> DataFrame:
    """Replace null amenity flags with false."""
    return options.fillna(False, subset=list(FLAGS))


def clean_store(store: Store) -> Counts:
    """Fill missing ratings and null flags. No rows are added or removed, and clean tables are not rewritten."""
    etab = store.read(ETAB)
    options = store.read(OPTIONS)
    rating_stats = etab.agg(count_if(rating_or_null().isNull()), avg(rating_or_null()))
    incomplete_options = options.where(" OR ".join(f"{flag} IS NULL" for flag in FLAGS))
    (unrated_count, mean), incomplete_count = run_concurrently(
        store.spark, [rating_stats.first, incomplete_options.count]
    )
    cleaned = {ETAB: impute_ratings(etab, lit(mean))} if unrated_count else {}
    if incomplete_count:
        cleaned[OPTIONS] = fill_null_flags(options)
    replace_together(store, cleaned)
    return log_metrics(
        "clean",
        {"missing_ratings": unrated_count, "incomplete_options": incomplete_count},
    )


def compact_store(store: Store) -> Counts:
    """Compact the directories written by many small loads into one per section."""
    return log_metrics(
        "compact store",
        replace_together(
            store, {table: store.read(table) for table in DIRECTORY_TABLES}
        ),
    )


def replace_together(store: Store, replacements: Mapping[Table, DataFrame]) -> Counts:
    """Overwrite several tables in one transaction and return their row counts."""
    with store.transaction():
        results = run_concurrently(
            store.spark,
            (partial(store.replace, *args) for args in replacements.items()),
        )
    return {table.name: result.count for table, result in zip(replacements, results)}


def delete_from_tables(
    store: Store, keys_by_table: Mapping[Table, DataFrame]
) -> Counts:
    """Delete from several tables in one transaction and return the deleted row count for each."""
    with store.transaction():
        deleted_counts = run_concurrently(
            store.spark,
            (partial(store.delete, *args) for args in keys_by_table.items()),
        )
    return {table.name: count for table, count in zip(keys_by_table, deleted_counts)}


def cascade_delete(store: Store, establishments: DataFrame) -> Counts:
    """Delete the establishments with the given `id_etab`, and their options, reviews and periods."""
    with scratch_scope():
        ids = materialize(establishments.select("id_etab").dropna())
        return log_metrics(
            "delete", delete_from_tables(store, dict.fromkeys(LOADED_TABLES, ids))
        )


def delete_closed(store: Store, place_files: DataFrame) -> Counts:
    """Cascade-delete the establishments marked as permanently closed in their latest snapshot."""
    snapshots = filter_loadable(
        inspect_place_files(place_files, (), undeclared=["businessStatus"])
    )
    closed = newest(snapshots, "google_place_id").where(col("businessStatus") == CLOSED)
    return cascade_delete(
        store, lookup(store.read(ETAB), closed, "google_place_id", "left_semi")
    )


def upsert_establishments(store: Store, raw_zone: RawZone) -> DataFrame:
    """Upsert establishments from their latest snapshots, preserving existing ids.

    Incoming nulls overwrite stored values, except that a place without a listing keeps its description. Returns
    the merged table with each row's `action` and its pre-merge id as `stored_id`.
    """
    snapshots = newest(
        read_snapshots(raw_zone.files(PLACE_SOURCE), ESTABLISHMENT_COLUMNS),
        "google_place_id",
    )
    enriched = with_description(
        with_prices(snapshots),
        read_listings(raw_zone.files(LISTING_SOURCE), ["description"]),
    )
    values = struct(*ETAB.values)
    existing = store.read(ETAB).select(
        "id_etab", "google_place_id", values.alias("stored")
    )
    tasks = [
        partial(materialize, enriched.select(*ETAB.values, "listed")),
        existing.count,
    ]
    incoming, existing_count = run_concurrently(store.spark, tasks)

    updated = (
        lookup(existing, incoming, "google_place_id")
        .withColumn("description", expr("if(listed, description, stored.description)"))
        .where(values != col("stored"))
    )
    new_places = incoming.join(
        existing.select("google_place_id").distinct(), "google_place_id", "left_anti"
    )
    rows_by_action = {
        "updated": updated,
        "inserted": store.with_new_ids(ETAB, new_places),
    }
    changes, counts = measure(
        union_all(
            df.select(*ETAB.columns, lit(action).alias("action"))
            for action, df in rows_by_action.items()
        ),
        **{action: count_if(col("action") == action) for action in rows_by_action},
    )
    store.upsert(ETAB, changes, changes.select("id_etab"))
    log_metrics("upsert", {**counts, "unchanged": existing_count - counts["updated"]})

    merged = store.read(ETAB).join(
        changes.select("id_etab", "action"), "id_etab", "left"
    )
    stored_id = when(col("action") != "inserted", col("id_etab"))
    return merged.fillna({"action": "unchanged"}).withColumn("stored_id", stored_id)


def replace_opening_hours(store: Store, place_files: DataFrame) -> DataFrame:
    """Replace each place's opening hours with its latest non-empty hours, and deduplicate the stored periods.

    Returns each existing or incoming period with its `action` and its lowest stored id.
    """
    snapshots_with_hours = read_snapshots(place_files, ["periods"]).where(
        "size(periods) > 0"
    )
    incoming = flatten_periods(
        newest(snapshots_with_hours, "google_place_id")
    ).distinct()
    incoming = incoming.join(build_place_id_lookup(store.read(ETAB)), "google_place_id")
    incoming = materialize(
        incoming.select(*PERIODS.natural_key, lit(True).alias("wanted"))
    )
    incoming_etab_ids = incoming.select(
        "id_etab", lit(True).alias("restated")
    ).distinct()
    existing = (
        store.read(PERIODS)
        .groupBy(*PERIODS.natural_key)
        .agg(F.min("id_period").alias("id_period"))
    )
    action = (
        when(col("id_period").isNull(), "added")
        .when(col("wanted"), "kept")
        .when(col("restated"), "removed")
        .otherwise("untouched")
    )
    joined = lookup(
        join_null_safe(existing, incoming, PERIODS.natural_key, "full"),
        incoming_etab_ids,
        "id_etab",
        "left",
    )
    changes = materialize(
        joined.select(*PERIODS.natural_key, action.alias("action"), "id_period")
    )
    new_periods = store.with_new_ids(PERIODS, changes.where("action = 'added'"))
    store.replace(
        PERIODS,
        changes.where("action IN ('kept', 'untouched')").unionByName(new_periods),
    )
    return changes
