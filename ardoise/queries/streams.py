"""Streaming jobs that process all available input, then return the table they maintain.

Pass the same `store` again to resume a job where it stopped. By default, a job starts fresh in a scratch copy.
"""

from pyspark.sql import DataFrame, SparkSession

from ardoise.queries import keyed
from ardoise.schemas import (
    DIRECTORY_TABLES,
    ETAB,
    LISTING_FILES,
    PLACE_DETAILS,
    PLACE_FILES,
    PLACE_SEARCHES,
    QUOTA_COUNTERS,
    RESULT_PAGES,
    REVIEWS,
    SERVICE_CALLS,
    TOMBSTONE,
)
from ardoise.sources.store import Store
from ardoise.sources.tables import Tables
from ardoise.streaming import erasure, landing, load, usage


def stream_land_listings(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Extract and land listings as result pages arrive."""
    tables = Tables(spark, folder)
    store = store or tables.store()
    landing.land_listings(
        tables.stream(RESULT_PAGES, spread=True), store
    ).awaitTermination()
    return store.read(landing.LANDED_LISTINGS)


def stream_latest_places(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Maintain each place's latest state as files land. Late-arriving files never overwrite newer data."""
    tables = Tables(spark, folder)
    store = store or tables.store()
    landing.track_latest_places(
        tables.stream(PLACE_FILES, spread=True), store
    ).awaitTermination()
    return store.read(landing.LATEST_PLACES)


def stream_pair_landed_files(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Join the listing and place file streams, and flag records with no match within one day."""
    tables = Tables(spark, folder)
    store = store or tables.store()
    listing_files = tables.stream(LISTING_FILES)
    place_files = tables.stream(PLACE_FILES, spread=True)
    landing.pair_landed_files(listing_files, place_files, store).awaitTermination()
    paired = store.read(landing.PAIRED_FILES)
    return paired.select(
        "ingest_date",
        "file_key",
        "state",
        "listing.description",
        "place.google_place_id",
    )


@keyed
def stream_incremental_load(
    spark: SparkSession, folder: str, secret: str, store: Store | None = None
) -> DataFrame:
    """Incrementally load the four tables as place files land, and summarize the inserts per place."""
    tables = Tables(spark, folder)
    store = store or tables.store(*DIRECTORY_TABLES)
    place_files = tables.stream(PLACE_FILES, spread=True)
    load.start_load_stream(
        place_files, tables[LISTING_FILES], store, secret
    ).awaitTermination()
    return load.summarize_inserts(store)


@keyed
def stream_erasures(
    spark: SparkSession, folder: str, secret: str, store: Store | None = None
) -> DataFrame:
    """Apply erasure requests as they arrive, and return the outcome for each tombstoned key."""
    tables = Tables(spark, folder)
    store = store or tables.store(REVIEWS, TOMBSTONE)
    erasure.start_erasure_stream(
        tables.stream(SERVICE_CALLS), store, secret
    ).awaitTermination()
    return erasure.summarize_erasures(store)


@keyed
def stream_live_ratings(
    spark: SparkSession, folder: str, secret: str, store: Store | None = None
) -> DataFrame:
    """Maintain each place's running review count and mean rating, retracting reviews when they are erased."""
    tables = Tables(spark, folder)
    store = store or tables.store(TOMBSTONE)
    place_files = tables.stream(PLACE_FILES, spread=True)
    calls = tables.stream(SERVICE_CALLS)
    erasure.track_live_ratings(place_files, calls, store, secret).awaitTermination()
    return store.read(erasure.LIVE_RATINGS)


def stream_request_quota(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Track each account's quota windows from the streams of provider requests."""
    tables = Tables(spark, folder)
    store = store or tables.store()
    searches = tables.stream(PLACE_SEARCHES)
    details = tables.stream(PLACE_DETAILS)
    usage.track_quota(
        searches, details, tables[QUOTA_COUNTERS], store
    ).awaitTermination()
    return store.read(usage.QUOTA_WINDOWS).drop("first_request_at")


def stream_service_traffic(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Count service calls per hour and route as they arrive, deduplicating redelivered events."""
    tables = Tables(spark, folder)
    store = store or tables.store()
    usage.track_traffic(
        tables.stream(SERVICE_CALLS), tables[ETAB], store
    ).awaitTermination()
    return store.read(usage.TRAFFIC)
