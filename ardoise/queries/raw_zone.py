"""Queries that scan, validate and compact the raw zone, and derive change history from its snapshots."""

from pyspark.sql import DataFrame, SparkSession

from ardoise.plans import history, raw_upkeep
from ardoise.queries import keyed
from ardoise.schemas import (
    ETAB,
    LISTING_FIELDS,
    LISTING_SOURCE,
    PLACE_FILES,
    PLACE_SOURCE,
)
from ardoise.sources import documents
from ardoise.sources.raw_zone import RawZone
from ardoise.sources.scratch import new_scratch_folder
from ardoise.sources.tables import Tables

_FILE_COLUMNS = ["file_path", "ingest_date", "file_key"]


def scan_places_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return all place snapshots with their declared fields, file key and date. Invalid files are counted."""
    snapshots = raw_upkeep.scan(Tables(spark, folder).raw_zone(), PLACE_SOURCE)
    return snapshots.select(
        *_FILE_COLUMNS, "google_place_id", *documents.SNAPSHOT_COLUMNS
    )


def scan_listings_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return all listings with their declared fields, file key and date. Invalid files are counted."""
    return raw_upkeep.scan(Tables(spark, folder).raw_zone(), LISTING_SOURCE).select(
        *_FILE_COLUMNS, *LISTING_FIELDS
    )


def lake_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Count landed files, bytes, new keys and late-arriving files per source and day."""
    return raw_upkeep.build_inventory(Tables(spark, folder).raw_zone(spread=False))


def quarantine_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine files that can't be loaded, and list each with its rejection reason."""
    tables = Tables(spark, folder)
    store = tables.store()
    raw_upkeep.quarantine(tables.raw_zone(), store)
    return store.read(raw_upkeep.QUARANTINE).drop("body")


def raw_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the document fields observed each day, flagging those missing from the declared schemas."""
    return raw_upkeep.detect_schema_drift(Tables(spark, folder).raw_zone())


def compact_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the raw zone into a few JSON Lines files per source and date, and read it back."""
    compacted = RawZone(spark, new_scratch_folder(spark, "compacted"))
    raw_upkeep.compact(Tables(spark, folder).raw_zone(), compacted)
    columns = ["source", "ingest_date", "file_key", "landed_at", "nom", "body"]
    listings = documents.inspect_listing_files(compacted.files(LISTING_SOURCE), ["nom"])
    places = documents.inspect_place_files(compacted.files(PLACE_SOURCE), ["nom"])
    return listings.select(*columns).union(places.select(*columns))


@keyed
def approx_raw_coverage(spark: SparkSession, folder: str, secret: str) -> DataFrame:
    """Estimate distinct places and reviews, per crawl day and cumulatively, from saved daily sketches."""
    tables = Tables(spark, folder)
    daily_sketches = raw_upkeep.summarize_coverage(
        tables.spread(PLACE_FILES), tables.store(), secret
    )
    return raw_upkeep.estimate_coverage_by_date(daily_sketches)


def place_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of each place's name, phone, rating and price level, with validity dates (SCD Type 2)."""
    tables = Tables(spark, folder)
    return (
        tables.store()
        .replace(
            history.PLACE_HISTORY,
            history.build_place_history(tables.spread(PLACE_FILES)),
        )
        .rows
    )


def store_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each stored column's drift from the latest snapshots, to help decide when to upsert."""
    tables = Tables(spark, folder)
    return history.compute_store_drift(tables[ETAB], tables.spread(PLACE_FILES))


@keyed
def review_edit_history(spark: SparkSession, folder: str, secret: str) -> DataFrame:
    """Return each review's version history, showing text and rating changes between crawls."""
    return history.build_review_history(
        Tables(spark, folder).spread(PLACE_FILES), secret
    )


def audit_place_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find listings linked to multiple places, and places linked to multiple listings."""
    return history.build_place_links(Tables(spark, folder).spread(PLACE_FILES))
