"""Streaming ingestion of pages and raw files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline, max_by, min_by, struct, unix_date
from pyspark.sql.streaming import StreamingQuery

from ardoise.plans.pages import extract_items
from ardoise.schemas import (
    INGEST_DATE_PARTITIONING,
    ETAB,
    LISTING_FIELDS,
    Table,
    hash_buckets,
)
from ardoise.sources.documents import read_listings, read_snapshots
from ardoise.sources.store import Store
from ardoise.streaming.runner import start_foreach_batch

_LANDING_KEY_COLUMNS = {"ingest_date": "date", "file_key": "string"}
_PLACE_STATE_COLUMNS = (
    "nom",
    "international_phone_number",
    "adresse",
    "rating",
    "price_level",
)

LANDED_LISTINGS = Table(
    "landed_listings",
    {**_LANDING_KEY_COLUMNS, **LISTING_FIELDS, "page_id": "bigint", "n_seen": "bigint"},
    natural_key=tuple(_LANDING_KEY_COLUMNS),
    format="json",
    sections=INGEST_DATE_PARTITIONING,
)
LATEST_PLACES = Table(
    "latest_places",
    {
        "google_place_id": "string",
        **_LANDING_KEY_COLUMNS,
        **{name: ETAB.columns[name] for name in _PLACE_STATE_COLUMNS},
        "n_snapshots": "bigint",
        "first_date": "date",
    },
    natural_key=("google_place_id",),
    sections=hash_buckets("google_place_id"),
)
PAIRED_FILES = Table(
    "paired_files",
    {
        **_LANDING_KEY_COLUMNS,
        "state": "string",
        "listing": "struct<landed_at: timestamp_ntz, description: string>",
        "place": "struct<landed_at: timestamp_ntz, google_place_id: string>",
    },
    sections=INGEST_DATE_PARTITIONING,
)


def land_listings(
    pages_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest item and its occurrence count for each date and file key into `LANDED_LISTINGS`."""
    latest_item = max_by(struct(*LISTING_FIELDS, "page_id"), struct("page_id", "pos"))
    listings_df = (
        extract_items(pages_df)
        .groupBy(*_LANDING_KEY_COLUMNS)
        .agg(latest_item.alias("shown"), count("*").alias("n_seen"))
    )
    updates_df = listings_df.select(*_LANDING_KEY_COLUMNS, "shown.*", "n_seen")
    return start_foreach_batch(
        updates_df,
        store,
        "land_listings",
        lambda df: store.upsert(LANDED_LISTINGS, df),
        interval,
    )


def track_latest_places(
    place_files_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest snapshot of each place into `LATEST_PLACES`.

    Recency comes from the file path, so a late-arriving file cannot overwrite a newer snapshot.
    """
    sort_key = struct((-unix_date("ingest_date")).alias("days"), "file_key")
    places_df = (
        read_snapshots(place_files_df, _PLACE_STATE_COLUMNS)
        .groupBy("google_place_id")
        .agg(
            min_by(
                struct(*_LANDING_KEY_COLUMNS, *_PLACE_STATE_COLUMNS), sort_key
            ).alias("newest"),
            count("*").alias("n_snapshots"),
            F.min("ingest_date").alias("first_date"),
        )
    )
    updates_df = places_df.select(
        "google_place_id", "newest.*", "n_snapshots", "first_date"
    )
    return start_foreach_batch(
        updates_df,
        store,
        "latest_places",
        lambda df: store.upsert(LATEST_PLACES, df),
        interval,
    )


def pair_landed_files(
    listing_files_df: DataFrame,
    place_files_df: DataFrame,
    store: Store,
    max_gap_hours: int = 24,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `PAIRED_FILES`, pairing listings and snapshots that landed within `max_gap_hours` of each other.

    Spark's stream-stream outer join emits an unmatched record only after the watermark rules out a match.
    This stream writes it as unmatched immediately and replaces the row whenever the match arrives. The table
    itself stores the pending records, and only the date partitions in a micro-batch are reread.
    """
    listings_df = read_listings(listing_files_df, ["description"])
    listings_df = listings_df.select(
        *_LANDING_KEY_COLUMNS, struct("landed_at", "description").alias("listing")
    )
    places_df = read_snapshots(place_files_df, ())
    places_df = places_df.select(
        *_LANDING_KEY_COLUMNS, struct("landed_at", "google_place_id").alias("place")
    )

    def process_batch(batch_df: DataFrame) -> None:
        def merge_pairs(existing_df: DataFrame) -> DataFrame:
            grouped = (
                existing_df.drop("state")
                .unionByName(batch_df)
                .groupBy(*_LANDING_KEY_COLUMNS)
            )
            merged_df = grouped.agg(
                F.max("listing").alias("listing"), F.max("place").alias("place")
            )
            return merged_df.select(
                *_LANDING_KEY_COLUMNS, inline(_pairing_expr(max_gap_hours))
            ).dropna("all", subset=["listing", "place"])

        store.rewrite(PAIRED_FILES, batch_df.select(*_LANDING_KEY_COLUMNS), merge_pairs)

    return start_foreach_batch(
        listings_df.unionByName(places_df, allowMissingColumns=True),
        store,
        "pair_files",
        process_batch,
        interval,
    )


def _pairing_expr(max_gap_hours: int) -> Column:
    return expr(f"""
        CASE WHEN abs(listing.landed_at - place.landed_at) <= INTERVAL {max_gap_hours} HOURS
            THEN array(struct('paired' AS state, listing, place))
            ELSE array(struct('listing_only' AS state, listing, NULL AS place),
                       struct('place_only' AS state, NULL AS listing, place))
        END""")
