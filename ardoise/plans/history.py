"""Change history derived from dated snapshots, which the insert-only store does not capture."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from ardoise.operators.joins import lookup
from ardoise.plans.load import with_prices
from ardoise.plans.reviews import read_raw_reviews
from ardoise.schemas import ETAB, Table
from ardoise.sources.documents import ESTABLISHMENT_COLUMNS, newest, read_snapshots
from ardoise.sources.scratch import materialize

TRACKED_COLUMNS = ("nom", "international_phone_number", "rating", "price_level")
PLACE_HISTORY = Table(
    "place_history",
    {
        "google_place_id": "string",
        "version": "int",
        "valid_from": "date",
        "valid_to": "date",
        **{name: ETAB.columns[name] for name in TRACKED_COLUMNS},
    },
)


def build_place_history(place_files: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each place's tracked columns. `valid_to` is exclusive, and null if current."""
    # Deduplicate to one row per place and day to bound window partition size, even for a heavily skewed chain.
    daily = newest(
        read_snapshots(place_files, TRACKED_COLUMNS), "google_place_id", "ingest_date"
    )
    place_window = Window.partitionBy("google_place_id").orderBy("ingest_date")
    values = struct(*TRACKED_COLUMNS)
    changes = daily.withColumn(
        "unchanged", values.eqNullSafe(lag(values).over(place_window))
    ).where("NOT unchanged")
    return changes.select(
        "google_place_id",
        row_number().over(place_window).alias("version"),
        col("ingest_date").alias("valid_from"),
        lead("ingest_date").over(place_window).alias("valid_to"),
        *TRACKED_COLUMNS,
    )


def compute_store_drift(etab: DataFrame, place_files: DataFrame) -> DataFrame:
    """Compare stored rows with their latest snapshots and count unchanged, changed, gained and lost values per column."""
    compared_columns = [
        name for name in ETAB.values if name not in ("description", "google_place_id")
    ]
    snapshots = with_prices(
        newest(read_snapshots(place_files, ESTABLISHMENT_COLUMNS), "google_place_id")
    )
    latest_values = snapshots.select(
        "google_place_id", struct(*compared_columns).alias("newest")
    )

    def count_drift(name: str) -> Column:
        stored = col(name)
        latest = col(f"newest.{name}")
        return struct(
            lit(name).alias("column_name"),
            count_if(stored.eqNullSafe(latest)).alias("n_same"),
            count_if(stored != latest).alias("n_changed"),
            count_if(stored.isNull() & latest.isNotNull()).alias("n_gained"),
            count_if(stored.isNotNull() & latest.isNull()).alias("n_lost"),
        )

    totals = when(count("*") > 0, array(*map(count_drift, compared_columns)))
    return (
        lookup(etab, latest_values, "google_place_id")
        .agg(totals.alias("totals"))
        .select(inline("totals"))
    )


def build_review_history(place_files: DataFrame, secret: str) -> DataFrame:
    """Return the versions of each review, keyed by place and publish time, with the type of each change.

    The load stores a text edit as a new review and ignores rating edits; this report captures both. Snapshot rows
    are aggregated into versions first, so each window partition holds a review's edits without duplicates.
    """
    key_columns = ["google_place_id", "publish_time"]
    versions = (
        read_raw_reviews(place_files, secret)
        .where("publish_time IS NOT NULL")
        .groupBy(*key_columns, col("author").alias("review_key"), "rating")
        .agg(
            F.min("ingest_date").alias("first_seen"),
            F.max("ingest_date").alias("last_seen"),
        )
    )
    version_window = Window.partitionBy(*key_columns).orderBy(
        "first_seen", "review_key", "rating"
    )
    unbounded_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_key = lag("review_key").over(version_window)
    change_type = (
        when(previous_key.isNull(), "first")
        .when(previous_key != col("review_key"), "text")
        .otherwise("rating")
    )
    return versions.select(
        *key_columns,
        row_number().over(version_window).alias("version"),
        "review_key",
        "rating",
        "first_seen",
        "last_seen",
        count("*").over(unbounded_window).cast("int").alias("n_versions"),
        change_type.alias("change"),
    )


def build_place_links(place_files: DataFrame) -> DataFrame:
    """Return every (file key, place) pair, with the number of places per key and keys per place.

    A key with several places is ambiguous; its `preferred` place is the most frequent, with ties broken by recency.
    """
    links = materialize(
        read_snapshots(place_files, ())
        .groupBy("file_key", "google_place_id")
        .agg(count("*").alias("n_snapshots"), F.max("ingest_date").alias("last_date"))
    )
    # A key has at most one place per day, so a window is safe. Keys per place are unbounded, so aggregate those.
    key_window = Window.partitionBy("file_key")
    rank_window = key_window.orderBy(desc("n_snapshots"), desc("last_date"))
    key_counts = links.groupBy("google_place_id").agg(count("*").alias("keys_of_place"))
    return lookup(links, key_counts, "google_place_id").select(
        *links.columns,
        count("*").over(key_window).alias("places_of_key"),
        "keys_of_place",
        (row_number().over(rank_window) == 1).alias("preferred"),
    )
