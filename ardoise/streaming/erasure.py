"""Streaming erasure, and live review metrics that account for erased reviews.

Requests and reviews are pseudonymized into keys before they reach a shuffle, the streaming state or a table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from ardoise.operators.joins import anti_join, lookup
from ardoise.plans.erasure import (
    DELETIONS,
    delete_reviews,
    keyed_erase_calls,
    old_copies,
    requested_keys,
    reviews_per_key,
)
from ardoise.plans.reviews import (
    RAW_REVIEW_KEY,
    flatten_reviews,
    get_latest_reviews,
    pseudonymize,
    stars,
)
from ardoise.schemas import REVIEWS, TOMBSTONE, Table, hash_buckets
from ardoise.session import run_concurrently, log_metrics
from ardoise.sources.documents import read_snapshots
from ardoise.sources.scratch import materialize
from ardoise.sources.store import Store, count_rows_by_partition
from ardoise.streaming.runner import start_foreach_batch

# One row per micro-batch and requested key; `first_blocked` marks the batch that created the key's tombstone.
ERASE_LOG = Table(
    "erase_log",
    {
        "review_key": "string",
        "n_requests": "bigint",
        "requested_at": "timestamp_ntz",
        "first_blocked": "boolean",
    },
)
REQUESTED_KEYS = Table("requested_keys", {"author": "string"})
# Index from review key to places, so a request can find the affected places without scanning all reviews.
PLACES_BY_REVIEW_KEY = Table(
    "places_of_keys",
    {"author": "string", "google_place_id": "string"},
    sections=hash_buckets("author"),
)
SEEN_REVIEWS = Table(
    "seen_reviews",
    {
        **dict.fromkeys(RAW_REVIEW_KEY, "string"),
        "rating": "double",
        "ingest_date": "date",
        "file_key": "string",
        "pos": "int",
    },
    sections=hash_buckets("google_place_id"),
)
LIVE_RATINGS = Table(
    "live_ratings",
    {
        "google_place_id": "string",
        "n_live": "bigint",
        "n_erased": "bigint",
        "mean_rating": "double",
    },
    sections=hash_buckets("google_place_id"),
)


def start_erasure_stream(
    calls_df: DataFrame, store: Store, secret: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that tombstones the keys in each micro-batch of erasure requests, then deletes their reviews.

    A tombstone created by this stream takes the timestamp of its earliest request, even if that request arrives late.
    After each micro-batch, `old_copies` reports whether the erasures are complete.
    """

    def process_batch(batch_df: DataFrame) -> None:
        tombstones_df = store.read(TOMBSTONE)
        blocked_keys_df = tombstones_df.select(
            "review_key", lit(False).alias("first_blocked")
        )
        requests_df = (
            requested_keys(batch_df)
            .join(blocked_keys_df, "review_key", "left")
            .fillna({"first_blocked": True})
        )
        requests_df = store.append(ERASE_LOG, requests_df).rows
        earliest_requests_df = (
            requests_df.join(
                store.read(ERASE_LOG).where("first_blocked"), "review_key", "left_semi"
            )
            .join(tombstones_df, "review_key", "left")
            .where("created_at IS NULL OR requested_at < created_at")
        )
        store.upsert(
            TOMBSTONE,
            earliest_requests_df.selectExpr("review_key", "requested_at AS created_at"),
        )
        missing_key_df = batch_df.where("review_key IS NULL")
        erasure, rejected_count = run_concurrently(
            store.spark,
            [lambda: delete_reviews(store, requests_df), missing_key_df.count],
        )
        log_metrics("stream erase", {**erasure.counts, "rejected": rejected_count})

    deduplicated_df = keyed_erase_calls(calls_df, secret).dropDuplicates(["call_id"])
    return start_foreach_batch(
        deduplicated_df,
        store,
        "erase",
        process_batch,
        interval,
        lambda: log_metrics("stream erase", old_copies(store)),
    )


def summarize_erasures(store: Store) -> DataFrame:
    """Return each tombstone with its counts of streamed requests, deleted reviews and remaining reviews."""
    tombstones_df = store.read(TOMBSTONE)
    request_counts_df, deleted_counts_df = (
        store.read(table).groupBy("review_key").agg(F.sum(name).alias(name))
        for table, name in ((ERASE_LOG, "n_requests"), (DELETIONS, "n_deleted"))
    )
    return (
        tombstones_df.join(request_counts_df, "review_key", "left")
        .join(deleted_counts_df, "review_key", "left")
        .join(
            reviews_per_key(store.read(REVIEWS), tombstones_df, "n_left"),
            "review_key",
            "left",
        )
        .fillna(0)
    )


def track_live_ratings(
    place_files_df: DataFrame,
    calls_df: DataFrame,
    store: Store,
    secret: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains `LIVE_RATINGS`, whether a review or its erasure request arrives first.

    Each micro-batch recomputes only the places it contains and the places with a review it erases.
    """
    snapshots_df = pseudonymize(read_snapshots(place_files_df, ["reviews"]), secret)
    events_df = snapshots_df.unionByName(
        keyed_erase_calls(calls_df, secret), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame) -> None:
        def read_partitions(table: Table, keys_df: DataFrame) -> DataFrame:
            return store.read(table, count_rows_by_partition(table, keys_df))

        reviews_df = flatten_reviews(batch_df).select(*SEEN_REVIEWS.columns)
        index_df = reviews_df.select(*PLACES_BY_REVIEW_KEY.columns).distinct()
        erasure_keys = batch_df.selectExpr("review_key AS author").dropna().distinct()
        *_, erasure_keys = run_concurrently(
            store.spark,
            [
                lambda: store.rewrite(
                    SEEN_REVIEWS,
                    reviews_df.select(*RAW_REVIEW_KEY),
                    lambda existing_df: get_latest_reviews(
                        existing_df.union(reviews_df)
                    ),
                ),
                lambda: store.append(
                    PLACES_BY_REVIEW_KEY,
                    anti_join(
                        index_df, read_partitions(PLACES_BY_REVIEW_KEY, index_df)
                    ),
                ),
                lambda: store.append(
                    REQUESTED_KEYS,
                    erasure_keys.join(
                        store.read(REQUESTED_KEYS), "author", "left_anti"
                    ),
                ),
            ],
        )
        erasure_places_df = lookup(
            read_partitions(PLACES_BY_REVIEW_KEY, erasure_keys.rows),
            erasure_keys.rows,
            "author",
            "left_semi",
        )
        affected_places_df = materialize(
            batch_df.select("google_place_id")
            .dropna()
            .union(erasure_places_df.drop("author"))
            .distinct()
        )
        seen_reviews_df = read_partitions(SEEN_REVIEWS, affected_places_df)
        erased_keys_df = store.read(REQUESTED_KEYS).union(
            store.read(TOMBSTONE).select("review_key")
        )
        store.upsert(
            LIVE_RATINGS,
            _compute_live_ratings(affected_places_df, seen_reviews_df, erased_keys_df),
            affected_places_df,
        )

    return start_foreach_batch(
        events_df, store, "live_ratings", process_batch, interval
    )


def _compute_live_ratings(
    places_df: DataFrame, reviews_df: DataFrame, erased_keys_df: DataFrame
) -> DataFrame:
    is_live = col("erased").isNull()
    place_reviews_df = lookup(reviews_df, places_df, "google_place_id", "left_semi")
    metrics_df = (
        lookup(
            place_reviews_df,
            erased_keys_df.distinct().withColumn("erased", lit(True)),
            "author",
            "left",
        )
        .groupBy("google_place_id")
        .agg(
            count_if(is_live).alias("n_live"),
            count("erased").alias("n_erased"),
            avg(when(is_live, stars())).alias("mean_rating"),
        )
    )
    return places_df.join(metrics_df, "google_place_id", "left").fillna(
        0, subset=["n_live", "n_erased"]
    )
