"""Incremental streaming load, which reads each place file once instead of rescanning all dates on every run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or
from pyspark.sql.streaming import StreamingQuery

from ardoise.plans.load import (
    INSERT_METRIC_TABLES,
    REJECTED_FILES,
    get_insert_counts,
    count_inserts_per_place,
    load_snapshots,
    parse_places,
    set_aside,
)
from ardoise.plans.serving import filter_by_establishment
from ardoise.schemas import DIRECTORY_TABLES, ETAB, LISTING_SOURCE, Table
from ardoise.session import run_concurrently, log_metrics
from ardoise.sources.documents import (
    filter_loadable,
    read_listings,
    rejected,
    with_file_key,
)
from ardoise.sources.store import Store, count_rows_by_partition
from ardoise.streaming.runner import start_foreach_batch

# One row per place in each micro-batch.
LOAD_LOG = Table(
    "load_log",
    {
        "id_etab": "bigint",
        "is_new": "boolean",
        **dict.fromkeys(INSERT_METRIC_TABLES, "bigint"),
    },
)


def start_load_stream(
    place_files_df: DataFrame,
    listing_files_df: DataFrame,
    store: Store,
    secret: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that loads place files, enriched with descriptions from the static `listing_files_df`.

    Each micro-batch is compared only against the existing child rows of the places it contains.
    """
    store.create(*DIRECTORY_TABLES)

    def read_child_rows(table: Table, ids_df: DataFrame) -> DataFrame:
        return filter_by_establishment(
            store.read(table, count_rows_by_partition(table, ids_df)), ids_df
        )

    def process_batch(batch_df: DataFrame) -> None:
        snapshots_df = filter_loadable(batch_df)
        # Filter listings by path first, so only those matching this batch's file keys are parsed.
        matched_files_df = with_file_key(listing_files_df, LISTING_SOURCE).join(
            snapshots_df, "file_key", "left_semi"
        )
        listings_df = read_listings(
            matched_files_df.select(*listing_files_df.columns), ["description"]
        )
        inserted, quarantined = run_concurrently(
            store.spark,
            [
                lambda: load_snapshots(
                    store, snapshots_df, listings_df, stored=read_child_rows
                ),
                lambda: set_aside(
                    store, rejected(batch_df).select(*REJECTED_FILES.columns)
                ),
            ],
        )
        store.append(
            LOAD_LOG, count_inserts_per_place(store.read(ETAB), snapshots_df, inserted)
        )
        log_metrics(
            "stream load",
            {**get_insert_counts(inserted), "set_aside": quarantined.count},
        )

    return start_foreach_batch(
        parse_places(place_files_df, secret), store, "load", process_batch, interval
    )


def summarize_inserts(store: Store) -> DataFrame:
    """Return each place processed by the stream, with its insert counts summed across all micro-batches."""
    sum_exprs = (F.sum(name).alias(name) for name in INSERT_METRIC_TABLES)
    totals_df = (
        store.read(LOAD_LOG)
        .groupBy("id_etab")
        .agg(bool_or("is_new").alias("is_new"), *sum_exprs)
    )
    enriched_df = totals_df.join(store.read(ETAB), "id_etab")
    return enriched_df.select(
        "google_place_id", "id_etab", "nom", "is_new", *INSERT_METRIC_TABLES
    )
