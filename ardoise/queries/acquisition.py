"""Queries that turn fetched pages and provider responses into landed records and track quota usage."""

from pyspark.sql import DataFrame, SparkSession

from ardoise.plans import acquisition, pages, quota, refresh
from ardoise.schemas import (
    ETAB,
    LISTING_FIELDS,
    PLACE_DETAILS,
    PLACE_FILES,
    PLACE_SEARCHES,
    QUOTA_COUNTERS,
    RESULT_PAGES,
    SERVICE_CALLS,
)
from ardoise.sources.tables import Tables


def extract_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the name, address, phones and description of every business on the fetched result pages."""
    return _read_items(Tables(spark, folder)).select("page_id", "pos", *LISTING_FIELDS)


def extract_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the total page count that each fetched page reports for its search."""
    page_counts = pages.with_page_counts(Tables(spark, folder)[RESULT_PAGES])
    return page_counts.select("page_id", "has_counter", "n_pages")


def expand_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """List the URL of every result page to crawl, and whether it has been fetched."""
    return pages.build_page_urls(Tables(spark, folder)[RESULT_PAGES])


def pages_to_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """Find pages for which every fetch on a crawl day was empty, truncated or an interstitial page."""
    return pages.find_pages_to_refetch(Tables(spark, folder).spread(RESULT_PAGES))


def listing_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Report the businesses added, removed or changed between consecutive crawls of each search."""
    return pages.compute_listing_churn(_read_items(Tables(spark, folder)))


def validate_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each business's first provider candidate by phone, falling back to name."""
    tables = Tables(spark, folder)
    linked = acquisition.link_items(
        _read_items(tables), tables[PLACE_SEARCHES], tables[PLACE_DETAILS]
    )
    return linked.select("page_id", "pos", "place_id", "match_rule", "matched")


def recoverable_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find unmatched businesses that a lower-ranked candidate or a looser match rule would link without using quota."""
    tables = Tables(spark, folder)
    return acquisition.recoverable_matches(
        _read_items(tables), tables[PLACE_SEARCHES], tables[PLACE_DETAILS]
    )


def link_and_land(spark: SparkSession, folder: str) -> DataFrame:
    """Land every business and its validated place in the raw zone, and return the newly landed records."""
    tables = Tables(spark, folder)
    return refresh.acquire(tables, tables.raw_zone(spread=False)).records


def pending_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Report the records not yet landed for each crawl day, separately for listings and places."""
    tables = Tables(spark, folder)
    return acquisition.pending_landings(
        _read_items(tables), tables.raw_zone(spread=False)
    )


def acquisition_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the businesses seen, found, landed and stored per crawl day and search."""
    tables = Tables(spark, folder)
    return acquisition.acquisition_funnel(
        tables.spread(RESULT_PAGES),
        tables[PLACE_SEARCHES],
        tables.raw_zone(),
        tables[ETAB],
    )


def request_quota(spark: SparkSession, folder: str) -> DataFrame:
    """Admit or deny each provider request under its account's quota, and save the updated counters."""
    tables = Tables(spark, folder)
    requests = quota.union_provider_requests(
        tables[PLACE_SEARCHES], tables[PLACE_DETAILS]
    )
    return quota.apply_quota(requests, tables.store(QUOTA_COUNTERS))


def avoidable_provider_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Report the quota spent on failed and redundant calls per account and day."""
    tables = Tables(spark, folder)
    return quota.count_avoidable_calls(
        quota.union_provider_requests(tables[PLACE_SEARCHES], tables[PLACE_DETAILS])
    )


def budget_pending_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pending place lookup's request cost and the quota window in which it can complete."""
    tables = Tables(spark, folder)
    return quota.budget_lookups(
        _read_items(tables), tables[PLACE_SEARCHES], tables[PLACE_FILES]
    )


def schedule_place_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Queue all stored places for refetching, in batches that each fit one quota window."""
    tables = Tables(spark, folder)
    return quota.build_refresh_queue(
        tables[ETAB], tables.spread(PLACE_FILES), tables[SERVICE_CALLS]
    )


def _read_items(tables: Tables) -> DataFrame:
    return pages.extract_items(tables.spread(RESULT_PAGES))
