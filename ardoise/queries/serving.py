"""Queries that build responses to the service's read calls."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ardoise.plans import hours, serving
from ardoise.schemas import (
    ETAB,
    LOADED_TABLES,
    OPTIONS,
    PERIODS,
    REVIEWS,
    SERVICE_CALLS,
)
from ardoise.session import run_concurrently, log_metrics
from ardoise.sources.tables import Tables


def serve_establishment_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return a page of establishments per list call. Calls with a negative offset or limit are rejected and counted."""
    tables = Tables(spark, folder)
    calls = tables[SERVICE_CALLS]
    steps = (
        partial(serving.answer_list_calls, calls, tables[ETAB]),
        serving.parse_list_calls(calls).where("NOT valid").count,
    )
    pages, rejected_count = run_concurrently(spark, steps)
    log_metrics("list calls", {"rejected": rejected_count})
    return pages


def establishment_with_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the establishment and its amenities for each detail call. Calls for unknown ids are counted."""
    tables = Tables(spark, folder)
    calls, etab = tables[SERVICE_CALLS], tables[ETAB]
    log_metrics(
        "detail calls",
        {"not_found": serving.find_unknown_detail_calls(calls, etab).count()},
    )
    return serving.answer_detail_calls(calls, etab, tables[OPTIONS])


def serve_opening_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the establishment's stored opening periods for each hours call."""
    tables = Tables(spark, folder)
    return serving.answer_hours_calls(tables[SERVICE_CALLS], tables[PERIODS])


def serve_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored reviews of each establishment requested in a review call."""
    tables = Tables(spark, folder)
    return serving.answer_review_calls(tables[SERVICE_CALLS], tables[REVIEWS])


def establishment_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build one nested document per establishment with its amenities, reviews and opening periods."""
    tables = Tables(spark, folder)
    return serving.build_establishment_documents(
        *(tables[table] for table in LOADED_TABLES)
    )


def open_at_call_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether the establishment was open at each hours call, and the time until it next opened or closed."""
    tables = Tables(spark, folder)
    return hours.check_open_at_call_time(tables[SERVICE_CALLS], tables[PERIODS])


def approx_most_requested(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the twenty most requested establishments per week."""
    return serving.get_most_requested(Tables(spark, folder)[SERVICE_CALLS])
