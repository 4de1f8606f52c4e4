"""Reports on the stored directory: completeness, ratings, amenities, opening hours, geography and keywords."""

from pyspark.sql import DataFrame, SparkSession

from ardoise.plans import geography, hours, profiles, reports
from ardoise.schemas import (
    ETAB,
    LOADED_TABLES,
    OPTIONS,
    PERIODS,
    REVIEWS,
    TOMBSTONE,
    Table,
)
from ardoise.sources.tables import Tables


def store_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count the establishments that have each kind of data, per area and overall."""
    return reports.compute_completeness(*_read_tables(spark, folder, *LOADED_TABLES))


def review_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate reviews per establishment, with the mean review rating alongside the provider's rating."""
    return reports.review_summary(
        *_read_tables(spark, folder, ETAB, REVIEWS, TOMBSTONE)
    )


def monthly_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute review count and mean rating per establishment and month, with a trailing twelve-month mean."""
    return reports.compute_monthly_rating_trend(
        *_read_tables(spark, folder, REVIEWS, TOMBSTONE)
    )


def top_rated_per_area(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten top-rated establishments per area and amenity."""
    return reports.top_rated_per_area(
        *_read_tables(spark, folder, ETAB, OPTIONS, REVIEWS)
    )


def amenity_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Count true, false and unknown values of each amenity by area and price level, with all subtotals."""
    return reports.compute_amenity_facets(*_read_tables(spark, folder, ETAB, OPTIONS))


def approx_rating_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate rating and price quantiles per price level."""
    return reports.compute_rating_price_quantiles(*_read_tables(spark, folder, ETAB))


def daily_open_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each establishment's effective open minutes for each day of the week."""
    return hours.compute_daily_open_minutes(*_read_tables(spark, folder, ETAB, PERIODS))


def nearest_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Find each establishment's five nearest neighbours within 500 metres."""
    return geography.nearest_establishments(*_read_tables(spark, folder, ETAB))


def dining_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster establishments into districts by spatial density."""
    return geography.cluster_dining_districts(*_read_tables(spark, folder, ETAB))


def establishment_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the ten most distinctive keywords from each establishment's description and reviews."""
    return profiles.extract_keywords(
        *_read_tables(spark, folder, ETAB, REVIEWS, TOMBSTONE)
    )


def similar_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """For each establishment, find the five most similar ones by description and amenities."""
    return profiles.find_similar_establishments(
        *_read_tables(spark, folder, ETAB, OPTIONS)
    )


def _read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    return [Tables(spark, folder)[table] for table in tables]
