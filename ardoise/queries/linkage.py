"""Record linkage queries that match landed listings to stored establishments and to each other."""

from pyspark.sql import DataFrame, SparkSession

from ardoise.plans import linkage
from ardoise.schemas import ETAB, LISTING_FILES, PLACE_FILES
from ardoise.sources.tables import Tables


def link_listings_to_store(spark: SparkSession, folder: str) -> DataFrame:
    """Match each listing to stored establishments by phone, falling back to name within the same area."""
    tables = Tables(spark, folder)
    return linkage.link_to_store(
        linkage.get_latest_listings(tables[LISTING_FILES]), tables[ETAB]
    )


def approx_listing_links(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match listings to stored establishments on name and address."""
    tables = Tables(spark, folder)
    return linkage.fuzzy_match_listings(
        linkage.get_latest_listings(tables[LISTING_FILES]), tables[ETAB]
    )


def listing_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Group listings into businesses, owners and chains by shared phone numbers and places."""
    tables = Tables(spark, folder)
    return linkage.find_listing_networks(
        tables[LISTING_FILES], tables.spread(PLACE_FILES)
    )
