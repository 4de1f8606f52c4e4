"""Data quality checks, cleanup and repair queries for the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from ardoise.operators.rows import union_all
from ardoise.plans import duplicates, integrity, maintenance
from ardoise.plans.reports import with_child_counts, with_flag_count
from ardoise.schemas import (
    DIRECTORY_TABLES,
    ETAB,
    LOADED_TABLES,
    OPTIONS,
    PERIODS,
    PLACE_FILES,
    REVIEWS,
)
from ardoise.sources.tables import Tables


def clean_store(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing ratings with the mean and null flags with false, and return both tables joined."""
    tables = Tables(spark, folder)
    store = tables.store(ETAB, OPTIONS)
    maintenance.clean_store(store)
    missing_indicators = tables[ETAB].selectExpr(
        "id_etab", "nanvl(rating, NULL) IS NULL AS rating_was_missing"
    )
    ratings = (
        store.read(ETAB).select("id_etab", "rating").join(missing_indicators, "id_etab")
    )
    return ratings.join(store.read(OPTIONS), "id_etab", "full").fillna(
        {"rating_was_missing": False}
    )


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each key and length constraint, and write the keys of the violating rows."""
    return integrity.check_constraints(Tables(spark, folder).store(*DIRECTORY_TABLES))


def repair_store(spark: SparkSession, folder: str) -> DataFrame:
    """Delete establishments without a place id, orphan rows and duplicates, and list the deleted rows."""
    return integrity.repair_store(Tables(spark, folder).store(*LOADED_TABLES))


def cascade_delete_closed(spark: SparkSession, folder: str) -> DataFrame:
    """Delete permanently closed establishments and their child rows, and list the remaining rows."""
    tables = Tables(spark, folder)
    store = tables.store(*LOADED_TABLES)
    maintenance.delete_closed(store, tables.spread(PLACE_FILES))
    return union_all(
        store.read(table).selectExpr(
            f"'{table.name}' AS table_name", f"{table.id} AS row_id", "id_etab"
        )
        for table in LOADED_TABLES
    )


def upsert_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest snapshots into the establishments table, and return each row with its merge action."""
    tables = Tables(spark, folder)
    merged = maintenance.upsert_establishments(tables.store(ETAB), tables.raw_zone())
    other_columns = (name for name in ETAB.columns if name != "google_place_id")
    return merged.select("stored_id", "google_place_id", *other_columns, "action")


def replace_opening_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each place's stored hours with its latest ones, and return each period with the action taken."""
    tables = Tables(spark, folder)
    return maintenance.replace_opening_hours(
        tables.store(ETAB, PERIODS), tables.spread(PLACE_FILES)
    )


def duplicate_establishment_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group stored establishments into connected components by shared place id, phone or website."""
    return duplicates.find_duplicate_groups(Tables(spark, folder)[ETAB])


def merge_duplicate_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each group of duplicates into one establishment, and summarize the surviving records."""
    store = Tables(spark, folder).store(*LOADED_TABLES)
    merged_ids = duplicates.merge_duplicates(store)
    children = {
        "n_merged": merged_ids,
        "n_reviews": store.read(REVIEWS),
        "n_periods": store.read(PERIODS),
    }
    survivors = with_flag_count(
        with_child_counts(store.read(ETAB), children), store.read(OPTIONS)
    )
    summary_columns = [
        "nom",
        "international_phone_number",
        "website_uri",
        "description",
        "n_true_flags",
    ]
    return survivors.select(
        "id_etab", "n_merged", *summary_columns, "n_reviews", "n_periods"
    )
