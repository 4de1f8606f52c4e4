"""Transformations for raw and stored reviews, including the single step that pseudonymises authors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, when

from ardoise.functions.canonical import review_keys
from ardoise.operators.expansion import explode_with_position
from ardoise.operators.joins import lookup
from ardoise.operators.rows import keep_first
from ardoise.schemas import REVIEWS
from ardoise.sources.documents import newest_first, read_snapshots

# Deduplication key for reviews in the raw zone.
RAW_REVIEW_KEY = ["google_place_id", "author", "publish_time"]


def stars(rating_column: str = "rating") -> Column:
    """Return the rating if it is between 1 and 5, otherwise null. NaN is treated as out of range."""
    return when(col(rating_column).between(1, 5), col(rating_column))


def pseudonymize(snapshots: DataFrame, secret: str) -> DataFrame:
    """In each element of `reviews`, replace the plaintext `author_name` with the review key, named `author`."""
    fields = (
        col(f"reviews.{name}")
        for name in ("language_code", "text", "publish_time", "rating", "relative_time")
    )
    with_keys = snapshots.withColumn(
        "author", review_keys("reviews.author_name", "reviews.text", secret)
    )
    return with_keys.withColumn("reviews", arrays_zip(*fields, "author")).drop("author")


def flatten_reviews(snapshots: DataFrame) -> DataFrame:
    """Explode pseudonymised snapshots into one row per review, with the stored table's columns and a 1-based `pos`."""
    return explode_with_position(snapshots, "reviews", "review").selectExpr(
        "file_path",
        "ingest_date",
        "file_key",
        "pos",
        "google_place_id",
        "review.language_code AS original_language_code",
        "review.text AS original_text",
        "review.publish_time",
        "review.rating",
        "review.relative_time AS relative_publish_time_description",
        "review.author",
    )


def clear_reviews(place_files: DataFrame) -> DataFrame:
    """Return the plaintext `author` and `text` of every review in the raw zone. The result must never be written."""
    reviews = explode_with_position(
        read_snapshots(place_files, ["reviews"]), "reviews", "review"
    )
    return reviews.selectExpr("review.author_name AS author", "review.text")


def read_raw_reviews(place_files: DataFrame, secret: str) -> DataFrame:
    """Read and pseudonymise all reviews in the raw zone, without deduplicating them."""
    return flatten_reviews(
        pseudonymize(read_snapshots(place_files, ["reviews"]), secret)
    )


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews, keeping the first occurrence in the latest snapshot that contains each one."""
    return keep_first(reviews, RAW_REVIEW_KEY, [*newest_first(), "pos"])


def exclude_tombstoned(reviews: DataFrame, tombstone: DataFrame) -> DataFrame:
    """Drop reviews whose key is tombstoned. Reviews with a null key are kept."""
    return lookup(
        reviews, tombstone.selectExpr("review_key AS author"), "author", "left_anti"
    )


def remaining_reviews(reviews: DataFrame, tombstone: DataFrame) -> DataFrame:
    """Deduplicate stored reviews by natural key, keeping the lowest `id_review`, and drop tombstoned ones."""
    return exclude_tombstoned(
        keep_first(reviews, REVIEWS.natural_key, ["id_review"]), tombstone
    )
