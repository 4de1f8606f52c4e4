"""Rotate the review key secret without invalidating existing tombstones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from ardoise.functions.canonical import review_key
from ardoise.operators.joins import lookup
from ardoise.plans.erasure import clear_requests
from ardoise.plans.maintenance import replace_together
from ardoise.plans.reviews import clear_reviews
from ardoise.schemas import REVIEWS, TOMBSTONE, Table
from ardoise.sources.store import Store

KEY_ROTATION = Table(
    "key_rotation",
    {
        "old_key": "string",
        "new_key": "string",
        "n_reviews": "bigint",
        "blocked": "boolean",
    },
)


def rotate_keys(
    store: Store,
    place_files: DataFrame,
    calls: DataFrame,
    old_secret: str,
    new_secret: str,
) -> DataFrame:
    """Atomically rekey reviews and tombstones with a new secret, and return the old-to-new key mapping.

    A key can be recomputed only if its plaintext author and text are still in the raw zone or in an erasure
    request. Other keys keep their old value and have a null `new_key`.
    """
    plaintext = clear_reviews(place_files).unionByName(
        clear_requests(calls).drop("call_id")
    )
    key_pairs = plaintext.select(
        review_key("author", "text", old_secret).alias("old_key"),
        review_key("author", "text", new_secret).alias("new_key"),
    )
    reviews = store.read(REVIEWS)
    tombstones = store.read(TOMBSTONE)
    review_counts = (
        reviews.groupBy(col("author").alias("old_key"))
        .agg(count("*").alias("n_reviews"))
        .dropna()
    )
    keys = (
        review_counts.join(
            tombstones.selectExpr("review_key AS old_key", "true AS blocked"),
            "old_key",
            "full",
        )
        .join(key_pairs.distinct(), "old_key", "left")
        .fillna({"n_reviews": 0, "blocked": False})
    )
    with store.transaction():
        key_mapping = store.replace(KEY_ROTATION, keys).rows

        def rekey(df: DataFrame, column: str) -> DataFrame:
            mapped = lookup(
                df,
                key_mapping.selectExpr(f"old_key AS {column}", "new_key"),
                column,
                "left",
            )
            return mapped.withColumn(column, coalesce("new_key", column))

        # Deduplicate, since a review may already have a tombstone under each secret.
        new_tombstones = (
            rekey(tombstones, "review_key")
            .groupBy("review_key")
            .agg(F.min("created_at").alias("created_at"))
        )
        replace_together(
            store, {REVIEWS: rekey(reviews, "author"), TOMBSTONE: new_tombstones}
        )
    return key_mapping
