"""Erasure audits: residual data, keys shared by multiple reviews, and fuzzy matches for misquoted requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    size,
    sort_array,
    when,
)

from ardoise.functions.canonical import canonical, review_key
from ardoise.operators.joins import lookup
from ardoise.operators.matching import find_fuzzy_matches
from ardoise.operators.rows import keep_first
from ardoise.plans.erasure import (
    clear_requests,
    keyed_erase_calls,
    requested_keys,
    reviews_per_key,
)
from ardoise.plans.reviews import clear_reviews, pseudonymize
from ardoise.sources.documents import read_snapshots
from ardoise.sources.scratch import materialize

# Canonicalized placeholder names that don't identify a specific author.
ANONYMOUS_AUTHORS = ("", "un visiteur")


def audit_erasures(
    tombstone: DataFrame,
    calls: DataFrame,
    reviews: DataFrame,
    place_files: DataFrame,
    secret: str,
) -> DataFrame:
    """Report whether each tombstoned or requested key is blocked, and where its review is still stored."""
    requests = requested_keys(keyed_erase_calls(calls, secret).distinct()).drop(
        "requested_at"
    )
    keys = materialize(
        tombstone.selectExpr("review_key", "true AS blocked").join(
            requests, "review_key", "full"
        )
    )
    snapshots = pseudonymize(read_snapshots(place_files, ["reviews"]), secret)
    raw_keys = snapshots.select(
        "ingest_date", explode(array_distinct("reviews.author")).alias("review_key")
    )
    raw_zone_stats = (
        lookup(raw_keys, keys, "review_key", "left_semi")
        .groupBy("review_key")
        .agg(
            count("*").alias("n_raw_files"), F.max("ingest_date").alias("last_raw_date")
        )
    )
    state = (
        when(col("n_stored") > 0, "stored")
        .when(col("n_raw_files") > 0, "raw_only")
        .otherwise("absent")
    )
    return (
        keys.join(reviews_per_key(reviews, keys, "n_stored"), "review_key", "left")
        .join(raw_zone_stats, "review_key", "left")
        .fillna({"blocked": False, "n_requests": 0, "n_stored": 0, "n_raw_files": 0})
        .withColumn("state", state)
    )


def find_shared_review_keys(reviews: DataFrame) -> DataFrame:
    """Return review keys shared by multiple establishments, for which one erasure deletes several reviews."""
    return (
        reviews.dropna(subset=["author", "id_etab"])
        .groupBy(col("author").alias("review_key"))
        .agg(
            sort_array(collect_set("id_etab")).alias("establishment_ids"),
            count("*").alias("n_rows"),
            count_distinct("publish_time").alias("n_times"),
        )
        .withColumn("n_establishments", size("establishment_ids").cast("bigint"))
        .where("n_establishments > 1")
        .select(
            "review_key", "n_establishments", "establishment_ids", "n_rows", "n_times"
        )
    )


def find_near_miss_erasures(
    calls: DataFrame, place_files: DataFrame, secret: str
) -> DataFrame:
    """Return the key and edit distance of the closest review by the same author for each erasure request.

    A review matches if the edit distance is at most 10% of the longer text's length. No data is erased.
    """
    # Intermediate tables are persisted, so authors are identified only by a keyed hash (`writer`).
    author_hash = review_key("author", lit(""), secret).alias("writer")
    text = canonical("text").alias("text")
    requests = clear_requests(calls).select(
        "call_id", canonical("author").alias("name"), author_hash, text
    )
    attributed_requests = requests.withColumn(
        "writer", when(~col("name").isin(*ANONYMOUS_AUTHORS), col("writer"))
    )
    request_texts = materialize(attributed_requests.drop("name").distinct())

    reviews = clear_reviews(place_files).select("*", author_hash)
    requester_reviews = lookup(
        reviews, request_texts.select("writer").distinct(), "writer", "left_semi"
    )
    candidates = materialize(
        requester_reviews.select(
            "writer", text, review_key("author", "text", secret).alias("key")
        ).distinct()
    )

    join_keys = ["writer", "text"]
    unmatched = (
        request_texts.select(*join_keys)
        .dropna()
        .distinct()
        .join(candidates, join_keys, "left_anti")
    )
    fuzzy_matches = keep_first(
        find_fuzzy_matches(unmatched, candidates, "writer", ratio=10),
        join_keys,
        ["distance", "key"],
    )
    matches = candidates.withColumn("distance", lit(0)).unionByName(fuzzy_matches)
    return lookup(request_texts, matches, join_keys, "left").selectExpr(
        "call_id", "key AS review_key", "distance"
    )
