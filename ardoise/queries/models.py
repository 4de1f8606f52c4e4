"""Queries that train and save each model, then run batch inference on all rows."""

from pyspark.sql import DataFrame, SparkSession

from ardoise.learning import embeddings, matches, ratings, search_index, traits
from ardoise.plans.erasure import erase_reviews
from ardoise.plans.linkage import get_latest_listings
from ardoise.queries import keyed
from ardoise.schemas import (
    ETAB,
    LISTING_FILES,
    OPTIONS,
    PLACE_SEARCHES,
    REVIEWS,
    SEARCH_CALLS,
    SERVICE_CALLS,
    TOMBSTONE,
)
from ardoise.sources.tables import Tables


def learned_rating_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing establishment ratings from reviews, prices and amenities."""
    tables = Tables(spark, folder)
    examples = ratings.build_establishment_examples(
        tables[ETAB], tables[OPTIONS], tables[REVIEWS]
    )
    scored = ratings.RATING_FILL.train(examples, tables.store())
    return scored.selectExpr(
        "id_etab", "split", "predicted", "coalesce(label, predicted) AS filled_rating"
    )


def learned_review_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Predict star ratings from review text in any language, excluding erased reviews from training."""
    tables = Tables(spark, folder)
    examples = ratings.build_review_examples(tables.spread(REVIEWS), tables[TOMBSTONE])
    return ratings.REVIEW_STARS.train(examples, tables.store()).select(
        "id_review", "split", "predicted"
    )


def learned_amenity_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of each amenity per establishment, mainly to impute unknown flags."""
    tables = Tables(spark, folder)
    scored = traits.AMENITY_FILL.train(
        traits.build_amenity_examples(tables.spread(ETAB), tables[OPTIONS]),
        tables.store(),
    )
    return scored.selectExpr(
        "id_etab", "amenity", "known", "split", "predicted AS probability"
    )


def learned_price_level(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each establishment's price level from its name, description and amenities."""
    tables = Tables(spark, folder)
    scored = traits.PRICE_LEVEL.train(
        traits.build_price_level_examples(tables[ETAB], tables[OPTIONS]), tables.store()
    )
    return scored.selectExpr(
        "id_etab", "label AS price_level", "split", "predicted AS predicted_level"
    )


def learned_match_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each listing's stored search candidates by name and address."""
    tables = Tables(spark, folder)
    listings = get_latest_listings(tables[LISTING_FILES])
    examples = matches.build_candidate_examples(
        listings, tables[PLACE_SEARCHES], tables[ETAB]
    )
    scored = matches.MATCH_SCORES.train(examples, tables.store())
    return scored.selectExpr(
        "file_key", "id_etab", "phones_agree", "split", "predicted AS score"
    )


def cuisine_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster establishments into ten segments based on their descriptive text."""
    tables = Tables(spark, folder)
    scored = traits.CUISINE_SEGMENTS.train(
        traits.build_segment_examples(tables[ETAB]), tables.store()
    )
    return scored.selectExpr("id_etab", "n_words", "predicted AS segment")


def embed_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and store one embedding per establishment from its text fields and non-erased reviews."""
    return embeddings.build_vectors(
        Tables(spark, folder).store(ETAB, OPTIONS, REVIEWS, TOMBSTONE)
    )


@keyed
def refresh_embeddings_after_erasure(
    spark: SparkSession, folder: str, secret: str
) -> DataFrame:
    """Store all embeddings, apply review erasures, then refresh and return the affected embeddings."""
    tables = Tables(spark, folder)
    store = tables.store(ETAB, OPTIONS, REVIEWS, TOMBSTONE)
    embeddings.build_vectors(store)
    erase_reviews(tables[SERVICE_CALLS], store, secret)
    return embeddings.refresh_vectors(store)


def search_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Index all establishment text and return the top ten results for each free-text search."""
    tables = Tables(spark, folder)
    store = tables.store(ETAB, REVIEWS, TOMBSTONE)
    search_index.build_index(store)
    return search_index.answer_searches(tables[SEARCH_CALLS], store)
