"""Text analysis for establishments: word frequency profiles, keyword extraction and similarity search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    lit,
    log,
    rint,
    transform,
)

from ardoise.functions.canonical import words
from ardoise.operators.expansion import explode_with_position
from ardoise.operators.joins import skew_aware_lookup
from ardoise.operators.rows import top_n_per_group
from ardoise.operators.similarity import find_most_similar_sets
from ardoise.plans.erasure import rebuild_derived, refresh_derived
from ardoise.plans.reports import true_flags
from ardoise.plans.reviews import remaining_reviews
from ardoise.plans.serving import filter_by_establishment
from ardoise.schemas import ESTABLISHMENT_LAYOUT, ETAB, REVIEWS, Table
from ardoise.session import get_shuffle_partitions
from ardoise.sources.scratch import materialize_unmerged, measure
from ardoise.sources.store import Store

PROFILES = Table(
    "profiles",
    {"id_etab": "bigint", "word": "string", "n": "bigint"},
    **ESTABLISHMENT_LAYOUT
)


def establishment_text() -> Column:
    """Concatenate an establishment's description and editorial summary."""
    return concat_ws(" ", "description", "editorial_summary_text")


def amenity_terms() -> Column:
    """Return an options row's true flags as terms, prefixed with "+" so they cannot collide with words."""
    return transform(true_flags(), lambda flag: concat(lit("+"), flag))


def count_words(
    etab: DataFrame, reviews: DataFrame, repartition: bool = False
) -> DataFrame:
    """Count the occurrences (`n`) of each `word` in an establishment's own text and its reviews.

    With `repartition`, texts are partitioned by establishment first. This shuffles far less data than exploded
    words would and co-locates each establishment's counts, but is unsuitable for skewed establishments.
    """
    texts = etab.select("id_etab", establishment_text().alias("text")).union(
        reviews.select("id_etab", "original_text")
    )
    texts = texts.dropna().withColumn("words", words("text"))
    ids = etab.select("id_etab")
    if repartition:
        # Use a shuffle hash join: each partition has far fewer ids to hash than counts to sort.
        texts = _repartition_by_establishment(texts)
        ids = ids.hint("shuffle_hash")
    return (
        explode_with_position(texts, "words", "word")
        .groupBy("id_etab", "word")
        .agg(count("*").alias("n"))
        .join(ids, "id_etab")
    )


def find_skewed_establishments(reviews: DataFrame) -> list[int]:
    """Return ids with more reviews than the average shuffle partition. There are always fewer of them than partitions."""
    review_counts = reviews.groupBy("id_etab").count().dropna()
    avg_partition_size = review_counts.agg(
        F.sum("count")
    ).scalar() / get_shuffle_partitions(reviews.sparkSession)
    return [
        row.id_etab
        for row in review_counts.where(col("count") > avg_partition_size).collect()
    ]


def build_profiles(store: Store) -> DataFrame:
    """Write and return the word profiles of all establishments."""
    rebuild_derived(store, PROFILES, count_words(store.read(ETAB), store.read(REVIEWS)))
    return store.read(PROFILES)


def refresh_profiles(store: Store) -> DataFrame:
    """Rebuild and return profiles only for establishments with a review deleted since the last build or refresh."""

    def rebuild(stale_ids: DataFrame) -> DataFrame:
        return count_words(
            filter_by_establishment(store.read(ETAB), stale_ids),
            filter_by_establishment(store.read(REVIEWS), stale_ids),
        )

    stale_ids = refresh_derived(store, PROFILES, rebuild)
    return filter_by_establishment(store.read(PROFILES), stale_ids)


def extract_keywords(
    etab: DataFrame, reviews: DataFrame, tombstones: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each establishment's top keywords by TF-IDF over its own text and non-erased reviews.

    For non-skewed establishments, word counts stay co-located until ranking, so only rare words and
    top-ranked words are shuffled.
    """

    def count_words_where(condition: Column, repartition: bool) -> DataFrame:
        return count_words(
            etab.where(condition),
            remaining_reviews(reviews.where(condition), tombstones),
            repartition,
        )

    is_skewed = col("id_etab").isin(find_skewed_establishments(reviews))
    term_freqs = materialize_unmerged(
        count_words_where(~is_skewed, repartition=True).union(
            count_words_where(is_skewed, repartition=False)
        )
    )
    totals = term_freqs.groupingSets([["word"], ["id_etab"]], "word", "id_etab").count()
    totals, metrics = measure(totals, described=count("id_etab"))
    doc_freqs = totals.where("word IS NOT NULL").select("word", "count")
    idf = log(metrics["described"] / col("count"))
    scored = skew_aware_lookup(term_freqs, doc_freqs, "word", "count").withColumn(
        "score", col("n") * idf
    )
    # Round scores to nine decimal places to ignore floating-point noise, then break ties by word.
    top_keywords = top_n_per_group(
        scored, ["id_etab"], [rint(col("score") * 1e9).desc(), "word"], limit
    )
    return top_keywords.select("id_etab", "rank", "word", "n", "score")


def find_similar_establishments(
    etab: DataFrame, options: DataFrame, limit: int = 5
) -> DataFrame:
    """For each establishment, return the most similar other establishments by shared words and amenities."""
    tokenized = etab.select(
        "id_etab", array_distinct(words(establishment_text())).alias("words")
    )
    features = tokenized.join(options, "id_etab", "left").select(
        col("id_etab").alias("id"), concat("words", amenity_terms()).alias("items")
    )
    return find_most_similar_sets(features, limit).selectExpr(
        "id AS id_etab", "other AS similar_id", "similarity"
    )


def _repartition_by_establishment(texts: DataFrame) -> DataFrame:
    """Repartition so that all of an establishment's `words` are in the same partition.

    Words are shuffled as a string, which is far smaller than an array. The partition count is explicit, because
    adaptive query execution would otherwise coalesce partitions based on that small size.
    """
    serialized = texts.select("id_etab", concat_ws(" ", "words").alias("line"))
    repartitioned = serialized.repartition(
        get_shuffle_partitions(texts.sparkSession), "id_etab"
    )
    return repartitioned.selectExpr("id_etab", "split(nullif(line, ''), ' ') AS words")
