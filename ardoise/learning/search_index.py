"""Batch full-text search over all establishment text, for a whole query log at once.

Ranking uses BM25 (Robertson and Zaragoza, 2009), and results are identical to scoring every establishment.
Each word has a *champion list* of the establishments where its weight is highest. These give each query an initial
threshold (`floor`), a lower bound on its last result's score. `operators.ranking` finds the top matches that reach it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    avg,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    log1p,
    md5,
    unhex,
    when,
)

from ardoise.functions.canonical import words
from ardoise.operators.joins import lookup
from ardoise.operators.ranking import find_top_matches
from ardoise.operators.rows import top_n_per_group
from ardoise.plans.profiles import count_words
from ardoise.plans.reviews import exclude_tombstoned
from ardoise.schemas import ETAB, REVIEWS, TOMBSTONE, Table
from ardoise.session import Counts, run_concurrently, log_metrics
from ardoise.sources.scratch import (
    materialize,
    measure,
    scratch_scope,
    shuffles_released,
)
from ardoise.sources.store import Store

POSTINGS = Table(
    "search_postings", {"word": "string", "id_etab": "bigint", "weight": "bigint"}
)
CHAMPIONS = Table("search_champions", POSTINGS.columns)
# The establishments with the most text, used as fallback results when a query has too few matches.
STANDBYS = Table("search_standbys", {"id_etab": "bigint"})

MAX_RESULTS = 10
# Queries with a limit up to this size start with a pruning threshold, which saves work without changing the matches.
CHAMPIONS_PER_WORD = 100
# BM25's k1 and b. Both are low, so matching all query terms matters more than term frequency or document length.
SATURATION, LENGTH_PENALTY = 0.5, 0.3
# Weights are fixed-point integers (millionths), so their sum does not depend on summation order.
WEIGHT_SCALE = 1_000_000


def build_index(store: Store) -> Counts:
    """Index each establishment's name, address, descriptions and non-erased reviews. Rerun after an erasure."""
    documents = store.read(ETAB).withColumn(
        "description", concat_ws(" ", "nom", "adresse", "description")
    )
    with scratch_scope(), shuffles_released(store.spark), store.transaction():
        reviews = materialize(
            exclude_tombstoned(store.read(REVIEWS), store.read(TOMBSTONE)).select(
                "id_etab", "original_text"
            )
        )
        counts = materialize(count_words(documents, reviews))
        lengths, stats = measure(
            counts.groupBy("id_etab").agg(F.sum("n").alias("length")),
            indexed=count("*"),
            mean=avg("length"),
        )
        idf = log1p((stats["indexed"] - col("count") + 0.5) / (col("count") + 0.5))
        length_norm = SATURATION * (
            1 - LENGTH_PENALTY + LENGTH_PENALTY * col("length") / (stats["mean"] or 1)
        )
        weight = ceil(
            WEIGHT_SCALE * idf * col("n") * (1 + SATURATION) / (col("n") + length_norm)
        )
        term_stats = lookup(
            counts.join(lengths, "id_etab"), counts.groupBy("word").count(), "word"
        )
        postings = store.replace(POSTINGS, term_stats.withColumn("weight", weight))
        champions = top_n_per_group(
            postings.rows, ["word"], [desc("weight"), "id_etab"], CHAMPIONS_PER_WORD
        )
        fallbacks = lengths.orderBy(desc("length"), "id_etab").limit(CHAMPIONS_PER_WORD)
        writes = [
            lambda: store.replace(CHAMPIONS, champions),
            lambda: store.replace(STANDBYS, fallbacks),
        ]
        run_concurrently(store.spark, writes)
    return log_metrics(
        "index", {"establishments": stats["indexed"], "postings": postings.count}
    )


def answer_searches(
    calls: DataFrame, store: Store, limit: int = MAX_RESULTS
) -> DataFrame:
    """Return the top `limit` establishments per distinct `call_id` from the saved index, with `rank` and `score`.

    A query with no indexed word returns no rows and is counted as unanswered. Queries with the same words are
    evaluated once.
    """
    if not store.has(POSTINGS):
        raise LookupError(f"no search index has been built in {store.root}")
    tokenized = calls.select(
        "call_id", array_sort(array_distinct(words("query_text"))).alias("words")
    ).distinct()
    queries = materialize(
        tokenized.withColumn("search", unhex(md5(array_join("words", " "))))
    )
    champions = top_n_per_group(
        store.read(CHAMPIONS).distinct(), ["word"], [desc("weight")], limit
    )
    thresholds = champions.groupBy("word").agg(
        F.max(when(col("rank") == limit, col("weight"))).alias("floor")
    )
    query_terms = queries.select("search", explode("words").alias("word")).distinct()
    terms = lookup(query_terms, thresholds, "word").groupBy("search")
    matched_queries = materialize(
        terms.agg(collect_list("word").alias("words"), F.max("floor").alias("floor"))
    )
    log_metrics(
        "search",
        {
            "unanswered": lookup(
                queries, matched_queries.select("search"), "search", "left_anti"
            ).count()
        },
    )

    matches = find_top_matches(
        matched_queries, store.read(POSTINGS).withColumnRenamed("id_etab", "id"), limit
    )
    fallback_ids = (
        store.read(STANDBYS)
        .orderBy("id_etab")
        .limit(limit)
        .agg(collect_list("id_etab"))
        .scalar()
    )
    fallbacks = matched_queries.withColumn("ids", fallback_ids).select(
        "search", explode("ids"), lit(0)
    )
    candidates = matches.selectExpr("search", "id AS id_etab", "total").union(fallbacks)
    totals = candidates.groupBy("search", "id_etab").agg(F.max("total").alias("total"))
    results = top_n_per_group(totals, ["search"], [desc("total"), "id_etab"], limit)
    score = (col("total") / WEIGHT_SCALE).alias("score")
    return lookup(queries, results, "search").select(
        "call_id", "rank", "id_etab", score
    )
