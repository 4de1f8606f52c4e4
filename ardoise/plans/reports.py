"""Reports on the stored directory. Child tables are aggregated before joining to limit skew from hot keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    grouping,
    inline,
    lit,
    map_from_arrays,
    min_by,
    month,
    nanvl,
    percentile_approx,
    size,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from ardoise.functions.text import area, digits, is_blank, leading_date
from ardoise.operators.rows import keep_first, top_n_per_group, union_all
from ardoise.plans.reviews import remaining_reviews, stars
from ardoise.schemas import FLAGS, REVIEWS
from ardoise.sources.scratch import materialize

PERCENTILES = (10, 25, 50, 75, 90)


def true_flags() -> Column:
    """Return an array of the names of the flags that are true in an options row."""
    flag_exprs = ", ".join(f"if({flag}, '{flag}', NULL)" for flag in FLAGS)
    return F.expr(f"array_compact(array({flag_exprs}))")


def with_child_counts(etab: DataFrame, children: Mapping[str, DataFrame]) -> DataFrame:
    """Add one column per table in `children`, holding that table's row count for each `id_etab`."""
    tagged = union_all(
        df.selectExpr("id_etab", f"'{name}' AS child") for name, df in children.items()
    )
    counts = tagged.groupBy("id_etab").agg(
        *(F.expr(f"count_if(child = '{name}') AS {name}") for name in children)
    )
    return etab.join(counts, "id_etab", "left").fillna(0, subset=list(children))


def with_flag_count(etab: DataFrame, options: DataFrame) -> DataFrame:
    """Add `n_true_flags`, which is null for an establishment without an options row."""
    return etab.join(
        options.select("id_etab", size(true_flags()).alias("n_true_flags")),
        "id_etab",
        "left",
    )


def deduplicate_places(etab: DataFrame) -> DataFrame:
    """Return the row with the lowest `id_etab` for each non-null `google_place_id`."""
    return keep_first(
        etab.where("google_place_id IS NOT NULL"), ["google_place_id"], ["id_etab"]
    )


def compute_completeness(
    etab: DataFrame, options: DataFrame, reviews: DataFrame, periods: DataFrame
) -> DataFrame:
    """Count the establishments with each kind of data per area, plus a grand total row flagged `is_total`."""
    checks = {
        "description": ~is_blank("description"),
        "phone": digits("international_phone_number").isNotNull(),
        "rating": nanvl("rating", lit(None)).isNotNull(),
        **{child: col(child) > 0 for child in ("options", "hours", "reviews")},
    }
    counts = {"n_establishments": count("*")} | {
        f"n_with_{name}": count_if(expr) for name, expr in checks.items()
    }
    areas = (
        with_child_counts(
            etab, {"options": options, "hours": periods, "reviews": reviews}
        )
        .groupBy(area("adresse").alias("area"))
        .agg(
            lit(False).alias("is_total"),
            *(expr.alias(name) for name, expr in counts.items()),
        )
    )
    # Unlike a rollup, this produces a total row even when the store is empty.
    areas = materialize(areas)
    return areas.union(
        areas.agg(
            lit(None), lit(True), *(coalesce(F.sum(name), lit(0)) for name in counts)
        )
    )


def review_summary(
    etab: DataFrame, reviews: DataFrame, tombstone: DataFrame
) -> DataFrame:
    """Compute each establishment's review counts, top language, mean rating, and its gap to the provider's rating."""
    language = col("original_language_code")
    counts = {
        "n_reviews": count("*"),
        "n_rated": count(stars()),
        "n_low": count_if(stars() <= 2),
        "n_high": count_if(stars() >= 4),
    }
    per_language = (
        remaining_reviews(reviews, tombstone)
        .groupBy("id_etab", language)
        .agg(
            *(expr.alias(name) for name, expr in counts.items()),
            F.sum(stars()).alias("stars"),
        )
    )
    language_sort_key = when(language.isNotNull(), struct(-col("n_reviews"), language))
    summary = per_language.groupBy("id_etab").agg(
        *(F.sum(name).alias(name) for name in counts),
        try_divide(F.sum("stars"), F.sum("n_rated")).alias("mean_rating"),
        min_by(language, language_sort_key).alias("top_language"),
    )
    rating_gap = col("mean_rating") - nanvl("rating", lit(None))
    joined = etab.join(summary, "id_etab", "left").fillna(0, subset=list(counts))
    return joined.select(
        "id_etab",
        *counts,
        "mean_rating",
        rating_gap.alias("rating_gap"),
        "top_language",
    )


def compute_monthly_rating_trend(
    reviews: DataFrame, tombstone: DataFrame, months: int = 12
) -> DataFrame:
    """Compute each establishment's review count and mean rating per month and over the trailing calendar `months`."""
    monthly = (
        remaining_reviews(reviews, tombstone)
        .select(
            "id_etab",
            trunc(leading_date("publish_time"), "month").alias("month"),
            stars().alias("stars"),
        )
        .dropna()
        .groupBy("id_etab", "month")
        .agg(count("*").alias("n_reviews"), F.sum("stars").alias("stars"))
    )
    month_number = year("month") * 12 + month("month")
    trailing_window = (
        Window.partitionBy("id_etab").orderBy(month_number).rangeBetween(1 - months, 0)
    )
    return monthly.select(
        "id_etab",
        "month",
        "n_reviews",
        (col("stars") / col("n_reviews")).alias("mean_rating"),
        F.sum("n_reviews").over(trailing_window).alias("n_trailing"),
        (
            F.sum("stars").over(trailing_window)
            / F.sum("n_reviews").over(trailing_window)
        ).alias("mean_trailing"),
    )


def top_rated_per_area(
    etab: DataFrame, options: DataFrame, reviews: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top-rated establishments per area and amenity, breaking ties by highest review count."""
    ratings = etab.select(
        "id_etab", "nom", area("adresse").alias("area"), stars().alias("rating")
    )
    candidates = with_child_counts(
        ratings.dropna(subset=["area", "rating"]),
        {"n_reviews": reviews.select(*REVIEWS.natural_key).distinct()},
    )
    amenities = candidates.join(options, "id_etab").withColumn(
        "amenity", explode(true_flags())
    )
    ranked = top_n_per_group(
        amenities,
        ["area", "amenity"],
        [desc("rating"), desc("n_reviews"), "id_etab"],
        limit,
    )
    return ranked.select(
        "area", "amenity", "rank", "id_etab", "nom", "rating", "n_reviews"
    )


def compute_amenity_facets(etab: DataFrame, options: DataFrame) -> DataFrame:
    """Count true, false and unknown values of each amenity by area and price level, with all subtotals."""
    facets = ["area", "price_level"]
    # Aggregate all flags in one pass in wide format, so only the aggregated counts are unpivoted and cubed.
    count_exprs = ", ".join(
        f"struct('{f}' AS amenity, count_if({f}) AS n_true, count({f}) AS n_known)"
        for f in FLAGS
    )
    facet_counts = (
        etab.select("id_etab", area("adresse").alias("area"), "price_level")
        .join(options, "id_etab", "left")
        .groupBy(*facets)
        .agg(count("*").alias("n"), F.expr(f"array({count_exprs}) AS tallies"))
        .select(*facets, "n", inline("tallies"))
    )
    grains = {
        "area_price": facets,
        "area": ["area"],
        "price": ["price_level"],
        "all": [],
    }
    grain = get(lit(list(grains)), grouping("area") * 2 + grouping("price_level"))
    totals = facet_counts.groupingSets(
        [[*keys, "amenity"] for keys in grains.values()], *facets, "amenity"
    ).agg(
        grain.alias("grain"),
        F.sum("n_true").alias("n_true"),
        (F.sum("n_known") - F.sum("n_true")).alias("n_false"),
        (F.sum("n") - F.sum("n_known")).alias("n_unknown"),
        try_divide(F.sum("n_true"), F.sum("n_known")).alias("share_true"),
    )
    return totals.select(
        "grain", *facets, "amenity", "n_true", "n_false", "n_unknown", "share_true"
    )


def compute_rating_price_quantiles(
    etab: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of rating and prices per price level, with a rank error of at most 0.1%."""
    unpivoted = etab.unpivot(
        "price_level", ["rating", "start_price", "end_price"], "measure", "value"
    )
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], 1000
    )
    return (
        unpivoted.dropna(subset="value")
        .groupBy("price_level", "measure")
        .agg(
            count("*").alias("n"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select(
            "price_level",
            "measure",
            "n",
            explode("quantiles").alias("percent", "value"),
        )
        .select("price_level", "measure", "percent", "n", "value")
    )
