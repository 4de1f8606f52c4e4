"""Predict star ratings for establishments from their reviews and attributes, and for reviews from their text."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    concat,
    concat_ws,
    count,
    expr,
    greatest,
    least,
    lit,
    regexp_extract_all,
)

from ardoise.functions.canonical import canonical
from ardoise.learning.learner import (
    Learner,
    compute_metrics,
    with_hashed_terms,
    with_split,
)
from ardoise.plans.reviews import stars, exclude_tombstoned
from ardoise.schemas import FLAGS

MIDDLE_RATING = 3.0
# Review counts at which the review mean gets half weight. The model combines them to learn its own shrinkage.
SHRINKAGES = (1, 4, 16)
NUM_TERM_FEATURES = 2**16

# A term is a word or an emoji. Thai, kana and Han have no spaces, so they use character bigrams instead.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0e7f\u3040-\u9fff"
_WORD_PATTERN = rf"[\p{{L}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+|\p{{So}}"
_CHAR_BIGRAM_PATTERN = rf"(?=([{_UNSPACED_SCRIPT_RANGES}]{{1,2}}))."


def build_establishment_examples(
    etab: DataFrame, options: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build one example per establishment, with its rating as label and review mean, prices and flags as features."""
    review_stats = reviews.groupBy("id_etab").agg(
        count(stars()).alias("n"), F.sum(stars() - MIDDLE_RATING).alias("lead")
    )
    features = [
        f"{column} / (n + {shrinkage})"
        for shrinkage in SHRINKAGES
        for column in ("n", "lead")
    ]
    for price in ("start_price", "end_price"):
        is_valid = f"{price} >= 0 AND {price} < double('inf')"
        features += [f"int({is_valid})", f"if({is_valid}, log1p({price}), 0)"]
    features += [f"int({flag}) * 2 - 1" for flag in FLAGS]
    vector = array_to_vector(
        array(*(expr(f"coalesce(double({value}), 0)") for value in features))
    )
    joined = etab.join(review_stats, "id_etab", "left").join(options, "id_etab", "left")
    return with_split(
        joined.select("id_etab", stars().alias("label"), vector.alias("features")),
        "id_etab",
    )


def build_review_examples(reviews: DataFrame, tombstone: DataFrame) -> DataFrame:
    """Build one example per non-erased review with text, with its stars as label and language and words as features."""
    valid_reviews = exclude_tombstoned(
        reviews.where("original_text IS NOT NULL"), tombstone
    )
    texts = valid_reviews.withColumn("text", canonical("original_text"))
    terms = concat(
        array(concat_ws(":", lit("language"), "original_language_code")),
        regexp_extract_all("text", lit(_WORD_PATTERN), 0),
        regexp_extract_all("text", lit(_CHAR_BIGRAM_PATTERN), 1),
    )
    examples = texts.select(
        "id_review", stars().alias("label"), array_distinct(terms).alias("terms")
    )
    return with_split(with_hashed_terms(examples, NUM_TERM_FEATURES), "id_review")


def _clip_rating(model: LinearRegressionModel) -> Column:
    return least(greatest("prediction", lit(1.0)), lit(5.0))


def _evaluate_rmse(scored: DataFrame) -> dict:
    """Return the test RMSE of the model and of a baseline that always predicts the training mean."""
    mean = scored.where("split = 'train'").agg(avg("label")).scalar()
    return compute_metrics(
        scored.where("split = 'test'").withColumn("mean", mean),
        held_out="count(*)",
        rmse="sqrt(avg(pow(predicted - label, 2)))",
        baseline_rmse="sqrt(avg(pow(mean - label, 2)))",
    )


RATING_FILL = Learner(
    "rating_fill",
    estimator=lambda training, rows: LinearRegression(regParam=0.02, solver="normal"),
    model_type=LinearRegressionModel,
    answer=_clip_rating,
    default=lambda: lit(MIDDLE_RATING),
    quality=_evaluate_rmse,
)
REVIEW_STARS = Learner(
    "review_stars",
    estimator=lambda training, rows: LinearRegression(regParam=0.02, maxIter=12),
    model_type=LinearRegressionModel,
    answer=_clip_rating,
    default=lambda: lit(MIDDLE_RATING),
    quality=_evaluate_rmse,
)
