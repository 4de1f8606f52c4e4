"""Models that predict amenities, price level and cuisine segment from establishment descriptions."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import Normalizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    array_repeat,
    array_union,
    avg,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    mode,
    transform,
    when,
    xxhash64,
)

from ardoise.functions.canonical import words
from ardoise.learning.learner import (
    Learner,
    chance_of_true,
    compute_metrics,
    with_hashed_terms,
    with_split,
)
from ardoise.plans.profiles import establishment_text
from ardoise.schemas import FLAGS

NUM_WORD_FEATURES = 2**14
NUM_AMENITY_FEATURES = 2**16
NUM_SEGMENTS = 10
# The precision of the prior on a term's weight. It is fixed, so regularisation weakens as the training set grows.
AMENITY_PRIOR = 60
PRICE_PRIOR = 3
# Repeating an amenity's intercept term this many times leaves it almost unregularised, so it learns the base rate.
BASE_RATE_COUNT = 10


def build_amenity_examples(etab: DataFrame, options: DataFrame) -> DataFrame:
    """Build one example per establishment and `amenity`, with the stored flag as `known`.

    Every term is crossed with the amenity, so one model holds separate weights for each of the 13 amenities.
    """
    price_term = concat_ws(":", lit("price"), "price_level")
    etab_terms = _with_flags_and_terms(etab, options, establishment_text()).withColumn(
        "terms", array_append("terms", price_term)
    )
    hashed = etab_terms.withColumn(
        "terms", transform("terms", lambda term: xxhash64(term))
    )
    flags = hashed.unpivot(["id_etab", "terms"], list(FLAGS), "amenity", "known")
    flags = flags.withColumn("tag", xxhash64("amenity"))
    non_label_terms = array_remove(
        "terms", xxhash64(concat_ws("=", "amenity", col("known").cast("string")))
    )
    crossed_terms = transform(non_label_terms, lambda term: term.bitwiseXOR(col("tag")))
    terms = concat(array_repeat("tag", BASE_RATE_COUNT), crossed_terms)
    examples = flags.withColumns({"terms": terms, "label": col("known").cast("double")})
    return with_split(with_hashed_terms(examples, NUM_AMENITY_FEATURES), "id_etab")


def build_price_level_examples(etab: DataFrame, options: DataFrame) -> DataFrame:
    """Build one price-level example per establishment from its words and flags. Prices would leak the label."""
    etab_terms = _with_flags_and_terms(
        etab, options, concat_ws(" ", "nom", establishment_text())
    )
    examples = etab_terms.selectExpr("id_etab", "price_level AS label", "terms")
    return with_split(with_hashed_terms(examples, NUM_WORD_FEATURES), "id_etab")


def build_segment_examples(etab: DataFrame) -> DataFrame:
    """Build one L2-normalised bag-of-words example per establishment. All non-empty examples are used for training."""
    tokenized = etab.select(
        "id_etab", array_distinct(words(establishment_text())).alias("terms")
    )
    examples = tokenized.selectExpr(
        "*", "size(terms) AS n_words", "if(n_words > 0, 'train', 'missing') AS split"
    )
    term_counts = with_hashed_terms(examples, NUM_WORD_FEATURES).withColumnRenamed(
        "features", "counts"
    )
    return (
        Normalizer(inputCol="counts", outputCol="features")
        .transform(term_counts)
        .drop("counts")
    )


def _with_flags_and_terms(
    etab: DataFrame, options: DataFrame, text: Column
) -> DataFrame:
    """Join establishments to their flags and add `terms`: the distinct words of `text` and the non-null flags."""
    tokenized = etab.select("id_etab", "price_level", words(text).alias("terms"))
    flag_terms = array_compact(array(*(expr(f"'{flag}=' || {flag}") for flag in FLAGS)))
    return tokenized.join(options, "id_etab", "left").withColumn(
        "terms", array_union("terms", flag_terms)
    )


def _build_logistic_regression(
    prior: float, rows: int, label_col: str = "label"
) -> LogisticRegression:
    # Without standardisation, rare terms such as an establishment's own name are regularised most.
    return LogisticRegression(
        labelCol=label_col,
        regParam=prior / rows,
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )


def _build_kmeans(training: DataFrame, rows: int) -> KMeans | None:
    # K-means fails if k is 1 or exceeds the number of distinct descriptions.
    num_segments = min(
        NUM_SEGMENTS,
        compute_metrics(training, kinds="count(DISTINCT xxhash64(features))")["kinds"],
    )
    return (
        KMeans(k=num_segments, maxIter=12, tol=0.01, seed=1)
        if num_segments > 1
        else None
    )


def _evaluate_mse(scored: DataFrame) -> dict:
    """Return the test MSE of the model and of a baseline that always predicts each amenity's training base rate."""
    base_rates = (
        scored.where("split = 'train'")
        .groupBy("amenity")
        .agg(avg("label").alias("share"))
    )
    return compute_metrics(
        scored.where("split = 'test'").join(base_rates, "amenity", "left"),
        held_out="count(*)",
        mse="avg(pow(predicted - label, 2))",
        baseline_mse="avg(pow(share - label, 2))",
    )


def _evaluate_accuracy(scored: DataFrame) -> dict:
    """Return the test accuracy of the model and of a baseline that always predicts the most frequent training label."""
    majority_label = (
        scored.where("split = 'train'").agg(mode("label", deterministic=True)).scalar()
    )
    return compute_metrics(
        scored.where("split = 'test'").withColumn("commonest", majority_label),
        held_out="count(*)",
        accuracy="avg(int(predicted = label))",
        baseline_accuracy="avg(int(commonest = label))",
    )


def _summarize_segment_sizes(scored: DataFrame) -> dict:
    sizes = scored.where("split = 'train'").groupBy("predicted").count()
    return compute_metrics(
        sizes, segments="count(*)", smallest="min(count)", largest="max(count)"
    )


def _decode_price_level(model: PipelineModel) -> Column:
    return lit(list(model.stages[0].labels))[col("prediction").cast("int")]


AMENITY_FILL = Learner(
    "amenity_fill",
    estimator=lambda training, rows: _build_logistic_regression(AMENITY_PRIOR, rows),
    model_type=LogisticRegressionModel,
    answer=chance_of_true,
    default=lambda: lit(0.5),
    quality=_evaluate_mse,
)
PRICE_LEVEL = Learner(
    "price_level",
    estimator=lambda training, rows: Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="level"),
            _build_logistic_regression(PRICE_PRIOR, rows, "level"),
        ]
    ),
    model_type=PipelineModel,
    answer=_decode_price_level,
    default=lambda: lit(None).cast("string"),
    quality=_evaluate_accuracy,
)
CUISINE_SEGMENTS = Learner(
    "cuisine_segments",
    estimator=_build_kmeans,
    model_type=KMeansModel,
    answer=lambda model: when(col("n_words") > 0, col("prediction")),
    default=lambda: when(col("n_words") > 0, 0),
    quality=_summarize_segment_sizes,
)
