"""Score a listing's search candidates by name and address similarity, using phone number matches as labels."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    regexp_substr,
    size,
    struct,
    transform,
    when,
)

from ardoise.functions.canonical import canonical
from ardoise.functions.text import area, char_ngrams, jaccard, extract_phone_suffixes
from ardoise.learning.learner import Learner, chance_of_true, with_split
from ardoise.operators.joins import lookup
from ardoise.plans.acquisition import current_answers, with_search_text
from ardoise.plans.reports import deduplicate_places


def build_candidate_examples(
    listings: DataFrame, searches: DataFrame, etab: DataFrame
) -> DataFrame:
    """Build one example per listing and stored candidate. `phones_agree` is null unless both sides have a phone."""
    place_ids = transform(
        array_distinct("candidates"),
        lambda candidate: concat(lit("places/"), candidate),
    )
    stored = deduplicate_places(etab).withColumn(
        "tel", array("international_phone_number")
    )
    candidates = (
        lookup(with_search_text(listings), current_answers(searches), "search_text")
        .select("file_key", "candidates", _build_comparison_struct().alias("listed"))
        .withColumn("google_place_id", explode(place_ids))
    )
    stored = stored.select(
        "google_place_id", "id_etab", _build_comparison_struct().alias("stored")
    )
    pairs = lookup(candidates, stored, "google_place_id")
    listed, stored = col("listed"), col("stored")
    features = [
        *(
            jaccard(_trigrams(listed[field]), _trigrams(stored[field]))
            for field in ("name", "address")
        ),
        (least(listed["name"], stored["name"]) != "")
        & (
            listed["name"].contains(stored["name"])
            | stored["name"].contains(listed["name"])
        ),
        listed["area"] == stored["area"],
        listed["number"] == stored["number"],
    ]
    both_have_phones = (size(listed["phones"]) > 0) & (size(stored["phones"]) > 0)
    examples = pairs.select(
        "file_key",
        "id_etab",
        when(
            both_have_phones, arrays_overlap(listed["phones"], stored["phones"])
        ).alias("phones_agree"),
        array_to_vector(
            array(*(coalesce(value.cast("double"), lit(0)) for value in features))
        ).alias("features"),
    )
    return with_split(
        examples.withColumn("label", col("phones_agree").cast("double")), "id_etab"
    )


def _build_comparison_struct() -> Column:
    return struct(
        canonical("nom").alias("name"),
        canonical("adresse").alias("address"),
        area("adresse").alias("area"),
        regexp_substr("adresse", lit("[0-9]+")).alias("number"),
        extract_phone_suffixes("tel").alias("phones"),
    )


def _trigrams(text: Column) -> Column:
    return array_distinct(char_ngrams(text, lit(3)))


def _evaluate_ranking(scored: DataFrame) -> dict:
    """Return the test ROC AUC and the random-guess baseline."""
    test_df = scored.where("split = 'test'")
    counts = test_df.selectExpr(
        "count(*) AS held_out", "count(DISTINCT label) AS labels"
    ).first()
    compute_auc = BinaryClassificationEvaluator(rawPredictionCol="predicted").evaluate
    auc = compute_auc(test_df) if counts.labels == 2 else None
    return {"held_out": counts.held_out, "auc": auc, "baseline_auc": 0.5}


MATCH_SCORES = Learner(
    "match_scores",
    estimator=lambda training, rows: LogisticRegression(
        regParam=0.01, maxIter=15, tol=1e-4
    ),
    model_type=LogisticRegressionModel,
    answer=chance_of_true,
    default=lambda: lit(0.5),
    quality=_evaluate_ranking,
)
