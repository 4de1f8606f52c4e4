"""Tests for model persistence, scoring without retraining, and preventing leakage of held-out labels."""

import pytest
from pyspark.sql.functions import expr

from ardoise.learning import ratings, traits
from ardoise.schemas import ETAB, OPTIONS, REVIEWS, TOMBSTONE
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.made_up import make_dataframe


@pytest.fixture(scope="module")
def examples(spark):
    # Synthetic reviews in which a single word determines the rating.
    rows = (
        {"original_text": f"{word} soup", "rating": stars}
        for word, stars in [("good", 5.0), ("まずい", 1.0)] * 30
    )
    return ratings.build_review_examples(
        make_dataframe(spark, REVIEWS, rows), make_dataframe(spark, TOMBSTONE, [])
    )


def test_saved_model_reproduces_predictions(examples, store):
    with pytest.raises(LookupError):
        ratings.REVIEW_STARS.score(examples, store)
    predictions_df = ratings.REVIEW_STARS.train(examples, store)
    assert_same_rows(
        ratings.REVIEW_STARS.score(examples, store.reopened()), predictions_df
    )

    metrics = ratings.REVIEW_STARS.saved_quality(store.reopened())
    assert metrics == {
        "held_out": 12,
        "rmse": pytest.approx(0, abs=0.1),
        "baseline_rmse": pytest.approx(2),
    }


def test_held_out_labels_do_not_influence_the_model(examples, store):
    flipped_df = examples.withColumn(
        "label", expr("if(split = 'test', 6 - label, label)")
    )
    expected_df, actual_df = (
        ratings.REVIEW_STARS.train(df, store).drop("label")
        for df in (examples, flipped_df)
    )
    assert_same_rows(expected_df, actual_df)


def test_training_handles_identical_rows(spark, store):
    etab_df = make_dataframe(
        spark, ETAB, [{"description": "Bar", "price_level": "LOW", "rating": 4.0}] * 6
    )
    options_df = make_dataframe(spark, OPTIONS, [{"delivery": True}] * 6)
    cases = [
        (traits.CUISINE_SEGMENTS, traits.build_segment_examples(etab_df), 0),
        (
            traits.PRICE_LEVEL,
            traits.build_price_level_examples(etab_df, options_df),
            "LOW",
        ),
        (traits.AMENITY_FILL, traits.build_amenity_examples(etab_df, options_df), 1),
        (
            ratings.RATING_FILL,
            ratings.build_establishment_examples(
                etab_df, options_df, make_dataframe(spark, REVIEWS, [])
            ),
            4,
        ),
    ]
    for learner, df, expected in cases:
        assert set(collect_sorted_tuples(learner.train(df, store), "predicted")) == {
            (expected,)
        }
