"""Shared model utilities: train/test splitting, fitting, saving, scoring and evaluation."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

from ardoise.session import log_metrics
from ardoise.sources.scratch import measure
from ardoise.sources.store import Store

HOLDOUT_MODULUS = 5
# Fitting runs a job per iteration, so a task needs at least this many rows to justify its scheduling overhead.
ROWS_PER_TASK = 20_000


def with_split(examples: DataFrame, id_column: str) -> DataFrame:
    """Add `split`: 'missing' if `label` is null, 'test' for every fifth id, otherwise 'train'."""
    is_holdout = col(id_column) % HOLDOUT_MODULUS == 0
    split = (
        when(col("label").isNull(), "missing")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    return examples.withColumn("split", split)


def with_hashed_terms(examples: DataFrame, num_features: int) -> DataFrame:
    """Replace the `terms` array with hashed term frequencies in `features`. `num_features` bounds the model size."""
    return (
        HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features)
        .transform(examples)
        .drop("terms")
    )


def compute_metrics(df: DataFrame, **aggregates: str) -> dict[str, Any]:
    """Evaluate named SQL aggregates over all rows and return them as a dict."""
    return (
        df.selectExpr(*(f"{expr} AS {name}" for name, expr in aggregates.items()))
        .first()
        .asDict()
    )


def chance_of_true(model: Model) -> Column:
    """Return a binary classifier's probability for the positive class."""
    return vector_to_array("probability")[1]


@dataclass(frozen=True)
class Learner:
    """A Spark ML estimator with its prediction and evaluation logic.

    `estimator` takes the training set and its row count and returns an estimator that fits a `model_type`. `answer`
    converts the model's output to the `predicted` column. `default` gives the prediction when no model can be
    trained. `quality` computes evaluation metrics from scored examples.
    """

    name: str
    estimator: Callable[[DataFrame, int], Estimator | None]
    model_type: type[Model]
    answer: Callable[[Model], Column]
    default: Callable[[], Column]
    quality: Callable[[DataFrame], dict[str, Any]]

    def train(self, examples: DataFrame, store: Store) -> DataFrame:
        """Fit on the 'train' examples, save the model and its metrics in `store`, and score all examples."""
        examples, stats = measure(examples, training=count_if(col("split") == "train"))
        num_rows, model_dir = stats["training"], None
        training = examples.where("split = 'train'").coalesce(
            1 + num_rows // ROWS_PER_TASK
        )
        if num_rows and (estimator := self.estimator(training, num_rows)):
            model_dir = f"_models/{self.name}-{uuid.uuid4().hex}"
            estimator.fit(training).save(f"{store.root}/{model_dir}")
        # Score with the saved copy: a freshly fitted model references the session, which can't be serialised to tasks.
        scored = self._apply(store, model_dir, examples)
        store.record(
            f"{self.name}_model",
            {
                "folder": model_dir,
                "quality": log_metrics(self.name, self.quality(scored)),
            },
        )
        return scored

    def score(self, examples: DataFrame, store: Store) -> DataFrame:
        """Add `predicted` using the latest model saved in `store`, without training."""
        return self._apply(store, self._saved(store)["folder"], examples)

    def saved_quality(self, store: Store) -> dict[str, Any]:
        """Return the evaluation metrics of the latest model saved in `store`."""
        return self._saved(store)["quality"]

    def _saved(self, store: Store) -> dict[str, Any]:
        metadata = store.progress(f"{self.name}_model")
        if metadata is None:
            raise LookupError(f"no {self.name} model has been trained in {store.root}")
        return metadata

    def _apply(
        self, store: Store, model_dir: str | None, examples: DataFrame
    ) -> DataFrame:
        if model_dir is None:
            return examples.withColumn("predicted", self.default()).drop("features")
        model = self.model_type.load(f"{store.root}/{model_dir}")
        # Hide the label column from the model, since it may contain null or unseen labels.
        predictions = model.transform(
            examples.withColumnRenamed("label", "_label")
        ).withColumnRenamed("_label", "label")
        return predictions.select(
            *examples.columns, self.answer(model).alias("predicted")
        ).drop("features")
