"""Document quality filtering with two fixed rules and gradient-boosted trees over text statistics.

The trees have monotonic constraints on features that only indicate low quality, so more symbols or repetition can
never raise a document's score, even beyond the range seen in training.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ardoise.llm.arrays import to_list_array, from_list_array
from ardoise.llm.samples import sample_labelled_docs
from ardoise.llm.text_statistics import compute_text_statistics
from ardoise.llm.texts import apply_text_udf, with_text_columns
from ardoise.llm.trees import TreeEnsemble, fit_boosted_trees, sigmoid
from ardoise.operators.rows import keep_first

MAX_TRAINING_ROWS = 20_000
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Each feature is a ratio of two statistics: (numerator, denominator, monotonic constraint). 0 means unconstrained.
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_punctuation", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_echoes", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_distinct_words", "n_words", 1),
    ("n_short_words", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)
_OUTPUT_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def train_quality(
    docs: DataFrame, labels: DataFrame, most_rows: int = MAX_TRAINING_ROWS
) -> TreeEnsemble:
    """Train boosted trees on at most `most_rows` documents to predict the `quality` column of `labels` (1 is good).

    Training examples are deduplicated. If there are no labels, the model accepts every document.
    """

    def compute_features(texts: pa.Array) -> pa.ListArray:
        return to_list_array(
            build_feature_matrix(compute_text_statistics(texts)).ravel(),
            np.arange(len(texts) + 1) * len(FEATURES),
        )

    sample = sample_labelled_docs(docs, labels, "quality", most_rows)
    featurized = sample.select(
        "doc_id",
        "label",
        apply_text_udf(compute_features, "array<double>").alias("features"),
    )
    rows = keep_first(featurized, ["doc_id"], ["features"]).toArrow()
    features = from_list_array(rows["features"])[0].reshape(-1, len(FEATURES))
    examples = np.unique(np.column_stack([features, rows["label"].to_numpy()]), axis=0)
    return fit_boosted_trees(
        examples[:, :-1], examples[:, -1], [constraint for _, _, constraint in FEATURES]
    )


def score_quality(docs: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add five statistics computed over the full `text`, plus `base_failed`, `kept` and `quality_score`.

    A document fails the base rules if it has fewer than `MIN_WORDS` words, or more than `MAX_REPEATED_PERCENT` of
    them are in repeated n-grams. Otherwise it is kept if it scores at least 0.5. Null or empty text has zero counts
    and fails. Each row is scored independently, regardless of its other columns.
    """
    result_types = {
        "base_failed": "boolean",
        "kept": "boolean",
        "quality_score": "double",
    }
    return with_text_columns(
        docs,
        partial(_score_texts, model),
        dict.fromkeys(_OUTPUT_STATISTICS, "bigint") | result_types,
    )


def drop_low_quality(docs: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Filter to the rows that `score_quality` marks as `kept`, leaving their columns unchanged."""
    return docs.where(
        apply_text_udf(
            lambda texts: pa.array(_score_texts(model, texts)["kept"]), "boolean"
        )
    )


def build_feature_matrix(statistics: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in `FEATURES`."""
    return np.column_stack(
        [
            statistics[numer] / np.maximum(statistics[denom], 1)
            for numer, denom, _ in FEATURES
        ]
    )


def _score_texts(model: TreeEnsemble, texts: pa.Array) -> dict[str, np.ndarray]:
    statistics = compute_text_statistics(texts)
    n_words = statistics["n_words"]
    score = sigmoid(model.total(build_feature_matrix(statistics)))
    failed = (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )
    return statistics | {
        "base_failed": failed,
        "kept": ~failed & (score >= 0.5),
        "quality_score": score,
    }
