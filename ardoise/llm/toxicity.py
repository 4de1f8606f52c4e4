"""Toxicity scoring with a linear softmax classifier over subword embeddings.

A text's embedding is the average of its word embeddings, each the sum of its subword embeddings (Joulin et al., "Bag of
Tricks for Efficient Text Classification", 2017). A misspelling unseen in training therefore shares most of its subword
embeddings with the intended word. The embeddings and the softmax layer are trained jointly.

Only one or two words in a hundred are abusive, so averaging over all subwords would dilute the signal. Spark first
counts subwords by label for feature selection. Only discriminative subwords get an embedding; the rest count as zero.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, log

from ardoise.llm.arrays import (
    KeyIndex,
    to_list_array,
    distinct,
    from_list_array,
    get_parent_indices,
    sum_lists,
    take_lists,
)
from ardoise.llm.memory import iter_and_release_memory
from ardoise.llm.samples import sample_labelled_docs
from ardoise.llm.shingles import build_shingle_sets
from ardoise.llm.subwords import plain_words, subwords
from ardoise.llm.texts import Words, apply_text_udf, slice_texts, with_text_columns
from ardoise.operators.rows import keep_first
from ardoise.sources.scratch import measure

MAX_TRAINING_ROWS = 20_000
VOCABULARY_SIZE = 4096
DIMENSIONS = 8
# Minimum frequency ratio between the labels, and minimum G statistic, for a subword to get an embedding.
LEAST_LIFT, LEAST_EVIDENCE = 3.0, 10.0
# Pseudo-count of neutral words added to every average, so that very short texts do not get extreme scores.
NEUTRAL_WORDS = 50
STEPS = 300
LEARNING_RATE = 0.05
WEIGHT_DECAY = 0.1


@dataclass(frozen=True)
class Bags:
    """Sparse bag-of-subwords features: vocabulary IDs (`subwords`), averaging `weights` and per-text `offsets`."""

    subwords: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: KeyIndex) -> "Bags":
        words = plain_words(texts)
        lookups = (
            (word_indices, vocabulary.find(hashes))
            for word_indices, hashes in subwords(words.distinct)
        )
        word_subword_keys = np.sort(
            np.concatenate(
                [
                    (word_indices << 32 | subword_ids)[subword_ids >= 0]
                    for word_indices, subword_ids in lookups
                ]
            )
        )
        word_offsets = np.searchsorted(
            word_subword_keys >> 32, np.arange(len(words.distinct) + 1)
        )
        subword_ids, offsets = take_lists(
            word_subword_keys & 0xFFFFFFFF, word_offsets, words.codes
        )
        text_subword_keys, counts = np.unique(
            get_parent_indices(offsets[words.offsets]) << 32 | subword_ids,
            return_counts=True,
        )
        weights = (
            counts
            * NEUTRAL_WORDS
            / (np.diff(words.offsets)[text_subword_keys >> 32] + NEUTRAL_WORDS)
        )
        text_offsets = np.searchsorted(
            text_subword_keys >> 32, np.arange(len(texts) + 1)
        )
        return cls(
            text_subword_keys.astype(np.int32), weights.astype(np.float32), text_offsets
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A clean/toxic softmax classifier with one row of `embeddings` per subword in `vocabulary`."""

    vocabulary: KeyIndex
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, bags: Bags) -> np.ndarray:
        # The model is linear, so the output layer can be applied before averaging, which is much cheaper.
        subword_logits = (self.embeddings @ self.output).T
        logits = np.column_stack(
            [
                sum_lists(class_logits[bags.subwords] * bags.weights, bags.offsets)
                for class_logits in subword_logits
            ]
        )
        logits += self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(self.probabilities(Bags.of(texts, self.vocabulary))[:, 1])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> ToxicityModel:
    """Train a model to predict the `toxic` column of `labels` from the full text of at most `max_rows` documents.

    Exact duplicates and most near-duplicates are removed so that a heavily duplicated text cannot make its ordinary
    words look toxic. Rows are collected to the driver as feature weights, without their text. If there are no labels,
    every text scores as clean.
    """
    sample = sample_labelled_docs(docs, labels, "toxic", max_rows)
    signatures_df = with_text_columns(
        sample, _compute_text_signatures, {"min_hash": "bigint", "n_distinct": "bigint"}
    )
    sample, word_counts = measure(
        keep_first(signatures_df, ["min_hash", "label"], ["doc_id", "n_distinct"]),
        toxic=F.sum(col("n_distinct") * col("label")),
        total=F.sum("n_distinct"),
    )
    toxic_fraction = ((word_counts["toxic"] or 0) + 1) / (
        (word_counts["total"] or 0) + 2
    )
    vocabulary = _select_discriminative_subwords(
        sample.select("text", "label"), toxic_fraction, vocabulary_size
    )

    def extract_features(texts: pa.Array) -> dict:
        bags = Bags.of(texts, vocabulary)
        return {
            "subwords": to_list_array(bags.subwords, bags.offsets),
            "weights": to_list_array(bags.weights, bags.offsets),
        }

    features_df = with_text_columns(
        sample, extract_features, {"subwords": "array<int>", "weights": "array<float>"}
    )
    rows = (
        features_df.drop("text")
        .toArrow()
        .sort_by([("min_hash", "ascending"), ("label", "ascending")])
    )
    bags = Bags(from_list_array(rows["subwords"])[0], *from_list_array(rows["weights"]))
    return _fit(vocabulary, bags, rows["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` between 0 and 1, and a `predicted` label that is 1 when the score is at least 0.5.

    The score depends only on the full `text`. Null or empty texts get the model's base rate. Each row is scored
    independently, regardless of its other columns.
    """
    scored_df = docs.withColumn("score", apply_text_udf(model.score, "double"))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows for which `score_toxicity` predicts 0, with their columns unchanged."""
    return docs.where(apply_text_udf(model.score, "double") < 0.5)


def _get_distinct_words_per_text(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, word code) pairs as parallel arrays."""
    pairs = distinct(get_parent_indices(words.offsets) << 32 | words.codes)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _compute_text_signatures(texts: pa.Array) -> dict:
    shingles, offsets = build_shingle_sets(texts, 5)
    min_hashes = np.where(np.diff(offsets) > 0, np.append(shingles, 0)[offsets[:-1]], 0)
    return {
        "min_hash": min_hashes,
        "n_distinct": np.bincount(
            _get_distinct_words_per_text(plain_words(texts))[0], None, len(texts)
        ),
    }


def _select_discriminative_subwords(
    sample: DataFrame, toxic_fraction: float, vocabulary_size: int
) -> KeyIndex:
    """Select the top `vocabulary_size` subwords by G statistic, against the `toxic_fraction` of all words.

    Each word is counted once per text.
    """

    def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_and_release_memory(batches):
            for rows in slice_texts(batch["text"]):
                words = plain_words(batch["text"][rows])
                text_indices, codes = _get_distinct_words_per_text(words)
                labels = batch["label"][rows].to_numpy()[text_indices]
                word_counts = [
                    np.bincount(codes[labels == label], None, len(words.distinct))
                    for label in (0, 1)
                ]
                for word_indices, hashes in subwords(words.distinct):
                    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
                    clean, toxic = (
                        np.bincount(inverse, counts[word_indices]).astype(np.int64)
                        for counts in word_counts
                    )
                    yield pa.record_batch(
                        {"subword": unique_hashes, "clean": clean, "toxic": toxic}
                    )

    def compute_g_term(observed: Column, expected_fraction: float) -> Column:
        return (
            2
            * observed
            * log(greatest(observed, lit(1)) / ((clean + toxic) * expected_fraction))
        )

    clean, toxic = col("clean"), col("toxic")
    partial_counts = sample.mapInArrow(
        count_subwords, "subword bigint, clean bigint, toxic bigint"
    )
    totals = partial_counts.groupBy("subword").agg(
        F.sum(clean).alias("clean"), F.sum(toxic).alias("toxic")
    )
    rates = clean / (1 - toxic_fraction), toxic / toxic_fraction
    g_statistic = compute_g_term(clean, 1 - toxic_fraction) + compute_g_term(
        toxic, toxic_fraction
    )
    discriminative_df = totals.where(
        (greatest(*rates) >= LEAST_LIFT * least(*rates))
        & (g_statistic >= LEAST_EVIDENCE)
    )
    return KeyIndex.of(
        discriminative_df.orderBy(g_statistic.desc(), "subword")
        .limit(vocabulary_size)
        .toArrow()["subword"]
        .to_numpy()
    )


def _fit(vocabulary: KeyIndex, bags: Bags, labels: np.ndarray) -> ToxicityModel:
    """Jointly fit the embeddings, output layer and bias by minimising cross-entropy with full-batch Adam."""
    rng = np.random.default_rng(0)
    vocabulary_size = len(vocabulary.keys)
    parameters = (
        rng.normal(0, 0.01, (vocabulary_size, DIMENSIONS)),
        rng.normal(0, 0.2, (DIMENSIONS, 2)),
        np.array([1.0, -1]),
    )
    model = ToxicityModel(vocabulary, *parameters)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    text_indices = get_parent_indices(bags.offsets)
    targets = np.eye(2)[labels]
    for step in range(1, STEPS + 1):
        errors = model.probabilities(bags) - targets
        subword_errors = np.array(
            [
                np.bincount(
                    bags.subwords,
                    class_errors[text_indices] * bags.weights,
                    vocabulary_size,
                )
                for class_errors in errors.T
            ]
        ).T
        gradients = (
            subword_errors @ model.output.T + WEIGHT_DECAY * model.embeddings,
            model.embeddings.T @ subword_errors + WEIGHT_DECAY * model.output,
            errors.sum(axis=0),
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                LEARNING_RATE
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    return model
