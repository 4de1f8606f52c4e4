"""Secret scanning: high-recall patterns find candidates, and a random forest filters out false positives."""

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from ardoise.llm.secret_candidates import (
    DICTIONARY_WORD_LENGTHS,
    Finding,
    extract_features,
    find_candidates,
)
from ardoise.llm.secret_examples import CODE_WORDS
from ardoise.llm.subwords import plain_words
from ardoise.llm.texts import find_frequent_words, text_of, with_text_columns
from ardoise.llm.trees import TreeEnsemble, fit_random_forest

MAX_TRAINING_ROWS = 50_000
DICTIONARY_SIZE = 20_000
MASK = "[REDACTED]"
_CANDIDATES_PER_BATCH = 4096

_SECRET_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "length": pa.int64(),
        "rule": pa.string(),
        "score": pa.float64(),
    }
)
_OUTPUT_COLUMNS = {
    "n_candidates": "bigint",
    "secrets": "array<struct<start bigint, length bigint, rule string, score double>>",
    "redacted": "string",
}


@dataclass(frozen=True)
class SecretModel:
    """A random forest and the dictionary used to compute its coverage feature."""

    forest: TreeEnsemble
    dictionary: frozenset[str]

    def score(self, findings: list[Finding]) -> np.ndarray:
        """Return the predicted probability that each finding is a real secret."""
        return self.forest.total(_build_feature_matrix(findings, self.dictionary))


def build_corpus_dictionary(
    docs: DataFrame, size: int = DICTIONARY_SIZE
) -> frozenset[str]:
    """Build a dictionary from the `size` most frequent corpus words, in any language, plus common placeholder words."""
    words = find_frequent_words(docs, plain_words, DICTIONARY_WORD_LENGTHS, size)
    return frozenset(filter(str.isalpha, map(bytes.decode, words))).union(CODE_WORDS)


def train_secret_model(
    findings: DataFrame, dictionary: frozenset[str], max_rows: int = MAX_TRAINING_ROWS
) -> SecretModel:
    """Train the forest on at most `max_rows` distinct findings (`value`, `before`, `after`, `path`, `is_secret`).

    Null strings are treated as empty, and unlabelled rows are ignored. A model trained without positive examples
    detects no secrets.
    """
    columns = [
        *(text_of(name).alias(name) for name in Finding._fields),
        col("is_secret").cast("boolean"),
    ]
    labelled = findings.select(columns).where("is_secret IS NOT NULL").distinct()
    rows = labelled.orderBy(xxhash64(*labelled.columns)).limit(max_rows).collect()
    features = _build_feature_matrix([Finding(*row[:-1]) for row in rows], dictionary)
    return SecretModel(
        fit_random_forest(
            features, np.array([row.is_secret for row in rows], np.float64)
        ),
        dictionary,
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: Column | str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add `n_candidates`, the detected `secrets`, and the `redacted` text with each secret replaced by `MASK`.

    A secret is a candidate that scores at least `threshold`. Its `start` (0-based) and `length` in code points, `rule`
    and `score` are reported, but never its value. `path` is the document's source path column and may be null. Null
    or empty text has no candidates and is left unchanged. Each row is scanned independently and in full.
    """

    def scan_batch(texts: pa.Array, paths: pa.Array) -> dict:
        counts = np.zeros(len(texts), np.int64)
        secrets = [[] for _ in range(len(texts))]
        candidates = find_candidates(texts, paths)
        while batch := list(islice(candidates, _CANDIDATES_PER_BATCH)):
            for (row, start, rule, finding), score in zip(
                batch, model.score([candidate.finding for candidate in batch])
            ):
                counts[row] += 1
                if score >= threshold:
                    secrets[row].append((start, len(finding.value), rule, score))
        redacted = [
            _redact_text(texts[row].as_py(), spans) if spans else None
            for row, spans in enumerate(secrets)
        ]
        secrets_array = pa.array(secrets, pa.list_(_SECRET_TYPE))
        return {
            "n_candidates": counts,
            "secrets": secrets_array,
            "redacted": pa.array(redacted, pa.string()),
        }

    scanned = with_text_columns(
        docs, scan_batch, _OUTPUT_COLUMNS, lit("") if path is None else text_of(path)
    )
    return scanned.withColumn("redacted", coalesce("redacted", "text"))


def redact_secrets(
    docs: DataFrame, model: SecretModel, path: Column | str | None = None
) -> DataFrame:
    """Redact the secrets that `scan_secrets` detects in `text`, preserving all rows and other columns."""
    path_col = lit("") if path is None else text_of(path)
    scanned = scan_secrets(
        docs.select("text", path_col.alias("path"), struct("*").alias("row")),
        model,
        "path",
    )
    return scanned.select(
        col("row").withField("text", col("redacted")).alias("row")
    ).select("row.*")


def _build_feature_matrix(
    findings: list[Finding], dictionary: frozenset[str]
) -> np.ndarray:
    n_features = len(extract_features(Finding("", "", "", ""), dictionary))
    return np.array(
        [extract_features(finding, dictionary) for finding in findings], np.float64
    ).reshape(-1, n_features)


def _redact_text(text: str, secrets: list[tuple]) -> str:
    starts = [start for start, *_ in secrets]
    ends = [start + length for start, length, *_ in secrets]
    return MASK.join(
        text[gap_start:gap_end]
        for gap_start, gap_end in zip([0, *ends], [*starts, len(text)])
    )
