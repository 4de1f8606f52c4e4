"""Text canonicalisation and HMAC-based review keys.

Spark has no Unicode normalisation, so these are implemented as Arrow UDFs. That also keeps the secret out
of query plans and event logs, since it is only sent in the serialised closure.
"""

import hmac
import re
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from ardoise.functions.python import make_arrow_udf
from ardoise.functions.text import WHITESPACE, extract_letter_runs

_BASIC_MARKS, _RARE_MARKS = (
    "".join(filter(unicodedata.combining, map(chr, plane)))
    for plane in (range(0x10000), range(0x10000, 0x20000))
)
# `re` only uses a lookup table for the Basic Multilingual Plane, so the slow scan of supplementary marks comes last.
_COMBINING_MARK_PATTERN = re.compile(
    f"[{_BASIC_MARKS}\U00010000-\U0001ffff](?<=[{_BASIC_MARKS}{_RARE_MARKS}])"
)
_WHITESPACE_PATTERN = re.compile(f"[{WHITESPACE}]+")


def require_secret(secret: str | None) -> bytes:
    """Return the secret as bytes. Reject a missing or empty secret, which would make keys guessable."""
    if not secret:
        raise ValueError("the secret for review keys must not be empty")
    return secret.encode()


def canonical(text: Column | str) -> Column:
    """Normalise to NFKD, strip combining marks, lowercase, and collapse and trim whitespace. Null becomes empty."""

    def canonicalize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(_canonicalize_text, _strings_to_numpy(texts)), pa.string())

    return make_arrow_udf(canonicalize_batch, "string")(text)


def words(text: Column | str) -> Column:
    """Tokenise canonical text into runs of letters, preserving order."""
    return extract_letter_runs(canonical(text))


def review_key(author: Column | str, text: Column | str, secret: str) -> Column:
    """Return the hex HMAC-SHA256 of the canonical author and canonical text, joined by `|`."""
    hmac_key = require_secret(secret)

    def hash_reviews(authors: pa.Array, texts: pa.Array) -> pa.Array:
        return _compute_review_keys(hmac_key, authors, texts)

    return make_arrow_udf(hash_reviews, "string")(author, text)


def review_keys(authors: Column | str, texts: Column | str, secret: str) -> Column:
    """Compute review keys element-wise from two arrays of equal length. Null arrays yield an empty array."""
    hmac_key = require_secret(secret)

    def hash_review_arrays(authors: pa.Array, texts: pa.Array) -> pa.Array:
        end_offsets = authors.value_lengths().fill_null(0).to_numpy().cumsum()
        offsets = pa.array([0, *end_offsets.tolist()], pa.int32())
        return pa.ListArray.from_arrays(
            offsets, _compute_review_keys(hmac_key, authors.flatten(), texts.flatten())
        )

    return make_arrow_udf(hash_review_arrays, "array<string>")(authors, texts)


def _canonicalize_text(text: str | None) -> str:
    if not text:
        return ""
    if not text.isascii():
        text = _COMBINING_MARK_PATTERN.sub("", unicodedata.normalize("NFKD", text))
    # The ASCII space is the only printable whitespace character.
    if "  " in text or not text.isprintable():
        text = _WHITESPACE_PATTERN.sub(" ", text)
    return text.lower().strip(" ")


def _compute_review_keys(
    hmac_key: bytes, authors: pa.Array, texts: pa.Array
) -> pa.Array:
    base_hmac = hmac.new(hmac_key, digestmod="sha256")

    # The same review appears in every crawl of its place, so cache to hash it only once per batch.
    @cache
    def hash_review(author: str | None, text: str | None) -> str:
        review_hmac = base_hmac.copy()
        review_hmac.update(
            f"{_canonicalize_text(author)}|{_canonicalize_text(text)}".encode()
        )
        return review_hmac.hexdigest()

    return pa.array(
        map(hash_review, _strings_to_numpy(authors), _strings_to_numpy(texts)),
        pa.string(),
    )


def _strings_to_numpy(texts: pa.Array) -> np.ndarray:
    return texts.to_numpy(zero_copy_only=False)
