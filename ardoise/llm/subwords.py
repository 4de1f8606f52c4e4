"""Bag-of-subwords features: each word, plus its character n-grams with boundary markers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ardoise.llm.arrays import lengths_to_offsets, get_parent_indices, mix64
from ardoise.llm.texts import Words, hash_strings, split_words

NGRAM_LENGTHS = range(3, 7)
# Characters stripped from both ends of a word: ASCII punctuation and common Unicode quotes, dashes and sentence marks.
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„–—…、。"


def plain_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words and strip surrounding punctuation. Punctuation-only words become empty."""
    words = split_words(texts)
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.distinct.cast(pa.large_string())), _PUNCTUATION
    ).dictionary_encode()
    return Words(
        normalized.dictionary, normalized.indices.to_numpy()[words.codes], words.offsets
    )


def subwords(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of subwords as parallel arrays of word indices and 64-bit hashes."""
    yield np.arange(len(words)), hash_strings(words)
    # Use a space as the boundary marker, since words never contain one.
    padded = "".join(f" {word} " for word in words.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.int64)
    word_indices = get_parent_indices(
        lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
    )
    hashes = code_points
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes = mix64(hashes[:-1]) + code_points[length - 1 :]
        if length in NGRAM_LENGTHS:
            valid_starts = np.flatnonzero(
                word_indices[: len(hashes)] == word_indices[length - 1 :]
            )
            yield word_indices[valid_starts], hashes[valid_starts]
