"""Per-document text statistics used by the quality rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ardoise.llm.arrays import (
    mark_run_starts,
    distinct,
    get_parent_indices,
    mix64,
    concat_ranges,
    sum_lists,
    hash_windows,
)
from ardoise.llm.texts import Words, strings_to_buffers, split_words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# Byte values counted by each statistic. Non-ASCII code points are counted by their leading byte.
_COUNTED_BYTES = {
    "word_chars": bytes(
        {*range(0x80), *range(0xC0, 0x100)} - set(string.whitespace.encode())
    ),
    "n_symbols": SYMBOLS.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the following counts for each text. All are 0 for an empty text.

    n_words, n_distinct_words    total and distinct words
    word_chars                   code points in words
    n_symbols, n_punctuation     characters in `SYMBOLS`, and all ASCII punctuation
    n_capitals, n_digits         A-Z, and 0-9
    n_short_words                words of up to three bytes, which in prose are mostly function words
    n_echoes                     words identical to the previous word
    n_repeat_words               words covered by an n-gram of `REPEAT_WINDOW` words that repeats within the text
    n_lines, n_dup_lines         non-blank lines, and those that duplicate an earlier line
    """
    (data, offsets), words = strings_to_buffers(texts), split_words(texts)
    counts = {
        name: sum_lists(
            np.isin(np.arange(0x100), list(byte_values)).take(data), offsets
        )
        for name, byte_values in _COUNTED_BYTES.items()
    }
    text_word_keys = get_parent_indices(words.offsets) << 32 | words.codes
    return counts | {
        "n_words": np.diff(words.offsets),
        "n_distinct_words": np.bincount(
            distinct(text_word_keys) >> 32, minlength=len(texts)
        ),
        "n_short_words": sum_lists(
            (pc.binary_length(words.distinct).to_numpy() <= 3)[words.codes],
            words.offsets,
        ),
        "n_echoes": sum_lists(~mark_run_starts(text_word_keys), words.offsets),
        "n_repeat_words": sum_lists(
            _mark_repeated_windows(words, mix64(text_word_keys)), words.offsets
        ),
        **_count_lines(texts),
    }


def _mark_repeated_windows(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated window. Word `hashes` must differ between texts."""
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - REPEAT_WINDOW + 1, 0)
    )
    codes = (
        pa.array(hash_windows(hashes, REPEAT_WINDOW)[starts])
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    is_covered = np.zeros(len(hashes), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[repeated_starts + shift] = True
    return is_covered


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    text_line_keys = (lines.value_parent_indices().to_numpy() << 32 | codes)[
        has_word[codes]
    ]
    n_lines, n_distinct = (
        np.bincount(keys >> 32, minlength=len(texts))
        for keys in (text_line_keys, distinct(text_line_keys))
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
