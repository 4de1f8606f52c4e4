"""Pre-tokenization of texts into lowercase words for a BPE tokenizer with end-of-word markers.

Each code point is classified once by the `tokenizers` library, so results follow that library's Unicode tables. The
cached results are then applied to whole batches of text with NumPy.
"""

import re
import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers, pre_tokenizers

from ardoise.llm.arrays import mark_run_starts, distinct, lengths_to_offsets
from ardoise.llm.texts import Words, buffers_to_strings, is_utf8_start_byte

# Split pattern for end-of-word BPE vocabularies: contractions, runs of letters, single digits, runs of anything else.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
PATTERN = "|".join(CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_UNSEEN, _SPACE, _LETTER, _SINGLE, _OTHER = range(5)
_FIRST_SURROGATE = 0xD800


class PreTokenizer:
    """Normalises and splits texts. Each special token maps to a lone surrogate, which cannot occur in valid text."""

    def __init__(self, special_tokens: Sequence[str]):
        self._stand_ins = {
            token: chr(_FIRST_SURROGATE + i) for i, token in enumerate(special_tokens)
        }
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._lower = np.zeros(0, np.uint32)
        self._kinds = np.zeros(0, np.uint8)

    def word_for(self, special_token: str) -> bytes:
        """Return the placeholder word for a special token."""
        return self._stand_ins[special_token].encode("utf-8", "surrogatepass")

    def split(self, texts: pa.Array) -> Words:
        """Split each text into UTF-8 encoded words."""
        normalized = [self._composed(text) for text in texts.to_pylist()]
        code_points = np.frombuffer(
            " ".join([*normalized, "  "]).encode("utf-32-le", "surrogatepass"),
            np.uint32,
        )
        char_classes = self._kinds_of(code_points)
        code_points = self._lower.take(code_points)
        non_space = char_classes != _SPACE
        is_start = mark_run_starts(char_classes) | (char_classes == _SINGLE)
        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for contraction in CONTRACTIONS:
            positions = apostrophes
            for offset, character in enumerate(contraction):
                positions = positions[code_points[positions + offset] == ord(character)]
            is_start[positions + 1], is_start[positions + len(contraction)] = (
                False,
                True,
            )
        is_start &= non_space
        joined = str(code_points[non_space], "utf-32-le", "surrogatepass")
        data = np.frombuffer(joined.encode("utf-8", "surrogatepass"), np.uint8)
        words = buffers_to_strings(
            data,
            np.append(
                np.flatnonzero(is_utf8_start_byte(data))[is_start[non_space]], len(data)
            ),
        )
        text_offsets = lengths_to_offsets([len(text) + 1 for text in normalized])
        return Words.of(words, np.searchsorted(np.flatnonzero(is_start), text_offsets))

    def _composed(self, text: str) -> str:
        parts = self._special.split(text)
        parts[::2] = map(_nfc, parts[::2])
        parts[1::2] = map(self._stand_ins.get, parts[1::2])
        # The dotted capital I is the only letter that lowercases to two code points.
        return "".join(parts).replace("İ", "i̇")

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        if (padding := int(code_points.max()) + 1 - len(self._kinds)) > 0:
            self._lower, self._kinds = np.pad(self._lower, (0, padding)), np.pad(
                self._kinds, (0, padding)
            )
        char_classes = self._kinds.take(code_points)
        unseen = distinct(code_points[char_classes == _UNSEEN]).tolist()
        if not unseen:
            return char_classes
        splitter = pre_tokenizers.Split(Regex(PATTERN), "removed", invert=True)
        for code in unseen:
            is_special = chr(code) in self._stand_ins.values()
            self._lower[code], self._kinds[code] = (
                (code, _SINGLE) if is_special else _probe_character(chr(code), splitter)
            )
        return self._kinds.take(code_points)


def _nfc(text: str) -> str:
    return (
        text
        if unicodedata.is_normalized("NFC", text)
        else normalizers.NFC().normalize_str(text)
    )


def _probe_character(character: str, splitter: pre_tokenizers.Split) -> tuple[int, int]:
    """Return a character's lowercase code point and character class according to `tokenizers`."""
    lower = normalizers.Lowercase().normalize_str(character)
    n_pieces = len(splitter.pre_tokenize_str(lower * 2))
    if n_pieces != 1:
        return ord(lower), _SINGLE if n_pieces else _SPACE
    return ord(lower), (
        _LETTER if len(splitter.pre_tokenize_str(f"a{lower}")) == 1 else _OTHER
    )
