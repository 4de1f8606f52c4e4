"""Detection of candidate credentials, and feature extraction for the random forest that classifies them."""

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Whitespace in an ASCII-armoured key, including escaped newlines when the key is inside a JSON or code string.
_WHITESPACE_PATTERN = r"(?:\s|\\[nr])"
_ARMOUR_HEADER = r"[A-Za-z-]{1,20}: [^\r\n\\]{0,120}(?:[\r\n]|\\[nr])"

# Patterns must be valid in both RE2 and Python. Group 1 captures the candidate; earlier rules win on overlap.
RULES = {
    "private_key": (
        rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY(?: BLOCK)?-----{_WHITESPACE_PATTERN}*(?:{_ARMOUR_HEADER}{_WHITESPACE_PATTERN}*){{0,4}}"
        rf"([A-Za-z0-9+/](?:[A-Za-z0-9+/=]|{_WHITESPACE_PATTERN}){{30,}}[A-Za-z0-9+/=])"
    ),
    "web_token": r"\b(eyJ[\w-]{8,200}\.eyJ[\w-]{8,}\.[\w-]{8,})",
    "provider_key": r"\b((?:AKIA|ASIA)[A-Z0-9]{16,}|(?:AIza|gh[oprsu]_|glpat-|[rs]k_live_|sk-|xox[abprs]-)[\w-]{16,})",
    "url_password": r"://[^\s:/@]{1,64}:([^\s/@]{3,})@",
    "assignment": (
        r"(?i)(?:auth|credential|key|passw|pwd|secret|token)[\w.-]{0,24}[\"']?[ \t]{0,8}(?:=>|:=|[:=])[ \t]{0,8}"
        r"[\"']?([^\s\"',;]{6,})"
    ),
    "long_token": r"([\w+/-]{20,}={0,2})",
}
# Number of context characters captured on each side of a finding.
CONTEXT_CHARS = 60

# Keywords that indicate a credential, followed by keywords that indicate a benign random string.
_KEYWORD_PATTERNS = (
    re.compile("access|api|auth|bearer|credential|key|pass|private|pwd|secret|token"),
    re.compile(
        r"cache|checksum|commit|digest|etag|hash|\bid\b|integrity|\bmd\b|public|revision|\bsha\b|uuid"
    ),
)
# Path patterns for production config, examples and generated files, respectively.
_PATH_PATTERNS = (
    re.compile(r"config|credential|deploy|\.env|\.pem|secret|settings"),
    re.compile(r"docs?/|example|fixture|mock|readme|sample|test"),
    re.compile(r"dist/|lock|\.min\.|\.sum|vendor"),
)
# Token formats whose prefix identifies the issuer.
_ISSUED_TOKEN_PATTERN = re.compile(
    f"{RULES['web_token']}|{RULES['provider_key']}", re.ASCII
)
# The full identifier immediately before a value, such as `public_key`.
_NAME_PATTERN = re.compile(r"([\w.-]*)\W*\Z")
_WORD_PATTERN = re.compile(r"[A-Z]?[^\W\dA-Z_]+|[A-Z]+(?![a-z])")
_WORD_BUCKETS, _PATH_BUCKETS = 24, 8
_LOWER, _UPPER, _DIGIT, _OTHER = range(4)
DICTIONARY_WORD_LENGTHS = range(3, 13)


class Finding(NamedTuple):
    """A candidate `value` with its surrounding context and document path."""

    value: str
    before: str
    after: str
    path: str


class Candidate(NamedTuple):
    """A finding with its location: the row index of its text and its 0-based start offset in code points."""

    row: int
    start: int
    rule: str
    finding: Finding


def find_candidates(texts: pa.Array, paths: pa.Array) -> Iterator[Candidate]:
    """Yield all candidates in order. RE2 prefilters the texts so Python rescans only those that match a rule."""
    rule_masks = [
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
        for pattern in RULES.values()
    ]
    for row in np.flatnonzero(np.any(rule_masks, axis=0)).tolist():
        text = texts[row].as_py()
        path = paths[row].as_py()
        candidates = []
        covered = bytearray(len(text))
        for (rule, pattern), has_match in zip(RULES.items(), rule_masks):
            for match in re.finditer(pattern, text, re.ASCII) if has_match[row] else ():
                start, end = match.span(1)
                if not any(covered[start:end]) and not (
                    rule == "long_token" and _is_plain_word(match[1])
                ):
                    covered[start:end] = b"\x01" * (end - start)
                    context = (
                        text[max(start - CONTEXT_CHARS, 0) : start],
                        text[end : end + CONTEXT_CHARS],
                    )
                    candidates.append(
                        Candidate(row, start, rule, Finding(match[1], *context, path))
                    )
        yield from sorted(candidates)


def extract_features(finding: Finding, dictionary: frozenset[str]) -> list[float]:
    """Extract a finding's features: length, character transitions, dictionary coverage, path and context words.

    Transitions alone cannot distinguish a provider key from other random strings, so token format is also a feature.
    """
    value, path = finding.value, finding.path.lower()
    name_words = [
        word.lower()
        for word in _WORD_PATTERN.findall(_NAME_PATTERN.search(finding.before)[1])
    ]
    words_before = [word.lower() for word in _WORD_PATTERN.findall(finding.before)[-3:]]
    words_after = [word.lower() for word in _WORD_PATTERN.findall(finding.after)[:1]]
    return [
        len(value),
        *_compute_transition_features(value),
        bool(_ISSUED_TOKEN_PATTERN.match(value)),
        _compute_dictionary_coverage(value.lower(), dictionary),
        *(bool(pattern.search(path)) for pattern in _PATH_PATTERNS),
        *_hash_words(_WORD_PATTERN.findall(path), _PATH_BUCKETS),
        *(
            bool(pattern.search(" ".join(words)))
            for pattern in _KEYWORD_PATTERNS
            for words in (words_before, name_words, words_before[-1:])
        ),
        finding.before.rstrip("\"' \t").endswith((":", "=", "=>")),
        finding.after.startswith("@"),
        "PRIVATE KEY" in finding.after,
        *_hash_words(words_before + words_after, _WORD_BUCKETS),
    ]


def _is_plain_word(value: str) -> bool:
    return value.isalpha() and (value[1:].islower() or value.isupper())


def _compute_transition_features(value: str) -> list[float]:
    """Compute character-class transition frequencies and measures of repetition, sequential runs and entropy."""
    length = max(len(value), 1)
    char_classes = [
        (
            _LOWER
            if c.islower()
            else _UPPER if c.isupper() else _DIGIT if c.isdigit() else _OTHER
        )
        for c in value
    ]
    transitions = Counter(pairwise(char_classes))
    deltas = Counter(ord(b) - ord(a) for a, b in pairwise(value))
    return [
        *(transitions[a, b] / length for a in range(4) for b in range(4)),
        sum(
            count
            for (a, b), count in transitions.items()
            if a != b and _OTHER not in (a, b)
        )
        / length,
        deltas[0] / length,
        deltas[1] / length,
        max((len(list(run)) for _, run in groupby(value)), default=0) / length,
        sum(
            count / length * math.log2(length / count)
            for count in Counter(value).values()
        ),
    ]


def _compute_dictionary_coverage(value: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of characters covered by at least one dictionary word."""
    n_covered = covered_end = 0
    for start in range(len(value)):
        words = (value[start : start + length] for length in DICTIONARY_WORD_LENGTHS)
        covered_end = max(
            [covered_end, *(start + len(word) for word in words if word in dictionary)]
        )
        n_covered += start < covered_end
    return n_covered / max(len(value), 1)


def _hash_words(words: list[str], n_buckets: int) -> list[bool]:
    """Apply feature hashing, so the model can learn words outside the keyword patterns from reviewed findings."""
    active_buckets = {zlib.crc32(word.encode()) % n_buckets for word in words}
    return [bucket in active_buckets for bucket in range(n_buckets)]
