"""Count tokens under a unigram model, using a trie to share Viterbi computations across common prefixes.

The best segmentation of a prefix does not depend on what follows it, so each task builds a trie of the distinct
pre-tokens in the current slice and computes the forward score once per node. A pre-token's count is stored at its
terminal node, and a document's count is a sum of lookups. No token IDs are generated and no shuffle is needed.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ardoise.llm.arrays import (
    KeyIndex,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    sum_lists,
)
from ardoise.llm.texts import (
    Words,
    buffers_to_strings,
    strings_to_buffers,
    with_text_columns,
)

# SentencePiece's space marker, and its penalty for unknown characters relative to the lowest-scoring piece.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model stored as a trie of reversed pieces with log-probabilities. Arc i leads to state i + 1."""

    arcs: KeyIndex
    arc_scores: np.ndarray

    @classmethod
    def of(cls, pieces: Mapping[str, float]) -> "UnigramModel":
        """Build a model from piece scores. Out-of-vocabulary characters fall back to one token per byte."""
        if any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece) for piece in pieces
        ):
            raise ValueError("a piece spans two words")
        unknown_score = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        scores = {
            bytes([byte]): 0.0 if byte & 0xC0 == 0x80 else unknown_score
            for byte in range(0x100)
        }
        scores |= {
            piece.replace(SPACE_MARKER, " ").encode(): score
            for piece, score in pieces.items()
        }
        arcs: dict[int, int] = {}
        terminal_arcs = []
        for piece in scores:
            state = 0
            for byte in reversed(piece):
                state = arcs.setdefault(state << 8 | byte, len(arcs) + 1)
            terminal_arcs.append(state - 1)
        # Sums of single-precision numbers are exact in double precision, so equal scores compare equal.
        arc_scores = np.full(len(arcs), np.nan, np.float32)
        arc_scores[terminal_arcs] = list(scores.values())
        return cls(KeyIndex.of(list(arcs)), arc_scores)

    @classmethod
    def load(cls, path: str) -> "UnigramModel":
        """Load a model from a SentencePiece file."""
        return cls.of(load_piece_scores(path))

    def measure(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each text's `n_pre_tokens`, and the `n_tokens` and `log_probability` of its best segmentation."""
        words = pre_tokenize(texts)
        order = pc.sort_indices(words.distinct).to_numpy()
        trie = PrefixTrie(words.distinct.take(order))
        best_scores = np.empty(len(order), np.complex128)
        best_scores[order] = self._forward(trie)[trie.terminals]
        totals = sum_lists(best_scores[words.codes], words.offsets)
        return {
            "n_pre_tokens": np.diff(words.offsets),
            "n_tokens": -totals.imag.astype(np.int64),
            "log_probability": totals.real.copy(),
        }

    def _forward(self, trie: "PrefixTrie") -> np.ndarray:
        """Return each node's Viterbi score, with the negated token count as the imaginary part.

        NumPy orders complex numbers by the real part first, so a single maximum picks the best score and breaks ties
        by fewest tokens.
        """
        targets, sources, scores = self._pieces_ending_at_nodes(trie)
        order = np.argsort(targets, kind="stable")
        sources = sources[order]
        edge_scores = scores[order] - 1j
        edge_offsets = lengths_to_offsets(np.bincount(targets))
        best_scores = np.zeros(len(trie.ends) + 1, np.complex128)
        for start, end in pairwise(trie.levels.tolist()):
            edges = slice(edge_offsets[start], edge_offsets[end])
            best_scores[start:end] = np.maximum.reduceat(
                best_scores[sources[edges]] + edge_scores[edges],
                edge_offsets[start:end] - edges.start,
            )
        return best_scores

    def _pieces_ending_at_nodes(self, trie: "PrefixTrie") -> tuple[np.ndarray, ...]:
        """Return the lattice edges as target nodes, source nodes and scores, one for each piece that ends a prefix."""
        nodes = np.arange(len(trie.ends), dtype=np.int32) + 1
        positions = trie.ends
        states = np.zeros(len(positions), np.int64)
        edges = [(nodes[:0], nodes[:0], self.arc_scores[:0])]
        while len(positions):
            arcs = self.arcs.find(states << 8 | trie.data[positions])
            is_piece = (arcs >= 0) & ~np.isnan(self.arc_scores[arcs])
            edges.append(
                (
                    nodes[is_piece],
                    trie.node_before[positions[is_piece]],
                    self.arc_scores[arcs[is_piece]],
                )
            )
            can_extend = (arcs >= 0) & (trie.node_before[positions] > 0)
            nodes = nodes[can_extend]
            positions = positions[can_extend] - 1
            states = arcs[can_extend].astype(np.int64) + 1
        return tuple(map(np.concatenate, zip(*edges)))


class PrefixTrie:
    """A trie of sorted, distinct, non-empty words. Nodes are numbered in level order, with the root as node 0.

    data          the concatenated bytes of the words
    node_before   for each byte, the node of the preceding prefix
    ends          for each non-root node, the index of its last byte in `data`
    levels        the first node at each depth
    terminals     the terminal node of each word
    """

    def __init__(self, words: pa.Array):
        self.data, offsets = strings_to_buffers(words)
        lengths = np.diff(offsets)
        word_indices = get_parent_indices(offsets)
        depths = concat_ranges(0, lengths)
        prev_lengths = np.append(0, lengths)[word_indices]
        is_mismatch = (depths >= prev_lengths) | (
            self.data != self.data[np.arange(len(word_indices)) - prev_lengths]
        )
        cumulative_mismatches = lengths_to_offsets(is_mismatch)
        is_new = (
            cumulative_mismatches[1:] > cumulative_mismatches[offsets[word_indices]]
        )
        level_order = np.argsort(
            depths.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable"
        )
        nodes = np.empty(len(word_indices), np.int32)
        nodes[level_order] = np.cumsum(is_new[level_order])
        self.node_before = np.where(depths > 0, np.roll(nodes, 1), 0)
        self.ends = level_order[is_new[level_order]]
        self.levels = 1 + lengths_to_offsets(np.bincount(depths[self.ends]))
        self.terminals = nodes[offsets[1:] - 1]


def load_piece_scores(path: str) -> dict[str, float]:
    """Load the non-special pieces and their log-probabilities from a SentencePiece model that does not normalise text.

    Unigram models store log-probabilities. BPE models only store ranks, so probabilities are derived from Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    if model.normalize("Ａ  b") != "▁Ａ▁▁b":
        raise ValueError(f"{path} normalises its text, which is not supported")
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
    if (scores == scores.round()).all():
        weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(weights / weights.sum())
    return dict(
        zip(map(model.id_to_piece, piece_ids), scores.astype(np.float32).tolist())
    )


def pre_tokenize(texts: pa.Array) -> Words:
    """Prepend a space to each non-empty text, then split before each run of spaces."""
    data, offsets = strings_to_buffers(pc.replace_substring(texts, SPACE_MARKER, " "))
    is_non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
    offsets = offsets + lengths_to_offsets(is_non_empty)
    is_space = data == ord(" ")
    is_start = is_space & ~np.roll(is_space, 1)
    is_start[offsets[:-1][is_non_empty]] = True
    starts = np.flatnonzero(is_start)
    return Words.of(
        buffers_to_strings(data, np.append(starts, len(data))),
        np.searchsorted(starts, offsets),
    )


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add `n_pre_tokens`, and the `n_tokens` and `log_probability` of the most likely segmentation of the full `text`.

    Ties between segmentations are broken by fewest tokens. Null or empty texts get zeros. Each row is counted
    independently, regardless of its other columns.
    """
    columns = {
        "n_pre_tokens": "bigint",
        "n_tokens": "bigint",
        "log_probability": "double",
    }
    return with_text_columns(docs, model.measure, columns)
