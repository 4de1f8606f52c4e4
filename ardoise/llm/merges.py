"""Exact byte-pair encoding (BPE) merges. The lowest-ranked pair is merged first, and ties go to the leftmost pair."""

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ardoise.llm.arrays import KeyIndex, lengths_to_offsets, concat_ranges
from ardoise.llm.texts import strings_to_buffers

# Vectorized merging is quadratic in word length, so longer words use a heap. Both produce the same ids.
MAX_VECTORIZED_LENGTH = 48


def byte_alphabet() -> list[str]:
    """Return the byte-level BPE alphabet. Printable non-space bytes map to themselves, the rest to U+0100 onward."""
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(fallback_code_points)
        )
        for byte in range(0x100)
    ]


@dataclass(frozen=True)
class Merges:
    """A BPE merge table: ids of word-internal and word-final bytes, id pairs by rank, and each pair's merged id."""

    inner_ids: np.ndarray
    final_ids: np.ndarray
    pairs: KeyIndex
    merged_ids: np.ndarray

    @classmethod
    def of(cls, model: dict) -> "Merges":
        """Build the merge table from the `model` section of a tokenizer file."""
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        return cls(
            np.array([vocab[symbol] for symbol in byte_alphabet()], np.int64),
            np.array([vocab[symbol + suffix] for symbol in byte_alphabet()], np.int64),
            KeyIndex.of(
                [vocab[left] << 32 | vocab[right] for left, right in model["merges"]]
            ),
            np.array(
                [vocab[left + right] for left, right in model["merges"]], np.int32
            ),
        )

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning their token ids and offsets."""
        data, offsets = strings_to_buffers(words)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        symbols = self.inner_ids[data]
        symbols[offsets[1:] - 1] = self.final_ids[data[offsets[1:] - 1]]
        long_words = np.flatnonzero(lengths > MAX_VECTORIZED_LENGTH)
        self._merge_in_step(symbols, starts, lengths)
        ranks = (
            dict(zip(self.pairs.keys.tolist(), range(len(self.merged_ids))))
            if len(long_words)
            else {}
        )
        for word in long_words:
            ids = self._merge_by_heap(
                symbols[offsets[word] : offsets[word + 1]].tolist(), ranks
            )
            symbols[starts[word] : starts[word] + len(ids)], lengths[word] = ids, len(
                ids
            )
        return symbols[concat_ranges(starts, lengths)].astype(
            np.int32
        ), lengths_to_offsets(lengths)

    def _merge_in_step(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply vectorized merges in place.

        Words of equal length are batched into a matrix, merged once each, and carried into the next shorter batch.
        """
        words = np.empty(0, np.int64)
        rows = np.empty(0, np.int64)
        for width in range(min(lengths.max(initial=0), MAX_VECTORIZED_LENGTH), 1, -1):
            columns = np.arange(width)
            new_words = np.flatnonzero(lengths == width)
            words = np.concatenate([words, new_words])
            rows = np.concatenate(
                [rows.reshape(-1, width), symbols[starts[new_words, None] + columns]]
            )
            ranks = self.pairs.find((rows[:, :-1] << 32 | rows[:, 1:]).ravel()).reshape(
                -1, width - 1
            )
            # Viewed as unsigned, the -1 that marks an unmergeable pair becomes the highest rank.
            positions = ranks.view(np.uint32).argmin(axis=1)
            best_ranks = ranks[np.arange(len(words)), positions]
            done = best_ranks < 0
            symbols[starts[words[done], None] + columns], lengths[words[done]] = (
                rows[done],
                width,
            )
            words = words[~done]
            rows = rows[~done]
            positions = positions[~done]
            rows[np.arange(len(words)), positions] = self.merged_ids[best_ranks[~done]]
            rows = rows[columns != positions[:, None] + 1]
        symbols[starts[words]], lengths[words] = rows, 1

    def _merge_by_heap(self, symbols: list[int], ranks: dict[int, int]) -> list[int]:
        symbols.append(-1)
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))

        def get_pair_rank(left: int) -> int | None:
            return (
                ranks.get(symbols[left] << 32 | symbols[next_pos[left]])
                if symbols[left] >= 0
                else None
            )

        heap = sorted(
            (rank, left)
            for left in range(len(symbols))
            if (rank := get_pair_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_pair_rank(left) == rank:
                right = next_pos[left]
                symbols[left], symbols[right] = int(self.merged_ids[rank]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for changed_pos in (prev_pos[left], left):
                    if (rank := get_pair_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return [symbol for symbol in symbols if symbol >= 0]
