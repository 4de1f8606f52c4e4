"""NumPy helpers for ragged arrays, stored as a flat array of values with `offsets` marking the start of each list."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, and the multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def take_lists(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the lists at `indices`, which may contain duplicates."""
    starts = offsets[indices]
    lengths = offsets[1:][indices] - starts
    return values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list. Empty lists sum to 0, and boolean lists to their number of true values."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, np.result_type(values.dtype, np.int64))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous one. The first entry is always true."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    sorted_values = np.sort(values)
    return sorted_values[mark_run_starts(sorted_values)]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    lists: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list array, which must not contain nulls."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * _MIX_A
    bits = (bits ^ (bits >> 27)) * _MIX_B
    return (bits ^ (bits >> 31)).view(np.int64)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` values. The inputs must already be hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for shift in range(width):
        combined *= _GOLDEN
        combined += hashes[shift : shift + num_windows].view(np.uint64)
    return mix64(combined)


@dataclass(frozen=True)
class KeyIndex:
    """A linear-probing hash table for vectorised lookup of 64-bit keys.

    It consists of two flat arrays, so it can be serialised or memory-mapped as is.
    """

    keys: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "KeyIndex":
        """Build an index over `keys`, which must be distinct."""
        index = cls(
            np.asarray(keys, np.int64),
            np.full(4 << len(keys).bit_length(), -1, np.int32),
        )
        pending = np.arange(len(keys))
        probes = index._first_slots(index.keys)
        while len(pending):
            is_free = index.slots[probes] < 0
            index.slots[probes[is_free]] = pending[is_free]
            collided = index.slots[probes] != pending
            pending = pending[collided]
            probes = (probes[collided] + 1) % len(index.slots)
        return index

    def find(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the position of each query key in `keys`, or -1 if it is missing."""
        if not len(self.keys):
            return np.full(len(query_keys), -1, np.int32)
        probes = self._first_slots(query_keys)
        positions = self.slots[probes]
        collisions = np.flatnonzero(
            (positions >= 0) & (self.keys[positions] != query_keys)
        )
        while len(collisions):
            probes[collisions] = (probes[collisions] + 1) % len(self.slots)
            positions[collisions] = candidates = self.slots[probes[collisions]]
            collisions = collisions[
                (candidates >= 0) & (self.keys[candidates] != query_keys[collisions])
            ]
        return positions

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            (keys.view(np.uint64) * _GOLDEN) >> (65 - len(self.slots).bit_length())
        ).view(np.int64)
