"""Exact Jaccard similarity join over one tile of sets.

Uses two optimisations from Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017). First, the
prefix index groups each shingle's posting list into blocks of equal set size, sorted by position, so a probe can skip
whole blocks (length filter) and the rest of a block (position filter). Second, a probe that resembles the previous one
reuses its overlap counts, updating them incrementally for the few shingles that differ.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from ardoise.llm.arrays import (
    mark_run_starts,
    distinct,
    from_list_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    sum_lists,
    take_lists,
)


def reach(size, overlap, threshold: Fraction):
    """Return the maximum size of a set that can match a set of `size`, given `overlap` shared shingles.

    The result is scaled by the threshold's numerator to keep it an integer. Accepts scalars, arrays and columns.
    """
    return (
        overlap * (threshold.numerator + threshold.denominator)
        - size * threshold.numerator
    )


class TileIndex:
    """The sets in a tile, with inverted indexes over those marked as `indexed`.

    Each set is represented by its size and its shared shingles in global order. Shingles unique to the set are not
    stored and are treated as sorting first.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        shingles: pa.ChunkedArray,
        indexed: np.ndarray,
        threshold: Fraction,
    ):
        values, self._offsets = from_list_array(shingles)
        vocabulary, self._tokens = np.unique(values, return_inverse=True)
        self._sizes, self._threshold = sizes, threshold
        self._marked = np.zeros(len(vocabulary), bool)
        set_indices = get_parent_indices(self._offsets)
        remaining = self._offsets[1:][set_indices] - np.arange(len(set_indices))
        in_prefix = (
            remaining * threshold.denominator
            >= sizes[set_indices] * threshold.numerator
        )
        self._prefix_lengths = sum_lists(in_prefix, self._offsets)

        entries = np.flatnonzero(indexed[set_indices])
        self._holders = set_indices[entries[np.argsort(self._tokens[entries])]]
        self._holder_offsets = lengths_to_offsets(
            np.bincount(self._tokens[entries], minlength=len(vocabulary))
        )

        entries = entries[in_prefix[entries]]
        entry_sets = set_indices[entries]
        block_keys = self._tokens[entries] << 32 | sizes[entry_sets]
        positions = sizes[entry_sets] - remaining[entries]
        order = np.lexsort((positions, block_keys))
        is_block_start = mark_run_starts(block_keys[order])
        self._blocks = block_keys[order][is_block_start]
        self._block_starts = np.flatnonzero(is_block_start)
        self._entries = (np.cumsum(is_block_start) - 1) << 32 | positions[order]
        self._entry_sets = entry_sets[order]

    def links(self, probes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe with the matching indexed sets that follow it in the tile, skipping probes with no match."""
        overlaps = np.zeros(len(self._sizes), np.int64)
        is_cached = np.zeros(len(self._sizes), bool)
        prev_tokens = self._tokens[:0]
        for probe in probes.tolist():
            tokens = self._tokens[self._offsets[probe] : self._offsets[probe + 1]]
            candidates = self._candidates(probe, tokens)
            if not len(candidates):
                continue
            if not self._carry_over(
                overlaps,
                prev_tokens,
                tokens,
                saved=self._sizes[candidates[is_cached[candidates]]].sum(),
            ):
                is_cached[:] = False
            uncached = candidates[~is_cached[candidates]]
            candidate_tokens, offsets = take_lists(
                self._tokens, self._offsets, uncached
            )
            overlaps[uncached], is_cached[uncached], prev_tokens = (
                sum_lists(self._among(candidate_tokens, tokens), offsets),
                True,
                tokens,
            )
            scaled_max_sizes = reach(
                self._sizes[probe], overlaps[candidates], self._threshold
            )
            if len(
                matches := candidates[
                    self._sizes[candidates] * self._threshold.numerator
                    <= scaled_max_sizes
                ]
            ):
                yield probe, matches

    def _candidates(self, probe: int, tokens: np.ndarray) -> np.ndarray:
        """Return the sets after the probe that pass the prefix, length and position filters."""
        size, (numerator, denominator) = (
            self._sizes[probe],
            self._threshold.as_integer_ratio(),
        )
        prefix = tokens[: self._prefix_lengths[probe]] << 32
        max_sizes = (
            reach(size, len(tokens) - np.arange(len(prefix)), self._threshold)
            // numerator
        )
        first_blocks = np.searchsorted(
            self._blocks, prefix | -(-size * numerator // denominator)
        )
        blocks = concat_ranges(
            first_blocks,
            np.maximum(
                np.searchsorted(self._blocks, prefix | max_sizes, "right")
                - first_blocks,
                0,
            ),
        )
        candidate_sizes = self._blocks[blocks] & 0xFFFFFFFF
        max_positions = candidate_sizes + (size + candidate_sizes) * -numerator // (
            numerator + denominator
        )
        starts = self._block_starts[blocks]
        ends = np.searchsorted(self._entries, blocks << 32 | max_positions, "right")
        is_candidate = np.zeros(len(self._sizes), bool)
        is_candidate[self._entry_sets[concat_ranges(starts, ends - starts)]] = True
        return probe + 1 + np.flatnonzero(is_candidate[probe + 1 :])

    def _carry_over(
        self,
        overlaps: np.ndarray,
        prev_tokens: np.ndarray,
        tokens: np.ndarray,
        saved: int,
    ) -> bool:
        """Update `overlaps` for the new probe and return True, if that reads fewer than `saved` postings."""
        if not saved:
            return False
        added = tokens[~self._among(tokens, prev_tokens)]
        removed = prev_tokens[~self._among(prev_tokens, tokens)]
        delta = np.concatenate([added, removed])
        if (
            self._holder_offsets[delta + 1] - self._holder_offsets[delta]
        ).sum() >= saved:
            return False
        for sign, changed in ((1, added), (-1, removed)):
            set_indices, _ = take_lists(self._holders, self._holder_offsets, changed)
            overlaps += sign * np.bincount(set_indices, minlength=len(overlaps))
        return True

    def _among(self, tokens: np.ndarray, other_tokens: np.ndarray) -> np.ndarray:
        self._marked[other_tokens] = True
        is_member = self._marked[tokens]
        self._marked[other_tokens] = False
        return is_member


def join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Run the similarity join between blocks `low` and `high`, which may be the same block.

    Pairs are not materialised. Returns one row per matched `set_id`: `links` is the number of documents it matches in
    this tile, with each set weighted by its `members`, and `root` is the lowest set ID in its connected component
    within the tile. Matches within a clique are already known and are excluded.
    """
    tile = tile.sort_by([("block", "ascending"), ("place", "ascending")])
    set_ids, sizes, member_counts, blocks = (
        tile[name].to_numpy() for name in ("set_id", "size", "members", "block")
    )
    index = TileIndex(
        sizes, tile["shingles"], blocks == tile["high"][0].as_py(), threshold
    )
    link_counts = np.zeros(len(set_ids), np.int64)
    roots = set_ids.copy()
    cliques = (
        tile["clique"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    for probe, matches in index.links(np.flatnonzero(blocks == tile["low"][0].as_py())):
        matches = matches[(cliques[matches] != cliques[probe]) | (cliques[probe] < 0)]
        link_counts[probe] += member_counts[matches].sum()
        link_counts[matches] += member_counts[probe]
        if (roots[matches] != roots[probe]).any():
            roots_to_merge = distinct(np.append(roots[matches], roots[probe]))
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return pa.table({"set_id": set_ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )
