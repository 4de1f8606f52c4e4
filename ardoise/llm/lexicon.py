"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored in a file that tasks memory-map.

Each arc consumes one byte and emits the common id prefix of all words reachable through it. Emitting as early as
possible leaves words with a common suffix with the same remaining output, so they share states (Mihov and Maurel,
"Direct Construction of Minimal Acyclic Subsequential Transducers", 2001).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from ardoise.llm.arrays import KeyIndex, lengths_to_offsets, take_lists
from ardoise.llm.texts import strings_to_buffers

# End-of-word arc label. This byte never occurs in UTF-8.
_END = 0xFF
# File layout: a header with the start state and each array's length, followed by arrays of these dtypes.
_ARRAY_DTYPES = ("<i8", "<i4", "<i4", "<i4", "<i4")


@dataclass(frozen=True)
class Lexicon:
    """An FST with arcs keyed by state and byte. Each arc has a target state and ids delimited by `output_offsets`."""

    start: int
    arcs: KeyIndex
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, entries: Mapping[bytes, Sequence[int]]) -> "Lexicon":
        """Build the minimal transducer that maps each word to its ids and rejects all other input."""
        states: dict[tuple, int] = {(): 0}

        def build_state(
            group: list[tuple[bytes, tuple]], depth: int, num_emitted: int
        ) -> int:
            out_arcs = []
            for label, subgroup in groupby(group, lambda entry: entry[0][depth]):
                subgroup = list(subgroup)
                id_prefix = commonprefix([ids for _, ids in subgroup])
                target = (
                    0
                    if label == _END
                    else build_state(subgroup, depth + 1, len(id_prefix))
                )
                out_arcs.append((label, target, id_prefix[num_emitted:]))
            return states.setdefault(tuple(out_arcs), len(states))

        start = build_state(
            sorted((word + bytes([_END]), tuple(ids)) for word, ids in entries.items()),
            0,
            0,
        )
        arcs = [
            (state << 8 | label, target, ids)
            for out_arcs, state in states.items()
            for label, target, ids in out_arcs
        ]
        keys, targets, outputs = zip(*arcs) if arcs else ((), (), ())
        flat_outputs = np.fromiter(chain.from_iterable(outputs), np.int32)
        return cls(
            start,
            KeyIndex.of(keys),
            np.array(targets, np.int32),
            lengths_to_offsets(list(map(len, outputs))),
            flat_outputs,
        )

    def to_bytes(self) -> bytes:
        """Serialize to the lexicon file format."""
        arrays = (
            self.arcs.keys,
            self.arcs.slots,
            self.targets,
            self.output_offsets,
            self.outputs,
        )
        header = np.array([self.start, *map(len, arrays)], "<i8").tobytes()
        return header + b"".join(
            array.astype(dtype).tobytes() for array, dtype in zip(arrays, _ARRAY_DTYPES)
        )

    @classmethod
    def open(cls, path: str) -> "Lexicon":
        """Memory-map a local lexicon file so that all processes on a machine share one copy."""
        buffer = np.memmap(path, np.uint8, "r")
        header = np.frombuffer(buffer, "<i8", 1 + len(_ARRAY_DTYPES))
        arrays, offset = [], header.nbytes
        for dtype, length in zip(_ARRAY_DTYPES, header[1:]):
            arrays.append(np.frombuffer(buffer, dtype, length, offset))
            offset += arrays[-1].nbytes
        return cls(int(header[0]), KeyIndex(*arrays[:2]), *arrays[2:])

    def translate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of accepted words, plus their token ids and offsets. Traversal is vectorized across words."""
        data, offsets = strings_to_buffers(words)
        labels = np.insert(data, offsets[1:], _END)
        offsets = offsets + np.arange(len(offsets))
        path = np.full(len(labels), -1, np.int32)
        positions = offsets[:-1]
        states = np.full(len(words), self.start)
        while len(positions):
            path[positions] = arcs = self.arcs.find(states << 8 | labels[positions])
            active = (arcs >= 0) & (labels[positions] != _END)
            positions = positions[active] + 1
            states = self.targets[arcs[active]].astype(np.int64)
        accepted = path[offsets[1:] - 1] >= 0
        arcs, arc_offsets = take_lists(path, offsets, np.flatnonzero(accepted))
        ids, id_offsets = take_lists(self.outputs, self.output_offsets, arcs)
        return accepted, ids, id_offsets[arc_offsets]
