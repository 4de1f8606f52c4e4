"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its pieces' squared
lengths under intra-document attention. Pieces are placed longest first, each in the best-scoring sequence with
enough capacity left in all three dimensions (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

The result matches a single global best-fit pass. Pieces of equal length are interchangeable, so the layout is planned
from a length histogram, whose size does not grow with the corpus. Each piece then looks up its position in the plan
by its rank among pieces of the same length.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    inline_outer,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from ardoise.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from ardoise.llm.bpe import Codec
from ardoise.llm.texts import apply_text_udf
from ardoise.operators.joins import lookup
from ardoise.sources.scratch import materialize

PIECES_PER_GROUP = 8192


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacities and the heuristic for choosing among the sequences that can fit a piece.

    `attention` is relative to the cost of one full-length piece. `weights` apply to tokens, documents and attention.
    The `norm` rule minimizes the weighted residual capacity; `dot` maximizes the weighted dot product of remaining
    capacity and demand.
    """

    tokens: int = 2048
    documents: int = 512
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self):
        if min(self.tokens, self.documents, self.capacity[2]) < 1 or self.rule not in (
            "norm",
            "dot",
        ):
            raise ValueError(
                "every capacity must admit one token, and the rule must be norm or dot"
            )

    @property
    def capacity(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents, math.floor(self.attention * self.tokens**2)],
            np.float64,
        )

    @property
    def longest_piece(self) -> int:
        """Maximum piece length, in tokens."""
        return min(self.tokens, math.isqrt(int(self.capacity[2])))


class Placement(NamedTuple):
    """An assignment of the pieces of one `length`, ranked `first` to `last`, to sequences starting at `sequence`.

    Every target sequence receives `each` pieces and already contains `filled` tokens.
    """

    length: int
    first: int
    last: int
    each: int
    sequence: int
    filled: int


def split_into_pieces(
    docs: DataFrame, codec: Codec, length: int, end_id: int, with_ids: bool = True
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces of `length` ids. The last may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start`, `length`, `ids_crc32` (over little-endian 32-bit ids) and, if
    `with_ids` is set, `ids`. Null or empty text yields one piece containing only `end_id`. Every row is processed,
    regardless of its `doc_id`.
    """
    fields = {
        "piece": "int",
        "start": "bigint",
        "length": "bigint",
        "ids_crc32": "bigint",
    }
    fields |= {"ids": "array<int>"} if with_ids else {}

    def encode_and_split(texts: pa.Array) -> pa.ListArray:
        ids, offsets = from_list_array(codec.encode(texts))
        ids, offsets = np.insert(ids, offsets[1:], end_id).astype(
            "<i4"
        ), offsets + np.arange(len(offsets))
        piece_counts = -(-np.diff(offsets) // length)
        piece_indices = concat_ranges(0, piece_counts)
        bounds = np.append(
            np.repeat(offsets[:-1], piece_counts) + piece_indices * length, len(ids)
        )
        checksums = np.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(bounds.tolist())],
            np.int64,
        )
        columns = [
            piece_indices.astype(np.int32),
            piece_indices * length,
            np.diff(bounds),
            checksums,
            to_list_array(ids, bounds),
        ]
        return to_list_array(
            pa.StructArray.from_arrays(columns[: len(fields)], list(fields)),
            lengths_to_offsets(piece_counts),
        )

    pieces = apply_text_udf(
        encode_and_split, f"array<struct<{', '.join(map(' '.join, fields.items()))}>>"
    )
    return docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", inline_outer("pieces")
    )


def pack_pieces(
    pieces: DataFrame,
    config: PackingConfig = PackingConfig(),
    group_size: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Add a `sequence_id` and a contiguous, zero-based `offset` to rows with a `length` column.

    Every row is placed, including duplicates, and a null length counts as zero tokens. Pieces of equal length are
    placed in input order. Raises `ValueError` if a piece is too long for any sequence. Pieces of each length join to
    the plan in groups of `group_size` to avoid hot keys; the group size does not affect the result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    numbered, length_ranges = _group_into_length_ranges(pieces)
    length_counts = sorted(
        map(tuple, length_ranges.groupBy("_length").sum("rows").collect()), reverse=True
    )
    if length_counts and length_counts[0][0] > config.longest_piece:
        raise ValueError(f"a piece of {length_counts[0][0]} tokens fits no sequence")
    placements = np.fromiter(
        plan_best_fit(length_counts, config), (np.int64, len(Placement._fields))
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(placements.T), [f"_{name}" for name in Placement._fields])
    )
    # Convert the plan to row number ranges first, so the potentially large pieces table is joined only once.
    slots = (
        length_ranges.join(broadcast(plan), "_length")
        .selectExpr(
            "*",
            "greatest(low, _first - _shift) AS _low",
            "least(low + rows - 1, _last - _shift) AS _high",
        )
        .where("_low <= _high")
        .selectExpr(
            "*",
            f"explode(sequence(_low DIV {group_size}, _high DIV {group_size})) AS _group",
        )
        .drop("low", "rows")
    )
    grouped = numbered.selectExpr("*", f"_row DIV {group_size} AS _group")
    assigned = lookup(grouped, slots, ["_length", "_group"]).where(
        "_row BETWEEN _low AND _high"
    )
    return assigned.select(
        *pieces.columns,
        expr("_sequence + (_row + _shift - _first) DIV _each AS sequence_id"),
        expr("_filled + (_row + _shift - _first) % _each * _length AS offset"),
    )


def pack_documents(
    docs: DataFrame,
    codec: Codec,
    end_id: int,
    config: PackingConfig = PackingConfig(),
    with_ids: bool = True,
) -> DataFrame:
    """Run `split_into_pieces`, then `pack_pieces`. Only documents too long for a single sequence are split."""
    return pack_pieces(
        split_into_pieces(docs, codec, config.longest_piece, end_id, with_ids), config
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per sequence, with its token `ids` and its pieces' `doc_ids` and `lengths` in order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id",
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return each one's sequence and offset. Ties go to the oldest sequence."""
    remaining_capacity = np.repeat(config.capacity[:, None], len(lengths), axis=1)
    sequences = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    num_open = 0
    for piece, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length * length], np.float64)
        if (
            sequence_id := _find_best_fit(
                remaining_capacity[:, :num_open], demand, config
            )
        ) is None:
            sequence_id, num_open = num_open, num_open + 1
        sequences[piece], offsets[piece] = (
            sequence_id,
            config.tokens - remaining_capacity[0, sequence_id],
        )
        remaining_capacity[:, sequence_id] -= demand
    return sequences, offsets


def plan_best_fit(
    length_counts: Iterable[tuple[int, int]], config: PackingConfig
) -> Iterator[Placement]:
    """Yield placements equivalent to `best_fit` from (length, count) pairs, without iterating over individual pieces.

    Adjacent sequences with identical contents form a run and are filled in one step. A run is split only where the
    pieces of a length are exhausted, so there are at most two runs per length.
    """
    remaining_capacity, bounds = np.empty((3, 0)), [0]
    for length, count in length_counts:
        demand = np.array([length, 1, length * length], np.float64)
        rank = 0
        # Under `dot`, adding a piece lowers a sequence's score for the next one. Otherwise it stays best until full.
        is_round_robin = config.rule == "dot" and np.dot(config.weights, demand) > 0
        while num_unplaced := count - rank:
            run = _find_best_fit(remaining_capacity, demand, config)
            available = config.capacity if run is None else remaining_capacity[:, run]
            max_pieces = int((available[demand > 0] // demand[demand > 0]).min())
            pieces_per_sequence = (
                1
                if is_round_robin and run is not None
                else min(max_pieces, num_unplaced)
            )
            if run is None:
                run = remaining_capacity.shape[1]
            end = bounds[run] + num_unplaced // pieces_per_sequence
            if run == remaining_capacity.shape[1] or end < bounds[run + 1]:
                remaining_capacity = np.insert(
                    remaining_capacity, run, available, axis=1
                )
                bounds.insert(run + 1, end)
            num_placed = pieces_per_sequence * (bounds[run + 1] - bounds[run])
            yield Placement(
                length,
                rank,
                rank + num_placed - 1,
                pieces_per_sequence,
                bounds[run],
                config.tokens - int(remaining_capacity[0, run]),
            )
            remaining_capacity[:, run] -= pieces_per_sequence * demand
            rank += num_placed


def _find_best_fit(
    remaining_capacity: np.ndarray, demand: np.ndarray, config: PackingConfig
) -> int | None:
    """Return the index of the first `remaining_capacity` column that best fits `demand`, or None if none fits."""
    candidates = np.flatnonzero((remaining_capacity >= demand[:, None]).all(axis=0))
    if not len(candidates):
        return None
    weights = np.array(config.weights) / config.capacity**2
    available = remaining_capacity.take(candidates, axis=1)
    if config.rule == "norm":
        return int(candidates[(weights @ (available - demand[:, None]) ** 2).argmin()])
    return int(candidates[((weights * demand) @ available).argmax()])


def _group_into_length_ranges(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the pieces with `_length` and `_row` columns, and the row number range for each length and partition.

    A range covers `rows` rows starting at `low`. Adding its `_shift` to a row number gives the piece's zero-based
    rank among all pieces of the same length.
    """
    row_id = monotonically_increasing_id()
    with_row_ids = pieces.withColumns(
        {"_length": zeroifnull("length").cast("bigint"), "_row": row_id}
    )
    sorted_pieces = with_row_ids.sortWithinPartitions("_length", "_row").withColumns(
        {"_row": row_id, "_part": spark_partition_id()}
    )
    # Materialize the row numbers so that ranks stay stable across task retries.
    numbered = materialize(sorted_pieces)
    length_ranges = numbered.groupBy("_length", "_part").agg(
        F.count("*").alias("rows"), F.min("_row").alias("low")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("_length").orderBy("_part")
    ) - col("rows")
    return numbered, materialize(
        length_ranges.withColumn("_shift", preceding_rows - col("low")).drop("_part")
    )
