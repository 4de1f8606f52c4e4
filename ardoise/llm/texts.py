"""Utilities for processing texts with NumPy in slices of a few megabytes and splitting them into words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, desc, lit, make_valid_utf8

from ardoise.llm.arrays import mark_run_starts, lengths_to_offsets
from ardoise.llm.memory import iter_and_release_memory

# Target slice size. A task's working arrays are tens of times larger than the slice. Longer texts are never split.
SLICE_BYTES = 3 * 2**20
# Number of partial word counts a task buffers before aggregating and emitting them.
COUNTS_PER_FLUSH = 1_000_000


def text_of(column: Column | str = "text") -> Column:
    """Sanitise a text column for the operators, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def slice_by_size(sizes: np.ndarray) -> list[slice]:
    """Split rows with the given byte sizes into contiguous slices of about `SLICE_BYTES`."""
    starts = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES)
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def slice_texts(texts: pa.Array) -> list[slice]:
    """Split a batch of texts into contiguous slices of about `SLICE_BYTES`."""
    return slice_by_size(pc.binary_length(texts).to_numpy())


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, *extra_columns: Column
) -> Column:
    """Apply `func` to slices of `text` and `extra_columns` as an Arrow UDF that evaluates each row only once."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in iter_and_release_memory(batches):
            columns = batch if isinstance(batch, tuple) else (batch,)
            for rows in slice_texts(columns[0]):
                yield func(*(column[rows] for column in columns))

    return arrow_udf(apply, return_type).asNondeterministic()(text_of(), *extra_columns)


def with_text_columns(
    docs: DataFrame,
    func: Callable[..., dict],
    columns: dict[str, str],
    *extra_columns: Column,
) -> DataFrame:
    """Add `columns` (a mapping of name to type) computed by `func`, which takes texts and returns one array per name."""

    def as_struct(*arrays: pa.Array) -> pa.StructArray:
        results = func(*arrays)
        return pa.StructArray.from_arrays(
            [results[name] for name in columns], list(columns)
        )

    # Store the intermediate struct under an output column's name so that it cannot overwrite an unrelated column.
    struct_name = next(iter(columns))
    struct_df = docs.withColumn(
        struct_name,
        apply_text_udf(
            as_struct, ", ".join(map(" ".join, columns.items())), *extra_columns
        ),
    )
    return struct_df.withColumns({name: col(struct_name)[name] for name in columns})


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from data and offset buffers."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across tasks."""
    hashes = map(
        xxhash.xxh3_64_intdigest,
        strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
    )
    return np.fromiter(hashes, np.uint64, len(strings)).view(np.int64)


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts: `codes` index into `distinct`, and `offsets` delimit each text."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word occurrence."""
        return hash_strings(self.distinct)[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    data, offsets = strings_to_buffers(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    follows_boundary = np.concatenate([[True], ~is_word_byte])
    follows_boundary[offsets] = True
    is_word_start = follows_boundary[:-1] & is_word_byte
    word_bytes = data[is_word_byte]
    words = buffers_to_strings(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return Words.of(words, np.searchsorted(np.flatnonzero(is_word_start), offsets))


def find_frequent_words(
    docs: DataFrame, split: Callable[[pa.Array], Words], byte_lengths: range, limit: int
) -> list[bytes]:
    """Return the corpus's `limit` most frequent words with a length in `byte_lengths`, breaking ties by byte order."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("uses", "sum")])
        )
        return pa.table({"word": sums["word"], "uses": sums["uses_sum"]}).to_batches()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in iter_and_release_memory(batches):
            for rows in slice_texts(batch["text"]):
                words = split(batch["text"][rows])
                sizes = pc.binary_length(words.distinct).to_numpy()
                word_counts = pa.table(
                    {
                        "word": words.distinct.cast(pa.binary()),
                        "uses": np.bincount(words.codes),
                    }
                )
                buffer.append(
                    word_counts.filter(
                        (sizes >= byte_lengths.start) & (sizes < byte_lengths.stop)
                    )
                )
                if sum(map(len, buffer)) >= COUNTS_PER_FLUSH:
                    yield from merge_counts(buffer)
                    buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts = docs.select(text_of().alias("text")).mapInArrow(
        count_words, "word binary, uses bigint"
    )
    totals = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    return (
        totals.orderBy(desc("uses"), "word").limit(limit).toArrow()["word"].to_pylist()
    )
