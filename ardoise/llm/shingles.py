"""Build each document's set of word shingles and keep those shared with another document.

Shingles are identified by a 64-bit hash. Most occur in only one document and cannot contribute to an intersection, so
after one shuffle to count them, each set is represented by its size and its shared shingles.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode

from ardoise.llm.arrays import (
    KeyIndex,
    to_list_array,
    mark_run_starts,
    from_list_array,
    lengths_to_offsets,
    get_parent_indices,
    mix64,
    concat_ranges,
    sum_lists,
    hash_windows,
)
from ardoise.llm.memory import iter_and_release_memory
from ardoise.llm.texts import split_words, slice_texts
from ardoise.session import get_shuffle_partitions

# Target number of shingles per bucket, which bounds task memory.
SHINGLES_PER_BUCKET = 1_500_000
# Sample one in this many shingle occurrences to detect hot keys that would skew a bucket. Only affects partitioning.
NOTE_ONE_IN = 256
# Maximum number of hot shingles sent to each task (about 10 MB).
MAX_HOT_SHINGLES = 250_000

_BUCKET_SCHEMA = "bucket int, doc_ids array<bigint>"


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each ASCII-lowercased text, and their offsets.

    A text with at least one word but fewer than `width` produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(padded_offsets[-1], np.int64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = words.hashes()
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = hash_windows(padded, width)[concat_ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_first = mark_run_starts(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(sum_lists(is_first, offsets))


def compute_set_sizes(docs: DataFrame, width: int) -> DataFrame:
    """Return each `doc_id`, its set `size`, and a shingle sample (`noted`) for `find_shared_shingles` to detect skew."""

    def compute_sizes_and_samples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, shingles, offsets in _iter_shingle_sets(batches, width):
            is_sampled = (
                mix64(shingles + doc_ids[get_parent_indices(offsets)]) % NOTE_ONE_IN
                == 0
            )
            samples = to_list_array(
                shingles[is_sampled], lengths_to_offsets(sum_lists(is_sampled, offsets))
            )
            yield pa.record_batch(
                {"doc_id": doc_ids, "size": np.diff(offsets), "noted": samples}
            )

    return docs.mapInArrow(
        compute_sizes_and_samples, "doc_id bigint, size bigint, noted array<bigint>"
    )


def find_shared_shingles(
    docs: DataFrame, sizes: DataFrame, width: int, min_shared_ratio: Fraction
) -> DataFrame:
    """Return each set's `doc_id`, `size` and the `shingles` it shares with other sets, rarest first.

    Sets whose fraction of shared shingles is below `min_shared_ratio` are dropped. Shingles are packed into arrays and
    shuffled by hash for counting, then the shared ones are shuffled again by document. Hot shingles are already known
    to be shared and to sort last, so they are partitioned by document in both shuffles.
    """
    total_shingles = sizes.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(
        math.ceil(total_shingles / SHINGLES_PER_BUCKET),
        get_shuffle_partitions(docs.sparkSession),
    )
    hot_shingles = _find_hot_shingles(
        sizes, least_uses=total_shingles / num_buckets / 20
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, shingles, offsets in _iter_shingle_sets(batches, width):
            shingle_doc_ids = doc_ids[get_parent_indices(offsets)]
            partition_keys = np.where(
                hot_shingles.find(shingles) < 0, shingles, mix64(shingle_doc_ids)
            )
            yield _bucket_by_hash(
                partition_keys, num_buckets, doc_ids=shingle_doc_ids, shingles=shingles
            )

    def filter_shared(bucket: pa.Table) -> pa.Table:
        doc_ids, shingles = _get_bucket_values(bucket, "doc_ids", "shingles")
        _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        hot_rank = hot_shingles.find(shingles)
        doc_freqs = np.where(hot_rank < 0, counts[codes], 2**30 + hot_rank).astype(
            np.int32
        )
        doc_ids, shingles, doc_freqs = (
            column[doc_freqs > 1] for column in (doc_ids, shingles, doc_freqs)
        )
        return pa.table(
            _bucket_by_hash(
                mix64(doc_ids),
                num_buckets,
                doc_ids=doc_ids,
                shingles=shingles,
                uses=doc_freqs,
            )
        )

    def partition_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            yield _bucket_by_hash(
                mix64(doc_ids),
                num_buckets,
                doc_ids=doc_ids,
                sizes=batch["size"].to_numpy(),
            )

    def collect_sets(shingle_bucket: pa.Table, size_bucket: pa.Table) -> pa.Table:
        doc_ids, set_sizes = _get_bucket_values(size_bucket, "doc_ids", "sizes")
        shingle_doc_ids, shingles, doc_freqs = _get_bucket_values(
            shingle_bucket, "doc_ids", "shingles", "uses"
        )
        doc_indices = KeyIndex.of(doc_ids).find(shingle_doc_ids)
        counts = np.bincount(doc_indices, minlength=len(doc_ids))
        is_eligible = (counts > 0) & (
            counts * min_shared_ratio.denominator
            >= set_sizes * min_shared_ratio.numerator
        )
        doc_indices, shingles, doc_freqs = (
            column[is_eligible[doc_indices]]
            for column in (doc_indices, shingles, doc_freqs)
        )
        shingle_lists = to_list_array(
            shingles[np.lexsort((shingles, doc_freqs, doc_indices))],
            lengths_to_offsets(counts[is_eligible]),
        )
        return pa.table(
            {
                "doc_id": doc_ids[is_eligible],
                "size": set_sizes[is_eligible],
                "shingles": shingle_lists,
            }
        )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_buckets, col("bucket")).groupBy("bucket")

    grouped_shingles = group_by_bucket(
        docs.mapInArrow(partition_shingles, f"{_BUCKET_SCHEMA}, shingles array<bigint>")
    )
    grouped_shared = group_by_bucket(
        grouped_shingles.applyInArrow(
            filter_shared, f"{_BUCKET_SCHEMA}, shingles array<bigint>, uses array<int>"
        )
    )
    grouped_sizes = group_by_bucket(
        sizes.select("doc_id", "size").mapInArrow(
            partition_sizes, f"{_BUCKET_SCHEMA}, sizes array<bigint>"
        )
    )
    return grouped_shared.cogroup(grouped_sizes).applyInArrow(
        collect_sets, "doc_id bigint, size bigint, shingles array<bigint>"
    )


def _find_hot_shingles(sizes: DataFrame, least_uses: float) -> KeyIndex:
    """Return the shingles with an estimated frequency of at least `least_uses`, most frequent last.

    Each was sampled from at least two documents.
    """
    sample_counts = (
        sizes.select(explode("noted").alias("shingle")).groupBy("shingle").count()
    )
    frequent_shingles = sample_counts.where(
        col("count") >= max(least_uses / NOTE_ONE_IN, 2)
    )
    top_shingles = frequent_shingles.orderBy(desc("count"), "shingle").limit(
        MAX_HOT_SHINGLES
    )
    return KeyIndex.of(top_shingles.toArrow()["shingle"].to_numpy()[::-1].copy())


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in iter_and_release_memory(batches):
        for rows in slice_texts(batch["text"]):
            yield batch["doc_id"][rows].to_numpy(), *build_shingle_sets(
                batch["text"][rows], width
            )


def _bucket_by_hash(
    hashes: np.ndarray, num_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition the columns into one row per non-empty `bucket`, with each column's values as a list."""
    bucket_ids = hashes % num_buckets
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    starts = np.flatnonzero(mark_run_starts(bucket_ids[order]))
    lists = {
        name: to_list_array(values[order], np.append(starts, len(order)))
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int32), **lists}
    )


def _get_bucket_values(bucket: pa.Table, *columns: str) -> list[np.ndarray]:
    return [from_list_array(bucket[name])[0] for name in columns]
