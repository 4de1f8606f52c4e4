"""Exact top-k retrieval for many searches over an inverted index, without shuffling every matching pair.

With common words, the number of pairs grows as searches times documents. The index is therefore partitioned by document
into *shards* and the searches into *blocks*, each one row of bounded size. A task scores a block against a shard and
emits only matches that reach the search's score threshold (`floor`), its current k-th best score. Shards are processed
in passes that grow fourfold. As they are random samples, a pass of any size yields a few times `limit` rows per search.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from ardoise.functions.python import pickle_by_value
from ardoise.operators.rows import top_n_per_group
from ardoise.sources.scratch import materialize, measure, shuffles_released

POSTINGS_PER_SHARD = 1_500_000
SEARCHES_PER_BLOCK = 10_000
FIRST_SHARDS, GROWTH = 2, 4
# Words found in at least one in this many documents are added as dense vectors, which is faster than sparse updates.
DENSE_THRESHOLD = 16

_SHARD_SCHEMA = "ids array<bigint>, words array<string>, sizes array<int>, holders array<int>, weights array<bigint>"
_MATCH_SCHEMA = "search binary, id bigint, total bigint"


def find_top_matches(searches: DataFrame, postings: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` documents per `search` by `total` weight of its words, breaking ties by lowest `id`.

    Each search has a binary key, distinct `words`, and a nullable `floor`, a score that `limit` documents are known to
    reach. `postings` holds the positive integer `weight` of each `word` in document `id`. Results have a 1-based `rank`.
    """
    with shuffles_released(searches.sparkSession):
        partitioned = postings.repartition(
            _compute_num_partitions(postings, POSTINGS_PER_SHARD), "id"
        )
        packed = partitioned.mapInArrow(
            pickle_by_value(_pack_postings), _SHARD_SCHEMA
        ).withColumn("shard", spark_partition_id())
        shards, metrics = measure(packed, last=zeroifnull(F.max("shard")))
        num_blocks = _compute_num_partitions(searches, SEARCHES_PER_BLOCK)

        def score_shard_range(search_df: DataFrame, start: int, end: int) -> DataFrame:
            selected = shards.where(col("shard").between(start, end - 1))
            # Tasks read directly from the two materialized tables, so neither is replicated through a shuffle.
            tiles = selected.hint("shuffle_replicate_nl").crossJoin(
                materialize(_group_searches_into_blocks(search_df, num_blocks))
            )
            return tiles.mapInArrow(
                partial(pickle_by_value(_score_tiles), limit=limit), _MATCH_SCHEMA
            )

        def select_top_k(matches: DataFrame) -> DataFrame:
            return materialize(
                top_n_per_group(matches, ["search"], [desc("total"), "id"], limit)
            )

        next_shard = FIRST_SHARDS
        top_k = select_top_k(
            score_shard_range(searches.withColumn("last_id", lit(None)), 0, next_shard)
        )
        while next_shard <= metrics["last"]:
            thresholds = top_k.where(col("rank") == limit).selectExpr(
                "search", "total AS floor", "id AS last_id"
            )
            matches = score_shard_range(
                searches.drop("floor").join(thresholds, "search", "left"),
                next_shard,
                next_shard * GROWTH,
            )
            top_k, next_shard = (
                select_top_k(top_k.drop("rank").unionByName(matches)),
                next_shard * GROWTH,
            )
    return top_k


def _compute_num_partitions(rows: DataFrame, size: int) -> int:
    return max(1, math.ceil(rows.count() / size))


def _group_searches_into_blocks(searches: DataFrame, count: int) -> DataFrame:
    """Hash searches into `count` blocks. Ties with `floor` qualify up to `last_id`; a null `floor` accepts any match."""
    threshold = expr("coalesce(floor, 1L) AS floor")
    last_id = expr(f"coalesce(last_id, {2**63 - 1}) AS last_id")
    partitioned = searches.withColumn(
        "block", pmod(xxhash64("search"), lit(count))
    ).repartition(count, "block")
    return partitioned.groupBy("block").agg(
        collect_list(struct("search", "words", threshold, last_id)).alias("searches")
    )


def _pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's postings into one row. `sizes` splits `holders` (indices into `ids`) into one list per word."""
    if not (buffered := list(batches)):
        return
    postings = pa.Table.from_batches(buffered)
    words = postings["word"].combine_chunks().dictionary_encode()
    ids, holders = np.unique(postings["id"].to_numpy(), return_inverse=True)
    word_doc_keys, inverse = np.unique(
        words.indices.to_numpy().astype(np.int64) * len(ids) + holders,
        return_inverse=True,
    )
    columns = {
        "ids": ids,
        "words": words.dictionary,
        "sizes": np.bincount(word_doc_keys // len(ids)).astype(np.int32),
        "holders": (word_doc_keys % len(ids)).astype(np.int32),
        "weights": np.bincount(inverse, postings["weight"].to_numpy()).astype(np.int64),
    }
    yield pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in columns.items()
        }
    )


def _score_tiles(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            shard_arrays = (
                batch[name][row].values.to_numpy()
                for name in ("ids", "sizes", "holders", "weights")
            )
            yield _score_shard(
                batch["searches"][row].values,
                batch["words"][row].values,
                *shard_arrays,
                limit,
            )


def _score_shard(
    searches: pa.StructArray,
    words: pa.Array,
    ids: np.ndarray,
    sizes: np.ndarray,
    holders: np.ndarray,
    weights: np.ndarray,
    limit: int,
) -> pa.RecordBatch:
    """Score a block against a shard, returning each search's top `limit` matches that reach its score threshold."""
    starts = np.cumsum(sizes) - sizes
    word_indices = (
        pc.index_in(searches.field("words").flatten(), words).fill_null(-1).to_numpy()
    )
    search_indices = np.repeat(
        np.arange(len(searches)), searches.field("words").value_lengths().to_numpy()
    )[word_indices >= 0]
    terms = word_indices[word_indices >= 0]
    term_offsets = np.searchsorted(
        search_indices, np.arange(len(searches) + 1)
    ).tolist()
    upper_bounds = np.bincount(
        search_indices, np.maximum.reduceat(weights, starts)[terms], len(searches)
    )
    thresholds = searches.field("floor").to_pylist()
    last_ids = searches.field("last_id").to_pylist()

    totals = np.zeros(len(ids), np.int32 if upper_bounds.max() < 2**31 else np.int64)
    dense, sparse = {}, {}
    for word in np.unique(terms).tolist():
        posting_slice = slice(starts[word], starts[word] + sizes[word])
        if sizes[word] >= len(ids) / DENSE_THRESHOLD:
            dense[word] = np.bincount(
                holders[posting_slice], weights[posting_slice], len(ids)
            ).astype(totals.dtype)
        else:
            sparse[word] = holders[posting_slice].astype(np.intp), weights[
                posting_slice
            ].astype(totals.dtype)

    counts = np.zeros(len(searches), int)
    matched_ids = [ids[:0]]
    scores = [weights[:0]]
    for search in np.flatnonzero(upper_bounds >= thresholds).tolist():
        totals.fill(0)
        for word in terms[term_offsets[search] : term_offsets[search + 1]].tolist():
            if word in dense:
                totals += dense[word]
            else:
                np.add.at(totals, *sparse[word])
        (hits,) = (totals >= thresholds[search]).nonzero()
        if len(hits) > limit:
            hit_scores = totals[hits]
            hits = hits[hit_scores >= np.partition(hit_scores, -limit)[-limit]]
            hits = hits[np.argsort(-totals[hits], kind="stable")[:limit]]
        if len(hits):
            counts[search] = len(hits)
            matched_ids.append(ids[hits])
            scores.append(totals[hits])

    matched_ids = np.concatenate(matched_ids)
    scores = np.concatenate(scores)
    keys = searches.field("search").take(np.repeat(np.arange(len(searches)), counts))
    is_competitive = (scores > np.repeat(thresholds, counts)) | (
        matched_ids <= np.repeat(last_ids, counts)
    )
    return pa.record_batch({"search": keys, "id": matched_ids, "total": scores}).filter(
        is_competitive
    )
