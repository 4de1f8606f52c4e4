"""Jaccard similarity search using MinHash to avoid an all-pairs comparison.

Inputs are deduplicated before comparison, so duplicates add no comparison cost.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from ardoise.functions.python import make_arrow_udf, pickle_by_value
from ardoise.functions.text import jaccard
from ardoise.operators.expansion import salted_join
from ardoise.operators.joins import lookup
from ardoise.operators.rows import top_n_per_group, union_all
from ardoise.sources.scratch import materialize, measure

SEED = 7
BAND_WIDTH = 5
SETS_PER_BLOCK = 256
VALIDATION_SAMPLE_SIZE = 256
HASHES_PER_ORDERING = 8
INITIAL_ORDERINGS = 4

_PAIR_SCHEMA = "kind bigint, other_kind bigint, similarity double"


def encode_trigrams(text: Column | str) -> Column:
    """Return the distinct trigrams of a text, each packed into a bigint. Requires at least three code points."""

    def pack_trigrams(texts: pa.Array) -> pa.Array:
        code_points = np.frombuffer(
            "".join(texts.to_pylist()).encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        trigrams = code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
        lengths = pc.utf8_length(texts).to_numpy()
        boundary_indices = lengths.cumsum()[:-1, None] - [1, 2]
        return pa.ListArray.from_arrays(
            np.r_[0, (lengths - 2).cumsum()],
            np.delete(trigrams, boundary_indices.ravel()),
        )

    return array_distinct(make_arrow_udf(pack_trigrams, "array<bigint>")(text))


def minhash_bands(
    tokens: Column | str, num_bands: int, width: int, seed: int = SEED
) -> Column:
    """Hash a non-empty numeric array into `num_bands` byte strings of `width` MinHash values each."""
    multipliers = np.random.default_rng(seed).integers(
        0, 2**32, num_bands * width, dtype=np.uint32
    ) | np.uint32(1)

    def compute_signatures(sets: pa.Array) -> pa.Array:
        hashes = pd.util.hash_array(sets.flatten().to_numpy()).astype(np.uint32)
        sizes = sets.value_lengths().to_numpy()
        offsets = sizes.cumsum() - sizes
        minhashes = np.column_stack(
            [np.minimum.reduceat(hashes * factor, offsets) for factor in multipliers]
        )
        bands = pa.Array.from_buffers(
            pa.binary(4 * width), len(sets) * num_bands, [None, pa.py_buffer(minhashes)]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * num_bands, bands.cast(pa.binary())
        )

    return make_arrow_udf(compute_signatures, "array<binary>")(tokens)


def find_lsh_candidates(
    left: DataFrame, right: DataFrame, threshold: float, miss: float, width: int
) -> DataFrame:
    """Return candidate (`left_id`, `right_id`) pairs, with one row per matching MinHash band.

    Both inputs need an `id` and a `set` of distinct numbers. Skewed bands, such as those shared by a chain's branches,
    are handled with a salted join. Two exact filters run inside that join, before any pair is shuffled: a size filter
    and a bitmap filter, whose Hamming distance is a lower bound on the symmetric difference (Sandes et al., 2020).
    """
    num_bands = math.ceil(math.log(miss) / math.log1p(-min(threshold**width, 1 - miss)))

    def explode_bands(sets: DataFrame, side: str) -> DataFrame:
        flip_bit_sql = "(bits, item) -> if((hash(item) & 64) = {}, bits ^ shiftleft(1L, hash(item)), bits)"
        bitmap = (
            f"aggregate(set, 0L, {flip_bit_sql.format(offset)}) AS {side}_{offset}"
            for offset in (0, 64)
        )
        signatures = sets.withColumn("bands", minhash_bands("set", num_bands, width))
        band_keys = "transform(bands, band -> xxhash64(band)) AS bands"
        signatures = materialize(
            signatures.selectExpr(
                f"id AS {side}_id", f"size(set) AS {side}_size", *bitmap, band_keys
            )
        )
        return signatures.withColumn("band", explode("bands")).drop("bands")

    hamming_distance = expr(
        "bit_count(left_0 ^ right_0) + bit_count(left_64 ^ right_64)"
    )
    diff_lower_bound = greatest(
        hamming_distance, F.abs(col("left_size") - col("right_size"))
    )
    max_allowed_diff = ceil(
        (col("left_size") + col("right_size")) * (1 - threshold) / (1 + threshold)
    )
    # Force a sort-merge join: the planner can't estimate the size of the exploded bands and might broadcast them.
    pairs = salted_join(
        explode_bands(left, "left").hint("merge"),
        explode_bands(right, "right").hint("merge"),
        "band",
    )
    return pairs.where(diff_lower_bound <= max_allowed_diff).select(
        "left_id", "right_id"
    )


def join_similar_texts(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    miss: float = 0.005,
    width: int = BAND_WIDTH,
) -> DataFrame:
    """Join rows whose `text` values have a trigram Jaccard `similarity` of at least `threshold`.

    Texts that share a band of `width` MinHash values become candidates and are verified exactly. `miss` is the false
    negative rate at the threshold, regardless of table size; it is much lower for more similar pairs. Wider bands give
    fewer false positives but require more bands: increase `width` by one per tenfold growth beyond a million rows.
    """
    all_texts = left.select("text", lit("left").alias("side")).union(
        right.select("text", lit("right"))
    )
    distinct_texts = all_texts.where("length(text) >= 3").distinct()
    texts = materialize(
        distinct_texts.withColumns(
            {"id": xxhash64("text"), "set": encode_trigrams("text")}
        )
    )

    def select_side(side: str) -> DataFrame:
        return (
            texts.where(col("side") == side)
            .drop("side")
            .toDF(f"{side}_text", f"{side}_id", f"{side}_set")
        )

    lsh_inputs = (texts.where(col("side") == side) for side in ("left", "right"))
    candidates = find_lsh_candidates(*lsh_inputs, threshold, miss, width).distinct()
    min_overlap = (size("left_set") + size("right_set")) * (threshold / (1 + threshold))
    pairs = (
        lookup(
            lookup(candidates, select_side("left"), "left_id"),
            select_side("right"),
            "right_id",
        )
        .where(size(array_intersect("left_set", "right_set")) >= floor(min_overlap))
        .select(
            "left_text",
            "right_text",
            jaccard("left_set", "right_set").alias("similarity"),
        )
        .where(col("similarity") >= threshold)
    )
    return (
        pairs.join(left.withColumnRenamed("text", "left_text"), "left_text")
        .join(right.withColumnRenamed("text", "right_text"), "right_text")
        .drop("left_text", "right_text")
    )


def find_most_similar_sets(
    sets: DataFrame,
    limit: int,
    quality: float = 0.95,
    sample_size: int = VALIDATION_SAMPLE_SIZE,
) -> DataFrame:
    """Return up to `limit` neighbours (`other`, exact `similarity`) for each `id` with a non-empty `items` array.

    The search is approximate: total similarity reaches roughly `quality` times the optimum or better, as estimated
    by an exact search on a validation sample of `sample_size` sets.
    """
    tokens = sort_array(transform("items", lambda item: xxhash64(item)))
    sets = materialize(
        sets.where("size(items) > 0").select("id", tokens.alias("tokens"))
    )
    # Deduplicate identical sets into one `kind`. Only its lowest `limit` + 1 ids are needed as neighbours.
    grouped = top_n_per_group(sets, ["tokens"], ["id"], limit + 1).groupBy("tokens")
    distinct_sets = materialize(
        grouped.agg(F.min("id").alias("kind"), collect_list("id").alias("holders"))
    )

    weighted = distinct_sets.withColumn("holders", size("holders"))
    neighbours = _find_nearest_distinct_sets(
        weighted, limit, quality, sample_size
    ).union(distinct_sets.select("kind", "kind", lit(1.0)))
    member_ids = distinct_sets.select(
        col("kind").alias("other_kind"), explode("holders").alias("other")
    )
    top_matches = (
        top_n_per_group(
            lookup(neighbours, member_ids, "other_kind"),
            ["kind"],
            [desc("similarity"), "other"],
            limit + 1,
        )
        .groupBy("kind")
        .agg(
            sort_array(collect_list(struct("similarity", "other")), asc=False).alias(
                "best"
            )
        )
    )
    non_self_matches = F.slice(
        F.filter("best", lambda candidate: candidate.other != col("id")), 1, limit
    )
    return lookup(sets, distinct_sets.join(top_matches, "kind"), "tokens").select(
        "id", inline(non_self_matches)
    )


def _find_nearest_distinct_sets(
    sets: DataFrame, limit: int, quality: float, sample_size: int
) -> DataFrame:
    """Find up to `limit` approximate nearest neighbours for each distinct set.

    Sets are sorted by several MinHash signatures, each of which places similar sets close together, and compared
    within blocks (based on Bawa et al., "LSH Forest", 2005). A validation sample is compared with all sets to get an
    exact baseline. Each iteration doubles the number of new orderings, until the sample's total similarity reaches
    `quality` times that baseline. Sets are weighted by their id count (`holders`). Those with more than `limit` ids
    are excluded from the sample, since exact duplicates already fill their results.
    """

    def keep_top_pairs(pairs: DataFrame) -> DataFrame:
        return top_n_per_group(
            pairs, ["kind"], [desc("similarity"), "other_kind"], limit
        ).drop("rank")

    sample = (
        sets.where(col("holders") <= limit)
        .orderBy(xxhash64("kind"))
        .limit(sample_size)
        .toArrow()
    )
    sample_weights = map_from_arrays(
        *(lit(sample[name].to_numpy()) for name in ("kind", "holders"))
    )
    sample_score = try_element_at(sample_weights, "kind") * col("similarity")

    def compare_with_sample(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _select_top_neighbours(sample, block, limit)
            for batch in batches
            for block in _blocks(batch)
        )

    def compare_within_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ordering in pc.unique(batch["ordering"]):
                for block in _blocks(
                    batch.filter(pc.equal(batch["ordering"], ordering))
                ):
                    yield _select_top_neighbours(block, block, limit)

    exact_score = (
        keep_top_pairs(
            sets.mapInArrow(pickle_by_value(compare_with_sample), _PAIR_SCHEMA)
        )
        .agg(F.sum(sample_score))
        .first()[0]
    )
    previous_results = []
    num_orderings = INITIAL_ORDERINGS
    while True:
        pairs = (
            sets.withColumn(
                "signatures",
                minhash_bands(
                    "tokens", num_orderings, HASHES_PER_ORDERING, seed=num_orderings
                ),
            )
            .select(
                "kind",
                "tokens",
                posexplode("signatures").alias("ordering", "signature"),
            )
            .orderBy("ordering", "signature", "kind")
            .drop("signature")
            .mapInArrow(pickle_by_value(compare_within_blocks), _PAIR_SCHEMA)
        )
        nearest, metrics = measure(
            keep_top_pairs(union_all([pairs, *previous_results]).distinct()),
            attained=F.sum(sample_score),
        )
        if (metrics["attained"] or 0) >= quality * (exact_score or 0):
            return nearest
        previous_results = [nearest]
        num_orderings = 2 * num_orderings


def _blocks(sets: pa.RecordBatch) -> Iterator[pa.Table]:
    block_size = math.ceil(len(sets) / math.ceil(len(sets) / SETS_PER_BLOCK))
    return (
        pa.table(sets.slice(start, block_size))
        for start in range(0, len(sets), block_size)
    )


def _select_top_neighbours(
    queries: pa.Table, candidates: pa.Table, limit: int
) -> pa.RecordBatch:
    """Return the `limit` most similar candidates for each query set, excluding self-matches and disjoint sets."""
    common_tokens = np.intersect1d(
        *(pc.list_flatten(sets["tokens"]) for sets in (queries, candidates))
    )

    def encode_sets(sets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the set ids (`kind`), the set sizes and a multi-hot matrix over the common tokens."""
        columns = pc.index_in(
            pc.list_flatten(sets["tokens"]), pa.array(common_tokens)
        ).fill_null(len(common_tokens))
        matrix = np.zeros((len(sets), len(common_tokens) + 1), np.float32)
        matrix[
            pc.list_parent_indices(sets["tokens"]).to_numpy(), columns.to_numpy()
        ] = 1
        return (
            sets["kind"].to_numpy(),
            pc.list_value_length(sets["tokens"]).to_numpy(),
            matrix[:, :-1],
        )

    (ids, sizes, matrix), (other_ids, other_sizes, other_matrix) = encode_sets(
        queries
    ), encode_sets(candidates)
    overlap = (matrix @ other_matrix.T).astype(np.float64) * (ids[:, None] != other_ids)
    similarity = overlap / (sizes[:, None] + other_sizes - overlap)

    top_indices = np.argpartition(-similarity, min(limit, len(candidates) - 1), axis=1)[
        :, :limit
    ]
    rows, positions = np.nonzero(np.take_along_axis(similarity, top_indices, axis=1))
    cols = top_indices[rows, positions]
    pairs = {
        "kind": ids[rows],
        "other_kind": other_ids[cols],
        "similarity": similarity[rows, cols],
    }
    return pa.record_batch(pairs)
