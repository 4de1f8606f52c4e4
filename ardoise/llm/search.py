"""Exact top-k inner product search, implemented as a Voronoi kNN join.

Follows Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). Queries and candidates
are partitioned into Voronoi cells around sampled pivots. Per-cell statistics bound each cell's search radius, and a
candidate is replicated only to the cell groups whose radius covers it. Each group is then scored by matrix
multiplication in tiles of bounded size, so the join tolerates arbitrarily skewed cells.

Pruning works best on clustered vectors. With uniform high-dimensional data, every group needs every candidate.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from ardoise.llm.arrays import to_list_array, lengths_to_offsets
from ardoise.llm.voronoi import (
    Sphere,
    to_matrix,
    pairwise_distances,
    group_cells,
    compute_search_radii,
)
from ardoise.operators.rows import keep_first, top_n_per_group
from ardoise.session import get_shuffle_partitions
from ardoise.sources.scratch import materialize, measure

MAX_PIVOTS = 256
# Approximate limits on the vector components per side of a tile and on the scores held in memory at once.
COMPONENTS_PER_BLOCK = 2**21
SCORES_PER_BATCH = 2**21

_INTEGER_BITS = {"tinyint": 7, "smallint": 15, "int": 31, "bigint": 63}
_RESULT_SCHEMA = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and a `vector` of floor(scale * x) for each x in `embedding`; non-finite x becomes null."""

    def quantize_component(component: Column) -> Column:
        scaled = scale * component.cast("double")
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return embeddings.select(
        "vec_id", transform("embedding", quantize_component).alias("vector")
    )


def top_k_join(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    pivots: int = MAX_PIVOTS,
    block: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. The score is the inner product, ties go to the lower id, and
    self-matches are excluded. Shorter vectors are zero-padded. Rows are dropped if the id, the vector or any of its
    components is null, or if the squared norm exceeds 2^62, as scores could then overflow. Rows are deduplicated by
    id, keeping the vector that sorts first. Other columns are ignored.
    """
    if k < 1 or pivots < 1:
        raise ValueError("k and the number of pivots must be positive")
    metrics = {
        "rows": count("*"),
        "width": F.max(F.size("vector")),
        "longest": F.max("length"),
    }
    queries, query_stats = measure(_prepare_vectors(queries), **metrics)
    candidates, candidate_stats = measure(_prepare_vectors(candidates), **metrics)
    if not query_stats["rows"] or not candidate_stats["rows"]:
        return queries.sparkSession.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score bigint"
        )

    sphere = Sphere(candidate_stats["width"], candidate_stats["longest"])
    block_rows = max(block // max(candidate_stats["width"], 1), 1)
    # A square grid of tiles keeps every task busy while minimising replication of both inputs.
    grid_size = math.isqrt(get_shuffle_partitions(queries.sparkSession) - 1) + 1
    capacity = min(math.ceil(query_stats["rows"] / grid_size), block_rows)
    grouped_queries, grouped_candidates = assign_groups(
        queries, candidates, sphere, k + 1, pivots, capacity
    )

    max_norm = max(query_stats["longest"], candidate_stats["longest"])
    narrowest_type = next(
        f"array<{name}>" for name, bits in _INTEGER_BITS.items() if max_norm < 2**bits
    )
    # Matrix multiplication is much faster on doubles than integers, and is exact as long as no sum exceeds 2^53.
    dtype = np.float64 if max_norm**2 < 2**52 else np.int64

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _top_k_in_tile(tile_queries, tile_candidates, k, sphere.width, dtype)

    inputs = (
        df.withColumn("vector", col("vector").cast(narrowest_type))
        for df in (grouped_queries, grouped_candidates)
    )
    query_tiles, candidate_tiles = (
        df.groupBy("group", "row", "column")
        for df in _replicate_to_tiles(*inputs, block_rows, grid_size)
    )
    matches = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    return top_n_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def assign_groups(
    queries: DataFrame,
    candidates: DataFrame,
    sphere: Sphere,
    n_neighbours: int,
    most_pivots: int,
    capacity: int,
) -> tuple[DataFrame, DataFrame]:
    """Assign each query to a `group`, and replicate each candidate to every `group` where it could be a top match.

    Only the pivots and `n_neighbours` + 2 values per pivot are collected to the driver.
    """
    pivot_sample = (
        candidates.orderBy(xxhash64("vec_id"), "vec_id").limit(most_pivots).toArrow()
    )
    pivots = np.unique(sphere.of_candidates(pivot_sample["vector"]), axis=0)

    def assign_cells(
        df: DataFrame, project: Callable[[pa.Array], np.ndarray]
    ) -> DataFrame:
        def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
            distances = pairwise_distances(project(vectors), pivots)
            return pa.StructArray.from_arrays(
                [distances.argmin(axis=1), distances.min(axis=1)], ["cell", "distance"]
            )

        nearest_cell = arrow_udf(find_nearest_pivot, "cell bigint, distance double")(
            "vector"
        ).alias("home")
        return df.select("vec_id", "vector", nearest_cell).select(
            "vec_id", "vector", "home.*"
        )

    queries = materialize(assign_cells(queries, sphere.of_queries))
    cell_sizes = np.zeros(len(pivots), np.int64)
    cell_radii = np.zeros(len(pivots))
    for cell, size, radius in (
        queries.groupBy("cell").agg(count("*"), F.max("distance")).collect()
    ):
        cell_sizes[cell], cell_radii[cell] = size, radius
    candidate_cells = assign_cells(candidates, sphere.of_candidates).select(
        "cell", "distance"
    )
    search_radii = compute_search_radii(
        sphere,
        pivots,
        cell_radii,
        top_n_per_group(
            candidate_cells, ["cell"], ["distance"], n_neighbours
        ).toArrow(),
        n_neighbours,
    )
    groups = group_cells(pivots, cell_sizes, capacity)
    membership = (groups[:, None] == np.arange(groups.max() + 1)).astype(np.float32)

    def find_target_groups(vectors: pa.Array) -> pa.Array:
        in_range = (
            pairwise_distances(sphere.of_candidates(vectors), pivots) <= search_radii
        ) @ membership > 0
        return to_list_array(
            np.nonzero(in_range)[1].astype(np.int32),
            lengths_to_offsets(in_range.sum(axis=1)),
        )

    routed = materialize(
        candidates.withColumn(
            "groups", arrow_udf(find_target_groups, "array<int>")("vector")
        )
    )
    return (
        queries.select(
            "vec_id", "vector", lit(groups.astype(np.int32))[col("cell")].alias("group")
        ),
        routed.select("vec_id", "vector", explode("groups").alias("group")),
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Add each vector's L2 norm as `length`, drop invalid rows and deduplicate by id."""
    typed = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    valid = typed.withColumn("length", norm).where(
        col("vec_id").isNotNull() & (col("length") <= 2**31)
    )
    return keep_first(valid, ["vec_id"], ["vector"])


def _replicate_to_tiles(
    queries: DataFrame, candidates: DataFrame, block_rows: int, grid_size: int
) -> tuple[DataFrame, DataFrame]:
    """Hash each group's queries into grid rows and its candidates into grid columns, replicating both to the tiles."""
    n_blocks = ceil(count("*") / block_rows)
    grid_rows = queries.groupBy("group").agg(n_blocks.alias("row"))
    grid_columns = candidates.groupBy("group").agg(
        greatest(n_blocks, lit(grid_size)).alias("column")
    )
    # Safe to broadcast: there is at most one group per pivot.
    grids = broadcast(grid_rows.join(grid_columns, "group"))

    def assign_tiles(
        vectors: DataFrame, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        tile_coords = pmod(xxhash64("vec_id"), hash_axis).alias(hash_axis), explode(
            sequence(lit(0), col(replica_axis) - 1)
        )
        replicated = vectors.join(grids, "group").select(
            "vec_id", "vector", "group", *tile_coords
        )
        renamed = replicated.toDF("vec_id", "vector", "group", hash_axis, replica_axis)
        return renamed.repartition(
            get_shuffle_partitions(vectors.sparkSession), "group", "row", "column"
        )

    return assign_tiles(queries, "row", "column"), assign_tiles(
        candidates, "column", "row"
    )


def _top_k_in_tile(
    queries: pa.Table, candidates: pa.Table, k: int, n_dims: int, dtype: type
) -> pa.Table:
    """Return at least each query's top `k` matches in the tile. One extra is selected in case of a self-match."""
    if not len(queries) or not len(candidates):
        return _RESULT_SCHEMA.empty_table()
    candidates = candidates.sort_by("vec_id")
    candidate_ids = candidates["vec_id"].to_numpy()
    candidate_matrix = to_matrix(candidates["vector"], n_dims, dtype)
    n_neighbours = min(k + 1, len(candidate_ids))
    results = []
    for batch in queries.to_batches(max(SCORES_PER_BATCH // len(candidate_ids), 1)):
        scores = to_matrix(batch["vector"], n_dims, dtype) @ candidate_matrix.T
        cutoff = np.partition(scores, -n_neighbours)[:, [-n_neighbours]]
        above_cutoff = scores > cutoff
        tied = scores == cutoff
        remaining_slots = n_neighbours - above_cutoff.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            above_cutoff
            | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
        )
        query_ids = batch["vec_id"].to_numpy()[rows]
        match_ids = candidate_ids[columns]
        result = pa.table(
            [query_ids, match_ids, scores[rows, columns].astype(np.int64)],
            schema=_RESULT_SCHEMA,
        )
        results.append(result.filter(query_ids != match_ids))
    return pa.concat_tables(results)
