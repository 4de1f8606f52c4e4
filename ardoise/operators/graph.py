"""Connected components and hop counts that scale to graphs with long chains and high-degree nodes."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from ardoise.functions.python import pickle_by_value
from ardoise.operators.joins import lookup
from ardoise.session import get_shuffle_partitions
from ardoise.sources.scratch import materialize, measure

# Approximate number of edges a task holds in memory at a time.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its connected component.

    Roots and isolated nodes are omitted. Edges point from the larger node to the smaller, and iterations alternate the
    two steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). In the small-star step, each
    task contracts its nodes' edges into stars. In the large-star step, each edge is redirected to the smallest node
    its target points to. Each iteration halves chain lengths, and a task emits one outgoing edge per high-degree node.
    """
    node = greatest(*edges.columns).alias("node")
    root = least(*edges.columns).alias("root")

    def contract_sorted_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A chunk's last node may have more edges in the next chunk, so carry its edge over.
        carryover = []
        for chunk in _chunk_batches(batches, edges_per_task):
            stars = _contract_to_stars(pa.Table.from_batches(carryover + chunk))
            yield from stars[:-1].to_batches()
            carryover = stars[-1:].to_batches()
        yield from carryover

    def contract_partitions(df: DataFrame) -> DataFrame:
        # A total ordering ensures that a retried task produces the same chunks, and therefore the same stars.
        return df.sortWithinPartitions("node", "root").mapInArrow(
            pickle_by_value(contract_sorted_batches), df.schema
        )

    edges = contract_partitions(edges.select(node, root).where("node != root"))
    while True:
        edges = materialize(contract_partitions(edges.repartition("node")))
        if _is_star_forest(edges):
            return edges
        min_roots = edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("lowest")
        )
        edges = lookup(edges, min_roots, "root", "left").select(
            "node", coalesce("lowest", "root").alias("root")
        )


def hops_from_root(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Return each `node` with its shortest distance in `hops` to its root, given edges (`a`, `b`) and their `root`.

    Each component's edges, including those of high-degree nodes, are hashed into enough partitions to fit in tasks.
    In each iteration, partitions advance their frontier as far as their local edges allow and then exchange distances,
    until no distance improves. This avoids running one Spark job per edge of a long chain.
    """
    edges = materialize(edges)
    num_parts = ceil(count("*") / edges_per_task).alias("parts")
    sizes, edge_metrics = measure(
        edges.groupBy("root").agg(count("*").alias("size"), num_parts),
        edges=F.sum("size"),
    )
    num_tasks = max(
        get_shuffle_partitions(edges.sparkSession),
        math.ceil((edge_metrics["edges"] or 0) / edges_per_task),
    )
    task_id = pmod(F.hash("root") + pmod(xxhash64("a", "b"), "parts"), lit(num_tasks))
    partitioned = lookup(edges, sizes, "root").select("a", "b", task_id.alias("task"))
    distances = sizes.selectExpr("root AS node", "0 AS hops")
    prev_metrics = None
    schema = f"node {edges.schema['a'].dataType.simpleString()}, hops int"
    while True:
        seeded = partitioned
        for endpoint in "ab":
            seeded = lookup(
                seeded, distances.toDF(endpoint, f"{endpoint}_hops"), endpoint, "left"
            )
        local_distances = seeded.groupBy("task").applyInArrow(
            pickle_by_value(_advance_frontier), schema
        )
        min_distances = local_distances.groupBy("node").agg(F.min("hops").alias("hops"))
        distances, metrics = measure(
            min_distances, nodes=count("*"), hops=F.sum("hops")
        )
        if metrics == prev_metrics:
            return distances
        prev_metrics = metrics


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(expr("any(points) AND count(*) > 1 AS tangled"))
        .where("tangled")
        .isEmpty()
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[list[pa.RecordBatch]]:
    buffer, num_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            buffer.append(batch.slice(start, chunk_size))
            num_rows += len(buffer[-1])
            if num_rows >= chunk_size:
                yield buffer
                buffer, num_rows = [], 0
    if buffer:
        yield buffer


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    """Return an edge from each non-root node to the smallest node in its component, using union-find on `edges`."""
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
    ).sort()
    left, right = (
        pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("node", "root")
    )
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.table(
        [nodes.take(non_roots), nodes.take(root[non_roots])], schema=edges.schema
    )


def _advance_frontier(edges: pa.Table) -> pa.Table:
    """Relax edges breadth-first from all nodes with a known hop count, until no distance improves."""
    endpoints, known_hops = (
        pa.chunked_array(edges[a].chunks + edges[b].chunks).combine_chunks()
        for a, b in ("ab", ("a_hops", "b_hops"))
    )
    encoded = endpoints.dictionary_encode()
    unreachable = np.iinfo(np.int32).max
    sources = encoded.indices.to_numpy()
    hops = np.empty(len(encoded.dictionary), np.int32)
    hops[sources] = known_hops.fill_null(unreachable).to_numpy()
    offsets = np.append(0, np.bincount(sources).cumsum())
    adjacency = pa.LargeListArray.from_arrays(
        offsets, np.roll(sources, len(edges))[np.argsort(sources)]
    )
    frontier = np.flatnonzero(hops < unreachable)
    while len(frontier):
        neighbours = adjacency.take(frontier)
        targets = neighbours.flatten().to_numpy()
        new_hops = hops[frontier][neighbours.value_parent_indices().to_numpy()] + 1
        frontier = np.unique(targets[new_hops < hops[targets]])
        np.minimum.at(hops, targets, new_hops)
    return pa.table({"node": encoded.dictionary, "hops": hops}).filter(
        hops < unreachable
    )
