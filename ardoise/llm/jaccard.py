"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count all shingles and prune documents that share too few to reach the threshold.
2. Collapse documents with the same size and shared shingles (the `twins` key) into one set, as their results are
   identical. This covers any number of exact duplicates, or of pages that differ only in a date or serial number.
3. Group sets that are close to the same center into a *clique*, whose internal links need no comparisons.
4. Sort the sets so that similar ones are adjacent, and split them into *blocks* of bounded size.
5. Each set probes the blocks whose posting lists, outside its clique, pass the size and position filters for one of
   its prefix shingles. Each block pair with probes is a *tile* joined by one task, so no pair is compared twice.
6. Tiles emit link counts and spanning stars instead of pairs, and the stars are merged into connected components.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    count,
    expr,
    first,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from ardoise.llm.cliques import with_cliques
from ardoise.llm.set_skipping import join_tile, reach
from ardoise.llm.shingles import compute_set_sizes, find_shared_shingles
from ardoise.llm.texts import text_of
from ardoise.operators.graph import connected_components
from ardoise.operators.joins import lookup
from ardoise.operators.rows import keep_first
from ardoise.session import get_shuffle_partitions
from ardoise.sources.scratch import materialize, materialize_and_release

SETS_PER_BLOCK = 1024
# A set with more shingles than this counts as two, four or more sets toward its block's capacity.
SHINGLES_PER_SET = 512


def find_jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

    A document's set is its distinct `width`-word shingles, with A-Z lowercased; a shorter text is one shingle. Two
    documents are linked if their similarity is at least `threshold`, compared using integer arithmetic.
    `component_id` is the lowest id in the connected component, and `n_links` counts the linked documents, including
    exact duplicates.

    Text that is null or has no words has no shingles or links. Rows with a null id are dropped, and duplicate ids
    resolve to the row whose text sorts first. Other columns are ignored.
    """
    return _compute_components(
        _deduplicate_by_id(docs.select("doc_id", "text")),
        threshold,
        width,
        sets_per_block,
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the document with the lowest id in each component, preserving all columns.

    Duplicate ids are reduced to one row. Rows with a null id or no words cannot be linked and are all kept.
    """
    docs = _deduplicate_by_id(docs)
    components = _compute_components(docs, threshold, width, SETS_PER_BLOCK)
    duplicate_ids = materialize(
        components.where("doc_id != component_id").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts first per non-null id. Checks for duplicates up front to avoid shuffling text."""
    docs_with_id = docs.where("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    deduplicated = keep_first(
        docs_with_id.select("doc_id", struct("*").alias("row")),
        ["doc_id"],
        ["row.text"],
    )
    return materialize(deduplicated.select("row.*").union(docs.where("doc_id IS NULL")))


def _compute_components(
    docs: DataFrame, threshold: float, width: int, sets_per_block: int
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width at least 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    docs = docs.select(col("doc_id").cast("bigint"), text_of().alias("text")).where(
        "doc_id IS NOT NULL"
    )
    sizes = materialize(compute_set_sizes(docs, width))
    candidates = materialize_and_release(
        find_shared_shingles(docs, sizes, width, min_similarity).withColumn(
            "twins", _duplicate_set_key()
        )
    )
    distinct_sets = materialize(_deduplicate_sets(candidates))
    sets = materialize(
        _assign_blocks(
            with_cliques(distinct_sets, min_similarity, crowd=sets_per_block),
            sets_per_block,
        )
    )
    by_block = sets.where("clique IS NOT NULL").groupBy("clique", "block")
    cliques = materialize(
        by_block.agg(F.sum("members").alias("members"), F.min("set_id").alias("first"))
    )
    matches = materialize(
        _join_tiles(sets, _visits(sets, cliques, min_similarity), min_similarity).union(
            _compute_clique_links(sets, cliques)
        )
    )
    doc_components = lookup(
        candidates.select("doc_id", "twins"),
        _resolve_components(sets, matches, min_similarity),
        "twins",
    )
    return sizes.join(doc_components, "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _duplicate_set_key() -> Column:
    """Build a 128-bit deduplication key from a set's size and shared shingles."""
    return struct(
        *(
            xxhash64(lit(salt), "size", "shingles").alias(salt)
            for salt in ("first", "second")
        )
    )


def _deduplicate_sets(candidates: DataFrame) -> DataFrame:
    """Return one set per `twins` key, identified by its lowest id, with a `min_hash` that similar sets tend to share."""
    sets = candidates.groupBy("twins", "size").agg(
        F.min("doc_id").alias("set_id"),
        count("*").alias("members"),
        first("shingles").alias("shingles"),
    )
    return sets.withColumns(
        {"shared": size("shingles").cast("bigint"), "min_hash": array_min("shingles")}
    )


def _assign_blocks(sets: DataFrame, sets_per_block: int) -> DataFrame:
    """Add each set's sort position (`place`) and `block`. Both are nondeterministic, so materialize before use."""
    slots_per_set = F.pow(2, ceil(log2(ceil(col("shared") / SHINGLES_PER_SET))))
    ordered = sets.withColumn("per_block", ceil(sets_per_block / slots_per_set))
    ordered = ordered.orderBy("per_block", "clique", "min_hash", "size", "set_id")
    numbered = ordered.withColumn("place", monotonically_increasing_id())
    return numbered.withColumn("block", expr("place - place % per_block"))


def _visits(sets: DataFrame, cliques: DataFrame, least: Fraction) -> DataFrame:
    """Pair each `set_id` with every candidate block (`host`) it must probe at similarity threshold `least`.

    A clique's posting lists are merged, so its own sets skip all of its blocks at once and other matching sets probe
    all of them.
    """
    min_overlap = expr(
        f"(size * {least.numerator} + {least.denominator - 1}) DIV {least.denominator}"
    )
    prefix = F.slice("shingles", 1, (col("shared") - min_overlap + 1).cast("int"))
    postings = sets.select(
        "*", posexplode(prefix).alias("skipped", "shingle")
    ).withColumns(
        {
            "scaled_size": col("size") * least.numerator,
            "reach": reach(col("size"), col("shared") - col("skipped"), least),
        }
    )
    host_cols = col("clique").alias("host_clique"), when(
        col("clique").isNull(), col("block")
    ).alias("host")
    bounds = F.min("scaled_size").alias("smallest"), F.max("reach").alias("furthest")
    # Force a sort-merge join: the planner can't estimate the exploded row count and would otherwise broadcast.
    joined = lookup(
        postings,
        postings.groupBy("shingle", *host_cols).agg(*bounds).hint("merge"),
        "shingle",
    )
    filtered = joined.where(
        "smallest <= reach AND scaled_size <= furthest AND (clique = host_clique) IS NOT TRUE"
    )
    probes = filtered.select("set_id", "host_clique", "host").distinct()
    block_probes = lookup(
        probes,
        cliques.selectExpr("clique AS host_clique", "block"),
        "host_clique",
        "left",
    )
    return (
        block_probes.selectExpr("set_id", "coalesce(host, block) AS host")
        .repartition("set_id")
        .distinct()
    )


def _join_tiles(sets: DataFrame, probes: DataFrame, least: Fraction) -> DataFrame:
    def join(tile: pa.Table) -> pa.Table:
        return join_tile(tile, least)

    tile_key = F.least("block", "host").alias("low"), greatest("block", "host").alias(
        "high"
    )
    probe_sets = probes.join(sets, "set_id")
    tiles = probe_sets.select(
        *tile_key, "block", "place", "set_id", "size", "members", "clique", "shingles"
    )
    repartitioned = tiles.repartition(
        get_shuffle_partitions(sets.sparkSession), "low", "high"
    )
    return repartitioned.groupBy("low", "high").applyInArrow(
        join, "set_id bigint, links bigint, root bigint"
    )


def _compute_clique_links(sets: DataFrame, cliques: DataFrame) -> DataFrame:
    """Compute link counts and roots for the intra-clique pairs that the tile join skips."""
    totals = cliques.groupBy("clique").agg(
        F.sum("members").alias("total"), F.min("first").alias("root")
    )
    return lookup(sets, totals, "clique").selectExpr(
        "set_id", "total - members AS links", "root"
    )


def _resolve_components(
    sets: DataFrame, matches: DataFrame, least: Fraction
) -> DataFrame:
    """Return `component_id` and `n_links` for each `twins` key that has links.

    Documents with the same key link to each other if their shared shingles alone meet the threshold. Otherwise, any
    external link still puts them in the same component.
    """
    roots = connected_components(matches.select("set_id", "root")).withColumnRenamed(
        "node", "set_id"
    )
    external_links = matches.groupBy("set_id").agg(F.sum("links").alias("links"))
    members_are_linked = col("size") * least.numerator <= reach(
        col("size"), col("shared"), least
    )
    link_count = coalesce("links", lit(0)) + when(
        members_are_linked, col("members") - 1
    ).otherwise(0)
    joined = sets.join(external_links, "set_id", "left").join(roots, "set_id", "left")
    columns = coalesce("root", "set_id").alias("component_id"), link_count.alias(
        "n_links"
    )
    return joined.select("twins", *columns).where("n_links > 0")
