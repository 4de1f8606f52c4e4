"""Infer the links within large groups of near-duplicates without pairwise comparison.

If two sets contain a and b of the c shingles in a *center*, their overlap is at least a + b - c. All sets close enough
to the same center therefore link to each other and form a *clique*, whose links can be derived from the center.
This holds for any center, and sets outside a clique are compared as usual, so this optimization never changes results.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from ardoise.llm.set_skipping import reach
from ardoise.operators.joins import lookup
from ardoise.operators.rows import keep_first, top_n_per_group
from ardoise.sources.scratch import materialize, measure

CENTER_SAMPLE_SIZE = 9
# Number of lowest shingles used as join keys between sets and candidate centers. A few edits rarely change them all.
NUM_ANCHORS = 6


def with_cliques(sets: DataFrame, threshold: Fraction, crowd: int) -> DataFrame:
    """Add a nullable `clique` column to sets with `set_id`, `size`, shared `shingles` and `min_hash` columns.

    Each `min_hash` bucket of roughly `crowd` or more sets yields a candidate center: the shingles present in a
    majority of the sets sampled from that bucket.
    """
    with_sample_key = sets.withColumn(
        "lot", pmod(xxhash64("set_id"), lit(2**53)) / 2**53
    )
    sampled_sets = top_n_per_group(
        with_sample_key.where(col("lot") < CENTER_SAMPLE_SIZE / crowd),
        ["min_hash"],
        ["lot"],
        CENTER_SAMPLE_SIZE,
    )
    # Larger buckets fill their sample at a lower sampling key, so `last_lot` is an inverse proxy for bucket size.
    samples = sampled_sets.groupBy(col("min_hash").alias("clique")).agg(
        F.max("lot").alias("last_lot"), collect_list("shingles").alias("ballots")
    )
    full_samples = samples.where(size("ballots") == CENTER_SAMPLE_SIZE).withColumn(
        "votes", sort_array(flatten("ballots"))
    )
    majority_shingles = array_distinct(
        F.filter(
            "votes",
            lambda shingle, i: shingle == get("votes", i + CENTER_SAMPLE_SIZE // 2),
        )
    )
    centers, metrics = measure(
        full_samples.select("clique", "last_lot", majority_shingles.alias("centre")),
        count=count("*"),
    )
    if not metrics["count"]:
        return sets.withColumn("clique", lit(None).cast("bigint"))

    largest_first = ["last_lot", "clique"]
    center_by_anchor = keep_first(
        centers.select(*largest_first, _explode_anchors("centre")),
        ["anchor"],
        largest_first,
    )
    candidates = lookup(
        sets.select("set_id", _explode_anchors("shingles")), center_by_anchor, "anchor"
    ).select("set_id", "clique")
    overlap_lower_bound = 2 * size(array_intersect("shingles", "centre")).cast(
        "bigint"
    ) - size("centre")
    is_close = col("size") * threshold.numerator <= reach(
        col("size"), overlap_lower_bound, threshold
    )
    matches = lookup(
        candidates.repartition("set_id").distinct().join(sets, "set_id"),
        centers,
        "clique",
    ).where(is_close)
    assignments = materialize(
        keep_first(matches.select("set_id", *largest_first), ["set_id"], largest_first)
    )
    return sets.join(assignments.drop("last_lot"), "set_id", "left")


def _explode_anchors(shingles_col: str) -> Column:
    return explode(F.slice(sort_array(shingles_col), 1, NUM_ANCHORS)).alias("anchor")
