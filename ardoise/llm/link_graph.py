"""Build the host link graph and propagate trust and distrust over it. Runs entirely in Spark SQL.

Trust is personalized PageRank seeded from trusted hosts (Gyöngyi et al., "Combating Web Spam with
TrustRank", 2004). Distrust is the same walk from blocked hosts over reversed edges, because a host is responsible for
its outbound links but not its inbound ones (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006).
"""

import string
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    lit,
    regexp_extract,
    regexp_extract_all,
    translate,
)

from ardoise.operators.joins import lookup
from ardoise.sources.scratch import materialize, measure

DAMPING = 0.85
# Maximum L1 distance between the computed scores and their converged values.
TOLERANCE = 1e-6

_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


def extract_host(url: Column) -> Column:
    """Extract the host after the first `://`, up to `/`, `?` or `#`, with A-Z lowercased. Empty if null or no `://`."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to `?` or `#`. Empty if the URL is null or has no `://`."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Build distinct (`source`, `target`) host edges, excluding self-loops, from pages with `url` and `html` columns.

    A page links to the hosts in its anchor tags. Its host and parent domain are also linked in both directions,
    unless the parent is a top-level domain, so that a new subdomain inherits some of its site's reputation.
    """
    anchor_hosts = regexp_extract_all(
        coalesce("html", lit("")), lit(_LINK_HOST_PATTERN)
    )
    raw_links = pages.select(
        extract_host(col("url")).alias("source"),
        explode_outer(anchor_hosts).alias("target"),
    )
    links = raw_links.select(
        "source", _ascii_lower(col("target")).alias("target")
    ).distinct()
    with_parent = links.withColumn(
        "parent", regexp_extract("source", r"^[^.]+\.(.+\.[^.\d][^.]*)$", 1)
    )
    edges = with_parent.selectExpr(
        "stack(3, source, target, source, parent, parent, source) AS (source, target)"
    )
    return edges.where("source != '' AND target != '' AND source != target").distinct()


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    steps: int | None = None,
) -> DataFrame:
    """Compute `trust` and `distrust` scores per `host` from `seeds`, which has `host` and `trusted` columns.

    Each seed contributes one unit of trust or distrust, so scores do not shrink as the graph grows. In each iteration
    a host splits a `damping` fraction of its score evenly among its neighbors; mass at dangling nodes is not
    redistributed. Edges and seeds are deduplicated, and those with nulls are dropped. A hub's edges are spread across
    tasks, and contributions are partially aggregated before each shuffle.

    Iterates until the scores converge to within `TOLERANCE`, or for a fixed number of `steps` if given. Mass that
    oscillates within a site decays slowly but steadily, by `damping` squared every two iterations, so the remainder is
    extrapolated as a geometric series (Haveliwala et al., "Computing PageRank using Power Extrapolation", 2003). The
    last iteration's deviation from that pattern (`drift`) bounds the error on any graph.
    """
    if not 0 <= damping < 1:
        raise ValueError("the damping must be at least 0 and below 1")
    bidirectional_expr = "stack(2, true, source, target, false, target, source) AS (trusted, host, receiver)"
    transitions = materialize(
        edges.select("source", "target")
        .dropna()
        .distinct()
        .selectExpr(bidirectional_expr)
    )
    key_cols = ["trusted", "host"]
    weights = transitions.groupBy(key_cols).agg((damping / F.count("*")).alias("share"))
    weighted_edges = materialize(lookup(transitions, weights, key_cols))
    seed_scores = (
        seeds.select(key_cols)
        .dropna()
        .distinct()
        .withColumn("score", lit(1.0 - damping))
    )
    # `last` and `before` hold the score deltas from the latest iteration and the one before it.
    scores = materialize(seed_scores.selectExpr("*", "score AS last", "0D AS before"))
    decay = damping**2
    for step in count(1) if steps is None else range(1, steps + 1):
        active_edges = lookup(weighted_edges, scores.where("last > 0"), key_cols)
        contributions = active_edges.selectExpr(
            "trusted", "receiver AS host", "last * share AS last"
        )
        contributions = contributions.selectExpr(
            "*", "last AS score", "0D AS before", "last AS drift"
        )
        previous_scores = scores.withColumns(
            {"last": lit(0.0), "before": col("last"), "drift": -decay * col("before")}
        )
        sums = (
            F.sum(name).alias(name) for name in ("score", "last", "before", "drift")
        )
        scores, metrics = measure(
            contributions.unionByName(previous_scores).groupBy(key_cols).agg(*sums),
            drift=F.sum(F.abs("drift")),
        )
        error_bound = (metrics["drift"] or 0) * damping / ((1 - damping) * (1 - decay))
        if steps is None and step >= 2 and error_bound <= TOLERANCE:
            remainder = (col("last") + col("before")) * decay / (1 - decay)
            scores = scores.withColumn("score", col("score") + remainder)
            break
    score_masks = {"trust": col("trusted"), "distrust": ~col("trusted")}
    # Round so that Spark's nondeterministic floating-point summation order cannot decide ties.
    totals = (
        F.round(F.sum(col("score") * mask.cast("int")), 12).alias(name)
        for name, mask in score_masks.items()
    )
    return scores.groupBy("host").agg(*totals)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
