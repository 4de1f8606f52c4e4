"""URL filtering with allow/block rules, falling back to the host's link-graph trust scores when no rule matches."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, struct, when

from ardoise.llm.link_graph import (
    build_host_edges,
    extract_host,
    extract_path,
    propagate_trust,
)
from ardoise.operators.joins import lookup
from ardoise.sources.scratch import materialize

# The distrust score a host gets when it is one of about a dozen hosts linking to a blocked host.
MIN_DISTRUST = 0.01


class Rule(NamedTuple):
    """An allow/block rule for URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    min_distrust: float = MIN_DISTRUST,
    steps: int | None = None,
) -> DataFrame:
    """Classify each page, returning `page_id`, `host`, `path`, the matched `rule`, `verdict`, `trust` and `distrust`.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked when its host's
    distrust is at least `min_distrust` and exceeds its trust. Distrust is seeded from hosts whose root path is blocked
    by the rules, and trust from other hosts with an allowed page. Pass larger lists in `seeds`, as for `propagate_trust`.

    A null or malformed `url` yields an empty host and path, and is allowed. Null `html` yields no links. Every input
    row produces an output row, including duplicates. Other columns are ignored.
    """
    url = col("url")
    parsed = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    with_rules = parsed.withColumn("fitting", _match_rule(rules, col("path")))
    edges = materialize(build_host_edges(pages))
    rule_seeds = _seeds_from_rules(with_rules, edges, rules)
    scores = propagate_trust(
        edges,
        (
            rule_seeds
            if seeds is None
            else rule_seeds.union(seeds.select(*rule_seeds.columns))
        ),
        steps=steps,
    )
    scored = lookup(with_rules, scores, "host", "left").fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    verdict = coalesce(
        "fitting.verdict", when(is_distrusted, "block").otherwise("allow")
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        verdict.alias("verdict"),
        "trust",
        "distrust",
    )


def _match_rule(rules: Sequence[Rule], path: Column) -> Column:
    """Return the (`rule`, `verdict`) struct of the longest rule matching the `host` column and `path`, or null."""
    host, cases = concat(lit("."), "host"), []
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        decision = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        cases.append(
            when(host.endswith(f".{rule.host}") & path.startswith(rule.path), decision)
        )
    return coalesce(*cases, lit(None).cast("struct<rule string, verdict string>"))


def _seeds_from_rules(
    with_rules: DataFrame, edges: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    crawled = with_rules.select(
        "host", col("fitting.verdict").eqNullSafe("allow").alias("allowed")
    )
    hosts = (
        crawled.union(edges.select("target", lit(False)))
        .groupBy("host")
        .agg(F.max("allowed").alias("allowed"))
    )
    is_blocked = _match_rule(rules, lit("/"))["verdict"].eqNullSafe("block")
    return hosts.where(is_blocked | col("allowed")).select(
        "host", (~is_blocked).alias("trusted")
    )
