"""Exact substring and edit-distance joins, implemented as equi-joins on character n-grams.

Texts are only compared if they share an n-gram. Pairs for very common n-grams are spread across tasks by salting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    format_string,
    left,
    log,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    when,
    xxhash64,
)

from ardoise.functions.text import char_ngrams
from ardoise.operators.expansion import salted_join
from ardoise.operators.joins import lookup
from ardoise.sources.scratch import materialize

ANCHOR_WIDTH = 4
LENGTH_BAND_RATIO = 1.25


def find_substring_matches(
    needles: DataFrame, haystacks: DataFrame, by: str
) -> DataFrame:
    """Return the distinct (`by`, `needle`, `haystack`) rows where a non-empty needle is a substring of the haystack.

    Both inputs have the columns `by` and `text`. The n-gram at each haystack offset is joined to the needle
    prefixes to get candidate lengths. The substrings of those lengths are then joined to the full needles.
    """
    width = (
        when(F.length("text") < ANCHOR_WIDTH, 1).otherwise(ANCHOR_WIDTH).alias("width")
    )
    needles = (
        needles.where("text != ''")
        .select(by, col("text").alias("needle"), width)
        .distinct()
    )
    prefixes = needles.select(
        by, left("needle", "width").alias("anchor"), F.length("needle").alias("length")
    )
    haystacks = haystacks.select(by, col("text").alias("haystack")).distinct()
    ngrams = lookup(haystacks, needles.select(by, "width").distinct(), by).select(
        by,
        "haystack",
        posexplode(char_ngrams("haystack", col("width"))).alias("offset", "anchor"),
    )
    # The planner underestimates the size of the exploded n-grams; the merge hint stops it from broadcasting them.
    substrings = (
        lookup(ngrams, prefixes.distinct().hint("merge"), [by, "anchor"])
        .where("offset + length <= length(haystack)")
        .selectExpr(by, "substring(haystack, offset + 1, length) AS needle", "haystack")
    )
    return lookup(substrings, needles, [by, "needle"], "left_semi").distinct()


def find_fuzzy_matches(
    queries: DataFrame, texts: DataFrame, by: str, ratio: int
) -> DataFrame:
    """Match each non-empty query to the texts in its group that are within one edit per `ratio` code points.

    Both inputs must be unique on `by` and `text`. The longer text of a pair determines the maximum edit distance.
    The result has the query's `by` and `text`, the other columns of `texts`, and the Levenshtein `distance`.

    Distances are only computed for the pairs from `find_edit_candidates`.
    """
    hashed_queries = queries.selectExpr(by, "text", "xxhash64(text) AS query")
    hashed_texts = texts.withColumnRenamed("text", "other_text").withColumn(
        "other", xxhash64("other_text")
    )
    candidates = find_edit_candidates(queries, texts, by, ratio).distinct()
    max_edits = f"int(greatest(length(text), length(other_text)) DIV {ratio})"
    return (
        lookup(
            lookup(candidates, hashed_queries, [by, "query"]),
            hashed_texts,
            [by, "other"],
        )
        .select(
            *texts.columns,
            expr(f"levenshtein(text, other_text, {max_edits})").alias("distance"),
        )
        .where("distance >= 0")
    )


def find_edit_candidates(
    queries: DataFrame, texts: DataFrame, by: str, ratio: int
) -> DataFrame:
    """Return candidate pairs as `by` and the text hashes `query` and `other`, with one row per shared segment.

    A query that allows d edits is split into about 1.5 * (d + 1) segments. By the pigeonhole principle, a matching
    text contains at least one of any d + 1 segments unchanged, shifted by at most d positions. The query probes with
    its d + 1 rarest segments, which skips prefixes and boilerplate common to all texts.
    """
    sized_queries = queries.selectExpr(
        by,
        "text",
        "xxhash64(text) AS query",
        "length(text) AS length",
        f"length DIV {ratio - 1} AS edits",
        "length DIV (3 * (edits + 1) DIV 2) AS width",
    ).where("length > 0")
    bands = sequence(
        _length_band(expr("length - edits")), _length_band(expr("length + edits"))
    )
    banded = materialize(sized_queries.withColumn("band", explode(bands)))
    key = xxhash64(by, "band", "piece")
    segment_array = regexp_extract_all("text", format_string("(?s).{%d}", "width"), 0)
    segments = (
        banded.select("*", posexplode(segment_array).alias("nth", "piece"))
        .withColumn("piece", key)
        .drop("text")
    )
    ngrams = (
        texts.select(by, "text", _length_band(F.length("text")).alias("band"))
        .join(banded.select(by, "band", "width").distinct(), [by, "band"])
        .withColumns({"other": xxhash64("text"), "other_length": F.length("text")})
        .select(
            "*", posexplode(char_ngrams("text", col("width"))).alias("offset", "piece")
        )
        .select(key.alias("piece"), "other", "other_length", "offset")
    )
    # The planner underestimates the size of the exploded n-grams; the merge hint stops it from broadcasting them.
    segment_counts = lookup(
        segments, ngrams.groupBy("piece").count().hint("merge"), "piece", "left"
    )
    rarity_rank = row_number().over(
        Window.partitionBy(by, "query", "band").orderBy("count", "nth")
    )
    rarest = segment_counts.withColumn("rarity", rarity_rank).where(
        "rarity <= edits + 1 AND count > 0"
    )
    probes = materialize(
        rarest.selectExpr(
            "piece", by, "query", "length", "edits", "nth * width AS start"
        )
    )
    matched = materialize(
        lookup(ngrams, probes.select("piece").distinct(), "piece", "left_semi")
    )
    candidates = salted_join(probes, matched, "piece").where(
        "abs(offset - start) <= edits AND abs(other_length - length) <= edits"
    )
    return candidates.select(by, "query", "other")


def _length_band(length: Column) -> Column:
    return floor(log(LENGTH_BAND_RATIO, length))
