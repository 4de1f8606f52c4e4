"""The directory's read queries, for a single request or a batch of logged service calls."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    least,
    lit,
    sort_array,
    struct,
    trunc,
)

from ardoise.operators.expansion import explode_range, salted_join
from ardoise.operators.joins import lookup
from ardoise.operators.numbering import number_rows
from ardoise.operators.rows import top_n_per_group
from ardoise.schemas import FLAGS, PERIODS, REVIEWS, Table
from ardoise.session import run_concurrently
from ardoise.sources.scratch import materialize

LISTED_COLUMNS = ["id_etab", "nom", "adresse", "rating"]
ROUTES_BY_ID = ("detail", "hours", "reviews")
PAGE_SIZE = 100
CHILDREN_PER_PART = 1000


def filter_calls_by_route(
    calls: DataFrame, routes: Sequence[str], *columns: str
) -> DataFrame:
    """Select `call_id` and `columns` from the calls to `routes`, dropping duplicate deliveries."""
    return (
        calls.where(col("route").isin(*routes)).select("call_id", *columns).distinct()
    )


def paginate(etab: DataFrame, skip: int = 0, limit: int = PAGE_SIZE) -> DataFrame:
    """Return one page of establishments, ordered by id."""
    if skip < 0 or limit < 0:
        raise ValueError("skip and limit must not be negative")
    return etab.select(*LISTED_COLUMNS).orderBy("id_etab").offset(skip).limit(limit)


def filter_by_establishment(table: DataFrame, ids: int | DataFrame) -> DataFrame:
    """Filter any directory table by a single establishment id or a DataFrame of `id_etab` values."""
    if isinstance(ids, DataFrame):
        return lookup(
            table, ids.select("id_etab").distinct(), "id_etab", "left_semi"
        ).select(*table.columns)
    return table.where(col("id_etab") == ids)


def with_options(etab: DataFrame, options: DataFrame) -> DataFrame:
    """Add the flags as an `options` struct, which is null for an establishment without an options row."""
    return etab.join(
        options.select("id_etab", struct(*FLAGS).alias("options")), "id_etab", "left"
    )


def parse_list_calls(calls: DataFrame) -> DataFrame:
    """Return list calls with pagination defaults applied. `valid` is false if the skip or limit is negative."""
    list_calls = filter_calls_by_route(calls, ["list"], "page_skip", "page_limit")
    with_defaults = list_calls.fillna({"page_skip": 0, "page_limit": PAGE_SIZE})
    return with_defaults.withColumn("valid", expr("page_skip >= 0 AND page_limit >= 0"))


def answer_list_calls(calls: DataFrame, etab: DataFrame) -> DataFrame:
    """Return one row per valid list call and establishment on its page, with a 1-based `pos`.

    Establishments are numbered once and bucketed into blocks. Each call joins only the blocks its page overlaps.
    """
    numbering_job = partial(
        number_rows, etab.select(*LISTED_COLUMNS), "position", ["id_etab"]
    )
    numbered, total = run_concurrently(etab.sparkSession, [numbering_job, etab.count])
    blocks = numbered.withColumn("block", ceil(col("position") / PAGE_SIZE))
    pages = (
        parse_list_calls(calls)
        .where("valid")
        .withColumn(
            "last",
            least(col("page_skip").cast("bigint") + col("page_limit"), lit(total)),
        )
        .withColumn("blocks_before", floor(col("page_skip") / PAGE_SIZE))
    )
    page_blocks = explode_range(
        pages, ceil(col("last") / PAGE_SIZE) - col("blocks_before"), "nth"
    )
    return (
        salted_join(
            page_blocks.withColumn("block", expr("blocks_before + nth")),
            blocks,
            "block",
        )
        .where("position > page_skip AND position <= last")
        .selectExpr("call_id", "int(position - page_skip) AS pos", *LISTED_COLUMNS)
    )


def answer_detail_calls(
    calls: DataFrame, etab: DataFrame, options: DataFrame
) -> DataFrame:
    """Return one row per detail call with the establishment and its options. Calls with an unknown id are dropped."""
    details = with_options(etab, options)
    return lookup(
        filter_calls_by_route(calls, ["detail"], "id_etab"), details, "id_etab"
    ).select("call_id", *details.columns)


def find_unknown_detail_calls(calls: DataFrame, etab: DataFrame) -> DataFrame:
    """Return the "not found" detail calls, whose id is null or matches no establishment."""
    return lookup(
        filter_calls_by_route(calls, ["detail"], "id_etab"),
        etab,
        "id_etab",
        "left_anti",
    ).select("call_id", "id_etab")


def answer_hours_calls(calls: DataFrame, periods: DataFrame) -> DataFrame:
    """Return one row per hours call and stored opening period of the requested establishment."""
    joined = salted_join(
        filter_calls_by_route(calls, ["hours"], "id_etab"), periods, "id_etab"
    )
    return joined.select("call_id", *PERIODS.columns)


def answer_review_calls(calls: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each requested establishment's reviews once, with the number of calls that requested them."""
    call_counts = (
        filter_calls_by_route(calls, ["reviews"], "id_etab")
        .groupBy("id_etab")
        .agg(count("*").alias("n_calls"))
    )
    return lookup(reviews, call_counts, "id_etab").select(*REVIEWS.columns, "n_calls")


def build_establishment_documents(
    etab: DataFrame,
    options: DataFrame,
    reviews: DataFrame,
    periods: DataFrame,
    children_per_part: int = CHILDREN_PER_PART,
) -> DataFrame:
    """Build export documents that nest each establishment's `options`, `reviews` and `opening_periods`.

    Arrays longer than `children_per_part` are split across rows, numbered by a 1-based `part`, which bounds
    row size without dropping child records. Arrays are sorted by id and never null.
    """
    nested = {"reviews": (REVIEWS, reviews), "opening_periods": (PERIODS, periods)}
    jobs = (
        partial(_chunk_child_rows, rows, table, name, children_per_part)
        for name, (table, rows) in nested.items()
    )
    review_chunks, period_chunks = run_concurrently(etab.sparkSession, jobs)
    children = review_chunks.join(period_chunks, ["id_etab", "part"], "full")
    documents = (
        with_options(etab, options)
        .join(children, "id_etab", "left")
        .fillna({"part": 1})
    )
    return documents.withColumns({name: coalesce(name, array()) for name in nested})


def _chunk_child_rows(rows: DataFrame, table: Table, name: str, size: int) -> DataFrame:
    """Collect each establishment's child rows into arrays of at most `size` elements.

    Only ids are sorted to find the rows beyond the first part, which keeps text columns out of that shuffle.
    """
    rows = rows.where("id_etab IS NOT NULL")
    numbered = number_rows(
        rows.select("id_etab", table.id), "position", [table.id], by=["id_etab"]
    )
    overflow = materialize(
        numbered.select(table.id, ceil(col("position") / size).alias("part")).where(
            "part > 1"
        )
    )
    child_struct = struct(*(column for column in table.columns if column != "id_etab"))
    parts = (
        rows.join(overflow, table.id, "left")
        .fillna({"part": 1})
        .groupBy("id_etab", "part")
    )
    return parts.agg(sort_array(collect_list(child_struct)).alias(name))


def get_most_requested(calls: DataFrame, limit: int = 20) -> DataFrame:
    """Return each week's most requested establishments. This measures load, so duplicate deliveries are counted.

    Calls are aggregated per week and id before each task emits its top `limit` per week, so `estimate` is exact.
    """
    week = trunc(col("received_at").cast("date"), "week").alias("week_start")
    requests = (
        calls.where(col("route").isin(*ROUTES_BY_ID)).select(week, "id_etab").dropna()
    )
    call_counts = requests.groupBy("week_start", "id_etab").agg(
        count("*").alias("estimate")
    )
    weekly_totals = call_counts.groupBy("week_start").agg(
        F.sum("estimate").alias("week_total")
    )
    ranked = top_n_per_group(
        call_counts, ["week_start"], [desc("estimate"), "id_etab"], limit
    )
    return ranked.drop("rank").join(weekly_totals, "week_start")
