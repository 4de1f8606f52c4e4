"""Extract businesses and page counts from fetched result pages, and detect changes between crawls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    explode,
    first,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from ardoise.functions.markup import (
    PageLayout,
    extract_counter_text,
    is_result_page,
    parse_page_count,
    page_items,
)
from ardoise.functions.text import file_key, is_blank
from ardoise.operators.expansion import (
    tiled_cross_join,
    explode_range,
    explode_with_position,
)
from ardoise.operators.joins import lookup
from ardoise.operators.rows import keep_first
from ardoise.sources.scratch import materialize

SEARCH_KEY = ["activity", "area"]
SEARCH_URL = "https://annuaire.example/recherche"


def extract_items(pages: DataFrame, layout: PageLayout = PageLayout()) -> DataFrame:
    """Return one row per business on each page, with its 1-based `pos` and its raw zone ingest date and file key."""
    items = explode_with_position(
        pages.withColumn("items", page_items("html", layout)), "items", "item"
    )
    flattened = items.selectExpr(
        "page_id", *SEARCH_KEY, "date(fetched_at) AS ingest_date", "pos", "item.*"
    )
    return flattened.withColumn("file_key", file_key("nom", "adresse", "activity"))


def deduplicate_items(items: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate items by `keys`, keeping the one with the highest page id, then the highest position."""
    return keep_first(items, keys, [desc("page_id"), desc("pos")])


def with_page_counts(pages: DataFrame, layout: PageLayout = PageLayout()) -> DataFrame:
    """Replace each page's `html` with `has_counter` and `n_pages`, the total page count of its search."""
    with_counter = pages.withColumn("counter", extract_counter_text("html", layout))
    pagination_cols = {
        "has_counter": col("counter").isNotNull(),
        "n_pages": parse_page_count("counter"),
    }
    return with_counter.withColumns(pagination_cols).drop("html", "counter")


def build_page_urls(pages: DataFrame, base_url: str = SEARCH_URL) -> DataFrame:
    """Return the URL of each page to crawl for every combination of activity and area, with a `fetched` flag.

    A search's page count comes from the latest fetch of its first page, and defaults to 1 if it was never run.
    """
    first_pages = with_page_counts(pages.where("page_no = 1"))
    page_counts = keep_first(
        first_pages, SEARCH_KEY, [desc("fetched_at"), desc("page_id")]
    )
    searches = tiled_cross_join(
        pages.select("activity").distinct(), pages.select("area").distinct()
    )
    search_sizes = searches.join(
        page_counts.select(*SEARCH_KEY, "n_pages"), SEARCH_KEY, "left"
    ).fillna({"n_pages": 1})
    expected_pages = explode_range(search_sizes, col("n_pages"), "page_no").selectExpr(
        *SEARCH_KEY, "int(page_no) AS page_no"
    )

    fetched_pages = pages.select(
        *SEARCH_KEY, "page_no", lit(True).alias("fetched")
    ).distinct()
    page_param = when(col("page_no") > 1, concat(lit("&page="), "page_no")).otherwise(
        ""
    )
    url = concat(
        lit(f"{base_url}?quoiqui="), "activity", lit("&ou="), "area", page_param
    )
    return (
        expected_pages.withColumn("url", url)
        .join(fetched_pages, [*SEARCH_KEY, "page_no"], "left")
        .fillna({"fetched": False})
    )


def find_pages_to_refetch(
    pages: DataFrame, layout: PageLayout = PageLayout()
) -> DataFrame:
    """Return the pages with no valid fetch on a crawl date, with the fetch count and the latest fetch's `fault`.

    Their businesses are missing from that crawl and appear to have been removed. The fault is `empty`, `cut_off`
    (truncated before the closing tag) or `no_result_page` (neither items nor a counter, e.g. a waiting screen).
    """
    failure_reason = (
        when(is_blank("html"), "empty")
        .when(~is_result_page("html", layout), "no_result_page")
        .when(~col("html").rlike("(?i)</html"), "cut_off")
    )
    return (
        pages.select(
            *SEARCH_KEY,
            "page_no",
            "fetched_at",
            "page_id",
            failure_reason.alias("fault"),
        )
        .groupBy(
            col("fetched_at").cast("date").alias("crawl_date"), *SEARCH_KEY, "page_no"
        )
        .agg(
            count("*").alias("n_fetches"),
            max_by("fault", struct("fetched_at", "page_id")).alias("fault"),
            count("fault").alias("n_faulty"),
        )
        .where("n_faulty = n_fetches")
        .drop("n_faulty")
    )


def compute_listing_churn(items: DataFrame) -> DataFrame:
    """Label listings as `appeared`, `vanished`, `changed` or `same` between consecutive crawls of each search."""
    crawl_key = [*SEARCH_KEY, "ingest_date"]
    listings = materialize(
        deduplicate_items(items, *crawl_key, "file_key").select(
            *crawl_key, "file_key", struct("tel", "description").alias("shown")
        )
    )
    previous_date = lag("ingest_date").over(
        Window.partitionBy(*SEARCH_KEY).orderBy("ingest_date")
    )
    crawl_pairs = (
        listings.select(*crawl_key)
        .distinct()
        .select(
            *SEARCH_KEY,
            col("ingest_date").alias("crawl_date"),
            previous_date.alias("previous_date"),
        )
        .where("previous_date IS NOT NULL")
        .withColumn("ingest_date", explode(array("previous_date", "crawl_date")))
    )
    before, after = (
        first(when(col("ingest_date") == col(date_col), col("shown")), ignorenulls=True)
        for date_col in ("previous_date", "crawl_date")
    )
    change_type = (
        when(before.isNull(), "appeared")
        .when(after.isNull(), "vanished")
        .when(before != after, "changed")
        .otherwise("same")
    )
    grouped = lookup(listings, crawl_pairs, crawl_key).groupBy(
        *SEARCH_KEY, "crawl_date", "file_key", "previous_date"
    )
    return grouped.agg(change_type.alias("change"))
