"""Provider request quota: usage accounting, avoidable calls, and planning for upcoming quota windows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    make_dt_interval,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from ardoise.operators.joins import lookup
from ardoise.operators.numbering import number_rows, with_running_total
from ardoise.operators.rows import keep_first, top_n_per_group, union_all
from ardoise.plans.acquisition import first_candidates, with_search_text
from ardoise.plans.serving import ROUTES_BY_ID, filter_calls_by_route
from ardoise.schemas import PLACE_SOURCE, QUOTA_COUNTERS, Table
from ardoise.sources.documents import read_snapshots, with_file_key
from ardoise.sources.scratch import materialize, measure, scratch_scope
from ardoise.sources.store import Store

REQUEST_LEDGER = Table(
    "request_ledger",
    {
        "kind": "string",
        "call_id": "bigint",
        "account": "string",
        "window_start": "timestamp_ntz",
        "used": "bigint",
        "admitted": "boolean",
    },
)

REQUESTS_PER_PLACE = 2
# Maximum requests examined per account and period in one iteration. Later iterations handle unresolved accounts.
LOOKAHEAD = 200

_REQUEST_COLUMNS = ("kind", "call_id", "account", "requested_at")


@dataclass(frozen=True)
class Quota:
    """A rate limit of `limit` requests per account in a window of `days` days. Defaults match the provider's terms."""

    limit: int = 4000
    days: int = 30

    @property
    def period(self) -> Column:
        return make_dt_interval(lit(self.days))


def union_provider_requests(searches: DataFrame, details: DataFrame) -> DataFrame:
    """Union search and details calls into one request log, with the search text or place id as `subject`."""
    common_columns = ["call_id", "account", "requested_at", "http_status"]
    return searches.selectExpr(
        "'search' AS kind", "search_text AS subject", *common_columns
    ).unionByName(
        details.selectExpr("'details' AS kind", "place_id AS subject", *common_columns)
    )


def rank_in_windows(
    requests: DataFrame, counters: DataFrame, quota: Quota = Quota()
) -> DataFrame:
    """Add each request's `window_start`, the window's prior usage (`carried`), and its row number in it (`turn`).

    An account resumes from its saved counter if `last_reset` is set. The first request strictly more than one
    period after a window's start opens the next window. Requests with a null account are dropped.
    """
    requests = requests.select(*_REQUEST_COLUMNS).where("account IS NOT NULL")
    accounts = _compute_window_starts(requests, counters, quota).join(
        counters, "account", "left"
    )
    prior_starts = F.filter("starts", lambda start: start <= col("requested_at"))
    saved_count = when(col("window_start") == col("last_reset"), col("requests_sent"))
    windowed_requests = (
        lookup(requests, accounts, "account")
        .withColumn("window_start", coalesce(array_max(prior_starts), "last_reset"))
        .select(
            *requests.columns,
            "window_start",
            coalesce(saved_count, lit(0)).alias("carried"),
        )
    )
    # Searches sort first on timestamp ties, since a details request depends on the search response.
    order_by = ["requested_at", desc("kind"), "call_id"]
    return number_rows(
        windowed_requests, "turn", order_by, by=["account", "window_start"]
    )


def window_count_after(request_number: Column, quota: Quota) -> Column:
    """Return a window's quota usage after `request_number` requests. Denied requests are not counted."""
    return greatest("carried", least(col("carried") + request_number, lit(quota.limit)))


def apply_quota(requests: DataFrame, store: Store, quota: Quota = Quota()) -> DataFrame:
    """Admit or deny requests not yet in the store's ledger, append them to it, and update the counters."""
    counters = store.read(QUOTA_COUNTERS)
    new_requests = requests.select(*_REQUEST_COLUMNS).join(
        store.read(REQUEST_LEDGER), ["kind", "call_id"], "left_anti"
    )
    admission_columns = {
        "used": window_count_after(col("turn"), quota),
        "admitted": col("carried") + col("turn") <= quota.limit,
    }
    with scratch_scope(), store.transaction():
        ranked = rank_in_windows(materialize(new_requests), counters, quota)
        appended = store.append(REQUEST_LEDGER, ranked.withColumns(admission_columns))
        latest = appended.rows.groupBy("account").agg(
            F.max(struct("window_start", "used")).alias("last")
        )
        new_counters = latest.selectExpr(
            "account", "last.used AS requests_sent", "last.window_start AS last_reset"
        )
        if appended.count:
            store.replace(
                QUOTA_COUNTERS,
                counters.join(new_counters, "account", "left_anti").union(new_counters),
            )
    return appended.rows


def _compute_window_starts(
    requests: DataFrame, counters: DataFrame, quota: Quota
) -> DataFrame:
    """Compute each account's window `starts` without shuffling all of a skewed account's requests to one task.

    Time after the last known start is bucketed into periods, each containing at most one window start. Starts
    drift by about one request per window, so an iteration only examines the first `LOOKAHEAD` requests of each
    period. Accounts whose next start may fall beyond those requests are carried into another iteration.
    """
    request_times = requests.select("account", "requested_at")
    accounts = (
        request_times.groupBy("account")
        .agg(F.min("requested_at").alias("first"))
        .join(counters, "account", "left")
        .selectExpr("account", "array(coalesce(last_reset, first)) AS starts")
    )
    period_number = expr(
        f"(requested_at - array_max(starts) - INTERVAL 1 MICROSECOND) DIV INTERVAL {quota.days} DAY"
    )

    def append_next_start(acc: Column, timestamps: Column) -> Column:
        next_start = array_min(
            F.filter(timestamps, lambda ts: ts > array_max(acc.starts) + quota.period)
        )
        return (
            when(acc.is_open_ended, acc)
            .when(
                next_start.isNotNull(),
                acc.withField("starts", array_append(acc.starts, next_start)),
            )
            .otherwise(acc.withField("is_open_ended", size(timestamps) == LOOKAHEAD))
        )

    resolved = []
    while True:
        remaining = (
            lookup(request_times, accounts, "account")
            .withColumn("period", period_number)
            .where("period > 0")
        )
        periods = (
            top_n_per_group(
                remaining, ["account", "period"], ["requested_at"], LOOKAHEAD
            )
            .groupBy("account", "period")
            .agg(collect_list("requested_at").alias("earliest"))
            .groupBy("account")
            .agg(sort_array(collect_list("earliest")).alias("periods"))
        )
        initial_state = struct("starts", lit(False).alias("is_open_ended"))
        final_state = aggregate(
            coalesce("periods", array()), initial_state, append_next_start
        )
        updated = accounts.join(periods, "account", "left").select(
            "account", final_state.alias("chain")
        )
        updated, metrics = measure(
            updated.select("account", "chain.*"), open_ended=count_if("is_open_ended")
        )
        resolved.append(updated.where("NOT is_open_ended").drop("is_open_ended"))
        if not metrics["open_ended"]:
            return union_all(resolved)
        accounts = updated.where("is_open_ended").drop("is_open_ended")


def count_avoidable_calls(requests: DataFrame, quota: Quota = Quota()) -> DataFrame:
    """Count total, failed and avoidable calls per account, day and kind.

    A call is avoidable if the same request succeeded within the preceding period. Time is bucketed into slots
    of one period: any earlier success in the same slot qualifies, and only the last success of the previous slot
    needs checking. Two aggregates per subject and slot therefore suffice, which avoids sorting all calls for a
    hot key in one task.
    """
    day = col("requested_at").cast("date")
    calls = requests.withColumns(
        {"day": day, "slot": floor(unix_date(day) / quota.days)}
    )
    sort_key = struct("requested_at", "call_id")
    slot_keys = ["kind", "subject", "slot"]
    successes = (
        calls.where("http_status = 200")
        .withColumn("ahead", explode(lit([0, 1])))
        .withColumn("slot", col("slot") + col("ahead"))
        .groupBy(*slot_keys)
        .agg(
            F.min(when(col("ahead") == 0, sort_key)).alias("first_within"),
            F.max(when(col("ahead") == 1, col("requested_at"))).alias("last_before"),
        )
    )
    is_avoidable = (col("first_within") < sort_key) | (
        col("requested_at") <= col("last_before") + quota.period
    )
    return (
        lookup(calls, successes, slot_keys, "left")
        .groupBy("account", "day", "kind")
        .agg(
            count("*").alias("n_calls"),
            count_if(~col("http_status").eqNullSafe(200)).alias("n_failed"),
            count_if(is_avoidable).alias("n_avoidable"),
        )
    )


def budget_lookups(
    items: DataFrame,
    searches: DataFrame,
    place_files: DataFrame,
    quota: Quota = Quota(),
) -> DataFrame:
    """Compute each pending lookup's request cost and the quota window in which it completes, in crawl order.

    A lookup costs one search and one details request, or only the search if it is known to return no results.
    """
    landing_keys = ["ingest_date", "file_key"]
    order_by = ["page_id", "pos"]
    empty_searches = (
        first_candidates(searches)
        .where("place_id IS NULL")
        .selectExpr("search_text", "1 AS cost")
    )
    pending = keep_first(items, landing_keys, order_by).join(
        with_file_key(place_files, PLACE_SOURCE), landing_keys, "left_anti"
    )
    costs = lookup(
        with_search_text(pending), empty_searches, "search_text", "left"
    ).fillna({"cost": REQUESTS_PER_PLACE})
    budget = with_running_total(
        costs.select(*landing_keys, *order_by, "cost"),
        col("cost"),
        "requests_so_far",
        order_by,
    )
    return budget.drop(*order_by).withColumn(
        "quota_window", ceil(col("requests_so_far") / quota.limit)
    )


def build_refresh_queue(
    etab: DataFrame, place_files: DataFrame, calls: DataFrame, quota: Quota = Quota()
) -> DataFrame:
    """Queue all stored places for refetching, stalest and then most viewed first, with one batch per quota window."""
    view_counts = (
        filter_calls_by_route(calls, ROUTES_BY_ID, "id_etab").groupBy("id_etab").count()
    )
    snapshots = read_snapshots(place_files, ())
    last_seen = snapshots.groupBy("google_place_id").agg(
        F.max("ingest_date").alias("last_seen")
    )
    places = (
        etab.where("google_place_id IS NOT NULL")
        .join(view_counts, "id_etab", "left")
        .groupBy("google_place_id")
        .agg(coalesce(F.sum("count"), lit(0)).alias("n_views"))
        .join(last_seen, "google_place_id", "left")
        .select("google_place_id", "last_seen", "n_views")
    )
    queue = number_rows(
        places, "position", ["last_seen", desc("n_views"), "google_place_id"]
    )
    return queue.withColumn(
        "batch", ceil(col("position") / (quota.limit // REQUESTS_PER_PLACE))
    )
