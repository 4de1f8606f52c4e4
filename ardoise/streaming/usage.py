"""Streaming usage metrics: provider quota consumption and service traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    make_dt_interval,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ardoise.operators.joins import lookup, semi_join
from ardoise.operators.rows import keep_first
from ardoise.plans.quota import (
    Quota,
    window_count_after,
    union_provider_requests,
    rank_in_windows,
)
from ardoise.schemas import Table
from ardoise.sources.scratch import materialize
from ardoise.sources.store import Store, count_rows_by_partition
from ardoise.streaming.runner import start_foreach_batch

REQUESTS_SEEN = Table(
    "requests_seen",
    {
        "kind": "string",
        "call_id": "bigint",
        "account": "string",
        "requested_at": "timestamp_ntz",
    },
    sections={"week": "trunc(date(requested_at), 'week')"},
)
QUOTA_WINDOWS = Table(
    "quota_windows",
    {
        "account": "string",
        "window_start": "timestamp_ntz",
        "n_admitted": "bigint",
        "n_denied": "bigint",
        "used": "bigint",
        "first_denied_at": "timestamp_ntz",
        "first_request_at": "timestamp_ntz",
    },
    sections={"month": "trunc(date(window_start), 'month')"},
)
_TRAFFIC_KEY_COLUMNS = {"hour_start": "timestamp_ntz", "route": "string"}
_WEEKLY_PARTITIONING = {"week": "trunc(date(hour_start), 'week')"}
TRAFFIC_BY_ID = Table(
    "traffic_by_id",
    {**_TRAFFIC_KEY_COLUMNS, "id_etab": "bigint", "n_calls": "bigint"},
    natural_key=(*_TRAFFIC_KEY_COLUMNS, "id_etab"),
    sections=_WEEKLY_PARTITIONING,
)
TRAFFIC = Table(
    "traffic",
    {
        **_TRAFFIC_KEY_COLUMNS,
        "n_calls": "bigint",
        "n_establishments": "bigint",
        "n_unknown": "bigint",
    },
    sections=_WEEKLY_PARTITIONING,
)


def track_quota(
    searches: DataFrame,
    details: DataFrame,
    counters: DataFrame,
    store: Store,
    quota: Quota = Quota(),
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update `QUOTA_WINDOWS` from both request streams, starting from the saved `counters`.

    A late request can open an earlier window and shift all later ones. Requests are therefore persisted, and each
    batch recomputes the affected accounts from the latest window whose start cannot have shifted. Earlier weekly
    partitions are not read.
    """
    requests = (
        union_provider_requests(searches, details)
        .select(*REQUESTS_SEEN.columns)
        .where("account IS NOT NULL")
    )

    def recompute_windows(batch_df: DataFrame) -> None:
        windows = store.read(QUOTA_WINDOWS)
        restart_points = materialize(_find_restart_points(batch_df, windows, counters))
        stale_windows = windows.join(restart_points, "account").where(
            "since IS NULL OR window_start >= since"
        )
        (first_week,) = stale_windows.selectExpr(
            "string(trunc(date(min(first_request_at)), 'week'))"
        ).first()
        weeks = [
            (week,)
            for (week,) in store.sections(REQUESTS_SEEN)
            if first_week and week >= first_week
        ]
        account_requests = lookup(
            store.read(REQUESTS_SEEN, weeks).union(batch_df), restart_points, "account"
        )
        affected = account_requests.where(
            "since IS NULL OR requested_at >= since"
        ).select(*REQUESTS_SEEN.columns)
        store.append(REQUESTS_SEEN, batch_df)
        ranked = rank_in_windows(
            materialize(affected), restart_points.drop("since"), quota
        )
        store.upsert(
            QUOTA_WINDOWS,
            _aggregate_windows(ranked, quota),
            stale_windows.select("account", "window_start"),
        )

    return start_foreach_batch(requests, store, "quota", recompute_windows, interval)


def _find_restart_points(
    batch_df: DataFrame, windows: DataFrame, counters: DataFrame
) -> DataFrame:
    """Return each affected account's starting counter and restart time `since`; null means a full recompute."""
    affected_accounts = batch_df.groupBy("account").agg(
        F.min("requested_at").alias("earliest")
    )
    stable_windows = windows.join(affected_accounts, "account").where(
        "window_start <= earliest"
    )
    latest_windows = keep_first(
        stable_windows, ["account"], [desc("window_start")]
    ).drop("earliest")
    return (
        affected_accounts.join(latest_windows, "account", "left")
        .join(counters, "account", "left")
        .selectExpr(
            "account",
            "coalesce(used - n_admitted, requests_sent) AS requests_sent",
            "coalesce(window_start, last_reset) AS last_reset",
            # The saved counter's window also includes requests made before its start.
            "nullif(window_start, last_reset) AS since",
        )
    )


def _aggregate_windows(ranked: DataFrame, quota: Quota) -> DataFrame:
    is_denied = col("carried") + col("turn") > quota.limit
    return ranked.groupBy("account", "window_start", "carried").agg(
        count_if(~is_denied).alias("n_admitted"),
        count_if(is_denied).alias("n_denied"),
        window_count_after(count("*"), quota).alias("used"),
        F.min(when(is_denied, col("requested_at"))).alias("first_denied_at"),
        F.min("requested_at").alias("first_request_at"),
    )


def track_traffic(
    calls: DataFrame, etab: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update `TRAFFIC`: deduplicated calls, distinct IDs and calls to unknown IDs per hour and route.

    Structured Streaming does not support exact distinct counts, so calls are counted per ID and the hours affected
    by each batch are rolled up from those counts.
    """
    hour = col("received_at").cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour("received_at")
    )
    unique_calls = calls.select(
        "call_id", hour.alias("hour_start"), "route", "id_etab"
    ).dropDuplicates(["call_id"])
    known_ids = etab.select("id_etab", lit(True).alias("known"))

    def update_traffic(batch_df: DataFrame) -> None:
        def merge_counts(existing: DataFrame) -> DataFrame:
            combined = existing.unionByName(
                batch_df.select(*TRAFFIC_BY_ID.natural_key, lit(1).alias("n_calls"))
            )
            return combined.groupBy(*TRAFFIC_BY_ID.natural_key).agg(
                F.sum("n_calls").alias("n_calls")
            )

        store.rewrite(
            TRAFFIC_BY_ID, batch_df.select(*TRAFFIC_BY_ID.natural_key), merge_counts
        )
        affected_keys = batch_df.select(*_TRAFFIC_KEY_COLUMNS)
        id_counts = store.read(
            TRAFFIC_BY_ID, count_rows_by_partition(TRAFFIC_BY_ID, affected_keys)
        )
        grouped = (
            semi_join(id_counts, affected_keys)
            .join(known_ids, "id_etab", "left")
            .groupBy(*_TRAFFIC_KEY_COLUMNS)
        )
        totals = grouped.agg(
            F.sum("n_calls").alias("n_calls"),
            count("id_etab").alias("n_establishments"),
            F.sum(expr("if(id_etab IS NOT NULL AND known IS NULL, n_calls, 0)")).alias(
                "n_unknown"
            ),
        )
        store.upsert(TRAFFIC, totals, affected_keys)

    return start_foreach_batch(unique_calls, store, "traffic", update_traffic, interval)
