"""Compute effective opening hours from periods that may be duplicated, overlap or span midnight."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    dayofweek,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ardoise.operators.joins import lookup
from ardoise.plans.serving import filter_calls_by_route

DAY = 24 * 60
MINUTES_PER_WEEK = 7 * DAY


def build_weekly_intervals(periods: DataFrame) -> DataFrame:
    """Merge periods into sorted minute-of-week intervals (`stretches`) for each `id_etab` that is ever open.

    Minute 0 is Sunday 00:00. Intervals are half-open, [`opens`, `closes`), and never overlap or touch. Periods are
    first deduplicated by opening minute, which caps each window partition at `MINUTES_PER_WEEK` rows.
    """
    opens = _minute_of_week("open")
    closes = _minute_of_week("close")
    always_open = (opens == 0) & coalesce(
        "close_day", "close_hour", "close_minute"
    ).isNull()
    intervals = (
        when(always_open, array(_interval_struct(lit(0), lit(MINUTES_PER_WEEK))))
        .when(opens < closes, array(_interval_struct(opens, closes)))
        .when(
            opens > closes,
            array(
                _interval_struct(opens, lit(MINUTES_PER_WEEK)),
                _interval_struct(lit(0), closes),
            ),
        )
    )
    etab_window = Window.partitionBy("id_etab").orderBy("opens")
    previous_max_close = F.max("closes").over(
        etab_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.select("id_etab", inline(intervals))
        .where("id_etab IS NOT NULL AND opens < closes")
        .groupBy("id_etab", "opens")
        .agg(F.max("closes").alias("closes"))
        .withColumn("after_a_gap", col("opens") > previous_max_close)
        .withColumn("stretch", count_if("after_a_gap").over(etab_window))
        .groupBy("id_etab", "stretch")
        .agg(_interval_struct(F.min("opens"), F.max("closes")).alias("merged"))
        .groupBy("id_etab")
        .agg(sort_array(collect_list("merged")).alias("stretches"))
    )


def compute_daily_open_minutes(etab: DataFrame, periods: DataFrame) -> DataFrame:
    """Return open minutes, interval count, first opening and last closing per establishment and weekday (Sunday = 0)."""
    day_start = col("day") * DAY

    def clip_to_day(interval: Column) -> Column:
        return _interval_struct(
            greatest(interval.opens - day_start, lit(0)),
            least(interval.closes - day_start, lit(DAY)),
        )

    return (
        build_weekly_intervals(periods)
        .join(etab, "id_etab", "left_semi")
        .withColumn("day", explode(sequence(lit(0), lit(6))))
        .withColumn(
            "today",
            F.filter(transform("stretches", clip_to_day), lambda x: x.opens < x.closes),
        )
        .select(
            "id_etab",
            "day",
            aggregate("today", lit(0), lambda acc, x: acc + x.closes - x.opens).alias(
                "open_minutes"
            ),
            size("today").alias("n_stretches"),
            array_min("today.opens").alias("first_open"),
            array_max("today.closes").alias("last_close"),
        )
    )


def check_open_at_call_time(calls: DataFrame, periods: DataFrame) -> DataFrame:
    """Return whether the establishment was open at each `hours` call, and the minutes until it next opened or closed."""
    call_minute = col("minute")
    first_opening = col("stretches")[0].opens
    first_closing = col("stretches")[0].closes
    current_or_next = col("coming")
    is_open = when(
        col("stretches").isNotNull(),
        coalesce(current_or_next.opens <= call_minute, lit(False)),
    )
    # An interval ending at the week boundary wraps into one starting at minute 0. If they are the same, it never closes.
    wraps_around = (current_or_next.closes == MINUTES_PER_WEEK) & (first_opening == 0)
    next_closing = when(~wraps_around, current_or_next.closes).when(
        first_closing < MINUTES_PER_WEEK, first_closing + MINUTES_PER_WEEK
    )
    next_change = when(is_open, next_closing).otherwise(
        coalesce(current_or_next.opens, first_opening + MINUTES_PER_WEEK)
    )
    minute_of_week = (
        (dayofweek("received_at") - 1) * DAY
        + F.hour("received_at") * 60
        + F.minute("received_at")
    )
    return (
        lookup(
            filter_calls_by_route(calls, ["hours"], "id_etab", "received_at"),
            build_weekly_intervals(periods),
            "id_etab",
            "left",
        )
        .withColumn("minute", minute_of_week)
        .withColumn(
            "coming", get(F.filter("stretches", lambda x: x.closes > call_minute), 0)
        )
        .select(
            "call_id",
            "id_etab",
            is_open.alias("is_open"),
            (next_change - call_minute).alias("minutes_to_change"),
        )
    )


def _minute_of_week(prefix: str) -> Column:
    """Return the minute of the week at which a period opens or closes, or null if a field is missing or out of range."""
    day, hour, minute = (col(f"{prefix}_{unit}") for unit in ("day", "hour", "minute"))
    in_range = day.between(0, 6) & hour.between(0, 23) & minute.between(0, 59)
    return when(in_range, day * DAY + hour * 60 + minute)


def _interval_struct(opens: Column, closes: Column) -> Column:
    return struct(opens.alias("opens"), closes.alias("closes"))
