"""Reconstruct conversations from an event log, entirely in Spark SQL.

Each event has a message key (`conv_id`, `turn`, `message_id`), a sequence number `seq` and a `kind`:

    message      creates the message with `text`, which may be empty
    delta        appends `text`, as in a streamed response
    edit         replaces the message with `text`
    regenerate   discards the response so far and restarts with `text`
    delete       deletes the message, until an event other than a delta restores it

A message takes the last non-null `role` among its events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    floor,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
EVENTS_PER_COMPACTION = 1024
TURNS_PER_PART = 256

_MESSAGE_KEY = ["conv_id", "turn", "message_id"]


def reconstruct_messages(
    events: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    events_per_compaction: int = EVENTS_PER_COMPACTION,
) -> DataFrame:
    """Return the final state of each message: `conv_id`, `part`, `turn`, `message_id`, `role` and `text`.

    Consecutive events can be compacted into one. Ranges of `events_per_compaction` sequence numbers are compacted
    first and then merged, so no task needs a message's whole log. The result is partitioned by conversation and `part`
    (a range of `turns_per_part` turn numbers), so `render` needs no shuffle and conversations can be any length.

    Events may arrive out of order and are deduplicated. Events with the same `seq` are ordered by kind, role and text,
    with deltas last. A null `seq` sorts first, null text is treated as empty, and null ids are grouped together.
    Events with a null or unknown kind are ignored, as are extra columns.
    """
    valid_events = events.where(col("kind").isin(*EVENT_KINDS)).withColumn(
        "text", coalesce("text", lit(""))
    )
    runs = _compact_events(
        valid_events.withColumn("run", floor(col("seq") / events_per_compaction)),
        [*_MESSAGE_KEY, "run"],
    )
    partitioned = runs.withColumn(
        "part", floor(col("turn") / turns_per_part)
    ).repartition("conv_id", "part")
    messages = _compact_events(partitioned, [*_MESSAGE_KEY, "part"]).where(
        "kind != 'delete'"
    )
    return messages.select("conv_id", "part", "turn", "message_id", "role", "text")


def _compact_events(events: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compact each group into one event: the last non-delta event, with all subsequent deltas appended."""

    def get_reset_position(event: Column, index: Column) -> Column:
        return when(event["appends"], 1).otherwise(index + 1)

    event = struct(
        "seq", (col("kind") == "delta").alias("appends"), "kind", "role", "text"
    )
    logs = events.groupBy(group_cols).agg(sort_array(collect_set(event)).alias("log"))
    live_events = logs.withColumn(
        "live",
        F.slice("log", array_max(transform("log", get_reset_position)), size("log")),
    )
    return live_events.select(
        *group_cols,
        array_max("log.seq").alias("seq"),
        col("live")[0]["kind"].alias("kind"),
        try_element_at(array_compact("log.role"), lit(-1)).alias("role"),
        array_join("live.text", "").alias("text"),
    )
