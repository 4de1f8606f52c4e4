"""Backfill the store with the same result as running the daily loads in sequence.

Loads are insert-only, so each row is inserted on the first date it appears. A single pass over the raw zone and
the store therefore finds the new rows for all dates, which avoids rescanning the whole store for each one.
The rows are then appended one date at a time.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from ardoise.operators.numbering import number_rows
from ardoise.operators.rows import deduplicate_new_rows, keep_first
from ardoise.plans.load import (
    StagedBatch,
    get_insert_counts,
    get_new_child_rows,
    parse_places,
    build_place_id_lookup,
    stage_batch,
    with_prices,
)
from ardoise.schemas import (
    CHILD_TABLES,
    DIRECTORY_TABLES,
    ETAB,
    LISTING_SOURCE,
    PLACE_SOURCE,
    Table,
)
from ardoise.session import Counts, run_concurrently, log_metrics
from ardoise.sources.raw_zone import RawZone
from ardoise.sources.scratch import scratch_scope
from ardoise.sources.store import Store

BACKFILLED_DATES_KEY = "backfilled_dates"


def backfill(
    zone: RawZone,
    store: Store,
    secret: str,
    first: date = date.min,
    last: date = date.max,
) -> dict[str, Counts]:
    """Load dates `first` to `last` in order, each without data from later dates, and return counts per date.

    Each date's rows are committed atomically with its checkpoint. Completed dates are skipped, so a restart
    resumes where the previous run stopped.
    """
    store.create(*DIRECTORY_TABLES)
    date_col = col("ingest_date").cast("string")
    is_pending = date_col.between(first.isoformat(), last.isoformat()) & ~date_col.isin(
        store.progress(BACKFILLED_DATES_KEY, [])
    )
    with scratch_scope():
        batch = stage_batch(
            parse_places(zone.files(PLACE_SOURCE, is_pending), secret),
            zone.files(LISTING_SOURCE),
        )
        new_rows = _new_rows_by_date(store, batch)
        dates = sorted(
            value for (value,) in batch.snapshots.select(date_col).distinct().collect()
        )
        return {
            day: log_metrics(f"backfill {day}", _append_date(store, new_rows, day))
            for day in dates
        }


def _new_rows_by_date(store: Store, batch: StagedBatch) -> dict[Table, DataFrame]:
    """Return each table's new rows, with their ids and the `ingest_date` on which to insert them."""
    oldest_first = ["ingest_date", "file_key"]

    def stage_rows(table: Table, df: DataFrame) -> DataFrame:
        """Materialize rows sorted by date to enable data skipping, and assign generated ids in the same order."""
        df = df.select(
            "ingest_date", *(table.values if table.generated_id else table.columns)
        )
        numbered = number_rows(df, "number", ["ingest_date", *table.natural_key])
        if table.generated_id:
            return numbered.withColumn(
                table.id, col("number") + store.highest_id(table)
            )
        return numbered

    new_snapshots = deduplicate_new_rows(
        batch.snapshots, store.read(ETAB), ETAB.natural_key, oldest_first
    )
    places = stage_rows(
        ETAB, _with_description_as_of(with_prices(new_snapshots), batch.listings)
    )
    id_lookup = build_place_id_lookup(store.read(ETAB)).union(
        places.select("google_place_id", "id_etab")
    )

    def stage_child_rows(table: Table) -> DataFrame:
        return stage_rows(
            table,
            get_new_child_rows(store, table, batch.snapshots, id_lookup, oldest_first),
        )

    child_dfs = run_concurrently(
        store.spark, (partial(stage_child_rows, table) for table in CHILD_TABLES)
    )
    return {ETAB: places, **dict(zip(CHILD_TABLES, child_dfs))}


def _with_description_as_of(snapshots: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the file key's latest listing description as of each snapshot's date. Expects one snapshot per place."""
    descriptions = listings.selectExpr(
        "file_key AS listed_key", "ingest_date AS listed_on", "description"
    )
    as_of_condition = expr("file_key = listed_key AND listed_on <= ingest_date")
    return keep_first(
        snapshots.join(descriptions, as_of_condition, "left"),
        ETAB.natural_key,
        [desc("listed_on")],
    )


def _append_date(store: Store, new_rows: Mapping[Table, DataFrame], day: str) -> Counts:
    daily_rows = {
        table: df.where(col("ingest_date") == day) for table, df in new_rows.items()
    }
    with store.transaction():
        write_results = run_concurrently(
            store.spark, (partial(store.append, *args) for args in daily_rows.items())
        )
        store.record(
            BACKFILLED_DATES_KEY,
            sorted([*store.progress(BACKFILLED_DATES_KEY, []), day]),
        )
    return get_insert_counts(dict(zip(daily_rows, write_results)))
