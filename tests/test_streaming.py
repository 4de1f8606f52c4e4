"""Tests for streams that receive out-of-order input in batches, with crashes and restarts in between."""

import random
from functools import partial

import pytest

from ardoise.queries import discover_queries
from ardoise.schemas import DIRECTORY_TABLES
from ardoise.sources.tables import Tables
from ardoise.streaming.usage import REQUESTS_SEEN, TRAFFIC_BY_ID
from tests.brute_force.terms import Directory
from tests.compare import assert_same_rows
from tests.faults import local_path, read_all_text, stopped_after
from tests.made_up import make_api_call, day, search, write_tables
from tests.odd_tables import EDGE_CASE_TABLES

# Streaming source tables for each query. All other tables are static.
STREAM_INPUTS = {
    "stream_land_listings": ["result_pages"],
    "stream_latest_places": ["place_files"],
    "stream_pair_landed_files": ["listing_files", "place_files"],
    "stream_incremental_load": ["place_files"],
    "stream_erasures": ["service_calls"],
    "stream_live_ratings": ["place_files", "service_calls"],
    "stream_request_quota": ["place_searches", "place_details"],
    "stream_service_traffic": ["service_calls"],
}
NUM_BATCHES = 3


@pytest.mark.parametrize("name", STREAM_INPUTS)
def test_results_are_independent_of_arrival_order_and_restarts(
    spark, folder_of, tmp_path, side_by_side, name
):
    incremental_df, single_batch_df, persisted_text = side_by_side(
        lambda name: run_incremental_and_single_batch(
            spark, name, folder_of("odd"), tmp_path / name
        )
    )

    # A new place gets its ID and name from the first batch that contains it.
    order_dependent_columns = (
        ("id_etab", "nom") if name == "stream_incremental_load" else ()
    )
    assert_same_rows(
        incremental_df.drop(*order_dependent_columns),
        single_batch_df.drop(*order_dependent_columns),
    )
    assert "martin" not in persisted_text


@pytest.mark.parametrize(
    "name, history, rows_on",
    [
        (
            "stream_service_traffic",
            TRAFFIC_BY_ID,
            lambda day_number: {
                "service_calls": [make_api_call("list", day_number, call_id=day_number)]
            },
        ),
        (
            "stream_request_quota",
            REQUESTS_SEEN,
            lambda day_number: {"place_searches": [search("Bar", [], day(day_number))]},
        ),
    ],
    ids=["traffic", "quota"],
)
def test_batch_prunes_unaffected_weekly_partitions(
    spark, tmp_path, store, name, history, rows_on
):
    for day_number in (1, 50):
        write_tables(tmp_path, **rows_on(day_number))
    discover_queries()[name](spark, str(tmp_path), store=store)
    (first_week_file,) = store.read(
        history, [min(store.sections(history))]
    ).inputFiles()
    local_path(first_week_file).write_text("made-up damage")
    assert (
        discover_queries()[name](
            spark, write_tables(tmp_path, **rows_on(100)), store=store
        ).count()
        == 3
    )


def run_incremental_and_single_batch(spark, name, full_input_dir, work_dir):
    """Return the stream's incremental result, its single-batch result, and all text the incremental run persisted."""
    write_tables(
        work_dir,
        **{
            table: rows
            for table, rows in EDGE_CASE_TABLES.items()
            if table not in STREAM_INPUTS[name]
        }
    )
    store = Tables(spark, work_dir).store(*DIRECTORY_TABLES)
    run_stream = partial(discover_queries()[name], spark, work_dir)
    shuffled_inputs = {
        table: getattr(Directory(full_input_dir), table)
        for table in STREAM_INPUTS[name]
    }
    for rows in shuffled_inputs.values():
        random.Random(9).shuffle(rows)

    for batch_index in range(NUM_BATCHES):
        write_tables(
            work_dir,
            **{
                table: rows[batch_index::NUM_BATCHES]
                for table, rows in shuffled_inputs.items()
            }
        )
        if batch_index > 0:
            with stopped_after(
                store.reopened(), 0, once_published=batch_index > 1
            ) as failing_store:
                run_stream(store=failing_store)
        incremental_df = run_stream(store=store.reopened())
    return (
        incremental_df,
        discover_queries()[name](spark, full_input_dir),
        read_all_text(store.root),
    )
