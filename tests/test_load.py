"""Tests for load idempotency and recovery after interruption. All records are synthetic."""

import pytest

from ardoise.plans.backfill import backfill
from ardoise.plans.load import incremental_load
from ardoise.plans.maintenance import cascade_delete
from ardoise.schemas import DIRECTORY_TABLES, ETAB, LOADED_TABLES
from ardoise.sources.raw_zone import RawZone
from ardoise.sources.tables import Tables
from tests.compare import collect_sorted_tuples
from tests.faults import read_all_text, stop, stopped_after
from tests.made_up import (
    SECRET,
    day,
    hours,
    listing,
    make_raw_file,
    review,
    make_snapshot,
    write_tables,
)

PLACES = [
    make_snapshot(
        "a",
        1,
        "p",
        "Old",
        reviews=[review("Quentin", "Bof", time=None)],
        regularOpeningHours=hours((0, 0, 0)),
    ),
    make_snapshot(
        "a",
        2,
        "p",
        "Newer",
        reviews=[review("Quentin", "Bof", time=None, stars=1)],
        delivery=True,
    ),
    make_snapshot(
        "b", 2, "q", "😀" * 255, reviews=[review("Ada", None)], delivery=False
    ),
    make_snapshot(
        "a",
        3,
        "p",
        "Newest",
        delivery=False,
        regularOpeningHours=hours((0, 0, 0), (1, 9, 0, 1, 12, 0)),
    ),
    make_raw_file(
        "API_google",
        "broken",
        3,
        '{"reviews": [{"authorAttribution": {"displayName": "Quentin',
    ),
]
LISTINGS = [
    listing("a", 1, description="First"),
    listing("a", 3, description="Last"),
    listing("b", 3, description="B"),
]


@pytest.fixture
def zone(tables):
    return tables(place_files=PLACES, listing_files=LISTINGS).raw_zone(spread=False)


def get_insert_counts(counts):
    return [counts.get(f"inserted_{table.name}") for table in LOADED_TABLES]


def read_normalised_tables(store):
    """Read the four loaded tables, replacing surrogate keys with Google place IDs."""
    places_df = store.read(ETAB).selectExpr("id_etab", "google_place_id AS place")
    joined_dfs = {
        table: store.read(table).join(places_df, "id_etab", "left")
        for table in LOADED_TABLES
    }
    return [
        collect_sorted_tuples(df.drop("id_etab", table.id))
        for table, df in joined_dfs.items()
    ]


def test_load_is_idempotent_and_stores_no_author_names(zone, store, caplog):
    caplog.set_level("INFO", "ardoise")
    counts = incremental_load(zone, store, SECRET).counts
    assert get_insert_counts(counts) == [2, 2, 2, 2]
    assert (
        counts.items()
        >= {"snapshots": 4, "listings": 3, "set_aside": 1, "establishments": 2}.items()
    )

    version = store.version
    assert get_insert_counts(incremental_load(zone, store, SECRET).counts) == [
        0,
        0,
        0,
        0,
    ]
    assert store.version == version
    assert all(
        word not in read_all_text(store.root) + caplog.text
        for word in ("quentin", SECRET)
    )


def test_interrupted_load_resumes_on_next_run(zone, store, tables):
    # The first commit creates the tables; the second and third quarantine files and insert the establishments.
    with stopped_after(store, 3):
        incremental_load(zone, store, SECRET)
    resumed_store = store.reopened()
    reference_store = tables().store()
    parent_rows = collect_sorted_tuples(resumed_store.read(ETAB))

    assert incremental_load(zone, resumed_store, SECRET).counts["inserted_etab"] == 0
    incremental_load(zone, reference_store, SECRET)
    assert collect_sorted_tuples(resumed_store.read(ETAB)) == parent_rows
    assert read_normalised_tables(resumed_store) == read_normalised_tables(
        reference_store
    )


def test_load_after_delete_does_not_reuse_ids(zone, store):
    def collect_ids():
        return {
            (table.name, *row)
            for table in LOADED_TABLES
            for row in collect_sorted_tuples(store.read(table), table.id)
        }

    incremental_load(zone, store, SECRET)
    original_ids = collect_ids()
    cascade_delete(store, store.read(ETAB))
    store = store.reopened()
    assert get_insert_counts(incremental_load(zone, store, SECRET).counts) == [
        2,
        2,
        2,
        2,
    ]
    assert original_ids.isdisjoint(collect_ids())


def test_empty_raw_zone_creates_five_empty_tables(spark, store, tmp_path):
    assert get_insert_counts(
        incremental_load(RawZone(spark, tmp_path / "none"), store, SECRET).counts
    ) == [0, 0, 0, 0]
    assert all(map(store.reopened().has, DIRECTORY_TABLES))


def test_backfill_matches_daily_loads_and_resumes_after_interruption(
    spark, zone, store, tables, tmp_path
):
    assert list(backfill(zone, store, SECRET, last=day(1).date())) == ["2025-01-01"]
    with stopped_after(store, 1):
        backfill(zone, store, SECRET)
    resumed_store = store.reopened()
    ids = collect_sorted_tuples(resumed_store.read(ETAB), "id_etab", "google_place_id")
    counts_by_date = backfill(zone, resumed_store, SECRET)
    assert {
        ingest_date: get_insert_counts(counts)
        for ingest_date, counts in counts_by_date.items()
    } == {"2025-01-03": [0, 0, 0, 1]}
    assert (
        collect_sorted_tuples(resumed_store.read(ETAB), "id_etab", "google_place_id")
        == ids
    )
    assert [place for _, place in ids] == ["places/p", "places/q"]

    daily_store = tables().store()
    for day_suffix in ("01/", "02/", "03/"):
        daily_files = [
            [file for file in files if f"-{day_suffix}" in file["file_path"]]
            for files in (PLACES, LISTINGS)
        ]
        input_dir = write_tables(
            tmp_path / "daily", place_files=daily_files[0], listing_files=daily_files[1]
        )
        incremental_load(
            Tables(spark, input_dir).raw_zone(spread=False), daily_store, SECRET
        )
    assert read_normalised_tables(resumed_store) == read_normalised_tables(daily_store)
