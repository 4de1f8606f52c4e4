"""Tests for raw zone landing, reads, compaction and scrubbing. All records are synthetic."""

import json
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from ardoise.plans import raw_upkeep
from ardoise.plans.refresh import acquire
from ardoise.schemas import (
    LISTING_SOURCE,
    PLACE_FILES,
    PLACE_SOURCE,
    SERVICE_CALLS,
    TOMBSTONE,
)
from ardoise.sources.raw_zone import RECORDS, RawZone
from tests.compare import collect_sorted_tuples
from tests.faults import local_path, read_all_text, stopped_after
from tests.made_up import (
    SECRET,
    day,
    make_place_details,
    make_place_json,
    make_erase_call,
    item,
    listing,
    page,
    make_raw_file,
    results,
    review,
    search,
    make_snapshot,
)
from tests.odd_tables import EDGE_CASE_TABLES


@pytest.fixture
def zone(spark, tmp_path):
    return RawZone(spark, tmp_path / "the zone")


def read_file_bodies(zone, source):
    return dict(collect_sorted_tuples(zone.files(source), "file_path", "body"))


def write_raw_files(files, root):
    for path, body in files.items():
        file = root / path.removeprefix("raw/")
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(body.encode())


@pytest.fixture(params=["file", "viewfs"])
def storage(request, spark, tmp_path):
    """Return a local directory with its plain path, or a ViewFS URI that only the session's Hadoop config resolves."""
    directory = tmp_path / "loose files"
    directory.mkdir()
    mount = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./zone", directory.as_uri()
    )
    return (
        directory,
        {"file": str(directory), "viewfs": f"viewfs://{mount}/zone"}[request.param],
    )


def test_reads_uncompacted_files_as_file_table(spark, storage):
    raw_files = (
        file
        for file in EDGE_CASE_TABLES["place_files"]
        if file["file_path"].startswith("raw/")
    )
    files = {file["file_path"]: file["body"] or "" for file in raw_files}
    files |= {
        make_snapshot(key, 1, "p")["file_path"]: key
        for key in ("_a", ".b", "_c=d", "_É é%20", "[x]*", "_{y}")
    }
    write_raw_files(files, storage[0])
    zone = RawZone(spark, storage[1])
    assert collect_sorted_tuples(
        zone.files(PLACE_SOURCE), "file_path", "body"
    ) == sorted(files.items())
    assert read_file_bodies(zone, LISTING_SOURCE) == {}

    now = datetime.now(timezone.utc).replace(tzinfo=None)
    assert all(
        abs(now - landed_at) < timedelta(minutes=20)
        for (landed_at,) in collect_sorted_tuples(zone.files(PLACE_SOURCE), "landed_at")
    )


def test_scan_does_not_write_plaintext_author_names(spark, tables):
    zone = tables(
        place_files=[make_snapshot("a", 1, "p", reviews=[review("Quentin", "Bof")])]
    ).raw_zone()
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.iterdir())
    assert (
        raw_upkeep.scan(zone, PLACE_SOURCE).first().reviews[0].author_name == "Quentin"
    )
    assert set(scratch_dir.iterdir()) == paths_before


def test_schema_drift_counts_duplicate_field_once(tables):
    zone = tables(
        place_files=[
            make_raw_file(
                PLACE_SOURCE, "a", 1, '{"name": "places/a", "x": 1, "x": null}'
            )
        ]
    ).raw_zone()
    counts = collect_sorted_tuples(
        raw_upkeep.detect_schema_drift(zone),
        "field",
        "n_present",
        "n_null",
        "n_documents",
    )
    assert counts == [("name", 1, 0, 1), ("x", 1, 0, 1)]


def test_scrubbed_zone_replaces_original(tables, zone):
    files = [
        make_snapshot("a", 1, "p", reviews=[review("Quentin", "Bof")]),
        make_snapshot("b", 2, "q"),
    ]
    inputs = tables(
        place_files=files,
        listing_files=[listing("a", 1)],
        service_calls=[make_erase_call("quentin", "bof")],
    )
    raw_upkeep.scrub_zone(
        inputs.raw_zone(), inputs[TOMBSTONE], inputs[SERVICE_CALLS], zone, SECRET
    )
    for view in (zone, inputs.raw_zone_at(zone.store.root)):
        assert [
            view.files(source).count() for source in (LISTING_SOURCE, PLACE_SOURCE)
        ] == [1, 2]
        assert "Quentin" not in str(read_file_bodies(view, PLACE_SOURCE))


def test_landing_writes_complete_documents_and_skips_existing(tables, zone):
    response_body = make_place_json("p", "Le Bar", undeclared=[1.10, None])
    inputs = tables(
        result_pages=[page(results(item("#Bar", "Tours"), item("#Bar", "Tours", "02")))]
    )
    assert acquire(inputs, zone).counts == {"existing": 0, "landed": 1, "rejected": 1}

    inputs = tables(
        place_searches=[search("#Bar Tours", ["p"])],
        place_details=[make_place_details("p", response_body)],
    )
    with stopped_after(zone.store, 0):
        acquire(inputs, zone)
    assert acquire(inputs, zone).counts == {"existing": 1, "landed": 1, "rejected": 0}
    assert acquire(inputs, zone).counts == {"existing": 2, "landed": 0, "rejected": 0}

    assert read_file_bodies(zone, PLACE_SOURCE) == {
        "raw/API_google/2025-01-01/_Bar_-_Tours-_-bar.json": response_body
    }
    (listing_body,) = read_file_bodies(zone, LISTING_SOURCE).values()
    assert json.loads(listing_body) == {
        "nom": "#Bar",
        "adresse": "Tours",
        "tel": ["02"],
        "description": None,
    }


@pytest.fixture
def partly_landed(tables):
    """Return inputs with businesses landed in both sources, one source or neither, plus one without a file key."""
    file_keys = {name: f"{name}_-_Tours-_-bar" for name in "ABCD"}
    result_page = {
        **page(results(*(item(name, "Tours") for name in "ABCD"))),
        "page_id": 1,
    }
    return tables(
        result_pages=[
            result_page,
            result_page,
            page(results(item("E", "Tours")), activity=None),
            page(None),
        ],
        place_searches=[search(f"{name} Tours", [name]) for name in "ABCD"],
        place_details=[
            make_place_details(name, make_place_json(name, name)) for name in "ABCD"
        ],
        listing_files=[
            *(listing(file_keys[name], 1) for name in "AAB"),
            listing(file_keys["D"], 2),
        ],
        place_files=[make_snapshot(file_keys[name], 1, name) for name in "AC"],
    )


def test_lands_missing_records_per_source(partly_landed):
    landing = acquire(partly_landed, partly_landed.raw_zone())
    assert landing.counts == {"existing": 4, "landed": 5, "rejected": 1}
    assert collect_sorted_tuples(
        landing.records, "nom", "source", "google_place_id"
    ) == [
        ("B", PLACE_SOURCE, "places/B"),
        ("C", LISTING_SOURCE, None),
        ("D", PLACE_SOURCE, "places/D"),
        ("D", LISTING_SOURCE, None),
    ]


def test_recompacting_one_date_leaves_other_partitions_untouched(tables, zone):
    files = [
        make_snapshot("a", 1, "p"),
        make_snapshot("a", 2, "p"),
        make_raw_file(PLACE_SOURCE, "broken", 2, "{"),
    ]
    assert raw_upkeep.compact(tables(place_files=files).raw_zone(), zone) == {
        "read": 3,
        "written": 2,
        "left_out": 1,
    }
    (first_date_file,) = (
        file for file in zone.store.read(RECORDS).inputFiles() if "2025-01-01" in file
    )

    updated_zone = tables(place_files=[make_snapshot("b", 2, "q")]).raw_zone()
    assert raw_upkeep.compact(updated_zone, zone, [day(2).date()]) == {
        "read": 3,
        "written": 2,
        "left_out": 1,
    }
    assert zone.files(PLACE_SOURCE).count() == 3
    assert first_date_file in zone.store.read(RECORDS).inputFiles()


def test_date_filter_prunes_partitions(tables, zone):
    raw_upkeep.compact(
        tables(
            place_files=[make_snapshot("a", 1, "p"), make_snapshot("a", 2, "p")]
        ).raw_zone(),
        zone,
    )
    (first_date_file,) = (
        file for file in zone.store.read(RECORDS).inputFiles() if "2025-01-01" in file
    )
    local_path(first_date_file).write_text("made-up damage")
    filtered_df = zone.files(PLACE_SOURCE, col("ingest_date") > "2025-01-01")
    assert collect_sorted_tuples(filtered_df, "file_path") == [
        ("raw/API_google/2025-01-02/a.json",)
    ]


def test_quarantine_keeps_bodies_and_counts_reasons(tables, store):
    malformed_files = [
        make_raw_file(PLACE_SOURCE, "b", 1, '{"name": "cut'),
        make_raw_file(PLACE_SOURCE, "c", 1, " "),
    ]
    counts = raw_upkeep.quarantine(
        tables(place_files=[make_snapshot("a", 1, "p"), *malformed_files]).raw_zone(),
        store,
    )
    assert counts == {"API_google/empty": 1, "API_google/not_an_object": 1}
    assert collect_sorted_tuples(store.read(raw_upkeep.QUARANTINE), "body") == [
        (" ",),
        ('{"name": "cut',),
    ]


def test_scrub_removes_erased_authors_and_is_idempotent(tables, zone):
    reviews = [review("Quentin", "Bof"), review("Ada", "Bien")]
    files = [
        make_snapshot("a", 1, "p", reviews=reviews),
        make_raw_file(PLACE_SOURCE, "b", 1, "{"),
    ]
    inputs = tables(
        place_files=files, service_calls=[make_erase_call("quentin", "bof")]
    )
    erasure_inputs = inputs[TOMBSTONE], inputs[SERVICE_CALLS]

    counts = raw_upkeep.scrub(inputs[PLACE_FILES], *erasure_inputs, zone, SECRET)
    assert counts == {"written": 1, "reviews_removed": 1, "unscrubbed": 1}
    assert "quentin" not in read_all_text(zone.store.root)

    first_run_bodies = read_file_bodies(zone, PLACE_SOURCE)
    with stopped_after(zone.store, 0):
        raw_upkeep.scrub(zone.files(PLACE_SOURCE), *erasure_inputs, zone, SECRET)
    assert (
        raw_upkeep.scrub(zone.files(PLACE_SOURCE), *erasure_inputs, zone, SECRET)[
            "reviews_removed"
        ]
        == 0
    )
    assert read_file_bodies(zone, PLACE_SOURCE) == first_run_bodies


def test_scrub_does_not_reread_log_for_counts(tables, zone, monkeypatch):
    rewrite_dates = zone.rewrite_dates

    def rewrite_then_corrupt_log(records_df):
        written = rewrite_dates(records_df)
        for file in zone.store.read(raw_upkeep.SCRUB_LOG).inputFiles():
            local_path(file).write_text("made-up damage")
        return written

    monkeypatch.setattr(zone, "rewrite_dates", rewrite_then_corrupt_log)
    files = [make_snapshot("a", 1, "p", reviews=[review("Quentin", "Bof")])]
    inputs = tables(
        place_files=files, service_calls=[make_erase_call("quentin", "bof")]
    )
    counts = raw_upkeep.scrub(
        inputs[PLACE_FILES], inputs[TOMBSTONE], inputs[SERVICE_CALLS], zone, SECRET
    )
    assert counts == {"written": 1, "reviews_removed": 1, "unscrubbed": 0}


@pytest.mark.parametrize(
    ("files", "written", "removed", "unscrubbed"),
    [
        ([], 0, 0, 0),
        (
            [
                make_snapshot("a", 1, "p"),
                make_snapshot("b", 1, "q", reviews=[review(None, None)]),
            ],
            2,
            0,
            0,
        ),
        (
            [
                make_snapshot("a", 1, "p", reviews=[review("Al", "Bof")] * 2),
                make_raw_file(PLACE_SOURCE, "b", 1, None),
            ]
            * 2,
            2,
            4,
            1,
        ),
    ],
    ids=["empty", "nothing erased", "repeats"],
)
def test_scrub_counts_edge_case_files(
    tables, zone, files, written, removed, unscrubbed
):
    inputs = tables(
        place_files=files,
        service_calls=[make_erase_call("al", "bof"), make_erase_call(None, None)] * 2,
    )
    counts = raw_upkeep.scrub(
        inputs[PLACE_FILES], inputs[TOMBSTONE], inputs[SERVICE_CALLS], zone, SECRET
    )
    assert counts == {
        "written": written,
        "reviews_removed": removed,
        "unscrubbed": unscrubbed,
    }


def test_daily_summaries_roll_up_over_date_range(tables, store):
    files = [
        make_snapshot(key, day_number, key, reviews=[review(key, str(day_number))])
        for day_number in (1, 2, 3)
        for key in "abcd"[:day_number]
    ]
    raw_upkeep.summarize_coverage(tables(place_files=files)[PLACE_FILES], store, SECRET)
    summaries_df = store.reopened().read(raw_upkeep.COVERAGE)
    assert collect_sorted_tuples(
        raw_upkeep.coverage_between(summaries_df, day(2).date(), day(3).date())
    ) == [(3, 5)]
