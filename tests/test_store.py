"""Tests for the file store and scratch directory: changes are atomic, and each deletes only the files it owns."""

import shutil
import time
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from ardoise.schemas import ETAB, REVIEWS, Table
from ardoise.sources.filesystem import FileSystem
from ardoise.sources.scratch import materialize, materialize_and_release, scratch_scope
from ardoise.sources.store import Store
from tests.compare import collect_sorted_tuples
from tests.faults import SimulatedCrash, local_path, session_settings, stop
from tests.made_up import make_dataframe

NOTES = Table("notes", {"id": "bigint", "note": "string"}, natural_key=("id",))
PARTITIONED_BY_NOTE = Table(
    "shelved",
    NOTES.columns,
    natural_key=("note", "id"),
    format="json",
    sections={"note": "note"},
)
PARTITIONED_BY_ID_RANGE = Table(
    "in_tens", NOTES.columns, natural_key=("id",), sections={"ten": "id DIV 10"}
)


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(rows, NOTES.ddl).coalesce(1)


def test_missing_table_reads_empty_and_create_preserves_existing_tables(store, notes):
    assert store.read(NOTES).isEmpty()
    store.append(NOTES, notes((1, "a")).select("note", "id"))
    store.create(NOTES, ETAB)
    assert store.reopened().has(ETAB)
    assert collect_sorted_tuples(store.reopened().read(NOTES)) == [(1, "a")]


def test_read_raises_on_corrupt_or_missing_files(store, notes):
    store.append(NOTES, notes((1, "a")))
    (file,) = local_path(store.root).rglob("*.parquet")
    file.write_text("made-up damage")
    with pytest.raises(Py4JJavaError):
        store.reopened().read(NOTES).collect()
    store.borrow(ETAB, [f"{store.root}/lost"])
    with pytest.raises(AnalysisException):
        store.reopened().read(ETAB)


def test_failed_transaction_rolls_back(store, notes):
    store.append(NOTES, notes((1, "a")))
    with pytest.raises(SimulatedCrash), store.transaction():
        store.replace(NOTES, notes((2, "b")))
        store.record("done", True)
        assert collect_sorted_tuples(store.reopened().read(NOTES)) == [(1, "a")]
        raise SimulatedCrash
    for view in (store, store.reopened()):
        assert (
            collect_sorted_tuples(view.read(NOTES)),
            view.progress("done"),
            view.superseded(),
        ) == ([(1, "a")], None, [])


def test_rewrites_only_partitions_with_matching_keys(store, notes):
    store.append(
        PARTITIONED_BY_ID_RANGE,
        notes((1, "a"), (2, "b"), (13, "c"), (14, "d"), (None, "e"), (20, "g")),
    )
    untouched_files = store.read(PARTITIONED_BY_ID_RANGE, [("0",)]).inputFiles()
    assert (
        store.delete(PARTITIONED_BY_ID_RANGE, notes((None, ""), (9, "")).select("id"))
        == 1
    )
    assert store.delete(PARTITIONED_BY_ID_RANGE, notes((0, "g")).select("note")) == 1
    store.upsert(PARTITIONED_BY_ID_RANGE, notes((14, "new"), (5, "f")))

    assert collect_sorted_tuples(store.reopened().read(PARTITIONED_BY_ID_RANGE)) == [
        (1, "a"),
        (2, "b"),
        (5, "f"),
        (13, "c"),
        (14, "new"),
    ]
    assert (
        set()
        < set(untouched_files)
        < set(store.read(PARTITIONED_BY_ID_RANGE).inputFiles())
    )
    assert store.superseded() == []


def test_upsert_prunes_partitions_by_key(store, notes):
    store.append(PARTITIONED_BY_ID_RANGE, notes((1, "a"), (13, "c")))
    local_path(
        store.read(PARTITIONED_BY_ID_RANGE, [("0",)]).inputFiles()[0]
    ).write_text("made-up damage")
    store.upsert(PARTITIONED_BY_ID_RANGE, notes((13, "new")))
    assert collect_sorted_tuples(store.read(PARTITIONED_BY_ID_RANGE, [("1",)])) == [
        (13, "new")
    ]


@pytest.mark.parametrize(
    "table", [NOTES, PARTITIONED_BY_ID_RANGE], ids=["one file", "many"]
)
def test_delete_without_matches_is_noop(store, notes, table):
    store.append(table, notes((1, "a"), (13, "c")))
    state_before = store.version, store.read(table).inputFiles()
    assert store.delete(table, notes((2, "")).select("id")) == 0
    assert (store.reopened().version, store.read(table).inputFiles()) == state_before


def test_version_tracks_directories_regardless_of_file_count(spark, store, notes):
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        store.append(PARTITIONED_BY_ID_RANGE, notes(*((i, "a") for i in range(20))))
        store.delete(PARTITIONED_BY_ID_RANGE, notes((3, "")).select("id"))
    assert (
        len(store.read(PARTITIONED_BY_ID_RANGE).inputFiles()),
        len(store.reopened().paths(PARTITIONED_BY_ID_RANGE)),
    ) == (19, 2)


def test_opening_store_probes_few_versions(store, monkeypatch):
    probed_paths = []
    original_exists = FileSystem.exists
    monkeypatch.setattr(FileSystem, "glob", stop)
    monkeypatch.setattr(
        FileSystem,
        "exists",
        lambda fs, path: probed_paths.append(path) or original_exists(fs, path),
    )
    for version in range(1, 70):
        store.record("step", version)
        probed_paths.clear()
        assert store.reopened().progress("step") == version and len(probed_paths) <= 14


def test_partitions_are_overwritten_independently(store, notes):
    store.append(PARTITIONED_BY_NOTE, notes((1, "a"), (2, "a b%"), (3, "c")))
    store.replace_sections(PARTITIONED_BY_NOTE, notes((4, "a b%")))
    store.upsert(PARTITIONED_BY_NOTE, notes((3, "c"), (5, "c")))
    assert collect_sorted_tuples(store.reopened().read(PARTITIONED_BY_NOTE)) == [
        (1, "a"),
        (3, "c"),
        (4, "a b%"),
        (5, "c"),
    ]
    assert store.superseded() == []


def test_external_files_and_files_from_previous_runs_are_never_deleted(
    spark, store, notes, tmp_path
):
    store.append(NOTES, notes((1, "a")))
    previous_store = Store(
        spark, shutil.copytree(local_path(store.root), tmp_path / "earlier")
    )
    referencing_store = Store(spark, tmp_path / "borrower")
    referencing_store.borrow(NOTES, store.paths(NOTES))
    old_paths = previous_store.paths(NOTES)

    for other_store in (previous_store, referencing_store):
        other_store.replace(NOTES, notes((2, "b")))
    assert previous_store.superseded() == old_paths
    assert collect_sorted_tuples(store.read(NOTES)) == [(1, "a")]


def test_concurrent_writer_is_rejected(store, notes):
    concurrent_writer = store.reopened()
    store.append(NOTES, notes((1, "a")))
    with pytest.raises(FileExistsError):
        concurrent_writer.append(NOTES, notes((2, "b")))
    assert collect_sorted_tuples(store.reopened().read(NOTES)) == [(1, "a")]


def test_new_ids_exceed_orphaned_foreign_keys(spark, store):
    store.append(REVIEWS, make_dataframe(spark, REVIEWS, [{"id_etab": 500}]))
    insert_result = store.insert(
        ETAB, make_dataframe(spark, ETAB, [{"google_place_id": "places/a"}])
    )
    assert insert_result.rows.first().id_etab > 500


def test_ids_deleted_from_external_table_are_not_reused(spark, tables):
    store = tables(etab=[{"id_etab": 1}, {"id_etab": 700}]).store(ETAB)
    store.delete(ETAB, spark.range(700, 701).toDF("id_etab"))
    assert store.reopened().highest_id(ETAB) == 700


def test_scratch_tables_remain_in_checkpoint_dir_until_scope_exits(spark):
    with scratch_scope():
        file = local_path(materialize(spark.range(1)).inputFiles()[0])
        assert (
            file.exists()
            and Path(spark.conf.get("spark.checkpoint.dir")) in file.parents
        )
    assert not file.parent.exists() and file.parent.parent.exists()


def test_materialize_and_release_removes_shuffle_files(spark):
    def list_shuffle_files():
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    files_before = list_shuffle_files()
    materialized_df = materialize_and_release(spark.range(9).repartition(2, "id"))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert (
        not list_shuffle_files() - files_before and len(materialized_df.collect()) == 9
    )

    control_df = spark.range(9).repartition(2, "id")
    assert len(control_df.collect()) == 9 and list_shuffle_files() - files_before
