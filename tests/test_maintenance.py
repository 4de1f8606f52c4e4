"""Tests that jobs modifying stored rows are atomic and idempotent."""

import math

import pytest

from ardoise.plans import duplicates, integrity, maintenance
from ardoise.plans.refresh import STAGES, refresh_directory
from ardoise.schemas import DIRECTORY_TABLES, ETAB, PERIODS, PLACE_FILES
from ardoise.sources.tables import Tables
from tests.compare import collect_rows, collect_sorted_tuples
from tests.made_up import SECRET

JOBS = {
    "clean": lambda inputs, store: maintenance.clean_store(store),
    "compact": lambda inputs, store: maintenance.compact_store(store),
    "delete closed": lambda inputs, store: maintenance.delete_closed(
        store, inputs[PLACE_FILES]
    ),
    "upsert": lambda inputs, store: maintenance.upsert_establishments(
        store, inputs.raw_zone(spread=False)
    ),
    "replace hours": lambda inputs, store: maintenance.replace_opening_hours(
        store, inputs[PLACE_FILES]
    ),
    "repair": lambda inputs, store: integrity.repair_store(store),
    "merge": lambda inputs, store: duplicates.merge_duplicates(store),
}


@pytest.fixture
def inputs(spark, folder_of):
    return Tables(spark, folder_of("odd"))


@pytest.fixture
def store(inputs):
    return inputs.store(*DIRECTORY_TABLES)


def read_directory_tables(store):
    return [
        sorted(map(repr, collect_rows(store.reopened().read(table))))
        for table in DIRECTORY_TABLES
    ]


def violations(store):
    return {
        (table, rule): n
        for table, _, rule, n in integrity.check_constraints(store).collect()
        if rule != "length"
    }


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_job_is_atomic_and_idempotent(inputs, side_by_side, job):
    def run_twice(job):
        store = inputs.store(*DIRECTORY_TABLES)
        initial_version = store.version
        job(inputs, store)
        commit_count = store.version - initial_version
        after_first_run = read_directory_tables(store)
        job(inputs, store)
        return commit_count, after_first_run, read_directory_tables(store)

    commit_count, after_first_run, after_second_run = side_by_side(run_twice)
    assert (commit_count, after_second_run) == (1, after_first_run)


def test_repair_and_merge_resolve_key_violations(store):
    assert violations(store)["etab", "unique"] == 4
    orphans_df = store.read(integrity.VIOLATIONS).where("table_name = 'etab_options'")
    assert collect_sorted_tuples(orphans_df, "rule", "row_key") == [
        ("foreign_key", "9000")
    ]

    integrity.repair_store(store)
    duplicates.merge_duplicates(store)
    # Two rows have an empty place ID, which is ignored when matching duplicates.
    assert {rule: n for rule, n in violations(store).items() if n} == {
        ("etab", "unique"): 2
    }


def test_replaced_hours_are_stored_once_with_unique_ids(inputs, store):
    changes_df = maintenance.replace_opening_hours(store, inputs[PLACE_FILES])
    periods_df = store.read(PERIODS)
    assert collect_sorted_tuples(periods_df, *PERIODS.values) == collect_sorted_tuples(
        changes_df.where("action != 'removed'"), *PERIODS.values
    )
    assert (
        periods_df.select("id_period").dropna().distinct().count() == periods_df.count()
    )


@pytest.mark.parametrize(
    ("ratings", "missing", "filled"),
    [
        ([1, 1, 4, None, math.nan], 2, [1, 1, 2, 2, 4]),
        ([None, math.nan], 2, [None, None]),
        ([], 0, []),
    ],
)
def test_missing_ratings_are_imputed_with_mean(tables, ratings, missing, filled):
    store = tables(etab=[{"id_etab": 1, "rating": rating} for rating in ratings]).store(
        ETAB
    )
    assert collect_sorted_tuples(
        maintenance.impute_ratings(store.read(ETAB)), "rating"
    ) == list(zip(filled))
    assert maintenance.clean_store(store)["missing_ratings"] == missing
    assert collect_sorted_tuples(store.read(ETAB), "rating") == list(zip(filled))


def test_clean_store_computes_mean_without_extra_scan(tables, monkeypatch, capsys):
    monkeypatch.setattr(
        maintenance,
        "replace_together",
        lambda store, contents: contents[ETAB].explain(),
    )
    maintenance.clean_store(tables(etab=[{"rating": 4}, {}]).store(ETAB))
    assert capsys.readouterr().out.count("FileScan") == 1


def test_full_refresh_is_noop_after_running_each_stage(inputs, store):
    zone = inputs.raw_zone(spread=False)
    for stage in STAGES:
        assert list(
            refresh_directory(inputs, zone, store.reopened(), SECRET, [stage])
        ) == [stage]
    versions = store.reopened().version, zone.store.version

    refresh_directory(inputs, zone, store.reopened(), SECRET)
    assert (store.reopened().version, zone.store.version) == versions
    with pytest.raises(ValueError, match="unknown stages"):
        refresh_directory(inputs, zone, store, SECRET, ["polish"])
