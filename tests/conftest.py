"""Shared fixtures: the Spark session and the sample datasets that every query is tested against."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ardoise.queries import discover_queries
from ardoise.session import build_session
from ardoise.sources.store import Store
from ardoise.sources.tables import Tables
from tests.made_up import SECRET, write_tables
from tests.odd_tables import EDGE_CASE_TABLES

BUILT_SAMPLES = {"odd": EDGE_CASE_TABLES, "empty": {}}
MAX_CONCURRENT_CASES = 8
RESULT_COLUMNS = dict(
    line.split(": ", 1)
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


def pytest_addoption(parser):
    help_text = "check the queries on this: odd, empty, a folder in TEST_DATA_DIR or an absolute path"
    parser.addoption("--sample", action="append", help=help_text)


def pytest_generate_tests(metafunc):
    if "sample" in metafunc.fixturenames:
        metafunc.parametrize(
            "sample",
            metafunc.config.getoption("--sample") or ["sf0.01", *BUILT_SAMPLES],
        )


@pytest.fixture(scope="session", autouse=True)
def sample_secrets():
    """Set the secret used to derive the review keys in all test tables, and a second one for key rotation."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv("ARDOISE_SECRET", SECRET)
        patch.setenv("ARDOISE_NEW_SECRET", f"{SECRET}-2")
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one with DST and a half-hour offset.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    sample_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **rows)
        for name, rows in BUILT_SAMPLES.items()
    }

    def resolve_sample_dir(sample):
        if sample not in sample_dirs and "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                f"set TEST_DATA_DIR to the folder that holds {sample}", pytrace=False
            )
        return sample_dirs.get(sample) or os.path.join(
            os.environ["TEST_DATA_DIR"], sample
        )

    return resolve_sample_dir


@pytest.fixture(scope="session")
def finished_cases():
    return {}


@pytest.fixture
def side_by_side(request, finished_cases):
    """Call a function with this test's parameters. Selected cases run concurrently, as small Spark jobs mostly wait."""

    def get_case_result(func):
        if request.node not in finished_cases:
            cases = [
                test
                for test in request.session.items
                if test.function is request.function
            ]
            with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
                finished_cases.update(
                    {case: pool.submit(func, **case.callspec.params) for case in cases}
                )
        return finished_cases.pop(request.node).result()

    return get_case_result


@pytest.fixture
def result(spark, folder_of, side_by_side):
    """Run query `name` on `sample`, check its schema against RESULT_COLUMNS and return an Arrow table."""

    def run_query(name, sample):
        df = discover_queries()[name](spark, folder_of(sample))
        assert ", ".join(map(" ".join, df.dtypes)) == RESULT_COLUMNS[name]
        return df.toArrow()

    return side_by_side(run_query)


@pytest.fixture
def folder(folder_of, sample):
    return folder_of(sample)


@pytest.fixture
def store(spark, tmp_path):
    """Return an empty store whose path requires URI escaping."""
    return Store(spark, str(tmp_path / "the store"))


@pytest.fixture
def tables(spark, tmp_path):
    """Return a function that adds rows to this test's temporary tables and returns them as `Tables`."""
    return lambda **rows: Tables(spark, write_tables(tmp_path / "tables", **rows))
