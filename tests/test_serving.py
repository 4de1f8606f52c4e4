"""Tests for per-request read queries and nested documents of any size."""

import pytest

from ardoise.plans import serving
from ardoise.schemas import ETAB, OPTIONS, PERIODS, REVIEWS, SERVICE_CALLS
from tests.compare import collect_sorted_tuples
from tests.made_up import make_api_call, make_dataframe, period


@pytest.fixture(scope="module")
def etab(spark):
    return make_dataframe(
        spark, ETAB, ({"id_etab": i * 3} for i in reversed(range(350)))
    )


def test_pages_are_disjoint_complete_and_match_batch_results(spark, etab):
    pages = [
        [row.id_etab for row in serving.paginate(etab, skip, 130).collect()]
        for skip in (0, 130, 260, 390)
    ]
    assert sum(pages, []) == list(range(0, 1050, 3))

    calls_df = make_dataframe(
        spark,
        SERVICE_CALLS,
        (
            make_api_call("list", page_skip=skip, page_limit=130)
            for skip in (0, 130, 260, 390)
        ),
    )
    expected = [
        (call_id, pos, id_etab)
        for call_id, ids in enumerate(pages, 1)
        for pos, id_etab in enumerate(ids, 1)
    ]
    assert (
        collect_sorted_tuples(
            serving.answer_list_calls(calls_df, etab), "call_id", "pos", "id_etab"
        )
        == expected
    )
    with pytest.raises(ValueError, match="negative"):
        serving.paginate(etab, skip=-1)


def test_options_are_null_only_when_options_row_is_missing(spark, etab):
    details_df = serving.with_options(
        etab, make_dataframe(spark, OPTIONS, [{"id_etab": 3}])
    )
    assert (
        serving.filter_by_establishment(details_df, 3).first().options.delivery is None
    )
    assert serving.filter_by_establishment(details_df, 6).first().options is None
    assert serving.filter_by_establishment(details_df, 7).isEmpty()


@pytest.mark.parametrize("kind", ["bigint", "int", "smallint", "double", "string"])
def test_filter_matches_same_rows_for_any_id_type(spark, etab, kind):
    ids_df = spark.range(3, 7).selectExpr(f"CAST(id AS {kind}) AS id_etab")
    assert collect_sorted_tuples(
        serving.filter_by_establishment(etab, ids_df), "id_etab"
    ) == [(3,), (6,)]


def test_reports_detail_calls_with_unknown_ids(spark, etab):
    calls_df = make_dataframe(
        spark,
        SERVICE_CALLS,
        [
            *(
                make_api_call("detail", id_etab=requested_id)
                for requested_id in (3, 4, None)
            ),
            make_api_call("hours"),
        ],
    )
    assert collect_sorted_tuples(serving.find_unknown_detail_calls(calls_df, etab)) == [
        (2, 4),
        (3, None),
    ]


def test_most_requested_returns_twenty_rows_with_single_heavy_hitter(spark):
    call_exprs = [
        "'detail' AS route",
        "timestamp_ntz'2025-01-01' AS received_at",
        "if(id % 3 = 0, 0, id) AS id_etab",
    ]
    estimates = dict(
        collect_sorted_tuples(
            serving.get_most_requested(spark.range(300_000).selectExpr(*call_exprs)),
            "id_etab",
            "estimate",
        )
    )
    assert len(estimates) == 20 and estimates[0] == 100_000


def test_document_with_many_children_is_split_into_parts(spark):
    etab_df = make_dataframe(spark, ETAB, [{}, {}])
    options_df = make_dataframe(spark, OPTIONS, [])
    child_dfs = make_dataframe(spark, REVIEWS, [{"id_etab": 1}] * 5), make_dataframe(
        spark, PERIODS, [period(1, 0, 0, 0)]
    )
    documents_df = serving.build_establishment_documents(
        etab_df, options_df, *child_dfs, children_per_part=2
    )
    parts = collect_sorted_tuples(
        documents_df,
        "id_etab",
        "part",
        "reviews.id_review",
        "opening_periods.id_period",
    )
    assert parts == [
        (1, 1, [1, 2], [1]),
        (1, 2, [3, 4], []),
        (1, 3, [5], []),
        (2, 1, [], []),
    ]
