"""Check that physical plans prune scans, parse text only once and avoid Cartesian products."""

import re

import pytest

from ardoise.queries import discover_queries


@pytest.fixture
def plan_of(spark, folder_of, capsys):
    def explain_query(name):
        discover_queries()[name](spark, folder_of("odd")).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def count_plan_nodes(plan, node_type):
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


def test_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(route,reviews)" in plan_of("serve_reviews")
    assert "original_text" not in plan_of("review_summary")
    assert "body" not in plan_of("pending_landings")


@pytest.mark.parametrize("query", ["validate_matches", "review_edit_history"])
def test_python_udfs_run_in_single_arrow_node(plan_of, query):
    plan = plan_of(query)
    assert (
        count_plan_nodes(plan, "ArrowEvalPython"),
        count_plan_nodes(plan, "BatchEvalPython"),
    ) == (1, 0)


def test_unused_json_fields_are_pruned(plan_of):
    assert "authorAttribution" not in plan_of("acquisition_funnel")


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_rated_per_area"))


@pytest.mark.parametrize(
    "query",
    [
        "expand_page_urls",
        "serve_establishment_pages",
        "link_listings_to_store",
        "nearest_establishments",
    ],
)
def test_all_joins_are_equi_joins(plan_of, query):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(query))
