"""Tests for strict JSON parsing and format-preserving edits. All documents, including malformed ones, are synthetic."""

import json

from pyspark.sql.functions import lit

from ardoise.functions.json_text import with_json_fields, remove_array_elements
from ardoise.schemas import PLACE_FIELDS
from tests.made_up import make_place_json, review
from tests.test_text import apply_column_function


def parse(spark, bodies):
    df = spark.createDataFrame(list(enumerate(bodies)), "nth int, body string")
    return sorted(with_json_fields(df, PLACE_FIELDS).collect())


def is_object(body):
    try:
        return isinstance(json.loads(body), dict)
    except ValueError:
        return False


def test_corrupt_json_validation_matches_stdlib_parser(spark):
    valid_json = json.dumps(
        json.loads(
            make_place_json(
                "p", "Bar", rating=4.5, delivery=True, reviews=[review("A", "B")], x=[1]
            )
        )
    )
    bodies = [valid_json[:pos] for pos in range(len(valid_json))]
    bodies += [
        valid_json[:pos] + replacement + valid_json[pos + 1 :]
        for pos in range(len(valid_json) + 1)
        for replacement in ["", *'x,:"{}[]']
    ]
    mismatches = [
        row.body for row in parse(spark, bodies) if row.is_object != is_object(row.body)
    ]
    assert mismatches == []


def test_rejects_non_objects_and_invalid_json(spark):
    bodies = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        '"{}"',
        "1",
        "{},{}",
        "{}]}",
        '{"rating": NaN}',
        "{'name': 'p'}",
    ]
    assert not any(row.is_object for row in parse(spark, bodies))


def test_type_mismatch_does_not_affect_other_fields(spark):
    invalid_fields = [
        {"rating": "high"},
        {"rating": [1]},
        {"location": 3},
        {"reviews": {"a": 1}},
        {"reviews": [5, {"name": "x"}]},
    ]
    invalid_fields += [
        {"regularOpeningHours": {"periods": [{"open": {"day": 10**30}}]}},
        {"_seal": 1, "_faulty": 2},
    ]
    rows = parse(
        spark,
        [
            json.dumps({**fields, "name": "p", "delivery": True})
            for fields in invalid_fields
        ],
    )
    assert {(row.is_object, row.name, row.delivery) for row in rows} == {
        (True, "p", True)
    }


def test_removing_array_elements_preserves_surrounding_text(spark):
    body = '{"x": {"reviews": [1]}, "n": 1.10, "reviews" : [ {"a": "]"}, 1e400,\nnull ], "z": "\\u00e9"}'

    def remove_reviews(*positions):
        return apply_column_function(
            spark,
            lambda text: remove_array_elements(text, "reviews", lit(list(positions))),
            [body],
        )[0]

    assert (
        remove_reviews(1, 3)
        == '{"x": {"reviews": [1]}, "n": 1.10, "reviews" : [1e400], "z": "\\u00e9"}'
    )
    assert json.loads(remove_reviews(1, 2, 3))["reviews"] == []
