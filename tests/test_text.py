"""Tests for text normalization and review keys. All names and secrets are synthetic."""

from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from ardoise.functions import text
from ardoise.functions.canonical import canonical, review_key, review_keys, words
from tests.brute_force import terms
from tests.compare import collect_sorted_tuples
from tests.made_up import SECRET


def apply_column_function(spark, function, values):
    df = spark.createDataFrame(
        pa.table({"nth": range(len(values)), "text": pa.array(values, pa.string())})
    )
    return (
        df.select("nth", function("text").alias("result"))
        .toArrow()
        .sort_by("nth")["result"]
        .to_pylist()
    )


def test_slug_plain_name_and_canonical_normalize_differently(spark):
    names = ["Café de l'Été", "Bœuf & Co", "ﬁn m²", "#Straße-1"]
    assert apply_column_function(spark, text.slug, names) == [
        "Cafe_de_l_Ete",
        "Buf___Co",
        "n_m",
        "_Strae-1",
    ]
    assert apply_column_function(spark, text.plain_name, names) == [
        "café de lété",
        "bœuf  co",
        "ﬁn m²",
        "straße1",
    ]
    assert apply_column_function(spark, canonical, names) == [
        "cafe de l'ete",
        "bœuf & co",
        "fin m2",
        "#straße-1",
    ]


@pytest.mark.parametrize(
    "function, literal", [(text.slug, terms.slug), (canonical, terms.canonical)]
)
def test_key_normalization_matches_reference_for_every_character(
    spark, function, literal
):
    characters = [
        chr(code_point)
        for code_point in range(0x30000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "x".join(characters[start : start + 50])
        for start in range(0, len(characters), 50)
    ]
    assert apply_column_function(spark, function, texts) == list(map(literal, texts))


def test_handles_nulls_and_irregular_whitespace(spark):
    texts = [None, "", "  A\t\n b ", "a ́ b", "ΟΔΟΣ"]
    assert apply_column_function(spark, canonical, texts) == [
        "",
        "",
        "a b",
        "a b",
        "οδος",
    ]
    assert apply_column_function(spark, text.plain_name, texts) == [
        "",
        "",
        "a\t\n b",
        "a  b",
        "οδος",
    ]
    assert apply_column_function(spark, text.is_blank, [None, "", " \n", "."]) == [
        True,
        True,
        True,
        False,
    ]


def test_words_are_runs_of_letters(spark):
    assert apply_column_function(spark, words, [None, "L'été 2x_ﬁn, とても!"]) == [
        [],
        ["l", "ete", "x", "fin", "とても"],
    ]


def test_area_extracts_first_run_of_exactly_five_digits(spark):
    assert apply_column_function(
        spark, text.area, ["123456 37000 75001", "a01000b", "3700", None]
    ) == ["37000", "01000", None, None]


def test_phone_normalization_keeps_only_ascii_digits(spark):
    assert apply_column_function(
        spark, text.digits, ["+33 (0)2-00", "n/a", "٣", None]
    ) == ["330200", None, None, None]


def test_parses_only_valid_dates(spark):
    texts = [
        "2024-02-29T10:00:00Z",
        "2023-02-29",
        "2024-2-1",
        " 2024-02-01",
        "0000-01-01",
    ]
    assert apply_column_function(spark, text.leading_date, texts) == [
        date(2024, 2, 29),
        None,
        None,
        None,
        None,
    ]


def test_review_keys_are_stable(spark):
    expected_keys = {
        (
            "Élodie  MARTIN",
            "Très bon café !",
        ): "5b58048f994c565493f93e75319ebc14cc63a71615d3e1d4abd563859739a22e",
        (
            "test",
            "test",
        ): "96e842dcef9569f59dca4b608e56acac7da6b4a32882238ccb321b508b5c1569",
        (
            "Zoé",
            None,
        ): "e23765e7493879fb3a1f00254846f009eaeb80ed5cd621a5a35e93b822e10177",
        (
            "a|b",
            "c",
        ): "2b017d61976ede56b9534926d9bfc7a8d47be364d4c210bc359ec3518730e63c",
        (
            "a",
            "b|c",
        ): "2b017d61976ede56b9534926d9bfc7a8d47be364d4c210bc359ec3518730e63c",
    }
    keyed_df = spark.createDataFrame(
        list(expected_keys), "a string, t string"
    ).withColumn("key", review_key("a", "t", SECRET))
    assert {(row.a, row.t): row.key for row in keyed_df.collect()} == expected_keys


def test_review_keys_hashes_arrays_elementwise(spark):
    rows = [
        (1, ["a", None], ["b", "c"]),
        (2, None, None),
        (3, [], []),
        (4, ["d"], [None]),
    ]
    arrays_df = spark.createDataFrame(
        rows, "id int, a array<string>, t array<string>"
    ).coalesce(1)
    keys = [
        row_keys
        for _, row_keys in collect_sorted_tuples(
            arrays_df.select("id", review_keys("a", "t", SECRET))
        )
    ]
    assert keys == [
        [terms.review_key("a", "b"), terms.review_key("", "c")],
        [],
        [],
        [terms.review_key("d", "")],
    ]


@pytest.mark.parametrize("secret", [None, ""])
def test_empty_secret_is_rejected(spark, secret):
    with pytest.raises(ValueError, match="secret"):
        review_key("a", "t", secret)


def test_secret_does_not_appear_in_query_plan(spark, capsys):
    spark.range(1).select(review_key(lit("a"), lit("b"), "made-up-secret")).explain(
        extended=True
    )
    assert "made-up-secret" not in capsys.readouterr().out
