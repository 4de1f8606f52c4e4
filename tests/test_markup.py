"""Tests for parsing HTML result pages. All pages, including malformed ones, are synthetic."""

import random
import time

import pytest

from ardoise.functions.markup import (
    PageLayout,
    extract_counter_text,
    parse_page_count,
    page_items,
)
from tests.brute_force import terms
from tests.made_up import item, results
from tests.test_text import apply_column_function


def test_item_fields_are_trimmed_and_decoded(spark):
    name = "&nbsp;Café <b>du</b>\n Pont "
    html = results(
        item(name, "1 rue Haute", " 02 ", " ", "03", description="Vins &amp; plus")
    )
    expected = {
        "nom": "Café du\n Pont",
        "adresse": "1 rue Haute",
        "tel": ["02", "03"],
        "description": "Vins & plus",
    }
    assert apply_column_function(spark, page_items, [html, None, ""]) == [
        [expected],
        [],
        [],
    ]


def test_ignores_markup_in_attributes_comments_and_scripts(spark):
    name = """<img alt="a > <h3>b" title='>'>R<!-- x</h3> -->e<script>"</h3>"</script>a<style>p{}</style>l < 3"""
    (items,) = apply_column_function(
        spark,
        page_items,
        [f"<!DOCTYPE html><!-- {results(item('Hidden'))} -->{results(item(name))}"],
    )
    assert [parsed_item["nom"] for parsed_item in items] == ["Real < 3"]


def test_parses_page_count(spark):
    counters = [
        "Page 1 / 3",
        "40 results\n Page <b>1</b> / 0\n",
        "7\nnone",
        "",
        "9" * 30,
    ]
    pages = [
        *(results(counter=counter) for counter in counters),
        '<p id="SEL-compteur">5</p>',
        None,
    ]
    assert apply_column_function(
        spark, lambda html: parse_page_count(extract_counter_text(html)), pages
    ) == [3, 0, 1, 1, 1, 1, 1]


def test_parses_custom_layout(spark):
    layout = PageLayout(
        results="ol", item="li", name="b.title", address="address", address_end="|"
    )
    (items,) = apply_column_function(
        spark,
        lambda html: page_items(html, layout),
        ["<ol><li><b class=title>A</b><address>B | map"],
    )
    assert items == [{"nom": "A", "adresse": "B", "tel": None, "description": None}]


def test_parses_page_truncated_at_any_position(spark):
    full_page = results(
        item("A &amp; B", "1 rue Haute", "02", description="Vins"),
        "<!-- x -->",
        item("C"),
    )
    pages = [full_page[:end] for end in range(len(full_page))]
    assert apply_column_function(spark, page_items, pages) == [
        list(terms.parse_page_items(html)) for html in pages
    ]


@pytest.mark.parametrize(
    "unclosed", ["<span>", "<span> ", "<span></i>", '<b class="number-contact"><span>']
)
def test_parses_100k_unclosed_tags_within_time_limit(spark, unclosed):
    html = results(item("Bar", "Tours", f"02</span>{unclosed * 100_000}"))
    start = time.perf_counter()
    (items,) = apply_column_function(spark, page_items, [html])
    assert items == [
        {"nom": "Bar", "adresse": "Tours", "tel": ["02"], "description": None}
    ]
    assert time.perf_counter() - start < 20


def test_malformed_html_parsing_matches_stdlib_parser(spark):
    fragments = [
        *(
            '<li class="x bi">',
            "<h3>",
            '<p class="bi-address">',
            '<div class="number-contact">',
            "<span>",
        )
        * 2,
        *(
            '<p class="bi-description">',
            '<section id="listResults">',
            "<ul>",
            "<br>",
            "<span/>",
            "<a href=/x/>",
        ),
        *(
            "</li>",
            "</h3>",
            "</p>",
            "</div>",
            "</span>",
            "</ul>",
            "</a>",
            "</b>",
            "</br>",
        ),
        *("one", " two ", "&eacute;", "Voir le plan", "<!-- <h3> -->"),
    ]
    rng = random.Random(1)
    pages = [
        f'<section id="listResults">{"".join(rng.choices(fragments, k=60))}'
        for _ in range(500)
    ]
    assert apply_column_function(spark, page_items, pages) == [
        list(terms.parse_page_items(html)) for html in pages
    ]
