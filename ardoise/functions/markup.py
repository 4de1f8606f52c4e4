"""Extract business listings and the page counter from a directory's HTML result pages.

Real pages are not valid XML, so Spark's XPath functions reject them, and its regular expressions can't handle
nested elements. A small Python parser runs in Arrow UDFs instead.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract_all,
    substring_index,
    try_element_at,
)

from ardoise.functions.python import make_arrow_udf
from ardoise.functions.text import WHITESPACE

ITEM_SCHEMA = (
    "struct<nom: string, adresse: string, tel: array<string>, description: string>"
)

# HTML elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Matches all non-text content. Only complete tags are captured; unterminated markup consumes the rest of the page.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !-- .*? (?:-->|\Z)
           | script[\s>] .*? (?:</script\s*>|\Z)
           | style[\s>] .*? (?:</style\s*>|\Z)
           | (/?[a-z] (?:[^>=]++ | =\s*"[^"]*+"? | =\s*'[^']*+'? | =)*+) >
           | /?[a-z] .*
           | [!?/] [^>]*+ >?)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_TAG_PATTERN = re.compile(r"(/?)([^\s/]+)(.*)", re.DOTALL)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*))""")


class PageLayout(NamedTuple):
    """CSS selectors for the fields of a result page, of the form `tag`, `.class`, `tag.class` or `tag#id`."""

    results: str = "section#listResults"
    item: str = "li.bi"
    name: str = "h3"
    address: str = ".bi-address"
    contact: str = ".number-contact"
    phone: str = "span"
    description: str = ".bi-description"
    counter: str = "span#SEL-compteur"
    # Text of the map link that follows an address.
    address_end: str = "Voir le plan"


def page_items(html: Column | str, layout: PageLayout = PageLayout()) -> Column:
    """Parse a page's listings, in order, into an array of (name, address, phones, description) structs."""

    def parse_items(pages: pa.Array) -> pa.Array:
        string_type = pa.string()
        item_type = pa.struct(
            {
                "nom": string_type,
                "adresse": string_type,
                "tel": pa.list_(string_type),
                "description": string_type,
            }
        )
        return pa.array(
            [
                list(_extract_items(page, layout))
                for page in _parse_pages(pages, set(layout))
            ],
            pa.list_(item_type),
        )

    return make_arrow_udf(parse_items, f"array<{ITEM_SCHEMA}>")(html)


def extract_counter_text(
    html: Column | str, layout: PageLayout = PageLayout()
) -> Column:
    """Return the trimmed text of the page counter, or null if there is none."""

    def parse_counters(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                page.text_of(layout.counter)
                for page in _parse_pages(pages, {layout.counter})
            ],
            pa.string(),
        )

    return make_arrow_udf(parse_counters, "string")(html)


def is_result_page(html: Column | str, layout: PageLayout = PageLayout()) -> Column:
    """Check whether a page has a page counter or at least one listing."""

    def check_pages(pages: pa.Array) -> pa.Array:
        parsed_pages = _parse_pages(pages, set(layout))
        return pa.array(
            [
                page.text_of(layout.counter) is not None
                or any(_extract_items(page, layout))
                for page in parsed_pages
            ]
        )

    return make_arrow_udf(check_pages, "boolean")(html)


def parse_page_count(counter_text: Column | str) -> Column:
    """Return the last number on the last line of the counter text, defaulting to 1."""
    numbers = regexp_extract_all(
        substring_index(counter_text, "\n", -1), lit("[0-9]+"), 0
    )
    return coalesce(try_element_at(numbers, lit(-1)).try_cast("bigint"), lit(1))


class _ParsedPage:
    """A page's text nodes, with its elements indexed by selector.

    An element is identified by the index of its first text node, and the root by 0. Its descendants are the elements
    that start within its range, so they can be found by binary search regardless of nesting depth.
    """

    def __init__(self, text_nodes: list[str]):
        self.starts: dict[str, list[int]] = defaultdict(list)
        self.ends: dict[int, int] = defaultdict(lambda: len(text_nodes))
        decoded_nodes = [unescape(text) if "&" in text else text for text in text_nodes]
        self._all_text = "".join(decoded_nodes)
        self._offsets = [0, *accumulate(map(len, decoded_nodes))]
        self._not_blank = [
            index
            for index, text in enumerate(decoded_nodes)
            if text and text.strip(WHITESPACE)
        ]

    def text(self, element: int) -> str:
        first = bisect_left(self._not_blank, element)
        end = bisect_left(self._not_blank, self.ends[element])
        if first == end:
            return ""
        start_offset = self._offsets[self._not_blank[first]]
        end_offset = self._offsets[self._not_blank[end - 1] + 1]
        return self._all_text[start_offset:end_offset].strip(WHITESPACE)

    def select(self, selector: str, ancestor: int = 0) -> list[int]:
        starts = self.starts[selector]
        return starts[
            bisect_right(starts, ancestor) : bisect_left(starts, self.ends[ancestor])
        ]

    def text_of(self, selector: str, ancestor: int = 0) -> str | None:
        starts = self.starts[selector]
        first = bisect_right(starts, ancestor)
        return (
            self.text(starts[first])
            if first < len(starts) and starts[first] < self.ends[ancestor]
            else None
        )


def _parse_pages(pages: pa.Array, selectors: set[str]) -> Iterator[_ParsedPage]:
    """Parse each page. Unclosed elements are implicitly closed by an ancestor's end tag or the end of the page."""

    @cache
    def parse_tag(tag: str) -> tuple[str, bool, bool, set[str]]:
        """Return the tag name, whether it opens an element, whether it closes one, and the selectors it matches."""
        slash, name, attr_text = _TAG_PATTERN.match(tag).groups()
        name, attributes = name.lower(), {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE_PATTERN.findall(attr_text)
        }
        suffixes = [
            "",
            f"#{attributes.get('id', '')}",
            *(f".{class_name}" for class_name in attributes.get("class", "").split()),
        ]
        is_closing = (
            bool(slash)
            or name in _VOID_TAGS
            or (
                attr_text[-1:] == "/"
                and _ATTRIBUTE_PATTERN.sub("", attr_text)[-1:] == "/"
            )
        )
        return (
            name,
            not slash,
            is_closing,
            selectors & {*suffixes, *(name + suffix for suffix in suffixes)},
        )

    for html in pages:
        tokens = _MARKUP_PATTERN.split(html.as_py() or "")
        page = _ParsedPage(tokens[::2])
        open_elements = []
        open_counts = defaultdict(int)
        for position, tag in enumerate(tokens[1::2], 1):
            if tag is None:
                continue
            name, is_opening, is_closing, matched_selectors = parse_tag(tag)
            if is_opening:
                open_elements.append((name, position))
                open_counts[name] += 1
                for selector in matched_selectors:
                    page.starts[selector].append(position)
            if is_closing and open_counts[name]:
                closed_name = None
                while closed_name != name:
                    closed_name, element = open_elements.pop()
                    open_counts[closed_name] -= 1
                    page.ends[element] = position
        yield page


def _extract_items(page: _ParsedPage, layout: PageLayout) -> Iterator[tuple]:
    for results in page.select(layout.results)[:1]:
        for item in page.select(layout.item, results):
            name = page.text_of(layout.name, item)
            address = page.text_of(layout.address, item)
            if name is not None and address is not None:
                yield (
                    name,
                    address.partition(layout.address_end)[0].rstrip(WHITESPACE),
                    list(filter(None, _extract_phones(page, item, layout))) or None,
                    page.text_of(layout.description, item),
                )


def _extract_phones(page: _ParsedPage, item: int, layout: PageLayout) -> Iterator[str]:
    """Yield the text of each phone element in an item's contact blocks once, even if the blocks are nested."""
    previous_end = item
    for contact_block in page.select(layout.contact, item):
        if contact_block >= previous_end:
            yield from map(page.text, page.select(layout.phone, contact_block))
            previous_end = page.ends[contact_block]
