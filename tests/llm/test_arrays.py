"""Tests for the array helpers against plain-Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ardoise.llm import texts
from ardoise.llm.arrays import (
    KeyIndex,
    to_list_array,
    from_list_array,
    sum_lists,
    take_lists,
)
from tests.llm.corpora import documents

INT64 = st.integers(-(2**63), 2**63 - 1)
fast_settings = settings(max_examples=60, deadline=None, database=None)


@fast_settings
@given(st.lists(INT64, unique=True), st.lists(INT64))
def test_key_index_finds_only_indexed_keys(keys, other_keys):
    lookup_keys = keys + other_keys
    positions = KeyIndex.of(keys).find(np.array(lookup_keys, np.int64))
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in lookup_keys
    ]


@fast_settings
@given(st.lists(st.lists(st.integers(-99, 99))))
def test_sum_lists_and_take_lists_match_python(lists):
    values, offsets = from_list_array(pa.array([[7], *lists], pa.list_(pa.int64()))[1:])
    assert sum_lists(values, offsets).tolist() == list(map(sum, lists))
    assert (
        to_list_array(
            *take_lists(values, offsets, np.arange(len(lists))[::-1])
        ).to_pylist()
        == lists[::-1]
    )


@fast_settings
@given(st.lists(st.text("ab \t\n\x0b\x08\x0e\u00a0😀")))
def test_splits_words_on_ascii_whitespace(lines):
    words = texts.split_words(pa.array(["skipped", *lines], pa.string())[1:])
    actual = to_list_array(words.distinct.take(words.codes), words.offsets)
    assert actual.to_pylist() == [line.encode().split() for line in lines]


def test_counts_words_across_slices_and_flushes(spark, monkeypatch):
    monkeypatch.setattr(texts, "SLICE_BYTES", 16)
    monkeypatch.setattr(texts, "COUNTS_PER_FLUSH", 5)
    docs = documents(
        spark,
        [None, *(" ".join("abcdefgh"[:count]) + " overlong" for count in range(9))] * 4,
    )
    assert texts.find_frequent_words(docs, texts.split_words, range(1, 3), 4) == [
        b"a",
        b"b",
        b"c",
        b"d",
    ]


def test_replaces_invalid_utf8_bytes(spark):
    # The invalid byte is synthetic test data.
    invalid_df = spark.sql("SELECT string(x'61ff62') AS text")
    assert invalid_df.select(texts.text_of()).first()[0] == "a\ufffdb"
