"""Tests for BPE encoding and decoding against the `tokenizers` library."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest

from ardoise.llm import bpe
from ardoise.llm.arrays import to_list_array
from ardoise.llm.corpus import BPE_TOKENIZER
from ardoise.llm.lexicon import Lexicon
from ardoise.llm.merges import MAX_VECTORIZED_LENGTH, Merges, byte_alphabet
from ardoise.llm.pretokens import PreTokenizer
from ardoise.sources.scratch import scratch_scope, get_scratch_root
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def test_encode_and_decode_match_reference_tokenizer(spark, codec, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(random.Random(seed), 200) for seed in range(20)),
    ]
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    expected = [
        (text, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for text, ids in zip(texts, encoded)
    ]

    docs = with_conflicting_columns(documents(spark, texts), "ids decoded word uses")
    for df in (bpe.round_trip(docs, codec), bpe.decode(bpe.encode(docs, codec), codec)):
        assert [
            (row.text, row.ids, row.decoded) for row in collect_sorted_by_id(df)
        ] == expected
        assert df.columns == docs.columns


def test_pretokenizer_matches_reference_across_code_points(tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    texts = [
        "".join(f"a{chr(point)}{chr(point)}'s!" for point in code_points[i::500])
        for i in range(500)
    ]
    words = PreTokenizer([]).split(pa.array(texts))
    alphabet = byte_alphabet()
    byte_level_words = pa.array(
        "".join(alphabet[byte] for byte in word) for word in words.distinct.to_pylist()
    )
    for text, actual in zip(
        texts,
        to_list_array(byte_level_words.take(words.codes), words.offsets).to_pylist(),
    ):
        pretokens = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(text)
        )
        assert actual == [pretoken for pretoken, _ in pretokens]


def test_merges_match_reference_across_word_lengths(tokenizer):
    rng = random.Random(1)
    lengths = [*range(1, 2 * MAX_VECTORIZED_LENGTH), 3000]
    stems = [
        "".join(rng.choices(letters, k=3000))
        for letters in ("a", "ha", "!?.", "etaoinshr")
        for _ in range(5)
    ]
    words = [stem[:length] for stem in stems for length in lengths]
    merged = to_list_array(
        *Merges.of(json.loads(tokenizer.to_str())["model"]).encode(pa.array(words))
    )
    assert merged.to_pylist() == [
        [token.id for token in tokenizer.model.tokenize(word)] for word in words
    ]


def test_deserialized_lexicon_translates_only_known_words(tmp_path):
    rng = random.Random(2)
    words = sorted(
        {
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))).encode()
            for _ in range(3000)
        }
    )
    entries = {word: rng.choices(range(4), k=rng.randrange(4)) for word in words[::2]}
    (tmp_path / "lexicon").write_bytes(Lexicon.compile(entries).to_bytes())

    accepted, ids, offsets = Lexicon.open(tmp_path / "lexicon").translate(
        pa.array(words)
    )
    assert accepted.tolist() == [word in entries for word in words]
    assert to_list_array(ids, offsets).to_pylist() == list(entries.values())


def test_lexicon_shares_states_for_common_suffixes():
    stems = {b"a": 1, b"b": 2, b"c": 3}
    suffixes = {b"ing": 8, b"ed": 9}
    lexicon = Lexicon.compile(
        {
            stem + suffix: [a, b]
            for stem, a in stems.items()
            for suffix, b in suffixes.items()
        }
    )
    assert len(lexicon.targets) == len("abc" "ing" "ed" "$")


def test_codec_from_empty_corpus_encodes_duplicate_rows_and_null_ids(spark, tokenizer):
    codec = bpe.build_codec(
        documents(spark, []), bpe.resolve_tokenizer_path(BPE_TOKENIZER)
    )
    assert bpe.round_trip(documents(spark, []), codec).isEmpty()
    df = spark.createDataFrame(
        [(None, "a"), (1, "a"), (1, "a")], "doc_id bigint, text string"
    )
    assert (
        collect_sorted_tuples(bpe.encode(df, codec), "ids")
        == [([tokenizer.token_to_id("a</w>")],)] * 3
    )


def test_lexicon_file_outlives_scratch_scope_for_late_executors(spark):
    with scratch_scope():
        codec = bpe.build_codec(
            documents(spark, []),
            bpe.resolve_tokenizer_path(BPE_TOKENIZER),
            lexicon_words=0,
        )
    assert Path(get_scratch_root(spark), codec.lexicon_file).exists()


def test_decode_skips_null_and_unknown_token_ids(spark, codec):
    df = spark.createDataFrame(
        [(0, None), (1, []), (2, [None, -1, 0, 10**6, 1])],
        "doc_id bigint, ids array<int>",
    )
    assert [row.decoded for row in collect_sorted_by_id(bpe.decode(df, codec))] == [
        "",
        "",
        '! "',
    ]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word-end"):
        bpe.build_codec(
            documents(spark, []), bpe.resolve_tokenizer_path("byte_bpe_50k.json")
        )
