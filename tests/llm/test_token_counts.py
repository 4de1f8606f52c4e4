"""Test token counts against a reference Viterbi search over full texts and against SentencePiece."""

import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from ardoise.llm.bpe import resolve_tokenizer_path
from ardoise.llm.queries import UNIGRAM_VOCABULARY
from ardoise.llm.token_counts import (
    PrefixTrie,
    UnigramModel,
    count_tokens,
    load_piece_scores,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def pieces():
    return load_piece_scores(resolve_tokenizer_path(UNIGRAM_VOCABULARY))


def viterbi(text, pieces):
    """Return the token count and score of the best segmentation."""
    text = text and f" {text}".replace(" ", "▁")
    unknown_score = min(pieces.values()) - 10
    best = [(0, 0)]
    for end in range(1, len(text) + 1):
        candidates = [
            (best[-1][0] + unknown_score, best[-1][1] - len(text[end - 1].encode()))
        ]
        for start in range(max(end - 16, 0), end):
            if text[start:end] in pieces:
                candidates.append(
                    (best[start][0] + pieces[text[start:end]], best[start][1] - 1)
                )
        best.append(max(candidates))
    return -best[-1][1], pytest.approx(best[-1][0])


def serialize_unigram_model(pieces):
    """Serialize `pieces` as a SentencePiece unigram model protobuf, with byte fallback and no normalisation."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    fallback = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    settings = [encode_field(2, b"\x18\x01\x98\x02\x01"), encode_field(3, b"\x20\x00")]
    return b"".join(
        [
            *fallback,
            *(encode_piece(text, score, 1) for text, score in pieces.items()),
            *settings,
        ]
    )


def test_counts_match_full_text_viterbi(spark, pieces):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(random.Random(seed), 100) for seed in range(30)),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, texts), "n_tokens n_pre_tokens"),
        UnigramModel.of(pieces),
    )
    assert [
        (row.n_tokens, row.log_probability) for row in collect_sorted_by_id(counts_df)
    ] == [viterbi(t or "", pieces) for t in texts]


def test_unigram_model_counts_match_sentencepiece(pieces, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(serialize_unigram_model(pieces))
    texts = [
        *(text for text in EDGE_CASE_TEXTS if text is not None),
        *(generate_text(random.Random(seed), 50) for seed in range(99)),
    ]
    expected = list(
        map(len, SentencePieceProcessor(model_file=str(path)).encode(texts))
    )
    assert (
        UnigramModel.load(str(path)).measure(pa.array(texts))["n_tokens"].tolist()
        == expected
    )


def test_bpe_vocabulary_counts_approximate_sentencepiece(pieces):
    text = generate_text(random.Random(1), 5000)
    bpe_count = len(
        SentencePieceProcessor(
            model_file=resolve_tokenizer_path(UNIGRAM_VOCABULARY)
        ).encode(text)
    )
    assert UnigramModel.of(pieces).measure(pa.array([text]))["n_tokens"][
        0
    ] == pytest.approx(bpe_count, rel=0.06)


def test_trie_stores_shared_prefixes_once():
    trie = PrefixTrie(pa.array(["car", "card", "care", "cat", "dog"]))
    assert (
        len(trie.ends) == len("car" "d" "e" "t" "dog") and len(set(trie.terminals)) == 5
    )


def test_segmentation_ties_prefer_fewest_tokens():
    model = UnigramModel.of({"▁": -1.0, "a": -1.0, "aa": -2.0})
    assert model.measure(pa.array(["aaaa", "", "é"]))["n_tokens"].tolist() == [3, 0, 3]


def test_handles_empty_tables_and_empty_texts(spark):
    model = UnigramModel.of({"a": -1.0})
    assert count_tokens(documents(spark, []), model).isEmpty()
    assert [
        row.n_tokens
        for row in count_tokens(documents(spark, [None, ""]), model).collect()
    ] == [0, 0]
