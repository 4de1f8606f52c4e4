"""Tests for sequence packing: each token is placed once, capacity limits are respected, and utilization is high."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pytest

from ardoise.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit,
    pack_documents,
    pack_pieces,
)
from tests.brute_force.terms import group_by
from tests.compare import collect_rows, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

PACKING_CONFIGS = [
    PackingConfig(tokens=64, documents=4, attention=0.5, weights=(1, 1, 1)),
    PackingConfig(
        tokens=64, documents=8, attention=0.25, weights=(1, 0.5, 2), rule="dot"
    ),
]


def validate_and_group_sequences(pieces, packing):
    """Group pieces by sequence in offset order, asserting that they are contiguous and within all capacity limits."""
    sequences = group_by(
        sorted(pieces, key=lambda piece: (piece.offset, piece.length)), "sequence_id"
    )
    for sequence in sequences.values():
        lengths = [piece.length for piece in sequence]
        assert [piece.offset for piece in sequence] == [0, *accumulate(lengths[:-1])]
        assert all(
            [sum(lengths), len(lengths), sum(length**2 for length in lengths)]
            <= packing.capacity
        )
    return sequences


@pytest.mark.parametrize("packing", PACKING_CONFIGS, ids=lambda packing: packing.rule)
def test_best_fit_selects_lowest_cost_sequence_with_capacity(packing):
    lengths = sorted(
        random.Random(0).choices(range(1, packing.longest_piece + 1), k=300),
        reverse=True,
    )
    remaining_capacities, expected = [], []
    for length in lengths:
        demand = np.array([length, 1, length**2]) / packing.capacity
        costs = {
            seq_id: np.dot(
                packing.weights,
                (
                    (remaining - demand) ** 2
                    if packing.rule == "norm"
                    else -remaining * demand
                ),
            )
            for seq_id, remaining in enumerate(remaining_capacities)
            if all(remaining >= demand)
        }
        if not costs:
            remaining_capacities.append(np.ones(3))
        expected.append(
            min(costs, key=costs.get, default=len(remaining_capacities) - 1)
        )
        remaining_capacities[expected[-1]] -= demand
    assert best_fit(np.array(lengths), packing)[0].tolist() == expected


@pytest.mark.parametrize(
    "packing", [PackingConfig(), PACKING_CONFIGS[0]], ids=["default", "tight"]
)
def test_packing_preserves_all_document_tokens_in_order(
    spark, codec, tokenizer, packing
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 2047,
        "a " * 2048,
        *(generate_text(random.Random(seed), 10 * seed) for seed in range(40)),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "piece start length offset sequence_id ids pieces"
    )
    packed_df = pack_documents(docs, codec, 0, packing)
    pieces = collect_rows(packed_df)
    max_length = packing.longest_piece

    expected = []
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), max_length):
            chunk = ids[start : start + max_length]
            expected.append(
                (
                    doc_id,
                    start // max_length,
                    start,
                    len(chunk),
                    zlib.crc32(np.array(chunk, "<u4")),
                    chunk,
                )
            )
    assert (
        sorted(piece.key("doc_id piece start length ids_crc32 ids") for piece in pieces)
        == expected
    )

    sequences = validate_and_group_sequences(pieces, packing)
    assembled = dict(
        collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert assembled == {
        seq_id: [i for piece in sequence for i in piece.ids]
        for seq_id, sequence in sequences.items()
    }


def test_grouping_adds_at_most_one_sequence_per_group_with_skewed_input(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, min(int(rng.lognormvariate(6, 1)) + 1, 2048)) for doc_id in range(8000)
    ] + [(None, 300)] * 4000
    pieces = collect_rows(
        pack_pieces(
            spark.createDataFrame(rows, "doc_id bigint, length bigint"), group_size=3000
        )
    )
    assert len(pieces) == len(rows)
    baseline_count = len(
        set(best_fit(np.sort([length for _, length in rows])[::-1], PackingConfig())[0])
    )
    assert (
        len(validate_and_group_sequences(pieces, PackingConfig()))
        <= baseline_count + len(rows) // 3000
    )
    assert baseline_count <= 1.003 * sum(length for _, length in rows) / 2048


@pytest.mark.parametrize(
    "packing", [PackingConfig(), *PACKING_CONFIGS], ids=["default", "norm", "dot"]
)
def test_layout_matches_global_best_fit(spark, packing):
    rng = random.Random(2)
    lengths = [
        rng.choice([rng.randint(0, packing.longest_piece), 7, 30]) for _ in range(1500)
    ]
    pieces_df = spark.createDataFrame(
        list(enumerate(lengths)), "doc_id bigint, length bigint"
    )
    packed_df = pack_pieces(pieces_df, packing, group_size=100)
    order = np.argsort(np.negative(lengths), kind="stable")
    expected = zip(order, *best_fit(np.array(lengths)[order], packing))
    assert sorted(
        collect_sorted_tuples(packed_df, "doc_id", "sequence_id", "offset")
    ) == sorted(expected)


def test_handles_empty_input_and_null_lengths_and_rejects_oversized_pieces(
    spark, codec
):
    assert pack_documents(documents(spark, []), codec, 0).isEmpty()
    lengths_df = spark.createDataFrame([(None,), (5,)], "length bigint")
    assert collect_sorted_tuples(
        pack_pieces(with_conflicting_columns(lengths_df, "offset"))
    ) == [(None, 0, 5), (5, 0, 0)]
    with pytest.raises(ValueError, match="fits no sequence"):
        pack_pieces(lengths_df, PackingConfig(tokens=4))
