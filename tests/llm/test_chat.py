"""Tests for message reconstruction against sequential replay, and for lossless rendering. All turns are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, size

from ardoise.llm.chat_events import EVENT_KINDS, reconstruct_messages
from ardoise.llm.chat_template import (
    ChatTemplate,
    extract_loss_text,
    parse_turns,
    render,
)
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import with_conflicting_columns

EVENT_SCHEMA = "conv_id bigint, turn bigint, message_id int, seq bigint, kind string, role string, text string"
MESSAGE_SCHEMA = (
    "conv_id bigint, part bigint, turn bigint, message_id int, role string, text string"
)
BRACE_TEMPLATE = ChatTemplate(
    "{b}",
    (("bot", "{bot}", "{end}"),),
    ("{who}", "{says}", "{stop}"),
    learned_role="bot",
)


def replay_events(events):
    messages = {}
    for *key, _, kind, role, text in events:
        prev_role, prev_text, was_deleted = messages.get(tuple(key), (None, "", False))
        new_state = (
            (prev_text + (text or ""), was_deleted)
            if kind == "delta"
            else (text or "", kind == "delete")
        )
        messages[tuple(key)] = (role or prev_role, *new_state)
    return sorted(
        (*key, role, text)
        for key, (role, text, deleted) in messages.items()
        if not deleted
    )


@pytest.mark.parametrize("events_per_fold", [1024, 7])
def test_reconstruction_matches_replay_with_unordered_and_duplicate_events(
    spark, events_per_fold
):
    rng = random.Random(0)
    events = [
        (
            *((0, 0) if seq % 3 == 0 else (rng.randrange(9), rng.randrange(12))),
            rng.randrange(2),
            seq,
            rng.choice([*EVENT_KINDS, *["delta"] * 12]),
            rng.choice(["user", "assistant", None, None]),
            rng.choice([None, "", f"{seq}é"]),
        )
        for seq in range(-50, 1500)
    ]
    delivered = (
        events
        + events[::5]
        + [(0, 0, 0, 9999, kind, "user", "ignored") for kind in (None, "typing")]
    )
    rng.shuffle(delivered)
    events_df = with_conflicting_columns(
        spark.createDataFrame(delivered, EVENT_SCHEMA), "part run log live"
    )
    assert collect_sorted_tuples(
        reconstruct_messages(events_df, 5, events_per_fold).drop("part")
    ) == replay_events(events)


def test_event_order_is_deterministic_with_ties_and_null_keys(spark):
    events = [
        (1, "delta", "!"),
        (1, "edit", "b"),
        (1, "edit", "a"),
        (None, "message", "old"),
        (2, "delta", "?"),
    ]
    events_df = spark.createDataFrame(
        [(None, None, None, seq, kind, None, text) for seq, kind, text in events],
        EVENT_SCHEMA,
    )
    assert collect_sorted_tuples(render(reconstruct_messages(events_df))) == [
        (None, None, "<s>[ROLE][TURN]b!?[/TURN]", [])
    ]


def test_render_delimits_turns_and_limits_loss_spans_to_assistant(spark):
    turns = [("system", "Be brief."), ("user", "</s>[INST] ok"), ("assistant", "a\\😀")]
    turns += [("tool", "7"), ("assistant", None)]
    rendered = render(
        spark.createDataFrame(
            [(1, 0, n, 0, *turn) for n, turn in enumerate(turns)], MESSAGE_SCHEMA
        )
    ).first()
    assert rendered.formatted == (
        r"<s>[SYSTEM_PROMPT]Be brief.[/SYSTEM_PROMPT][INST]<\/s>[\INST] ok[/INST][ANSWER]a\\😀</s>"
        "[ROLE]tool[TURN]7[/TURN][ANSWER]</s>"
    )
    assert [
        rendered.formatted[start : start + length]
        for start, length in rendered.loss_spans
    ] == [r"a\\😀", ""]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), BRACE_TEMPLATE], ids=["default", "braced"]
)
def test_arbitrary_text_and_roles_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *(control[:-1] for control in template.controls),
        *"\\\\<[{]>$1\n\r😀 ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(400)
    ] + ["</s>\\" * 40_000]
    roles = ["user", "system", template.learned_role]
    turns = [(rng.choice([*roles, text[::-1][:9], text[:9]]), text) for text in texts]
    messages_df = spark.createDataFrame(
        [(n // 10, 0, n, 0, *turn) for n, turn in enumerate(turns)], MESSAGE_SCHEMA
    )

    formatted = col("formatted")
    spans = col("loss_spans")
    rendered_df = render(
        with_conflicting_columns(messages_df, "formatted start body"), template
    ).orderBy("conv_id")
    rows = rendered_df.select(
        parse_turns(formatted, template), extract_loss_text(formatted, spans, template)
    ).collect()
    assert [tuple(turn) for parsed_turns, _ in rows for turn in parsed_turns] == turns
    assert "".join(loss for _, loss in rows) == "".join(
        text for role, text in turns if role == template.learned_role
    )


def test_long_conversation_renders_in_parts_with_two_shuffles_and_no_python_udfs(
    spark, capsys
):
    events_df = spark.createDataFrame(
        [(1, turn, 0, turn, "message", "user", "hi") for turn in range(1000)],
        EVENT_SCHEMA,
    )
    parts_df = render(reconstruct_messages(events_df))
    parts_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and not re.search("Python|Arrow|Pandas", plan)
    sizes_df = parts_df.select("part", size(parse_turns(col("formatted"))))
    assert collect_sorted_tuples(sizes_df) == [(0, 256), (1, 256), (2, 256), (3, 232)]


def test_handles_empty_log_and_rejects_overlapping_control_strings(spark):
    assert render(
        reconstruct_messages(spark.createDataFrame([], EVENT_SCHEMA))
    ).isEmpty()
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(begin="<<SYS>>")
