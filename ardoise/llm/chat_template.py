"""Render chat messages as training text with a loss mask, and parse that text back. Runs entirely in Spark SQL."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)


@dataclass(frozen=True)
class ChatTemplate:
    r"""Chat control strings: a `begin` marker, an open/close pair for each of `roles`, and three for any `other` role.

    The `other` strings go before the role name, between the name and the text, and after the text. Names and texts
    are escaped by doubling backslashes and inserting one after the first character of any control string, as in
    `<\/s>`. This prevents message content from closing its own turn or opening another.
    """

    begin: str = "<s>"
    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[ANSWER]", "</s>"),
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TURN]", "[/TURN]")
    learned_role: str = "assistant"

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        suffixes = [control[1:] for control in self.controls]
        has_prefix_conflict = sum(
            a.startswith(b) for a in self.controls for b in self.controls
        ) > len(self.controls)
        if (
            has_prefix_conflict
            or not all(suffixes)
            or first_chars & set("".join(suffixes))
            or "\\" in "".join(self.controls)
        ):
            raise ValueError(
                "control strings need two characters or more and no backslash, and must not overlap"
            )

    @property
    def controls(self) -> list[str]:
        return [
            self.begin,
            *(control for _, *pair in self.roles for control in pair),
            *self.other,
        ]

    def escape(self, text: Column) -> Column:
        start_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *start_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def render(messages: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Render `reconstruct_messages` output as one row of `formatted` text and `loss_spans` per `conv_id` and `part`.

    Each span is the zero-based `start` and `length`, in code points, of one `learned_role` message, excluding its
    control strings. Messages are ordered by `turn`, then `message_id`, nulls first. A null role or text is treated
    as empty. Other columns are ignored.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    before_name, after_name, after_text = map(lit, template.other)
    opening = concat(before_name, template.escape(role), after_name)
    closing = after_text
    for name, open_tag, close_tag in template.roles:
        opening = when(role == name, open_tag).otherwise(opening)
        closing = when(role == name, close_tag).otherwise(closing)
    tagged = messages.withColumns(
        {"opening": opening, "body": template.escape(text), "closing": closing}
    )
    segment = concat("opening", "body", "closing")
    window = Window.partitionBy("conv_id", "part").orderBy(
        "turn", "message_id", "opening", "body"
    )
    end = len(template.begin) + F.sum(length(segment)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = tagged.withColumn("start", end - length("closing") - length("body"))
    sorted_segments = sort_array(
        collect_list(struct("start", segment.alias("segment")))
    )["segment"]
    span = when(
        role == template.learned_role,
        struct("start", length("body").cast("bigint").alias("length")),
    )
    return with_offsets.groupBy("conv_id", "part").agg(
        concat(lit(template.begin), array_join(sorted_segments, "")).alias("formatted"),
        sort_array(collect_list(span)).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse rendered text into an array of turns, each with its `role` and unescaped `text`."""
    before_name, after_name, after_text = template.other
    other_role_pattern = f"(?s)^{re.escape(before_name)}(.*?){re.escape(after_name)}"
    opening_pattern = f"{other_role_pattern}|^(?:{_build_alternation_pattern(open_tag for _, open_tag, _ in template.roles)})"

    def parse_turn(segment: Column) -> Column:
        role = template.unescape(regexp_extract(segment, other_role_pattern, 1))
        for name, open_tag, _ in template.roles:
            role = when(segment.startswith(open_tag), name).otherwise(role)
        text = template.unescape(split(segment, opening_pattern, 2)[1])
        return struct(role.alias("role"), text.alias("text"))

    turn_pattern = f"(?s)(.*?)(?:{_build_alternation_pattern([after_text, *(close_tag for _, _, close_tag in template.roles)])})"
    return transform(
        regexp_extract_all(
            substr(formatted, lit(len(template.begin) + 1)), lit(turn_pattern)
        ),
        parse_turn,
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text covered by the loss mask, concatenating spans without a separator."""
    span_texts = transform(
        loss_spans, lambda span: formatted.substr(span["start"] + 1, span["length"])
    )
    return template.unescape(array_join(span_texts, ""))


def _build_alternation_pattern(controls: Iterable[str]) -> str:
    return "|".join(map(re.escape, controls))
