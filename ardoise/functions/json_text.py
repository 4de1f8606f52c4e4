"""Strict JSON parsing, and JSON edits that preserve the rest of the source text."""

import json
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    xxhash64,
)

from ardoise.functions.python import make_arrow_udf
from ardoise.schemas import ddl

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_SEPARATORS = re.compile(r"[\s,:]*")


def with_json_fields(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add `is_object`, true if `body` is exactly one well-formed JSON object, and that object's `fields` as columns.

    On its own, `from_json` returns partial results for a truncated document and ignores trailing content after
    a complete one. To detect both, the body is wrapped in an array, followed by a sentinel holding the body's
    hash. The sentinel only parses as the second element if the body is exactly one complete value.
    """
    body_hash = xxhash64("body").cast("string")
    wrapped_body = concat(
        lit('{"_pair": ['), "body", lit(', {"_seal": "'), body_hash, lit('"}]}')
    )

    def parse_body(field_types: Mapping[str, str]) -> Column:
        schema = f"_pair array<struct<{ddl({**field_types, '_seal': 'string'})}>>, _faulty string"
        return from_json(
            wrapped_body,
            schema,
            {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_faulty"},
        )

    # Both type mismatches and syntax errors mark a record as corrupt. Reparsing with no fields fails only on syntax errors.
    is_well_formed = col("_faulty").isNull() | parse_body({})["_pair"].isNotNull()
    is_object = (
        get("_pair", 1)["_seal"].eqNullSafe(body_hash)
        & get("_pair", 0).isNotNull()
        & is_well_formed
    )
    # The generator blocks predicate pushdown, which avoids reparsing the body for every downstream filter.
    return (
        df.select("*", inline(array(parse_body(fields))))
        .withColumn("is_object", is_object)
        .selectExpr(
            *df.columns,
            "is_object",
            *(f"get(_pair, 0).`{name}` AS `{name}`" for name in fields),
        )
    )


def remove_array_elements(
    body: Column | str, field: str, positions: Column | str
) -> Column:
    """Remove the elements at the 1-based `positions` from a top-level array field of a JSON object.

    The text is spliced rather than reserialised, so all other values keep their exact numeric precision.
    """

    def remove_elements(bodies: pa.Array, positions: pa.Array) -> pa.Array:
        pairs = zip(bodies.to_pylist(), positions.to_pylist())
        return pa.array(
            [
                (
                    _remove_elements_from_text(text, field, set(indices))
                    if indices
                    else text
                )
                for text, indices in pairs
            ],
            pa.string(),
        )

    return make_arrow_udf(remove_elements, "string")(body, positions)


def _iter_member_spans(text: str, open_offset: int) -> Iterator[slice]:
    """Yield a slice for each element of the array, or each key and value of the object, starting at `open_offset`."""
    decoder = json.JSONDecoder(parse_int=str)
    end = open_offset + 1
    while text[start := _SEPARATORS.match(text, end).end()] not in "]}":
        end = decoder.raw_decode(text, start)[1]
        yield slice(start, end)


def _remove_elements_from_text(text: str, field: str, positions: set[int]) -> str:
    member_spans = list(_iter_member_spans(text, text.index("{")))
    value_spans = {
        json.loads(text[key_span]): value_span
        for key_span, value_span in zip(member_spans[::2], member_spans[1::2])
    }
    array_span = value_spans.get(field)
    if array_span is None or text[array_span.start] != "[":
        return text
    remaining_elements = (
        text[span]
        for position, span in enumerate(_iter_member_spans(text, array_span.start), 1)
        if position not in positions
    )
    return f"{text[: array_span.start]}[{', '.join(remaining_elements)}]{text[array_span.stop :]}"
