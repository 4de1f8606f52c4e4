"""Builders for small test tables. All businesses, people, phone numbers and reviews are fictitious."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ardoise.schemas import DIRECTORY_TABLES, INPUT_TABLES, TIME_FIELDS, Table

SECRET = "fixture-salt"
START = datetime(2025, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def day(day_number: float, **offset: float) -> datetime:
    """Return the timestamp for a day number plus an optional offset, where day 1 is 2025-01-01."""
    return START + timedelta(days=day_number - 1, **offset)


def to_arrow(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table, filling missing columns with nulls and missing IDs with 1-based row numbers."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(
        [{table.id: row_number, **row} for row_number, row in enumerate(rows, 1)],
        schema,
    )


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows), table.ddl)


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Append one Parquet file to each named table in `folder`. Any other missing tables are created empty."""
    for table in (*INPUT_TABLES, *DIRECTORY_TABLES):
        table_dir = folder / f"{table.name}.parquet"
        if table.name in rows or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(
                to_arrow(table, rows.get(table.name, [])), table_dir / file_name
            )
    return str(folder)


def item(
    name: str,
    address: str = "1 rue Haute 37000 Tours",
    *phones: str,
    description: str | None = None,
) -> str:
    phone_spans = "".join(f"<span>{phone}</span>" for phone in phones)
    description_html = (
        "" if description is None else f'<p class="bi-description">{description}</p>'
    )
    return (
        f'<li class="bi"><h3>{name}</h3><div class="bi-address">{address} <a>Voir le plan</a></div>'
        f'<div class="number-contact">{phone_spans}</div>{description_html}</li>'
    )


def results(*items: str, counter: str = "Page 1 / 1") -> str:
    return f'<span id="SEL-compteur">{counter}</span><section id="listResults"><ul>{"".join(items)}</ul></section>'


def page(
    html: str | None,
    day_number: float = 1,
    area: str = "37000",
    activity: str = "bar",
    page_no: int = 1,
) -> dict:
    return {
        "activity": activity,
        "area": area,
        "page_no": page_no,
        "fetched_at": day(day_number),
        "html": html,
    }


def review(
    author: str | None,
    text: str | None,
    time: str | None = "2024-05-01T10:00:00Z",
    stars=4,
) -> dict:
    return {
        "authorAttribution": {"displayName": author},
        "originalText": {"languageCode": "fr", "text": text},
        "publishTime": time,
        "rating": stars,
    }


def hours(*periods: tuple) -> dict:
    """Build a place document's opening hours from tuples of all six time fields or just the three opening fields."""
    units = ("day", "hour", "minute")
    period_bounds = ({"open": times[:3], "close": times[3:]} for times in periods)
    return {
        "periods": [
            {
                bound: dict(zip(units, values))
                for bound, values in period.items()
                if values
            }
            for period in period_bounds
        ]
    }


def make_place_json(place: str, label: str | None = None, **fields) -> str:
    name_fields = {"name": f"places/{place}", "displayName": {"text": label}}
    return json.dumps({**name_fields, **fields}, indent=2, ensure_ascii=False)


def make_raw_file(
    source: str, key: str, day_number: int, body: str | None, delay_hours: float = 0
) -> dict:
    path = f"raw/{source}/{day(day_number).date()}/{key}.json"
    return {
        "file_path": path,
        "landed_at": day(day_number, hours=delay_hours, microseconds=7),
        "body": body,
    }


def make_snapshot(
    key: str,
    day_number: int,
    place: str,
    label: str | None = None,
    delay_hours: float = 0,
    **fields,
) -> dict:
    return make_raw_file(
        "API_google",
        key,
        day_number,
        make_place_json(place, label, **fields),
        delay_hours,
    )


def listing(
    key: str,
    day_number: int,
    name: str | None = "Bar",
    address: str | None = "37000 Tours",
    **fields,
) -> dict:
    return make_raw_file(
        "page_jaune",
        key,
        day_number,
        json.dumps({"nom": name, "adresse": address, **fields}, indent=2),
    )


def period(id_etab: int | None, *times: int | None) -> dict:
    return {"id_etab": id_etab, **dict(zip(TIME_FIELDS, times))}


def make_api_call(route: str | None, day_number: float = 1, **fields) -> dict:
    return {"route": route, "received_at": day(day_number), **fields}


def make_erase_call(
    author: str | None, text: str | None, day_number: float = 1, **fields
) -> dict:
    return make_api_call("erase", day_number, author=author, review_text=text, **fields)


def search(
    text: str,
    candidates: list | None,
    requested_at: datetime = START,
    status: int | None = 200,
    account="a",
) -> dict:
    response = {"http_status": status, "candidates": candidates}
    return {
        "account": account,
        "requested_at": requested_at,
        "search_text": text,
        **response,
    }


def make_place_details(
    place: str,
    body: str | None,
    requested_at: datetime = START,
    status: int | None = 200,
    account="a",
) -> dict:
    return {
        "account": account,
        "requested_at": requested_at,
        "place_id": place,
        "http_status": status,
        "body": body,
    }
