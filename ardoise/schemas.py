"""Explicit schemas for all inputs, stored tables and raw documents. Schema inference is never used."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def ddl(columns: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their Spark types, constraints and storage layout.

    `natural_key` lists the columns that identify a record. With `generated_id`, the first column is a surrogate
    key assigned by the storage layer. `bounds` holds maximum lengths in code points. `sections` maps partition
    columns to the SQL expressions that compute them, and `sort_by` sets the sort order within each file.
    """

    name: str
    columns: Mapping[str, str]
    natural_key: tuple[str, ...] = ()
    generated_id: bool = False
    bounds: Mapping[str, int] = field(default_factory=dict)
    format: str = "parquet"
    sections: Mapping[str, str] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()

    @property
    def id(self) -> str:
        """The first column, which is the primary key of the directory's tables."""
        return next(iter(self.columns))

    @property
    def values(self) -> list[str]:
        """All column names except the first."""
        return list(self.columns)[1:]

    @property
    def ddl(self) -> str:
        return ddl(self.columns)

    def is_placed_by(self, columns: Iterable[str]) -> bool:
        """Return whether `columns` alone determine a row's partition."""
        referenced_columns = self.columns.keys() & re.findall(
            r"\w+", " ".join(self.sections.values())
        )
        return bool(referenced_columns) and referenced_columns <= set(columns)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, built so the optimizer can eliminate joins against it."""
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in self.columns.items()
        )
        return spark.sql(f"SELECT {null_columns} FROM VALUES (0) LIMIT 0")


def hash_buckets(column: str, num_buckets: int = 32) -> dict[str, str]:
    """Return a partition spec that buckets rows by the hash of `column`."""
    return {"bucket": f"pmod(xxhash64({column}), {num_buckets})"}


# Partition by id range, so an establishment's rows share one partition and a load's new establishments span only a few.
ESTABLISHMENT_LAYOUT = {
    "sections": {"bucket": "pmod(id_etab DIV 65536, 1024)"},
    "sort_by": ("id_etab",),
}
INGEST_DATE_PARTITIONING = {"ingest_date": "ingest_date"}

# Folder names of the raw zone's two sources.
LISTING_SOURCE = "page_jaune"
PLACE_SOURCE = "API_google"
SOURCES = (LISTING_SOURCE, PLACE_SOURCE)

# Maps each amenity flag column to its source field in a place document.
FLAG_FIELDS = {
    "allows_dogs": "allowsDogs",
    "delivery": "delivery",
    "good_for_children": "goodForChildren",
    "good_for_groups": "goodForGroups",
    "good_for_watching_sports": "goodForWatchingSports",
    "outdoor_seating": "outdoorSeating",
    "reservable": "reservable",
    "restroom": "restroom",
    "serves_vegetarian_food": "servesVegetarianFood",
    "serves_brunch": "servesBrunch",
    "serves_breakfast": "servesBreakfast",
    "serves_dinner": "servesDinner",
    "serves_lunch": "servesLunch",
}
FLAGS = tuple(FLAG_FIELDS)
TIME_FIELDS = (
    "open_day",
    "open_hour",
    "open_minute",
    "close_day",
    "close_hour",
    "close_minute",
)

ETAB = Table(
    "etab",
    {
        "id_etab": "bigint",
        "nom": "string",
        "international_phone_number": "string",
        "adresse": "string",
        "description": "string",
        "website_uri": "string",
        "latitude": "double",
        "longitude": "double",
        "rating": "double",
        "price_level": "string",
        "start_price": "double",
        "end_price": "double",
        "editorial_summary_text": "string",
        "google_place_id": "string",
    },
    natural_key=("google_place_id",),
    generated_id=True,
    bounds={
        "nom": 255,
        "international_phone_number": 30,
        "price_level": 30,
        "google_place_id": 255,
    },
    **ESTABLISHMENT_LAYOUT,
)
OPTIONS = Table(
    "etab_options",
    {"id_etab": "bigint", **dict.fromkeys(FLAGS, "boolean")},
    natural_key=("id_etab",),
    **ESTABLISHMENT_LAYOUT,
)
REVIEWS = Table(
    "reviews",
    {
        "id_review": "bigint",
        "id_etab": "bigint",
        "original_language_code": "string",
        "original_text": "string",
        "publish_time": "string",
        "rating": "double",
        "relative_publish_time_description": "string",
        "author": "string",
    },
    natural_key=("id_etab", "author", "publish_time"),
    generated_id=True,
    bounds={
        "original_language_code": 10,
        "publish_time": 50,
        "relative_publish_time_description": 100,
        "author": 255,
    },
    **ESTABLISHMENT_LAYOUT,
)
PERIODS = Table(
    "opening_period",
    {"id_period": "bigint", "id_etab": "bigint", **dict.fromkeys(TIME_FIELDS, "int")},
    natural_key=("id_etab", *TIME_FIELDS),
    generated_id=True,
    **ESTABLISHMENT_LAYOUT,
)
TOMBSTONE = Table(
    "tombstone",
    {"review_key": "string", "created_at": "timestamp_ntz"},
    natural_key=("review_key",),
    sections={"month": "trunc(date(created_at), 'month')"},
)

CHILD_TABLES = (OPTIONS, REVIEWS, PERIODS)
LOADED_TABLES = (ETAB, *CHILD_TABLES)
DIRECTORY_TABLES = (*LOADED_TABLES, TOMBSTONE)

RESULT_PAGES = Table(
    "result_pages",
    {
        "page_id": "bigint",
        "activity": "string",
        "area": "string",
        "page_no": "int",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
)
_REQUEST_COLUMNS = {
    "call_id": "bigint",
    "account": "string",
    "requested_at": "timestamp_ntz",
}
PLACE_SEARCHES = Table(
    "place_searches",
    {
        **_REQUEST_COLUMNS,
        "search_text": "string",
        "http_status": "int",
        "candidates": "array<string>",
    },
)
PLACE_DETAILS = Table(
    "place_details",
    {**_REQUEST_COLUMNS, "place_id": "string", "http_status": "int", "body": "string"},
)
QUOTA_COUNTERS = Table(
    "quota_counters",
    {"account": "string", "requests_sent": "int", "last_reset": "timestamp_ntz"},
)
_FILE_COLUMNS = {"file_path": "string", "landed_at": "timestamp_ntz", "body": "string"}
LISTING_FILES = Table("listing_files", _FILE_COLUMNS)
PLACE_FILES = Table("place_files", _FILE_COLUMNS)
SERVICE_CALLS = Table(
    "service_calls",
    {
        "call_id": "bigint",
        "received_at": "timestamp_ntz",
        "route": "string",
        "id_etab": "bigint",
        "page_skip": "int",
        "page_limit": "int",
        "author": "string",
        "review_text": "string",
    },
)
SEARCH_CALLS = Table(
    "search_calls",
    {"call_id": "bigint", "received_at": "timestamp_ntz", "query_text": "string"},
)

INPUT_TABLES = (
    RESULT_PAGES,
    PLACE_SEARCHES,
    PLACE_DETAILS,
    QUOTA_COUNTERS,
    LISTING_FILES,
    PLACE_FILES,
    SERVICE_CALLS,
    SEARCH_CALLS,
)

# Fields parsed from the raw zone's JSON documents. Other fields stay in the raw files and are ignored on read.
LISTING_FIELDS = {
    "nom": "string",
    "adresse": "string",
    "tel": "array<string>",
    "description": "string",
}
_TIME_POINT_TYPE = "struct<day: bigint, hour: bigint, minute: bigint>"
PLACE_FIELDS = {
    "name": "string",
    "internationalPhoneNumber": "string",
    "formattedAddress": "string",
    "websiteUri": "string",
    "location": "struct<latitude: double, longitude: double>",
    "rating": "double",
    "priceLevel": "string",
    "priceRange": "struct<startPrice: struct<units: string>, endPrice: struct<units: string>>",
    "editorialSummary": "struct<text: string>",
    "displayName": "struct<text: string>",
    **dict.fromkeys(FLAG_FIELDS.values(), "boolean"),
    "reviews": (
        "array<struct<originalText: struct<languageCode: string, text: string>, publishTime: string,"
        " rating: double, relativePublishTimeDescription: string,"
        " authorAttribution: struct<displayName: string>>>"
    ),
    "regularOpeningHours": f"struct<periods: array<struct<open: {_TIME_POINT_TYPE}, close: {_TIME_POINT_TYPE}>>>",
}
DECLARED_FIELDS = {LISTING_SOURCE: LISTING_FIELDS, PLACE_SOURCE: PLACE_FIELDS}
REQUIRED_FIELDS = {LISTING_SOURCE: ("nom", "adresse"), PLACE_SOURCE: ("name",)}
