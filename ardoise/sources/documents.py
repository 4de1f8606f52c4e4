"""Parse and validate raw files into typed records.

A file is a row of `file_path`, `landed_at` and `body`. It is a valid *listing* or place *snapshot* if its path
is `raw/<source>/<date>/<file key>.json` and its body is a single JSON object with the source's required fields.
All functions also support streaming DataFrames.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat_ws,
    desc,
    left,
    length,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from ardoise.functions.json_text import with_json_fields
from ardoise.functions.text import DATE_PATTERN, is_blank
from ardoise.operators.rows import keep_first
from ardoise.schemas import (
    FLAG_FIELDS,
    LISTING_FIELDS,
    LISTING_SOURCE,
    PLACE_FIELDS,
    PLACE_SOURCE,
    REQUIRED_FIELDS,
    TIME_FIELDS,
)

# Maps each snapshot column to its field path in a place document.
ESTABLISHMENT_COLUMNS = {
    "nom": "displayName.text",
    "international_phone_number": "internationalPhoneNumber",
    "adresse": "formattedAddress",
    "website_uri": "websiteUri",
    "latitude": "location.latitude",
    "longitude": "location.longitude",
    "rating": "rating",
    "price_level": "priceLevel",
    "start_units": "priceRange.startPrice.units",
    "end_units": "priceRange.endPrice.units",
    "editorial_summary_text": "editorialSummary.text",
}
SNAPSHOT_COLUMNS = {
    **ESTABLISHMENT_COLUMNS,
    **FLAG_FIELDS,
    "reviews": "reviews",
    "periods": "regularOpeningHours.periods",
}
# For the two array columns, maps each element field ("name type") to its source path.
_ARRAY_ELEMENT_FIELDS = {
    "reviews": {
        "language_code string": "originalText.languageCode",
        "text string": "originalText.text",
        "publish_time string": "publishTime",
        "rating double": "rating",
        "relative_time string": "relativePublishTimeDescription",
        "author_name string": "authorAttribution.displayName",
    },
    "periods": {f"{name} int": name.replace("_", ".") for name in TIME_FIELDS},
}


def canonical_path() -> Column:
    """Build a record's raw zone path from its `source`, `ingest_date` and `file_key` columns."""
    return F.expr(
        "'raw/' || source || '/' || string(ingest_date) || '/' || file_key || '.json'"
    )


def newest_first() -> list[Column]:
    """Return the record sort order: ingest date descending, then file key ascending."""
    return [desc("ingest_date"), asc("file_key")]


def newest(records: DataFrame, *keys: str) -> DataFrame:
    """Return the latest record for each combination of `keys`."""
    return keep_first(records, keys, newest_first())


def with_file_key(files: DataFrame, source: str) -> DataFrame:
    """Add `source`, plus `ingest_date` and `file_key` parsed from the path (both null if the path is invalid)."""
    # File keys are long, so apply the regex to the folder only.
    folder = substring_index("file_path", "/", 3)
    file_name = substring_index("file_path", "/", -1)
    has_valid_name = (
        (col("file_path") == concat_ws("/", folder, file_name))
        & file_name.endswith(".json")
        & (file_name != ".json")
    )
    ingest_date = when(
        has_valid_name,
        regexp_extract(folder, rf"\Araw/{source}/({DATE_PATTERN})\z", 1).try_cast(
            "date"
        ),
    )
    file_key = when(
        ingest_date.isNotNull(), left(file_name, length(file_name) - len(".json"))
    )
    return files.withColumns(
        {"source": lit(source), "ingest_date": ingest_date, "file_key": file_key}
    )


def inspect_files(
    files: DataFrame, source: str, fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each file's key, date and `fields`, and add a rejection `reason` that is null for valid files."""
    required = REQUIRED_FIELDS[source]
    parsed = with_json_fields(
        with_file_key(files, source),
        {**dict.fromkeys(required, "string"), **(fields or {})},
    )
    has_required_fields = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in required)
    )
    reason = (
        when(col("ingest_date").isNull(), "bad_path")
        .when(col("is_object"), when(~has_required_fields, "missing_field"))
        .when(is_blank("body"), "empty")
        .otherwise("not_an_object")
    )
    return parsed.withColumn("reason", reason).drop("is_object")


def inspect_listing_files(
    files: DataFrame, columns: Iterable[str] = LISTING_FIELDS
) -> DataFrame:
    """Run `inspect_files` on listings, extracting `nom`, `adresse` and any other requested `columns`."""
    return inspect_files(
        files, LISTING_SOURCE, {name: LISTING_FIELDS[name] for name in columns}
    )


def inspect_place_files(
    files: DataFrame,
    columns: Iterable[str] = SNAPSHOT_COLUMNS,
    undeclared: Iterable[str] = (),
) -> DataFrame:
    """`inspect_files` for places: `google_place_id`, the wanted `columns`, and `undeclared` fields as text.

    Only the parts of a document that these need are converted.
    """
    column_exprs = {name: SNAPSHOT_COLUMNS[name] for name in columns} | {
        name: name for name in undeclared
    }
    root_fields = dict.fromkeys(
        path.partition(".")[0] for path in column_exprs.values()
    )
    inspected = inspect_files(
        files,
        PLACE_SOURCE,
        {root: PLACE_FIELDS.get(root, "string") for root in root_fields},
    )
    for name in column_exprs.keys() & _ARRAY_ELEMENT_FIELDS:
        leaf_paths = ", ".join(
            f"{column_exprs[name]}.{leaf}"
            for leaf in _ARRAY_ELEMENT_FIELDS[name].values()
        )
        column_exprs[name] = (
            f"try_cast(arrays_zip({leaf_paths}) AS array<struct<{', '.join(_ARRAY_ELEMENT_FIELDS[name])}>>)"
        )
    return inspected.selectExpr(
        *files.columns,
        "source",
        "ingest_date",
        "file_key",
        "reason",
        "name AS google_place_id",
        *(f"{expr} AS {name}" for name, expr in column_exprs.items()),
    )


def filter_loadable(inspected: DataFrame) -> DataFrame:
    """Return the inspected files that are valid listings or snapshots."""
    return inspected.where("reason IS NULL").drop("reason")


def rejected(inspected: DataFrame) -> DataFrame:
    """Return the inspected files that failed validation."""
    return inspected.where("reason IS NOT NULL")


def read_listings(
    files: DataFrame, columns: Iterable[str] = LISTING_FIELDS
) -> DataFrame:
    """Return one row per valid listing across all ingest dates."""
    return filter_loadable(inspect_listing_files(files, columns)).drop("body")


def read_snapshots(
    files: DataFrame, columns: Iterable[str] = SNAPSHOT_COLUMNS
) -> DataFrame:
    """Return one row per valid snapshot across all ingest dates."""
    return filter_loadable(inspect_place_files(files, columns)).drop("body")
