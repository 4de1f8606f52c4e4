"""Raw zone maintenance: inventory, validation, schema drift, coverage, compaction and scrubbing."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    lit,
    map_keys,
    octet_length,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from ardoise.functions.json_text import STRICT_JSON_OPTIONS, remove_array_elements
from ardoise.operators.joins import lookup
from ardoise.operators.rows import union_all
from ardoise.plans.erasure import keyed_erase_calls
from ardoise.plans.reviews import pseudonymize
from ardoise.schemas import (
    DECLARED_FIELDS,
    LISTING_SOURCE,
    PLACE_SOURCE,
    SOURCES,
    Table,
)
from ardoise.session import Counts, run_concurrently, log_metrics
from ardoise.sources.documents import (
    inspect_files,
    inspect_place_files,
    filter_loadable,
    read_listings,
    read_snapshots,
    rejected,
    with_file_key,
)
from ardoise.sources.raw_zone import RawZone
from ardoise.sources.store import Store

QUARANTINE = Table(
    "quarantine",
    {"source": "string", "file_path": "string", "reason": "string", "body": "string"},
)
# Per affected file, the positions of the removed reviews or the reason it couldn't be scrubbed.
SCRUB_LOG = Table(
    "scrub_log", {"file_path": "string", "reason": "string", "removed": "array<int>"}
)
COVERAGE = Table(
    "daily_coverage",
    {
        "ingest_date": "date",
        "n_snapshots": "bigint",
        "places": "binary",
        "review_keys": "binary",
    },
)

# 2^14 HyperLogLog registers give a standard error below 1% in about 8 kB.
SKETCH_BITS = 14


def inspect_zone(zone: RawZone, date_filter: Column | None = None) -> DataFrame:
    """Return the files of both sources with a rejection `reason`, which is null for loadable files."""
    columns = [
        "source",
        "file_path",
        "ingest_date",
        "file_key",
        "landed_at",
        "body",
        "reason",
    ]
    return union_all(
        inspect_files(zone.files(source, date_filter), source).select(*columns)
        for source in SOURCES
    )


def scan(zone: RawZone, source: str) -> DataFrame:
    """Log a source's total and skipped file counts and return its loadable files as typed rows. Writes no data."""
    files = zone.files(source)
    counts = inspect_files(files, source).agg(
        F.count("*").alias("files"), F.count("reason").alias("skipped")
    )
    log_metrics(f"scan {source}", counts.first().asDict())
    return read_snapshots(files) if source == PLACE_SOURCE else read_listings(files)


def build_inventory(zone: RawZone) -> DataFrame:
    """Count files, bytes, new keys and late-arriving files per source and date. Unrecognised paths have a null date."""
    files = union_all(with_file_key(zone.files(source), source) for source in SOURCES)
    group_keys = ["source", "ingest_date"]
    file_stats = files.groupBy(*group_keys).agg(
        F.count("*").alias("n_files"),
        F.sum(octet_length("body")).alias("n_bytes"),
        count_if(col("landed_at").cast("date") > col("ingest_date")).alias("n_late"),
    )
    first_dates = files.groupBy("source", "file_key").agg(
        F.min("ingest_date").alias("ingest_date")
    )
    new_key_counts = first_dates.groupBy(*group_keys).agg(
        F.count("*").alias("n_new_keys")
    )
    inventory = file_stats.join(new_key_counts, group_keys, "left").fillna(0)
    return inventory.select(*group_keys, "n_files", "n_bytes", "n_new_keys", "n_late")


def quarantine(zone: RawZone, store: Store) -> Counts:
    """Overwrite the quarantine table with each rejected file's body and reason. Return counts by source and reason."""
    written = store.replace(QUARANTINE, rejected(inspect_zone(zone)))
    reason_counts = sorted(written.rows.groupBy("source", "reason").count().collect())
    return log_metrics(
        "quarantine",
        {f"{source}/{reason}": count for source, reason, count in reason_counts},
    )


def detect_schema_drift(zone: RawZone) -> DataFrame:
    """Count the documents containing each top-level field per source and date, and flag fields the schema declares.

    A duplicate key within a document is counted once, using its first value.
    """
    members = col("members")
    fields = transform(
        array_distinct(map_keys(members)),
        lambda name: struct(name.alias("field"), members[name].isNull().alias("unset")),
    )
    field_counts = (
        filter_loadable(inspect_zone(zone))
        .withColumn(
            "members", from_json("body", "map<string, string>", STRICT_JSON_OPTIONS)
        )
        .select("source", "ingest_date", inline_outer(fields))
        .groupBy("source", "ingest_date", "field")
        .agg(F.count("*").alias("n_present"), count_if("unset").alias("n_null"))
    )
    declared_fields = [
        f"{source}/{field}"
        for source, names in DECLARED_FIELDS.items()
        for field in names
    ]
    return field_counts.withColumns(
        {
            # Every document has its source's required fields, so the highest field count is the document count.
            "n_documents": F.max("n_present").over(
                Window.partitionBy("source", "ingest_date")
            ),
            "declared": concat_ws("/", "source", "field").isin(declared_fields),
            "first_seen": F.min("ingest_date").over(
                Window.partitionBy("source", "field")
            ),
        }
    )


def compact(
    zone: RawZone, target_zone: RawZone, dates: Collection[date] | None = None
) -> Counts:
    """Compact the listings and snapshots of `dates` (default: all) into a few JSON Lines files per date."""
    date_filter = None if dates is None else col("ingest_date").isin(list(dates))
    files = union_all(zone.files(source, date_filter) for source in SOURCES)
    records = filter_loadable(inspect_zone(zone, date_filter))
    n_read, n_written = run_concurrently(
        zone.spark, [files.count, lambda: target_zone.rewrite_dates(records)]
    )
    return log_metrics(
        "compact",
        {"read": n_read, "written": n_written, "left_out": n_read - n_written},
    )


def scrub(
    place_files: DataFrame,
    tombstone: DataFrame,
    calls: DataFrame,
    target_zone: RawZone,
    secret: str,
) -> Counts:
    """Write all snapshots to `target_zone`, removing reviews that are tombstoned or have an erasure request.

    The documents and the log are committed in one transaction and the input is not modified, so an interrupted
    run loses no data.
    """
    requested_keys = keyed_erase_calls(calls, secret).select("review_key")
    erased_keys = (
        tombstone.select("review_key")
        .union(requested_keys)
        .distinct()
        .withColumn("erased", lit(True))
    )
    file_reviews = pseudonymize(
        inspect_place_files(place_files, ["reviews"]), secret
    ).select(
        "file_path",
        "reason",
        posexplode_outer("reviews.author").alias("index", "review_key"),
    )
    observation = Observation()
    scrub_log = (
        lookup(file_reviews, erased_keys, "review_key", "left")
        .where("erased OR reason IS NOT NULL")
        .groupBy("file_path", "reason")
        .agg(
            collect_list(when(col("reason").isNull(), col("index") + 1)).alias(
                "removed"
            )
        )
        .observe(
            observation,
            F.sum(size("removed")).alias("removed"),
            F.count("reason").alias("unscrubbed"),
        )
    )
    with target_zone.store.transaction():
        scrub_log = target_zone.store.replace(SCRUB_LOG, scrub_log).rows
        # Only the bodies that change are sent to Python.
        body_to_scrub = when(col("removed").isNotNull(), col("body"))
        snapshots = filter_loadable(
            with_file_key(place_files, PLACE_SOURCE).join(
                scrub_log, "file_path", "left"
            )
        )
        body = coalesce(
            remove_array_elements(body_to_scrub, "reviews", "removed"), "body"
        )
        n_written = target_zone.rewrite_dates(snapshots.withColumn("body", body))
    n_removed = observation.get["removed"]
    n_unscrubbed = observation.get["unscrubbed"]
    return log_metrics(
        "scrub",
        {
            "written": n_written,
            "reviews_removed": n_removed or 0,
            "unscrubbed": n_unscrubbed,
        },
    )


def scrub_zone(
    zone: RawZone,
    tombstone: DataFrame,
    calls: DataFrame,
    target_zone: RawZone,
    secret: str,
) -> Counts:
    """Run `scrub` on the snapshots and copy the listings, so that `target_zone` can replace `zone`."""
    with target_zone.store.transaction():
        counts = scrub(zone.files(PLACE_SOURCE), tombstone, calls, target_zone, secret)
        n_listings = target_zone.rewrite_dates(
            filter_loadable(inspect_files(zone.files(LISTING_SOURCE), LISTING_SOURCE))
        )
    return {**counts, "listings": n_listings}


def summarize_coverage(place_files: DataFrame, store: Store, secret: str) -> DataFrame:
    """Write each date's snapshot count and mergeable HyperLogLog sketches of its places and review keys."""
    snapshot_reviews = pseudonymize(
        read_snapshots(place_files, ["reviews"]), secret
    ).select(
        "ingest_date",
        "google_place_id",
        posexplode_outer("reviews.author").alias("index", "review_key"),
    )
    summaries = snapshot_reviews.groupBy("ingest_date").agg(
        count_if(expr("index IS NULL OR index = 0")).alias("n_snapshots"),
        # Hash the id first, because the sketch ignores empty strings.
        hll_sketch_agg(xxhash64("google_place_id"), SKETCH_BITS).alias("places"),
        hll_sketch_agg("review_key", SKETCH_BITS).alias("review_keys"),
    )
    return store.replace(COVERAGE, summaries).rows


def estimate_coverage_by_date(summaries: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative distinct counts of places and review keys."""
    # An unpartitioned window is safe here, since there is only one summary row per day.
    cumulative = Window.orderBy("ingest_date").rowsBetween(Window.unboundedPreceding, 0)
    sketches = ("places", "review_keys")
    return summaries.select(
        "ingest_date",
        "n_snapshots",
        *(hll_sketch_estimate(name).alias(name) for name in sketches),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(cumulative)).alias(
                f"{name}_so_far"
            )
            for name in sketches
        ),
    )


def coverage_between(
    summaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the distinct places and review keys in an inclusive date range, using only the daily summaries."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("places", "review_keys")
    )
    return summaries.where(col("ingest_date").between(start_date, end_date)).agg(
        *estimates
    )
