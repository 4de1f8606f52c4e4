"""CLI command handlers. Each returns metrics or rows, and its docstring is used as the help text."""

import inspect
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ardoise.cli.context import NEW_SECRET, SEEDED_TABLES, Context, secret
from ardoise.learning import embeddings, matches, ratings, search_index, traits
from ardoise.plans import (
    duplicates,
    erasure,
    history,
    integrity,
    maintenance,
    profiles,
    quota,
    raw_upkeep,
    serving,
)
from ardoise.plans.backfill import backfill
from ardoise.plans.database_erasure import erase_in_database
from ardoise.plans.database_export import export_store
from ardoise.plans.database_load import load_to_database
from ardoise.plans.key_rotation import rotate_keys
from ardoise.plans.linkage import get_latest_listings
from ardoise.plans.load import incremental_load
from ardoise.plans.raw_import import import_files
from ardoise.plans.refresh import STAGES, acquire, refresh_directory
from ardoise.queries import SECRET_ENV_VARS, discover_queries
from ardoise.schemas import (
    DIRECTORY_TABLES,
    ETAB,
    LISTING_FILES,
    LISTING_SOURCE,
    LOADED_TABLES,
    OPTIONS,
    PLACE_DETAILS,
    PLACE_FILES,
    PLACE_SEARCHES,
    PLACE_SOURCE,
    QUOTA_COUNTERS,
    RESULT_PAGES,
    REVIEWS,
    SEARCH_CALLS,
    SERVICE_CALLS,
    TOMBSTONE,
    Table,
)
from ardoise.session import Counts
from ardoise.sources.loose_files import LooseFiles
from ardoise.sources.raw_zone import RawZone
from ardoise.sources.store import Store, count_rows_by_partition
from ardoise.streaming.erasure import start_erasure_stream, track_live_ratings
from ardoise.streaming.landing import (
    land_listings,
    pair_landed_files,
    track_latest_places,
)
from ardoise.streaming.load import start_load_stream
from ardoise.streaming.usage import track_quota, track_traffic

Options = dict[str, dict]
COMMANDS: dict[str, tuple[Callable, Options]] = {}

RAW_OPTION = {"--raw": {"help": "the raw zone (default: HOME/raw)"}}
STORE_OPTION = {"--store": {"help": "the store (default: HOME/store)"}}
DATABASE_OPTION = {"--jdbc-url": {"help": "work on this database instead of the store"}}
OUTPUT_OPTION = {
    "--output": {
        "help": "write the rows to this new folder as Parquet, instead of showing the first"
    }
}
INTO_OPTION = {"into": {"help": "the folder of the raw zone to write"}}
STALE_OPTION = {
    "--stale": {
        "action": "store_true",
        "help": "redo only the establishments that have lost a review",
    }
}
INTERVAL_OPTION = {
    "--every": {
        "metavar": "INTERVAL",
        "help": 'keep running, with a batch every "1 minute" or so',
    }
}
DAY = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# Maps each model name to its learner and the function that builds its input examples.
MODELS = {
    "rating": (
        ratings.RATING_FILL,
        lambda at: ratings.build_establishment_examples(
            *_read_tables(at, ETAB, OPTIONS, REVIEWS)
        ),
    ),
    "stars": (
        ratings.REVIEW_STARS,
        lambda at: ratings.build_review_examples(*_read_tables(at, REVIEWS, TOMBSTONE)),
    ),
    "amenities": (
        traits.AMENITY_FILL,
        lambda at: traits.build_amenity_examples(*_read_tables(at, ETAB, OPTIONS)),
    ),
    "price-level": (
        traits.PRICE_LEVEL,
        lambda at: traits.build_price_level_examples(*_read_tables(at, ETAB, OPTIONS)),
    ),
    "segments": (
        traits.CUISINE_SEGMENTS,
        lambda at: traits.build_segment_examples(at.store.read(ETAB)),
    ),
    "matches": (
        matches.MATCH_SCORES,
        lambda at: matches.build_candidate_examples(
            get_latest_listings(at.zone.files(LISTING_SOURCE)),
            at.inputs[PLACE_SEARCHES],
            at.store.read(ETAB),
        ),
    ),
}
STREAMS = (
    "listings",
    "places",
    "pairs",
    "load",
    "erase",
    "ratings",
    "quota",
    "traffic",
)


def command(name: str, *option_groups: Options) -> Callable[[Callable], Callable]:
    def register(handler: Callable) -> Callable:
        COMMANDS[name] = handler, {
            flag: settings
            for group in option_groups
            for flag, settings in group.items()
        }
        return handler

    return register


@command(
    "query",
    {"name": {"choices": list(discover_queries()), "metavar": "name"}},
    OUTPUT_OPTION,
)
def run_query(at: Context, name: str) -> DataFrame:
    """Run a report, or dry-run a job on a copy of the store. Tables in the home folder are not modified."""
    query = discover_queries()[name]
    secret_params = SECRET_ENV_VARS.keys() & inspect.signature(query).parameters
    secrets = {param: secret(SECRET_ENV_VARS[param]) for param in secret_params}
    return query(at.spark, at.inputs.folder, **secrets)


@command(
    "init",
    STORE_OPTION,
    {"--jdbc-url": {"help": "copy the five tables from this database instead"}},
)
def init_store(at: Context, jdbc_url: str | None) -> Counts:
    """Create missing store tables, seeding them from the home folder's Parquet tables where available."""
    store = Store(at.spark, at.store_root)
    missing_tables = [table for table in SEEDED_TABLES if not store.has(table)]
    seed_dfs = {
        table: at.inputs.parquet(table)
        for table in missing_tables
        if at.inputs.has_parquet(table)
    }
    if jdbc_url:
        seed_dfs |= {
            table: at.database(jdbc_url).read(table)
            for table in missing_tables
            if table in DIRECTORY_TABLES
        }
    with store.transaction():
        store.create(*missing_tables)
        return maintenance.replace_together(store, seed_dfs)


@command(
    "refresh",
    RAW_OPTION,
    STORE_OPTION,
    {"--stage": {"action": "append", "choices": STAGES, "help": "run only this stage"}},
)
def refresh_all(at: Context, stage: list[str] | None) -> dict[str, Counts]:
    """Run the full pipeline: acquire, load, erase and clean."""
    return refresh_directory(at.inputs, at.zone, at.store, secret(), stage or STAGES)


@command("acquire", RAW_OPTION)
def acquire_pages(at: Context) -> Counts:
    """Parse result pages into listings, link each to a validated place, and land both in the raw zone."""
    return acquire(at.inputs, at.zone).counts


@command(
    "import",
    {"address": {"help": "the folder that holds <source>/<date>/<file key>.json"}},
    RAW_OPTION,
)
def import_zone(at: Context, address: str) -> dict[str, Counts]:
    """Import individual JSON files that are missing from the raw zone, from any storage that Spark can read."""
    return import_files(LooseFiles(at.spark, address), at.zone)


@command("load", RAW_OPTION, STORE_OPTION, DATABASE_OPTION)
def load_zone(at: Context, jdbc_url: str | None) -> Counts:
    """Incrementally load establishments, amenities, reviews and opening hours from the raw zone."""
    secret_key = secret()
    if jdbc_url:
        return load_to_database(at.zone, at.database(jdbc_url), secret_key).counts
    return incremental_load(at.zone, at.store, secret_key).counts


@command("export", {"jdbc_url": {"help": "the database to write"}}, STORE_OPTION)
def export(at: Context, jdbc_url: str) -> Counts:
    """Export the store to a SQL database, preserving ids and quarantining rows that the database would reject."""
    return export_store(at.store, at.database(jdbc_url))


@command(
    "backfill",
    RAW_OPTION,
    STORE_OPTION,
    {"--first": {**DAY, "default": date.min}, "--last": {**DAY, "default": date.max}},
)
def backfill_dates(at: Context, first: date, last: date) -> dict[str, Counts]:
    """Replay the raw zone as daily loads, resuming after the completed dates."""
    return backfill(at.zone, at.store, secret(), first, last)


@command("erase", STORE_OPTION, DATABASE_OPTION)
def erase_requested(at: Context, jdbc_url: str | None) -> Counts:
    """Tombstone the review keys from erasure requests and delete the matching reviews."""
    if jdbc_url:
        return erase_in_database(
            at.inputs[SERVICE_CALLS], at.database(jdbc_url), secret()
        ).counts
    return erasure.erase_reviews(at.inputs[SERVICE_CALLS], at.store, secret()).counts


@command("clean", STORE_OPTION)
def clean(at: Context) -> Counts:
    """Fill missing ratings with the mean and unknown amenities with false."""
    return maintenance.clean_store(at.store)


@command(
    "list",
    STORE_OPTION,
    OUTPUT_OPTION,
    {"--skip": {"type": int, "default": 0}, "--limit": {"type": int, "default": 100}},
)
def list_page(at: Context, skip: int, limit: int) -> DataFrame:
    """Show one page of establishments."""
    return serving.paginate(at.store.read(ETAB), skip, limit)


@command(
    "show",
    {"what": {"choices": serving.ROUTES_BY_ID}, "id_etab": {"type": int}},
    STORE_OPTION,
    OUTPUT_OPTION,
)
def show_establishment(at: Context, what: str, id_etab: int) -> DataFrame:
    """Show an establishment's details (including amenities), opening hours or reviews."""
    partitions = count_rows_by_partition(
        ETAB, at.spark.range(1).select(lit(id_etab).alias("id_etab"))
    )
    table_dfs = (at.store.read(table, partitions) for table in LOADED_TABLES)
    etab_df, options_df, reviews_df, periods_df = (
        serving.filter_by_establishment(df, id_etab) for df in table_dfs
    )
    if what == "detail" and etab_df.isEmpty():
        raise SystemExit(f"ardoise: establishment {id_etab} not found")
    return {
        "detail": serving.with_options(etab_df, options_df),
        "hours": periods_df,
        "reviews": reviews_df,
    }[what]


@command("check", STORE_OPTION, OUTPUT_OPTION)
def check(at: Context) -> DataFrame:
    """Count the rows that violate each key or length constraint, and write their keys to the store."""
    return integrity.check_constraints(at.store)


@command("repair", STORE_OPTION, OUTPUT_OPTION)
def repair(at: Context) -> DataFrame:
    """Remove establishments without a place id, orphaned rows and duplicates."""
    return integrity.repair_store(at.store)


@command("merge-duplicates", STORE_OPTION, OUTPUT_OPTION)
def merge(at: Context) -> DataFrame:
    """Merge duplicate establishments and list the remapped ids."""
    return duplicates.merge_duplicates(at.store).where("old_id != id_etab")


@command("delete-closed", RAW_OPTION, STORE_OPTION)
def delete_closed(at: Context) -> Counts:
    """Delete permanently closed establishments and their child rows."""
    return maintenance.delete_closed(at.store, at.zone.files(PLACE_SOURCE))


@command("upsert", RAW_OPTION, STORE_OPTION, OUTPUT_OPTION)
def upsert(at: Context) -> DataFrame:
    """Upsert establishments from their latest snapshots and list the updated and inserted rows."""
    return maintenance.upsert_establishments(at.store, at.zone).where(
        "action != 'unchanged'"
    )


@command("replace-hours", RAW_OPTION, STORE_OPTION, OUTPUT_OPTION)
def replace_hours(at: Context) -> DataFrame:
    """Replace each place's opening hours with the latest ones and list the added and removed rows."""
    changes_df = maintenance.replace_opening_hours(
        at.store, at.zone.files(PLACE_SOURCE)
    )
    return changes_df.where("action IN ('added', 'removed')")


@command("compact-store", STORE_OPTION)
def compact_store(at: Context) -> Counts:
    """Compact the five directory tables by merging the folders created by small loads."""
    return maintenance.compact_store(at.store)


@command("superseded", STORE_OPTION)
def superseded(at: Context) -> list[str]:
    """List the paths no longer referenced by any table. Delete them to complete an erasure."""
    return at.store.superseded()


@command("rotate-keys", RAW_OPTION, STORE_OPTION, OUTPUT_OPTION)
def rotate(at: Context) -> DataFrame:
    """Rekey reviews and tombstones with the new secret, and list the keys that couldn't be recomputed."""
    plaintext_dfs = at.zone.files(PLACE_SOURCE), at.inputs[SERVICE_CALLS]
    return rotate_keys(at.store, *plaintext_dfs, secret(), secret(NEW_SECRET)).where(
        "new_key IS NULL"
    )


@command("quarantine", RAW_OPTION, STORE_OPTION)
def quarantine(at: Context) -> Counts:
    """Copy raw files that can't be loaded to quarantine in the store, with the rejection reason."""
    return raw_upkeep.quarantine(at.zone, at.store)


@command(
    "compact-raw",
    INTO_OPTION,
    RAW_OPTION,
    {"--date": {**DAY, "action": "append", "dest": "dates", "help": "only this date"}},
)
def compact_raw(at: Context, into: str, dates: list[date] | None) -> Counts:
    """Compact the raw zone into a few JSON Lines files per source and date."""
    return raw_upkeep.compact(at.zone, RawZone(at.spark, into), dates)


@command("scrub", INTO_OPTION, RAW_OPTION, STORE_OPTION)
def scrub(at: Context, into: str) -> Counts:
    """Rewrite the raw zone without the erased reviews, keeping all listings."""
    erasure_dfs = at.store.read(TOMBSTONE), at.inputs[SERVICE_CALLS]
    return raw_upkeep.scrub_zone(
        at.zone, *erasure_dfs, RawZone(at.spark, into), secret()
    )


@command("history", RAW_OPTION, STORE_OPTION)
def write_history(at: Context) -> Counts:
    """Write the change history of each place's name, phone, rating and price level."""
    history_df = history.build_place_history(at.zone.files(PLACE_SOURCE))
    return maintenance.replace_together(at.store, {history.PLACE_HISTORY: history_df})


@command("coverage", RAW_OPTION, STORE_OPTION, OUTPUT_OPTION)
def coverage(at: Context) -> DataFrame:
    """Write cardinality sketches for each date and estimate its distinct place and review counts."""
    return raw_upkeep.estimate_coverage_by_date(
        raw_upkeep.summarize_coverage(at.zone.files(PLACE_SOURCE), at.store, secret())
    )


@command("coverage-between", {"first": DAY, "last": DAY}, STORE_OPTION, OUTPUT_OPTION)
def coverage_between(at: Context, first: date, last: date) -> DataFrame:
    """Estimate distinct place and review counts for a date range using only the saved sketches."""
    return raw_upkeep.coverage_between(at.store.read(raw_upkeep.COVERAGE), first, last)


@command("quota", STORE_OPTION, OUTPUT_OPTION)
def account_quota(at: Context) -> DataFrame:
    """Allow or deny unprocessed provider requests and update the quota counters."""
    requests_df = quota.union_provider_requests(
        at.inputs[PLACE_SEARCHES], at.inputs[PLACE_DETAILS]
    )
    return quota.apply_quota(requests_df, at.store)


@command("profiles", STORE_OPTION, STALE_OPTION)
def write_profiles(at: Context, stale: bool) -> Counts:
    """Build a word count profile for each establishment."""
    return {
        "rows": (profiles.refresh_profiles if stale else profiles.build_profiles)(
            at.store
        ).count()
    }


@command("embed", STORE_OPTION, STALE_OPTION)
def embed(at: Context, stale: bool) -> Counts:
    """Compute an embedding for each establishment."""
    return {
        "rows": (embeddings.refresh_vectors if stale else embeddings.build_vectors)(
            at.store
        ).count()
    }


@command(
    "search",
    {"text": {}, "--limit": {"type": int, "default": 10}},
    STORE_OPTION,
    OUTPUT_OPTION,
)
def search(at: Context, text: str, limit: int) -> DataFrame:
    """Run a semantic search over the stored establishment embeddings."""
    return embeddings.search(at.store, text, limit)


@command("index", STORE_OPTION)
def index(at: Context) -> Counts:
    """Build the full-text index of establishments used by `answer-searches`."""
    return search_index.build_index(at.store)


@command("answer-searches", STORE_OPTION, OUTPUT_OPTION)
def answer_searches(at: Context) -> DataFrame:
    """Return the top ten establishments for each search request, using the saved index."""
    return search_index.answer_searches(at.inputs[SEARCH_CALLS], at.store)


@command("train", {"model": {"choices": list(MODELS)}}, RAW_OPTION, STORE_OPTION)
def train(at: Context, model: str) -> dict:
    """Fit a model, save it in the store, and report its holdout metrics."""
    learner, build_examples = MODELS[model]
    learner.train(build_examples(at), at.store)
    return learner.saved_quality(at.store)


@command(
    "score",
    {"model": {"choices": list(MODELS)}},
    RAW_OPTION,
    STORE_OPTION,
    OUTPUT_OPTION,
)
def score(at: Context, model: str) -> DataFrame:
    """Score all rows with the saved model, without retraining."""
    learner, build_examples = MODELS[model]
    return learner.score(build_examples(at), at.store)


@command("stream", {"name": {"choices": STREAMS}}, STORE_OPTION, INTERVAL_OPTION)
def stream(at: Context, name: str, every: str | None) -> Counts:
    """Stream new files from the input tables. By default, stop once all available files are processed."""
    read_stream, store = at.inputs.stream, at.store
    match name:
        case "listings":
            query = land_listings(read_stream(RESULT_PAGES), store, every)
        case "places":
            query = track_latest_places(read_stream(PLACE_FILES), store, every)
        case "pairs":
            query = pair_landed_files(
                read_stream(LISTING_FILES),
                read_stream(PLACE_FILES),
                store,
                interval=every,
            )
        case "load":
            query = start_load_stream(
                read_stream(PLACE_FILES),
                at.zone.files(LISTING_SOURCE),
                store,
                secret(),
                every,
            )
        case "erase":
            query = start_erasure_stream(
                read_stream(SERVICE_CALLS), store, secret(), every
            )
        case "ratings":
            query = track_live_ratings(
                read_stream(PLACE_FILES),
                read_stream(SERVICE_CALLS),
                store,
                secret(),
                every,
            )
        case "quota":
            counters_df = at.inputs.parquet(QUOTA_COUNTERS)
            query = track_quota(
                read_stream(PLACE_SEARCHES),
                read_stream(PLACE_DETAILS),
                counters_df,
                store,
                interval=every,
            )
        case _:
            query = track_traffic(
                read_stream(SERVICE_CALLS), at.inputs[ETAB], store, every
            )
    query.awaitTermination()
    return {
        "store_version": store.version,
        **(erasure.old_copies(store) if name == "erase" else {}),
    }


def _read_tables(at: Context, *tables: Table) -> list[DataFrame]:
    return [at.store.read(table) for table in tables]
