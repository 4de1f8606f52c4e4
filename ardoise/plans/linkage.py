"""Link ingested listings to stored establishments and to each other without using provider quota."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, explode_outer, lit, struct

from ardoise.functions.canonical import canonical
from ardoise.functions.text import area, digits, extract_phone_digits, plain_name
from ardoise.operators.graph import connected_components
from ardoise.operators.joins import lookup
from ardoise.operators.matching import find_substring_matches
from ardoise.operators.similarity import join_similar_texts
from ardoise.plans.acquisition import with_search_text
from ardoise.session import run_concurrently
from ardoise.sources.documents import newest, read_listings, read_snapshots
from ardoise.sources.scratch import materialize

# A phone number shared by more listings than this is treated as a switchboard or booking line and creates no links.
MAX_KEYS_PER_PHONE = 10


def get_latest_listings(listing_files: DataFrame) -> DataFrame:
    """Return the name, address and phone numbers of the latest listing for each file key."""
    return newest(read_listings(listing_files, ["tel"]), "file_key").select(
        "file_key", "nom", "adresse", "tel"
    )


def link_to_store(listings: DataFrame, etab: DataFrame) -> DataFrame:
    """Match listings by phone in any area, falling back to a two-way substring match on name in the same area.

    Returns the match rule, the number of matched establishments and their lowest id. Establishments are
    pre-aggregated by phone and by name, so a chain's many branches enter the joins as a single row.
    """
    name_cols = [area("adresse").alias("area"), plain_name("nom").alias("text")]
    etab_aggs = [count("*").alias("n"), F.min("id_etab").alias("id")]
    match_stats = struct(F.sum("n").alias("n_matches"), F.min("id").alias("id_etab"))
    listings, stored_names = run_concurrently(
        etab.sparkSession,
        [
            lambda: materialize(
                listings.select(
                    "file_key", *name_cols, extract_phone_digits("tel").alias("phones")
                )
            ),
            lambda: materialize(etab.groupBy(*name_cols).agg(*etab_aggs).dropna()),
        ],
    )
    phones = listings.select("file_key", explode("phones").alias("phone"))
    stored_phones = etab.groupBy(
        digits("international_phone_number").alias("phone")
    ).agg(*etab_aggs)
    phone_matches = (
        lookup(phones, stored_phones, "phone")
        .groupBy("file_key")
        .agg(match_stats.alias("by_phone"))
    )
    listings = materialize(
        listings.join(phone_matches, "file_key", "left").drop("phones")
    )

    unmatched = listings.where("by_phone IS NULL AND area IS NOT NULL")
    listing_in_stored = find_substring_matches(
        unmatched, stored_names, "area"
    ).selectExpr("area", "needle AS listed", "haystack AS text")
    stored_in_listing = find_substring_matches(
        stored_names, unmatched, "area"
    ).selectExpr("area", "haystack AS listed", "needle AS text")
    name_matches = (
        lookup(
            listing_in_stored.union(stored_in_listing.where("listed != text")),
            stored_names,
            ["area", "text"],
        )
        .groupBy("area", col("listed").alias("text"))
        .agg(match_stats.alias("by_name"))
    )
    return lookup(listings, name_matches, ["area", "text"], "left").selectExpr(
        "file_key",
        "nvl2(by_phone, 'phone', nvl2(by_name, 'name', 'none')) AS match_rule",
        "coalesce(by_phone.n_matches, by_name.n_matches, 0) AS n_matches",
        "coalesce(by_phone.id_etab, by_name.id_etab) AS id_etab",
    )


def fuzzy_match_listings(
    listings: DataFrame, etab: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Return the listing-establishment pairs whose trigram similarity on name and address meets `threshold`."""

    def normalize_text(df: DataFrame, key: str) -> DataFrame:
        return materialize(
            with_search_text(df).select(key, canonical("search_text").alias("text"))
        )

    join_inputs = run_concurrently(
        etab.sparkSession,
        [
            lambda: normalize_text(listings, "file_key"),
            lambda: normalize_text(etab, "id_etab"),
        ],
    )
    return join_similar_texts(*join_inputs, threshold).select(
        "file_key", "id_etab", "similarity"
    )


def find_listing_networks(
    listing_files: DataFrame, place_files: DataFrame
) -> DataFrame:
    """Group file keys into connected components by shared place or phone, each identified by its lowest key."""
    phones = read_listings(listing_files, ["tel"]).select(
        "file_key",
        lit(False).alias("is_place"),
        explode_outer(extract_phone_digits("tel")).alias("value"),
    )
    places = read_snapshots(place_files, ()).select(
        "file_key", lit(True), "google_place_id"
    )
    identifiers = materialize(phones.union(places).distinct())

    # Link all keys that share a place or phone to the group's lowest key, to avoid generating every pair.
    groups = (
        identifiers.dropna()
        .groupBy("is_place", "value")
        .agg(F.min("file_key").alias("first"), count("*").alias("n"))
    )
    linkable_groups = groups.where(f"n > 1 AND (is_place OR n <= {MAX_KEYS_PER_PHONE})")
    components = connected_components(
        lookup(identifiers, linkable_groups, ["is_place", "value"]).select(
            "file_key", "first"
        )
    )

    # A place belongs to exactly one network, so count it once, under its lowest key.
    place_counts = groups.where("is_place").selectExpr("first AS node", "1 AS n_places")
    members = (
        identifiers.selectExpr("file_key AS node", "0 AS n_places")
        .union(place_counts)
        .groupBy("node")
        .agg(F.sum("n_places").alias("own_places"))
        .join(components, "node", "left")
        .selectExpr(
            "node AS file_key", "coalesce(root, node) AS network_key", "own_places"
        )
    )
    network_sizes = members.groupBy("network_key").agg(
        count("*").alias("n_keys"), F.sum("own_places").alias("n_places")
    )
    return lookup(members, network_sizes, "network_key").select(
        "file_key", "network_key", "n_keys", "n_places"
    )
