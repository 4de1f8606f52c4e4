"""Detect and merge duplicate establishments in the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, expr

from ardoise.functions.text import digits
from ardoise.operators.graph import connected_components, hops_from_root
from ardoise.operators.joins import lookup
from ardoise.operators.rows import keep_first
from ardoise.plans.maintenance import replace_together
from ardoise.schemas import ETAB, OPTIONS, PERIODS, REVIEWS, Table
from ardoise.session import log_metrics
from ardoise.sources.scratch import materialize, scratch_scope
from ardoise.sources.store import Store

MERGED_IDS = Table("merged_ids", {"old_id": "bigint", "id_etab": "bigint"})

# A website or phone shared by more establishments than this is treated as a portal or booking line, and ignored.
MAX_ROWS_PER_CONTACT = 5


def find_shared_identifiers(etab: DataFrame) -> DataFrame:
    """Return one row per establishment (`node`) and shared place id, website or phone (`link`).

    `first` is the lowest id with that identifier. Linking each row to it connects the group without a pairwise join.
    """
    identifiers = etab.select(
        col("id_etab").alias("node"),
        col("google_place_id").alias("place"),
        col("website_uri").alias("website"),
        digits("international_phone_number").alias("phone"),
    )
    unpivoted = identifiers.unpivot("node", None, "kind", "value").where("value != ''")
    shared = (
        unpivoted.groupBy("kind", "value")
        .agg(F.min("node").alias("first"), count("*").alias("n"))
        .where(f"n > 1 AND (kind = 'place' OR n <= {MAX_ROWS_PER_CONTACT})")
    )
    return lookup(unpivoted, shared, ["kind", "value"]).select(
        "node", "first", concat("kind", "first").alias("link")
    )


def find_duplicate_groups(etab: DataFrame) -> DataFrame:
    """Return each establishment's duplicate group id (the lowest member id), group size and hop count to that id."""
    links = materialize(find_shared_identifiers(etab))
    components = connected_components(links.select("node", "first"))
    # The graph is bipartite (establishments and identifiers), so directly linked establishments are two hops apart.
    edges = links.join(components, "node", "left").selectExpr(
        "string(node)", "link", "string(coalesce(root, node))"
    )
    etab_nodes = hops_from_root(edges.toDF("a", "b", "root")).where("hops % 2 = 0")
    hops = etab_nodes.selectExpr(
        "try_cast(node AS bigint) AS node", "int(hops / 2) AS hops"
    )
    members = (
        etab.selectExpr("id_etab AS node")
        .join(components, "node", "left")
        .join(hops, "node", "left")
    )
    return (
        lookup(
            members.withColumn("root", coalesce("root", "node")),
            components.groupBy("root").count(),
            "root",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "node AS id_etab", "root AS group_id", "count + 1 AS group_size", "hops"
        )
    )


def merge_duplicates(store: Store) -> DataFrame:
    """Merge each duplicate group into its lowest id, reassign child rows, and return the old-to-new id mapping.

    Each column and flag takes the first non-null value in id order. Reviews and periods are then deduplicated
    by natural key, keeping the lowest id.
    """
    with scratch_scope():
        components = connected_components(
            find_shared_identifiers(store.read(ETAB)).select("node", "first")
        )

        def remap_ids(table: Table) -> DataFrame:
            df = lookup(
                store.read(table),
                components.withColumnRenamed("node", "id_etab"),
                "id_etab",
                "left",
            )
            return df.withColumns(
                {"old_id": col("id_etab"), "id_etab": coalesce("root", "id_etab")}
            )

        def merge_rows(table: Table) -> DataFrame:
            first_non_null = (
                expr(f"min_by({c}, nvl2({c}, old_id, NULL)) AS {c}")
                for c in table.values
            )
            return remap_ids(table).groupBy("id_etab").agg(*first_non_null)

        merged_tables = {
            MERGED_IDS: remap_ids(ETAB),
            **{table: merge_rows(table) for table in (ETAB, OPTIONS)},
            **{
                table: keep_first(remap_ids(table), table.natural_key, [table.id])
                for table in (REVIEWS, PERIODS)
            },
        }
        log_metrics("merge", replace_together(store, merged_tables))
    return store.read(MERGED_IDS)
