"""Check and repair the key and length constraints that a database would enforce but file storage does not."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, length, lit, when

from ardoise.operators.joins import join_null_safe, lookup, semi_join
from ardoise.operators.rows import union_all
from ardoise.plans.maintenance import delete_from_tables
from ardoise.schemas import CHILD_TABLES, DIRECTORY_TABLES, ETAB, LOADED_TABLES, Table
from ardoise.session import log_metrics
from ardoise.sources.store import Store

RULE_COLUMNS = ["table_name", "column_name", "rule"]
VIOLATIONS = Table(
    "constraint_violations",
    {**dict.fromkeys(RULE_COLUMNS, "string"), "row_key": "string"},
)
REPAIR_LOG = Table(
    "repair_log",
    {
        "table_name": "string",
        "row_id": "bigint",
        "reason": "string",
        "kept_id": "bigint",
    },
)


def iter_constraints(table: Table) -> Iterator[tuple[str, str]]:
    """Yield the column name and constraint type of each constraint on a directory table."""
    yield table.id, "primary_key"
    if table is ETAB:
        yield "google_place_id", "unique"
    if table in CHILD_TABLES:
        yield ETAB.id, "foreign_key"
    for column in table.bounds:
        yield column, "length"


def check_constraints(store: Store) -> DataFrame:
    """Write the row key and constraint of each violation, and return the violation count for every constraint."""
    violations = store.replace(
        VIOLATIONS,
        union_all(_find_violations(store, table) for table in DIRECTORY_TABLES),
    )
    sql_values = [
        str((table.name, *rule))
        for table in DIRECTORY_TABLES
        for rule in iter_constraints(table)
    ]
    rules = store.spark.sql(f"VALUES {', '.join(sql_values)}").toDF(*RULE_COLUMNS)
    counts = violations.rows.groupBy(*RULE_COLUMNS).agg(count("*").alias("violations"))
    return rules.join(counts, RULE_COLUMNS, "left").fillna(0)


def _find_violations(store: Store, table: Table) -> DataFrame:
    df = store.read(table)

    def to_violations(rule: str, column: Column, invalid_rows: DataFrame) -> DataFrame:
        labelled = invalid_rows.select(
            lit(table.name), column, lit(rule), col(table.id).cast("string")
        )
        return labelled.toDF(*VIOLATIONS.columns)

    violations = []
    for column, rule in iter_constraints(table):
        if rule == "foreign_key":
            orphans = lookup(
                df.dropna(subset=column), store.read(ETAB), column, "left_anti"
            )
            violations.append(to_violations(rule, lit(column), orphans))
        elif rule != "length":
            keys = df if rule == "primary_key" else df.dropna(subset=column)
            invalid_keys = (
                keys.groupBy(column)
                .count()
                .where(f"count > 1 OR {column} IS NULL")
                .select(column)
            )
            violations.append(
                to_violations(rule, lit(column), semi_join(df, invalid_keys))
            )
    if table.bounds:
        # Check all of the table's length limits in a single scan.
        length_checks = (
            when(length(column) > max_length, column)
            for column, max_length in table.bounds.items()
        )
        violations.append(
            to_violations("length", explode(array(*length_checks)), df).dropna(
                subset="column_name"
            )
        )
    return union_all(violations)


def repair_store(store: Store) -> DataFrame:
    """Delete establishments without a place id, then orphans, then duplicates, and return the deletion log.

    Deduplication keeps the lowest id per natural key. Duplicate places are handled by `duplicates`.
    """
    etab = store.read(ETAB)
    parents = etab.where("google_place_id IS NOT NULL").selectExpr(
        "id_etab", "true AS has_parent"
    )
    invalid_dfs = [
        etab.where("google_place_id IS NULL").selectExpr(
            "'etab' AS table_name",
            "id_etab AS row_id",
            "'no_place_id' AS reason",
            "bigint(NULL) AS kept_id",
        ),
        *(
            _find_invalid_children(store.read(table), table, parents)
            for table in CHILD_TABLES
        ),
    ]
    with store.transaction():
        repair_log = store.append(REPAIR_LOG, union_all(invalid_dfs)).rows
        ids_to_delete = {
            table: repair_log.where(col("table_name") == table.name).select(
                col("row_id").alias(table.id)
            )
            for table in LOADED_TABLES
        }
        log_metrics("repair", delete_from_tables(store, ids_to_delete))
    return repair_log


def _find_invalid_children(
    df: DataFrame, table: Table, parents: DataFrame
) -> DataFrame:
    keys = df.select(col(table.id).alias("row_id"), *table.natural_key)
    key_stats = keys.groupBy(*table.natural_key).agg(
        F.min("row_id").alias("first_id"), count("*").alias("copies")
    )
    flagged = join_null_safe(
        keys, key_stats.where("copies > 1"), table.natural_key, "left"
    )
    return (
        lookup(flagged, parents, "id_etab", "left")
        .where("has_parent IS NULL OR row_id > first_id")
        .selectExpr(
            f"'{table.name}' AS table_name",
            "row_id",
            "if(has_parent, 'duplicate', 'orphan') AS reason",
            "if(has_parent, first_id, NULL) AS kept_id",
        )
    )
