"""Geospatial reports on establishments: nearest neighbours and dining district clusters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ardoise.operators.spatial import dbscan, find_nearest_points, position


def nearest_establishments(
    etab: DataFrame, limit: int = 5, radius_m: float = 500.0
) -> DataFrame:
    """Return each geolocated establishment's nearest neighbours within `radius_m`, ranked from 1."""
    return find_nearest_points(_get_positions(etab), limit, radius_m).toDF(
        "id_etab", "rank", "neighbour_id", "distance_m"
    )


def cluster_dining_districts(
    etab: DataFrame, radius_m: float = 200.0, min_neighbours: int = 3
) -> DataFrame:
    """Return each geolocated establishment's DBSCAN role and district. Core points need `min_neighbours` within `radius_m`."""
    return dbscan(_get_positions(etab), radius_m, min_neighbours).toDF(
        "id_etab", "role", "district_id"
    )


def _get_positions(etab: DataFrame) -> DataFrame:
    return etab.select(
        col("id_etab").alias("id"), position("latitude", "longitude").alias("at")
    ).dropna()
