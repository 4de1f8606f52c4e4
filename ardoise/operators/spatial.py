"""Exact geospatial nearest-neighbour search and density clustering, without quadratic cost in dense areas.

Points have an `id` and a position `at`, in Earth-centred Cartesian coordinates (metres). A 3D grid in that space
has no discontinuities, so the poles and the antimeridian need no special handling.
"""

import math
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    collect_list,
    cos,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    posexplode,
    radians,
    sequence,
    sin,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ardoise.operators.expansion import join_exploded
from ardoise.operators.graph import connected_components
from ardoise.operators.joins import lookup
from ardoise.operators.rows import top_n_per_group, union_all
from ardoise.sources.scratch import materialize, measure

EARTH_RADIUS_M = 6_371_000.0
AXES = "xyz"
# Distances are ranked at millimetre precision, so the search radius is padded by this margin to include ties.
TIE_MARGIN_M = 0.002
SMALLEST_CELL_M = 0.02
SAMPLE_POINTS_PER_BOX = 32
BOX_SPLIT_FACTOR = 4


def position(latitude: str, longitude: str) -> Column:
    """Convert coordinates in degrees to a Cartesian position, or null if either is null, NaN or out of range."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    is_valid = col(latitude).between(-90, 90) & col(longitude).between(-180, 180)
    return when(
        is_valid,
        struct(
            *(
                (EARTH_RADIUS_M * value).alias(axis)
                for axis, value in zip(AXES, unit_vector)
            )
        ),
    )


def find_nearest_points(points: DataFrame, limit: int, radius: float) -> DataFrame:
    """Return the `limit` nearest neighbours within `radius` of each `id`: `rank`, `other` and great-circle `distance`.

    Ties at millimetre precision are broken by id. The search radius for each location is bounded by the farthest
    corner of the smallest enclosing grid cell with enough points. It therefore adapts to local density, and yields
    a similar number of candidates in urban and rural areas.
    """
    # Among points at the same location, only the lowest `limit` + 1 ids can be nearest neighbours.
    targets = materialize(top_n_per_group(points, ["at"], ["id"], limit + 1))
    cell_sizes = [
        radius / 2**level
        for level in range(max(math.ceil(math.log2(radius / SMALLEST_CELL_M)), 1))
    ]
    cells = (
        _explode_grid_cells(targets, cell_sizes)
        .groupBy("side", "cell")
        .agg(F.count("*").alias("n"), *_bounding_box_aggs())
    )
    dense_cells, metrics = measure(cells.where(col("n") > limit), finest=F.min("side"))
    cell_sizes = [size for size in cell_sizes if size >= (metrics["finest"] or radius)]

    corner_distance_sql = _norm_sql("greatest(at.{0} - low.{0}, high.{0} - at.{0})")
    queries = (
        lookup(
            _explode_grid_cells(targets.where("rank = 1"), cell_sizes),
            dense_cells,
            ["side", "cell"],
            "left",
        )
        .groupBy("at")
        .agg(
            least(F.min(when(col("n").isNotNull(), col("side"))), lit(radius)).alias(
                "side"
            ),
            least(F.min(expr(corner_distance_sql)) + TIE_MARGIN_M, lit(radius)).alias(
                "reach"
            ),
        )
    )
    # Double the cell size so each search covers few cells. Both sides are exploded, so the hint prevents a broadcast.
    probes = _explode_neighbor_cells(
        queries.withColumn("side", 2 * col("side")), col("reach"), col("side")
    ).hint("merge")
    target_cells = _explode_grid_cells(
        targets, [2 * size for size in cell_sizes]
    ).selectExpr("side", "cell", "id AS other", "at AS other_at")
    candidates = (
        lookup(target_cells, probes, ["side", "cell"])
        .withColumn("chord", expr(_chord_length_sql("at", "other_at")))
        .withColumn(
            "distance", 2 * EARTH_RADIUS_M * asin(col("chord") / (2 * EARTH_RADIUS_M))
        )
        .where((col("chord") <= col("reach")) & (col("distance") <= radius))
        .select(
            "at",
            floor(col("distance") * 1000 + 0.5).alias("millimetres"),
            "other",
            "distance",
        )
    )
    nearest = (
        top_n_per_group(candidates, ["at"], ["millimetres", "other"], limit + 1)
        .groupBy("at")
        .agg(
            sort_array(collect_list(struct("millimetres", "other", "distance"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate.other != col("id")), 1, limit
    )
    ranked = lookup(points, nearest, "at").select(
        "id", posexplode(neighbours).alias("index", "near")
    )
    return ranked.selectExpr("id", "index + 1 AS rank", "near.other", "near.distance")


def dbscan(points: DataFrame, radius: float, min_neighbours: int) -> DataFrame:
    """Run DBSCAN and return each `id` with its `role` (core, border or alone) and `cluster` (the lowest core id).

    A border point near several clusters is assigned to the lowest cluster id. Cells are sized so that any two points
    in one are within `radius` (based on Gan and Tao, "DBSCAN Revisited", 2015). All points in a dense cell are
    therefore core points of one cluster, and only points in sparse cells need their neighbours counted.
    """
    chord_radius = 2 * EARTH_RADIUS_M * math.sin(radius / (2 * EARTH_RADIUS_M))
    cell_size = chord_radius / math.sqrt(3)
    locations = points.groupBy("at").agg(
        F.min("id").alias("id"), F.count("*").alias("n")
    )
    locations = materialize(locations.withColumn("cell", _grid_cell(lit(cell_size))))

    def find_sparse_keys(df: DataFrame, key: str) -> DataFrame:
        return (
            df.groupBy(key)
            .agg(F.sum("n").alias("n"))
            .where(col("n") <= min_neighbours)
            .select(key)
        )

    in_sparse_cells = lookup(
        locations, find_sparse_keys(locations, "cell"), "cell", "left_semi"
    )
    non_cores = materialize(
        find_sparse_keys(
            _join_within_radius(in_sparse_cells, locations, chord_radius), "at"
        )
    )
    cores = locations.join(non_cores, "at", "left_anti")
    cell_labels = cores.groupBy("cell").agg(F.min("id").alias("node"))
    cores = materialize(lookup(cores, cell_labels, "cell").select("at", "node"))

    components = connected_components(
        _find_linked_cells(cores, cell_size, chord_radius)
    )
    cores = lookup(cores, components, "node", "left").select(
        "at", coalesce("root", "node").alias("cluster")
    )
    borders = (
        _join_within_radius(non_cores, cores, chord_radius)
        .groupBy("at")
        .agg(F.min("cluster").alias("cluster"))
    )
    roles = cores.withColumn("role", lit("core")).unionByName(
        borders.withColumn("role", lit("border"))
    )
    return (
        lookup(points, roles, "at", "left")
        .fillna({"role": "alone"})
        .select("id", "role", "cluster")
    )


def _find_linked_cells(
    points: DataFrame, cell_size: float, chord_radius: float
) -> DataFrame:
    """Return pairs of cells, identified by `node`, that contain points within `chord_radius` of each other.

    A pair of boxes is linked if any of their sampled points are in range. It is pruned if the bounds are too far apart,
    or if the samples cover all points and none match. Only unresolved pairs are subdivided and checked again.
    """
    cells = _compute_bounding_boxes(points, cell_size)
    probes = _explode_neighbor_cells(
        cells.selectExpr("box AS a", "box.low AS at"),
        lit(chord_radius + cell_size),
        lit(4 * cell_size),
    )
    target_cells = cells.selectExpr("box AS b", "box.low AS at").select(
        "b", _grid_cell(lit(4 * cell_size)).alias("cell")
    )
    pairs = join_exploded(probes, target_cells, ["cell"]).where("a.node < b.node")

    box_distance = expr(
        _norm_sql("greatest(a.low.{0} - b.high.{0}, b.low.{0} - a.high.{0}, 0)")
    )
    in_range_sql = f"exists(a.spots, p -> exists(b.spots, q -> {_chord_length_sql('p', 'q')} <= {chord_radius!r}D))"
    sample_incomplete_sql = f"greatest(a.n, b.n) > {SAMPLE_POINTS_PER_BOX}"
    edges = []
    for depth in count(1):
        checked_pairs = pairs.where(box_distance <= chord_radius).selectExpr(
            "a.node AS low_node",
            "b.node AS high_node",
            "a.cell AS a_cell",
            "b.cell AS b_cell",
            f"{in_range_sql} AS linked",
            f"NOT linked AND {sample_incomplete_sql} AS in_doubt",
        )
        checked_pairs, metrics = measure(checked_pairs, in_doubt=count_if("in_doubt"))
        edges.append(
            checked_pairs.where("linked").select("low_node", "high_node").distinct()
        )
        if not metrics["in_doubt"]:
            return union_all(edges)
        child_boxes = _compute_bounding_boxes(
            points, cell_size / BOX_SPLIT_FACTOR**depth
        )
        pairs = (
            checked_pairs.where("in_doubt")
            .join(edges[-1], ["low_node", "high_node"], "left_anti")
            .join(child_boxes.selectExpr("parent AS a_cell", "box AS a"), "a_cell")
            .join(child_boxes.selectExpr("parent AS b_cell", "box AS b"), "b_cell")
            .select("a", "b")
        )


def _compute_bounding_boxes(points: DataFrame, cell_size: float) -> DataFrame:
    """Return each non-empty cell's `parent` cell and a `box` struct with its count, bounds and sampled points."""
    with_cells = points.withColumns(
        {
            "cell": _grid_cell(lit(cell_size)),
            "parent": _grid_cell(lit(cell_size * BOX_SPLIT_FACTOR)),
        }
    )
    extents = with_cells.groupBy("cell", "parent", "node").agg(
        F.count("*").alias("n"), *_bounding_box_aggs()
    )
    sampled_points = top_n_per_group(
        with_cells, ["cell"], [xxhash64("at")], SAMPLE_POINTS_PER_BOX
    )
    boxes = extents.join(
        sampled_points.groupBy("cell").agg(collect_list("at").alias("spots")), "cell"
    )
    return boxes.select(
        "parent", struct("cell", "node", "n", "low", "high", "spots").alias("box")
    )


def _join_within_radius(
    queries: DataFrame, targets: DataFrame, chord_radius: float
) -> DataFrame:
    """Join each query position `at` to the `targets` within `chord_radius`. `queries` must be spatially sparse."""
    cell_size = lit(2 * chord_radius)
    target_cells = targets.withColumn("cell", _grid_cell(cell_size)).withColumnRenamed(
        "at", "other_at"
    )
    pairs = lookup(
        target_cells,
        _explode_neighbor_cells(
            queries.select("at"), lit(chord_radius), cell_size
        ).hint("merge"),
        "cell",
    )
    return pairs.where(expr(_chord_length_sql("at", "other_at")) <= chord_radius)


def _grid_cell(cell_size: Column) -> Column:
    return struct(*(floor(col(f"at.{axis}") / cell_size).alias(axis) for axis in AXES))


def _explode_grid_cells(df: DataFrame, cell_sizes: list[float]) -> DataFrame:
    return df.withColumn("side", explode(lit(cell_sizes))).withColumn(
        "cell", _grid_cell(col("side"))
    )


def _explode_neighbor_cells(
    df: DataFrame, radius: Column, cell_size: Column
) -> DataFrame:
    """Explode each row into one row per `cell` within `radius` of it on all axes."""

    def explode_axis(df: DataFrame, axis: str) -> DataFrame:
        first, last = (
            floor((col(f"at.{axis}") + offset) / cell_size)
            for offset in (-radius, radius)
        )
        return df.withColumn(axis, explode(sequence(first, last)))

    return reduce(explode_axis, AXES, df).select(
        *df.columns, struct(*AXES).alias("cell")
    )


def _bounding_box_aggs() -> list[Column]:
    """Return aggregate expressions for the `low` and `high` corners of a group's bounding box."""
    corner_aggs = {"low": F.min, "high": F.max}
    return [
        struct(*(agg(f"at.{axis}").alias(axis) for axis in AXES)).alias(name)
        for name, agg in corner_aggs.items()
    ]


def _norm_sql(component: str) -> str:
    """Build SQL for a vector's Euclidean norm from a component template, where `{0}` is the axis name."""
    return f"sqrt({' + '.join(f'pow({component.format(axis)}, 2)' for axis in AXES)})"


def _chord_length_sql(left: str, right: str) -> str:
    return _norm_sql(f"{left}.{{0}} - {right}.{{0}}")
