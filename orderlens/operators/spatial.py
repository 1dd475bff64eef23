"""Exact geospatial neighbour searches using equi-joins on grid cells instead of cross joins.

Points are indexed in a 3D grid of cubes. A cell's bounding box gives lower and upper bounds on the
distance to its points, so most cells can be resolved without scanning their points.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    struct,
    when,
)

from orderlens.functions.geo import chord_km, distance_km, to_cartesian
from orderlens.functions.measures import sum_or_zero
from orderlens.operators.joins import union_all
from orderlens.storage.scratch import stage

AXES = ("x", "y", "z")

# Cell sizes in km for the top-down search. The first level divides the earth into octants.
SEARCH_LEVELS = (8192, 1024, 128, 16, 2)

# Tolerance for bounding-box checks; cases within it fall back to the great-circle distance.
_MARGIN_KM = 1e-6

_MIN_DISTANCE_SQL = "sqrt({})".format(
    " + ".join(f"pow(greatest({a}_min - {a}, {a} - {a}_max, 0), 2)" for a in AXES)
)
_MAX_DISTANCE_SQL = "sqrt({})".format(
    " + ".join(f"pow(greatest({a} - {a}_min, {a}_max - {a}), 2)" for a in AXES)
)


def _grid_cell(size_km: float) -> Column:
    return array(*(floor(col(axis) / size_km) for axis in AXES))


def _explode_cells(cells: Iterable[tuple[int, ...]]) -> Column:
    return explode(
        expr(
            "array({})".format(
                ", ".join(f"array({i}L, {j}L, {k}L)" for i, j, k in cells)
            )
        )
    )


def _bounding_box() -> list[Column]:
    return [
        agg_fn(axis).alias(f"{axis}_{bound}")
        for axis in AXES
        for bound, agg_fn in (("min", F.min), ("max", F.max))
    ]


def find_proximity_links(
    points: DataFrame, point_key: str, radius_km: float
) -> DataFrame:
    """Return edges between ``point_key`` ids with the same connectivity as linking all pairs within ``radius_km``.

    Cells are sized so that all points in a cell are within range of each other, and each links to the cell's
    lowest id. Two cells need only one edge, so the edge count stays linear in the point count at any density.
    """
    chord = chord_km(radius_km)
    indexed = points.withColumns(to_cartesian("lat", "lng")).withColumn(
        "cell", _grid_cell((chord - _MARGIN_KM) / math.sqrt(3))
    )
    cells = stage(
        indexed.groupBy("cell").agg(F.min(point_key).alias("anchor"), *_bounding_box())
    )
    members = indexed.join(cells.select("cell", "anchor"), "cell")
    positions = members.select("anchor", "lat", "lng", *AXES).distinct()

    forward_offsets = (
        offset
        for offset in itertools.product(range(-2, 3), repeat=3)
        if offset > (0, 0, 0)
    )
    neighbour_cell = array(
        *(col("cell")[axis] + col("step")[axis] for axis in range(3))
    )
    cell_pairs = (
        cells.select("anchor", "cell", _explode_cells(forward_offsets).alias("step"))
        .select("anchor", neighbour_cell.alias("cell"))
        .join(cells.withColumnRenamed("anchor", "neighbour").hint("merge"), "cell")
    )
    probes = positions.join(cell_pairs, "anchor").filter(
        expr(_MIN_DISTANCE_SQL) <= chord + _MARGIN_KM
    )
    targets = positions.select("anchor", "lat", "lng").toDF(
        "target", "to_lat", "to_lng"
    )
    in_range = (col("neighbour") == col("target")) & (
        distance_km("lat", "lng", "to_lat", "to_lng") <= radius_km
    )
    cell_edges = probes.join(targets, in_range, "left_semi").select(
        "anchor", col("neighbour").alias(point_key)
    )
    return union_all([members.select("anchor", point_key), cell_edges])


def find_nearest_sites(
    points: DataFrame, point_key: str, sites: DataFrame, site_key: str, radius_km: float
) -> DataFrame:
    """Add each point's ``nearest`` site at any distance, its ``distance_km`` and the ``sites_in_radius`` count.

    Both inputs need ``lat`` and ``lng``, and ``point_key`` must be unique. Ties are broken by lowest site
    id. The search runs from coarse cells to fine ones, expanding only those that may contain the
    nearest site or that intersect the radius boundary.
    """
    locations = stage(
        sites.groupBy(col("lat").alias("site_lat"), col("lng").alias("site_lng"))
        .agg(F.min(site_key).alias("nearest"), count("*").alias("sites"))
        .withColumns(to_cartesian("site_lat", "site_lng"))
    )
    frontier = (
        points.select(point_key, "lat", "lng")
        .withColumns(
            {**to_cartesian("lat", "lng"), "counted": lit(0), "settled": lit(False)}
        )
        .withColumn("cell", _explode_cells(itertools.product((-1, 0), repeat=3)))
    )
    for parent_km, child_km in itertools.pairwise(SEARCH_LEVELS):
        cells = locations.groupBy(
            _grid_cell(parent_km).alias("cell"), _grid_cell(child_km).alias("inner")
        )
        frontier = _refine_cells(
            frontier,
            point_key,
            cells.agg(F.sum("sites").alias("sites"), *_bounding_box()),
            chord_km(radius_km),
        )

    uncounted_sites = when(
        ~col("settled") & (col("distance_km") <= radius_km), col("sites")
    )
    nearest_sites = (
        frontier.join(
            locations.withColumn("cell", _grid_cell(SEARCH_LEVELS[-1])).drop(*AXES),
            "cell",
        )
        .withColumn("distance_km", distance_km("lat", "lng", "site_lat", "site_lng"))
        .groupBy(point_key)
        .agg(
            F.min(struct("distance_km", "nearest")).alias("best"),
            (F.max("counted") + sum_or_zero(uncounted_sites)).alias("sites_in_radius"),
        )
        .select(point_key, "best.nearest", "best.distance_km", "sites_in_radius")
    )
    return points.join(nearest_sites, point_key, "left").fillna({"sites_in_radius": 0})


def _refine_cells(
    frontier: DataFrame, point_key: str, cells: DataFrame, radius: float
) -> DataFrame:
    """Expand each point's candidate cells into child cells, pruning those that need no further search.

    A cell is ``settled`` once its sites are known to be all outside the radius or all inside it. In the
    latter case they have already been added to the point's ``counted`` total.
    """
    point_window = Window.partitionBy(point_key)
    min_distance = col("least")
    max_distance = col("greatest")
    inside = ~col("settled") & (max_distance <= radius - _MARGIN_KM)
    return (
        frontier.join(cells, "cell")
        .withColumns(
            {"least": expr(_MIN_DISTANCE_SQL), "greatest": expr(_MAX_DISTANCE_SQL)}
        )
        .select(
            point_key,
            "lat",
            "lng",
            *AXES,
            col("inner").alias("cell"),
            (
                col("counted")
                + F.sum(when(inside, col("sites")).otherwise(0)).over(point_window)
            ).alias("counted"),
            (col("settled") | inside | (min_distance > radius + _MARGIN_KM)).alias(
                "settled"
            ),
            (min_distance <= F.min(max_distance).over(point_window) + _MARGIN_KM).alias(
                "may_be_nearest"
            ),
        )
        .filter(col("may_be_nearest") | ~col("settled"))
        .drop("may_be_nearest")
    )
