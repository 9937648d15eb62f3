"""Exact aggregation within a great-circle radius, without an all-pairs join in dense areas.

Points are binned into a 3D grid of cells much smaller than the radius, and each site is tested
against the bounding box of a cell's points. If the whole box is within the radius, the site's item
is counted once for the cell. If it is only partly within the radius, the cell is split into
octants and the item is tested against the child cells. A circle's boundary crosses about the square
root of a cluster's cells, so n clustered points take about n**1.5 comparisons instead of n**2.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    greatest,
    least,
    lit,
    size,
    when,
    xxhash64,
)

from studylake.functions.geo import chord_length, unit_vector
from studylake.operators.skew import look_up
from studylake.sources.scratch import materialize

POINT_COLUMNS = ("latitude", "longitude")
# A cell with at most this many points is split into one child cell per point.
LEAF_POINTS = 16

_CELLS_PER_RADIUS = 8
# Absorbs floating-point error so that equivalent coordinates, e.g. at a pole, are at distance zero.
_CHORD_TOLERANCE = 1e-15


def sum_within_radius(
    sites: DataFrame, weights: Sequence[str], radius_km: float
) -> DataFrame:
    """For each distinct point, sum the `weights` of the items with a site within `radius_km`.

    `sites` must be materialized, with one row per `item` and point, each with the item's weights.
    An item counts once however many of its sites are within the great-circle distance.
    """
    max_chord = chord_length(radius_km) + _CHORD_TOLERANCE
    axes = unit_vector(*map(col, POINT_COLUMNS))
    cell_size = max(max_chord, 1e-9) / _CELLS_PER_RADIUS
    sites = sites.withColumns(
        {
            "position": array(*axes),
            "cell": array(*(floor(axis / cell_size) for axis in axes)),
        }
    )
    points = materialize(
        sites.select(*POINT_COLUMNS, "position", "cell").distinct(), "points"
    )
    boxes = _compute_bounding_boxes(points)
    sums = [F.sum(weight).alias(weight) for weight in weights]
    classified = _classify_initial_cells(sites, weights, boxes, max_chord)
    partial_sums = []
    while True:
        classified = materialize(classified, "verdicts")
        box_count = boxes.count()
        cell_totals = classified.filter("reached").groupBy("cell").agg(*sums)
        partial_sums.append(
            look_up(points, cell_totals, box_count, ["cell"], POINT_COLUMNS, "inner")
        )
        unresolved = classified.filter(~col("reached"))
        if unresolved.isEmpty():
            return (
                reduce(DataFrame.unionByName, partial_sums)
                .groupBy(*POINT_COLUMNS)
                .agg(*sums)
            )
        boundary_boxes = boxes.join(unresolved.select("cell").distinct(), "cell")
        points = _subdivide_cells(
            look_up(points, boundary_boxes, box_count, ["cell"], POINT_COLUMNS, "inner")
        )
        boxes = _compute_bounding_boxes(points)
        classified = _classify_child_cells(unresolved, weights, boxes, max_chord)


def _compute_bounding_boxes(points: DataFrame) -> DataFrame:
    axes = [col("position")[axis] for axis in range(3)]
    boxes = points.groupBy("cell").agg(
        array(*map(F.min, axes)).alias("low"),
        array(*map(F.max, axes)).alias("high"),
        count("*").alias("points"),
    )
    return materialize(boxes, "boxes")


def _subdivide_cells(points_with_bounds: DataFrame) -> DataFrame:
    """Assign each point to a child cell by appending a child ID to its `cell` array."""
    position, low, high = map(col, ("position", "low", "high"))
    octant = sum(
        (position[axis] - low[axis] > high[axis] - position[axis]).cast("bigint")
        * 2**axis
        for axis in range(3)
    )
    child_id = when(col("points") <= LEAF_POINTS, xxhash64(position)).otherwise(octant)
    subdivided = points_with_bounds.select(
        *POINT_COLUMNS, position, array_append("cell", child_id).alias("cell")
    )
    return materialize(subdivided, "points")


def _classify_initial_cells(
    sites: DataFrame, weights: Sequence[str], boxes: DataFrame, max_chord: float
) -> DataFrame:
    """Classify each `cell` against every nearby item.

    `reached` is true if one of the item's sites covers the whole cell, and `crossing` lists the
    sites that cover only part of it.
    """
    neighbours = materialize(_neighbouring_cells(boxes, max_chord), "cell_pairs")
    keyed_sites = sites.withColumnRenamed("cell", "home")
    candidates = look_up(
        keyed_sites,
        neighbours,
        neighbours.count(),
        ["home"],
        ["item", *POINT_COLUMNS],
        "inner",
    )
    intersects, covers = _within_radius_predicates(
        col("position"), col("position"), max_chord
    )
    return (
        candidates.filter(intersects)
        .groupBy("cell", "item", *weights)
        .agg(
            bool_or(covers).alias("reached"),
            collect_list(when(~covers, col("position"))).alias("crossing"),
        )
    )


def _classify_child_cells(
    unresolved: DataFrame, weights: Sequence[str], boxes: DataFrame, max_chord: float
) -> DataFrame:
    """Classify each child cell against the sites of each item that partly cover its parent."""
    child_boxes = boxes.withColumn("parent", F.slice("cell", 1, size("cell") - 1))
    items = unresolved.withColumnRenamed("cell", "parent")
    candidates = look_up(
        items, child_boxes, boxes.count(), ["parent"], ["item"], "inner"
    )
    return candidates.select(
        "cell",
        "item",
        *weights,
        exists(
            "crossing", lambda site: _within_radius_predicates(site, site, max_chord)[1]
        ).alias("reached"),
        F.filter(
            "crossing", lambda site: _within_radius_predicates(site, site, max_chord)[0]
        ).alias("crossing"),
    ).filter(size("crossing") > 0)


def _within_radius_predicates(
    low: Column, high: Column, max_chord: float
) -> tuple[Column, Column]:
    """Return predicates for whether the minimum and maximum distances are within `max_chord`.

    Distances are measured between the box from `low` to `high` and the row's own bounding box.
    """
    min_dist_sq = max_dist_sq = lit(0.0)
    for axis in range(3):
        gap_above = col("low")[axis] - high[axis]
        gap_below = low[axis] - col("high")[axis]
        min_dist_sq += greatest(gap_above, gap_below, lit(0.0)) ** 2
        max_dist_sq += least(gap_above, gap_below) ** 2
    return min_dist_sq <= max_chord**2, max_dist_sq <= max_chord**2


def _neighbouring_cells(boxes: DataFrame, max_chord: float) -> DataFrame:
    """Pair each `home` cell with the bounding box of every `cell` that may be within the radius.

    The join key is a coarser grid of cubes as wide as the search diameter, so each cell probes
    eight cubes and the number of cells per cube is bounded.
    """

    def cube_key(cell_column: str, offsets: Sequence[int]) -> Column:
        shifted = (
            col(cell_column)[axis] + offset for axis, offset in enumerate(offsets)
        )
        return array(*(floor(index / (2 * _CELLS_PER_RADIUS)) for index in shifted))

    corners = product((-_CELLS_PER_RADIUS, _CELLS_PER_RADIUS), repeat=3)
    home_boxes = boxes.select("cell", "low", "high").toDF(
        "home", "home_low", "home_high"
    )
    cubes = explode(array(*(cube_key("home", corner) for corner in corners)))
    return (
        home_boxes.withColumn("cube", cubes)
        .join(boxes.withColumn("cube", cube_key("cell", (0, 0, 0))), "cube")
        .filter(
            _within_radius_predicates(col("home_low"), col("home_high"), max_chord)[0]
        )
        .select("home", "cell", "low", "high")
    )
