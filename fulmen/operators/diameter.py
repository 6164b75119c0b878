"""Compute the exact diameter (maximum pairwise distance) of each point set by branch and bound.

Each set is subdivided into boxes. A box pair is pruned unless its upper bound exceeds the largest distance found
so far, and the remaining boxes are subdivided again. Points are only aggregated, so sets can be arbitrarily large.
"""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fulmen.functions import extents
from fulmen.functions.extents import AXES
from fulmen.functions.sql import struct_sql
from fulmen.operators.skew import HotKeys
from fulmen.sources.workspace import materialize

# Each iteration splits a box into 2**3 parts along every axis.
_SPLIT_BITS = 3
# Prune box pairs that could increase the diameter by less than a micrometre.
_TOLERANCE_KM = 1e-9


def compute_diameters(
    points: DataFrame, set_stats: DataFrame, key: str, id_column: str
) -> DataFrame:
    """Return the Euclidean `diameter_km` of each point set.

    `points` has `key`, a unique `id_column` and the coordinates `at`. `set_stats` has one row per set to measure,
    with `key`, the point count `n` and the bounding box `extent`.
    """
    set_bounds = set_stats.selectExpr(
        key, "extent", f"{extents.longest_side('extent')} AS diameter_km"
    )
    # Normalize coordinates to [0, 1) along each axis of the set's bounding cube.
    cube_side = f"(diameter_km * 1.001 + {_TOLERANCE_KM})"
    normalized_coords = struct_sql(
        {axis: f"(at.{axis} - extent.low.{axis}) / {cube_side}" for axis in AXES}
    )
    set_points = HotKeys.among(set_stats, [key]).join(points, set_bounds, id_column)
    set_points = materialize(
        set_points.selectExpr(key, id_column, "at", f"{normalized_coords} AS share"),
        "members",
    )

    lower_bounds = [set_bounds.drop("extent")]
    pairs = lower_bounds[0].withColumns(
        {"parent_a": _box_at_depth(0), "parent_b": _box_at_depth(0)}
    )
    for depth in itertools.count(1):
        boxes = set_points.groupBy(
            key,
            _box_at_depth(depth - 1).alias("parent"),
            _box_at_depth(depth).alias("box"),
        ).agg(
            expr(extents.extent_agg("at")).alias("extent"),
            expr(extents.representative_point_agg("at", id_column)).alias("at"),
        )
        pair_bounds = materialize(
            _measure_candidate_pairs(pairs, boxes, key), "box-pairs"
        )
        lower_bounds.append(
            pair_bounds.groupBy(key).agg(F.max("seen").alias("diameter_km"))
        )
        pairs = pair_bounds.join(lower_bounds[-1], key).filter(
            f"possible > diameter_km + {_TOLERANCE_KM}"
        )
        pairs = pairs.drop("seen", "possible")
        if pairs.isEmpty():
            break
    return (
        reduce(DataFrame.unionByName, lower_bounds)
        .groupBy(key)
        .agg(F.max("diameter_km").alias("diameter_km"))
    )


def _measure_candidate_pairs(pairs: DataFrame, boxes: DataFrame, key: str) -> DataFrame:
    """Return child box pairs that could exceed `diameter_km`, with lower bound `seen` and upper bound `possible`."""
    for side in "ab":
        child_boxes = boxes.selectExpr(
            key, f"parent AS parent_{side}", f"struct(box, extent, at) AS {side}"
        )
        pairs = pairs.join(child_boxes, [key, f"parent_{side}"])
    upper_bound = extents.max_distance("a.extent", "b.extent")
    return pairs.filter(
        f"(parent_a != parent_b OR a.box <= b.box) AND {upper_bound} > diameter_km"
    ).selectExpr(
        key,
        "a.box AS parent_a",
        "b.box AS parent_b",
        f"greatest({extents.distance('a.at', 'b.at')}, diameter_km) AS seen",
        f"{upper_bound} AS possible",
    )


def _box_at_depth(depth: int) -> Column:
    """Return the index of the box containing a point after `depth` subdivisions."""
    boxes_per_axis = 2 ** (_SPLIT_BITS * depth)
    return expr(
        struct_sql(
            {
                axis: f"floor(share.{axis} * {boxes_per_axis}D)" if depth else "0L"
                for axis in AXES
            }
        )
    )
