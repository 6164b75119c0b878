"""Axis-aligned bounding boxes of 3D points, and distance bounds between them.

A point is a struct with fields `x`, `y` and `z` (km) and optional extra fields. An extent is a struct of two points,
`low` and `high`. Arguments and return values are SQL expressions.
"""

from collections.abc import Iterable, Sequence

from fulmen.functions.sql import struct_sql

AXES = ("x", "y", "z")


def extent_agg(point: str, fields: Sequence[str] = AXES) -> str:
    """Aggregate points into their minimum bounding box."""
    low, high = (
        struct_sql({name: f"{agg_func}({point}.{name})" for name in fields})
        for agg_func in ("min", "max")
    )
    return struct_sql({"low": low, "high": high})


def representative_point_agg(
    point: str, rank: str, fields: Sequence[str] = AXES
) -> str:
    """Select the point with the lowest `rank`, which must be unique. Aggregating per field avoids a sort."""
    return struct_sql({name: f"min_by({point}.{name}, {rank})" for name in fields})


def point_to_extent(point: str) -> str:
    return struct_sql({"low": point, "high": point})


def _length(components: Iterable[str]) -> str:
    return f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"


def distance(a: str, b: str) -> str:
    return _length(f"{a}.{axis} - {b}.{axis}" for axis in AXES)


def axis_gap(a: str, b: str, field: str) -> str:
    """Return the gap between two extents along one field, or 0 if they overlap."""
    return f"greatest({a}.low.{field} - {b}.high.{field}, {b}.low.{field} - {a}.high.{field}, 0)"


def min_distance(a: str, b: str) -> str:
    """Return a lower bound on the distance between any point in extent `a` and any point in extent `b`."""
    return _length(axis_gap(a, b, axis) for axis in AXES)


def max_distance(a: str, b: str) -> str:
    """Return an upper bound on the distance between any point in extent `a` and any point in extent `b`."""
    return _length(
        f"greatest({a}.high.{axis} - {b}.low.{axis}, {b}.high.{axis} - {a}.low.{axis})"
        for axis in AXES
    )


def longest_side(extent: str) -> str:
    """Return the extent's longest side, a lower bound on the largest pairwise distance between its points."""
    return f"greatest({', '.join(f'{extent}.high.{axis} - {extent}.low.{axis}' for axis in AXES)})"
