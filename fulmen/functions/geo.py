"""Geographic and detector coordinate helpers: bounding boxes, grid cells and distances."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    expr,
    floor,
    lit,
    radians,
    sin,
    sqrt,
    try_divide,
    when,
)

EARTH_RADIUS_KM = 6370.997


class Box(NamedTuple):
    """A latitude/longitude bounding box in degrees, with inclusive bounds."""

    north: float
    south: float
    west: float
    east: float

    def holds(self, lat_col: str = "latitude", lon_col: str = "longitude") -> Column:
        """Test whether a position is inside the box. NaN sorts above every bound, so it is excluded like null."""
        if any(math.isnan(bound) for bound in self):
            return lit(False)
        north, south, west, east = (f"double('{bound}')" for bound in self)
        return expr(
            f"{lat_col} BETWEEN {south} AND {north} AND {lon_col} BETWEEN {west} AND {east}"
        )

    def grown(self, degrees: float) -> "Box":
        return Box(
            self.north + degrees,
            self.south - degrees,
            self.west - degrees,
            self.east + degrees,
        )


class PixelBox(NamedTuple):
    """A bounding box of detector rows and columns, with inclusive bounds."""

    first_row: int
    last_row: int
    first_column: int
    last_column: int

    def holds(self) -> Column:
        in_row_range = col("central_pixel_detector_row").between(
            self.first_row, self.last_row
        )
        return in_row_range & col("central_pixel_detector_column").between(
            self.first_column, self.last_column
        )


GLOBAL_BBOX = Box(north=90, south=-90, west=-180, east=180)
MAP_BBOX = Box(north=85, south=-85, west=-85, east=85)


def grid_cell_index(coordinate: Column | str, cell_size_deg: float) -> Column:
    """Return the index of the grid cell containing a coordinate, with the origin at 0 degrees."""
    return floor(try_divide(coordinate, lit(float(cell_size_deg)))).try_cast("int")


def grid_cell_columns(cell_size_deg: float) -> list[Column]:
    """Derive `cell_y` and `cell_x` from the `latitude` and `longitude` columns."""
    return [
        grid_cell_index("latitude", cell_size_deg).alias("cell_y"),
        grid_cell_index("longitude", cell_size_deg).alias("cell_x"),
    ]


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    lon_term = cos(radians(lat_a)) * cos(radians(lat_b)) * _haversine(lon_b - lon_a)
    return chord_to_arc_km(
        2 * EARTH_RADIUS_KM * sqrt(_haversine(lat_b - lat_a) + lon_term)
    )


def chord_to_arc_km(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in km."""
    sin_half_angle = chord / (2 * EARTH_RADIUS_KM)
    return (
        2
        * EARTH_RADIUS_KM
        * asin(when(sin_half_angle.between(1.0, 2.0), 1.0).otherwise(sin_half_angle))
    )


def arc_to_chord_km(arc: float) -> float:
    """Convert a great-circle distance to a chord length, both in km."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc / (2 * EARTH_RADIUS_KM))


def to_cartesian(
    lat_col: str = "latitude", lon_col: str = "longitude"
) -> dict[str, Column]:
    """Return Earth-centred `x`, `y` and `z` in km, which need no special handling at the poles or antimeridian."""
    lat, lon = radians(lat_col), radians(lon_col)
    return {
        "x": EARTH_RADIUS_KM * cos(lat) * cos(lon),
        "y": EARTH_RADIUS_KM * cos(lat) * sin(lon),
        "z": EARTH_RADIUS_KM * sin(lat),
    }
