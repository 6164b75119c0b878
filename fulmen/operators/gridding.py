"""Accumulating observations on regular latitude and longitude grids."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    when,
)

from fulmen.functions.geo import MAP_BBOX, Box
from fulmen.functions.numbers import floor_div, sum_valid_measures
from fulmen.functions.times import hour_of_day


def neighbour_offsets(radius: int) -> list[tuple[int, int]]:
    """Return the (row, column) offsets of all other cells within `radius` cells on both axes."""
    deltas = range(-radius, radius + 1)
    return [(d_row, d_col) for d_row in deltas for d_col in deltas if d_row or d_col]


ADJACENT_OFFSETS = neighbour_offsets(1)


def explode_by_offsets(
    cells: DataFrame, offsets: Sequence[tuple[int, int]], row_col: str, column_col: str
) -> DataFrame:
    """Replicate each cell once per offset and shift its row and column indices, for joining to neighbours."""
    structs_sql = ", ".join(
        f"named_struct('_down', {d_row}L, '_right', {d_col}L)"
        for d_row, d_col in offsets
    )
    return (
        cells.select("*", inline(expr(f"array({structs_sql})")))
        .withColumns(
            {
                row_col: col(row_col) + col("_down"),
                column_col: col(column_col) + col("_right"),
            }
        )
        .drop("_down", "_right")
    )


@dataclass(frozen=True)
class Axis:
    """Equal-width bins from `start` to the first edge at or beyond `stop`. The last bin includes its upper edge."""

    start: float
    stop: float
    resolution: float

    def __post_init__(self) -> None:
        if not (self.resolution > 0 and self.start < self.stop):
            raise ValueError(
                f"No bins of {self.resolution} degrees lead from {self.start} to {self.stop}"
            )

    @property
    def size(self) -> int:
        return (
            math.ceil((self.stop + self.resolution - self.start) / self.resolution) - 1
        )

    @property
    def _step(self) -> float:
        """The distance between the first two edges, which NumPy also uses for all later ones."""
        return float((self.start + self.resolution) - self.start)

    def _edge(self, index: Column | int) -> Column | float:
        return index * self._step + self.start

    def holds(self, coordinate_col: str) -> Column:
        return col(coordinate_col).between(self._edge(0), self._edge(self.size))

    def index(self, coordinate_col: str) -> Column:
        """Return a coordinate's bin index, checked against the edges because floating-point division is inexact."""
        value = col(coordinate_col)
        estimate = floor((value - self.start) / self._step)
        index = (
            estimate
            - (value < self._edge(estimate)).cast("int")
            + (value >= self._edge(estimate + 1)).cast("int")
        )
        return least(index, lit(self.size - 1)).cast("int")

    def centre(self, index_col: str) -> Column:
        return self._edge(col(index_col)) + self.resolution / 2


@dataclass(frozen=True)
class Grid:
    """A grid of `resolution`-degree cells over an area. `iy` is indexed from the south and `ix` from the west."""

    area: Box = MAP_BBOX
    resolution: float = 1.0

    @property
    def latitudes(self) -> Axis:
        return Axis(self.area.south, self.area.north, self.resolution)

    @property
    def longitudes(self) -> Axis:
        return Axis(self.area.west, self.area.east, self.resolution)

    @property
    def surroundings(self) -> Box:
        """A bounding box containing every cell. The last cells extend past the area unless the resolution divides it."""
        return self.area.grown(2 * self.resolution)

    def place(self, observations: DataFrame, keep_outside: bool = False) -> DataFrame:
        """The observations that lie on the grid, with their `iy` and `ix`. `keep_outside` adds the rest, with nulls."""
        in_bounds = self.latitudes.holds("latitude") & self.longitudes.holds(
            "longitude"
        )
        cell_indices = {
            "iy": self.latitudes.index("latitude"),
            "ix": self.longitudes.index("longitude"),
        }
        if keep_outside:
            return observations.withColumns(
                {name: when(in_bounds, index) for name, index in cell_indices.items()}
            )
        return observations.filter(in_bounds).withColumns(cell_indices)

    def centres(self) -> list[Column]:
        return [
            self.latitudes.centre("iy").alias("lat_c"),
            self.longitudes.centre("ix").alias("lon_c"),
        ]

    def totals(self, observations: DataFrame) -> DataFrame:
        """The centre of every cell with its number of observations, 0 if it has none."""
        counts = self.place(observations).groupBy("iy", "ix").count()
        width = self.longitudes.size
        cells = observations.sparkSession.range(self.latitudes.size * width).select(
            floor_div("id", width).cast("int").alias("iy"),
            (col("id") % width).cast("int").alias("ix"),
        )
        return cells.join(counts, ["iy", "ix"], "left").select(
            *self.centres(), coalesce("count", lit(0)).alias("n_obs")
        )


def pyramid(observations: DataFrame, finest_grid: Grid, zooms: int) -> DataFrame:
    """Aggregate counts and radiance per non-empty cell at `zooms` levels, each twice as fine as the previous one.

    Observations are aggregated once, on the finest grid; coarser levels are rolled up from its cells.
    """
    cells = (
        finest_grid.place(observations)
        .groupBy("iy", "ix")
        .agg(
            count("*").alias("n_obs"),
            sum_valid_measures("radiance").alias("total_radiance"),
        )
    )
    zoom_indices = {
        name: call_function("shiftright", col(name), zooms - 1 - col("zoom"))
        for name in ("iy", "ix")
    }
    return (
        cells.withColumn("zoom", explode(lit(list(range(zooms)))))
        .withColumns(zoom_indices)
        .groupBy("zoom", "iy", "ix")
        .agg(
            F.sum("n_obs").alias("n_obs"),
            F.sum("total_radiance").alias("total_radiance"),
        )
    )


def points_with_hour_of_day(observations: DataFrame, bbox: Box = MAP_BBOX) -> DataFrame:
    """The observations on the map, each with the UTC `hour_of_day` that colours it."""
    return observations.filter(bbox.holds()).withColumn(
        "hour_of_day", hour_of_day("time_ns")
    )
