"""Resampling of lookup table pixels from their irregular positions to the regular correction grid.

The grid has 1440 by 1440 cells of 0.125 degrees over the hemisphere facing the satellite. Row `iy` counts
from the north and column `ix` from the west.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, floor

from fulmen.functions.geo import EARTH_RADIUS_KM, GLOBAL_BBOX
from fulmen.functions.numbers import is_not_null_or_nan, nan_to_null
from fulmen.sources.workspace import materialize

CELLS_PER_DEGREE = 8
GRID_SIDE = 180 * CELLS_PER_DEGREE
SEARCH_RADIUS_KM = 50.0

_FIRST_CENTRE = 90 - 0.5 / CELLS_PER_DEGREE
# Pads each search range so that floating-point error cannot exclude a cell on the boundary.
_TOLERANCE_DEGREES = 1e-6


def lookup_cell(latitude: str, longitude: str) -> dict[str, Column]:
    """Return `iy` and `ix` of the cell used to correct a position; null if either coordinate is null or NaN.

    A position maps to the cell with the nearest north-west corner, breaking ties to the north and east, even
    though the cell's values are sampled at its centre. Positions outside the grid are clamped to the border cells.
    """
    has_coordinates = " AND ".join(
        f"{value} IS NOT NULL AND NOT isnan({value})" for value in (latitude, longitude)
    )
    index_exprs = {
        "iy": f"ceil((90 - {latitude}) * {CELLS_PER_DEGREE} - 0.5)",
        "ix": f"floor(({longitude} + 90) * {CELLS_PER_DEGREE} + 0.5)",
    }
    return {
        name: expr(
            f"IF({has_coordinates}, int(least(greatest({index}, 0), {GRID_SIDE - 1})), NULL)"
        )
        for name, index in index_exprs.items()
    }


def find_nearest_pixels(
    pixels: DataFrame,
    by: Sequence[str] = (),
    radius_km: float = SEARCH_RADIUS_KM,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Find the nearest pixel to each cell centre within `radius_km` (chord distance), breaking ties by lowest ID.

    `pixels` has `src_id`, `lon`, `lat` and the `by` columns, which identify separate tables. The result has
    `by`, `iy`, `ix`, `src_id` and `distance_km`. `wanted` (`by`, `iy`, `ix`) restricts it to the given cells.

    Each pixel is a candidate only for cells within its search radius, so the cost is linear in the pixel count.
    Only (pixel, grid row) pairs are shuffled; cells are exploded and aggregated within the grid row's task.
    """
    half_angle = math.asin(radius_km / (2 * EARTH_RADIUS_KM))
    pixels = pixels.filter(GLOBAL_BBOX.holds("lat", "lon"))
    if wanted is not None:
        nearby_pixels = _filter_pixels_near_cells(
            pixels, wanted, by, math.degrees(2 * half_angle)
        )
        return find_nearest_pixels(nearby_pixels, by, radius_km).join(
            wanted, [*by, "iy", "ix"], "left_semi"
        )

    grid_rows_sql = _explode_cells_sql(
        f"{_FIRST_CENTRE} - lat", f"degrees(2 * {half_angle}D)"
    )
    candidates = pixels.selectExpr(
        *by, "src_id", "lon", "lat", f"{grid_rows_sql} AS iy"
    )

    # haversine(distance) = along + scale * haversine(longitude difference), with `along` and `scale` fixed per row.
    max_haversine = f"{math.sin(half_angle) ** 2}D"
    row_lat = f"({_FIRST_CENTRE} - iy / {CELLS_PER_DEGREE})"
    cell_lon = f"(ix / {CELLS_PER_DEGREE} - {_FIRST_CENTRE})"
    lat_term = f"pow(sin(radians({row_lat} - lat) / 2), 2)"
    lon_scale = f"cos(radians(lat)) * cos(radians({row_lat}))"
    haversine = f"along + scale * pow(sin(radians({cell_lon} - lon) / 2), 2)"
    # Near a pole the search circle can wrap around the far side of the globe, so the whole grid row is searched.
    lon_radius = f"IF({max_haversine} - along < scale / 2, degrees(2 * asin(sqrt(greatest({max_haversine} - along, 0) / scale))), 360)"
    return (
        candidates.repartition(
            pixels.sparkSession.sparkContext.defaultParallelism, *by, "iy"
        )
        .selectExpr("*", f"{lat_term} AS along", f"{lon_scale} AS scale")
        .selectExpr("*", f"{lon_radius} AS width")
        .selectExpr(
            "*", f"{_explode_cells_sql(f'{_FIRST_CENTRE} + lon', 'width')} AS ix"
        )
        .groupBy(*by, "iy", "ix")
        .agg(expr(f"min(struct({haversine} AS gap, src_id)) AS best"))
        .filter(f"best.gap <= {max_haversine}")
        .selectExpr(
            *by,
            "iy",
            "ix",
            "best.src_id",
            f"2 * {EARTH_RADIUS_KM}D * sqrt(best.gap) AS distance_km",
        )
    )


def regrid_nearest(pixels: DataFrame, n_pixels: int) -> DataFrame:
    """Run `find_nearest_pixels` on one table, in two passes if it is so dense that most candidates would be discarded.

    The first pass searches within twice the mean pixel spacing and matches most cells. Only the unmatched cells
    are searched at the full radius.
    """
    initial_radius_km = 2 * EARTH_RADIUS_KM * math.sqrt(2 * math.pi / max(n_pixels, 1))
    if initial_radius_km > SEARCH_RADIUS_KM / 2:
        return find_nearest_pixels(pixels)
    matched_cells = materialize(
        find_nearest_pixels(pixels, radius_km=initial_radius_km), "settled-cells"
    )
    all_cells = pixels.sparkSession.range(GRID_SIDE**2).selectExpr(
        *cell_indices_sql("id")
    )
    unmatched_cells = materialize(
        all_cells.join(matched_cells, ["iy", "ix"], "left_anti"), "unsettled-cells"
    )
    return matched_cells.unionByName(
        find_nearest_pixels(pixels, wanted=unmatched_cells)
    )


def cell_indices_sql(flat_index: str) -> list[str]:
    """Return SQL expressions that convert a row-major cell index to `iy` and `ix`."""
    return [
        f"int(({flat_index}) div {GRID_SIDE}) AS iy",
        f"int(({flat_index}) % {GRID_SIDE}) AS ix",
    ]


def _filter_pixels_near_cells(
    pixels: DataFrame, cells: DataFrame, by: Sequence[str], radius_degrees: float
) -> DataFrame:
    """Keep pixels whose one-degree tile is within the search radius of a tile containing one of `cells`."""
    lat_margin = math.ceil(radius_degrees)
    # A degree of longitude is shortest on the poleward side; near a pole every longitude is within the radius.
    min_lon_scale = f"cos(radians(abs(south) + {lat_margin + 1}))"
    lon_margin = f"IF({min_lon_scale} > 0.05, ceil({radius_degrees * 1.1}D / {min_lon_scale}), 270)"
    tile_corner_exprs = (
        f"89 - iy div {CELLS_PER_DEGREE} AS south",
        f"ix div {CELLS_PER_DEGREE} - 90 AS west",
    )
    tiles = (
        cells.selectExpr(*by, *tile_corner_exprs)
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence(west - {lon_margin}, west + {lon_margin})) AS tile_x",
        )
        .selectExpr(
            *by,
            "tile_x",
            f"explode(sequence(south - {lat_margin}, south + {lat_margin})) AS tile_y",
        )
    )
    tiled_pixels = pixels.withColumns({"tile_x": floor("lon"), "tile_y": floor("lat")})
    return tiled_pixels.join(
        materialize(tiles.distinct(), "tiles-in-reach"), tiles.columns, "left_semi"
    )


def _explode_cells_sql(offset: str, radius: str) -> str:
    """Return SQL that explodes the indices of cells centred within `radius` of `offset` (degrees from the first centre)."""
    first = f"int(greatest(ceil(({offset} - {radius} - {_TOLERANCE_DEGREES}) * {CELLS_PER_DEGREE}), 0))"
    last = f"int(least(floor(({offset} + {radius} + {_TOLERANCE_DEGREES}) * {CELLS_PER_DEGREE}), {GRID_SIDE - 1}))"
    return f"explode(IF({first} <= {last}, sequence({first}, {last}), NULL))"


def regrid_bucket_mean(
    pixels: DataFrame,
    value_columns: Sequence[str],
    resolution_degrees: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Average the pixels that fall in each cell of a hemisphere grid, ignoring NaN values."""
    max_index = math.ceil(180 / resolution_degrees) - 1
    iy = floor((90 - col("lat")) / resolution_degrees)
    ix = floor((col("lon") + 90) / resolution_degrees)
    return (
        pixels.filter(
            is_not_null_or_nan("lon")
            & is_not_null_or_nan("lat")
            & iy.between(0, max_index)
            & ix.between(0, max_index)
        )
        .groupBy(*by, iy.cast("int").alias("iy"), ix.cast("int").alias("ix"))
        .agg(
            count("*").alias("n_pixels"),
            *[avg(nan_to_null(name)).alias(name) for name in value_columns],
        )
    )
