"""Drawing maps of any number of observations: Spark reduces them to pixels, and each task encodes its tiles.

A layer has one row per drawn pixel, with `iy`, `ix`, the `n_obs` behind it and a `colour` of the palette.
"""

import colorsys
import math
import struct
import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    hypot,
    least,
    lit,
    log,
    sequence,
)

from fulmen.functions.geo import GLOBAL_BBOX
from fulmen.functions.numbers import floor_div
from fulmen.functions.times import hour_of_day
from fulmen.operators.coverage import outline_edges
from fulmen.operators.gridding import Grid

TILE_SIDE = 1_024
# Counts at or above this get the last colour of the logarithmic scale.
FULL_SCALE = 5_000

# Palette index 0 is transparent, followed by a violet-to-red rainbow and then black for the camera outlines.
RAINBOW_COLOURS = 240
OUTLINE_COLOUR = RAINBOW_COLOURS + 1
_VIOLET_HUE = 0.8


def build_accumulation_layer(
    observations: DataFrame, grid: Grid, full_scale: int = FULL_SCALE
) -> DataFrame:
    """Pixels coloured by their number of observations, on a logarithmic scale."""
    counts = grid.place(observations).groupBy("iy", "ix").agg(count("*").alias("n_obs"))
    return counts.withColumn(
        "colour",
        _rainbow_colour_index(least(log("n_obs") / math.log(full_scale), lit(1.0))),
    )


def build_hour_layer(observations: DataFrame, grid: Grid) -> DataFrame:
    """Build a layer that colours pixels by the UTC hour of their latest observation, as if drawn in time order."""
    colour = _rainbow_colour_index(hour_of_day("max(time_ns)") / 23)
    return (
        grid.place(observations)
        .groupBy("iy", "ix")
        .agg(count("*").alias("n_obs"), colour.alias("colour"))
    )


def build_outline_layer(outlines: DataFrame, grid: Grid) -> DataFrame:
    """Rasterize the outlines of the cameras' fields of view into a layer."""
    start, end = col("edge.a"), col("edge.b")
    n_steps = (
        ceil(
            hypot(end["lat"] - start["lat"], end["lon"] - start["lon"])
            / grid.resolution
        )
        + 1
    )
    fraction = col("step") / n_steps
    points = (
        outline_edges(outlines)
        .filter(
            GLOBAL_BBOX.holds("edge.a.lat", "edge.a.lon")
            & GLOBAL_BBOX.holds("edge.b.lat", "edge.b.lon")
        )
        .withColumn("step", explode(sequence(lit(0), n_steps)))
        .withColumn("latitude", start["lat"] + (end["lat"] - start["lat"]) * fraction)
        .withColumn("longitude", start["lon"] + (end["lon"] - start["lon"]) * fraction)
    )
    return grid.place(points).select(
        "iy", "ix", lit(0).alias("n_obs"), lit(OUTLINE_COLOUR).alias("colour")
    )


def render_png_tiles(
    grid: Grid, *layers: DataFrame, side: int = TILE_SIDE
) -> DataFrame:
    """Render the non-empty tiles, returning `tile_y` (counted from the north), `tile_x`, `n_obs` and `png`."""
    height = grid.latitudes.size
    width = grid.longitudes.size
    pixels = (
        reduce(DataFrame.unionByName, layers)
        .groupBy("iy", "ix")
        .agg(F.sum("n_obs").alias("n_obs"), F.max("colour").alias("colour"))
        .withColumn("line", height - 1 - col("iy"))
        .withColumns(
            {"tile_y": floor_div("line", side), "tile_x": floor_div("ix", side)}
        )
    )

    def render_tile(tile_key: tuple, tile_pixels: pa.Table) -> pa.Table:
        tile_y, tile_x = (index.as_py() for index in tile_key)
        image = np.zeros(
            (min(side, height - tile_y * side), min(side, width - tile_x * side)),
            np.uint8,
        )
        image[
            tile_pixels["line"].to_numpy() % side, tile_pixels["ix"].to_numpy() % side
        ] = tile_pixels["colour"].to_numpy()
        n_obs = tile_pixels["n_obs"].to_numpy().sum()
        return pa.table(
            {
                "tile_y": [tile_y],
                "tile_x": [tile_x],
                "n_obs": [n_obs],
                "png": [_encode_png(image)],
            }
        )

    return pixels.groupBy("tile_y", "tile_x").applyInArrow(
        render_tile, "tile_y long, tile_x long, n_obs long, png binary"
    )


def _rainbow_colour_index(fraction: Column) -> Column:
    return (1 + F.round(fraction * (RAINBOW_COLOURS - 1))).cast("int")


def _encode_png(image: np.ndarray) -> bytes:
    """Encode an array of palette indices as an 8-bit indexed-colour PNG."""

    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            len(data).to_bytes(4)
            + chunk_type
            + data
            + zlib.crc32(chunk_type + data).to_bytes(4)
        )

    rainbow = [
        colorsys.hsv_to_rgb(hue, 1, 255)
        for hue in np.linspace(_VIOLET_HUE, 0, RAINBOW_COLOURS)
    ]
    palette = np.array([(255, 255, 255), *rainbow, (0, 0, 0)]).astype(np.uint8)
    unfiltered_scanlines = np.pad(image, ((0, 0), (1, 0)))
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            encode_chunk(
                b"IHDR",
                struct.pack(">IIBBBBB", image.shape[1], image.shape[0], 8, 3, 0, 0, 0),
            ),
            encode_chunk(b"PLTE", palette.tobytes()),
            encode_chunk(b"tRNS", b"\0"),
            encode_chunk(b"IDAT", zlib.compress(unfiltered_scanlines.tobytes())),
            encode_chunk(b"IEND", b""),
        ]
    )
