"""Jobs that render lightning maps as transparent PNG tiles for overlaying on any base map."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from fulmen.functions.geo import MAP_BBOX, Box
from fulmen.operators import raster
from fulmen.operators.gridding import Grid
from fulmen.plans.maps.accumulation import Names, read_saved
from fulmen.sources.files import SharedFolder
from fulmen.sources.store import write_table
from fulmen.sources.tables import read_table
from fulmen.sources.workspace import (
    mark_complete,
    new_version_path,
    resolve_output_folder,
)


def save_picture(
    layer: DataFrame, grid: Grid, outlines: DataFrame | None, folder: str, name: str
) -> DataFrame:
    """Render a layer with optional camera outlines on top, and write it to the `<name>_tiles` table and image files.

    Each call creates a new version of `<name>`, in which every image `<tile_y>_<tile_x>.png` has a world file
    that georeferences it for GIS tools.
    """
    layers = (
        [layer]
        if outlines is None
        else [layer, raster.build_outline_layer(outlines, grid)]
    )
    tiles = write_table(raster.render_png_tiles(grid, *layers), folder, f"{name}_tiles")
    resolution = grid.resolution
    max_iy = grid.latitudes.size - 1
    version_path = new_version_path(folder, name)

    def write_images(rows: Iterator[Row]) -> None:
        image_folder = SharedFolder(version_path)
        for tile in rows:
            west = grid.area.west + (tile.tile_x * raster.TILE_SIDE + 0.5) * resolution
            north = (
                grid.area.south
                + (max_iy - tile.tile_y * raster.TILE_SIDE + 0.5) * resolution
            )
            world_file = "".join(
                f"{value}\n" for value in (resolution, 0, 0, -resolution, west, north)
            )
            for suffix, content in (("png", tile.png), ("pgw", world_file.encode())):
                with image_folder.create(
                    f"{tile.tile_y}_{tile.tile_x}.{suffix}"
                ) as file:
                    file.write(content)

    tiles.foreachPartition(write_images)
    mark_complete(tiles.sparkSession, version_path)
    return tiles


def accumulation_map_tiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: Names = None,
    area: Sequence[float] = MAP_BBOX,
    resolution: float = 0.125,
    full_scale: int = raster.FULL_SCALE,
    data_sets: Names = None,
) -> DataFrame:
    """Render saved flash counts on a logarithmic colour scale, with the cameras' fields of view."""
    grid = Grid(Box(*area), resolution)
    layer = raster.build_accumulation_layer(
        read_saved(spark, data_dir, files, data_sets), grid, full_scale
    )
    outlines = read_table(spark, data_dir, "camera_outlines")
    return save_picture(
        layer, grid, outlines, resolve_output_folder(spark, out_dir), "accumulation_map"
    )


def hour_map_tiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: Names = None,
    area: Sequence[float] = MAP_BBOX,
    resolution: float = 0.125,
    data_sets: Names = None,
) -> DataFrame:
    """Render saved flashes coloured by UTC hour, with the cameras' fields of view."""
    grid = Grid(Box(*area), resolution)
    layer = raster.build_hour_layer(read_saved(spark, data_dir, files, data_sets), grid)
    outlines = read_table(spark, data_dir, "camera_outlines")
    return save_picture(
        layer, grid, outlines, resolve_output_folder(spark, out_dir), "hour_map"
    )
