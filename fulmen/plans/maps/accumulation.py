"""Jobs that produce point and gridded datasets for lightning maps."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from fulmen.functions.geo import GLOBAL_BBOX, MAP_BBOX, Box, grid_cell_columns
from fulmen.functions.numbers import floor_div, replace_nans_with_nulls
from fulmen.functions.periods import DAY, HOUR
from fulmen.functions.times import HOUR_NS, slot_start, time_summary_aggs, utc_timestamp
from fulmen.operators import sketches
from fulmen.operators.correction import correct_by_unit
from fulmen.operators.events import assemble_events
from fulmen.operators.gridding import Grid, points_with_hour_of_day, pyramid
from fulmen.operators.lookup import ShiftLookup
from fulmen.operators.ordering import salted_order_by
from fulmen.operators.storms import deduplicate_flashes
from fulmen.plans.correction.products import (
    Selection,
    load_corrected,
    build_shift_lookup,
)
from fulmen.sources.place_copy import load_box
from fulmen.sources.registry import GROUPS
from fulmen.sources.schemas import FETCH_RUN
from fulmen.sources.store import load_data_sets, load_named_data_sets, write_table
from fulmen.sources.tables import read_observations, read_saved_flashes, read_table
from fulmen.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

type Names = Sequence[str] | None


def read_saved(
    spark: SparkSession,
    data_dir: str,
    files: Names,
    data_sets: Names,
    bbox_hint: Box | None = None,
) -> DataFrame:
    """Read the saved `data_sets` (paths, of any product) if given, otherwise the saved flashes in `files`.

    `bbox_hint` allows rows outside the bounding box to be pruned, but is not an exact filter.
    """
    if not data_sets:
        return read_saved_flashes(spark, data_dir, files)
    return (
        load_box(spark, data_sets, bbox_hint)
        if bbox_hint
        else load_data_sets(spark, data_sets)
    )


def _load_saved(
    spark: SparkSession,
    data_dir: str,
    files: Names,
    data_sets: Names,
    bbox_hint: Box | None = None,
) -> DataFrame:
    observations = read_saved(spark, data_dir, files, data_sets, bbox_hint)
    log.info(
        "Loaded %d observations with columns %s",
        observations.count(),
        observations.dtypes,
    )
    return observations


def _ids(observations: DataFrame) -> list[str]:
    return [
        name
        for name in ("flash_id", "group_id", "event_id")
        if name in observations.columns
    ]


def accumulation_map(
    spark: SparkSession, data_dir: str, files: Names = None, data_sets: Names = None
) -> DataFrame:
    """Count saved observations on the one-degree map grid, empty cells included."""
    return Grid().totals(_load_saved(spark, data_dir, files, data_sets))


def data_set_maps(spark: SparkSession, data_sets: Sequence[str]) -> DataFrame:
    """Return the row count, fetched row count and time range per saved dataset (a path) and non-empty map cell.

    `n_saved` is the dataset's total row count, including rows outside the map.
    """
    schema = f"time_ns bigint, latitude double, longitude double, {FETCH_RUN} string, saved_name string"
    observations = load_named_data_sets(spark, data_sets, schema)
    grid = Grid()
    n_obs, first_time, last_time = time_summary_aggs()
    aggs = n_obs, count(FETCH_RUN).alias("n_fetched"), first_time, last_time
    # Rows outside the map are grouped into one null cell, so each window partition is bounded by the grid size plus one.
    cells = (
        grid.place(observations, keep_outside=True)
        .groupBy("saved_name", "iy", "ix")
        .agg(*aggs)
    )
    with_totals = cells.withColumn(
        "n_saved", F.sum("n_obs").over(Window.partitionBy("saved_name"))
    )
    return with_totals.dropna(subset=["saved_name", "iy"]).select(
        "saved_name",
        *grid.centres(),
        "n_obs",
        "n_fetched",
        "first_time_ns",
        "last_time_ns",
        "n_saved",
    )


def grid_totals_area(
    spark: SparkSession,
    data_dir: str,
    area: Sequence[float] = (10, -5, -10, 15),
    resolution: float = 0.375,
    files: Names = None,
    data_sets: Names = None,
) -> DataFrame:
    """Count saved observations on a grid of a chosen area (north, south, west, east) and resolution."""
    grid = Grid(Box(*area), resolution)
    return grid.totals(read_saved(spark, data_dir, files, data_sets, grid.surroundings))


def hour_point_map(
    spark: SparkSession, data_dir: str, files: Names = None, data_sets: Names = None
) -> DataFrame:
    """Return the lightning map points sorted by time, with the UTC hour used to colour each one."""
    observations = read_saved(spark, data_dir, files, data_sets)
    points = points_with_hour_of_day(
        observations.select(*_ids(observations), "time_ns", "latitude", "longitude")
    )
    return salted_order_by(points, "time_ns", *_ids(observations))


def point_map_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of flashes for plotting, so that sparse regions and hours stay visible."""
    return sketches.sample_flashes_stratified(
        deduplicate_flashes(read_saved_flashes(spark, data_dir)), per_stratum, seed
    )


def saved_box_extract(
    spark: SparkSession,
    data_dir: str,
    box: Sequence[float] = (20, -20, -20, 20),
    files: Names = None,
    data_sets: Names = None,
) -> DataFrame:
    """The saved observations inside a box (north, south, west, east) with all their variables, in time order."""
    observations = replace_nans_with_nulls(
        _load_saved(spark, data_dir, files, data_sets, Box(*box)).filter(
            Box(*box).holds()
        )
    )
    columns = list(observations.columns)
    columns.insert(
        columns.index("time_ns") + 1, utc_timestamp("time_ns").alias("obs_time")
    )
    return salted_order_by(observations, "time_ns", *_ids(observations)).select(columns)


def grid_pyramid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the `pyramid` table: flash grids from 2 degrees (zoom 0) to 0.125 degrees (zoom 4)."""
    levels = pyramid(
        read_saved_flashes(spark, data_dir), Grid(MAP_BBOX, 0.125), zooms=5
    )
    return write_table(
        levels, resolve_output_folder(spark, out_dir), "pyramid", partition_by=["zoom"]
    )


def raw_to_accumulation_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lookup: ShiftLookup | None = None,
) -> DataFrame:
    """Write the `accumulation` table: counts of corrected flashes, groups and events per map cell."""
    lookup, grid = lookup or build_shift_lookup(spark, data_dir), Grid()
    chunks = read_table(spark, data_dir, "raw_event_chunks")
    products = {
        "n_flashes": (read_observations(spark, data_dir, "raw_flashes"), DAY),
        "n_groups": (read_observations(spark, data_dir, "raw_groups"), HOUR),
        "n_events": (assemble_events(chunks, values=["latitude", "longitude"]), HOUR),
    }
    gridded_dfs = [
        grid.place(correct_by_unit(raw_df, lookup, unit)).select(
            "iy", "ix", lit(index).alias("product")
        )
        for index, (raw_df, unit) in enumerate(products.values())
    ]
    counts = [
        count_if(col("product") == index).alias(name)
        for index, name in enumerate(products)
    ]
    totals = (
        reduce(DataFrame.union, gridded_dfs)
        .groupBy("iy", "ix")
        .agg(*counts)
        .select(*grid.centres(), *products)
    )
    return write_table(totals, resolve_output_folder(spark, out_dir), "accumulation")


def flash_extent_density(
    spark: SparkSession, data_dir: str, lookup: ShiftLookup | None = None
) -> DataFrame:
    """Count distinct flashes and groups per hour and 0.125-degree cell, based on corrected group positions."""
    groups = load_corrected(spark, data_dir, Selection(GROUPS), HOUR, lookup).filter(
        GLOBAL_BBOX.holds()
    )
    counts = groups.groupBy(
        floor_div("time_ns", HOUR_NS).alias("hour_start"), *grid_cell_columns(0.125)
    ).agg(
        count_distinct("flash_id").alias("n_flashes"),
        count_distinct("group_id").alias("n_groups"),
    )
    return counts.withColumn("hour_start", slot_start("hour_start", HOUR_NS))


def approx_busy_cells(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the heavy hitters: 0.125-degree cells that contain a large share of all raw groups."""
    return sketches.find_heavy_hitter_cells(
        read_table(spark, data_dir, "raw_groups"), min_share
    )
