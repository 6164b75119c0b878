"""Spatial and temporal lightning statistics computed from saved flashes.

Saved files overlap, so flashes are counted by distinct `flash_id`. All window functions run over counts aggregated
by cell and date or time slot, so window partition size depends on the time range, not on the cell's flash volume.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_sub,
    dayofmonth,
    floor,
    last_day,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    radians,
    row_number,
    sin,
    sort_array,
    struct,
    transform,
    trunc,
    try_element_at,
)

from fulmen.functions.geo import (
    EARTH_RADIUS_KM,
    GLOBAL_BBOX,
    grid_cell_index,
    grid_cell_columns,
)
from fulmen.functions.numbers import floor_div
from fulmen.functions.times import MINUTE_NS, SECOND_NS, slot_start, utc_date
from fulmen.operators.gridding import explode_by_offsets, neighbour_offsets

CELL_KEY = ["cell_y", "cell_x"]
_SECONDS_PER_DEGREE = 240


def _count_flashes() -> Column:
    return count_distinct("flash_id").alias("n_flashes")


def monthly_density(flashes: DataFrame) -> DataFrame:
    """Compute flashes per square kilometre per day, by month and one-degree cell."""
    south_lat = col("cell_y")
    area = (
        EARTH_RADIUS_KM**2
        * math.radians(1)
        * (sin(radians(south_lat + 1)) - sin(radians(south_lat)))
    )
    return (
        flashes.filter(GLOBAL_BBOX.holds())
        .groupBy(
            trunc(utc_date("time_ns"), "month").alias("month_start"),
            least(grid_cell_index("latitude", 1), lit(89)).alias("cell_y"),
            grid_cell_index("longitude", 1).alias("cell_x"),
        )
        .agg(_count_flashes())
        .withColumn("area_km2", area)
        .withColumn(
            "density",
            col("n_flashes") / col("area_km2") / dayofmonth(last_day("month_start")),
        )
    )


def diurnal_cycle(flashes: DataFrame, cell_degrees: float = 5) -> DataFrame:
    """Return each active cell's flash count, share and peak flag for all 24 hours of local solar time."""
    solar_seconds = floor_div("time_ns", SECOND_NS) + floor(
        col("longitude") * _SECONDS_PER_DEGREE
    )
    solar_hour = (pmod(solar_seconds, lit(24 * 3600)) / 3600).cast("int")
    by_hour = map_from_entries(collect_list(struct("solar_hour", "n_flashes")))
    hourly_counts = transform(
        lit(list(range(24))),
        lambda hour: coalesce(try_element_at("by_hour", hour), lit(0)),
    )
    return (
        flashes.filter(GLOBAL_BBOX.holds())
        .groupBy(*grid_cell_columns(cell_degrees), solar_hour.alias("solar_hour"))
        .agg(_count_flashes())
        .groupBy(CELL_KEY)
        .agg(
            by_hour.alias("by_hour"),
            F.sum("n_flashes").alias("total"),
            F.max("n_flashes").alias("most"),
        )
        .withColumn("day", hourly_counts)
        .select("*", posexplode("day").alias("solar_hour", "n_flashes"))
        .select(
            *CELL_KEY,
            "solar_hour",
            "n_flashes",
            (col("n_flashes") / col("total")).alias("hour_share"),
            (col("solar_hour") + 1 == array_position("day", col("most"))).alias(
                "is_peak"
            ),
        )
    )


def find_hotspots(
    flashes: DataFrame,
    top_n: int = 100,
    cell_degrees: float = 0.25,
    separation: int = 4,
) -> DataFrame:
    """Return the `top_n` cells by flash count that are local maxima within `separation` cells, ranked by `place`."""
    sort_key = struct((-col("n_flashes")).alias("quietness"), *CELL_KEY)
    gridded = flashes.filter(GLOBAL_BBOX.holds()).select(
        *grid_cell_columns(cell_degrees), "flash_id", "time_ns"
    )
    cells = (
        gridded.groupBy(CELL_KEY)
        .agg(_count_flashes())
        .select(*CELL_KEY, sort_key.alias("standing"))
    )

    # All cells in a block are within `separation` of each other, so only its top cell can be a local maximum.
    blocks = cells.groupBy(*[floor_div(axis, separation + 1) for axis in CELL_KEY])
    candidates = blocks.agg(F.min("standing").alias("own")).select(
        "own", "own.cell_y", "own.cell_x"
    )
    hotspots = (
        explode_by_offsets(
            candidates, [(0, 0), *neighbour_offsets(separation)], *CELL_KEY
        )
        .join(cells, CELL_KEY)
        .groupBy("own")
        .agg(F.min("standing").alias("best"))
        .filter(col("own") == col("best"))
        .orderBy("own")
        .limit(top_n)
        .agg(sort_array(collect_list("own")).alias("ranking"))
        .select(posexplode("ranking").alias("position", "own"))
        .select(
            (col("position") + 1).alias("place"),
            "own.cell_y",
            "own.cell_x",
            (-col("own.quietness")).alias("n_flashes"),
        )
    )
    return (
        gridded.join(broadcast(hotspots), CELL_KEY)
        .groupBy(hotspots.columns)
        .agg(count_distinct(utc_date("time_ns")).alias("n_days"))
    )


def compute_thunder_days(flashes: DataFrame, cell_degrees: float = 1) -> DataFrame:
    """Return each cell's number of lightning days, longest run of consecutive lightning days and busiest day."""
    by_day = flashes.filter(GLOBAL_BBOX.holds()).groupBy(
        *grid_cell_columns(cell_degrees), utc_date("time_ns").alias("date")
    )
    # Gaps and islands: within a run of consecutive dates, the date minus its row number is constant.
    run_key = date_sub(
        "date", row_number().over(Window.partitionBy(CELL_KEY).orderBy("date"))
    )
    return (
        by_day.agg(_count_flashes())
        .select(
            *CELL_KEY,
            run_key.alias("run"),
            struct((-col("n_flashes")).alias("quietness"), "date").alias("day"),
        )
        .groupBy(*CELL_KEY, "run")
        .agg(count("*").alias("length"), F.min("day").alias("day"))
        .groupBy(CELL_KEY)
        .agg(
            F.sum("length").alias("n_days"),
            F.max("length").alias("longest_run"),
            F.min("day")["date"].alias("busiest_date"),
            (-F.min("day")["quietness"]).alias("busiest_flashes"),
        )
    )


def count_at_slot_offset(offset: int, count_column: str = "n_flashes") -> Column:
    """Return the cell's count `offset` slots after the current row's `slot`, or 0 if that slot has no row."""
    window = Window.partitionBy(CELL_KEY).orderBy("slot").rangeBetween(offset, offset)
    return coalesce(F.sum(count_column).over(window), lit(0))


def detect_lightning_jumps(
    flashes: DataFrame,
    slot_ns: int = 2 * MINUTE_NS,
    lookback: int = 5,
    min_flashes: int = 5,
) -> DataFrame:
    """Find slots where a one-degree cell's flash count rises by over two standard deviations of its recent deltas."""
    by_slot = flashes.filter(GLOBAL_BBOX.holds()).groupBy(
        *grid_cell_columns(1), floor_div("time_ns", slot_ns).alias("slot")
    )
    deltas = {
        f"rise_{lag}": count_at_slot_offset(-lag) - count_at_slot_offset(-lag - 1)
        for lag in range(lookback + 1)
    }

    # Test delta > 2 * stddev in squared, division-free form so borderline cases use exact integer arithmetic.
    delta, *prior_deltas = (col(name).cast("decimal(16, 0)") for name in deltas)
    scaled_variance = lookback * sum(value * value for value in prior_deltas) - sum(
        prior_deltas
    ) * sum(prior_deltas)
    divisor = lookback * (lookback - 1)
    return (
        by_slot.agg(_count_flashes())
        .withColumns(deltas)
        .filter(
            (col("n_flashes") >= min_flashes)
            & (delta > 0)
            & (delta * delta * divisor > 4 * scaled_variance)
        )
        .select(
            *CELL_KEY,
            slot_start("slot", slot_ns).alias("slot_start"),
            "n_flashes",
            col("rise_0").alias("rise"),
            (scaled_variance.cast("double") / divisor).alias("prior_variance"),
        )
    )
