"""Bounded-size summaries: approximate quantiles, distinct counts, heavy hitters and samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    shiftleft,
    xxhash64,
)

from fulmen.functions.geo import GLOBAL_BBOX, grid_cell_columns
from fulmen.functions.numbers import is_measure
from fulmen.functions.times import hour_of_day, utc_date
from fulmen.operators.events import PIXEL_COLUMNS
from fulmen.operators.ordering import top_n_per_group

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1/2,000.
QUANTILE_ACCURACY = 2_000
# 2**14 registers take 8 kB and give a standard error of 0.8 percent.
SKETCH_BITS = 14


def _group_by_camera_day(events: DataFrame):
    return events.filter(isnotnull("time_ns")).groupBy(
        "sector", utc_date("time_ns").alias("obs_date")
    )


def estimate_radiance_quantiles(events: DataFrame) -> DataFrame:
    """Return the count and approximate radiance quantiles of events with a valid radiance, per camera and day."""
    estimates = percentile_approx(
        "radiance", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return _group_by_camera_day(events.filter(is_measure("radiance"))).agg(
        count("*").alias("n_events"),
        *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)],
    )


def pixel_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog `sketch` of the active pixels, per camera and day."""
    row, column = (col(name).cast("long") for name in PIXEL_COLUMNS)
    pixel_id = shiftleft(row, 32).bitwiseOR(column.bitwiseAND(2**32 - 1))
    return _group_by_camera_day(events.filter(pixel_id.isNotNull())).agg(
        count("*").alias("n_events"),
        hll_sketch_agg(pixel_id, SKETCH_BITS).alias("sketch"),
    )


def estimate_active_pixels(sketches: DataFrame) -> DataFrame:
    """Estimate each camera's daily and cumulative distinct pixel counts using only the daily sketches."""
    cumulative_window = (
        Window.partitionBy("sector")
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sketches.select(
        "sector",
        "obs_date",
        "n_events",
        hll_sketch_estimate("sketch").alias("day_pixels"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "pixels_so_far"
        ),
    )


def find_heavy_hitter_cells(
    observations: DataFrame, min_share: float = 0.002, cell_degrees: float = 0.125
) -> DataFrame:
    """The cells that hold at least `min_share` of the located observations.

    A task's table of cell counts is bounded by the grid and merges in parallel, so it serves as the sketch
    and the estimates carry no error.
    """
    counts = (
        observations.filter(GLOBAL_BBOX.holds())
        .groupBy(*grid_cell_columns(cell_degrees))
        .agg(count("*").alias("est_obs"))
    )
    with_total = counts.withColumn("n_total", counts.agg(F.sum("est_obs")).scalar())
    return with_total.filter(col("est_obs") >= col("n_total") * min_share * (1 - 1e-12))


def sample_flashes_stratified(
    flashes: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `per_stratum` deduplicated flashes per five-degree cell and hour of day, with sampling weights.

    Taking the flashes with the lowest seeded hash gives a uniform sample that is independent of row order.
    """
    stratum_keys = ["cell_y", "cell_x", "hour_of_day"]
    points = flashes.select(
        "flash_id",
        *grid_cell_columns(5),
        hour_of_day("time_ns").alias("hour_of_day"),
        "latitude",
        "longitude",
    )
    sampled = top_n_per_group(
        points, stratum_keys, [xxhash64(lit(seed), "flash_id"), "flash_id"], per_stratum
    )
    # Safe to broadcast: there are at most 37 * 73 * 24 strata globally.
    stratum_sizes = broadcast(points.groupBy(stratum_keys).count())
    weight = col("count") / least("count", lit(per_stratum))
    return sampled.join(stratum_sizes, stratum_keys).select(
        *points.columns, weight.alias("weight")
    )
