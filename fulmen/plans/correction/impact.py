"""Jobs that analyse the impact of the parallax correction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from fulmen.functions.numbers import nan_to_null
from fulmen.functions.times import utc_date
from fulmen.operators import impact
from fulmen.operators.correction import with_correction_details
from fulmen.operators.storms import deduplicate_flashes
from fulmen.plans.correction.products import build_shift_lookup
from fulmen.sources.tables import read_observations, read_saved_flashes


def flash_parallax_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw flash with its lookup cell, its shifts, and its position before and after correction."""
    flashes_df = read_observations(spark, data_dir, "raw_flashes").filter(
        isnotnull("time_ns")
    )
    deduplicated_df = flashes_df.select(
        "flash_id", "file_id", "time_ns", "latitude", "longitude"
    ).distinct()
    detail_df = with_correction_details(
        deduplicated_df, build_shift_lookup(spark, data_dir), utc_date("time_ns")
    )
    return detail_df.drop("time_ns").withColumns(
        {name: nan_to_null(name) for name in ("latitude", "longitude")}
    )


def correction_outcome_by_ring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise group displacement and loss by distance from the sub-satellite point."""
    groups_df = read_observations(spark, data_dir, "raw_groups")
    return impact.summarize_outcomes_by_ring(
        groups_df, build_shift_lookup(spark, data_dir)
    )


def parallax_map_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare flash counts per quarter-degree cell before and after correction."""
    flashes_df = read_observations(spark, data_dir, "raw_flashes")
    return impact.compare_cell_counts(flashes_df, build_shift_lookup(spark, data_dir))


def lut_year_wrap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how calendar-based December/January interpolation would change flashes near the year boundary."""
    flashes_df = read_observations(spark, data_dir, "raw_flashes")
    return impact.compare_year_wrap_rules(
        flashes_df, build_shift_lookup(spark, data_dir)
    )


def parallax_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the apparent position of each saved flash, for overlaying on uncorrected cloud imagery."""
    flashes_df = deduplicate_flashes(read_saved_flashes(spark, data_dir))
    apparent_positions_df = impact.seen_positions(
        flashes_df, build_shift_lookup(spark, data_dir).materialized()
    )
    return apparent_positions_df.select("flash_id", "status", "seen_lat", "seen_lon")
