"""Jobs that interpolate, regrid, store and validate the monthly lookup tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    dayofyear,
    element_at,
    explode,
    isnan,
    lit,
)

from fulmen.functions.months import MONTH_NAMES, MONTHS, month_interpolation_columns
from fulmen.functions.numbers import nan_to_null, replace_nans_with_nulls
from fulmen.functions.times import utc_date
from fulmen.operators import lut
from fulmen.operators.lookup import ShiftLookup
from fulmen.operators.regrid import regrid_bucket_mean, regrid_nearest
from fulmen.sources.store import read_with_schema_of, overwrite_partitions
from fulmen.sources.tables import read_table
from fulmen.sources.workspace import materialize, resolve_output_folder, tidied

log = logging.getLogger(__name__)


def _interpolate_shifts(
    spark: SparkSession, data_dir: str, dates: Sequence[str]
) -> DataFrame:
    """Interpolate each pixel's position and shifts to the given ISO dates."""
    dates_df = spark.range(1).select(
        explode(lit(sorted(set(dates))).cast("array<date>")).alias("lut_date")
    )
    pixels = lut.interpolate(read_table(spark, data_dir, "lut_native"), dates_df)
    return pixels.withColumns(lut.shift_columns()).select(
        "lut_date", "src_id", "lon", "lat", *lut.SHIFT_COLUMNS
    )


def _regrid_shifts(spark: SparkSession, data_dir: str, date: str) -> DataFrame:
    pixels = materialize(_interpolate_shifts(spark, data_dir, [date]), "dated-pixels")
    cells = regrid_nearest(pixels, pixels.count()).join(pixels, "src_id")
    return replace_nans_with_nulls(
        cells.select("iy", "ix", "src_id", "distance_km", *lut.SHIFT_COLUMNS)
    )


def lut_month_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each date with flashes, return the two months to interpolate between and the weight of the second."""
    raw_dates = read_table(spark, data_dir, "raw_flashes").select(
        utc_date("flash_time").alias("obs_date")
    )
    saved_dates = read_table(spark, data_dir, "saved_flashes").select(
        utc_date("time_ns")
    )
    dates = (
        raw_dates.union(saved_dates)
        .dropna()
        .distinct()
        .withColumns(month_interpolation_columns("obs_date"))
    )
    return dates.select(
        "obs_date",
        dayofyear("obs_date").alias("day_of_year"),
        "month_a",
        "month_b",
        *[
            element_at(lit(list(MONTH_NAMES)), col(f"month_{suffix}")).alias(
                f"name_{suffix}"
            )
            for suffix in "ab"
        ],
        (col("elapsed") / col("span")).alias("weight"),
    )


def lut_interpolate(
    spark: SparkSession,
    data_dir: str,
    dates: Sequence[str] = ("2025-01-01", "2025-03-15", "2025-03-25"),
) -> DataFrame:
    """Interpolate the lookup pixels to the given dates and convert their corrected positions to shifts."""
    return replace_nans_with_nulls(_interpolate_shifts(spark, data_dir, dates))


def lut_regrid_nearest(
    spark: SparkSession, data_dir: str, date: str = "2025-03-25"
) -> DataFrame:
    """Regrid one date's shifts to the regular grid, using each cell's nearest pixel within 50 km."""
    return _regrid_shifts(spark, data_dir, date).drop("distance_km")


def lut_regrid_approx(
    spark: SparkSession, data_dir: str, date: str = "2025-03-25"
) -> DataFrame:
    """Regrid one date's shifts by approximate nearest neighbour, including the distance to the matched pixel.

    A match may be up to 1.5 times as far as the nearest pixel. This tolerance lets a tree search stop early but does
    not speed up the join used here, so the exact nearest neighbour is returned.
    """
    return _regrid_shifts(spark, data_dir, date)


def lut_regrid_bucket_mean(
    spark: SparkSession, data_dir: str, degrees: float = 1.0
) -> DataFrame:
    """Average the monthly shifts over the pixels in each grid cell."""
    pixels = read_table(spark, data_dir, "lut_native").withColumns(lut.shift_columns())
    return regrid_bucket_mean(pixels, lut.SHIFT_COLUMNS, degrees, by=["month_no"])


@tidied
def lut_grid_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Sequence[int] = MONTHS,
) -> DataFrame:
    """Precompute and store the regridded monthly tables, and return summary statistics by month and grid row.

    `<out_dir>/grid` is partitioned by month, and only the partitions in `months` are overwritten. A compact form
    is saved alongside it, which correction runs load with `ShiftLookup.load(spark, out_dir)`.
    """
    folder = resolve_output_folder(spark, out_dir)
    lookup = ShiftLookup.prepare(read_table(spark, data_dir, "lut_native")).save(folder)
    log.info(
        "All twelve months exist: %s. They share their pixel positions: %s",
        lookup.profile.months == list(MONTHS),
        lookup.profile.shared_geometry,
    )
    cells = lookup.monthly_cells().filter(col("month_no").isin(list(months)))
    overwrite_partitions(cells, f"{folder}/grid", "month_no")
    return (
        read_with_schema_of(cells, f"{folder}/grid")
        .groupBy("month_no", "iy")
        .agg(
            count("*").alias("n_cells"),
            count_if(isnan("dlon") | isnan("dlat") | isnan("dtime_ms")).alias(
                "n_undefined"
            ),
            avg(F.abs(nan_to_null("dlon"))).alias("mean_abs_dlon"),
            avg(F.abs(nan_to_null("dlat"))).alias("mean_abs_dlat"),
            avg(nan_to_null("dtime_ms")).alias("mean_dtime_ms"),
        )
    )


def lut_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each monthly table for completeness, consistent geometry, undefined pixels and shift magnitude."""
    return lut.validate(read_table(spark, data_dir, "lut_native"))
