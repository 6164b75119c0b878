"""Finding the parallax and travel-time shifts of observations without shuffling them.

Three tables serve every date: the nearest pixel of each grid cell, each pixel's monthly values, and the month
weights of each day of the year. Observations are joined to them and interpolate their own date, so nothing
here grows with the observations or with the number of days in a run.
"""

import json
import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
)

from fulmen.functions.months import (
    MONTH_NAMES,
    MONTHS,
    YearWrapMode,
    interpolate_monthly,
    calendar_day,
    month_interpolation_columns,
)
from fulmen.functions.times import MILLISECOND_NS
from fulmen.operators import lut
from fulmen.operators.columns import with_columns_no_inline
from fulmen.operators.regrid import (
    GRID_SIDE,
    cell_indices_sql,
    lookup_cell,
    find_nearest_pixels,
    regrid_nearest,
)
from fulmen.operators.skew import BY_SOURCE_PARTITION, HotKeys
from fulmen.sources.store import append_rows, read_with_schema_of
from fulmen.sources.workspace import (
    find_latest_version,
    materialize,
    new_version_path,
    read_text,
    write_text,
)

log = logging.getLogger(__name__)

# Each cell uses one pixel, which caps the broadcast size: 310 MB for a date's two months, 810 MB for all twelve.
MAX_PIXELS = GRID_SIDE**2

# Cells are packed into strips of 16 along a grid row, which caps the broadcast table at 129,600 rows (about 20 MB).
_STRIP_BITS = 4
_STRIP_SIZE = 2**_STRIP_BITS
_MONTHLY_COLUMNS = ("new_lon_ice", "new_lat_ice", "temporal_shift")
_PROFILE_FILE = "profile.json"
# Around New Year, interpolation can overshoot the range of its two months by up to 5% of their difference.
_OVERSHOOT_FACTOR = 1.11


class MissingMonthError(FileNotFoundError):
    """Raised when the lookup table is missing a month required to interpolate a date."""


@dataclass(frozen=True)
class ShiftLookup(ABC):
    """Lookup tables prepared for joining. Create an instance with `prepare` or `load`."""

    profile: lut.Profile
    tables: dict[str, DataFrame]

    @staticmethod
    def prepare(
        native_lut: DataFrame,
        months: Sequence[int] = MONTHS,
        max_pixels: int = MAX_PIXELS,
    ) -> "ShiftLookup":
        """Prepare the tables for `months`, which must include both interpolation months of every date to correct."""
        valid_lut = native_lut.filter(lut.is_on_earth() & col("month_no").isin(*months))
        profile = lut.Profile.of(valid_lut)
        _validate_months(months, profile, strict=False)
        if not profile.shared_geometry:
            return _MovingPixelLookup(profile, {"native": valid_lut})

        strips = _pack_strips(
            regrid_nearest(
                valid_lut.filter(col("month_no") == profile.months[0]), profile.n_pixels
            )
        )
        if profile.n_pixels > max_pixels:
            # The table is finer than the grid and each cell uses at most one pixel, so prune the unused ones.
            strips = materialize(strips, "lookup-strips")
            used_pixels = broadcast(
                materialize(
                    _unpack_strips(strips).select("src_id").distinct(), "lookup-chosen"
                )
            )
            valid_lut = valid_lut.join(used_pixels, "src_id", "left_semi")
            profile = replace(profile, n_pixels=used_pixels.count())
        return _FixedPixelLookup(
            profile, {"strips": strips, "pixels": _collect_monthly_values(valid_lut)}
        )

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "ShiftLookup":
        """Load the latest version of the tables that `save` wrote to `folder`."""
        path = find_latest_version(spark, folder, "lookup", last_file=_PROFILE_FILE)
        profile = lut.Profile(**json.loads(read_text(spark, f"{path}/{_PROFILE_FILE}")))
        lookup_cls, table_names = (
            (_FixedPixelLookup, ["strips", "pixels"])
            if profile.shared_geometry
            else (_MovingPixelLookup, ["native"])
        )
        return lookup_cls(
            profile,
            {name: spark.read.parquet(f"{path}/{name}") for name in table_names},
        )

    def save(self, folder: str) -> "ShiftLookup":
        """Write the prepared tables so that later runs can `load` them instead of regridding."""
        path = new_version_path(folder, "lookup")
        saved_tables = {}
        for name, df in self.tables.items():
            append_rows(df, f"{path}/{name}")
            saved_tables[name] = read_with_schema_of(df, f"{path}/{name}")
        write_text(
            df.sparkSession, f"{path}/{_PROFILE_FILE}", json.dumps(asdict(self.profile))
        )
        return replace(self, tables=saved_tables)

    def materialized(self) -> "ShiftLookup":
        """Return a copy with the tables materialized, for runs that reuse them across several steps."""
        return replace(
            self,
            tables={
                name: materialize(df, f"lookup-{name}")
                for name, df in self.tables.items()
            },
        )

    def check_months(self, required_months: Iterable[int], strict: bool) -> None:
        """Warn if a required month is missing or was not prepared; if `strict`, raise `MissingMonthError` instead."""
        _validate_months(required_months, self.profile, strict)

    @property
    def time_margin_ns(self) -> int:
        """Upper bound on the time shift for any date."""
        return min(
            math.ceil(self.profile.max_dtime_ms * _OVERSHOOT_FACTOR * MILLISECOND_NS)
            + 1,
            2**62,
        )

    @property
    def position_margin_deg(self) -> float:
        """Upper bound on the shift of either coordinate for any date."""
        return self.profile.max_shift_deg * _OVERSHOOT_FACTOR + 1e-9

    def with_shifts(
        self,
        df: DataFrame,
        date: Column,
        latitude: str = "latitude",
        longitude: str = "longitude",
        year_wrap: YearWrapMode = YearWrapMode.SAME_YEAR,
    ) -> DataFrame:
        """Add `iy`, `ix`, `has_pixel` and the shifts `dlon`, `dlat` and `dtime_ms` that apply on `date`.

        Shifts are 0 for rows without a position or a pixel, and NaN where the pixel's values are undefined.
        """
        # Temporarily alias the input columns to avoid name collisions with the lookup tables.
        alias_to_name = {f"_own_{i}": name for i, name in enumerate(df.columns)}
        gridded_df = df.select(
            "*", date, *lookup_cell(latitude, longitude).values()
        ).toDF(*alias_to_name, "lut_date", "iy", "ix")
        restore_exprs = [
            f"{alias} AS `{name}`" for alias, name in alias_to_name.items()
        ]
        shift_exprs = [f"coalesce({name}, 0D) AS {name}" for name in lut.SHIFT_COLUMNS]
        joined_df = self._join_shifts(gridded_df, year_wrap)
        return joined_df.selectExpr(
            *restore_exprs,
            "iy",
            "ix",
            "dtime_ms IS NOT NULL AS has_pixel",
            *shift_exprs,
        )

    @abstractmethod
    def monthly_cells(self) -> DataFrame:
        """Return the regridded tables: `month_no`, `iy`, `ix` and the three shifts for every cell with a pixel."""

    @abstractmethod
    def _join_shifts(self, gridded_df: DataFrame, year_wrap: YearWrapMode) -> DataFrame:
        """Add the shifts for each row's `lut_date`, `iy` and `ix`, or nulls if no pixel matches."""


class _FixedPixelLookup(ShiftLookup):
    """Lookup for the common case where all months share one pixel geometry, so the cell-to-pixel mapping is fixed."""

    def monthly_cells(self) -> DataFrame:
        pixels = self.tables["pixels"].withColumn("month_no", lit(self.profile.months))
        cells = _unpack_strips(self.tables["strips"]).join(pixels, "src_id")
        monthly_df = cells.select(
            "iy", "ix", "lon", "lat", inline(arrays_zip("month_no", *_MONTHLY_COLUMNS))
        )
        return monthly_df.withColumns(lut.shift_columns()).select(
            "month_no", "iy", "ix", *lut.SHIFT_COLUMNS
        )

    def _join_shifts(self, gridded_df: DataFrame, year_wrap: YearWrapMode) -> DataFrame:
        joined_df = (
            with_columns_no_inline(
                gridded_df,
                {"calendar_day": calendar_day("lut_date"), "strip": _strip_number()},
            )
            .join(broadcast(self._calendar(year_wrap)), "calendar_day", "left")
            .join(broadcast(self.tables["strips"]), "strip", "left")
        )
        with_src_id = with_columns_no_inline(
            joined_df, {"src_id": expr(f"get(src_ids, ix & {_STRIP_SIZE - 1})")}
        )
        interpolated_cols = {
            name: interpolate_monthly(f"get({name}, place_a)", f"get({name}, place_b)")
            for name in _MONTHLY_COLUMNS
        }
        with_pixel = with_src_id.join(
            broadcast(self.tables["pixels"]), "src_id", "left"
        )
        return with_pixel.withColumns(interpolated_cols).withColumns(
            lut.shift_columns()
        )

    def _calendar(self, year_wrap: YearWrapMode) -> DataFrame:
        """Return the interpolation weights and month array indices for all 731 days of a common and a leap year."""
        days = self.tables["pixels"].sparkSession.range(0, 731, numPartitions=1)
        weights = days.selectExpr(
            "DATE '2023-01-01' + int(id) AS lut_date"
        ).withColumns(
            {
                "calendar_day": calendar_day("lut_date"),
                **month_interpolation_columns("lut_date", year_wrap),
            }
        )
        months_sql = ", ".join(map(str, self.profile.months))
        index_exprs = [
            f"int(array_position(array({months_sql}), month_{suffix}) - 1) AS place_{suffix}"
            for suffix in "ab"
        ]
        return weights.selectExpr("calendar_day", "elapsed", "span", *index_exprs)


class _MovingPixelLookup(ShiftLookup):
    """Lookup for pixels that move or are missing in some months. Each required date is regridded separately."""

    def monthly_cells(self) -> DataFrame:
        native_lut = self.tables["native"]
        cells = find_nearest_pixels(native_lut, by=["month_no"]).join(
            native_lut, ["month_no", "src_id"]
        )
        return cells.withColumns(lut.shift_columns()).select(
            "month_no", "iy", "ix", *lut.SHIFT_COLUMNS
        )

    def _join_shifts(self, gridded_df: DataFrame, year_wrap: YearWrapMode) -> DataFrame:
        join_key = ["lut_date", "iy", "ix"]
        required_cells = materialize(
            gridded_df.groupBy(join_key).agg(count("*").alias("n")), "lookup-needed"
        )
        daily_lut = lut.interpolate(
            self.tables["native"],
            required_cells.select("lut_date").distinct(),
            year_wrap,
        )
        cells = find_nearest_pixels(daily_lut, by=["lut_date"], wanted=required_cells)
        shifts = (
            cells.join(daily_lut, ["lut_date", "src_id"])
            .withColumns(lut.shift_columns())
            .select(*join_key, *lut.SHIFT_COLUMNS)
        )
        return HotKeys.among(required_cells, join_key).join(
            gridded_df,
            materialize(shifts, "lookup-shifts"),
            BY_SOURCE_PARTITION,
            "left",
        )


def _validate_months(
    required_months: Iterable[int], profile: lut.Profile, strict: bool
) -> None:
    if missing := ", ".join(
        MONTH_NAMES[month - 1]
        for month in sorted(set(required_months) - set(profile.months))
    ):
        if strict:
            raise MissingMonthError(f"The look-up table lacks {missing}")
        log.warning(
            "The look-up table lacks %s: dates that need these get no shift", missing
        )


def _collect_monthly_values(native_lut: DataFrame) -> DataFrame:
    """Return one row per pixel, with each monthly column collected into an array ordered by month."""
    monthly_values = sort_array(
        collect_list(struct("month_no", *_MONTHLY_COLUMNS))
    ).alias("months")
    pixels = native_lut.groupBy("src_id", "lon", "lat").agg(monthly_values)
    return pixels.select(
        "src_id", "lon", "lat", *[f"months.{name}" for name in _MONTHLY_COLUMNS]
    )


def _strip_number() -> Column:
    return expr(f"shiftright(iy * {GRID_SIDE} + ix, {_STRIP_BITS})")


def _pack_strips(cells: DataFrame) -> DataFrame:
    elements_sql = ", ".join(
        f"max(IF(place = {offset}, src_id, NULL))" for offset in range(_STRIP_SIZE)
    )
    by_strip = cells.withColumn("place", col("ix") % _STRIP_SIZE).groupBy(
        "iy", _strip_number().alias("strip")
    )
    return by_strip.agg(expr(f"array({elements_sql})").alias("src_ids")).drop("iy")


def _unpack_strips(strips: DataFrame) -> DataFrame:
    exploded_df = strips.select(
        "strip", posexplode("src_ids").alias("place", "src_id")
    ).filter(isnotnull("src_id"))
    return exploded_df.selectExpr(
        *cell_indices_sql(f"strip * {_STRIP_SIZE} + place"), "src_id"
    )
