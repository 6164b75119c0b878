"""Monthly correction lookup tables (LUTs) on their native irregular grid.

Each pixel and month has the observed position (`lon`, `lat`), the true position of a cloud top observed there
(`new_lon_ice`, `new_lat_ice`) and the light travel time in ms (`temporal_shift`). NaN marks undefined values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnan,
    isnull,
    lit,
    struct,
    when,
)

from fulmen.functions.months import (
    YearWrapMode,
    interpolate_monthly,
    month_interpolation_columns,
)
from fulmen.functions.numbers import nan_to_null

VALUE_COLUMNS = ("lon", "lat", "new_lon_ice", "new_lat_ice", "temporal_shift")
SHIFT_COLUMNS = ("dlon", "dlat", "dtime_ms")


def is_on_earth() -> Column:
    return expr("NOT isnan(lon) AND NOT isnan(lat)")


def shift_columns() -> dict[str, Column]:
    """Return expressions for a pixel's longitude, latitude and time shifts."""
    return {
        "dlon": expr("new_lon_ice - lon"),
        "dlat": expr("new_lat_ice - lat"),
        "dtime_ms": expr("temporal_shift"),
    }


def interpolate(
    native_lut: DataFrame,
    dates: DataFrame,
    year_wrap: YearWrapMode = YearWrapMode.SAME_YEAR,
) -> DataFrame:
    """Interpolate the LUT to each `lut_date` in `dates`, keeping on-Earth pixels present in both months."""

    def select_month_values(side: str) -> DataFrame:
        return native_lut.filter(is_on_earth()).select(
            "src_id",
            col("month_no").alias(f"month_{side}"),
            struct(*VALUE_COLUMNS).alias(side),
        )

    return (
        dates.withColumns(month_interpolation_columns("lut_date", year_wrap))
        .join(select_month_values("a"), "month_a")
        .join(select_month_values("b"), ["month_b", "src_id"])
        .select(
            "lut_date",
            "src_id",
            *[
                interpolate_monthly(f"a.{name}", f"b.{name}").alias(name)
                for name in VALUE_COLUMNS
            ],
        )
        .filter(is_on_earth())
    )


@dataclass(frozen=True)
class Profile:
    """LUT statistics that determine the join strategy: size, geometry and maximum shifts."""

    months: list[int]
    n_pixels: int
    shared_geometry: bool
    max_shift_deg: float
    max_dtime_ms: float

    @classmethod
    def of(cls, pixels: DataFrame) -> "Profile":
        """Profile on-Earth pixels in a single scan, comparing positions across months by checksum."""

        def max_finite_abs_sql(column: str) -> str:
            return f"max(IF(abs({column}) < double('inf'), abs({column}), 0))"

        monthly_stats = (
            pixels.withColumns(shift_columns())
            .groupBy("month_no")
            .agg(
                count("*").alias("n_pixels"),
                expr("bit_xor(xxhash64(src_id, lon, lat)) AS checksum"),
                expr(
                    f"greatest({max_finite_abs_sql('dlon')}, {max_finite_abs_sql('dlat')}) AS degrees"
                ),
                expr(f"{max_finite_abs_sql('dtime_ms')} AS ms"),
            )
            .collect()
        )
        geometries = {(row.n_pixels, row.checksum) for row in monthly_stats}
        return cls(
            months=sorted(row.month_no for row in monthly_stats),
            n_pixels=sum(n_pixels for n_pixels, _ in geometries),
            shared_geometry=len(geometries) == 1,
            max_shift_deg=max((row.degrees for row in monthly_stats), default=0.0),
            max_dtime_ms=max((row.ms for row in monthly_stats), default=0.0),
        )


def validate(native_lut: DataFrame) -> DataFrame:
    """Return one row per month with defect counts, the number of pixels moved from January, and shift extremes."""
    january_pixels = native_lut.filter((col("month_no") == 1) & is_on_earth()).select(
        "src_id", "lon", "lat", lit(True).alias("as_in_january")
    )
    on_earth = is_on_earth()
    shifts = {name: nan_to_null(value) for name, value in shift_columns().items()}
    count_aggs = {
        "n_pixels": count("*"),
        "n_space": count_if(~on_earth),
        "n_no_position": count_if(
            on_earth & (isnan("new_lon_ice") | isnan("new_lat_ice"))
        ),
        "n_no_time": count_if(on_earth & isnan("temporal_shift")),
        "n_moved": count_if(on_earth & isnull("as_in_january")),
    }
    min_max_aggs = {
        "max_shift_deg": F.max(
            when(on_earth, greatest(F.abs(shifts["dlon"]), F.abs(shifts["dlat"])))
        ),
        "min_dtime_ms": F.min(when(on_earth, shifts["dtime_ms"])),
        "max_dtime_ms": F.max(when(on_earth, shifts["dtime_ms"])),
    }
    monthly_stats = (
        native_lut.join(january_pixels, ["src_id", "lon", "lat"], "left")
        .groupBy("month_no")
        .agg(
            *[value.alias(name) for name, value in (count_aggs | min_max_aggs).items()]
        )
    )
    all_months = native_lut.sparkSession.range(1, 13, numPartitions=1).select(
        col("id").cast("int").alias("month_no")
    )
    return all_months.join(monthly_stats, "month_no", "left").fillna(
        0, list(count_aggs)
    )
