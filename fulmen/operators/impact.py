"""What the correction does to observations: how far it moves them, what it loses, and how to undo it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    array,
    avg,
    col,
    cos,
    count,
    dayofmonth,
    degrees,
    isnan,
    isnotnull,
    isnull,
    lit,
    month,
    posexplode,
    radians,
    struct,
    when,
)

from fulmen.functions.geo import (
    GLOBAL_BBOX,
    grid_cell_index,
    great_circle_km,
    grid_cell_columns,
)
from fulmen.functions.months import YearWrapMode
from fulmen.functions.times import utc_date
from fulmen.operators.columns import with_columns_no_inline
from fulmen.operators.lookup import ShiftLookup
from fulmen.operators.lut import SHIFT_COLUMNS
from fulmen.sources.workspace import materialize


def _with_shifts_by_obs_date(observations: DataFrame, lookup: ShiftLookup) -> DataFrame:
    valid_df = observations.filter(GLOBAL_BBOX.holds() & isnotnull("time_ns"))
    return lookup.with_shifts(
        valid_df.select("time_ns", "latitude", "longitude"), utc_date("time_ns")
    )


def _is_position_undefined() -> Column:
    return isnan("dlat") | isnan("dlon")


def _corrected_position(prefix: str = "") -> tuple[Column, Column]:
    return col("latitude") + col(f"{prefix}dlat"), col("longitude") + col(
        f"{prefix}dlon"
    )


def summarize_outcomes_by_ring(
    observations: DataFrame, lookup: ShiftLookup, ring_degrees: int = 5
) -> DataFrame:
    """What became of the observations, in rings around the point below the satellite."""
    lat, lon = col("latitude"), col("longitude")
    angle = degrees(acos(cos(radians(lat)) * cos(radians(lon))))
    outcome = (
        when(~col("has_pixel"), "no_pixel")
        .when(isnan("dtime_ms"), "time_lost")
        .when(_is_position_undefined(), "position_lost")
        .otherwise("corrected")
    )
    is_corrected = col("outcome") == "corrected"
    return (
        _with_shifts_by_obs_date(observations, lookup)
        .withColumn("moved_km", great_circle_km(lat, lon, *_corrected_position()))
        .groupBy(
            (grid_cell_index(angle, ring_degrees) * ring_degrees).alias("ring_deg"),
            outcome.alias("outcome"),
        )
        .agg(
            count("*").alias("n_obs"),
            avg("moved_km").alias("mean_km"),
            F.max("moved_km").alias("max_km"),
            avg("dtime_ms").alias("mean_dtime_ms"),
        )
        .withColumns(
            {
                name: when(is_corrected, col(name))
                for name in ("mean_km", "max_km", "mean_dtime_ms")
            }
        )
    )


def compare_cell_counts(
    observations: DataFrame, lookup: ShiftLookup, cell_degrees: float = 0.25
) -> DataFrame:
    """Per cell, its observations before and after correction, and those that stayed or lost their position."""
    corrected_cell = [
        grid_cell_index(value, cell_degrees).alias(name)
        for name, value in zip(("cell_y", "cell_x"), _corrected_position())
    ]
    transitions = (
        _with_shifts_by_obs_date(observations, lookup)
        .groupBy(
            struct(*grid_cell_columns(cell_degrees)).alias("before"),
            when(~_is_position_undefined(), struct(*corrected_cell)).alias("after"),
        )
        .count()
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_raw = col("stage") == 0
    return (
        transitions.select(
            "*", posexplode(array("before", "after")).alias("stage", "cell")
        )
        .filter(isnotnull("cell"))
        .groupBy("cell.cell_y", "cell.cell_x")
        .agg(
            count_where(is_raw).alias("n_raw"),
            count_where(~is_raw).alias("n_corrected"),
            count_where(is_raw & (col("before") == col("after"))).alias("n_stayed"),
            count_where(isnull("after")).alias("n_lost"),
        )
    )


def compare_year_wrap_rules(observations: DataFrame, lookup: ShiftLookup) -> DataFrame:
    """Measure the difference between the two `YearWrapMode` rules for each date from mid-December to mid-January."""
    date = utc_date("time_ns")
    is_near_new_year = ~(month(date) * 100 + dayofmonth(date)).between(115, 1215)
    same_year_df = _with_shifts_by_obs_date(
        observations.filter(is_near_new_year), lookup
    )
    baseline_df = with_columns_no_inline(
        same_year_df, {"same_year": when(col("has_pixel"), struct(*SHIFT_COLUMNS))}
    )
    baseline_df = baseline_df.select(
        "time_ns", "latitude", "longitude", "same_year"
    ).filter(isnotnull("same_year"))
    calendar_df = lookup.with_shifts(baseline_df, date, year_wrap=YearWrapMode.CALENDAR)
    comparison_df = with_columns_no_inline(
        calendar_df, {name: col(name) for name in ("has_pixel", *SHIFT_COLUMNS)}
    )
    is_undefined = isnan(
        sum(col(name) + col(f"same_year.{name}") for name in SHIFT_COLUMNS)
    )
    return (
        comparison_df.filter(col("has_pixel") & ~is_undefined)
        .withColumn(
            "apart_km",
            great_circle_km(*_corrected_position("same_year."), *_corrected_position()),
        )
        .groupBy(date.alias("obs_date"))
        .agg(
            count("*").alias("n_obs"),
            avg("apart_km").alias("mean_km"),
            F.max("apart_km").alias("max_km"),
            F.max(F.abs(col("dtime_ms") - col("same_year.dtime_ms"))).alias(
                "max_dtime_ms"
            ),
        )
    )


def seen_positions(
    corrected_df: DataFrame,
    lookup: ShiftLookup,
    max_iterations: int = 10,
    tolerance_deg: float = 1e-6,
) -> DataFrame:
    """Invert the parallax correction by fixed-point iteration, adding `status`, `seen_lat` and `seen_lon`.

    The shift is constant within a grid cell, so most rows are 'converged' after two or three iterations. The rest
    hit an 'undefined' shift or remain 'unsettled', oscillating between cells.
    """
    estimates = {"seen_lat": "latitude - dlat", "seen_lon": "longitude - dlon"}
    converged_sql = " AND ".join(
        f"abs({expr} - {name}) <= {tolerance_deg}D" for name, expr in estimates.items()
    )
    status_sql = f"IF(isnan(dlat) OR isnan(dlon), 'undefined', IF({converged_sql}, 'converged', NULL))"
    updates = {
        name: F.expr(f"IF(status IS NULL, {expr}, {name})")
        for name, expr in (estimates | {"status": status_sql}).items()
    }

    initial_values = {
        "status": lit(None).cast("string"),
        "seen_lat": col("latitude"),
        "seen_lon": col("longitude"),
    }
    state = corrected_df.withColumns(initial_values)
    date = utc_date("time_ns")
    for _ in range(max_iterations):
        # Finished rows look up a null position, which makes the remaining iterations nearly free for them.
        shifted_df = lookup.with_shifts(
            state, date, "IF(status IS NULL, seen_lat, NULL)", "seen_lon"
        )
        state = with_columns_no_inline(shifted_df, updates).select(state.columns)
        if not lookup.profile.shared_geometry:
            state = materialize(state, "seen-positions")
    converged_positions = {
        name: when(col("status") == "converged", col(name)) for name in estimates
    }
    return state.withColumns(converged_positions).fillna("unsettled", ["status"])
