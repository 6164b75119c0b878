"""Correcting observations for parallax and for the light's travel time to the satellite.

Observations have `time_ns`, `latitude` and `longitude`; their other columns pass through.
"""

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_from_unix_date,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    try_subtract,
    when,
)

from fulmen.functions.geo import Box
from fulmen.functions.months import required_months_for_dates
from fulmen.functions.numbers import floor_div, nan_to_null
from fulmen.functions.periods import DAY, Period, TimeUnit
from fulmen.functions.times import DAY_NS, MILLISECOND_NS
from fulmen.operators.columns import with_columns_no_inline
from fulmen.operators.lookup import ShiftLookup
from fulmen.sources.schemas import ORIGIN_COLUMN

# Units and descriptions of the columns that `with_correction_details` adds.
DETAIL_METADATA = {
    "dlat": {"units": "deg N", "description": "northward parallax shift"},
    "dlon": {"units": "deg E", "description": "eastward parallax shift"},
    "dtime_ms": {
        "units": "ms",
        "description": "travel time of the light from cloud top to satellite",
    },
    "new_lat": {"units": "deg N", "description": "latitude corrected for parallax"},
    "new_lon": {"units": "deg E", "description": "longitude corrected for parallax"},
    "new_time_ns": {
        "units": "ns since 1970-01-01 UTC",
        "description": "time at which the light left the cloud",
    },
}
# Minimum number of rows per write task, unless fewer rows remain.
MIN_ROWS_PER_TASK = 1_000


@dataclass(frozen=True)
class RawTimes:
    """Single-pass statistics of uncorrected times: non-empty time units (indexed from the Unix epoch) and quantiles."""

    unit: TimeUnit
    numbers: set[int]
    quantiles: list[int]

    @classmethod
    def of(
        cls, observations: DataFrame, unit: TimeUnit = DAY, tasks: int | None = None
    ) -> "RawTimes":
        tasks = tasks or int(
            observations.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        probabilities = F.expr(
            f"array({', '.join(f'{task + 1} / {tasks}' for task in range(tasks))})"
        )
        n_rows, unit_indices, quantiles = observations.agg(
            count("time_ns"),
            collect_set(floor_div("time_ns", unit.length_ns)),
            percentile_approx("time_ns", probabilities, 10 * tasks),
        ).first()
        step = math.ceil(tasks * MIN_ROWS_PER_TASK / max(n_rows, 1))
        return cls(
            unit,
            set(unit_indices),
            sorted(set((quantiles or [])[step - 1 : -1 : step])),
        )

    @property
    def dates(self) -> set[date]:
        return {
            date(1970, 1, 1) + timedelta(unit_index * self.unit.length_ns // DAY_NS)
            for unit_index in self.numbers
        }

    @property
    def months(self) -> list[int]:
        """The lookup months for each observed date and the previous day, since correction can move a row into it."""
        return required_months_for_dates(
            day - timedelta(days_back) for day in self.dates for days_back in (0, 1)
        )

    def corrected_bounds(self, lookup: ShiftLookup) -> list[int]:
        """Return partition bounds for corrected times, roughly balanced as travel times vary by only a few ms."""
        travel_ns = min(
            int(lookup.profile.max_dtime_ms * MILLISECOND_NS), lookup.time_margin_ns
        )
        return [max(quantile - travel_ns, 1 - 2**63) for quantile in self.quantiles]


def with_origin_period(observations: DataFrame, unit: TimeUnit) -> DataFrame:
    """Mark uncorrected observations with the day, hour or minute that they come from."""
    return observations.withColumn(
        ORIGIN_COLUMN, try_subtract("time_ns", pmod("time_ns", lit(unit.length_ns)))
    )


def shifted_columns() -> dict[str, Column]:
    """Return corrected time and position from a row's shift columns. An undefined travel time gives a null time."""
    travel_ns = (nan_to_null("dtime_ms") * float(MILLISECOND_NS)).try_cast("long")
    return {
        "time_ns": try_subtract(col("time_ns"), travel_ns),
        "latitude": col("latitude") + col("dlat"),
        "longitude": col("longitude") + col("dlon"),
    }


def correct(
    observations: DataFrame,
    lookup: ShiftLookup,
    lookup_date: Column,
    box: Box | None = None,
) -> DataFrame:
    """Correct time and position using the tables for `lookup_date`, keeping rows whose new position is in `box`.

    The input is pre-filtered on the box padded by the maximum shift, so that predicate is pushed down to the scan.
    """
    if box is not None:
        observations = observations.filter(
            box.grown(lookup.position_margin_deg).holds()
        )
    corrected = with_columns_no_inline(
        lookup.with_shifts(observations, lookup_date), shifted_columns()
    ).select(observations.columns)
    return corrected if box is None else corrected.filter(box.holds())


def correct_range(
    observations: DataFrame, lookup: ShiftLookup, period: Period, box: Box | None = None
) -> DataFrame:
    """The observations whose corrected time lies in `period`, all corrected for the period's first date."""
    candidates = observations.filter(period.holds("time_ns", lookup.time_margin_ns))
    return correct(candidates, lookup, lit(period.start_date), box).filter(
        period.holds("time_ns")
    )


def correct_by_unit(
    observations: DataFrame,
    lookup: ShiftLookup,
    unit: TimeUnit,
    period: Period | None = None,
    box: Box | None = None,
) -> DataFrame:
    """Correct every day, hour or minute (of `period`) in one pass, each using the lookup tables for its own date.

    Light observed just after a unit boundary may have been emitted before it. Such rows are corrected for both
    units and kept in each unit that contains the resulting time; all other rows are corrected once.
    """
    margin_ns = lookup.time_margin_ns
    filtered = observations.filter(
        period.holds("time_ns", margin_ns) if period else isnotnull("time_ns")
    )
    after_boundary = pmod("time_ns", lit(unit.length_ns)) < margin_ns
    unit_lag = explode(when(after_boundary, lit([0, 1])).otherwise(lit([0])))
    raw_unit = floor_div("time_ns", unit.length_ns)
    candidates = (
        filtered.withColumn("_back", unit_lag)
        .withColumn("_unit", raw_unit - col("_back"))
        .drop("_back")
    )

    lookup_date = date_from_unix_date(
        floor_div("_unit", DAY_NS // unit.length_ns).cast("int")
    )
    corrected = correct(candidates, lookup, lookup_date, box)
    matched = corrected.filter(
        floor_div("time_ns", unit.length_ns) == col("_unit")
    ).drop("_unit")
    return matched.filter(period.holds("time_ns")) if period else matched


def with_correction_details(
    observations: DataFrame, lookup: ShiftLookup, lookup_date: Column
) -> DataFrame:
    """Add the lookup cell, shifts and corrected values (null where undefined) alongside the raw values."""
    shifted = shifted_columns()
    details = {name: nan_to_null(name) for name in ("dlat", "dlon", "dtime_ms")} | {
        "new_lat": nan_to_null(shifted["latitude"]),
        "new_lon": nan_to_null(shifted["longitude"]),
        "new_time_ns": shifted["time_ns"],
    }
    detail_columns = [
        expr.alias(name, metadata=DETAIL_METADATA[name])
        for name, expr in details.items()
    ]
    return lookup.with_shifts(observations, lookup_date).select(
        *observations.columns, "iy", "ix", *detail_columns
    )
