import math
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fulmen.functions import times
from fulmen.functions.geo import Box, great_circle_km
from fulmen.functions.months import (
    YearWrapMode,
    month_interpolation_columns,
    required_months_for_range,
)
from fulmen.functions.numbers import floor_div, is_measure, replace_nans_with_nulls
from fulmen.functions.periods import HOUR, TIME_UNITS, Period, parse_period_columns
from fulmen.operators.regrid import lookup_cell
from tests.samples import NAN, frame, ns, rows_of

VALID_PERIODS = {
    "20240229": ("day", "2024-02-29", "2024-03-01"),
    "2024031002": ("hour", "2024-03-10 02:00", "2024-03-10 03:00"),
    "202312312359": ("minute", "2023-12-31 23:59", "2024-01-01"),
    "20250304103308": ("second", "2025-03-04 10:33:08", "2025-03-04 10:33:09"),
    "20250304..20250304103308": ("range", "2025-03-04", "2025-03-04 10:33:08"),
    "2025030412..2024030413": ("range", "2025-03-04 12:00", "2024-03-04 13:00"),
    "00010101..99991231": ("range", "0001-01-01", "9999-12-31"),
}
INVALID_PERIODS = [
    *(
        "",
        "tomorrow",
        "2024-01-01",
        "202401011",
        "20240101123",
        "2024010112000000",
        "20240101 ",
        "20240101\n",
    ),
    *(
        "20230229",
        "20241301",
        "00000101",
        "2024010124",
        "202401011260",
        "20240101120060",
        "２０２４０１０１",
    ),
    *(
        "20240101..",
        "..20240101",
        "20240101...20240102",
        "20240101..20240230",
        "20240101..20240102..20240103",
    ),
]


@pytest.mark.parametrize("text", VALID_PERIODS)
def test_parses_valid_period(text):
    kind, start, end = VALID_PERIODS[text]
    period = Period.parse(text)
    assert (
        period.unit.name if period.unit else "range",
        period.start_ns,
        period.end_ns,
    ) == (kind, ns(start), ns(end))


@pytest.mark.parametrize("text", INVALID_PERIODS)
def test_rejects_malformed_period(text):
    with pytest.raises(ValueError):
        Period.parse(text)


@pytest.mark.parametrize("text", ["20240101120000", "20240101..20240102"])
def test_savable_unit_rejects_seconds_and_ranges(text):
    with pytest.raises(ValueError, match="whole day, hour or minute"):
        Period.parse(text).savable_unit()


@given(
    st.datetimes(datetime(1700, 1, 1), datetime(2200, 1, 1)),
    st.sampled_from(TIME_UNITS),
)
def test_period_contains_source_timestamp_and_round_trips(timestamp, unit):
    text = f"{timestamp:%Y%m%d%H%M%S}"[: unit.digits]
    period = Period.parse(text)
    assert period.start_ns <= ns(timestamp) < period.end_ns
    assert list(map(unit.stamp, period.numbers(unit))) == [text]


def test_parse_period_columns_matches_python_parser(spark):
    df = frame(
        spark,
        "text string",
        [(text,) for text in [*VALID_PERIODS, *INVALID_PERIODS, None]],
    )
    actual = {
        text: tuple(fields)
        for text, *fields in df.withColumns(parse_period_columns("text")).collect()
    }
    valid = {
        text: (kind, *map(datetime.fromisoformat, bounds))
        for text, (kind, *bounds) in VALID_PERIODS.items()
    }
    assert actual == valid | dict.fromkeys(
        [*INVALID_PERIODS, None], ("invalid", None, None)
    )


@pytest.mark.parametrize(
    "text",
    ["2024-03-10 02:30:00.000001", "2024-11-03 01:30:00", "1969-12-31 23:59:59.999999"],
)
def test_times_are_utc_across_dst_transitions_and_before_epoch(spark, text):
    timestamp = datetime.fromisoformat(text)
    columns = [
        "stamp",
        times.to_micros("stamp"),
        times.utc_date("t"),
        times.hour_of_day("t"),
        HOUR.label("t"),
    ]
    result = frame(spark, "t long", [(ns(timestamp) + 999,)]).withColumn(
        "stamp", times.utc_timestamp("t")
    )
    result = result.select(columns).first()
    assert tuple(result) == (
        timestamp,
        ns(timestamp) // 1000,
        timestamp.date(),
        timestamp.hour,
        f"{timestamp:%Y%m%d%H}",
    )


def test_floor_division_is_exact_for_all_longs(spark):
    values = [0, 1, -1, 999, -1000, -1001, 2**63 - 1, -(2**63), 2**62 + 999]
    df = frame(spark, "n long", [(value,) for value in values]).withColumn(
        "part", floor_div("n", 1000)
    )
    assert rows_of(df) == [(value, value // 1000) for value in sorted(values)]


@pytest.mark.parametrize(
    ("day", "year_wrap", "expected"),
    [
        ("2025-03-25", YearWrapMode.SAME_YEAR, (3, 4, 10, 31)),
        ("2025-03-15", YearWrapMode.SAME_YEAR, (3, 3, 0, 1)),
        ("2024-03-01", YearWrapMode.SAME_YEAR, (2, 3, 15, 29)),
        ("2025-01-01", YearWrapMode.SAME_YEAR, (12, 1, -348, -334)),
        ("2024-12-31", YearWrapMode.SAME_YEAR, (12, 1, 16, -335)),
        ("2025-01-01", YearWrapMode.CALENDAR, (12, 1, 17, 31)),
        ("2024-12-31", YearWrapMode.CALENDAR, (12, 1, 16, 31)),
    ],
)
def test_month_interpolation_columns(spark, day, year_wrap, expected):
    columns = month_interpolation_columns(f"DATE '{day}'", year_wrap)
    assert tuple(spark.range(1).select(*columns.values()).first()) == expected


@pytest.mark.parametrize(
    ("period", "months"),
    [
        ("20250315", [3]),
        ("2025010123", [1, 12]),
        ("20251216", [1, 12]),
        ("20250314..20250416", [2, 3, 4]),
        ("20250325..20240101", [3, 4]),
        ("20200101..20250101", list(range(1, 13))),
    ],
)
def test_required_months_for_range(period, months):
    parsed = Period.parse(period)
    assert required_months_for_range(parsed.start_date, parsed.last_date) == months


def test_lookup_cell_picks_nearest_corner_and_breaks_ties_north_and_east(spark):
    values = [*np.arange(-1, 1, 0.03125).tolist(), -999.0, -90.0, 89.9, 90.0, 500.0]
    result_df = frame(spark, "v double", [(value,) for value in values]).withColumns(
        lookup_cell("v", "v")
    )
    north_edges = np.arange(90, -90, -0.125)
    west_edges = np.arange(-90, 90, 0.125)
    expected = [
        (
            v,
            np.abs(north_edges - v).argmin(),
            1439 - np.abs(west_edges[::-1] - v).argmin(),
        )
        for v in values
    ]
    assert rows_of(result_df) == sorted(expected)


def test_null_or_nan_coordinates_match_no_cell_or_box(spark):
    positions = frame(
        spark,
        "latitude double, longitude double",
        [(NAN, 0.0), (0.0, NAN), (None, 0.0), (0.0, None)],
    )
    assert (
        rows_of(positions.withColumns(lookup_cell("latitude", "longitude")), "iy", "ix")
        == [(None, None)] * 4
    )
    assert positions.filter(
        Box(math.inf, -math.inf, -math.inf, math.inf).holds()
    ).isEmpty()


def test_box_bounds_are_inclusive(spark):
    positions = frame(
        spark,
        "latitude double, longitude double",
        [(10.0, -10.0), (-5.0, 15.0), (10.001, 0.0)],
    )
    assert rows_of(positions.filter(Box(10, -5, -10, 15).holds())) == [
        (-5.0, 15.0),
        (10.0, -10.0),
    ]
    assert positions.filter(
        Box(NAN, -5, -10, 15).holds() | Box(-5, 10, -10, 15).holds()
    ).isEmpty()


def test_great_circle_handles_antimeridian_and_antipodes(spark):
    point_pairs = [(0.0, 179.5, 0.0, -179.5), (30.0, 20.0, -30.0, -160.0)]
    distances = (
        spark.range(1)
        .select([great_circle_km(*map(lit, pair)) for pair in point_pairs])
        .first()
    )
    assert list(distances) == pytest.approx(
        [6370.997 * math.pi / 180, 6370.997 * math.pi]
    )


def test_nan_handling(spark):
    values = frame(spark, "v double", [(0.0,), (-1.0,), (NAN,), (math.inf,), (None,)])
    assert rows_of(values.filter(is_measure("v"))) == [(0.0,)]
    nested_df = frame(
        spark, "v double, w array<array<double>>", [(NAN, [[NAN, 1.0], None])]
    )
    assert rows_of(replace_nans_with_nulls(nested_df)) == [(None, [[None, 1.0], None])]
