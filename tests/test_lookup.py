"""Tests for regridding and shift lookups, checked against brute-force reference implementations."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fulmen.operators import impact, lut
from fulmen.operators.lookup import ShiftLookup
from fulmen.operators.regrid import regrid_nearest
from fulmen.plans.lookup.tables import lut_grid_build, lut_regrid_approx
from tests.brute_force import chord_distances, lookup_shift
from tests.samples import (
    NAN,
    SMALL_LUT,
    get_file_mtimes,
    frame,
    ns,
    make_lut_pixel,
    rows_of,
    table,
    write_tables,
)

DATES = [
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2024, 3, 15),
    date(2024, 3, 25),
    date(2023, 12, 31),
]


def brute_force_nearest(pixels: list[tuple]) -> list[tuple]:
    """Return (iy, ix, src_id, distance) for each cell whose nearest (src_id, lat, lon) pixel is within 50 km."""
    ids, lat, lon = map(np.array, zip(*sorted(pixels)))
    matches = []
    for iy in range(1440):
        if np.abs(lat - (89.9375 - iy / 8)).min() < 0.5:
            distances = chord_distances(
                np.full(1440, 89.9375 - iy / 8), np.arange(1440) / 8 - 89.9375, lat, lon
            )
            nearest = distances.round(9).argmin(axis=1)
            within_radius = np.flatnonzero(distances.min(axis=1) <= 50)
            matches += [
                (iy, ix, ids[nearest[ix]], distances[ix, nearest[ix]])
                for ix in within_radius
            ]
    return matches


def make_random_lut(seed: int, wander: float = 0.0) -> list[dict]:
    """Generate sparse LUT pixels with monthly shifts. A nonzero `wander` jitters positions and drops some months."""
    rng = np.random.default_rng(seed)
    rows = []
    for src_id, (lat, lon) in enumerate(rng.uniform(-2, 2, (25, 2))):
        for month in range(1, 13):
            if not wander or rng.random() > 0.2:
                dlat, dlon, delay = (
                    NAN if rng.random() < 0.05 else value
                    for value in rng.uniform(-0.2, 0.2, 3)
                )
                position = np.array([lat, lon]) + rng.uniform(-wander, wander, 2)
                rows += make_lut_pixel(
                    src_id, *position, dlat, dlon, 125 + 50 * delay, [month]
                )
    return rows


@pytest.mark.parametrize("assumed_pixels", [50, 10**7])
def test_regrid_matches_brute_force_including_poles_borders_and_ties(
    spark, assumed_pixels
):
    rng = np.random.default_rng(1)
    scattered = [
        (50 - index, *position)
        for index, position in enumerate(rng.uniform(-1, 1, (40, 2)).tolist())
    ]
    tied = [(102, 40.0, 10.0), (101, 40.0, 10.125), (104, 50.0, 5.0), (103, 50.0, 5.0)]
    extreme = [
        (201, 89.9, 170.0),
        (202, -89.7, 3.0),
        (203, 0.0, 90.2),
        (204, 80.0, -91.0),
        (205, 10.0, 150.0),
    ]
    pixels = scattered + tied + extreme
    df = frame(spark, "src_id long, lat double, lon double", [*pixels, (0, NAN, NAN)])
    actual = rows_of(regrid_nearest(df, assumed_pixels))
    expected = brute_force_nearest(pixels)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-8
    )


@pytest.mark.parametrize(
    "variant", ["all pixels", "chosen pixels", "wandering pixels", "missing month"]
)
def test_shifts_match_brute_force(spark, variant):
    lut_rows = make_random_lut(2, wander=0.3 if variant == "wandering pixels" else 0)
    lut_rows += make_lut_pixel(98, 40.0, 0.0) + make_lut_pixel(99, 50.0, 0.0)
    lut_rows = [
        row for row in lut_rows if variant != "missing month" or row["month_no"] != 1
    ]
    lookup = ShiftLookup.prepare(
        table(spark, "lut_native", lut_rows),
        max_pixels=0 if variant == "chosen pixels" else 99,
    )
    assert lookup.profile.shared_geometry == (variant != "wandering pixels")

    positions = [
        *np.random.default_rng(3).uniform(-2.5, 2.5, (60, 2)).tolist(),
        (NAN, 0.0),
        (0.0, None),
        (-999.0, 0.0),
    ]
    queries = [(day, *position) for day in DATES for position in positions]
    df = frame(spark, "day date, latitude double, longitude double", queries)
    actual = (
        lookup.with_shifts(df, col("day"))
        .select(*df.columns, "dlat", "dlon", "dtime_ms")
        .collect()
    )
    assert len(actual) == len(queries)
    np.testing.assert_array_equal(
        [row[3:] for row in actual],
        [lookup_shift(lut_rows, *row[:3]) for row in actual],
    )

    max_shifts = np.nanmax(np.abs([row[3:] for row in actual]), axis=0)
    assert (
        max(max_shifts[:2]) <= lookup.position_margin_deg
        and max_shifts[2] * 1e6 <= lookup.time_margin_ns
    )


def test_empty_lut_returns_zero_shifts(spark):
    lookup = ShiftLookup.prepare(table(spark, "lut_native", []))
    df = frame(spark, "latitude double, longitude double", [(1.0, 2.0)])
    assert rows_of(
        lookup.with_shifts(df, lit(DATES[0])), "has_pixel", *lut.SHIFT_COLUMNS
    ) == [(False, 0.0, 0.0, 0.0)]


def test_seen_positions_match_reference_fixed_point_iteration(spark):
    lut_rows = make_random_lut(4)
    positions = np.random.default_rng(5).uniform(-2.2, 2.2, (200, 2)).tolist()
    flashes = [
        (flash_id, ns(str(DATES[flash_id % 5])), *position)
        for flash_id, position in enumerate(positions)
    ]

    def solve_fixed_point(flash_id: int, lat: float, lon: float) -> tuple:
        estimate = np.array([lat, lon])
        for _ in range(10):
            previous = estimate
            estimate = (
                np.array([lat, lon])
                - lookup_shift(lut_rows, DATES[flash_id % 5], *estimate)[:2]
            )
            if np.isnan(estimate).any():
                return flash_id, "undefined", None, None
            if np.abs(estimate - previous).max() <= 1e-6:
                return flash_id, "converged", *estimate
        return flash_id, "unsettled", None, None

    df = frame(
        spark, "id long, time_ns long, latitude double, longitude double", flashes
    )
    result_df = impact.seen_positions(
        df, ShiftLookup.prepare(table(spark, "lut_native", lut_rows)).materialized()
    )
    expected = [
        solve_fixed_point(flash_id, lat, lon) for flash_id, _, lat, lon in flashes
    ]
    assert rows_of(result_df, "id", "status", "seen_lat", "seen_lon") == expected
    assert {row[1] for row in expected} == {"converged", "undefined", "unsettled"}


def test_approximate_regrid_returns_nearby_pixel_and_distance(spark, tmp_path):
    actual = rows_of(
        lut_regrid_approx(spark, write_tables(tmp_path, lut_native=SMALL_LUT))
    )
    expected = brute_force_nearest([(1, 0.0, 0.0), (2, 10.0, 10.0), (3, 20.0, 20.0)])
    np.testing.assert_allclose([row[:4] for row in actual], expected, atol=1e-6)
    assert {(row[2], *row[4:]) for row in actual} == {
        (1, -0.5, 0.25, 120.0),
        (2, None, None, 120.0),
        (3, -0.5, 0.25, None),
    }


@pytest.mark.parametrize("wander", [0, 0.3])
def test_stored_grid_matches_brute_force(spark, tmp_path, out_dir, reports, wander):
    lut_rows = make_random_lut(6, wander)
    summary = lut_grid_build(
        spark, write_tables(tmp_path, lut_native=lut_rows), out_dir
    )
    assert (
        f"months exist: True. They share their pixel positions: {not wander}"
        in reports.text
    )
    june_pixels = {row["src_id"]: row for row in lut_rows if row["month_no"] == 6}
    cells = brute_force_nearest(
        [(row["src_id"], row["lat"], row["lon"]) for row in june_pixels.values()]
    )

    expected = []
    for iy in sorted({cell[0] for cell in cells}):
        matched_pixels = [june_pixels[cell[2]] for cell in cells if cell[0] == iy]
        shifts = np.array(
            [
                (
                    p["new_lon_ice"] - p["lon"],
                    p["new_lat_ice"] - p["lat"],
                    p["temporal_shift"],
                )
                for p in matched_pixels
            ]
        )
        means = np.ma.masked_invalid(np.abs(shifts)).mean(axis=0).filled(NAN)
        expected.append(
            (6, iy, len(matched_pixels), np.isnan(shifts).any(axis=1).sum(), *means)
        )
    np.testing.assert_allclose(
        np.array(rows_of(summary.filter("month_no = 6")), float), expected
    )


def test_month_rebuild_overwrites_only_its_partition_and_lookup_reads_stored_grid(
    spark, tmp_path, out_dir
):
    lut_grid_build(
        spark,
        write_tables(tmp_path / "old", lut_native=make_lut_pixel(1, 0.0, 0.0)),
        out_dir,
    )
    january_mtimes = get_file_mtimes(f"{out_dir}/grid/month_no=1")
    revised_dir = write_tables(
        tmp_path / "new",
        lut_native=make_lut_pixel(
            1, 0.0, 0.0, dtime_ms=lambda month: 120.0 + (month == 3)
        ),
    )
    summary = lut_grid_build(spark, revised_dir, out_dir, months=[3])
    assert set(
        rows_of(summary.filter("month_no <= 3"), "month_no", "mean_dtime_ms")
    ) == {(1, 120), (2, 120), (3, 121)}
    assert get_file_mtimes(f"{out_dir}/grid/month_no=1") == january_mtimes

    df = frame(spark, "latitude double, longitude double", [(0.0, 0.0)])
    shifted_df = ShiftLookup.load(spark, out_dir).with_shifts(
        df, lit(date(2024, 3, 15))
    )
    assert rows_of(shifted_df, *lut.SHIFT_COLUMNS) == [(-0.5, 0.25, 121.0)]


def test_validation_reports_missing_months_and_moved_pixels(spark):
    lut_rows = [row for row in SMALL_LUT if row["month_no"] <= 2] + make_lut_pixel(
        5, 30.0, 30.0, months=[1]
    )
    actual = rows_of(
        lut.validate(
            table(
                spark,
                "lut_native",
                lut_rows + make_lut_pixel(5, 31.0, 30.0, dlat=2.0, months=[2]),
            )
        )
    )
    assert actual[:2] == [
        (1, 5, 1, 1, 1, 0, 0.5, 120.0, 120.0),
        (2, 5, 1, 1, 1, 1, 2.0, 120.0, 120.0),
    ]
    assert actual[2:] == [
        (month, 0, 0, 0, 0, 0, None, None, None) for month in range(3, 13)
    ]
