"""Tests comparing sketch and sampling estimates with exact results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from fulmen.functions.times import utc_date
from fulmen.operators import sketches
from fulmen.operators.events import PIXEL_COLUMNS
from fulmen.plans.maps.accumulation import point_map_sample
from fulmen.plans.quality import deliveries, instrument
from tests.samples import (
    NAN,
    NOON,
    flash,
    ns,
    rows_of,
    make_sector_lists,
    table,
    write_tables,
)


@pytest.fixture(scope="module")
def events(spark, large_sample_dir):
    events_df = deliveries.event_sector_assembly(spark, large_sample_dir)
    return (
        events_df.select(
            "sector", utc_date("time_ns").alias("obs_date"), "radiance", *PIXEL_COLUMNS
        )
        .toArrow()
        .to_pandas()
    )


def test_radiance_quantiles_are_within_rank_error_tolerance(
    spark, large_sample_dir, events
):
    daily_radiance = (
        events[np.isfinite(events.radiance) & (events.radiance >= 0)]
        .groupby(["sector", "obs_date"])
        .radiance
    )
    actual = instrument.approx_radiance_quantiles(spark, large_sample_dir).collect()
    assert {
        (row.sector, row.obs_date): row.n_events for row in actual
    } == daily_radiance.size().to_dict()
    for row in actual:
        values = daily_radiance.get_group((row.sector, row.obs_date))
        tolerance = 0.005 * row.n_events + 1
        for name, quantile in sketches.QUANTILES.items():
            assert (values == row[name]).any()
            assert (
                (values < row[name]).sum() + 1 - tolerance
                <= quantile * row.n_events
                <= (values <= row[name]).sum() + tolerance
            )


def test_active_pixel_counts_are_within_five_percent(spark, large_sample_dir, events):
    valid_events = events.dropna(subset=["obs_date", *PIXEL_COLUMNS])
    actual = instrument.approx_active_pixels(spark, large_sample_dir).collect()
    assert {
        (row.sector, row.obs_date): row.n_events for row in actual
    } == valid_events.groupby(["sector", "obs_date"]).size().to_dict()
    active_pixels = valid_events.drop_duplicates(["sector", "obs_date", *PIXEL_COLUMNS])
    for row in actual:
        cumulative = active_pixels[
            (active_pixels.sector == row.sector)
            & (active_pixels.obs_date <= row.obs_date)
        ]
        assert row.day_pixels == pytest.approx(
            (cumulative.obs_date == row.obs_date).sum(), rel=0.05, abs=2
        )
        assert row.pixels_so_far == pytest.approx(
            len(cumulative.drop_duplicates(list(PIXEL_COLUMNS))), rel=0.05, abs=2
        )


def test_sketches_exclude_invalid_events(spark, tmp_path):
    west_lists = make_sector_lists(
        "west",
        epoch_time=[ns(NOON)] * 5,
        time_offset=[0, 0, 0, 0, None],
        radiance=[7.0, NAN, -1.0, np.inf, 9.0],
        central_pixel_detector_row=[1, 2, 1, None, 5],
        central_pixel_detector_column=[-1, -1, -1, 1, 5],
    )
    data_dir = write_tables(
        tmp_path,
        raw_event_chunks=[
            west_lists | make_sector_lists("east", time_offset=[0], radiance=[1.0])
        ],
    )
    assert rows_of(instrument.approx_radiance_quantiles(spark, data_dir)) == [
        ("west", NOON.date(), 1, 7.0, 7.0, 7.0)
    ]
    assert rows_of(instrument.approx_active_pixels(spark, data_dir)) == [
        ("west", NOON.date(), 3, 2, 2)
    ]


def test_sample_keeps_all_rows_of_sparse_strata_and_ignores_row_order(spark, tmp_path):
    rows = [
        flash(ns(NOON), lat, flash_id=1000 * lat + i)
        for lat, n in ((0, 90), (5, 20), (10, 1))
        for i in range(n)
    ]
    rows += [
        *rows[:30],
        rows[-1] | {"time_ns": ns("2024-03-26")},
        flash(0, NAN, flash_id=-1),
    ]
    sample = rows_of(
        point_map_sample(spark, write_tables(tmp_path / "forward", saved_flashes=rows))
    )
    assert Counter((row[1], row[3], row[6]) for row in sample) == {
        (0, 12, 4.5): 20,
        (1, 12, 1.0): 20,
        (2, 12, 1.0): 1,
    }
    assert (
        rows_of(
            point_map_sample(
                spark, write_tables(tmp_path / "reversed", saved_flashes=rows[::-1])
            )
        )
        == sample
    )
    assert rows_of(point_map_sample(spark, str(tmp_path / "forward"), seed=1)) != sample


def test_sampling_is_uniform_within_strata(spark):
    coordinates = [(lat, lon) for lat in range(-50, 50, 5) for lon in range(-50, 50, 5)]
    flashes_df = table(
        spark,
        "saved_flashes",
        [flash(0, *lat_lon) for lat_lon in coordinates for _ in range(10)],
    )
    counts_df = (
        sketches.sample_flashes_stratified(flashes_df, per_stratum=5)
        .groupBy(col("flash_id") % 10)
        .count()
    )
    assert [count for _, count in rows_of(counts_df)] == pytest.approx(
        [200] * 10, abs=40
    )
