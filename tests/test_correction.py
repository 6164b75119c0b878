"""Tests for correcting, filtering and saving products."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from fulmen.functions.geo import Box
from fulmen.functions.numbers import replace_nans_with_nulls
from fulmen.functions.periods import DAY, HOUR, Period
from fulmen.operators import detector
from fulmen.operators.correction import (
    correct_by_unit,
    correct_range,
    with_correction_details,
)
from fulmen.operators.lookup import MissingMonthError, ShiftLookup
from fulmen.plans.correction import products
from fulmen.plans.correction.backfill import Backfill, ProductDay
from fulmen.plans.correction.products import NoInputError, Selection
from fulmen.sources.tables import SchemaError
from tests.samples import (
    NAN,
    NOON,
    SMALL_LUT,
    make_arrow_table,
    get_file_mtimes,
    flash,
    frame,
    ns,
    make_lut_pixel,
    rows_of,
    make_sector_lists,
    table,
    write_tables,
)

OBSERVATIONS_SCHEMA = "id int, time_ns long, latitude double, longitude double"
WINDOW = [[1.0, 2.0, 3.0], [4.0, 5.0, 6.0], [7.0, 8.0, 9.0]]


def test_correction_handles_invalid_unmatched_and_duplicate_rows(spark, small_lookup):
    time = ns(NOON)
    rows = [
        (1, time, 0.0, 0.0),
        (2, time, 10.0, 10.0),
        (3, time, 20.0, 20.0),
        (4, time, 40.0, 40.0),
    ]
    rows += [
        (5, time, NAN, 0.0),
        (6, time, 0.0, None),
        (7, None, 0.0, 0.0),
        (8, time, -999.0, -999.0),
        rows[0],
    ]
    assert rows_of(
        replace_nans_with_nulls(
            correct_by_unit(frame(spark, OBSERVATIONS_SCHEMA, rows), small_lookup, DAY)
        )
    ) == [
        (1, ns(NOON, -120), 0.25, -0.5),
        (1, ns(NOON, -120), 0.25, -0.5),
        (2, ns(NOON, -120), None, None),
        (4, time, 40.0, 40.0),
        (5, time, None, 0.0),
        (6, time, 0.0, None),
        (8, time, -999.0, -999.0),
    ]


def test_rows_near_midnight_are_assigned_using_each_days_lookup(spark):
    decreasing_lut = make_lut_pixel(
        1, 0.0, 0.0, dtime_ms=lambda month: 120.0 - 31 * (month == 4)
    )
    increasing_lut = make_lut_pixel(
        2, 10.0, 10.0, dtime_ms=lambda month: 120.0 + 31 * (month == 4)
    )
    lookup = ShiftLookup.prepare(
        table(spark, "lut_native", decreasing_lut + increasing_lut)
    )
    midnight = "2024-03-16"
    in_both_days = (1, ns(midnight, 119.5), 0.0, 0.0)
    in_neither_day = (2, ns(midnight, 120.5), 10.0, 10.0)
    df = frame(
        spark,
        OBSERVATIONS_SCHEMA,
        [in_both_days, in_neither_day, (3, ns(midnight), 0.0, 0.0)],
    )
    assert rows_of(correct_by_unit(df, lookup, DAY), "id", "time_ns") == [
        (1, ns(midnight, -0.5)),
        (1, ns(midnight, 0.5)),
        (3, ns(midnight, -120)),
    ]


def test_travel_time_is_truncated_to_nanoseconds(spark):
    lookup = ShiftLookup.prepare(
        table(spark, "lut_native", make_lut_pixel(1, 0.0, 0.0, dtime_ms=120.0000009))
    )
    details_df = with_correction_details(
        frame(spark, OBSERVATIONS_SCHEMA, [(1, ns(NOON), 0.0, 0.0)]),
        lookup,
        lit(NOON.date()),
    )
    assert rows_of(details_df, "iy", "ix", "new_time_ns") == [
        (720, 720, ns(NOON, -120))
    ]
    assert details_df.schema["dtime_ms"].metadata["units"] == "ms"


def test_period_and_bbox_filters_apply_to_corrected_values(spark, small_lookup):
    times = [
        ns("2024-03-25 12:00", 119),
        ns("2024-03-25 12:00", 120),
        ns("2024-03-25 13:00", 119),
        ns("2024-03-25 13:00", 120),
    ]
    shifted_into_box = [(row_id, time, 0.0, 0.0) for row_id, time in enumerate(times)]
    df = frame(
        spark, OBSERVATIONS_SCHEMA, [*shifted_into_box, (9, times[1], 0.25, -0.25)]
    )
    hour = Period.parse("2024032512")
    box = Box(north=0.25, south=0.2, west=-0.5, east=-0.2)
    assert rows_of(correct_range(df, small_lookup, hour, box), "id") == [(1,), (2,)]
    assert rows_of(correct_by_unit(df, small_lookup, HOUR, hour, box), "id") == [
        (1,),
        (2,),
    ]


def test_rerun_overwrites_only_requested_day_partition(
    spark, tmp_path, out_dir, small_lookup
):
    flashes = [flash(ns("2024-03-24 12:00")), flash(ns(NOON)), flash(ns(NOON, 5))]
    products.correct_flashes_daily(
        spark,
        write_tables(tmp_path / "old", raw_flashes=flashes),
        out_dir,
        lookup=small_lookup,
    )
    other_day_mtimes = get_file_mtimes(
        f"{out_dir}/l2lfl/saved_name=LI-2-LFL-20240324_corrected"
    )
    assert other_day_mtimes

    revised_dir = write_tables(
        tmp_path / "new",
        raw_flashes=[
            flash(ns("2024-03-24 13:00"), flash_id=8),
            flash(ns(NOON), flash_id=9),
        ],
    )
    saved_df = products.correct_flashes_daily(
        spark, revised_dir, out_dir, "20240325", lookup=small_lookup
    )
    assert rows_of(saved_df, "saved_name", "flash_id") == [
        ("LI-2-LFL-20240325_corrected", 9)
    ]
    assert rows_of(spark.read.parquet(f"{out_dir}/l2lfl"), "flash_id") == [(1,), (9,)]

    products.correct_flashes_daily(
        spark,
        revised_dir,
        out_dir,
        "20240325",
        box=(60, 50, 0, 10),
        lookup=small_lookup,
    )
    assert rows_of(spark.read.parquet(f"{out_dir}/l2lfl"), "flash_id") == [(1,)]
    assert (
        get_file_mtimes(f"{out_dir}/l2lfl/saved_name=LI-2-LFL-20240324_corrected")
        == other_day_mtimes
    )


def test_input_only_from_adjacent_days_raises_and_preserves_output(
    spark, tmp_path, out_dir, small_lookup
):
    def correct_and_save(name: str, *times: int) -> list[tuple]:
        data_dir = write_tables(tmp_path / name, raw_flashes=list(map(flash, times)))
        return rows_of(
            products.correct_flashes_daily(
                spark, data_dir, out_dir, "20240325", lookup=small_lookup
            )
        )

    correct_and_save("full", ns(NOON))
    mtimes_before = get_file_mtimes(out_dir)
    with pytest.raises(NoInputError):
        correct_and_save("neighbours", ns("2024-03-25", -50), ns("2024-03-26", 125))
    assert get_file_mtimes(out_dir) == mtimes_before
    assert len(correct_and_save("corrected into it", ns("2024-03-26", 50))) == 2


def test_day_request_preserves_hour_partitions_without_input(
    spark, tmp_path, out_dir, small_lookup
):
    groups = [
        flash(ns(f"2024-03-25 {hour}:30"), group_id=hour) for hour in (10, 11, 12)
    ]
    for name, rows in (
        ("all", groups),
        ("two", [groups[1] | {"latitude": 50.0}, groups[2] | {"group_id": 99}]),
    ):
        data_dir = write_tables(tmp_path / name, raw_groups=rows)
        products.correct_groups_hourly(
            spark,
            data_dir,
            out_dir,
            "20240325",
            box=(5, -5, -5, 5),
            lookup=small_lookup,
        )
    assert rows_of(spark.read.parquet(f"{out_dir}/l2lgr"), "group_id") == [(10,), (99,)]


def test_rows_shifted_into_previous_hour_are_merged_into_its_partition(
    spark, tmp_path, out_dir, small_lookup
):
    existing_row = flash(ns("2024-03-25 11:30"), group_id=11)
    shifted_row = flash(ns(NOON, 50), group_id=12)
    for run, (row, period) in enumerate(
        [(existing_row, None), (shifted_row, "20240325"), (shifted_row, None)]
    ):
        data_dir = write_tables(tmp_path / str(run), raw_groups=[row])
        products.correct_groups_hourly(
            spark, data_dir, out_dir, period, lookup=small_lookup
        )
    hour_df = spark.read.parquet(
        f"{out_dir}/l2lgr/saved_name=LI-2-LGR-2024032511_corrected"
    )
    assert rows_of(hour_df, "group_id") == [(11,), (12,)]


def test_missing_month_warns_by_default_and_raises_in_strict_mode(
    spark, tmp_path, out_dir, reports
):
    march_lookup = ShiftLookup.prepare(
        table(spark, "lut_native", SMALL_LUT), months=[3]
    )
    data_dir = write_tables(tmp_path, raw_flashes=[flash(ns(NOON))])
    with pytest.raises(MissingMonthError, match="Apr"):
        products.save_corrected(
            spark, data_dir, Selection("l2lfl", strict=True), DAY, out_dir, march_lookup
        )
    assert not Path(out_dir).exists()
    products.save_corrected(
        spark, data_dir, Selection("l2lfl"), DAY, out_dir, march_lookup
    )
    assert "lacks Apr" in reports.text
    assert (
        f"Saved 1 observations from {ns(NOON)} to {ns(NOON)} ns as 1 data sets"
        in reports.text
    )


def test_sub_hour_period_is_saved_to_its_own_partition(spark, tmp_path, small_lookup):
    data_dir = write_tables(
        tmp_path, raw_groups=[flash(ns(NOON, 500)), flash(ns(NOON, 70_000))]
    )
    saved_df = products.correct_groups_hourly(
        spark, data_dir, period="202403251200", lookup=small_lookup
    )
    assert rows_of(saved_df, "saved_name", "group_id") == [
        ("LI-2-LGR-202403251200_corrected", 1)
    ]


def test_invalid_requests_fail_before_writing(spark, tmp_path, out_dir, small_lookup):
    data_dir = write_tables(tmp_path, raw_groups=[flash(ns(NOON))])
    with pytest.raises(NoInputError):
        products.correct_groups_hourly(
            spark, data_dir, out_dir, "20240101", lookup=small_lookup
        )
    for period in ("20240325..20240326", "20240325120000", "2024032"):
        with pytest.raises(ValueError):
            products.correct_range_preview(
                spark, data_dir, period, save=True, out_dir=out_dir, lookup=small_lookup
            )
    assert not Path(out_dir).exists()


@pytest.mark.parametrize(
    "arguments",
    [
        {"product": "L2LFL"},
        {"box": (1, 2, 3)},
        {"box": (1, 2, 3, None)},
        {"sectors": ["east"]},
        {"pixel_box": (0, 1, 0, 1)},
    ],
)
def test_selection_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Selection(**{"product": "l2lfl", **arguments})


def test_columns_are_resolved_by_name_and_extra_columns_pass_through(
    spark, tmp_path, out_dir, small_lookup
):
    columns = {
        "flash_longitude": [0.0],
        "flash_latitude": [0.0],
        "start_time": [ns(NOON)],
        "time_quality": [3],
        "lat": ["x"],
    }
    pq.write_table(pa.table(columns), tmp_path / "raw_flashes.parquet")
    saved_df = products.save_corrected(
        spark, str(tmp_path), Selection("l2lfl"), DAY, out_dir, small_lookup
    )
    assert saved_df.first().asDict() == {
        "longitude": -0.5,
        "latitude": 0.25,
        "time_ns": ns(NOON, -120),
        "time_quality": 3,
        "lat": "x",
        "saved_name": "LI-2-LFL-20240325_corrected",
    }
    pq.write_table(
        pa.table(columns).drop_columns("flash_latitude"),
        tmp_path / "raw_groups.parquet",
    )
    with pytest.raises(SchemaError, match="latitude"):
        products.load_raw(spark, str(tmp_path), Selection("l2lgr"))


def test_events_are_filtered_by_sector_and_pixel_and_saved_without_auxiliary_columns(
    spark, tmp_path, out_dir, small_lookup
):
    array_columns = {
        "epoch_time": [ns(NOON)] * 3,
        "time_offset": [0, 1, 2],
        "central_pixel_detector_row": [199, 200, None],
        "central_pixel_detector_column": [0, 0, 0],
        "frame_temperature": [280.0] * 3,
    }
    data_dir = write_tables(
        tmp_path,
        raw_event_chunks=[
            make_sector_lists("east", **array_columns)
            | make_sector_lists("west", **array_columns)
        ],
    )
    options = {
        "sectors": ["east", "east"],
        "pixel_box": (0, 199, 0, 299),
        "lookup": small_lookup,
    }
    saved_df = products.correct_events_hourly(spark, data_dir, out_dir, **options)
    assert (
        rows_of(saved_df, "sector", "time_ns", "latitude")
        == [("east", ns(NOON), None)] * 2
    )
    assert not {"crs", "epoch_time", "time_offset", "frame_temperature"} & set(
        spark.read.parquet(f"{out_dir}/l2lef").columns
    )


@pytest.mark.parametrize("keep_filter_values", [False, True])
@pytest.mark.parametrize("keep_windows", [False, True])
def test_keep_filter_values_and_keep_windows_are_independent(
    spark, keep_filter_values, keep_windows
):
    event = {
        "integration_start_time": 5,
        "integration_frame_index": 2**31 - 1,
        "pixel_radiance": WINDOW,
    }
    events_df = table(
        spark, "detector_events", [event, event | {"stc_filter_probability": None}]
    )
    rows = detector.to_observations(
        events_df, True, keep_filter_values, keep_windows
    ).collect()
    assert [(row.event_id, row.time_ns) for row in rows] == [(1, 5 + 2**31 * 1_000_000)]
    assert rows[0].pixel_radiance == (WINDOW if keep_windows else 5.0)
    assert ("stc_filter_probability" in rows[0]) == keep_filter_values
    assert not set(detector.TELEMETRY_COLUMNS) & set(rows[0].asDict())


def test_pixel_windows_are_returned_but_not_saved(
    spark, tmp_path, out_dir, small_lookup
):
    event = {
        "integration_start_time": ns(NOON),
        "integration_frame_index": 0,
        "pixel_radiance": WINDOW,
    }
    data_dir = write_tables(
        tmp_path, detector_events=[event | {"hybrid_filter_probability": 80}]
    )
    assert (
        products.correct_l0_events(spark, data_dir, out_dir, lookup=small_lookup)
        .first()
        .pixel_radiance
        == WINDOW
    )
    saved_row = spark.read.parquet(f"{out_dir}/l0le").first()
    assert (
        saved_row.hybrid_filter_probability == 80 and "pixel_radiance" not in saved_row
    )


def test_missing_telemetry_column_raises_schema_error(spark, tmp_path, small_lookup):
    incomplete_table = make_arrow_table("detector_events", [{}]).drop_columns(
        "event_chunk_id"
    )
    pq.write_table(incomplete_table, tmp_path / "detector_events.parquet")
    with pytest.raises(SchemaError, match="event_chunk_id"):
        products.correct_l1b_events(spark, str(tmp_path), lookup=small_lookup)


def test_backfill_rewrites_partial_day_and_skips_completed_days(
    spark, tmp_path, out_dir
):
    flashes = [flash(ns(f"2024-03-{day} 12:00")) for day in (21, 22, 23)] + [
        flash(ns("2024-03-26", 50))
    ]
    data_dir = write_tables(
        tmp_path / "data",
        raw_flashes=flashes,
        raw_groups=flashes[:1],
        lut_native=SMALL_LUT,
    )
    assert len(Backfill(spark, data_dir, out_dir).run(stop_after=2)) == 2
    completed_day_mtimes = get_file_mtimes(
        f"{out_dir}/l2lfl_by_day/obs_date=2024-03-21"
    )
    # Simulate a partial write by truncating a file of the day that was not marked complete.
    next(
        Path(f"{out_dir}/l2lfl_by_day/obs_date=2024-03-22").glob("*.parquet")
    ).write_bytes(b"PAR1")

    resumed_backfill = Backfill(spark, data_dir, out_dir, days_per_step=2)
    assert resumed_backfill.run()[0] == ProductDay("l2lfl", date(2024, 3, 22))
    assert (
        get_file_mtimes(f"{out_dir}/l2lfl_by_day/obs_date=2024-03-21")
        == completed_day_mtimes
    )
    expected = [("l2lfl", date(2024, 3, day), 1) for day in (21, 22, 23, 25)] + [
        ("l2lgr", date(2024, 3, 21), 1)
    ]
    assert (
        rows_of(resumed_backfill.summary(), "product", "obs_date", "n_obs") == expected
    )

    final_mtimes = get_file_mtimes(out_dir)
    assert Backfill(spark, data_dir, out_dir).run() == []
    assert get_file_mtimes(out_dir) == final_mtimes
