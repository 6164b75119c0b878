"""Tests for the end-to-end fetch, load, correct and map pipeline, the event store and nested flash records."""

import math
import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fulmen.operators.lookup import MissingMonthError
from fulmen.plans.correction.products import NoInputError, correct_events_hourly
from fulmen.plans.correction.records import flash_hierarchy
from fulmen.plans.ingest.workflow import (
    fetch_and_load,
    fetch_to_map,
    overlay_fetched_data,
)
from fulmen.plans.maps.accumulation import accumulation_map, data_set_maps
from fulmen.plans.quality.deliveries import raw_flash_validation
from fulmen.plans.requests.queue import run_request_batch
from fulmen.plans.store.events import event_period_store, overlay_event_store
from fulmen.sources.schemas import SECTORS, TABLE_SCHEMAS, sector_list
from fulmen.sources.store import read_latest
from tests.samples import (
    NAN,
    NOON,
    make_body_name,
    get_file_mtimes,
    flash,
    frame,
    ns,
    make_lut_pixel,
    product_name,
    rows_of,
    count_parquet_scans,
    make_sector_lists,
    write_tables,
    make_zip,
)

END = NOON + timedelta(minutes=10)


def events(*rows: tuple, **overrides) -> dict:
    """Build an event chunk from (milliseconds after noon, latitude, group_no) tuples."""
    offsets_ms, latitudes, groups = map(list, zip(*rows))
    offsets_ns = [ms if ms is None else ms * 10**6 for ms in offsets_ms]
    coordinates = {"latitude": latitudes, "longitude": latitudes}
    sector_lists = make_sector_lists(
        "east",
        epoch_time=[ns(NOON)] * len(rows),
        time_offset=offsets_ns,
        group_no=groups,
        **coordinates,
    )
    return {"file_id": 1} | overrides | sector_lists


def test_fetched_files_are_loaded_validated_requested_saved_and_mapped(
    spark, tmp_path, out_dir, small_lookup, reports
):
    raw_dir = f"{out_dir}/raw"
    contents = {
        "LFL": f"time,latitude,longitude,radiance\n{ns(NOON, 500)},0,0,1\n{ns(END)},0,0,1\n,0,0,1\nmade-up damage",
        "LGR": "group_time,latitude,longitude",
        "LEF": f"sector,epoch_time,time_offset,latitude,longitude\n,{ns(NOON)},{10**9},0,0\neast,{ns(NOON)},9,,0",
    }
    names = {kind: product_name(kind=kind) for kind in contents}
    archives = [
        {
            "zip_path": f"{name}.zip",
            "zip_bytes": make_zip((make_body_name(name), contents[kind])),
        }
        for kind, name in names.items()
    ]
    data_dir = write_tables(
        tmp_path,
        remote_products=[{"product_name": name} for name in names.values()],
        zip_archives=archives,
        local_files=[],
        raw_flashes=[flash(ns(NOON))],
        raw_groups=[],
        raw_event_chunks=[],
        lut_native=make_lut_pixel(1, 0.0, 0.0, months=[3]),
        run_requests=[
            {
                "product": "l2lfl",
                "period_text": "2024032512",
                "in_dir": f"{raw_dir}/files",
            }
        ],
    )

    loaded_files = rows_of(fetch_and_load(spark, data_dir, raw_dir))
    assert [row[2:] for row in loaded_files] == [
        ("l2lef", NOON, END, 2, 2, ns(NOON) + 9, ns(NOON, 1000)),
        ("l2lfl", NOON, END, 3, 1, ns(NOON, 500), ns(END)),
        ("l2lgr", NOON, END, 0, 0, None, None),
    ]
    assert "{'fetched': 3}" in reports.text
    assert rows_of(read_latest(spark, raw_dir, "malformed_lines"), "line") == [
        ("made-up damage",)
    ]

    overlay = overlay_fetched_data(spark, data_dir, raw_dir)
    verdicts = rows_of(
        raw_flash_validation(spark, overlay).filter("file_id < 0"), "verdict"
    )
    assert verdicts == [("no_time",), ("ok",), ("outside_file",)]
    assert rows_of(run_request_batch(spark, overlay, small_lookup)) == [
        (1, "ok", 2, ns(NOON, 380), ns(END, -120))
    ]

    with pytest.raises(MissingMonthError, match="Apr"):
        fetch_to_map(spark, data_dir, out_dir, strict=True)
    with pytest.raises(NoInputError, match="l2lgr"):
        fetch_to_map(spark, data_dir, out_dir, period="20240325", lookup=small_lookup)
    assert not list(Path(out_dir).glob("l2*"))

    mtimes_before = get_file_mtimes(f"{raw_dir}/raw_flashes.parquet")
    assert rows_of(fetch_to_map(spark, data_dir, out_dir, lookup=small_lookup)) == [
        (
            "LI-2-LEF-2024032512_corrected",
            0.5,
            -0.5,
            1,
            1,
            ns(NOON, 880),
            ns(NOON, 880),
            2,
        ),
        (
            "LI-2-LFL-20240325_corrected",
            0.5,
            -0.5,
            3,
            2,
            ns(NOON, -120),
            ns(END, -120),
            3,
        ),
    ]
    assert get_file_mtimes(f"{raw_dir}/raw_flashes.parquet") == mtimes_before
    assert rows_of(
        spark.read.parquet(f"{raw_dir}/inventory"), "file_name", "file_id"
    ) == [row[:2] for row in loaded_files]

    dataset_paths = [str(path) for path in Path(out_dir).glob("l2*/saved_name=*")]
    assert rows_of(
        accumulation_map(spark, data_dir, data_sets=dataset_paths).filter("n_obs > 0")
    ) == [(0.5, -0.5, 4)]
    assert "Loaded 5 observations" in reports.text


def test_datasets_are_mapped_and_off_grid_rows_counted_in_single_scan(
    spark, out_dir, plans_run
):
    off_grid_positions = [
        (None, 0.0),
        (0.0, None),
        (NAN, 0.0),
        (0.0, math.inf),
        (-1e300, 0.0),
        (0.0, 85.5),
    ]
    rows = [
        (1, 0.2, 0.2, None, "a"),
        (1, 0.2, 0.2, None, "a"),
        (3, 0.7, 0.7, "run", "a"),
        (None, 85.0, 0.0, None, "a"),
    ]
    rows += [
        (9, *position, "run", name)
        for position in off_grid_positions
        for name in ("a", "unmapped")
    ]
    rows += [(5, 0.2, 0.2, None, "b"), (5, 0.2, 0.2, None, None)]
    schema = "time_ns bigint, latitude double, longitude double, fetch_run string, saved_name string"
    frame(spark, schema, rows).write.partitionBy("saved_name").parquet(out_dir)
    plans_run()

    assert rows_of(
        data_set_maps(spark, [str(path) for path in Path(out_dir).glob("saved_name=*")])
    ) == [
        ("a", 0.5, 0.5, 3, 1, 1, 3, 10),
        ("a", 84.5, 0.5, 1, 0, None, None, 10),
        ("b", 0.5, 0.5, 1, 0, 5, 5, 1),
    ]
    assert count_parquet_scans(plans_run()) == 1


def test_event_store_partitions_chunks_by_actual_time_range(
    spark, tmp_path, out_dir, small_lookup, reports
):
    day_ms = 86_400_000
    multi_day_chunk = events(
        (-day_ms, 0.0, 1), (60_999, 0.0, 1), (61_000, 0.0, 1), (None, 0.0, 1)
    )
    chunks = [
        multi_day_chunk,
        multi_day_chunk,
        events((500, 0.0, 1), chunk_no=1),
        events((None, 0.0, 1), chunk_no=2),
    ]
    chunks += [
        events((3 * day_ms, 0.0, 1), chunk_no=3),
        events((500, 0.0, 1), file_id=2),
    ]
    requests = [
        ("l2lef", "202403251200"),
        ("l2lef", "20240327"),
        ("l2lfl", "20240325"),
        ("l2lef", "20240326..20240325"),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_event_chunks=chunks,
        local_files=[{"file_name": "events"}],
        run_requests=[
            {"product": product, "period_text": period} for product, period in requests
        ],
    )
    assert rows_of(event_period_store(spark, data_dir, out_dir)) == [
        (1, 1, 2, 5, 2),
        (2, 0, 0, 0, 0),
    ]
    assert "1 requests need no chunk" in reports.text
    assert read_latest(spark, out_dir, "event_chunks").count() == len(chunks)

    # Corrupt a partition outside the requested period; partition pruning should skip it.
    next(
        Path(out_dir).glob("event_chunks/*/first_date=2024-03-28/*/*.parquet")
    ).write_bytes(b"PAR1")
    table_rows, store_rows = (
        rows_of(
            correct_events_hourly(
                spark, source, period="2024032512", lookup=small_lookup
            )
        )
        for source in (data_dir, overlay_event_store(spark, data_dir, out_dir))
    )
    assert store_rows == table_rows and len(table_rows) == 6


def test_flash_record_contains_latest_groups_and_events(
    spark, tmp_path, out_dir, small_lookup, reports
):
    def make_group(
        group_id: int, ms: int | None, flash_id: int | None = 1, **overrides
    ) -> dict:
        return flash(
            ms and ns(NOON, ms),
            group_id=group_id,
            group_no=group_id,
            flash_id=flash_id,
            **overrides,
        )

    latest_chunk = events(
        (9, 40.0, 1),
        (200, 0.0, 1),
        (5, NAN, 1),
        (None, 0.0, 1),
        (5, 20.0, 1),
        file_id=2,
    )
    data_dir = write_tables(
        tmp_path,
        raw_flashes=[
            flash(5),
            flash(ns(NOON), flash_id=1, file_id=2),
            flash(ns(NOON), 40.0),
            flash(None),
        ],
        raw_groups=[
            make_group(1, 1),
            make_group(1, 30, received_at=END),
            make_group(2, 20),
            make_group(3, None),
            make_group(4, 9, None),
        ],
        raw_event_chunks=[
            events((1, 50.0, 1), (1, -5.0, 2), (1, 60.0, 3), file_id=3),
            latest_chunk,
            latest_chunk,
        ],
        local_files=[{"file_id": 2, "file_name": "known"}],
    )
    assert rows_of(flash_hierarchy(spark, data_dir, out_dir, small_lookup)) == [
        (1, ns(NOON, -120), 0.25, -0.5, [2, 1], 4, 40.0, -5.0, -5.0, 40.0),
        (3, ns(NOON), 40.0, 0.0, [], 0, None, None, None, None),
    ]
    record = (
        spark.read.parquet(f"{out_dir}/flash_records/obs_date=2024-03-25")
        .filter("flash_id = 1")
        .first()
    )
    assert [event.time_ns for event in record.groups[1].events] == [
        ns(NOON, ms) for ms in (5, 9, 80)
    ]
    assert "2 groups and 4 events are in no record" in reports.text


def test_flash_hierarchy_shuffles_events_twice_and_writes_in_time_order(
    spark, tmp_path, out_dir, small_lookup, many_tasks, plans_run
):
    offsets_ms = {n: 60_000 * (n * 7 % 3_000) for n in range(3_000)}
    rows = [
        flash(ns(NOON, ms), flash_id=n, group_id=n, group_no=n)
        for n, ms in offsets_ms.items()
    ]
    chunk = events(*[(ms, 0.0, n) for n, ms in offsets_ms.items()])
    data_dir = write_tables(
        tmp_path,
        raw_flashes=rows,
        raw_groups=rows,
        raw_event_chunks=[chunk] * 2,
        local_files=[],
    )
    result_df = flash_hierarchy(spark, data_dir, out_dir, small_lookup)
    event_shuffle_pattern = r"ShuffleQueryStage\nOutput .*\b(?:central_pixel_detector_row\w*|events?|groups)#"
    assert (
        sum(len(re.findall(event_shuffle_pattern, plan)) for plan in plans_run()) == 2
    )
    assert rows_of(result_df, "flash_id", "group_ids", "n_events") == [
        (n, [n], 1) for n in offsets_ms
    ]

    files = sorted(Path(out_dir).glob("flash_records/obs_date=*/*.parquet"))
    saved_times = [
        time for file in files for time in pq.read_table(file)["time_ns"].to_pylist()
    ]
    assert saved_times == sorted(ns(NOON, ms - 120) for ms in offsets_ms.values())
    assert len(files) > len({file.parent for file in files})


def test_groups_and_chunks_with_duplicates_and_nulls_are_profiled_in_one_pass(
    spark, tmp_path, out_dir, small_lookup, reports, plans_run
):
    groups = [
        flash(ns(NOON), group_id=1, flash_id=1),
        flash(ns(NOON), group_id=2, group_no=2),
    ]
    first_chunk = events((1, 0.0, 1), (2, 0.0, None), file_id=1)
    # A later file whose group_no arrays differ in length from its event arrays, so none of its events match a group.
    mismatched_chunk = events((3, 0.0, 1), file_id=2) | {
        sector_list("group_no", sector): [1, 1] for sector in SECTORS
    }
    data_dir = write_tables(
        tmp_path,
        raw_flashes=[flash(ns(NOON), flash_id=1)] * 2,
        raw_groups=groups * 2,
        raw_event_chunks=[first_chunk, first_chunk, mismatched_chunk, {"file_id": 3}],
        local_files=[],
    )
    result_df = flash_hierarchy(spark, data_dir, out_dir, small_lookup)
    plans = plans_run()
    assert [
        sum(f"{name}.parquet" in plan for plan in plans)
        for name in ("raw_groups", "raw_event_chunks")
    ] == [2, 2]
    assert count_parquet_scans(plans, "events:.*radiance") == 0
    assert rows_of(result_df, "flash_id", "group_ids", "n_events") == [(1, [1], 1)]
    assert "1 groups and 2 events are in no record" in reports.text


@pytest.mark.parametrize(
    "job", [fetch_and_load, fetch_to_map, event_period_store, flash_hierarchy]
)
def test_empty_input_tables_return_no_rows(spark, tmp_path, job):
    empty_tables = {name: [] for name in TABLE_SCHEMAS if name != "product_registry"}
    assert job(spark, write_tables(tmp_path, **empty_tables)).collect() == []
