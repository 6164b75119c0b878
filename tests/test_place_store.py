"""Tests for the Z-ordered spatial store, checked against a full scan."""

import itertools
import math
import random

import pyarrow.parquet as pq
import pytest

from fulmen.functions.geo import Box
from fulmen.functions.z_order import z_order_ranges, with_z_order_key
from fulmen.plans.store.places import saved_place_store
from fulmen.sources.place_store import PlaceStore
from tests.samples import NAN, NOON, flash, frame, ns, rows_of, write_tables

ROWS_SCHEMA = "time_ns long, latitude double, longitude double"
EDGE_CASE_DEGREES = [
    None,
    NAN,
    math.inf,
    -math.inf,
    -999.0,
    1e300,
    -180.0,
    -90.0,
    -0.0,
    0.0,
    5e-324,
    22.5,
    90.0,
    180.0,
]
EDGE_CASE_DEGREES += [math.nextafter(22.5, direction) for direction in (0, 90)]
BOXES = [
    Box(22.5, 0, 0, 22.5),
    Box(22.5, 22.5, 22.5, 22.5),
    Box(1, -1, -1, 1),
    Box(90, -90, -180, 180),
    Box(math.inf, -math.inf, -math.inf, math.inf),
    Box(-500, -1000, -1000, 200),
    Box(10, 9.99, -170, 170),
    Box(-5, 5, 0, 10),
    Box(NAN, 0, 0, 10),
]


@pytest.fixture(scope="module")
def positions():
    rng = random.Random(0)
    random_positions = [
        (rng.uniform(-60, 60), rng.uniform(-60, 60)) for _ in range(20_000)
    ]
    return (
        random_positions
        + [(-1.0, 33.0)] * 10_000
        + list(itertools.product(EDGE_CASE_DEGREES, repeat=2))
    )


@pytest.fixture(scope="module")
def store(spark, positions, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("places"))
    PlaceStore.write(
        frame(
            spark, ROWS_SCHEMA, [(n, *position) for n, position in enumerate(positions)]
        ),
        store_dir,
        rows_per_group=100,
    )
    return PlaceStore.open(spark, store_dir)


@pytest.mark.parametrize("box", BOXES, ids=str)
def test_read_box_matches_full_scan(store, positions, box):
    expected = [
        (row_id,)
        for row_id, (lat, lon) in enumerate(positions)
        if None not in (lat, lon)
        and box.south <= lat <= box.north
        and box.west <= lon <= box.east
    ]
    assert rows_of(store.read_box(box).rows, "time_ns") == expected


def test_stores_all_rows_and_splits_skewed_position_across_files(store, positions):
    assert store.read().columns == [
        "time_ns",
        "latitude",
        "longitude",
    ] and store.read().count() == len(positions)
    assert store.read_box(Box(-1, -1, 33, 33)).files_read > 20


def test_small_box_skips_most_files_and_row_groups(store, capsys):
    box = Box(12, 8, -22, -18)
    scan = store.read_box(box)
    assert (
        0 < scan.files_read < scan.n_files / 10
        and scan.rows.count() < scan.rows_read < scan.n_rows / 10
    )

    scan.rows.explain("formatted")
    assert "LessThanOrEqual(place_key," in capsys.readouterr().out
    footers = [
        pq.read_metadata(path.removeprefix("file://"))
        for path in scan.rows.inputFiles()
    ]
    key_stats = [
        footer.row_group(n).column(3).statistics
        for footer in footers
        for n in range(footer.num_row_groups)
    ]
    overlaps = [
        any(low <= stats.max and stats.min <= high for low, high in z_order_ranges(box))
        for stats in key_stats
    ]
    assert 0 < sum(overlaps) <= len(overlaps) / 2


def test_z_order_ranges_cover_box_corners_and_are_tight(spark):
    rng, boxes = random.Random(1), []
    for _ in range(200):
        south = rng.uniform(-90, 60)
        west = rng.uniform(-180, 120)
        size = 10 ** rng.uniform(-1, 1.4)
        boxes.append(Box(south + size, south, west, west + 2 * size))
    corners = [
        (n, lat, lon)
        for n, box in enumerate(boxes)
        for lat in box[:2]
        for lon in box[2:]
    ]
    for box_id, key in (
        with_z_order_key(frame(spark, ROWS_SCHEMA, corners))
        .select("time_ns", "place_key")
        .collect()
    ):
        ranges, area_fraction = (
            z_order_ranges(boxes[box_id]),
            ((boxes[box_id].north - boxes[box_id].south) / 180) ** 2,
        )
        assert any(low <= key <= high for low, high in ranges)
        assert (
            len(ranges) < 64
            and sum(high + 1 - low for low, high in ranges)
            < 1.7 * area_fraction * 2**32
        )


def test_job_reports_scan_stats_per_box(spark, tmp_path, reports):
    rows = [flash(ns(NOON), 1.0, 1.0, flash_id=7)] * 2 + [
        flash(ns(NOON), 50.0, 50.0),
        flash(ns(NOON), NAN),
    ]
    result_df = saved_place_store(
        spark,
        write_tables(tmp_path, saved_flashes=rows),
        boxes=[(2, 0, 0, 2), (9, 8, 0, 2)],
    )
    assert rows_of(result_df) == [(1, NOON.date(), 2, 1, ns(NOON), ns(NOON), 2.0)]
    assert (
        "Box 1 opens 2 of 4 files, which hold 2 of 4 rows" in reports.text
        and "Box 2 opens 0 of 4" in reports.text
    )
    assert (
        saved_place_store(spark, write_tables(tmp_path, saved_flashes=[])).collect()
        == []
    )
