"""Tests for the request queue and the interval operators it uses."""

import random
from datetime import datetime, timedelta

import pytest

from fulmen.operators.intervals import overlap_join, find_coverage_gaps
from fulmen.plans.requests import queue
from fulmen.sources.store import read_latest
from tests.comparison import assert_matches_definition, load_into_duckdb
from tests.samples import (
    NAN,
    NOON,
    SMALL_LUT,
    flash,
    frame,
    ns,
    rows_of,
    make_sector_lists,
    write_tables,
)

MINUTE = timedelta(minutes=1)


def test_overlap_join_matches_brute_force_for_any_interval_length(spark):
    choice = random.Random(1).choice

    def make_intervals() -> list[tuple]:
        starts = [NOON + choice(range(-300, 300)) * 10 * MINUTE for _ in range(120)]
        intervals = [
            (
                start,
                start + choice((-5000, -10, 0, 10, 60, 3000, 10**5, 10**7)) * MINUTE,
            )
            for start in starts
        ]
        intervals += [(datetime.min, datetime.max), (None, NOON), (NOON, None)]
        return [
            (choice("ab"), row_id, *interval)
            for row_id, interval in enumerate(intervals)
        ]

    left_rows = make_intervals()
    right_rows = make_intervals()
    expected = [
        (
            a[1],
            b[1],
        )
        for a in left_rows
        for b in right_rows
        if a[0] == b[0] and None not in a + b and a[2] <= b[3] and b[2] <= a[3]
    ]
    left_df = frame(
        spark, "key string, a int, a0 timestamp_ntz, a1 timestamp_ntz", left_rows
    )
    right_df = frame(
        spark, "key string, b int, b0 timestamp_ntz, b1 timestamp_ntz", right_rows
    )
    assert (
        rows_of(
            overlap_join(left_df, right_df, ["key"], ("a0", "a1"), ("b0", "b1")),
            "a",
            "b",
        )
        == expected
    )


def test_coverage_gaps_handle_nested_adjacent_and_multi_day_intervals(spark):
    minute_ranges = [
        (0, 10),
        (0, 10),
        (10, 20),
        (30, 5000),
        (40, 50),
        (2000, 2010),
        (5001, 5002),
    ]
    intervals = [
        ("k", NOON + start * MINUTE, NOON + end * MINUTE)
        for start, end in minute_ranges
    ]
    gaps_df = find_coverage_gaps(
        frame(spark, "key string, a timestamp_ntz, b timestamp_ntz", intervals),
        ["key"],
        ("a", "b"),
    )
    assert rows_of(gaps_df) == [
        ("k", NOON + start * MINUTE, NOON + end * MINUTE)
        for start, end in ((20, 30), (5000, 5001))
    ]


@pytest.fixture(scope="module")
def odd_queue(tmp_path_factory):
    """Random combinations of sound and faulty arguments, over observations on and around their bounds."""
    choice = random.Random(2).choice
    positions = [
        (0.0, 0.0),
        (0.125, 0.125),
        (-0.125, 0.25),
        (10.0, 10.0),
        (20.0, 20.0),
        (NAN, 0.0),
        (0.0, None),
    ]
    offsets = [
        choice((0, 119, 120, 1119, 1120, 30_000, 60_119, 60_120, 500_000))
        for _ in range(120)
    ]
    observations = [
        flash(ns(NOON, offset), *choice(positions), file_id=choice((1, 2, 3, 9)))
        for offset in offsets
    ]
    chunk = {"file_id": 3}
    for sector in ("west", "east"):
        latitudes, longitudes = zip(*[choice(positions) for _ in offsets])
        chunk |= make_sector_lists(
            sector,
            epoch_time=[ns(NOON)] * len(offsets),
            time_offset=[offset * 10**6 for offset in offsets],
            latitude=latitudes,
            longitude=longitudes,
            central_pixel_detector_row=[choice((1, 5, 6, None)) for _ in offsets],
            central_pixel_detector_column=[choice((1, 5, 6, None)) for _ in offsets],
        )
    time_range = {"start_time": NOON, "end_time": NOON + 10 * MINUTE}
    files = [
        {"file_name": f"LI-2-{kind}-", **time_range}
        for kind in ("LFL", "LGR-LI-2-LFL", "LEF")
    ]
    periods = [
        "20240325",
        "2024032511",
        "202403251200",
        "20240325120001",
        "202403251201..2024032513",
        "20240326",
    ]
    periods += ["202403251205..202403251201", "19000101..22000101", "2024-03-25", None]
    requests = [
        {
            "product": choice(
                ("l2lfl", "l2lgr", "l2lef", "l2lef", "l2lef", "L2LFL", None)
            ),
            "period_text": choice(periods),
            "ll_box": choice(
                (
                    None,
                    None,
                    None,
                    [0.25, 0, -0.5, 0],
                    [90, -90, -180, 180],
                    [NAN, 0, -1, 1],
                    [0, 1, -1, 1],
                    [1, 0, None, 1],
                    [],
                )
            ),
            "rc_box": choice(
                (None, None, None, None, [1, 5, 5, 6], [0, 9, 0, 9], [1, 5, 1])
            ),
            "sectors": choice(
                (
                    None,
                    None,
                    None,
                    None,
                    ["east"],
                    ["west", "east", "west"],
                    [],
                    ["East"],
                    [None],
                )
            ),
            "save_output": choice((False, False, True)),
            "submitted_at": NOON + choice((-1, 0)) * MINUTE,
        }
        for _ in range(1500)
    ]
    listings = [
        {"product_name": name, "size_kb": size, **time_range}
        for name, size in (("b", 5), ("b", 5), ("a", None))
    ]
    return write_tables(
        tmp_path_factory.mktemp("queue"),
        run_requests=requests,
        local_files=[
            *files,
            files[0] | {"landed_at": NOON + MINUTE},
            {"file_name": "LI-2-LFL-.tmp"},
        ],
        remote_products=[*listings, {"product_name": "untimed"}],
        raw_flashes=observations,
        raw_groups=observations,
        raw_event_chunks=[chunk, chunk],
        lut_native=SMALL_LUT,
    )


@pytest.mark.parametrize(
    "job",
    [
        queue.run_request_batch,
        queue.request_save_names,
        queue.request_file_scan,
        queue.catalog_search,
        queue.late_file_reruns,
    ],
)
def test_edge_case_requests_match_sql_definition(spark, odd_queue, job):
    result_df = job(spark, odd_queue)
    assert not result_df.isEmpty()
    assert_matches_definition(result_df, load_into_duckdb(odd_queue), job.__name__)


def test_requests_without_files_are_reported(spark, tmp_path, out_dir, reports):
    requests = [
        {"product": "l2lfl", "period_text": text}
        for text in ("2024032511", "2024032510", "never")
    ]
    files = [{"file_name": "LI-2-LFL-", "start_time": NOON, "end_time": NOON + MINUTE}]
    result_df = queue.request_file_scan(
        spark, write_tables(tmp_path, run_requests=requests, local_files=files), out_dir
    )
    assert rows_of(result_df, "request_id") == [(1,)]
    assert rows_of(
        read_latest(spark, out_dir, "requests_without_files"), "request_id"
    ) == [(2,)]
    assert "1 requests find no file" in reports.text
