"""Check connected components, single linkage, DBSCAN, neighbour pairs and diameters against brute force."""

import itertools
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from fulmen.operators import proximity
from fulmen.operators.components import connected_components
from fulmen.operators.proximity import (
    Neighbourhood,
    single_linkage_clusters,
    dbscan_clusters,
    find_cross_side_pairs,
)
from fulmen.plans.storms import clusters
from fulmen.sources.workspace import materialize
from tests import brute_force
from tests.samples import NAN, NOON, flash, frame, ns, rows_of, write_tables

POINTS_SCHEMA = "id long, time_ns long, latitude double, longitude double"
REACH = Neighbourhood(km=15, ns=600 * 10**9)


def make_point_cloud(
    rng,
    count: int,
    lat: float,
    lon: float,
    spread_deg: float,
    duration_s: float,
    start: float = 0,
) -> list[tuple]:
    times = ns(NOON) + ((start + rng.uniform(0, duration_s, count)) * 1e9).astype(
        np.int64
    )
    lats = np.clip(lat + rng.uniform(-spread_deg, spread_deg, count), -90, 90)
    lons = (
        lon
        + rng.uniform(-spread_deg, spread_deg, count) / np.cos(np.radians(lat))
        + 180
    ) % 360 - 180
    return list(zip(times.tolist(), lats.tolist(), lons.tolist()))


def make_edge_case_points(seed: int) -> list[tuple]:
    """Generate sparse and dense point clouds covering a pole, the antimeridian, duplicates and threshold gaps."""
    rng = np.random.default_rng(seed)
    points = make_point_cloud(rng, 250, 5, 5, 0.7, 6000) + make_point_cloud(
        rng, 200, 5, 5, 0.1, 900
    )
    points += make_point_cloud(rng, 60, 0, 180, 0.3, 2000) + make_point_cloud(
        rng, 60, 89.9, 0, 0.2, 2000
    )
    points += make_point_cloud(rng, 1, 30, 30, 0, 1) * 40
    for step, gap_deg in enumerate((0.15, 0.165, 0.17, 0.175)):
        points += make_point_cloud(
            rng, 40, -20 - step, 0, 0.02, 100
        ) + make_point_cloud(rng, 40, -20 - step + gap_deg, 0, 0.02, 100)
    points += [
        (ns(NOON) + offset, 50.0, 50.0) for offset in (0, REACH.ns, 2 * REACH.ns + 1)
    ]
    points += [(time, 60.0, 60.0) for time in (-(2**63), -5, 5, 2**63 - 1)]
    return [
        (node, *point)
        for node, point in zip((rng.permutation(len(points)) - 100).tolist(), points)
    ]


@pytest.mark.parametrize("edges_per_task", [1_000_000, 150])
def test_connected_components_on_path_star_and_random_graphs(spark, edges_per_task):
    rng = np.random.default_rng(1)
    edges = [
        *itertools.pairwise(range(500)),
        *itertools.pairwise((1000 + rng.permutation(300)).tolist()),
    ]
    edges += [(2**63 - 1, leaf) for leaf in range(-300, -1)] + [(7, 7), (3, 2), (2, 3)]
    edges += [
        tuple(pair)
        for pair in rng.integers(5000, 5400, (250, 2)).tolist()
        if pair[0] != pair[1]
    ]
    expected = brute_force.component_labels(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        frame(spark, "a long, b long", edges), edges_per_task
    )
    assert rows_of(result_df) == sorted(expected.items())


@pytest.mark.parametrize("small_cell", [256, 3])
def test_single_linkage_matches_brute_force(spark, small_cell):
    points = make_edge_case_points(2)
    expected = [
        (node, label)
        for node, _, label in brute_force.dbscan(points, REACH.km, REACH.ns, 1)
    ]
    assert (
        rows_of(
            single_linkage_clusters(
                frame(spark, POINTS_SCHEMA, points), "id", REACH, small_cell
            ),
            "id",
            "label",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("stretch_rows", "small_cell"), [(5, 3), (200, 256), (100_000, 256)]
)
def test_single_linkage_is_independent_of_time_partitioning(
    spark, many_tasks, stretch_rows, small_cell
):
    sparse_points = make_point_cloud(
        np.random.default_rng(8), 1_500, 40, -70, 0.25, 200_000, start=10_000
    )
    points = make_edge_case_points(8) + [
        (node, *point) for node, point in enumerate(sparse_points, start=10_000)
    ]
    expected = [
        (node, label)
        for node, _, label in brute_force.dbscan(points, REACH.km, REACH.ns, 1)
    ]
    result_df = single_linkage_clusters(
        frame(spark, POINTS_SCHEMA, points), "id", REACH, small_cell, stretch_rows
    )
    assert rows_of(result_df, "id", "label") == expected


def test_single_point_links_two_cells_too_large_for_one_task(spark):
    dense_points = (
        [(0, 0.001, 0.001)] * 1_100 + [(1, 0.02, 0.001)] + [(2, 0.15, 0.001)] * 1_100
    )
    time_outliers = [(sign * 10 * REACH.ns, 0.0, 0.0) for sign in (-1, 1)]
    points = [(node, *point) for node, point in enumerate(dense_points + time_outliers)]
    result_df = single_linkage_clusters(
        frame(spark, POINTS_SCHEMA, points), "id", REACH
    )
    assert rows_of(result_df.groupBy("label").count()) == [
        (0, 2_201),
        (2_201, 1),
        (2_202, 1),
    ]


@pytest.mark.parametrize("job", [clusters.groups_to_flashes, clusters.storm_clusters])
def test_short_lived_clusters_skip_cell_join(
    spark, tmp_path, many_tasks, monkeypatch, job
):
    row_counts = Counter()

    def materialize_and_count(df, label):
        materialized_df = materialize(df, label)
        row_counts[label] += materialized_df.count()
        return materialized_df

    monkeypatch.setattr(proximity, "materialize", materialize_and_count)
    times = [ns(NOON + timedelta(hours=n // 5), n % 5) for n in range(2_000)]
    rows = [
        flash(time, n % 5 * 0.03, group_id=n, flash_id=n)
        for n, time in enumerate(times)
    ]
    result_df = job(spark, write_tables(tmp_path, raw_groups=rows, saved_flashes=rows))
    label_col = next(name for name in result_df.columns if name.endswith("_label"))
    assert rows_of(result_df, result_df.columns[0], label_col) == [
        (n, n - n % 5) for n in range(2_000)
    ]
    assert row_counts["cells"] < 100


def test_dbscan_returns_no_clusters_for_empty_input(spark):
    assert dbscan_clusters(frame(spark, POINTS_SCHEMA, []), "id", REACH, 5).isEmpty()


def test_storm_clusters_match_brute_force(spark, tmp_path):
    points = make_edge_case_points(3)
    rows = [flash(time, lat, lon, flash_id=node) for node, time, lat, lon in points]
    later_versions = [
        row | {"time_ns": row["time_ns"] + 1, "latitude": -60.0} for row in rows[:50]
    ]
    invalid_rows = [
        flash(0, NAN, flash_id=points[0][0]),
        flash(0, -999.0, flash_id=9000),
        flash(0, None, flash_id=9001),
    ]
    data_dir = write_tables(
        tmp_path, saved_flashes=rows + rows[:20] + later_versions + invalid_rows
    )
    expected = brute_force.dbscan(points, REACH.km, REACH.ns, 5)
    assert rows_of(clusters.storm_clusters(spark, data_dir)) == expected
    assert {kind for _, kind, _ in expected} == {"core", "border", "noise"}


def test_groups_to_flashes_uses_latest_group_version(spark, tmp_path):
    later = NOON + timedelta(hours=1)
    groups = [
        flash(ns(NOON), 0.0, 0.0, group_id=1, flash_id=10),
        flash(ns(NOON, 330), 0.14, 0.0, group_id=2, flash_id=11, file_id=2),
        flash(ns(NOON, 660), 50.0, 0.0, group_id=3, flash_id=12),
        flash(
            ns(NOON, 660),
            0.28,
            0.0,
            group_id=3,
            flash_id=None,
            file_id=0,
            received_at=later,
        ),
        flash(ns(NOON, 990) + 1, 0.28, 0.0, group_id=4, flash_id=None),
        flash(ns(NOON), 0.0, 0.0, group_id=5, flash_id=10),
        flash(ns(NOON), NAN, 0.0, group_id=5, flash_id=10, file_id=2),
        flash(None, 0.0, 0.0, group_id=6, flash_id=10),
    ]
    result_df = clusters.groups_to_flashes(
        spark, write_tables(tmp_path, raw_groups=groups + groups[:1])
    )
    assert rows_of(result_df) == [
        (1, 1, 3, 2),
        (2, 1, 3, 2),
        (3, 1, 3, 2),
        (4, 4, 1, 0),
    ]


def test_cross_camera_pairs_match_brute_force(spark):
    points = make_edge_case_points(4)
    sides = ["abc"[point[0] % 3] for point in points]
    neighbour_pairs = np.argwhere(brute_force.neighbours(points, REACH.km, REACH.ns))
    expected = [
        (points[a][0], points[b][0], points[b][1] - points[a][1])
        for a, b in neighbour_pairs
        if sides[a] < sides[b]
    ]
    df = frame(
        spark,
        f"{POINTS_SCHEMA}, side string",
        [(*point, side) for point, side in zip(points, sides)],
    )
    assert rows_of(
        find_cross_side_pairs(df, "id", "side", REACH), "a.id", "b.id", "dt_ns"
    ) == sorted(expected)


def test_adjacent_pixel_groups_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(5)
    pixels = [
        tuple(pixel) for pixel in rng.integers(0, [2, 2, 2, 12, 12], (500, 5)).tolist()
    ]
    pixels += [(0, 0, 0, 100 + step, 100 - step) for step in range(90)] + [
        (0, 0, 0, 2**31 - 1, 2**31 - 1)
    ]
    events = [
        {
            "event_id": event_id,
            "cycle_id": cycle,
            "sector": "ab"[camera],
            "integration_start_time": 1_000_000 * (frame_no - event_id % 2),
            "integration_frame_index": event_id % 2,
            "central_pixel_detector_row": row,
            "central_pixel_detector_column": col,
        }
        for event_id, (cycle, camera, frame_no, row, col) in enumerate(pixels)
    ]
    invalid_events = [
        events[0] | {"event_id": -1, "stc_filter_probability": 9},
        events[0] | {"event_id": -2, "integration_start_time": None},
    ]
    adjacent_pairs = [
        (a, b)
        for (a, pixel_a), (b, pixel_b) in itertools.combinations(enumerate(pixels), 2)
        if pixel_a[:3] == pixel_b[:3]
        and abs(pixel_a[3] - pixel_b[3]) <= 1
        and abs(pixel_a[4] - pixel_b[4]) <= 1
    ]
    labels = brute_force.component_labels(range(len(pixels)), adjacent_pairs)
    sizes = Counter(labels.values())
    result_df = clusters.events_to_groups(
        spark, write_tables(tmp_path, detector_events=events + invalid_events)
    )
    assert rows_of(result_df) == [
        (event_id, label, sizes[label]) for event_id, label in sorted(labels.items())
    ]


def test_storm_tracks_match_brute_force(spark, tmp_path):
    points = make_point_cloud(np.random.default_rng(6), 300, 0, 0, 1.8, 4000)
    flashes_by_cell = defaultdict(list)
    for flash_id, (time, lat, lon) in enumerate(points):
        flashes_by_cell[time // REACH.ns, int(lat * 4 // 1), int(lon * 4 // 1)].append(
            flash_id
        )
    node_ids = {cell: min(flash_ids) for cell, flash_ids in flashes_by_cell.items()}
    spatial_edges = [
        (
            node_ids[a],
            node_ids[b],
        )
        for a in node_ids
        for b in node_ids
        if a[0] == b[0] and abs(a[1] - b[1]) <= 1 and abs(a[2] - b[2]) <= 1
    ]
    area_by_node = brute_force.component_labels(node_ids.values(), spatial_edges)
    area_by_cell = {cell: area_by_node[node_ids[cell]] for cell in node_ids}
    temporal_edges = {
        (area_by_cell[a], area_by_cell[b])
        for a in area_by_cell
        for b in area_by_cell
        if b == (a[0] + 1, *a[1:])
    }
    track_by_area = brute_force.component_labels(
        set(area_by_cell.values()), temporal_edges
    )

    expected = []
    for label in sorted(track_by_area):
        cells = [cell for cell in area_by_cell if area_by_cell[cell] == label]
        start = datetime(1970, 1, 1) + timedelta(minutes=10 * cells[0][0])
        in_out_degrees = [
            sum(edge[endpoint] == label for edge in temporal_edges)
            for endpoint in (1, 0)
        ]
        expected.append(
            (
                label,
                track_by_area[label],
                start,
                len(cells),
                sum(len(flashes_by_cell[cell]) for cell in cells),
                *in_out_degrees,
            )
        )
    rows = [flash(*point, flash_id=flash_id) for flash_id, point in enumerate(points)]
    assert (
        rows_of(
            clusters.storm_tracks(
                spark, write_tables(tmp_path, saved_flashes=rows + rows[:9])
            )
        )
        == expected
    )
    assert max(row[5] for row in expected) > 1 and max(row[6] for row in expected) > 1


def test_largest_flashes_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(7)
    angles = rng.uniform(0, 2 * np.pi, 300)
    shapes = [
        make_point_cloud(rng, count, 10, 10, 0.3, 1) for count in (2, 3, 5, 9, 40, 400)
    ]
    shapes += [
        [
            (ns(NOON), lat, lon)
            for lat, lon in zip(np.sin(angles).tolist(), np.cos(angles).tolist())
        ]
    ]
    shapes += [
        make_point_cloud(rng, 50, 0, 180, 0.5, 1),
        make_point_cloud(rng, 50, 89.9, 0, 0.4, 1),
        make_point_cloud(rng, 30, 0, 0, 179, 1),
    ]
    next_day_ties = [
        make_point_cloud(rng, 1, 0, 0, 1, 1, start=86_400) * copies
        for copies in range(1, 10)
    ]
    groups = [
        flash(*point, flash_id=flash_id)
        for flash_id, shape in enumerate(shapes + next_day_ties)
        for point in shape
    ]

    diameters_m = [
        int(
            brute_force.great_circle_distances(*list(zip(*shape))[1:]).max() * 1000
            + 0.5
        )
        for shape in shapes
    ]
    top_flash_ids = sorted(
        range(len(shapes)), key=lambda flash_id: -diameters_m[flash_id]
    )[:7]
    expected = [
        (rank, flash_id, diameters_m[flash_id])
        for rank, flash_id in enumerate(top_flash_ids, start=1)
    ]
    expected += [(rank, len(shapes) + rank - 1, 0) for rank in range(1, 8)]
    result_df = clusters.largest_flashes(
        spark, write_tables(tmp_path, raw_groups=groups), per_day=7
    )
    assert [row[1:4] for row in rows_of(result_df)] == expected
