"""Tests for gridding, camera coverage, climatologies and raster rendering."""

import struct
import zlib
from pathlib import Path

import numpy as np
import pytest

from fulmen.functions.geo import Box
from fulmen.functions.times import MINUTE_NS
from fulmen.operators import climatology, raster
from fulmen.operators.coverage import with_cameras
from fulmen.operators.gridding import Grid
from fulmen.plans.maps import accumulation, pictures
from tests.samples import NAN, NOON, flash, frame, ns, rows_of, table, write_tables

POSITIONS_SCHEMA = "latitude double, longitude double"


def make_outline(sector: str, *vertices: tuple[float, float]) -> dict:
    return {
        "sector": sector,
        "vertices": [{"lat": lat, "lon": lon} for lat, lon in vertices],
    }


def decode_png(content: bytes) -> np.ndarray:
    chunks, offset = {}, 8
    while offset < len(content):
        size, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunks[chunk_type] = content[offset + 8 : offset + 8 + size]
        assert struct.unpack_from(">I", content, offset + 8 + size)[0] == zlib.crc32(
            chunk_type + chunks[chunk_type]
        )
        offset += size + 12
    width, height = struct.unpack_from(">II", chunks[b"IHDR"])
    return np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, width + 1
    )[:, 1:]


@pytest.mark.parametrize(
    ("area", "resolution"),
    [
        ((10, 0, 0, 10), 3),
        ((10, -5, -10, 15), 0.375),
        ((1.3, 0.1, -2, 0.7), 0.1),
        ((5, 2, -1, 1), 1 / 3),
    ],
)
def test_grid_totals_match_numpy_histogram(spark, area, resolution):
    box = Box(*area)
    edges = [
        np.arange(low, high + resolution, resolution, float)
        for low, high in ((box.south, box.north), (box.west, box.east))
    ]
    rng = np.random.default_rng(1)
    boundary_values = [
        np.concatenate([e, np.nextafter(e, 999), np.nextafter(e, -999), e.round(1)])
        for e in edges
    ]
    latitudes, longitudes = (rng.choice(values, 3000) for values in boundary_values)
    df = frame(
        spark,
        POSITIONS_SCHEMA,
        [*zip(latitudes, longitudes), (NAN, 0.5), (3.0, None), (-999.0, 0.0)],
    )

    actual = np.array(rows_of(Grid(box, resolution).totals(df)))
    np.testing.assert_array_equal(
        actual[:, 2], np.histogram2d(latitudes, longitudes, edges)[0].ravel()
    )
    np.testing.assert_allclose(np.unique(actual[:, 1]), edges[1][:-1] + resolution / 2)


@pytest.mark.parametrize(
    ("area", "resolution"), [((0, 10, 0, 10), 1), ((10, 0, 0, 10), 0)]
)
def test_rejects_invalid_grid(spark, area, resolution):
    with pytest.raises(ValueError):
        Grid(Box(*area), resolution).totals(frame(spark, POSITIONS_SCHEMA, []))


def test_map_jobs_filter_by_file_and_sort_by_time(spark, tmp_path):
    rows = [flash(ns(NOON) - index, saved_file="abc"[index % 3]) for index in range(30)]
    data_dir = write_tables(tmp_path, saved_flashes=rows)
    assert rows_of(
        accumulation.accumulation_map(spark, data_dir, ["a"]).filter("n_obs > 0")
    ) == [(0.5, 0.5, 10)]
    expected = sorted(row["time_ns"] for row in rows if row["saved_file"] != "c")
    for job in (accumulation.hour_point_map, accumulation.saved_box_extract):
        assert [
            row.time_ns for row in job(spark, data_dir, files=["a", "b"]).collect()
        ] == expected


@pytest.mark.parametrize("max_broadcast_edges", [1_000_000, 0])
def test_point_in_polygon_includes_boundary_and_uses_even_odd_rule(
    spark, max_broadcast_edges
):
    concave = make_outline("b", (0, 0), (0, 4), (4, 4), (2, 2), (4, 0))
    doubly_wound = make_outline("c", *[(10, 0), (10, 2), (12, 1)] * 2)
    outlines = table(
        spark,
        "camera_outlines",
        [
            concave,
            make_outline("a", (0, 3), (1, 6), (-1, 6)),
            doubly_wound,
            make_outline("d"),
        ],
    )
    expected = {
        (1.0, 1.0): ["b"],
        (3.0, 2.0): [],
        (2.0, 1.0): ["b"],
        (2.0, 2.0): ["b"],
        (3.0, 3.0): ["b"],
        (4.0, 0.0): ["b"],
        (4.0, 2.0): [],
        (0.0, 2.0): ["b"],
        (0.0, -1.0): [],
        (0.0, 3.5): ["a", "b"],
        (1.0, 6.0): ["a"],
        (11.0, 1.0): [],
        (10.0, 1.0): ["c"],
        (80.0, 0.0): [],
    }
    result_df = with_cameras(
        frame(spark, POSITIONS_SCHEMA, [*expected, (NAN, 1.0)]),
        outlines,
        max_broadcast_edges,
    )
    assert {
        (lat, lon): cameras for lat, lon, cameras in result_df.collect()
    } == expected


def test_lightning_jump_excludes_increase_of_exactly_two_sigma(spark):
    # The five preceding deltas are 3, -3, 3, -3 and 0, whose standard deviation is exactly 3.
    counts = {
        0.0: [0, 3, 0, 3, 0, 0, 6],
        1.0: [0, 3, 0, 3, 0, 0, 7],
        2.0: [4],
        3.0: [5],
    }
    rows = [
        flash(ns(NOON) + slot * 2 * MINUTE_NS, lat)
        for lat in counts
        for slot, n in enumerate(counts[lat])
        for _ in range(n)
    ]
    jumps_df = climatology.detect_lightning_jumps(table(spark, "saved_flashes", rows))
    assert rows_of(jumps_df, "cell_y", "n_flashes", "rise", "prior_variance") == [
        (1, 7, 7, 9.0),
        (3, 5, 5, 0.0),
    ]


def test_hotspot_is_suppressed_by_higher_count_neighbour_that_is_itself_suppressed(
    spark,
):
    counts = {0: 4, 4: 3, 8: 2, 13: 2, 17: 2}
    rows = [
        flash(ns(NOON), 0.0, cell / 4) for cell, n in counts.items() for _ in range(n)
    ]
    assert rows_of(climatology.find_hotspots(table(spark, "saved_flashes", rows))) == [
        (1, 0, 0, 4, 1),
        (2, 0, 13, 2, 1),
    ]


def test_tiles_stitch_into_full_north_up_image(spark):
    grid = Grid(Box(north=5, south=0, west=0, east=7), 1)
    df = table(
        spark,
        "saved_flashes",
        [
            flash(0, 4.5, 0.5),
            *[flash(0, 0.5, 6.5)] * 200,
            *[flash(0, 2.5, 5.5)] * 10,
            flash(0, NAN),
        ],
    )
    image = np.zeros((5, 7), int)
    tiles = raster.render_png_tiles(
        grid, raster.build_accumulation_layer(df, grid, full_scale=100), side=4
    ).collect()
    for tile in tiles:
        image[4 * tile.tile_y :, 4 * tile.tile_x :][:4, :4] = decode_png(tile.png)
    assert {tuple(index): image[tuple(index)] for index in np.argwhere(image)} == {
        (0, 0): 1,
        (2, 5): 121,
        (4, 6): 240,
    }
    assert sum(tile.n_obs for tile in tiles) == 211


@pytest.mark.parametrize(
    ("job", "name", "colour"),
    [
        (pictures.hour_map_tiles, "hour_map", 240),
        (pictures.accumulation_map_tiles, "accumulation_map", 20),
    ],
)
def test_tiles_are_saved_with_outlines_and_world_file(
    spark, tmp_path, out_dir, job, name, colour
):
    rows = [
        flash(ns("2024-03-25 23:10"), 2.5, 2.5),
        flash(ns("2024-03-25 03:00"), 2.6, 2.6),
    ]
    square = make_outline("east", (0.5, 0.5), (0.5, 4.5), (4.5, 4.5), (4.5, 0.5))
    job(
        spark,
        write_tables(tmp_path, saved_flashes=rows, camera_outlines=[square]),
        out_dir,
        area=(5, 0, 0, 5),
        resolution=1,
    )
    expected = np.pad(np.pad([[colour]], 1), 1, constant_values=raster.OUTLINE_COLOUR)
    (tile_dir,) = Path(out_dir, name).iterdir()
    np.testing.assert_array_equal(
        decode_png(Path(tile_dir, "0_0.png").read_bytes()), expected
    )
    assert Path(tile_dir, "0_0.pgw").read_text().split() == [
        "1",
        "0",
        "0",
        "-1",
        "0.5",
        "4.5",
    ]
