"""Tests for a store's incrementally updated spatial copy, checked against a full scan of the store."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fulmen.cli import main
from fulmen.functions.geo import Box
from fulmen.plans.maps.accumulation import grid_totals_area, saved_box_extract
from fulmen.plans.store.places import saved_place_upkeep
from fulmen.sources.parts import select_parts_to_compact
from fulmen.sources.place_copy import PlaceCopy, load_box
from fulmen.sources.place_store import PlaceStore
from fulmen.sources.store import DataSetStore, OverwriteScope
from fulmen.sources.workspace import Folder
from tests.samples import NAN, get_file_mtimes, frame, rows_of, write_tables

ROWS_SCHEMA = "time_ns long, latitude double, longitude double, day string"
BOX = Box(4, 0, 0, 4)


@pytest.fixture
def store(spark, out_dir):
    return DataSetStore(spark, out_dir, "day")


@pytest.fixture
def copy(store):
    return PlaceCopy(store)


def save(
    store: DataSetStore, rows: list[tuple], schema: str = ROWS_SCHEMA, **options
) -> None:
    store.save(frame(store.spark, schema, rows), time_bounds=[], **options)


def load_times_in_box(store: DataSetStore) -> list[int]:
    return [
        time for (time,) in rows_of(load_box(store.spark, [store.path], BOX), "time_ns")
    ]


def test_update_preserves_box_results_and_skips_copied_data_sets(store, copy):
    rng = random.Random(0)
    rows_by_day = {}
    degrees = (None, NAN, math.inf, -0.1, 0.0, 2.0, 3.0, 4.0, math.nextafter(4, 5))
    for changed_days in (["a", "b", "c:1", "d"], ["d"], ["a", "e"], ["b", "c:1"]):
        for day in changed_days:
            rows_by_day[day] = [
                (rng.randrange(999), *rng.choices(degrees, k=2), day) for _ in range(10)
            ] * 2
        save(store, [row for day in changed_days for row in rows_by_day[day]])
        non_null_rows = [
            row for rows in rows_by_day.values() for row in rows if None not in row
        ]
        expected = sorted(
            time
            for time, lat, lon, _ in non_null_rows
            if 0 <= lat <= 4 and 0 <= lon <= 4
        )
        assert load_times_in_box(store) == expected and copy.update() == changed_days
        # Corrupt the source files so that a read or update fails if it opens an already copied data set.
        for path in Path(store.path).glob("day=*/*.parquet"):
            path.write_bytes(b"spoilt")
        assert load_times_in_box(store) == expected != []


@pytest.mark.parametrize(
    "new_sizes", [[10] * 1000, range(1000, 0, -1), range(1000), [10**6, *[1, 0] * 500]]
)
def test_compaction_bounds_part_count_and_write_amplification(new_sizes):
    part_sizes = {}
    rows_written = 0
    n_levels = math.log2(sum(new_sizes))
    for part_id, size in enumerate(new_sizes):
        size += sum(map(part_sizes.pop, select_parts_to_compact(part_sizes, size)))
        part_sizes[str(part_id)], rows_written = size, rows_written + size
        assert len(part_sizes) <= n_levels + 2
    assert sum(part_sizes.values()) == sum(
        new_sizes
    ) and rows_written <= n_levels * sum(new_sizes)


def test_large_segment_is_retained_until_mostly_stale(store, copy):
    save(
        store,
        [(1, 1.0, 1.0, "a")] * 8 + [(2, 1.0, 1.0, "b")] * 4 + [(3, 1.0, 1.0, "c")],
    )
    copy.update()
    (large_segment,) = copy.segments()
    save(store, [(4, 1.0, 1.0, "c")])
    assert (
        copy.update() == ["c"]
        and large_segment in copy.segments()
        and len(copy.segments()) == 2
    )

    save(
        store, [], replacement=OverwriteScope(origins=set(), own={"a"}, in_reach={"a"})
    )
    assert (
        copy.update() == ["a"]
        and large_segment not in copy.segments()
        and load_times_in_box(store) == [2, 2, 2, 2, 4]
    )
    mtimes_before = get_file_mtimes(copy.path)
    assert (
        copy.read_box(BOX).n_rows == 5
        and copy.update() == []
        and get_file_mtimes(copy.path) == mtimes_before
    )


def test_results_stay_correct_after_rollback_and_interrupted_update(
    store, copy, monkeypatch
):
    save(store, [(1, 1.0, 1.0, "a")])
    save(store, [(2, 1.0, 1.0, "a"), (3, 1.0, 1.0, "b")])
    copy.update()
    store.take_back()
    assert load_times_in_box(store) == [1]

    def failing_rename(*_: object) -> None:
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "rename", failing_rename)
        copy.update()
    assert (
        load_times_in_box(store) == [1]
        and copy.update() == ["a"]
        and load_times_in_box(store) == [1]
    )


def test_data_set_saved_during_update_is_recopied(store, copy, monkeypatch):
    original_write = PlaceStore.write

    def write_and_save(*args) -> PlaceStore:
        place_store = original_write(*args)
        save(store, [(3, 1.0, 1.0, "b")])
        return place_store

    save(store, [(1, 1.0, 1.0, "a"), (2, 1.0, 1.0, "b")])
    with monkeypatch.context() as patch:
        patch.setattr(PlaceStore, "write", write_and_save)
        copy.update()
    assert (
        load_times_in_box(store) == [1, 3]
        and copy.update() == ["b"]
        and load_times_in_box(store) == [1, 3]
    )


def test_merges_schemas_and_reads_external_data_sets_in_place(spark, store, copy):
    save(
        store,
        [(1, 0.5, 1.0, "a")],
        "time_ns long, latitude float, longitude float, day string",
    )
    save(store, [(2, 0.1, 1.0, "b", 7)], f"{ROWS_SCHEMA}, radiance int")
    Path(store.path_of("c")).mkdir()
    pq.write_table(
        pa.table({"time_ns": [3], "latitude": [2.0], "longitude": [1.0]}),
        f"{store.path_of('c')}/0.parquet",
    )
    assert copy.update() == ["a", "b"]
    result_df = load_box(spark, [f"{store.path}/", store.path_of("b")], BOX)
    assert rows_of(result_df, "time_ns", "latitude", "radiance") == [
        (1, 0.5, None),
        (2, 0.1, 7),
        (3, 2.0, None),
    ]


def test_jobs_and_cli_use_spatial_copy_with_data_skipping(
    spark, store, tmp_path, capsys
):
    rng, box = random.Random(1), (12, 8, -22, -18)
    save(
        store,
        [
            (n, rng.uniform(-60, 60), rng.uniform(-60, 60), f"day {n % 5}")
            for n in range(20_000)
        ],
    )

    def run_jobs() -> list:
        job_kwargs = {"data_dir": "unused", "data_sets": [store.path]}
        return [
            saved_box_extract(spark, box=box, **job_kwargs),
            grid_totals_area(spark, area=box, resolution=3, **job_kwargs),
        ]

    baseline = list(map(rows_of, run_jobs()))
    assert main(["follow", store.path, "--map-dir", f"{tmp_path}/map"]) == 0
    assert list(map(rows_of, run_jobs())) == baseline and all(
        "_by_place" in file for file in run_jobs()[1].inputFiles()
    )
    scan = PlaceCopy(store).read_box(Box(*box))
    assert 0 < scan.rows_read < scan.n_rows / 10
    assert main(["show", store.path, "--box", *map(str, box)]) == 0
    assert (
        f"{len(baseline[0])} observations" in capsys.readouterr().out
        and Path(tmp_path, "map", "states").exists()
    )


def test_empty_input_returns_empty_history(spark, tmp_path, small_lookup):
    data_dir = write_tables(tmp_path, saved_flashes=[], raw_flashes=[])
    assert saved_place_upkeep(spark, data_dir, lookup=small_lookup).collect() == []
