"""Tests comparing the incrementally updated map of a store with a full recomputation."""

import random
from collections import defaultdict
from pathlib import Path

import pytest

from fulmen.operators.gridding import Grid
from fulmen.operators.stored_map import StoredMap
from fulmen.sources.store import DataSetStore, OverwriteScope
from fulmen.sources.workspace import Folder
from tests.samples import NAN, get_file_mtimes, frame, rows_of

ROWS_SCHEMA = "day string, time_ns long, latitude double, longitude double"


@pytest.fixture
def store(spark, out_dir):
    return DataSetStore(spark, f"{out_dir}/store", "day")


@pytest.fixture
def stored_map(store, out_dir):
    return StoredMap(store, f"{out_dir}/map")


def compute_expected_cells(rows: list[tuple]) -> list[tuple]:
    cells = defaultdict(list)
    for day, time, latitude, _ in rows:
        if abs(latitude) <= 85:
            cells[min(int(latitude + 85), 169)].append((time, day))
    return sorted(
        (iy, len(obs), len({day for _, day in obs}), max(obs)[0])
        for iy, obs in cells.items()
    )


def read_populated_cells(stored_map: StoredMap) -> list[tuple]:
    return rows_of(
        stored_map.read().filter("n_obs > 0"), "iy", "n_obs", "n_files", "last_time_ns"
    )


def test_incremental_update_matches_full_recompute_without_rereading_datasets(
    spark, store, stored_map
):
    rng, rows_by_day = random.Random(0), {}
    for changed_days in (["a", "b", "c:1", "d"], ["d"], ["a", "e"], ["c:1", "d", "e"]):
        for day in changed_days:
            latitudes = rng.choices((NAN, 86.0, 85.0, *range(8)), k=rng.randint(1, 12))
            rows_by_day[day] = [
                (day, rng.randrange(30), float(latitude), 0.0) for latitude in latitudes
            ]
        store.save(
            frame(
                spark,
                ROWS_SCHEMA,
                [row for day in changed_days for row in rows_by_day[day]],
            )
        )
        assert stored_map.update() == changed_days
        assert read_populated_cells(stored_map) == compute_expected_cells(
            [row for rows in rows_by_day.values() for row in rows]
        )
        # Corrupt the files so that an update fails if it rereads an already counted dataset.
        for path in Path(store.path).glob("day=*/*.parquet"):
            path.write_bytes(b"spoilt")


def test_emptied_day_is_retracted_and_last_time_is_recomputed(spark, store, stored_map):
    store.save(
        frame(
            spark,
            ROWS_SCHEMA,
            [
                ("a", 1, 0.5, 0.0),
                ("b", 5, 0.5, 0.0),
                ("b", 6, 0.5, 0.0),
                ("b", 7, 1.5, 0.0),
            ],
        )
    )
    stored_map.update()
    store.save(
        frame(spark, ROWS_SCHEMA, []),
        replacement=OverwriteScope(origins=set(), own={"b"}, in_reach={"b"}),
    )
    assert stored_map.update() == ["b"]
    assert rows_of(stored_map.read()) == [
        (85, 85, 1, 1, 1, 2, 0),
        (86, 85, 0, 0, None, 1, 0),
    ]


def test_update_is_idempotent_and_atomic(spark, store, stored_map, monkeypatch):
    assert stored_map.update() == read_populated_cells(stored_map) == []
    rows = [("a", 1, 0.5, 0.0), ("b", 2, 0.5, 0.0)]
    store.save(frame(spark, ROWS_SCHEMA, rows))
    stored_map.update()
    mtimes_before = get_file_mtimes(stored_map.path)
    assert (
        stored_map.update() == [] and get_file_mtimes(stored_map.path) == mtimes_before
    )

    def raise_connection_error(*_: object) -> None:
        raise ConnectionError

    store.save(frame(spark, ROWS_SCHEMA, [*rows, ("c", 3, 0.5, 0.0)]))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "rename", raise_connection_error)
        stored_map.update()
    assert read_populated_cells(stored_map) == [(85, 2, 2, 2)]
    stored_map.update()
    assert read_populated_cells(stored_map) == [(85, 3, 3, 3)]

    with pytest.raises(ValueError, match="another grid"):
        StoredMap(store, stored_map.path, Grid(resolution=2)).update()
