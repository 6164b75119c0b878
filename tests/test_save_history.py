"""Tests for concurrent saves, change summaries and rollback."""

import itertools
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from pathlib import Path

import pytest

from fulmen.cli import main
from fulmen.operators.revisions import summarize_last_save_changes, diff_versions
from fulmen.operators.stored_map import StoredMap
from fulmen.plans.store.audit import saved_overwrite_changes
from fulmen.session import tuned
from fulmen.sources.store import DataSetStore, OverwriteScope, SaveConflictError
from fulmen.sources.workspace import Folder
from tests.samples import NAN, NOON, flash, frame, ns, rows_of, write_tables

ROWS_SCHEMA = "time_ns long, raw_period_ns long, day string"


@pytest.fixture
def store(spark, out_dir):
    return DataSetStore(spark, out_dir, "day")


def save(store: DataSetStore, *rows: tuple, origin: int | None = None) -> None:
    scope = (
        None
        if origin is None
        else OverwriteScope({origin}, own=set(), in_reach={"a", "b", "c"})
    )
    store.save(
        frame(store.spark, ROWS_SCHEMA, list(rows)), time_bounds=[], replacement=scope
    )


@pytest.fixture
def meanwhile(monkeypatch):
    """Return a function that registers a callback to run between staging and commit of the next save by origin."""
    original_stage = DataSetStore._stage_spared_rows

    def register_callback(callback) -> None:
        def stage_and_run_callback(*args):
            monkeypatch.setattr(DataSetStore, "_stage_spared_rows", original_stage)
            staged = original_stage(*args)
            callback()
            return staged

        monkeypatch.setattr(DataSetStore, "_stage_spared_rows", stage_and_run_callback)

    return register_callback


def test_concurrent_saves_of_different_days_all_update_manifest(store):
    rows = [(n, n, f"day {n}") for n in range(6)]
    with ThreadPoolExecutor(len(rows)) as executor:
        list(executor.map(lambda row: save(store, row, origin=row[1]), rows))
    assert {day: entry.origins for day, entry in store.manifest().items()} == {
        day: [origin] for _, origin, day in rows
    }
    assert rows_of(store.read(ROWS_SCHEMA)) == rows


def test_overlapping_config_overrides_restore_original_value(spark):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(tuned(spark, conf_key, 1))
        second.enter_context(tuned(spark, conf_key, 2))
        first.close()
        assert spark.conf.get(conf_key) == "2"
    assert spark.conf.get(conf_key, None) is None


@pytest.mark.parametrize(
    ("other_row", "in_the_end"),
    [
        ((5, 1, "a"), [(2, 2, "a"), (5, 1, "a")]),
        ((5, 3, "a"), [(1, 1, "a"), (2, 2, "a"), (5, 3, "a")]),
        ((5, 2, "b"), [(1, 1, "a"), (2, 2, "a")]),
    ],
    ids=["a kept row is revised", "a row to keep is added", "a row to drop is added"],
)
def test_conflicting_save_fails_and_can_be_retried(
    store, meanwhile, other_row, in_the_end
):
    save(store, (1, 1, "a"))
    meanwhile(lambda: save(store, other_row, origin=other_row[1]))
    with pytest.raises(SaveConflictError, match=f"changed {other_row[2]} in"):
        save(store, (2, 2, "a"), origin=2)
    stored_rows = rows_of(store.read(ROWS_SCHEMA))
    assert other_row in stored_rows and (2, 2, "a") not in stored_rows
    save(store, (2, 2, "a"), origin=2)
    assert rows_of(store.read(ROWS_SCHEMA)) == in_the_end


def test_saves_roll_back_in_reverse_commit_order(store, meanwhile):
    save(store, (1, 1, "a"), (2, 2, "b"))
    initial_manifest = store.manifest()
    meanwhile(lambda: save(store, (3, 3, "c")))
    save(store, (4, 1, "a"), origin=1)

    assert store.take_back() == ["a"] and rows_of(store.read(ROWS_SCHEMA)) == [
        (1, 1, "a"),
        (2, 2, "b"),
        (3, 3, "c"),
    ]
    assert store.take_back() == ["c"] and store.manifest() == initial_manifest
    assert store.take_back() == ["a", "b"] and store.manifest() == {}
    with pytest.raises(FileNotFoundError, match="no save to take back"):
        store.take_back()


@pytest.mark.parametrize("allowed", range(7))
def test_rollback_is_atomic(store, monkeypatch, allowed):
    old_rows = [(1, 1, "a")]
    new_rows = [(2, 1, "a"), (3, 1, "b")]
    original_rename = Folder.rename
    call_counter = itertools.count()
    save(store, *old_rows)
    save(store, *new_rows)

    def failing_rename(folder: Folder, *names: str) -> None:
        if next(call_counter) == allowed:
            raise ConnectionError
        original_rename(folder, *names)

    monkeypatch.setattr(Folder, "rename", failing_rename)
    with pytest.raises(ConnectionError):
        store.take_back()
    assert rows_of(store.read(ROWS_SCHEMA)) == (old_rows if allowed else new_rows)


def test_rollback_fails_and_keeps_data_if_previous_version_is_missing(store, tmp_path):
    save(store, (1, 1, "a"))
    save(store, (2, 1, "a"))
    Path(store.last_saved()["a"]).rename(tmp_path / "archived")
    with pytest.raises(FileNotFoundError, match="no longer keeps the earlier day=a"):
        store.take_back()
    Path(store.path, "_saves", store.manifest()["a"].save_id).rename(
        tmp_path / "archived save"
    )
    with pytest.raises(FileNotFoundError, match="no longer keeps its last save"):
        store.take_back()
    assert rows_of(store.read(ROWS_SCHEMA)) == [(2, 1, "a")]


def test_stored_map_update_reflects_rollback(spark, store, tmp_path):
    schema = "time_ns long, latitude double, longitude double, day string"
    stored_map = StoredMap(store, f"{tmp_path}/map")
    for rows in ([(1, 0.5, 0.5, "a")], [(2, 1.5, 0.5, "a"), (3, 0.5, 0.5, "b")]):
        store.save(frame(spark, schema, rows), time_bounds=[])
    stored_map.update()
    assert store.take_back() == stored_map.update() == ["a", "b"]
    assert rows_of(
        stored_map.read().filter("n_obs > 0"), "iy", "n_obs", "last_time_ns"
    ) == [(85, 1, 1)]


def test_diff_versions_matches_brute_force(spark):
    rng = random.Random(0)
    old_rows, new_rows = (
        [
            (
                rng.choice((None, *range(250))),
                rng.randrange(2),
                rng.choice((None, NAN, 0.5)),
            )
            for _ in range(300)
        ]
        for _ in range(2)
    )
    expected = set()
    for key in {row[0] for row in old_rows + new_rows}:
        before, after = (
            [row for row in rows if row[0] == key] for rows in (old_rows, new_rows)
        )
        if before and after:
            change_type = (
                "unchanged" if Counter(before) == Counter(after) else "revised"
            )
            time_shift = min(row[1] for row in after) - min(row[1] for row in before)
        else:
            change_type = "removed" if before else "added"
            time_shift = None
        expected.add((key, change_type, len(before), len(after), time_shift))

    old_df = frame(spark, "id int, time_ns long, change float", old_rows)
    new_df = frame(
        spark, "id long, time_ns long, change double, remark string", new_rows
    )
    assert (
        set(rows_of(diff_versions(old_df, new_df, ["id"]))) == expected
        and len({row[1] for row in expected}) == 4
    )


def test_change_summary_reads_only_data_sets_from_last_save(spark, store):
    schema = "id int, time_ns long, day string"
    assert summarize_last_save_changes(store, ["id"]).collect() == []
    store.save(
        frame(
            spark,
            schema,
            [(1, 10, "a:1"), (2, 20, "a:1"), (3, 30, "a:1"), (4, 40, "b")],
        )
    )
    store.save(
        frame(
            spark,
            schema,
            [(1, 10, "a:1"), (2, 13, "a:1"), (5, 50, "a:1"), (6, 60, "c")],
        )
    )
    # Corrupt this data set so that the diff fails if it reads it.
    for path in Path(store.path_of("b")).glob("*.parquet"):
        path.write_bytes(b"spoilt")
    assert rows_of(summarize_last_save_changes(store, ["id"])) == [
        ("a:1", 3, 3, 1, 1, 1, 1, 7),
        ("c", 0, 1, 1, 0, 0, 0, None),
    ]


def test_reprocessing_run_can_be_reviewed_and_rolled_back(
    spark, tmp_path, out_dir, small_lookup, capsys
):
    def reprocess(run_name: str, *radiances: float) -> list[tuple]:
        rows = [
            flash(ns(NOON), flash_id=flash_id, radiance=radiance)
            for flash_id, radiance in enumerate(radiances)
        ]
        data_dir = write_tables(tmp_path / run_name, raw_flashes=rows, saved_flashes=[])
        return rows_of(
            saved_overwrite_changes(spark, data_dir, out_dir, small_lookup).drop(
                "saved_file"
            )
        )

    assert reprocess("first", 1.0, 2.0, 3.0) == [(0, 3, 3, 0, 0, 0, None)]
    assert reprocess("second", 1.0, 9.0) == [(3, 2, 0, 1, 1, 1, 0)]
    assert reprocess("without flashes") == []
    assert (
        main(["changes", f"{out_dir}/store"]) == main(["undo", f"{out_dir}/store"]) == 0
    )
    assert "n_revised" in capsys.readouterr().out
    assert rows_of(spark.read.parquet(f"{out_dir}/store"), "radiance") == [
        (1.0,),
        (2.0,),
        (3.0,),
    ]
    assert (
        main(["undo", out_dir])
        == main(["changes", f"{out_dir}/store", "--ids", "group_id"])
        == 1
    )
