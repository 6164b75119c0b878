"""Tests for re-saving periods: overwrite scope, row ordering and crash recovery."""

import itertools
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fulmen.functions.periods import HOUR
from fulmen.functions.times import utc_date
from fulmen.plans.correction.products import Selection, save_corrected
from fulmen.plans.correction.reissues import resave_by_origin, resave_reissued
from fulmen.sources.store import DataSetStore, load_data_sets
from fulmen.sources.workspace import Folder
from tests.samples import NOON, get_file_mtimes, flash, frame, ns, rows_of, write_tables

NEXT_DAY = NOON + timedelta(days=1)


def hourly_data_set_name(hour: int) -> str:
    return f"LI-2-LGR-20240325{hour:02}_corrected"


def group(group_id: int, time_of_day: str, offset_ms: int = 0, **overrides) -> dict:
    return flash(
        ns(f"2024-03-25 {time_of_day}", offset_ms), group_id=group_id, **overrides
    )


@pytest.fixture
def store(spark, out_dir):
    return DataSetStore(spark, f"{out_dir}/l2lgr", "saved_name")


@pytest.fixture
def save(spark, tmp_path, out_dir, small_lookup, store):
    """Return a function that corrects and saves raw groups by hour and returns all stored (hour, id, radiance) rows."""
    run_ids = itertools.count()

    def save_and_read(
        rows: list[dict], by_origin: bool = False, **selection
    ) -> list[tuple]:
        data_dir = write_tables(tmp_path / str(next(run_ids)), raw_groups=rows)
        save_corrected(
            spark,
            data_dir,
            Selection("l2lgr", **selection),
            HOUR,
            out_dir,
            small_lookup,
            by_origin,
        )
        stored_rows = rows_of(
            spark.read.parquet(store.path), "saved_name", "group_id", "radiance"
        )
        return [(int(name[17:19]), *rest) for name, *rest in stored_rows]

    return save_and_read


def test_revised_row_shifted_into_previous_hour_is_not_duplicated(save, store):
    save([group(1, "11:30"), group(2, "12:00", 50), group(3, "12:30")])
    assert store.manifest()[hourly_data_set_name(11)].origins == [
        ns("2024-03-25 11:00"),
        ns(NOON),
    ]
    assert save([group(2, "12:00", 50, radiance=9.0), group(3, "12:30")]) == [
        (11, 1, 1.0),
        (11, 2, 9.0),
        (12, 3, 1.0),
    ]
    assert save([group(2, "12:00", 500)]) == [(11, 1, 1.0), (12, 2, 1.0)]
    assert store.manifest()[hourly_data_set_name(11)].origins == [
        ns("2024-03-25 11:00")
    ]


def test_filter_matching_no_rows_clears_data_sets_even_without_period(
    spark, save, store
):
    rows = [group(1, "10:30"), group(2, "12:00", 50), group(3, "12:30")]
    save([group(0, "08:30"), *rows])
    assert save(rows, box=(60, 50, 0, 10)) == [(8, 0, 1.0)]
    assert [
        load_data_sets(spark, [store.path_of(hourly_data_set_name(hour))]).count()
        for hour in (10, 11, 12)
    ] == [0, 0, 0]


def test_saving_period_leaves_other_data_sets_unchanged(save, store):
    save([group(1, "11:30"), group(2, "12:00", 50), group(3, "12:30")])
    mtimes_before = get_file_mtimes(store.path_of(hourly_data_set_name(11)))
    assert save([group(4, "12:40")], period="2024032512") == [
        (11, 1, 1.0),
        (11, 2, 1.0),
        (12, 4, 1.0),
    ]
    assert get_file_mtimes(store.path_of(hourly_data_set_name(11))) == mtimes_before


def test_save_by_origin_supports_out_of_order_raw_hours(save):
    save([group(2, "12:00", 50)])
    assert save([group(1, "11:30")], by_origin=True) == [(11, 1, 1.0), (11, 2, 1.0)]
    assert save([group(5, "11:40")]) == [(11, 5, 1.0)]


def test_missing_origin_defaults_to_data_set_period(save, store):
    partition_dir = Path(store.path_of(hourly_data_set_name(11)))
    partition_dir.mkdir(parents=True)
    legacy_data = {
        "group_id": [1],
        "time_ns": [ns("2024-03-25 11:30")],
        "radiance": pa.array([0.5], pa.float32()),
        "x": [7],
    }
    pq.write_table(pa.table(legacy_data), partition_dir / "older.parquet")
    assert save([group(2, "12:00", 50)]) == [(11, 1, 0.5), (11, 2, 1.0)]
    assert pq.read_table(partition_dir)["x"].to_pylist() == [7, None]
    assert save([group(3, "11:40")], by_origin=True) == [(11, 2, 1.0), (11, 3, 1.0)]


def test_resaves_only_raw_hours_with_stale_rows(
    spark, tmp_path, out_dir, small_lookup, store
):
    rows = [
        group(1, "09:30"),
        group(2, "11:30"),
        group(3, "12:00", 50),
        group(4, "14:30"),
        group(5, "16:30"),
    ]
    rows += [group(3, "12:00", 60, radiance=2.0, file_id=2)] * 2 + [
        group(4, "09:40", received_at=NEXT_DAY)
    ]
    data_dir = write_tables(
        tmp_path, raw_groups=[*rows, flash(None, group_id=5, received_at=NEXT_DAY)]
    )
    result_df = resave_by_origin(spark, data_dir, out_dir, small_lookup)
    assert rows_of(
        result_df,
        "saved_name",
        "raw_hour",
        "resaved",
        "n_before",
        "n_after",
        "total_radiance",
    ) == [
        (hourly_data_set_name(9), NOON.replace(hour=9), False, 2, 2, 2.0),
        (hourly_data_set_name(11), NOON.replace(hour=11), False, 1, 1, 1.0),
        (hourly_data_set_name(11), NOON, True, 3, 2, 4.0),
        (hourly_data_set_name(14), NOON.replace(hour=14), True, 1, 0, 0.0),
        (hourly_data_set_name(16), NOON.replace(hour=16), True, 1, 0, 0.0),
    ]
    manifest = store.manifest()
    stored_rows = rows_of(spark.read.parquet(store.path))
    assert (
        manifest[hourly_data_set_name(9)].save_id
        < manifest[hourly_data_set_name(11)].save_id
    )

    mtimes_before = get_file_mtimes(store.path_of(hourly_data_set_name(9)))
    assert (
        len(resave_reissued(spark, data_dir, "l2lgr", HOUR, out_dir, small_lookup)) == 3
    )
    assert (
        rows_of(spark.read.parquet(store.path)) == stored_rows
        and get_file_mtimes(store.path_of(hourly_data_set_name(9))) == mtimes_before
    )


@pytest.mark.parametrize("time_bounds", [None, [ns(NOON), ns(NOON, 1)]])
def test_timestamp_ties_sort_deterministically_for_any_partitioning(
    spark, tmp_path, many_tasks, time_bounds
):
    rng = random.Random(0)
    rows = [
        (ns(NOON, rng.randrange(3)), rng.choice((None, 1, 2)), rng.random())
        for _ in range(600)
    ]
    for n_partitions in (1, 7):
        rng.shuffle(rows)
        df = frame(spark, "time_ns long, pixel int, radiance double", rows).repartition(
            n_partitions
        )
        DataSetStore(spark, f"{tmp_path}/{n_partitions}", "day").save(
            df, utc_date("time_ns"), time_bounds
        )
        files = sorted(tmp_path.glob(f"{n_partitions}/day=*/*.parquet"))
        stored_rows = [
            tuple(row.values())
            for file in files
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert len(files) > 2 and stored_rows == rows_of(df)


def test_save_interrupted_at_any_step_leaves_old_data_readable(
    spark, out_dir, monkeypatch
):
    schema = "time_ns long, name string"
    original_rename = Folder.rename
    old_rows = [(1, "a"), (2, "b"), (3, "c")]
    new_rows = [(4, "b"), (5, "c"), (6, "d")]
    store = DataSetStore(spark, out_dir, "name")
    store.save(frame(spark, schema, old_rows))
    manifest = store.manifest()

    # Each attempt fails one rename later, so saves are also interrupted while rolling back the previous attempt.
    for allowed_renames in itertools.count():
        call_counter = itertools.count()

        def failing_rename(folder: Folder, *names: str) -> None:
            if next(call_counter) == allowed_renames:
                raise ConnectionError
            original_rename(folder, *names)

        monkeypatch.setattr(Folder, "rename", failing_rename)
        try:
            store.save(frame(spark, schema, new_rows), time_bounds=[])
            break
        except ConnectionError:
            assert (
                rows_of(store.read(schema)) == old_rows and store.manifest() == manifest
            )
            assert rows_of(
                load_data_sets(spark, [out_dir, store.path_of("b")]).distinct()
            ) == [(1,), (2,), (3,)]
    assert allowed_renames > 8 and rows_of(spark.read.parquet(out_dir)) == [
        old_rows[0],
        *new_rows,
    ]
