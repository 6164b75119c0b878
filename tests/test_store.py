"""Tests for dataset stores, keyed tables, row numbering and the shared workspace folder."""

import random
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fulmen.functions.times import utc_date
from fulmen.operators.ordering import with_row_number
from fulmen.plans.quality.deliveries import raw_flash_validation
from fulmen.plans.store import maintenance
from fulmen.plans.store.redelivery import CurrentFlashes
from fulmen.sources import workspace
from fulmen.sources.keyed_table import KeyedTable
from fulmen.sources.store import DataSetStore, load_data_sets, read_latest, write_table
from fulmen.sources.tables import SchemaError
from tests.samples import (
    NAN,
    NOON,
    make_arrow_table,
    get_file_mtimes,
    flash,
    frame,
    ns,
    rows_of,
    table,
    write_tables,
)


def test_skewed_day_is_written_by_multiple_tasks_in_time_order(
    spark, out_dir, many_tasks
):
    times = [
        ns(NOON, offset) for offset in random.Random(1).sample(range(10**6), 3000)
    ] + [ns("2024-03-27")]
    df = frame(
        spark, "time_ns long, window array<double>", [(time, [1.0]) for time in times]
    )
    summary = DataSetStore(spark, out_dir, "day").save(df, utc_date("time_ns"))
    assert (
        summary.n_obs,
        summary.first_time_ns,
        summary.last_time_ns,
        len(summary.names),
    ) == (3001, min(times), max(times), 2)

    part_files = [
        pq.ParquetFile(path)
        for path in sorted(Path(out_dir).glob("day=2024-03-25/*.parquet"))
    ]
    assert (
        len(part_files) > 4
        and part_files[0].metadata.row_group(0).column(0).compression == "ZSTD"
    )
    assert [row for file in part_files for row in file.read().to_pylist()] == [
        {"time_ns": t} for t in sorted(times[:-1])
    ]
    assert load_data_sets(spark, [f"{out_dir}/day=2024-03-27"]).count() == 1


def test_dataset_names_with_special_characters_round_trip(spark, out_dir):
    rows = [(name, 1) for name in ("007", "a b+c", "a/../b", "c:*?[x]{y}=100%")]
    store = DataSetStore(spark, out_dir, "name")
    assert (
        rows_of(
            store.read_back(
                store.save(frame(spark, "name string, time_ns long", rows))
            ),
            "name",
            "time_ns",
        )
        == rows
    )


@pytest.mark.parametrize("groups", [(), ("kind",)])
def test_row_numbers_are_consecutive_across_partitions_and_duplicates(
    spark, many_tasks, groups
):
    choice = random.Random(2).choice
    values = [
        (choice("aaab") if groups else "a", choice((5, 5, i))) for i in range(2000)
    ]
    result_df = with_row_number(
        frame(spark, "kind string, v int", values).repartition(5), "n", ["v"], groups
    )
    expected = [
        (kind, v, n)
        for kind in "ab"
        for n, v in enumerate(sorted(v for k, v in values if k == kind), start=1)
    ]
    assert rows_of(result_df, "kind", "v", "n") == expected


def test_reprocessing_overwrites_whole_days_and_is_idempotent(
    spark, tmp_path, out_dir, small_lookup
):
    hour_file = "LI-2-LFL-2024032512_corrected.nc"
    existing_rows = [flash(1), flash(2), flash(3), flash(4, saved_file=hour_file)]
    data_dir = write_tables(
        tmp_path,
        saved_flashes=existing_rows,
        raw_flashes=[flash(ns(NOON)), flash(ns("2024-03-26 12:00"))],
    )
    expected = [
        (hour_file, "kept", 1, 4, 4),
        ("LI-2-LFL-20240325_corrected.nc", "replaced", 1, *[ns(NOON, -120)] * 2),
        (
            "LI-2-LFL-20240326_corrected.nc",
            "added",
            1,
            *[ns("2024-03-26 12:00", -120)] * 2,
        ),
    ]
    assert (
        rows_of(
            maintenance.saved_period_overwrite(spark, data_dir, out_dir, small_lookup)
        )
        == expected
    )
    mtimes_before = get_file_mtimes(f"{out_dir}/store/saved_file={hour_file}")
    assert (
        rows_of(
            maintenance.saved_period_overwrite(spark, data_dir, out_dir, small_lookup)
        )
        == expected
    )
    assert (
        get_file_mtimes(f"{out_dir}/store/saved_file={hour_file}")
        == mtimes_before
        != {}
    )


def test_compaction_drops_duplicates_but_keeps_revisions(spark, tmp_path):
    row = flash(ns(NOON), NAN, None, flash_id=1)
    rows = [row, row, row | {"saved_file": "other"}, row | {"radiance": 2.0}]
    result_df = maintenance.saved_store_compaction(
        spark, write_tables(tmp_path, saved_flashes=rows)
    )
    assert rows_of(result_df) == [(NOON.date(), 2, 4, 2, 1)]


def test_current_flashes_handles_out_of_order_and_duplicate_versions(spark, out_dir):
    old_version = flash(1, flash_id=7, file_id=9)
    new_version = flash(
        None, None, flash_id=7, file_id=2, received_at=NOON + timedelta(hours=1)
    )
    current_flashes = CurrentFlashes(spark, out_dir)
    for batch in (
        [new_version, flash(5, flash_id=-(2**40))],
        [old_version, old_version],
        [],
        [new_version],
    ):
        current_flashes.apply(table(spark, "raw_flashes", batch))
    assert rows_of(
        current_flashes.read(), "flash_id", "file_id", "flash_time", "n_versions"
    ) == [(-(2**40), 1, 5, 1), (7, 2, None, 2)]


def test_retry_after_interrupted_upsert_preserves_existing_rows(
    spark, out_dir, monkeypatch
):
    schema = "k int, v string, part int"
    keyed_table = KeyedTable(spark, out_dir, "t", schema, ["k"], "part")
    keyed_table.upsert(
        frame(spark, schema, [(1, "kept", 0), (2, "old", 0), (3, "elsewhere", 1)])
    )
    mtimes_before = get_file_mtimes(f"{keyed_table.path}/part=1")

    def fail_during_publish(_table: KeyedTable, _staging_path: str) -> None:
        for path in Path(keyed_table.path).glob("part=0/*.parquet"):
            path.write_bytes(b"")
        raise ConnectionError

    updates_df = frame(spark, schema, [(2, "new", 0)])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "_publish", fail_during_publish)
        keyed_table.upsert(updates_df)
    keyed_table.upsert(updates_df)
    assert rows_of(keyed_table.read()) == [
        (1, "kept", 0),
        (2, "new", 0),
        (3, "elsewhere", 1),
    ]
    assert get_file_mtimes(f"{keyed_table.path}/part=1") == mtimes_before


def test_orphaned_files_from_crashed_append_are_not_committed(spark, out_dir):
    orphan_dir = Path(
        out_dir, "t", "_temporary", "0", "task_202401010000_0000_m_000000", "part=0"
    )
    orphan_dir.mkdir(parents=True)
    pq.write_table(pa.table({"k": [1]}), orphan_dir / "part-crashed.parquet")
    keyed_table = KeyedTable(spark, out_dir, "t", "k long, part int", ["k"], "part")
    keyed_table.insert_missing(frame(spark, keyed_table.schema, [(1, 0)]))
    assert rows_of(keyed_table.read()) == [(1, 0)]


def test_save_leaves_session_config_unchanged(spark, out_dir):
    conf_before = spark.conf.getAll
    store = DataSetStore(spark, out_dir, "day")
    store.read_back(store.save(spark.range(3).toDF("time_ns"), utc_date("time_ns")))
    assert spark.conf.getAll == conf_before


def test_validation_splits_clean_from_quarantined_flashes(spark, tmp_path, out_dir):
    end = NOON + timedelta(minutes=10)
    rows = [
        flash(ns(NOON), flash_id=1),
        flash(None),
        flash(1, NAN),
        flash(1, -999.0),
        flash(1, file_id=2),
        flash(ns(end)),
    ]
    rows += [flash(ns(end) - 1, radiance=-1.0), rows[0]]
    data_dir = write_tables(
        tmp_path,
        raw_flashes=rows,
        local_files=[{"file_name": "f", "start_time": NOON, "end_time": end}],
    )
    verdicts = [
        "ok",
        "no_time",
        "no_position",
        "off_globe",
        "unknown_file",
        "outside_file",
        "bad_radiance",
    ]
    assert [
        row[2:] for row in rows_of(raw_flash_validation(spark, data_dir, out_dir))
    ] == list(zip([2] + [1] * 6, verdicts))
    assert [
        read_latest(spark, out_dir, name).count()
        for name in ("clean_flashes", "quarantine")
    ] == [1, 6]

    wrong_schema_table = (
        make_arrow_table("raw_flashes", rows[:1])
        .drop_columns("radiance")
        .append_column("radiance", pa.array(["1"]))
    )
    pq.write_table(wrong_schema_table, tmp_path / "raw_flashes.parquet")
    with pytest.raises(SchemaError, match="radiance is string, expected double"):
        raw_flash_validation(spark, data_dir, out_dir)


def test_table_retains_old_versions_and_readers_skip_incomplete_versions(
    spark, out_dir
):
    with pytest.raises(FileNotFoundError):
        read_latest(spark, out_dir, "report")
    first_version_df = write_table(spark.range(1), out_dir, "report")
    write_table(spark.range(2), out_dir, "report")
    Path(workspace.new_version_path(out_dir, "report")).mkdir()
    assert (
        first_version_df.count(),
        rows_of(read_latest(spark, out_dir, "report")),
    ) == (1, [(0,), (1,)])


def test_tidy_scope_deletes_only_intermediate_tables_created_in_scope(spark):
    outer_path = workspace.write_intermediate(spark.range(1), "before")
    with workspace.tidy_scope(spark):
        inner_path = workspace.write_intermediate(spark.range(1), "inside")
        output_df = write_table(
            spark.range(1), workspace.resolve_output_folder(spark, None), "result"
        )
    assert (
        Path(outer_path).exists()
        and not Path(inner_path).exists()
        and output_df.count() == 1
    )


def test_job_cleanup_keeps_only_tables_referenced_by_result(spark):
    folders = []

    @workspace.tidied
    def job():
        first_df = workspace.materialize(spark.range(3), "first")
        second_df = workspace.materialize(first_df, "second")
        folders.extend(
            Path(df.inputFiles()[0].removeprefix("file:")).parent
            for df in (first_df, second_df)
        )
        return second_df

    assert job().count() == 3
    assert [folder.exists() for folder in folders] == [False, True]
    assert "/scratch/" in str(
        folders[1]
    ) and "/scratch/" not in workspace.resolve_output_folder(spark, None)


def test_combined_table_contains_only_flash_columns(
    spark, tmp_path, out_dir, many_tasks
):
    times = random.Random(3).sample(range(500), 500)
    result_df = maintenance.saved_time_order(
        spark, write_tables(tmp_path, saved_flashes=list(map(flash, times))), out_dir
    )
    assert rows_of(result_df, "seq_no", "time_ns") == [
        (time + 1, time) for time in range(500)
    ]
    assert (
        read_latest(spark, out_dir, "combined").columns
        == make_arrow_table("saved_flashes", []).column_names
    )


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(1), "probe")
    assert spark.conf.get("spark.checkpoint.dir") in materialized_df.inputFiles()[0]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
