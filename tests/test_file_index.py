"""Tests for the file index, which records the actual time range of each raw file."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from fulmen.functions.periods import HOUR, Period
from fulmen.plans.correction.products import (
    NoInputError,
    Selection,
    correct_flashes_daily,
    load_corrected,
    load_raw,
)
from fulmen.plans.store.raw_files import (
    open_indexed_table,
    raw_file_index,
    overlay_file_index,
)
from fulmen.sources.file_index import IndexedTable
from fulmen.sources.tables import FILE_INDEX_PATH, IndexParts
from tests.comparison import assert_same_rows
from tests.samples import (
    NOON,
    get_file_mtimes,
    flash,
    write_landing_file,
    ns,
    rows_of,
    table,
    write_tables,
)

MINUTE_MS = 60_000
# Twelve files of ten minutes each. The last also contains a flash from hours earlier and one with a null timestamp.
FLASHES = [
    flash(ns(NOON, minute * MINUTE_MS + 500), flash_id=minute, file_id=minute // 10)
    for minute in range(120)
]
FLASHES += [
    flash(ns("2024-03-25 03:07:30"), flash_id=900, file_id=11),
    flash(None, flash_id=901, file_id=11),
]


def corrupt_files(paths: list[str]) -> None:
    """Overwrite the files with invalid data so that any attempt to read them fails."""
    for path in paths:
        Path(path).write_bytes(b"spoilt")


@pytest.fixture
def indexed(spark, out_dir):
    return open_indexed_table(spark, out_dir, "raw_flashes")


@pytest.mark.parametrize(
    ("period", "expected"), [("202403251234", [(34,)]), ("202403250307", [(900,)])]
)
def test_minute_query_prunes_non_overlapping_files(
    spark, tmp_path, out_dir, indexed, small_lookup, period, expected
):
    indexed.add(table(spark, "raw_flashes", FLASHES), rows_per_file=10)
    (matching_file,) = indexed.files(
        Period.parse(period).reach(small_lookup.time_margin_ns)
    )
    pruned_files = [path for path in indexed.files() if path != matching_file]
    assert len(pruned_files) > 10
    corrupt_files(pruned_files)

    data_dir = overlay_file_index(spark, write_tables(tmp_path / "data"), out_dir)
    assert (
        rows_of(
            correct_flashes_daily(spark, data_dir, period=period, lookup=small_lookup),
            "flash_id",
        )
        == expected
    )
    with pytest.raises(NoInputError):
        correct_flashes_daily(spark, data_dir, period="2024032508", lookup=small_lookup)


def test_add_is_idempotent_for_overlapping_and_repeated_batches(
    spark, out_dir, indexed
):
    df = table(spark, "raw_flashes", FLASHES + FLASHES[:1])
    for condition in ("file_id > 7", "file_id % 2 = 0", "false", "true"):
        indexed.add(df.filter(condition))
    assert rows_of(spark.read.parquet(*indexed.files())) == rows_of(df)
    spans = rows_of(indexed.spans())
    assert spans[0] == (0, 11, ns(NOON, 500), ns(NOON, 9 * MINUTE_MS + 500))
    assert spans[-1] == (
        11,
        12,
        ns("2024-03-25 03:07:30"),
        ns(NOON, 119 * MINUTE_MS + 500),
    )

    mtimes_before = get_file_mtimes(out_dir)
    indexed.add(df)
    assert get_file_mtimes(out_dir) == mtimes_before


def test_update_reads_only_new_files_and_table_is_relocatable(spark, tmp_path):
    data_dir = tmp_path / "raw + more 100%"
    indexed_table = open_indexed_table(spark, str(data_dir), "raw_flashes")
    write_landing_file(data_dir, "raw_flashes", FLASHES[:10])
    write_landing_file(data_dir, "raw_flashes", [])
    assert indexed_table.update() == ["0.parquet", "1.parquet"]
    corrupt_files(indexed_table.files())
    write_landing_file(data_dir, "raw_flashes", FLASHES[10:20])
    assert len(indexed_table.update()) == 1 and indexed_table.update() == []

    copied_dir = overlay_file_index(
        spark, "", str(shutil.copytree(data_dir, tmp_path / "copy"))
    )
    minute_df = load_raw(
        spark, copied_dir, Selection("l2lfl"), Period.parse("202403251215").reach()
    )
    assert rows_of(minute_df, "flash_id") == [(15,)]


def test_load_raw_uses_data_dir_index_and_includes_unindexed_files(spark, tmp_path):
    def write_partition(fetch_run: str, rows: list[dict]) -> None:
        table(spark, "raw_flashes", rows).coalesce(1).write.parquet(
            f"{indexed_table.path}/fetch_run={fetch_run}"
        )

    indexed_table = open_indexed_table(spark, str(tmp_path), "raw_flashes")
    time_range = Period.parse("202403251215").reach()
    write_partition("a", FLASHES[:10])
    write_partition("b", FLASHES[10:20])
    indexed_table.update()
    corrupt_files(indexed_table.files()[:1])
    write_partition("c", FLASHES[15:16])
    minute_df = load_raw(spark, str(tmp_path), Selection("l2lfl"), time_range)
    assert rows_of(minute_df, "flash_id", "fetch_run") == [(15, "b"), (15, "c")]


def test_retry_after_crash_does_not_duplicate_unindexed_rows(
    spark, indexed, monkeypatch
):
    df = table(spark, "raw_flashes", FLASHES)
    with monkeypatch.context() as patch:
        patch.setattr(IndexedTable, "update", lambda _: [])
        indexed.add(df)
    assert indexed.files() == []
    indexed.add(df)
    assert spark.read.parquet(*indexed.files()).count() == len(FLASHES)


def test_request_range_extends_one_second_past_period_end(spark, tmp_path):
    times = [ns(NOON) - 1, ns(NOON), ns(NOON, 61_000) - 1, ns(NOON, 61_000)]
    rows = [flash(time, file_id=1) for time in times] + [
        flash(times[-1], file_id=2),
        flash(None, file_id=3),
    ]
    periods = ["202403251200"] * 2 + [
        "20240325120030",
        "20240324..20240327",
        "20240326..20240325",
        "2024032513",
    ]
    requests = [{"product": "l2lfl", "period_text": period} for period in periods]
    requests += [
        requests[0] | {"product": "l2lgr"},
        requests[0] | {"in_dir": "/elsewhere"},
    ]
    tables = {
        "raw_groups": [],
        "detector_events": [],
        "local_files": [{"file_name": "f"}] * 3,
    }
    data_dir = write_tables(
        tmp_path,
        raw_flashes=[*rows, flash(ns(NOON), file_id=4)],
        run_requests=requests,
        **tables,
    )
    actual = rows_of(
        raw_file_index(spark, data_dir, batches=1),
        "file_id",
        "n_obs",
        "n_requests",
        "n_served",
    )
    assert actual == [(1, 4, 4, 8), (2, 1, 1, 1), (3, 1, 0, 0), (4, 1, 0, 0)]


def test_correction_output_matches_with_and_without_index(
    spark, sample_dir, out_dir, sample_lookup
):
    for name in ("raw_groups", "detector_events"):
        open_indexed_table(spark, out_dir, name).add(
            spark.read.parquet(f"{sample_dir}/{name}.parquet")
        )
    for selection in (
        Selection("l2lgr"),
        Selection("l2lgr", "2024022915"),
        Selection("l1ble", "20240229"),
    ):
        expected, actual = (
            load_corrected(spark, data_dir, selection, HOUR, sample_lookup).toArrow()
            for data_dir in (sample_dir, overlay_file_index(spark, sample_dir, out_dir))
        )
        assert len(expected)
        assert_same_rows(actual, expected)


def test_compaction_keeps_index_part_count_small_across_updates(spark, tmp_path):
    indexed_table = replace(
        open_indexed_table(spark, str(tmp_path), "raw_flashes"), merge_after=2
    )
    part_size_history = []
    for file_id in range(8):
        write_landing_file(
            tmp_path, "raw_flashes", FLASHES[10 * file_id : 10 * file_id + 10]
        )
        assert len(indexed_table.update()) == 1
        compacted_parts, batches = IndexParts.of(spark, indexed_table.path)
        part_size_history.append([*compacted_parts.values()] + [1] * len(batches))
    assert part_size_history == [[1], [2], [2, 1], [4], [4, 1], [4, 2], [4, 2, 1], [8]]

    corrupt_files(
        [
            *Path(indexed_table.path, FILE_INDEX_PATH).rglob("*.parquet"),
            *indexed_table.files()[4:],
        ]
    )
    assert rows_of(indexed_table.spans(), "file_id", "n_obs") == [
        (file_id, 10) for file_id in range(8)
    ]
    minute_df = load_raw(
        spark, str(tmp_path), Selection("l2lfl"), Period.parse("202403251234").reach()
    )
    assert rows_of(minute_df, "flash_id") == [(34,)] and indexed_table.update() == []
