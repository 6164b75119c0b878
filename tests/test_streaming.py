"""Tests for streaming jobs with late, duplicate and out-of-order data, restarts and failures."""

import hashlib
from collections.abc import Callable
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fulmen.sources.registry import Registry
from fulmen.streaming.corrections import CorrectFlashes
from fulmen.streaming.episodes import CellEpisodes
from fulmen.streaming.ingest import ArchiveIngest, NewProducts, stream_archive_ingest
from fulmen.streaming.job import StreamJob
from fulmen.streaming.pairs import FlashGroupJoin
from fulmen.streaming.windows import GridAccumulation
from tests.samples import (
    NOON,
    make_body_name,
    get_file_mtimes,
    flash,
    write_landing_file,
    ns,
    product_name,
    rows_of,
    count_parquet_scans,
    table,
    write_tables,
    make_zip,
)

MINUTE = timedelta(minutes=1)


def run_with_simulated_crash(
    job_factory: Callable[[], StreamJob], landing_dir: Path, *deliveries: dict
) -> list[tuple]:
    """Run a new job per delivery. The last job crashes after writing, so its batch is replayed on restart."""
    for delivery in deliveries:
        job = job_factory()
        for name in job.inputs:
            write_landing_file(landing_dir, name, delivery.get(name, []))
        if delivery is not deliveries[-1]:
            job.catch_up(str(landing_dir))

    def apply_and_crash(batch_df, batch_id) -> None:
        type(job).apply(job, batch_df, batch_id)
        raise ConnectionError("made-up failure")

    job.apply = apply_and_crash
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        job.catch_up(str(landing_dir))
    restarted_job = job_factory()
    restarted_job.catch_up(str(landing_dir))
    return rows_of(restarted_job.result())


def test_each_delivered_flash_is_corrected_exactly_once(
    spark, tmp_path, out_dir, small_lookup
):
    valid_flash = flash(ns("2024-03-25", 50), flash_id=1)
    uncorrectable_flashes = [
        flash(None, flash_id=2),
        flash(ns(NOON), 20.0, 20.0, flash_id=3),
    ]
    deliveries = {"raw_flashes": [valid_flash, valid_flash, *uncorrectable_flashes]}, {
        "raw_flashes": [valid_flash, valid_flash | {"file_id": 2}]
    }
    actual = run_with_simulated_crash(
        lambda: CorrectFlashes(spark, out_dir, small_lookup), tmp_path, *deliveries
    )
    assert actual == [
        (1, file_id, date(2024, 3, 24), ns("2024-03-25", -70), 0.25, -0.5)
        for file_id in (1, 2)
    ]


def test_window_counts_include_rows_arriving_months_late(spark, tmp_path, out_dir):
    recent_row = flash(ns("2024-09-01"), 85.0, -85.0)
    old_row = flash(ns(NOON + 10 * MINUTE) - 1, radiance=2.0)
    deliveries = {"raw_groups": [old_row, recent_row, flash(None)]}, {
        "raw_groups": [old_row, old_row | {"radiance": -1.0}]
    }
    actual = run_with_simulated_crash(
        lambda: GridAccumulation(spark, out_dir), tmp_path, *deliveries
    )
    assert [row[1:] for row in actual] == [(0.5, 0.5, 3, 4.0), (84.5, -84.5, 1, 1.0)]
    assert actual[0][0] == NOON


def test_window_counts_use_no_state_store_and_rewrite_only_affected_partitions(
    spark, tmp_path, out_dir
):
    job = GridAccumulation(spark, out_dir)
    for day in (1, 1, 2):
        write_landing_file(tmp_path, "raw_groups", [flash(ns(f"2024-09-0{day}"))])
    job.catch_up(str(tmp_path), max_files_per_batch=1)
    first_day_mtimes = get_file_mtimes(f"{job.folder}/group_maps/obs_date=2024-09-01")
    write_landing_file(tmp_path, "raw_groups", [flash(ns("2024-09-02"))])
    job.catch_up(str(tmp_path))
    assert rows_of(job.result(), "n_obs") == [(2,), (2,)]
    assert (
        get_file_mtimes(f"{job.folder}/group_maps/obs_date=2024-09-01")
        == first_day_mtimes
    )
    assert not Path(job.folder, "progress", "state").exists()


def test_batch_reads_only_episode_partitions_that_can_overlap_it(
    spark, tmp_path, out_dir
):
    job = CellEpisodes(spark, out_dir)
    three_day_offsets = range(0, 4320, 30)
    for offsets in ([-100_000, *three_day_offsets], [4320]):
        write_landing_file(
            tmp_path,
            "raw_flashes",
            [flash(ns(NOON + offset * MINUTE), flash_id=offset) for offset in offsets],
        )
        job.catch_up(str(tmp_path))
    assert rows_of(job.result(), "n_flashes") == [(1,), (len(three_day_offsets) + 1,)]
    input_files = job.stored_around([date(2024, 3, 28)]).inputFiles()
    assert {Path(file).parent.name for file in input_files} == {"first_date=2024-03-25"}


def test_late_flashes_extend_and_merge_episodes(spark, tmp_path, out_dir):
    start = NOON + 700 * MINUTE

    def make_delivery(*minutes_and_ids: tuple[int, int]) -> dict:
        return {
            "raw_flashes": [
                flash(ns(start + offset * MINUTE), flash_id=flash_id)
                for offset, flash_id in minutes_and_ids
            ]
        }

    deliveries = make_delivery(
        (0, 1), (60, 1), (70, 2), (101, 3), (3000, 4)
    ), make_delivery((30, 5), (30, 5), (2990, 6), (-4000, 7))
    actual = run_with_simulated_crash(
        lambda: CellEpisodes(spark, out_dir), tmp_path, *deliveries
    )
    expected_episodes = [(-4000, -4000, 1), (0, 70, 3), (101, 101, 1), (2990, 3000, 2)]
    assert actual == [
        (0, 0, start + first * MINUTE, start + last * MINUTE, n)
        for first, last, n in expected_episodes
    ]


def test_flashes_and_groups_are_joined_regardless_of_arrival_order(
    spark, tmp_path, out_dir
):
    late_evening = NOON + 700 * MINUTE

    def make_row(arrival_minutes: float, flash_id: int | None, **overrides) -> dict:
        return flash(
            100,
            flash_id=flash_id,
            received_at=late_evening + arrival_minutes * MINUTE,
            **overrides,
        )

    early_group = make_row(0, 1, group_id=10, group_time=130)
    deliveries = (
        {
            "raw_groups": [early_group, make_row(90_000, None, group_id=11)],
            "raw_flashes": [make_row(0, 2)],
        },
        {
            "raw_groups": [
                early_group,
                make_row(60, 2, group_id=20, group_time=None),
                make_row(60.001, 2, group_id=21),
            ],
            "raw_flashes": [
                make_row(60, 1, number_of_groups=4),
                make_row(-60, 1, file_id=2),
                make_row(61, 1, file_id=3),
            ],
        },
    )
    actual = run_with_simulated_crash(
        lambda: FlashGroupJoin(spark, out_dir), tmp_path, *deliveries
    )
    assert actual == [
        (10, 1, 1, 1, 30, 4),
        (10, 1, 2, 1, 30, None),
        (20, 1, 1, 2, None, None),
    ]


def test_batch_with_duplicates_and_nulls_is_joined_without_rereading_it(
    spark, tmp_path, out_dir, plans_run
):
    groups = [
        flash(130, group_id=10, flash_id=1),
        flash(None, group_id=11, flash_id=1),
        flash(5, group_id=12),
    ]
    write_landing_file(tmp_path, "raw_groups", groups * 3)
    write_landing_file(
        tmp_path,
        "raw_flashes",
        [flash(100, flash_id=1, number_of_groups=2), flash(100, flash_id=2)] * 3,
    )
    job = FlashGroupJoin(spark, out_dir)
    job.catch_up(str(tmp_path))
    assert count_parquet_scans(plans_run(), "is_flash") == 0
    assert rows_of(job.result()) == [(10, 1, 1, 1, 30, 2), (11, 1, 1, 1, None, 2)]
    assert spark.read.parquet(f"{job.folder}/arrivals").count() == 4


def test_cycle_is_queued_once_with_latest_product_version(spark, tmp_path, out_dir):
    registry = Registry({"l2lfl": "C:1"}, {"l2lfl": "LI-2-LFL-"})
    local_product = product_name(counter=1)
    local_files_df = table(
        spark, "local_files", [{"file_name": make_body_name(local_product)}]
    )
    original = {"product_name": product_name()}
    reissue = {
        "product_name": product_name(created=NOON + 99 * MINUTE),
        "published_at": NOON + 99 * MINUTE,
    }
    skipped_products = [{"product_name": "junk"}, {"product_name": local_product}]
    deliveries = {"remote_products": [reissue, *skipped_products]}, {
        "remote_products": [original, original, reissue, *skipped_products]
    }
    actual = run_with_simulated_crash(
        lambda: NewProducts(spark, out_dir, registry, local_files_df),
        tmp_path,
        *deliveries,
    )
    assert actual == [
        ("SAT+LI-2-LFL--", "20240325", "0073", reissue["product_name"], 2, NOON)
    ]
    assert rows_of(spark.read.parquet(f"{out_dir}/catalog_stream/rejected_names")) == [
        ("junk", "few_stamps")
    ]


def test_archive_ingest_keeps_latest_valid_version_of_each_file(
    spark, tmp_path, out_dir
):
    body_name = make_body_name(product_name())
    archives = [
        make_zip((body_name, "old"), ("BODY", "only")),
        make_zip((body_name, "tie")),
        make_zip((body_name, "newest")),
        b"made-up damage",
    ]
    rows = [
        {"zip_bytes": content, "landed_at": NOON + offset * MINUTE}
        for content, offset in zip(archives, (0, 1, 1, 2))
    ]
    data_dir = write_tables(tmp_path, zip_archives=rows)
    assert rows_of(stream_archive_ingest(spark, data_dir, out_dir)) == [
        ("BODY", 1, 4, hashlib.sha256(b"only").hexdigest()),
        (body_name, 3, 6, hashlib.sha256(b"newest").hexdigest()),
    ]
    assert rows_of(
        spark.read.parquet(f"{out_dir}/archive_stream/bad_archives"), "archive_id"
    ) == [(4,)]
    assert rows_of(ArchiveIngest(spark, out_dir).current_bodies(), "content") == [
        (b"newest",),
        (b"only",),
    ]
    with pytest.raises(FileExistsError):
        stream_archive_ingest(spark, data_dir, out_dir)
