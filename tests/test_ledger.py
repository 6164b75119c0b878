"""Tests for the persistent ledger of remote listings and local files."""

import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, raise_error, when

from fulmen.cli import main
from fulmen.functions import names
from fulmen.operators.ledger import FetchLedger
from fulmen.plans.ingest.backlog import fetch_backlog_ledger
from fulmen.plans.ingest.fetch import incremental_fetch
from fulmen.sources.bucketed_table import BucketedTable
from fulmen.sources.registry import Registry
from fulmen.sources.store import read_latest
from fulmen.sources.tables import read_table
from fulmen.sources.workspace import Folder
from tests.samples import (
    NOON,
    make_body_name,
    get_file_mtimes,
    product_name,
    rows_of,
    table,
    write_tables,
    make_zip,
)

REGISTRY = Registry({"l2lfl": "C:1", "l2lgr": "C:2"}, {})


def name(counter: int) -> str:
    return product_name(counter=counter)


def listing(counter: int, day: int = 0, **more) -> dict:
    timestamps = {
        "start_time": NOON + timedelta(minutes=counter),
        "published_at": NOON + timedelta(day),
    }
    return {"product_name": name(counter), **timestamps, **more}


def make_local_file(counter: int, day: int = 0, piece: int = 1) -> dict:
    return {
        "file_name": make_body_name(name(counter), piece),
        "landed_at": NOON + timedelta(day),
    }


LISTINGS = [
    listing(1),
    listing(2),
    listing(2),
    listing(3, start_time=None),
    listing(4, day=2),
]
LISTINGS += [
    listing(5, day=9, collection_code="unknown"),
    listing(6, product_name="malformed"),
]
FILES = [
    make_local_file(1, day=2),
    make_local_file(1, day=3),
    make_local_file(2, day=3),
    make_local_file(2, day=9, piece=2),
    make_local_file(4, day=-1),
]
# Day offset from the first listing -> (listed, present, missing, cleared, next product).
EXPECTED_BACKLOG = {
    -1: (0, 0, 0, 0, None),
    0: (3, 0, 3, 0, name(1)),
    2: (4, 2, 2, 1, name(2)),
    3: (4, 3, 1, 1, name(3)),
    9: (4, 3, 1, 0, name(3)),
}


def index_by_day(rows: list[tuple]) -> dict:
    return {
        (day - NOON.date()).days: tuple(state)
        for day, product, *state in rows
        if product == "l2lfl"
    }


def test_backlog_matches_hand_computed_values(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, remote_products=LISTINGS, local_files=FILES)
    actual = rows_of(fetch_backlog_ledger(spark, data_dir, out_dir))
    assert index_by_day(actual) == EXPECTED_BACKLOG
    assert [row[2:] for row in actual if row[1] == "l2lef"] == [
        (0, 0, 0, 0, None)
    ] * len(EXPECTED_BACKLOG)
    assert rows_of(read_latest(spark, out_dir, "rejected_names")) == [
        ("malformed", "few_stamps")
    ]


def test_ledger_updates_are_idempotent_and_order_independent(spark, out_dir):
    def apply_batch(files: list[dict], listings: list[dict]) -> dict:
        ledger = FetchLedger(spark, out_dir, n_buckets=len(files))
        ledger.add_listings(table(spark, "remote_products", listings), REGISTRY)
        ledger.add_files(table(spark, "local_files", files))
        return {
            path: mtime
            for path, mtime in get_file_mtimes(out_dir).items()
            if path.endswith(".parquet")
        }

    apply_batch(FILES[1:], LISTINGS[2:])
    assert apply_batch(FILES[:2], LISTINGS[:3]) == apply_batch(FILES[1:], LISTINGS[2:])
    assert (
        index_by_day(rows_of(FetchLedger(spark, out_dir).backlog(["l2lfl"])))
        == EXPECTED_BACKLOG
    )


def test_incremental_fetch_parses_only_new_names_without_shuffling_stored_tables(
    spark, tmp_path, out_dir, many_tasks, monkeypatch, plans_run
):
    ledger_dir = str(tmp_path / "ledger")
    FetchLedger(spark, ledger_dir, n_buckets=3).add_files(
        table(spark, "local_files", [make_local_file(1)])
    )

    def run_fetch(*counters: int) -> list[str]:
        archives = [
            {
                "zip_path": f"{name(n)}.zip",
                "zip_bytes": make_zip((make_body_name(name(n)), "x")),
            }
            for n in counters
        ]
        data_dir = write_tables(
            tmp_path / "data",
            remote_products=list(map(listing, counters)),
            zip_archives=archives,
        )
        return [
            status
            for _, status, _ in rows_of(
                incremental_fetch(spark, data_dir, out_dir, ledger_dir=ledger_dir)
            )
        ]

    def fail_unless_third_product(column: str, value: Column) -> Column:
        return when(col(column).contains("_0003_"), value).otherwise(
            raise_error(lit("parsed again"))
        )

    assert run_fetch(1, 2) == ["skipped", "fetched"]
    name_status = names.name_status
    file_cycles = names.file_cycles
    monkeypatch.setattr(
        names,
        "name_status",
        lambda column: fail_unless_third_product(column, name_status(column)),
    )
    monkeypatch.setattr(
        names,
        "file_cycles",
        lambda column: {
            k: fail_unless_third_product(column, v)
            for k, v in file_cycles(column).items()
        },
    )
    plans_run()
    assert run_fetch(1, 2, 3) == ["skipped", "skipped", "fetched"]

    n_scans = 0
    for plan in plans_run():
        nodes = [
            (len(indent), node)
            for indent, node in re.findall(
                r"(?m)^([ :+-]*)(.*) \(\d+\)", plan.split("\n\n")[0]
            )
        ]
        for index, (depth, node) in enumerate(nodes):
            if node.startswith("Scan parquet spark_catalog"):
                n_scans += 1
                for prev_depth, prev_node in reversed(nodes[:index]):
                    if prev_depth < depth and "Join" not in node:
                        depth, node = prev_depth, prev_node
                        assert "Exchange" not in node
    assert n_scans >= 9
    assert run_fetch(1, 2, 3) == ["skipped"] * 3


def test_fetch_skips_same_products_with_and_without_ledger(spark, sample_dir, out_dir):
    with pytest.raises(FileNotFoundError):
        incremental_fetch(spark, sample_dir, ledger_dir=out_dir)
    FetchLedger(spark, out_dir).add_files(read_table(spark, sample_dir, "local_files"))
    with_ledger = rows_of(incremental_fetch(spark, sample_dir, ledger_dir=out_dir))
    assert with_ledger == rows_of(incremental_fetch(spark, sample_dir))


def test_compaction_leaves_one_file_per_bucket_without_shuffle(
    spark, out_dir, monkeypatch, plans_run
):
    id_table = BucketedTable(spark, out_dir, "id bigint", ["id"], n_buckets=3)
    for end in (100, 200, 300):
        id_table.insert_missing(spark.range(end))
    assert (
        len(id_table.read().inputFiles()) == 9
        and id_table.compact(most_files=3) is None
    )

    def raise_connection_error(*_: object) -> None:
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "rename", raise_connection_error)
        id_table.compact()
    assert len(id_table.read().inputFiles()) == 9

    plans_run()
    assert id_table.compact() == out_dir and "Exchange" not in "".join(plans_run())
    assert len(id_table.read().inputFiles()) == 3 and id_table.compact() is None
    id_table.insert_missing(spark.range(400))
    assert id_table.compact() not in (None, out_dir) and rows_of(
        id_table.read()
    ) == rows_of(spark.range(400))


def test_compacted_ledger_does_not_read_obsolete_files(spark, out_dir, capsys):
    ledger = FetchLedger(spark, out_dir, n_buckets=1)
    for file in FILES[:3]:
        ledger.add_files(table(spark, "local_files", [file]))
    assert main(["compact", f"{out_dir}/days"]) == 1 and main(["compact", out_dir]) == 0
    obsolete_dirs = capsys.readouterr().out.splitlines()
    assert [Path(folder).name for folder in obsolete_dirs] == [
        "file_names",
        "inventory",
        "days",
    ]
    # Corrupt the pre-compaction files so that the ledger fails if it reads any of them.
    for path in (
        path for folder in obsolete_dirs for path in Path(folder).glob("*.parquet")
    ):
        path.write_bytes(b"spoilt")

    ledger.add_files(table(spark, "local_files", FILES))
    ledger.add_listings(table(spark, "remote_products", LISTINGS), REGISTRY)
    assert index_by_day(rows_of(ledger.backlog(["l2lfl"]))) == EXPECTED_BACKLOG
