"""Test the data source that reads a directory of zip files with filter pushdown."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import collect_list, spark_partition_id

from fulmen.plans.ingest.archives import unpack_period
from fulmen.sources import archive_source
from fulmen.sources.archive_source import read_archive_bodies
from fulmen.sources.archives import open_archive
from fulmen.sources.registry import NAME_PATTERNS, Registry
from fulmen.sources.store import read_latest
from tests.samples import NOON, product_name, rows_of, write_tables, make_zip

REGISTRY = Registry({}, NAME_PATTERNS)
ARCHIVES = {
    f"{kind}{cycle}": f"{kind}/{product_name(NOON + timedelta(minutes=10 * cycle), kind=kind)}.zip"
    for kind in ("LFL", "LGR")
    for cycle in range(4)
} | {"stray": "no fields.zip"}


@pytest.fixture
def landing(tmp_path):
    for label, path in ARCHIVES.items():
        (tmp_path / "landing" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / path).write_bytes(
            make_zip(("manifest", ""), (f"BODY {label}", label))
        )
    (tmp_path / "landing" / "notes.txt").write_text("no archive")
    return tmp_path / "landing"


@pytest.fixture
def opened(tmp_path, monkeypatch):
    """Return a function that lists the labels of the valid archives opened by tasks since its last call."""
    log_path = tmp_path / "opened"
    log_path.touch()

    def spy_open_archive(content: bytes) -> dict:
        result = open_archive(content)
        with open(log_path, "ab") as file:
            file.writelines(body + b" " for _, body in result.get("bodies", ()))
        return result

    def pop_opened_labels() -> list[str]:
        labels = sorted(log_path.read_text().split())
        log_path.write_text("")
        return labels

    monkeypatch.setattr(archive_source, "open_archive", spy_open_archive)
    return pop_opened_labels


def test_filter_pushdown_skips_non_matching_archives(spark, landing, opened):
    read_filtered = partial(read_archive_bodies, spark, str(landing), REGISTRY)
    cases = {
        "product = 'l2lgr' AND start_time >= TIMESTAMP_NTZ '2024-03-25 12:20'": [
            "LGR2",
            "LGR3",
        ],
        "product NOT IN ('l2lgr', 'l2lef') AND end_time < TIMESTAMP_NTZ '2024-03-25 12:20'": [
            "LFL0"
        ],
        "start_time IS NULL": ["stray"],
        "zip_name LIKE 'other%'": [],
        "true": list(ARCHIVES),
    }
    for condition, labels in cases.items():
        assert rows_of(read_filtered(condition), "member_name") == [
            (f"BODY {label}",) for label in labels
        ]
        assert opened() == labels
    assert read_filtered("member_name = 'BODY LFL1' OR product IS NULL").count() == 2


def test_source_supports_different_filters_in_one_query(spark, landing):
    members_df = read_archive_bodies(spark, str(landing), REGISTRY)
    assert (
        members_df.filter("product = 'l2lfl'")
        .union(members_df.filter("product = 'l2lgr'"))
        .count()
        == 8
    )


def test_archives_are_partitioned_by_size(spark, landing):
    (landing / "large.zip").write_bytes(make_zip(("BODY", "x" * 2_000_000)))
    for i in range(40):
        (landing / f"{i}.zip").write_bytes(make_zip(("BODY", "x")))
    members_df = read_archive_bodies(spark, str(landing), REGISTRY, task_bytes=300_000)
    partitions = [
        names
        for _, names in members_df.groupBy(spark_partition_id())
        .agg(collect_list("zip_name"))
        .collect()
    ]
    assert (
        len(partitions) >= 18
        and ["large.zip"] in partitions
        and max(map(len, partitions)) <= 3
    )


def test_unpack_period_extracts_bodies_and_quarantines_corrupt_archives(
    spark, tmp_path, landing, out_dir, opened
):
    # Simulate one truncated archive and one with no body file.
    Path(landing, ARCHIVES["LFL2"]).write_bytes(b"PK")
    Path(landing, ARCHIVES["LFL3"]).write_bytes(make_zip(("manifest", "")))
    result_df = unpack_period(
        spark,
        write_tables(tmp_path),
        str(landing),
        ["l2lfl"],
        "202403251210..2024032513",
        out_dir,
    )
    assert rows_of(result_df, "zip_path", "member_name", "body_bytes") == [
        (ARCHIVES["LFL1"], "BODY LFL1", 4)
    ]
    assert opened() == ["LFL1"]
    assert rows_of(read_latest(spark, out_dir, "bad_archives"), "zip_path") == [
        (ARCHIVES["LFL2"],)
    ]
