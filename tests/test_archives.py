"""Test unpacking archives and parsing their body files. The corrupt archives and malformed lines are synthetic."""

import hashlib
import io
import re
import zipfile
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from fulmen.plans.ingest.archives import (
    archive_body_read,
    archive_events_to_corrected,
    archive_to_corrected,
    archive_unpack,
)
from fulmen.sources.store import read_latest
from tests.samples import NOON, ns, rows_of, write_tables, make_zip

FLASH_BODY = "LI-2-LFL--BODY_1.nc"
GROUP_BODY = "LI-2-LGR--BODY_1.nc"


def reference_unzip_bodies(zip_bytes: bytes | None) -> dict[str, bytes] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        return (
            None
            if archive.testzip()
            else {
                n: archive.read(n)
                for n in archive.namelist()
                if "BODY" in n and "/" not in n
            }
        )
    except zipfile.BadZipFile:
        return None


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_unpack_extracts_bodies_and_reports_corrupt_archives(spark, tmp_path, out_dir):
    members = [
        ("manifest.xml", "<pack/>"),
        ("b_BODY", "old"),
        ("a_BODY", "A"),
        ("b_BODY", "B"),
        ("x/BODY", ""),
        ("body", ""),
    ]
    valid_zip = make_zip(*members)
    corrupt_zips = [
        None,
        b"",
        b"no zip",
        valid_zip[:-30],
        valid_zip.replace(b"<pack/>", b"<puck/>"),
    ]
    archives = [
        {"zip_bytes": content}
        for content in (
            valid_zip,
            make_zip(("x/", "")),
            make_zip(("BODY", "")),
            *corrupt_zips,
        )
    ]
    assert rows_of(
        archive_unpack(spark, write_tables(tmp_path, zip_archives=archives), out_dir)
    ) == [
        (1, "ok", 6, ["a_BODY", "b_BODY"], 2, hashlib.sha256(b"AB").hexdigest()),
        (2, "no_body", 1, [], 0, None),
        (3, "ok", 1, ["BODY"], 0, hashlib.sha256(b"").hexdigest()),
        *[
            (archive_id, "bad_zip", None, None, None, None)
            for archive_id in range(4, 9)
        ],
    ]
    bodies_df = read_latest(spark, out_dir, "bodies")
    assert rows_of(bodies_df, "member_name", "content") == [
        ("BODY", b""),
        ("a_BODY", b"A"),
        ("b_BODY", b"B"),
    ]
    assert rows_of(read_latest(spark, out_dir, "bad_archives"), "archive_id") == [
        (n,) for n in range(4, 9)
    ]


def test_parses_each_body_using_its_own_header(spark, tmp_path, out_dir):
    lines = [
        "1,2.5,-3,4",
        "1,2.5,-3,4",
        ",nan,,",
        "",
        "1,2,3",
        "1,2,3,4,5",
        "1.5,2,3,4",
        f"{2**63},2,3,4",
        "1,#ERR,3,4",
    ]
    lines += ["1, 2,3,4", "1,NaN,3,4", "1,2,3,4d", "-7,.5,1e1,+2."]
    archive = make_zip(
        (
            FLASH_BODY,
            "flash_time,latitude,longitude,radiance\n" + "\n".join(lines) + "\n",
        ),
        (
            GROUP_BODY,
            b"group_longitude,group_latitude,group_time,time_quality\r\n1,2,3,\xff\r\n4,5,\xff,6",
        ),
        ("LI-2-LFL--BODY_untimed.nc", "Time,latitude,longitude\n1,2,3\n"),
        ("LI-2-LFL--BODY_header.nc", "time,latitude,longitude"),
        ("LI-2-LFL--BODY_empty.nc", ""),
        ("LI-2-LEF--BODY_1.nc", "epoch_time,latitude,longitude\n1,2,3\n"),
    )
    result_df = archive_body_read(
        spark, write_tables(tmp_path, zip_archives=[{"zip_bytes": archive}]), out_dir
    )
    assert [row[2:] for row in rows_of(result_df)] == [
        (1, "l2lfl", 1, 2.5, -3.0, 4.0),
        (2, "l2lfl", 1, 2.5, -3.0, 4.0),
        (3, "l2lfl", None, None, None, None),
        (13, "l2lfl", -7, 0.5, 10.0, 2.0),
        (1, "l2lgr", 3, 2.0, 1.0, None),
    ]
    quarantined = rows_of(
        read_latest(spark, out_dir, "malformed_lines"), "member_name", "line_no"
    )
    assert quarantined == [
        *[(FLASH_BODY, line_no) for line_no in range(4, 13)],
        (GROUP_BODY, 2),
    ]


def test_corrects_only_latest_valid_version_of_each_file(spark, tmp_path, small_lookup):
    def make_archive_row(name: str, radiance: int, hours_later: int = 0) -> dict:
        text = (
            "time,latitude,longitude,radiance\n"
            + f"{ns('2024-03-25', 50)},0,0,{radiance}\n" * 2
        )
        return {
            "zip_bytes": make_zip((name, text)),
            "landed_at": NOON + timedelta(hours=hours_later),
        }

    archives = [
        make_archive_row(FLASH_BODY, 1, 1),
        make_archive_row(FLASH_BODY, 2, 1),
        make_archive_row(FLASH_BODY, 3),
        make_archive_row(GROUP_BODY, 4),
    ]
    archives.append(make_archive_row(FLASH_BODY, 5, 2) | {"zip_bytes": b"PK"})
    result_df = archive_to_corrected(
        spark, write_tables(tmp_path, zip_archives=archives), lookup=small_lookup
    )
    assert rows_of(result_df) == [
        (
            f"{name[:9]}20240324_corrected",
            name,
            line_no,
            ns("2024-03-25", -70),
            0.25,
            -0.5,
            radiance,
        )
        for name, radiance in ((FLASH_BODY, 2.0), (GROUP_BODY, 4.0))
        for line_no in (1, 2)
    ]


def test_events_are_timestamped_corrected_and_saved_by_hour(
    spark, tmp_path, out_dir, small_lookup
):
    lines = [
        f"{sector},{ns(NOON)},{offset},0,0"
        for sector, offset in (("east", 5), ("", 10**9), ("up", 5), ("west", ""))
    ]
    body = "LI-2-LEF--BODY_1.nc", "\n".join(
        ["sector,epoch_time,time_offset,latitude,longitude", *lines]
    )
    data_dir = write_tables(
        tmp_path,
        zip_archives=[{"zip_bytes": make_zip(body, (FLASH_BODY, body[1]))}] * 2,
    )
    assert rows_of(
        archive_events_to_corrected(spark, data_dir, out_dir, small_lookup)
    ) == [
        (
            "LI-2-LEF-2024032511_corrected",
            body[0],
            1,
            "east",
            ns(NOON, -120) + 5,
            0.25,
            -0.5,
            None,
        ),
        (
            "LI-2-LEF-2024032512_corrected",
            body[0],
            2,
            None,
            ns(NOON, 880),
            0.25,
            -0.5,
            None,
        ),
    ]
    assert rows_of(read_latest(spark, out_dir, "malformed_lines"), "line_no") == [(3,)]


def test_sample_bodies_match_reference_parser(spark, sample_dir):
    expected = []
    for archive in pq.read_table(f"{sample_dir}/zip_archives.parquet").to_pylist():
        for name, content in (
            reference_unzip_bodies(archive["zip_bytes"]) or {}
        ).items():
            header, *lines = [line.split(",") for line in content.decode().splitlines()]
            columns = [
                next((c for c in header if keyword in c), None)
                for keyword in ("time", "latitude", "longitude")
            ]
            if None in columns or not (
                product_match := re.search("LI-2-(LFL|LGR)-", name)
            ):
                continue
            for line_no, line in enumerate(lines, start=1):
                try:
                    fields = [
                        dict(zip(header, line, strict=True)).get(c, "")
                        for c in (*columns, "radiance")
                    ]
                    values = [
                        None if f in ("", "nan") else cast(f)
                        for f, cast in zip(fields, (int, float, float, float))
                    ]
                except ValueError:
                    continue
                expected.append(
                    (
                        archive["archive_id"],
                        name,
                        line_no,
                        f"l2{product_match[1].lower()}",
                        *values,
                    )
                )
    assert rows_of(archive_body_read(spark, sample_dir)) == sorted(expected)
