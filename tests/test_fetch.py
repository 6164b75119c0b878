"""Tests for catalogue reconciliation, downloads and incremental fetches. Keys and tokens are dummy values."""

import io
import json
from datetime import timedelta
from email.message import Message
from fnmatch import fnmatchcase
from pathlib import Path
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark.errors import PySparkException

from fulmen.operators import catalog
from fulmen.plans.ingest.catalog import (
    catalog_missing,
    product_name_fields,
    skip_rule_audit,
)
from fulmen.plans.ingest.fetch import incremental_fetch, remote_product_transfer
from fulmen.sources.archives import read_archive_folder
from fulmen.sources.files import SharedFolder, escape_file_name
from fulmen.sources.remote import Connection, AuthenticationError, RemoteService
from fulmen.sources.store import read_latest
from tests.samples import (
    NOON,
    make_body_name,
    frame,
    product_name,
    rows_of,
    table,
    write_tables,
    make_zip,
)

PRODUCT_NAME = product_name()


def listing(counter: int, **more) -> dict:
    start = NOON + timedelta(minutes=10 * counter)
    times = {"start_time": start, "end_time": start + timedelta(minutes=10)}
    return {"product_name": product_name(start, counter), **times, **more}


def test_parses_product_names_and_flags_malformed_names(spark, tmp_path):
    expected_by_name = {
        f"some--/folder/{PRODUCT_NAME}": ("ok", "SAT+LI-2-LFL--", "20240325", "0073"),
        "a---" + "1" * 14 + "2" * 20 + "_0001_0000": ("ok", "a--", "22222222", "0001"),
        "a--20240325120000_0001_0000": ("few_stamps", None, None, None),
        f"{PRODUCT_NAME}/": ("few_stamps", None, None, None),
        f"{PRODUCT_NAME} ": ("no_counter", None, None, None),
        f"{PRODUCT_NAME}\n": ("no_counter", None, None, None),
        PRODUCT_NAME.replace("--", "-"): ("no_prefix", None, None, None),
    }
    data_dir = write_tables(
        tmp_path,
        remote_products=[
            {"product_name": name} for name in [*expected_by_name, *expected_by_name]
        ],
    )
    assert {
        row[0]: row[2:] for row in rows_of(product_name_fields(spark, data_dir))
    } == expected_by_name
    with pytest.raises(PySparkException, match="Malformed product name"):
        product_name_fields(spark, data_dir, strict=True)


def test_local_file_matching_is_equivalent_to_glob_pattern(spark):
    suffixes = [
        "202403250073_0001.nc",
        "9920240325990073_ä😀\n_.nc",
        "20240325_20240325_0073_0001.nc",
        "2024032_0073_0001.nc",
    ]
    suffixes += [
        "20240325_0073_001.nc",
        "20240325_0073_0001.NC",
        "20240325_0073_0001.nc\n",
        "20240325_0074_0001.nc",
    ]
    names = [f"P--{suffix}" for suffix in suffixes] + [
        f"xP--{suffixes[0]}",
        f"p--{suffixes[0]}",
        f"P---{suffixes[0]}",
        "20240325P--0073_0001.nc",
    ]
    files_df = table(
        spark,
        "local_files",
        [{"file_name": name, "size_kb": 2**bit} for bit, name in enumerate(names)],
    )
    local_cycles_df = catalog.held_cycles(
        catalog.index_local_files(files_df),
        frame(spark, "date_text string", [("20240325",)]),
    )
    local_cycles_df = local_cycles_df.filter("prefix = 'P--' AND counter = '0073'")
    matching_sizes = [
        2**bit
        for bit, name in enumerate(names)
        if fnmatchcase(name, "P--*20240325*0073_????.nc")
    ]
    assert rows_of(local_cycles_df, "n_files", "local_kb") == [(4, sum(matching_sizes))]


def test_catalog_missing_sorts_oldest_first_and_quarantines_malformed_names(
    spark, tmp_path, out_dir
):
    listings = [
        listing(3),
        listing(1, start_time=None),
        listing(2),
        listing(2),
        listing(4),
        listing(5, collection_code="?"),
    ]
    files = [{"file_name": make_body_name(listing(4)["product_name"])}]
    data_dir = write_tables(
        tmp_path,
        remote_products=[*listings, {"product_name": "junk"}],
        local_files=files,
    )
    actual = rows_of(
        catalog_missing(spark, data_dir, out_dir), "fetch_no", "product_name"
    )
    assert actual == [
        (fetch_no, listing(counter)["product_name"])
        for fetch_no, counter in enumerate((2, 3, 1), start=1)
    ]
    assert rows_of(read_latest(spark, out_dir, "rejected_names")) == [
        ("junk", "few_stamps")
    ]


def test_skip_rule_audit_flags_wrong_day_and_outdated_matches(spark, tmp_path):
    next_day = NOON + timedelta(days=1)
    local_product = product_name(NOON, created=next_day)
    expected_verdicts = {
        local_product: "sound",
        product_name(next_day): "wrong_day",
        product_name(NOON, created=next_day + timedelta(1)): "outdated",
    }
    listings = [{"product_name": name} for name in expected_verdicts]
    data_dir = write_tables(
        tmp_path,
        remote_products=listings,
        local_files=[{"file_name": make_body_name(local_product)}],
    )
    assert (
        dict(rows_of(skip_rule_audit(spark, data_dir), "product_name", "verdict"))
        == expected_verdicts
    )


def test_incremental_fetch_reports_every_product_and_deduplicates_files(
    spark, tmp_path, out_dir
):
    names = [listing(counter)["product_name"] for counter in range(5)]

    def make_archive_row(name: str, *chunks: int) -> dict:
        members = [
            ("manifest.xml", ""),
            *[(make_body_name(name, chunk), "data") for chunk in chunks],
        ]
        return {"zip_path": f"/landing/{name}.zip", "zip_bytes": make_zip(*members)}

    archives = [
        make_archive_row(names[0], 9),
        make_archive_row(names[2], 1),
        make_archive_row(names[2]) | {"zip_bytes": b""},
        make_archive_row(names[3], 1, 2),
        make_archive_row(names[4]),
    ]
    data_dir = write_tables(
        tmp_path,
        remote_products=[*map(listing, range(5)), listing(3), {"product_name": "junk"}],
        local_files=[{"file_name": make_body_name(names[0])}],
        zip_archives=archives,
    )
    expected = [
        ("skipped", 0),
        ("unavailable", 0),
        ("bad_zip", 0),
        ("fetched", 2),
        ("fetched", 0),
        ("rejected", 0),
    ]
    assert [
        row[1:] for row in rows_of(incremental_fetch(spark, data_dir, out_dir))
    ] == expected

    rerun_df = incremental_fetch(
        spark, data_dir, out_dir, "l2lfl", "202403251230..202403251250"
    )
    assert rows_of(rerun_df) == [(names[3], "skipped", 0), (names[4], "fetched", 0)]
    expected_files = [(make_body_name(names[3], chunk),) for chunk in (1, 2)]
    assert (
        rows_of(spark.read.parquet(f"{out_dir}/files"), "member_name") == expected_files
    )
    inventory_df = spark.read.parquet(f"{out_dir}/inventory")
    assert rows_of(inventory_df, "file_name") == [
        (make_body_name(names[0]),),
        *expected_files,
    ]
    assert len(set(rows_of(inventory_df, "file_id"))) == 3


def test_download_continues_after_failure_and_resumes(spark, tmp_path, out_dir):
    mirror_dir = tmp_path / "mirror"
    (mirror_dir / "C:1").mkdir(parents=True)
    (mirror_dir / "token").write_text('{"access_token": "made-up"}')
    for counter in (0, 2):
        (mirror_dir / "C:1" / listing(counter)["product_name"]).write_bytes(b"content")
    service = RemoteService(
        f"{mirror_dir.as_uri()}/token",
        f"{mirror_dir.as_uri()}/{{collection}}/{{product}}",
        "key",
        "secret",
    )
    files = [{"file_name": make_body_name(listing(0)["product_name"])}]
    data_dir = write_tables(
        tmp_path, remote_products=[*map(listing, range(3))], local_files=files
    )

    def run_transfer() -> list[tuple]:
        return [
            row[1:3]
            for row in rows_of(
                remote_product_transfer(spark, data_dir, service, out_dir)
            )
        ]

    assert run_transfer() == [("failed", None), ("downloaded", 7)]
    assert run_transfer() == [("failed", None), ("present", 7)]
    assert [path.name for path in Path(out_dir, "landing").iterdir()] == [
        f"{listing(2)['product_name']}.zip"
    ]


def test_fetches_product_whose_name_exceeds_file_name_limit(spark, tmp_path, out_dir):
    name = "ä b" * 100 + PRODUCT_NAME
    (tmp_path / "token").write_text('{"access_token": "made-up"}')
    (tmp_path / "archive").write_bytes(make_zip((make_body_name(PRODUCT_NAME), "data")))
    service = RemoteService(
        f"{tmp_path.as_uri()}/token", f"{tmp_path.as_uri()}/archive", "key", "secret"
    )
    data_dir = write_tables(
        tmp_path, remote_products=[{"product_name": name}], local_files=[]
    )
    assert rows_of(
        remote_product_transfer(spark, data_dir, service, out_dir), "status"
    ) == [("downloaded",)]
    archives_df = read_archive_folder(spark, f"{out_dir}/landing")
    assert rows_of(incremental_fetch(spark, data_dir, out_dir, landed=archives_df)) == [
        (name, "fetched", 1)
    ]


def make_mock_connection(
    landing_dir: Path, *responses: int | tuple[bytes, int], token_status: int = 200
) -> tuple[Connection, list]:
    """Mock a connection whose product requests get the given HTTP error codes or (body, Content-Length) in order."""
    response_queue, auth_headers = list(responses), []

    class MockRemoteService(RemoteService):
        def send(self, request):
            response = token_status if request.data else response_queue.pop(0)
            if response == 200:
                return io.BytesIO(
                    json.dumps({"access_token": f"t{len(auth_headers)}"}).encode()
                )
            auth_headers.append(request.get_header("Authorization"))
            if isinstance(response, int):
                raise HTTPError(request.full_url, response, "", Message(), None)
            return addinfourl(
                io.BytesIO(response[0]),
                {"Content-Length": response[1]},
                request.full_url,
            )

    service = MockRemoteService(
        "https://service.invalid/token",
        "https://service.invalid/{product}",
        "key",
        "secret",
        backoff_seconds=0,
    )
    return Connection(service, SharedFolder(str(landing_dir))), auth_headers


def test_refreshes_expired_token_and_retries_server_error(tmp_path):
    connection, auth_headers = make_mock_connection(tmp_path, 401, 503, (b"abc", 3))
    assert connection.fetch("c", "p") == {
        "status": "downloaded",
        "size_bytes": 3,
        "attempts": 3,
    }
    assert auth_headers == ["Bearer t0", "Bearer t1", "Bearer t1"]
    assert "secret" not in repr(connection)


def test_truncated_download_leaves_no_file_and_404_is_not_retried(tmp_path):
    connection, _ = make_mock_connection(tmp_path, *[(b"a", 3)] * 3, 404)
    assert connection.fetch("c", "p")["status"] == "failed"
    assert connection.fetch("c", "q") == {
        "status": "failed",
        "attempts": 1,
        "error": "HTTP 404",
    }
    assert list(tmp_path.iterdir()) == []


def test_invalid_credentials_raise_authentication_error(tmp_path):
    connection, _ = make_mock_connection(tmp_path, token_status=401)
    with pytest.raises(AuthenticationError):
        connection.fetch("c", "p")


def test_escape_file_name_prevents_path_traversal():
    assert escape_file_name("../../etc/x") == "%2E.%2F..%2Fetc%2Fx"
    assert escape_file_name(PRODUCT_NAME) == PRODUCT_NAME
