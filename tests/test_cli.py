"""End-to-end CLI tests, from fetching to plotting. The service key, secret and token are dummy values."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from fulmen.cli import CREDENTIALS, main
from fulmen.sources.netcdf import get_latest_export_path
from fulmen.sources.netcdf_format import Variable, encode
from fulmen.sources.store import read_latest
from tests.samples import (
    NOON,
    SMALL_LUT,
    make_body_name,
    flash,
    write_landing_file,
    ns,
    product_name,
    rows_of,
    write_tables,
    make_zip,
)


@pytest.fixture
def folders(spark, tmp_path, out_dir):
    listing = {
        "product_name": product_name(),
        "start_time": NOON,
        "end_time": NOON + timedelta(minutes=10),
    }
    flashes = [flash(ns(NOON)), flash(ns(NOON, 5), 40.0)]
    data_dir = write_tables(
        tmp_path / "data",
        raw_flashes=flashes,
        lut_native=SMALL_LUT,
        remote_products=[listing],
        local_files=[],
    )
    return ["--data-dir", data_dir, "--out-dir", out_dir]


def test_correct_save_show_and_draw(folders, out_dir, capsys):
    assert main(["run", "lut_grid_build", *folders]) == 0
    assert (
        main(
            [
                "correct",
                "l2lfl",
                "20240325",
                "--netcdf",
                "--lookup-dir",
                out_dir,
                *folders,
            ]
        )
        == 0
    )
    assert list(Path(out_dir).glob("netcdf/*/LI-2-LFL-20240325_corrected.nc.0.gz"))

    saved_path = f"{out_dir}/l2lfl/saved_name=LI-2-LFL-20240325_corrected"
    assert main(["show", saved_path, "--box", "20", "-20", "-20", "20"]) == 0
    assert "1 observations from 2024-03-25 11:59:59.880000" in capsys.readouterr().out
    for kind, name in (("hours", "hour_map"), ("counts", "accumulation_map")):
        assert main(["draw", kind, saved_path, "--out-dir", out_dir]) == 0
        assert list(Path(out_dir, name).glob("*/0_0.png"))


def test_load_correct_and_export_netcdf(spark, tmp_path, out_dir, capsys):
    files = {
        "table_Mar_v1.nc": {
            "lon": 0.0,
            "lat": 0.0,
            "new_lon_ice": 0.5,
            "new_lat_ice": 0.75,
            "temporal_shift": 120.0,
        },
        make_body_name(product_name()): {
            "flash_time": ns("2024-03-15 12:00"),
            "latitude": 0.0,
            "longitude": 0.0,
            "flash_id": 7,
        },
    }
    data_dir_args = ["--data-dir", str(tmp_path / "data")]
    for table, (name, values) in zip(("lut_native", "raw_flashes"), files.items()):
        variables = {
            variable: Variable(("n",), np.array([value]), {})
            for variable, value in values.items()
        }
        (tmp_path / name).write_bytes(encode(variables, {}))
        for _ in range(2):
            assert main(["load", table, str(tmp_path / name), *data_dir_args]) == 0

    assert (
        main(
            [
                "correct",
                "l2lfl",
                "20240315",
                "--netcdf",
                "--out-dir",
                out_dir,
                *data_dir_args,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "show",
                f"{get_latest_export_path(spark, out_dir)}/LI-2-LFL-20240315_corrected.nc.0.gz",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert (
        "1 observations from 2024-03-15 11:59:59.880000" in stdout
        and "|0.75 " in stdout
    )

    assert main(["correct", "l2lfl", "20240316", *data_dir_args]) == 1
    assert "lacks Apr" in capsys.readouterr().err


def test_time_range_can_be_previewed_but_not_saved(folders, out_dir, capsys):
    command = ["correct", "l2lfl", "202403251155..202403251205", *folders]
    assert main(command) == 0
    assert "2 observations" in capsys.readouterr().out
    assert main([*command, "--save"]) == 1
    assert "whole day, hour or minute" in capsys.readouterr().err
    assert not Path(out_dir).exists()


def test_missing_input_error_includes_path(spark, capsys):
    assert (
        main(["show", "nowhere"])
        == main(["correct", "l2lfl", "--data-dir", "nowhere"])
        == 1
    )
    assert "nowhere/raw_flashes.parquet does not exist" in capsys.readouterr().err


def test_fetch_downloads_and_extracts_loadable_files(
    spark, folders, tmp_path, out_dir, monkeypatch
):
    (tmp_path / "token").write_text('{"access_token": "made-up"}')
    variables = dict.fromkeys(
        ("flash_time", "latitude", "longitude"), Variable(("n",), np.array([5]), {})
    )
    (tmp_path / product_name()).write_bytes(
        make_zip((make_body_name(product_name()), encode(variables, {})))
    )
    config_path = tmp_path / "service.toml"
    config_path.write_text(
        f'token_url = "{tmp_path.as_uri()}/token"\nproduct_url = "{tmp_path.as_uri()}/{{product}}"'
    )
    command = ["fetch", "l2lfl", "20240325", "--service", str(config_path), *folders]
    assert main(command) == 1

    for env_var in CREDENTIALS.values():
        monkeypatch.setenv(env_var, "made-up")
    assert main(command) == 0
    assert rows_of(read_latest(spark, out_dir, "fetch_report")) == [
        (product_name(), "fetched", 1)
    ]
    assert (
        main(["load", "raw_flashes", out_dir, "--fetched", "--data-dir", str(tmp_path)])
        == 0
    )
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/raw_flashes.parquet"), "flash_time", "latitude"
    ) == [(5, 5.0)]


def test_index_then_correct_and_unpack_period(folders, tmp_path, capsys):
    write_landing_file(tmp_path / "raw", "raw_flashes", [flash(ns(NOON))] * 3)
    assert (
        main(["index", *folders[:2]]) == 1
        and main(["index", "--data-dir", f"{tmp_path}/raw"]) == 0
    )
    assert (
        main(
            [
                "correct",
                "l2lfl",
                "202403251159",
                "--indexed",
                f"{tmp_path}/raw",
                *folders,
            ]
        )
        == 0
    )
    assert "3 observations" in capsys.readouterr().out

    (tmp_path / f"{product_name()}.zip").write_bytes(
        make_zip((make_body_name(product_name()), "x"))
    )
    assert main(["unpack", str(tmp_path), "l2lfl", "20240325", *folders]) == 0
    assert "1 data files unpacked" in capsys.readouterr().out
