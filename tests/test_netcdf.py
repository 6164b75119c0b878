import gzip
import struct
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import element_at, expr, format_string, lit

from fulmen.definitions import load_sql_definition
from fulmen.functions.months import MONTH_NAMES
from fulmen.functions.numbers import replace_nans_with_nulls
from fulmen.plans.ingest.native import load_netcdf_files
from fulmen.plans.quality.deliveries import event_sector_assembly
from fulmen.plans.store.maintenance import netcdf_read_write
from fulmen.sources.netcdf import (
    decode_lookup_files,
    get_latest_export_path,
    list_files,
    read_netcdf,
    write_netcdf,
)
from fulmen.sources.netcdf_format import Variable, decode, encode
from fulmen.sources.tables import read_observations, read_table
from tests.comparison import assert_same_rows, load_into_duckdb
from tests.samples import (
    NAN,
    NOON,
    make_body_name,
    frame,
    ns,
    product_name,
    rows_of,
    make_sector_lists,
)

# The example from the NetCDF format specification, `short vx(dim) = 3, 1, 4, 1, 5`, as CDF-1 and CDF-5.
VALUES = struct.pack(">5h", 3, 1, 4, 1, 5) + bytes(2)
EXAMPLE_V1 = struct.pack(
    ">4s4i4s6i4s7i",
    b"CDF\1",
    0,
    10,
    1,
    3,
    b"dim",
    5,
    0,
    0,
    11,
    1,
    2,
    b"vx",
    1,
    0,
    0,
    0,
    3,
    12,
    80,
)
EXAMPLE_V5 = struct.pack(
    ">4sqiqq4sqiqiqq4sqqiqiqq",
    b"CDF\5",
    0,
    10,
    1,
    3,
    b"dim",
    5,
    0,
    0,
    11,
    1,
    2,
    b"vx",
    1,
    0,
    0,
    0,
    3,
    12,
    128,
)


@pytest.mark.parametrize("header", [EXAMPLE_V1, EXAMPLE_V5])
def test_decodes_spec_example(header):
    assert decode(header + VALUES)["vx"].values.tolist() == [3, 1, 4, 1, 5]


def test_encodes_spec_example_byte_for_byte():
    assert (
        encode({"vx": Variable(("dim",), np.array([3, 1, 4, 1, 5], "i2"), {})}, {})
        == EXAMPLE_V5 + VALUES
    )


def test_decodes_interleaved_record_variables():
    header = struct.pack(">4s4i4s5i", b"CDF\1", 2, 10, 1, 1, b"t", 0, 0, 0, 11, 2)
    short_var, int_var = (
        struct.pack(">i4s7i", 1, name, 1, 0, 0, 0, nc_type, 4, offset)
        for name, nc_type, offset in ((b"a", 3, 116), (b"b", 4, 120))
    )
    variables = decode(
        header + short_var + int_var + struct.pack(">h2xih2xi", 1, 10, 2, 20)
    )
    assert [variables[name].values.tolist() for name in "ab"] == [[1, 2], [10, 20]]


@pytest.mark.parametrize("content", [b"", b"time,latitude", EXAMPLE_V5[:40]])
def test_decode_rejects_invalid_content(content):
    with pytest.raises(ValueError):
        decode(content)


def test_observations_round_trip(spark, out_dir):
    schema = (
        "time_ns long, latitude double, sector string, n int, received_at timestamp_ntz"
    )
    rows = [
        (ns(NOON) + 3, 1.5, "öst", None, NOON),
        (ns(NOON) + 1, None, None, 7, None),
        (-1, -999.0, "west", 0, NOON),
    ]
    input_df = frame(
        spark,
        f"name string, {schema}",
        [("day.nc", *row) for row in rows] + [("../x.nc", *rows[1])],
    )
    written_files = rows_of(
        write_netcdf(input_df, out_dir, "name", rows_per_file=2), "file_name", "n_obs"
    )
    assert written_files == [
        ("%2E.%2Fx.nc.0.gz", 1),
        ("day.nc.0.gz", 2),
        ("day.nc.1.gz", 1),
    ]

    result_df = read_netcdf(
        spark, f"{get_latest_export_path(spark, out_dir)}/day*", schema
    )
    assert rows_of(result_df.drop("file_name", "position")) == sorted(rows)
    time_var = decode(
        gzip.decompress(next(Path(out_dir).glob("netcdf/*/day.nc.0.gz")).read_bytes())
    )["time"]
    assert time_var.dimensions == ("time",) and time_var.values.tolist() == [
        -1,
        ns(NOON) + 1,
    ]


def test_large_day_is_split_into_multiple_files(spark, out_dir):
    day_df = spark.range(1_000_001).selectExpr("'day' AS name", "id AS time_ns")
    assert write_netcdf(day_df, out_dir, "name").count() == 3
    result = (
        read_netcdf(spark, get_latest_export_path(spark, out_dir), "time_ns long")
        .select("time_ns")
        .toArrow()
    )
    assert np.array_equal(np.sort(result["time_ns"]), np.arange(1_000_001))


def test_smaller_export_contains_no_stale_rows(spark, out_dir):
    for n_rows in (5, 2):
        write_netcdf(
            spark.range(n_rows).selectExpr("'day' AS name", "id AS time_ns"),
            out_dir,
            "name",
            rows_per_file=2,
        )
    assert rows_of(
        read_netcdf(spark, get_latest_export_path(spark, out_dir), "time_ns long"),
        "time_ns",
    ) == [(0,), (1,)]


def test_read_unpacks_packed_variables(spark, tmp_path):
    packing_attrs = {
        "scale_factor": 0.25,
        "add_offset": 1.0,
        "_FillValue": np.int16(-32767),
    }
    variables = {
        "flash_time": Variable(
            ("n",),
            np.array([1.5, NAN]),
            {"units": "seconds since 2000-01-01 00:00:00.0"},
        ),
        "flash_latitude": Variable(("n",), np.array([4, -32767], "i2"), packing_attrs),
        "temperature": Variable(("frames",), np.array([280.0, 281.0, 282.0]), {}),
    }
    (tmp_path / "flashes.nc").write_bytes(encode(variables, {}))
    result_df = read_netcdf(
        spark,
        str(tmp_path),
        "time_ns long, latitude double, temperature double, radiance double",
    )
    assert rows_of(result_df) == [
        (None, None, None, None, "flashes.nc", 1),
        (ns("2000-01-01", 1500), 2.0, None, None, "flashes.nc", 0),
    ]


def test_event_file_load_is_chunked_and_idempotent(spark, tmp_path):
    def make_sector_variables(
        sector: str, n_events: int, n_latitudes: int
    ) -> dict[str, Variable]:
        return make_sector_lists(
            sector,
            epoch_time=Variable(
                (sector,), np.full(n_events, 12), {"units": "hours since 2024-03-25"}
            ),
            time_offset=Variable(
                (sector,), np.arange(n_events) / 4, {"units": "seconds"}
            ),
            latitude=Variable((f"{sector}_located",), np.ones(n_latitudes, "f4"), {}),
        )

    input_dir = tmp_path / "files"
    data_dir = str(tmp_path / "data")
    input_dir.mkdir()
    (input_dir / make_body_name(product_name(kind="LEF"))).write_bytes(
        encode(
            make_sector_variables("west", 2500, 2500)
            | make_sector_variables("east", 2, 3),
            {},
        )
    )
    (input_dir / make_body_name(product_name(kind="LGR"))).write_bytes(
        b"made up: another product's file is never opened"
    )
    for _ in range(2):
        load_netcdf_files(
            list_files(spark, str(input_dir)), data_dir, "raw_event_chunks"
        )
    assert rows_of(
        event_sector_assembly(spark, data_dir),
        "sector",
        "chunk_no",
        "time_ns",
        "latitude",
    ) == [
        *[("east", 0, ns(NOON, 250 * event), None) for event in range(2)],
        *[("west", event // 1000, ns(NOON, 250 * event), 1.0) for event in range(2500)],
    ]


def test_decodes_monthly_files_into_lookup_table(spark, tmp_path):
    names = ("lon", "lat", "new_lon_ice", "new_lat_ice", "temporal_shift")
    variables = {
        name: Variable(("y", "x"), np.array([[NAN, 1], [2, 3]], "f4"), {})
        for name in names
    }
    for month in ("Feb", "Dec"):
        (tmp_path / f"table_{month}_v1.nc").write_bytes(encode(variables, {}))
    expected = [
        (pixel, month, *[pixel or None] * 5) for pixel in range(4) for month in (2, 12)
    ]
    assert (
        rows_of(
            replace_nans_with_nulls(
                decode_lookup_files(list_files(spark, str(tmp_path)))
            )
        )
        == expected
    )


def test_read_write_job_unions_corrected_native_files_with_saved_flashes(
    spark, sample_dir, tmp_path
):
    def export_to_netcdf(
        df: DataFrame, name_col: Column, export_dir: Path
    ) -> DataFrame:
        write_netcdf(df.withColumn("name", name_col), str(export_dir), "name")
        return list_files(spark, get_latest_export_path(spark, str(export_dir)))

    flashes_df = read_observations(spark, sample_dir, "raw_flashes")
    product_files = export_to_netcdf(
        flashes_df, expr("string(date(received_at)) || '.nc'"), tmp_path / "products"
    )
    # Lookup files derive pixel IDs from row position, so write each month as a single file sorted by ID.
    pixels_df = read_table(spark, sample_dir, "lut_native").withColumnRenamed(
        "src_id", "time_ns"
    )
    file_name_col = format_string(
        "table_%s.nc", element_at(lit(list(MONTH_NAMES)), pixels_df.month_no)
    )
    lookup_files = export_to_netcdf(pixels_df, file_name_col, tmp_path / "months")

    expected_sql = f"""
        WITH observed AS (SELECT *, flash_time AS time_ns, 86400000000000 AS unit_ns FROM raw_flashes),
        {load_sql_definition("corrected_rows")}
        {load_sql_definition("netcdf_read_write")}
        UNION ALL
        SELECT flash_id, name_pattern || strftime(unit_start, '%Y%m%d') || '_corrected.nc', time_ns, latitude,
               longitude, nullif(radiance, 'NaN'), flash_duration, flash_footprint, number_of_groups, number_of_events
        FROM corrected JOIN product_registry ON product = 'l2lfl'
    """
    result_df = netcdf_read_write(
        spark, sample_dir, product_files=product_files, lookup_files=lookup_files
    )
    assert_same_rows(
        result_df.toArrow(),
        load_into_duckdb(sample_dir).sql(expected_sql).to_arrow_table(),
    )
