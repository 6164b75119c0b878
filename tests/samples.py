"""Builders for small input tables. All names, archives and measurements here are synthetic test data."""

import io
import math
import re
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fulmen.sources.schemas import FILTER_COLUMNS, TABLE_SCHEMAS, to_ddl, sector_list

NAN = math.nan
NOON = datetime(2024, 3, 25, 12)
REGISTRY = [
    {"product": "l2lfl", "collection_code": "C:1", "name_pattern": "LI-2-LFL-"},
    {"product": "l2lgr", "collection_code": "C:2", "name_pattern": "LI-2-LGR-"},
    {"product": "l2lef", "collection_code": "C:3", "name_pattern": "LI-2-LEF-"},
]
# Defaults for non-nullable columns; a table's first column defaults to the row number.
_DEFAULTS = {
    "file_id": 1,
    "cycle_id": 1,
    "chunk_no": 0,
    "group_no": 1,
    "sector": "east",
    "central_pixel_detector_row": 1,
    "central_pixel_detector_column": 1,
    "saved_file": "LI-2-LFL-20240325_corrected.nc",
    "collection_code": "C:1",
    "folder": "/raw",
    "in_dir": "/raw",
    "size_kb": 1,
    "zip_path": "/landing/archive.zip",
    "save_output": False,
    **dict.fromkeys(("received_at", "published_at", "landed_at", "submitted_at"), NOON),
    **dict.fromkeys(FILTER_COLUMNS.values(), 0),
}


def ns(timestamp: datetime | str, offset_ms: float = 0) -> int:
    timestamp = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1) * 1000 + int(
        offset_ms * 1_000_000
    )


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    first_column = next(iter(TABLE_SCHEMAS[name]))
    filled_rows = [
        {**_DEFAULTS, first_column: row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        filled_rows, to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[name])))
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), to_ddl(TABLE_SCHEMAS[name])
    )


def frame(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in ({"product_registry": REGISTRY} | tables).items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_landing_file(landing_dir: Path, name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table directory used as a streaming source."""
    table_dir = landing_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = [tuple(row) for row in result.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Return the modification time of every file under `folder`, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def count_parquet_scans(plans: list[str], column: str = "") -> int:
    """Count the Parquet scans in the query plans, optionally only those that read `column`."""
    return sum(
        len(re.findall(rf"ReadSchema: struct<.*{column}", plan)) for plan in plans
    )


def make_lut_pixel(
    src_id: int,
    lat: float,
    lon: float,
    dlat=0.25,
    dlon=-0.5,
    dtime_ms=120.0,
    months=range(1, 13),
) -> list[dict]:
    """Build the monthly lookup table rows for one pixel; `dtime_ms` may be a function of the month."""
    return [
        {
            "src_id": src_id,
            "month_no": month,
            "lat": lat,
            "lon": lon,
            "new_lat_ice": lat + dlat,
            "new_lon_ice": lon + dlon,
            "temporal_shift": dtime_ms(month) if callable(dtime_ms) else dtime_ms,
        }
        for month in months
    ]


# A valid pixel, one with no position shift, one with no travel time, and an off-disk pixel with NaN coordinates.
SMALL_LUT = [
    *make_lut_pixel(1, 0.0, 0.0),
    *make_lut_pixel(2, 10.0, 10.0, dlat=NAN, dlon=NAN),
    *make_lut_pixel(3, 20.0, 20.0, dtime_ms=NAN),
    *make_lut_pixel(4, NAN, NAN, dtime_ms=NAN),
]


def flash(
    time_ns: int | None,
    latitude: float | None = 0.0,
    longitude: float | None = 0.0,
    **more,
) -> dict:
    """Build a row for `raw_flashes`, `raw_groups` or `saved_flashes`."""
    time_columns = dict.fromkeys(("flash_time", "group_time", "time_ns"), time_ns)
    return {
        **time_columns,
        "latitude": latitude,
        "longitude": longitude,
        "radiance": 1.0,
        **more,
    }


def make_sector_lists(sector: str, **lists: list | None) -> dict:
    return {sector_list(variable, sector): values for variable, values in lists.items()}


def product_name(
    start: datetime = NOON,
    counter: int = 73,
    created: datetime | None = None,
    kind: str = "LFL",
) -> str:
    timestamps = (
        created or start + timedelta(minutes=11),
        start,
        start + timedelta(minutes=10),
    )
    return (
        f"SAT+LI-2-{kind}--FD--PACK_"
        + "".join(f"{ts:%Y%m%d%H%M%S}_" for ts in timestamps)
        + f"{counter:04}_0000"
    )


def make_body_name(product: str, chunk_no: int = 1) -> str:
    return product.replace("PACK", "BODY").removesuffix("0000") + f"{chunk_no:04}.nc"


def make_zip(*members: tuple[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()
