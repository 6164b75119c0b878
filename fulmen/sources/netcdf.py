"""Exchanging observations and look-up tables with other tools as netCDF files, one task per file."""

import gzip
import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fulmen.functions.months import MONTH_NAMES
from fulmen.functions.names import base_name
from fulmen.functions.numbers import floor_div
from fulmen.operators.events import EVENTS_PER_CHUNK
from fulmen.operators.lut import VALUE_COLUMNS
from fulmen.operators.ordering import with_row_number
from fulmen.sources.files import SharedFolder, escape_file_name
from fulmen.sources.netcdf_format import Variable, decode, encode
from fulmen.sources.schemas import EVENT_VARIABLES, SECTORS, to_ddl, sector_list
from fulmen.sources.store import write_table
from fulmen.sources.tables import COLUMNS_BY_ROLE, find_column_containing
from fulmen.sources.workspace import (
    find_latest_version,
    mark_complete,
    new_version_path,
)

# Each file is encoded or decoded by a single task, so a day of a few million flashes should span several files.
ROWS_PER_FILE = 500_000
COMPRESSION_LEVEL = 4

_UNITS = {
    "time": "nanoseconds since 1970-01-01 00:00:00",
    "latitude": "degrees_north",
    "longitude": "degrees_east",
}
_TIME_UNIT_TO_NS = {
    "nanoseconds": 1,
    "microseconds": 10**3,
    "milliseconds": 10**6,
    "seconds": 10**9,
    "minutes": 60 * 10**9,
    "hours": 3_600 * 10**9,
    "days": 86_400 * 10**9,
}
_NANOSECOND_COLUMNS = ("time_ns", "epoch_time", "time_offset")
_ROWS_PER_BATCH = 250_000


def write_netcdf(
    observations: DataFrame, folder: str, key: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Export observations as a new version of `<folder>/netcdf`, and list its files in the table `netcdf_files`.

    The rows of each `key` value go, in time order and indexed by time, to `<value>.0.gz`, `<value>.1.gz` and so on.
    A version is a complete set, so no part of an earlier export can be mistaken for one of its own.
    """
    version_path = new_version_path(folder, "netcdf")
    numbered_df = with_row_number(observations, "_row", ["time_ns"], [key])
    parts_df = numbered_df.withColumn("_part", floor_div("_row - 1", rows_per_file))

    def write_part(group_key: tuple, table: pa.Table) -> pa.Table:
        data_set, part = (value.as_py() for value in group_key)
        name = escape_file_name(f"{data_set}.{part}.gz")
        columns = (
            table.sort_by("_row")
            .drop_columns([key, "_row", "_part"])
            .rename_columns({"time_ns": "time"})
        )
        variables = {
            column: _to_variable(column, columns[column])
            for column in ["time", *columns.column_names]
        }
        content = gzip.compress(
            encode(variables, {"title": data_set}), COMPRESSION_LEVEL, mtime=0
        )
        with SharedFolder(version_path).create(name) as file:
            file.write(content)
        return pa.table(
            {
                key: [data_set],
                "file_name": [name],
                "n_obs": [len(table)],
                "size_bytes": [len(content)],
            }
        )

    output_schema = f"{key} string, file_name string, n_obs bigint, size_bytes bigint"
    files_df = write_table(
        parts_df.groupBy(key, "_part").applyInArrow(write_part, output_schema),
        folder,
        "netcdf_files",
    )
    mark_complete(files_df.sparkSession, version_path)
    return files_df


def get_latest_export_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete `write_netcdf` export."""
    return find_latest_version(spark, folder, "netcdf")


def list_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Return the `file_name` and `content` of each file matching a path, a glob pattern or a list of either."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(base_name("path").alias("file_name"), "content")
    )


def read_netcdf(spark: SparkSession, path: str | list[str], schema: str) -> DataFrame:
    return decode_files(list_files(spark, path), schema)


def decode_files(files_df: DataFrame, schema: str) -> DataFrame:
    """Decode and flatten the variables in `schema` from each file's `content`, adding `file_name` and row `position`.

    `time_ns`, `latitude` and `longitude` come from the first variable whose name contains the matching keyword.
    Packed values are unpacked. Fill values, missing variables and variables of a different length become null.
    """
    output_schema = StructType.fromDDL(f"{schema}, file_name string, position bigint")
    return _decode_with(
        files_df,
        partial(_to_row_batches, to_arrow_schema(output_schema)),
        output_schema,
    )


def decode_event_files(
    files_df: DataFrame, events_per_chunk: int = EVENTS_PER_CHUNK
) -> DataFrame:
    """Decode event files, whose variables are named `<variable>_<sector>_sector`, into chunks of per-sector arrays."""
    array_types = {
        sector_list(name, sector): f"array<{dtype}>"
        for sector in SECTORS
        for name, dtype in EVENT_VARIABLES.items()
    }
    output_schema = StructType.fromDDL(
        to_ddl({"file_name": "string", "chunk_no": "int", **array_types})
    )
    return _decode_with(
        files_df,
        partial(_to_chunk_batches, to_arrow_schema(output_schema), events_per_chunk),
        output_schema,
    )


def decode_lookup_files(files_df: DataFrame) -> DataFrame:
    """Decode monthly lookup files into the `lut_native` table, parsing the month from the file name (e.g. `_Jan_`)."""
    pixels_df = decode_files(
        files_df, ", ".join(f"{name} double" for name in VALUE_COLUMNS)
    )
    month_name = regexp_extract("file_name", f"_({'|'.join(MONTH_NAMES)})[_.]", 1)
    month = when(month_name != "", array_position(lit(list(MONTH_NAMES)), month_name))
    month = month.otherwise(
        raise_error(concat(lit("No month in the file name "), "file_name"))
    )
    return pixels_df.select(
        col("position").alias("src_id"),
        month.cast("int").alias("month_no"),
        *[coalesce(name, lit(float("nan"))).alias(name) for name in VALUE_COLUMNS],
    )


def _to_variable(name: str, values: pa.ChunkedArray) -> Variable:
    if pa.types.is_string(values.type):
        text = np.array(values.fill_null("").cast(pa.binary()).to_pylist(), "S")
        return Variable(
            ("time", f"{name}_length"),
            text.view("S1").reshape(len(text), -1),
            {"_Encoding": "utf-8"},
        )
    attributes = {"units": _UNITS[name]} if name in _UNITS else {}
    if pa.types.is_timestamp(values.type):
        values = values.cast(pa.int64())
        attributes = {"units": "microseconds since 1970-01-01 00:00:00"}
    dtype = np.dtype(values.type.to_pandas_dtype())
    if values.null_count:
        attributes["_FillValue"] = dtype.type(
            (np.finfo if dtype.kind == "f" else np.iinfo)(dtype).min
        )
        values = values.fill_null(attributes["_FillValue"].item())
    return Variable(("time",), values.to_numpy(), attributes)


def _decode_with(
    files_df: DataFrame,
    convert: Callable[..., Iterator[pa.RecordBatch]],
    output_schema: StructType,
) -> DataFrame:
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(*batch.columns):
                try:
                    yield from convert(file_name.as_py(), decode(content.as_py()))
                except Exception as error:
                    error.add_note(f"while reading {file_name}")
                    raise

    return files_df.select("file_name", "content").mapInArrow(
        decode_batches, output_schema
    )


def _to_row_batches(
    schema: pa.Schema, file_name: str, variables: dict[str, Variable]
) -> Iterator[pa.RecordBatch]:
    columns = _extract_columns(variables, list(schema)[:-2])
    n_rows = len(columns[0])
    table = pa.table(
        [*columns, pa.repeat(file_name, n_rows), np.arange(n_rows)], schema=schema
    )
    yield from table.to_batches(_ROWS_PER_BATCH)


def _to_chunk_batches(
    schema: pa.Schema, chunk_size: int, file_name: str, variables: dict[str, Variable]
) -> Iterator[pa.RecordBatch]:
    arrays = {}
    for sector in SECTORS:
        # Put the time offsets first because their length determines the number of events.
        names = list(
            dict.fromkeys(
                sector_list(name, sector) for name in ("time_offset", *EVENT_VARIABLES)
            )
        )
        fields = [pa.field(name, schema.field(name).type.value_type) for name in names]
        arrays |= zip(names, _extract_columns(variables, fields))
    for chunk_no, start in enumerate(
        range(0, max(map(len, arrays.values())), chunk_size)
    ):
        slices = {
            name: values[start : start + chunk_size] for name, values in arrays.items()
        }
        chunk = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in slices.items()
        }
        yield pa.record_batch(
            {"file_name": [file_name], "chunk_no": [chunk_no], **chunk}, schema=schema
        )


def _extract_columns(
    variables: dict[str, Variable], fields: list[pa.Field]
) -> list[pa.Array]:
    """Return one array per field, each with the length of the first field present in the file."""
    keywords_by_column = {
        column: keyword for keyword, column in COLUMNS_BY_ROLE.items()
    }
    arrays = []
    for field in fields:
        name = (
            find_column_containing(variables, keywords_by_column[field.name])
            if field.name in keywords_by_column
            else field.name
        )
        arrays.append(
            _to_arrow_array(variables[name], field) if name in variables else None
        )
    n_rows = next((len(values) for values in arrays if values is not None), 0)
    return [
        (
            values
            if values is not None and len(values) == n_rows
            else pa.nulls(n_rows, field.type)
        )
        for values, field in zip(arrays, fields)
    ]


def _to_arrow_array(variable: Variable, field: pa.Field) -> pa.Array:
    values = variable.values
    attributes = variable.attributes
    if values.dtype.kind == "S":
        text = np.ascontiguousarray(values).view(f"S{values.shape[-1]}").ravel()
        return pa.array(text, pa.binary(), mask=text == b"").cast(field.type)
    values = values.ravel()
    null_mask = values == attributes.get(
        "_FillValue", attributes.get("missing_value", np.nan)
    )
    if "scale_factor" in attributes or "add_offset" in attributes:
        values = values.astype(float) * attributes.get(
            "scale_factor", 1
        ) + attributes.get("add_offset", 0)
    if field.name.startswith(_NANOSECOND_COLUMNS) or pa.types.is_timestamp(field.type):
        null_mask |= ~np.isfinite(values)
        values = _to_nanoseconds(
            np.where(null_mask, 0, values), attributes.get("units", _UNITS["time"])
        )
        values = values // 1000 if pa.types.is_timestamp(field.type) else values
    return pa.array(values, mask=null_mask).cast(field.type)


def _to_nanoseconds(values: np.ndarray, units: str) -> np.ndarray:
    """Convert durations in '<unit>' to nanoseconds, and times in '<unit> since <UTC time>' to Unix nanoseconds."""
    match = re.fullmatch(r"(\w+)(?: since (.+?)\s*(?:Z|UTC)?)?", units.strip())
    if not match or match[1] not in _TIME_UNIT_TO_NS:
        raise ValueError(f"Unknown time units {units!r}")
    unit_ns = _TIME_UNIT_TO_NS[match[1]]
    origin_ns = np.datetime64(match[2] or "1970", "ns").astype(np.int64)
    whole, fraction = np.divmod(values, 1)
    return (
        origin_ns
        + whole.astype(np.int64) * unit_ns
        + np.rint(fraction.astype(float) * unit_ns).astype(np.int64)
    )
