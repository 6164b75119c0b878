"""Load published netCDF products and lookup tables into the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fulmen.functions import names
from fulmen.functions.times import from_micros
from fulmen.operators.events import SPAN_DATE_COLUMNS, with_time_span
from fulmen.sources.file_index import IndexedTable
from fulmen.sources.netcdf import decode_event_files, decode_files, decode_lookup_files
from fulmen.sources.registry import EVENTS, RAW_TABLES, name_pattern
from fulmen.sources.schemas import TABLE_SCHEMAS, to_ddl
from fulmen.sources.store import (
    append_rows,
    read_or_empty,
    overwrite_partitions,
    repartition_by_range,
)
from fulmen.sources.tables import find_column_containing, table_path
from fulmen.sources.workspace import require_path_exists, glob_paths, materialize

_PRODUCT_BY_TABLE = {table: product for product, table in RAW_TABLES.items()}
LOADABLE_TABLES = (*_PRODUCT_BY_TABLE, "lut_native")


def fetched_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the `file_name` and `content` of the data files that `incremental_fetch` stored in `out_dir`."""
    return spark.read.parquet(
        require_path_exists(spark, f"{out_dir}/files")
    ).selectExpr("member_name AS file_name", "content")


def load_netcdf_files(files: DataFrame, data_dir: str, table: str) -> None:
    """Load netCDF files (`file_name`, `content`) into an input table. The load is idempotent.

    A product table only accepts files that match the product's name pattern. Flashes and groups are sorted by time
    and indexed, so queries for a period can skip files outside it.
    """
    if table not in LOADABLE_TABLES:
        raise ValueError(
            f"Only {', '.join(LOADABLE_TABLES)} can be loaded from netCDF files, not {table!r}"
        )
    target_path = table_path(data_dir, table)
    if table == "lut_native":
        overwrite_partitions(decode_lookup_files(files), target_path, "month_no")
        return

    schema = TABLE_SCHEMAS[table]
    product_files = files.filter(
        col("file_name").contains(
            name_pattern(files.sparkSession, data_dir, _PRODUCT_BY_TABLE[table])
        )
    )
    loaded_ids = (
        read_or_empty(files.sparkSession, [target_path], to_ddl(schema))
        .select("file_id")
        .distinct()
    )
    files_with_ids = product_files.withColumn("file_id", names.file_id("file_name"))
    new_files = files_with_ids.join(
        materialize(loaded_ids, "loaded-files"), "file_id", "left_anti"
    )
    if _PRODUCT_BY_TABLE[table] == EVENTS:
        chunks = to_raw_schema(decode_event_files(new_files), table)
        if glob_paths(files.sparkSession, f"{target_path}/*.parquet"):
            # Keep an existing table without time span partitions unpartitioned; `event_period_store` migrates it.
            append_rows(chunks, target_path)
        else:
            append_rows(with_time_span(chunks), target_path, *SPAN_DATE_COLUMNS)
        return
    time_col = find_column_containing(schema, "time")
    value_schema = {
        name: dtype
        for name, dtype in schema.items()
        if name not in (time_col, "file_id", "cycle_id", "received_at")
    }
    decoded = decode_files(
        new_files, to_ddl({"time_ns": "bigint", **value_schema})
    ).withColumnRenamed("time_ns", time_col)
    timestamped = materialize(
        decoded.withColumn(
            "received_at", from_micros("unix_micros(current_timestamp())")
        ),
        "decoded",
    )
    append_rows(
        repartition_by_range(
            to_raw_schema(timestamped, table), time_col
        ).sortWithinPartitions(time_col),
        target_path,
    )
    IndexedTable(files.sparkSession, target_path, col(time_col)).update()


def to_raw_schema(df: DataFrame, table: str, *extra_cols: str) -> DataFrame:
    """Conform `df` to a raw table's schema, deriving ids from `file_name` and filling missing columns with null."""
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in TABLE_SCHEMAS[table].items()
        if name not in df.columns
    }
    id_cols = {
        "file_id": names.file_id("file_name"),
        "cycle_id": names.cycle_id("file_name"),
    }
    return df.withColumns(missing_cols | id_cols).select(
        *TABLE_SCHEMAS[table], *extra_cols
    )
