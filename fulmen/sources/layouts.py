"""Read Parquet files with differing columns and numeric types as one table, using lossless schema merging."""

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StructField,
    StructType,
)

from fulmen.session import tuned

# Decimal precision of each integer type, and the types that widen losslessly to each numeric type (narrowest first).
_INTEGER_PRECISION = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_LOSSLESS_SOURCE_TYPES = {
    ShortType(): {ByteType(), ShortType()},
    IntegerType(): {ByteType(), ShortType(), IntegerType()},
    LongType(): {ByteType(), ShortType(), IntegerType(), LongType()},
    FloatType(): {ByteType(), ShortType(), FloatType()},
    DoubleType(): {ByteType(), ShortType(), IntegerType(), FloatType(), DoubleType()},
}
# All files from one Spark write have the same UUID in their names and share a schema.
_WRITE_ID_PATTERN = re.compile(r"(?s).*/part-[0-9]+-([0-9a-f-]{36})[^/]*")
# Schemas are inferred individually for up to this many writes.
_SMALL_WRITE_COUNT = 16


class SchemaError(ValueError):
    """Raised when a table is missing a required column or a column has an incompatible type."""


def read_paths(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str, **options: str
) -> DataFrame:
    """Read files or directories, listing them with one task per core instead of one per path."""
    cores = spark.sparkContext.defaultParallelism
    with tuned(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
    ):
        return spark.read.schema(schema).options(**options).parquet(*paths)


def list_data_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Recursively list the files that Spark would read under the paths, without opening them."""
    return sorted(
        map(
            unquote,
            read_paths(
                spark, paths, "unread int", recursiveFileLookup="true"
            ).inputFiles(),
        )
    )


def read_grouped_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> list[DataFrame]:
    """Recursively read the paths into one DataFrame per schema. One footer is read per write, not per file."""
    files_by_write = defaultdict(list)
    for file in list_data_files(spark, paths):
        files_by_write[_WRITE_ID_PATTERN.sub(r"\1", file)].append(file)
    if not files_by_write:
        raise FileNotFoundError(f"There is no data file in {', '.join(paths)}")

    files_by_schema = defaultdict(list)
    for files, schema in zip(
        files_by_write.values(),
        _infer_file_schemas(spark, [files[0] for files in files_by_write.values()]),
    ):
        files_by_schema[schema] += files
    if len(files_by_schema) == 1:
        return [read_paths(spark, paths, *files_by_schema, recursiveFileLookup="true")]
    return [
        read_paths(spark, files, schema) for schema, files in files_by_schema.items()
    ]


def _infer_file_schemas(spark: SparkSession, files: list[str]) -> list[StructType]:
    """Return a read schema for each file. Large lists use schema merging and are bisected on type conflicts."""
    if len(files) <= _SMALL_WRITE_COUNT:
        return [spark.read.parquet(file).schema for file in files]
    try:
        return [spark.read.option("mergeSchema", True).parquet(*files).schema] * len(
            files
        )
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    mid = len(files) // 2
    return _infer_file_schemas(spark, files[:mid]) + _infer_file_schemas(
        spark, files[mid:]
    )


def collect_column_types(schemas: Iterable[StructType]) -> dict[str, list[DataType]]:
    """Map each column to its distinct types across the schemas. As in Spark, names are case-insensitive."""
    canonical_names = {}
    types_by_column = defaultdict(set)
    for schema in schemas:
        for field in schema:
            types_by_column[
                canonical_names.setdefault(field.name.lower(), field.name)
            ].add(field.dataType)
    return {
        name: sorted(types, key=lambda dtype: dtype.simpleString())
        for name, types in types_by_column.items()
    }


def find_common_type(types: Collection[DataType]) -> DataType | None:
    """Return the narrowest type that all the given types widen to losslessly, or None if there is none."""
    dtypes = set(types) - {NullType()}
    if len(dtypes) <= 1:
        return next(iter(dtypes), NullType())
    if candidates := [
        target
        for target, sources in _LOSSLESS_SOURCE_TYPES.items()
        if dtypes <= sources
    ]:
        return candidates[0]
    if all(
        isinstance(dtype, DecimalType) or dtype in _INTEGER_PRECISION
        for dtype in dtypes
    ):
        decimals = [
            (
                DecimalType(_INTEGER_PRECISION[dtype])
                if dtype in _INTEGER_PRECISION
                else dtype
            )
            for dtype in dtypes
        ]
        scale = max(dtype.scale for dtype in decimals)
        precision = scale + max(dtype.precision - dtype.scale for dtype in decimals)
        return DecimalType(precision, scale) if precision <= 38 else None
    if all(isinstance(dtype, ArrayType) for dtype in dtypes):
        element_type = find_common_type([dtype.elementType for dtype in dtypes])
        return None if element_type is None else ArrayType(element_type)
    if all(isinstance(dtype, StructType) for dtype in dtypes):
        fields = {
            name: find_common_type(field_types)
            for name, field_types in collect_column_types(
                sorted(dtypes, key=str)
            ).items()
        }
        return (
            None
            if None in fields.values()
            else StructType([StructField(*field) for field in fields.items()])
        )
    return None


def union_lossless(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, widening types losslessly and filling missing columns with null.

    Spark's own union would round 64-bit integers to doubles and coerce strings to numbers. Here, a numeric column with
    no common type is cast to DOUBLE or BIGINT only if its values are verified to fit; any other conflict raises
    `SchemaError`. The resulting types do not depend on the input order.
    """
    if len(dfs) == 1:
        return dfs[0]
    schema = StructType()
    for name, types in collect_column_types(
        df.schema.toNullable() for df in dfs
    ).items():
        common_type = find_common_type(types)
        schema.add(
            name,
            (
                _resolve_lossless_type(dfs, name, types)
                if common_type is None
                else common_type
            ),
        )
    aligned_dfs = [_align_to_schema(df, schema) for df in dfs]
    return reduce(DataFrame.union, aligned_dfs)


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    df_cols = {name.lower() for name in df.columns}
    numeric_fields = [
        field
        for field in schema
        if isinstance(field.dataType, NumericType) and field.name.lower() in df_cols
    ]
    return df.withColumns(
        {
            field.name: df[f"`{field.name}`"].cast(field.dataType)
            for field in numeric_fields
        }
    ).to(schema)


def _resolve_lossless_type(
    dfs: Sequence[DataFrame], name: str, types: list[DataType]
) -> DataType:
    if (
        set(types)
        <= _LOSSLESS_SOURCE_TYPES[DoubleType()] | _LOSSLESS_SOURCE_TYPES[LongType()]
    ):
        column_dfs = [
            df.select(f"`{name}`")
            for df in dfs
            if name.lower() in map(str.lower, df.columns)
        ]
        for candidate in (DoubleType(), LongType()):
            if all(
                _can_cast_losslessly(column_df.toDF("value"), candidate)
                for column_df in column_dfs
            ):
                return candidate
    type_names = " and ".join(dtype.simpleString() for dtype in types)
    raise SchemaError(
        f"Column {name} is stored as {type_names}, which cannot be combined without loss"
    )


def _can_cast_losslessly(df: DataFrame, target_type: DataType) -> bool:
    value = col("value")
    source_type = df.schema["value"].dataType
    # Casting clamps 2 ** 63 to the largest BIGINT, so those two values would pass the round trip despite differing.
    round_trips = value.try_cast(target_type).try_cast(source_type).eqNullSafe(
        value
    ) & ~value.eqNullSafe(2**63 - 1)
    return (
        source_type in _LOSSLESS_SOURCE_TYPES[target_type]
        or df.filter(~round_trips).isEmpty()
    )
