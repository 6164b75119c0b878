"""Readers for the input tables, each stored as a Parquet file or folder `<name>.parquet` in a data folder."""

import posixpath
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from fulmen.sources.layouts import SchemaError, list_data_files, read_paths
from fulmen.sources.parts import read_state
from fulmen.sources.schemas import TABLE_SCHEMAS, to_ddl
from fulmen.sources.workspace import Folder, require_path_exists, exists, glob_paths

# Maps substrings that identify the time and position columns of an observation file to their canonical names.
COLUMNS_BY_ROLE = {"time": "time_ns", "latitude": "latitude", "longitude": "longitude"}
_ROLE_TYPES = {"time_ns": "bigint", "latitude": "double", "longitude": "double"}
# Paths, relative to a table's folder, of its optional index of per-file time ranges (see `file_index`).
FILE_INDEX_PATH = "_file_index/entries"
MERGED_INDEX_PATH = "_file_index/merged"
INDEX_ENTRY_SCHEMA = "stored_file string, file_id bigint, n_obs bigint, first_time_ns bigint, last_time_ns bigint"

# Inclusive range of raw timestamps to read, in nanoseconds; None means unbounded.
type Reach = tuple[int, int] | None
# A table's path, or a function that lists the table's files that may contain rows in a given time range.
type Location = str | Callable[[Reach], list[str]]


class Overlay(str):
    """A data folder in which tables at other paths override or extend those in `base`. Accepted by every job."""

    def __new__(
        cls,
        base: str,
        replaced: Mapping[str, Location] | None = None,
        added: Mapping[str, str] | None = None,
    ):
        overlay = super().__new__(cls, base)
        overlay.base, overlay.replaced, overlay.added = (
            base,
            replaced or {},
            added or {},
        )
        return overlay


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


class _TablePart(NamedTuple):
    """Paths read in one scan. When they are a subset of a folder's files, `base` preserves its partition columns."""

    paths: list[str]
    base: str | None = None

    def layout(self, spark: SparkSession, name: str) -> dict[str, str]:
        return (
            dict(spark.read.options(**self._options).parquet(self.paths[0]).dtypes)
            if self.paths
            else TABLE_SCHEMAS[name]
        )

    def read(self, spark: SparkSession, column_types: dict[str, str]) -> DataFrame:
        return read_paths(spark, self.paths, to_ddl(column_types), **self._options)

    @property
    def _options(self) -> dict[str, str]:
        return {"basePath": self.base} if self.base else {}


class IndexParts(NamedTuple):
    """A table's file index: the compacted (`merged`) parts with their batch counts, and `batches` added since."""

    merged: dict[str, int]
    batches: list[str]

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "IndexParts":
        state = read_state(spark, f"{path}/{MERGED_INDEX_PATH}")
        committed_batches = (
            name
            for name in Folder(spark, path).names(FILE_INDEX_PATH)
            if name.startswith("batch=")
        )
        return cls(
            state.get("merged", {}),
            sorted(
                name for name in committed_batches if name > state.get("last_batch", "")
            ),
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        folders = [f"{path}/{MERGED_INDEX_PATH}/{name}" for name in self.merged]
        folders += [f"{path}/{FILE_INDEX_PATH}/{name}" for name in self.batches]
        return read_paths(
            spark, folders, INDEX_ENTRY_SCHEMA, recursiveFileLookup="true"
        )


def _resolve_table_parts(
    spark: SparkSession, data_dir: str, name: str, reach: Reach = None
) -> list[_TablePart]:
    """Resolve a table into one or more parts, pruning indexed files outside the time range `reach`."""
    added_parts = []
    while isinstance(data_dir, Overlay) and name not in data_dir.replaced:
        added_parts += (
            [_resolve_part(spark, data_dir.added[name], reach)]
            if name in data_dir.added
            else []
        )
        data_dir = data_dir.base
    location = (
        data_dir.replaced[name]
        if isinstance(data_dir, Overlay)
        else table_path(data_dir, name)
    )
    if callable(location):
        return [_TablePart(location(reach)), *added_parts]
    return (
        added_parts
        if added_parts and not exists(spark, location)
        else [
            _resolve_part(spark, require_path_exists(spark, location), reach),
            *added_parts,
        ]
    )


def _resolve_part(spark: SparkSession, path: str, reach: Reach) -> _TablePart:
    if reach is None or not glob_paths(spark, f"{path}/{FILE_INDEX_PATH}"):
        return _TablePart([path])
    index_df = IndexParts.of(spark, path).read(spark, path)
    overlaps_by_file = dict(
        index_df.groupBy("stored_file").agg(count_if(in_reach(reach)) > 0).collect()
    )
    root = f"/{posixpath.basename(path)}/"
    return _TablePart(
        [
            file
            for file in list_data_files(spark, [path])
            if overlaps_by_file.get(file.rpartition(root)[2], True)
        ],
        path,
    )


def in_reach(reach: tuple[int, int]) -> Column:
    """Return a predicate that matches index entries whose time range overlaps `reach`."""
    return (col("first_time_ns") <= reach[1]) & (col("last_time_ns") >= reach[0])


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return union_by_name(
        part.read(spark, TABLE_SCHEMAS[name]).select(*TABLE_SCHEMAS[name])
        for part in _resolve_table_parts(spark, data_dir, name)
    )


def read_validated(
    spark: SparkSession,
    data_dir: str,
    name: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    reach: Reach = None,
) -> DataFrame:
    """Read a table, raising `SchemaError` if a declared column is missing or mistyped. Extra columns pass through.

    Without validation, Spark would fill missing columns with nulls. `transform` is applied to each part of an overlay.
    """

    def read_part(part: _TablePart) -> DataFrame:
        stored_types = part.layout(spark, name)
        mismatches = [
            f"{column} is {stored_types.get(column, 'absent')}, expected {declared_type}"
            for column, declared_type in TABLE_SCHEMAS[name].items()
            if stored_types.get(column)
            not in (declared_type, declared_type.removesuffix("_ntz"))
        ]
        if mismatches:
            raise SchemaError(f"{name}: {'; '.join(mismatches)}")
        return transform(part.read(spark, stored_types | TABLE_SCHEMAS[name]))

    return union_by_name(
        map(read_part, _resolve_table_parts(spark, data_dir, name, reach))
    )


def find_column_containing(names: Iterable[str], substring: str) -> str:
    for name in names:
        if substring in name:
            return name
    raise SchemaError(f"No column name contains {substring!r}")


def read_observations(
    spark: SparkSession, data_dir: str, name: str, reach: Reach = None
) -> DataFrame:
    """Read flashes or groups, renaming their time and position columns to `time_ns`, `latitude` and `longitude`.

    The source names vary by product version, so the first column matching each `COLUMNS_BY_ROLE` substring is used.
    Known columns are read with their declared type and the others pass through. If the table is indexed, files
    outside the time range `reach` are pruned.
    """

    def read_part(part: _TablePart) -> DataFrame:
        stored_types = part.layout(spark, name)
        renames = {
            find_column_containing(stored_types, substring): canonical_name
            for substring, canonical_name in COLUMNS_BY_ROLE.items()
        }
        declared_types = TABLE_SCHEMAS[name] | {
            column: _ROLE_TYPES[canonical_name]
            for column, canonical_name in renames.items()
        }
        column_types = {
            column: declared_types.get(column, stored_type)
            for column, stored_type in stored_types.items()
        }
        collision_renames = {
            canonical_name: f"other_{canonical_name}"
            for canonical_name in COLUMNS_BY_ROLE.values()
        }
        df = part.read(spark, column_types)
        return df.toDF(
            *[
                (collision_renames | renames).get(column, column)
                for column in column_types
            ]
        )

    return union_by_name(
        map(read_part, _resolve_table_parts(spark, data_dir, name, reach))
    )


def read_saved_flashes(
    spark: SparkSession, data_dir: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Read corrected flashes saved by earlier runs, optionally filtered to the given files."""
    flashes_df = read_table(spark, data_dir, "saved_flashes")
    return (
        flashes_df
        if files is None
        else flashes_df.filter(col("saved_file").isin(list(files)))
    )
