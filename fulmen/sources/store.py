"""Compressed Parquet outputs: versioned tables and stores of time-ordered datasets."""

import itertools
import json
import logging
import posixpath
import re
import secrets
from collections.abc import Iterable, Sequence, Set
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    concat_ws,
    from_json,
    get,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    substring_index,
    to_json,
    try_url_decode,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, AtomicType, StructType

from fulmen.functions.times import time_summary_aggs
from fulmen.session import tuned
from fulmen.sources.layouts import read_grouped_by_schema, read_paths, union_lossless
from fulmen.sources.save_log import TransactionLog, resolve_committed_paths
from fulmen.sources.schemas import ORIGIN_COLUMN
from fulmen.sources.workspace import (
    Folder,
    exists,
    find_latest_version,
    new_version_path,
    read_text,
    generate_run_id,
    write_text,
)

log = logging.getLogger(__name__)

COMPRESSION = "zstd"
# Characters that Spark escapes in partition folder names, and its placeholder for null or empty partition values.
_ESCAPE_CHARS_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_MANIFEST_FILE = "_manifest.json"

# Maps each dataset name to its origins: the raw periods that its rows came from.
type Origins = dict[str, list[int | None]]


def _create_writer(
    df: DataFrame, mode: str, partition_by: Sequence[str]
) -> DataFrameWriter:
    return (
        df.write.mode(mode)
        .option("compression", COMPRESSION)
        .partitionBy(*partition_by)
    )


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new version of table `name` under `folder` and read it back. Earlier versions are retained."""
    path = new_version_path(folder, name)
    _create_writer(df, "errorifexists", partition_by).parquet(path)
    log.info("Wrote %s", path)
    return read_with_schema_of(df, path)


def read_latest(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest complete version of a table written by `write_table`."""
    return spark.read.parquet(find_latest_version(spark, folder, name))


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
    _create_writer(df, "overwrite", partition_by).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)


def append_rows(df: DataFrame, path: str, *partition_by: str) -> None:
    """Append rows, using a random attempt ID to avoid committing files left behind by a crashed write."""
    attempt_id = secrets.randbits(31)
    _create_writer(df, "append", partition_by).option(
        "mapreduce.job.application.attempt.id", attempt_id
    ).parquet(path)


def append_atomically(
    df: DataFrame, path: str, *partition_by: str, **options: int
) -> None:
    """Append rows as a new `batch=<time>` folder that becomes visible to readers only once it is complete."""
    run_id = generate_run_id()
    _create_writer(df, "errorifexists", partition_by).options(**options).parquet(
        f"{path}/_unfinished-{run_id}"
    )
    Folder(df.sparkSession, path).rename(f"_unfinished-{run_id}", f"batch={run_id}")


def read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    """Read a Parquet table using the schema and column order of `df`."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty at planning time."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_or_empty(
    spark: SparkSession, paths: Iterable[str], schema: StructType | str, **options: str
) -> DataFrame:
    """Read the paths that exist, or return an empty DataFrame. Partition columns must come last in the schema."""
    existing_paths = [path for path in paths if exists(spark, path)]
    return _read_folders(spark, existing_paths, schema, **options)


def _read_folders(
    spark: SparkSession, paths: list[str], schema: StructType | str, **options: str
) -> DataFrame:
    return (
        read_paths(spark, paths, schema, **options)
        if paths
        else create_empty_df(spark, schema)
    )


def scan_data_sets(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Read saved datasets or entire stores, returning one DataFrame per distinct schema."""
    return read_grouped_by_schema(spark, resolve_committed_paths(spark, paths))


def load_data_sets(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read saved datasets or entire stores into one DataFrame, merging schemas with lossless type widening."""
    return union_lossless(scan_data_sets(spark, paths))


def load_named_data_sets(
    spark: SparkSession, paths: Iterable[str], schema: StructType | str
) -> DataFrame:
    """Read datasets from any stores using `schema`, which includes the partition key holding the dataset name."""
    paths_by_store = itertools.groupby(
        sorted(resolve_committed_paths(spark, paths)), key=posixpath.dirname
    )
    dfs = [
        _read_folders(spark, list(dataset_paths), schema, basePath=store)
        for store, dataset_paths in paths_by_store
    ]
    return reduce(DataFrame.union, dfs) if dfs else create_empty_df(spark, schema)


def data_set_name_column() -> Column:
    """Return a column that extracts each row's dataset name from its partition folder in a file scan."""
    folder = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    name = substring_index(folder, "=", -1)
    # The name is escaped twice, for the partition folder and for the URI. A plus sign must not decode to a space.
    unescaped = try_url_decode(url_decode(F.replace(name, lit("+"), lit("%252B"))))
    return coalesce(when(name.contains("%"), unescaped), name)


def load_with_names(
    spark: SparkSession, paths: Sequence[str], name_col: str
) -> DataFrame:
    """Read datasets like `load_data_sets`, adding each row's dataset name as `name_col`."""
    return union_lossless(
        [
            scan.withColumn(name_col, data_set_name_column())
            for scan in scan_data_sets(spark, paths)
        ]
    )


def repartition_by_range(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Range-partition rows, breaking ties by input partition ID so that duplicate keys do not skew one task."""
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return tagged_df.repartitionByRange(*sort_cols, "_origin").drop("_origin")


def with_range_index(
    df: DataFrame, output_col: str, value_col: str, bounds: Sequence[int]
) -> DataFrame:
    """Add a column counting the ascending `bounds` below each row's value, or 0 if the value is null.

    The binary search is a single `aggregate` that references the bounds once. With a column per step, pushing down
    a filter on the result would inline each step twice into the next, making the plan quadratic in the bounds.
    """
    bounds_array = bigint_array_literal(bounds)
    steps = bigint_array_literal(
        2**power for power in reversed(range(len(bounds).bit_length()))
    ).cast("array<int>")

    def advance_index(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) < col(value_col), index + step
        ).otherwise(index)

    return df.withColumn(output_col, aggregate(steps, lit(0), advance_index))


def bigint_array_literal(values: Iterable[int]) -> Column:
    """Return a constant BIGINT array that is cheap to plan regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def repartition_by_bounds(
    df: DataFrame, value_col: str, bounds: Sequence[int]
) -> DataFrame:
    """Range-partition rows at ascending `bounds`. Unlike `repartition_by_range`, this evaluates `df` only once."""
    return (
        with_range_index(df, "_range", value_col, bounds)
        .repartitionById(len(bounds) + 1, "_range")
        .drop("_range")
    )


def get_tie_breakers(observations_df: DataFrame) -> list[Column]:
    """What orders observations of one time: their other plain columns from the left, then a hash of nested ones."""
    atomic_cols, nested_cols = [], []
    for field in observations_df.drop("time_ns").schema:
        (atomic_cols if isinstance(field.dataType, AtomicType) else nested_cols).append(
            col(f"`{field.name}`")
        )
    return (
        atomic_cols + [xxhash64(to_json(struct(*nested_cols)))]
        if nested_cols
        else atomic_cols
    )


class SaveConflictError(RuntimeError):
    """A concurrent save modified rows that this save planned to retain or delete. Nothing was committed."""


class ManifestEntry(NamedTuple):
    """A dataset's manifest record: the ID of the save that wrote it and its rows' origins (None if unknown)."""

    save_id: str
    origins: list[int | None]


@dataclass(frozen=True)
class OverwriteScope:
    """The stored rows to delete when saving the raw periods `origins`, even if no new rows replace them.

    Rows from those origins are deleted from the datasets listed in `in_reach`. The origins' `own` datasets are
    overwritten entirely, unless `keeps_others` is set, which retains rows known to come from other origins.
    """

    origins: Set[int]
    own: Set[str]
    in_reach: Set[str]
    keeps_others: bool = False

    def spared(
        self, manifest: dict[str, ManifestEntry], written_names: Set[str]
    ) -> Origins:
        """Return the origins to retain for each stored dataset that loses rows or is in `written_names`."""
        retained = {
            name: [origin for origin in entry.origins if self._spares(name, origin)]
            for name, entry in manifest.items()
        }
        return {
            name: origins
            for name, origins in retained.items()
            if name in written_names or origins != manifest[name].origins
        }

    def conflicts(
        self,
        base_manifest: dict[str, ManifestEntry],
        manifest: dict[str, ManifestEntry],
        written_names: Set[str],
    ) -> list[str]:
        """Return the datasets whose retained rows have changed since the save was planned against `base_manifest`."""
        base_retained = self.spared(base_manifest, written_names)
        current_retained = self.spared(manifest, written_names)
        changed = {
            name
            for name in base_retained | current_retained
            if base_manifest.get(name) != manifest.get(name)
        }
        return sorted(
            name
            for name in changed
            if base_retained.get(name)
            or current_retained.get(name)
            or name not in written_names
        )

    def _spares(self, name: str, origin: int | None) -> bool:
        if name in self.own and (origin is None or not self.keeps_others):
            return False
        return origin not in self.origins or name not in self.in_reach


@dataclass(frozen=True)
class Saved:
    """The observations of one call of `DataSetStore.save`, and the data sets that they went to."""

    schema: StructType
    names: list
    n_obs: int
    first_time_ns: int | None
    last_time_ns: int | None


@dataclass(frozen=True)
class DataSetStore:
    """A folder with one time-ordered dataset per period, each an independently replaceable `<key>=<name>` partition.

    Saves are atomic (see `save_log`). The manifest is updated in the same commit and records the origins of each
    dataset, so a later save can locate their rows without opening any other dataset.
    """

    spark: SparkSession
    path: str
    key: str
    keeps_lists: bool = False

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "DataSetStore":
        """Open an existing store, inferring the partition key from its dataset folder names."""
        keys = {
            item.partition("=")[0]
            for item in Folder(spark, path).names()
            if "=" in item
        }
        if len(keys) != 1:
            raise FileNotFoundError(f"{path} is not a store of data sets")
        return cls(spark, path.rstrip("/"), *keys)

    def save(
        self,
        observations_df: DataFrame,
        partition_expr: Column | None = None,
        time_bounds: Sequence[int] | None = None,
        replacement: OverwriteScope | None = None,
        is_spread: bool = False,
    ) -> Saved:
        """Save observations under their `key` column, or under a name derived from `time_ns`.

        Without a `replacement`, the data sets that get rows are replaced whole. Rows are spread by time range, so a
        busy period is written by many tasks. Its files, taken in name order, are in time order, and equal times have
        one order however the input is split. Without `time_bounds` the ranges are found by a first pass over the rows.
        If the input `is_spread`, its partitions are rising ranges of time already, and it is written without a shuffle.

        Saves that overlap in time give what they would give in the order in which they end, or `SaveConflictError`.
        """
        txn_log = TransactionLog(self.spark, self.path)
        save_id = txn_log.begin()
        staging_store = replace(self, path=txn_log.staging_path(save_id))
        saved, origins = staging_store._write(
            self.storable(observations_df), partition_expr, time_bounds, is_spread
        )
        if replacement:
            with txn_log.turn():
                base_manifest = self.manifest()
                written_names = set(origins)
            retained_origins = replacement.spared(base_manifest, written_names)
            schema, origins = self._stage_spared_rows(
                staging_store, saved.schema, origins, retained_origins
            )
            saved = replace(saved, schema=schema)
        with txn_log.turn():
            manifest = self.manifest()
            if replacement and (
                conflicts := replacement.conflicts(
                    base_manifest, manifest, written_names
                )
            ):
                raise SaveConflictError(
                    f"Another save changed {', '.join(conflicts)} in {self.path}; save again"
                )
            if origins:
                manifest |= {
                    name: ManifestEntry(save_id, dataset_origins)
                    for name, dataset_origins in origins.items()
                }
                write_text(
                    self.spark,
                    f"{staging_store.path}/{_MANIFEST_FILE}",
                    json.dumps(manifest, sort_keys=True),
                )
                txn_log.commit(
                    save_id, [*map(self._folder_of, origins), _MANIFEST_FILE]
                )
        log.info(
            "Saved %d observations from %s to %s ns as %d data sets in %s",
            saved.n_obs,
            saved.first_time_ns,
            saved.last_time_ns,
            len(saved.names),
            self.path,
        )
        return saved

    def manifest(self) -> dict[str, ManifestEntry]:
        """Return the manifest entry of each stored dataset, by name. Unrecorded datasets have an unknown origin."""
        items = TransactionLog(self.spark, self.path).settled()
        if items is None:
            items = {
                item: f"{self.path}/{item}"
                for item in Folder(self.spark, self.path).names()
            }
        recorded = (
            json.loads(read_text(self.spark, items[_MANIFEST_FILE]))
            if _MANIFEST_FILE in items
            else {}
        )
        return {
            name: ManifestEntry(*recorded.get(name, ("", [None])))
            for name in self._names_among(items)
        }

    def last_saved(self) -> dict[str, str | None]:
        """Map each dataset in the last save to the path of the version it replaced, or None if it was new."""
        items = TransactionLog(self.spark, self.path).last_exchange()
        return {name: items[self._folder_of(name)] for name in self._names_among(items)}

    def take_back(self) -> list[str]:
        """Roll back the last save, including its origins, and return the names of the affected datasets.

        The rollback is atomic and does not read or write any rows. Each further call rolls back one more save.
        """
        txn_log = TransactionLog(self.spark, self.path)
        with txn_log.turn():
            return self._names_among(
                txn_log.take_back({entry.save_id for entry in self.manifest().values()})
            )

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all datasets in the store."""
        if TransactionLog(self.spark, self.path).settled() is None:
            return read_or_empty(self.spark, [self.path], schema)
        return self.read_named(self.manifest(), schema)

    def read_back(self, saved: Saved) -> DataFrame:
        """Read the datasets written by one `save` call, without listing the rest of the store."""
        return self.read_named(saved.names, saved.schema)

    def read_named(self, names: Iterable, schema: StructType | str) -> DataFrame:
        return load_named_data_sets(self.spark, map(self.path_of, names), schema)

    def storable(self, observations_df: DataFrame) -> DataFrame:
        """Drop array columns unless `keeps_lists` is set."""
        array_cols = [
            field.name
            for field in observations_df.schema
            if isinstance(field.dataType, ArrayType)
        ]
        return (
            observations_df if self.keeps_lists else observations_df.drop(*array_cols)
        )

    def path_of(self, name: object) -> str:
        return f"{self.path}/{self._folder_of(name)}"

    def _names_among(self, items: Iterable[str]) -> list[str]:
        return sorted(
            unquote(item.partition("=")[2])
            for item in items
            if item.startswith(f"{self.key}=")
        )

    def _folder_of(self, name: object) -> str:
        return f"{self.key}=" + _ESCAPE_CHARS_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", _to_partition_value(name)
        )

    def _write(
        self,
        df: DataFrame,
        partition_expr: Column | None = None,
        time_bounds: Sequence[int] | None = None,
        is_spread: bool = False,
    ) -> tuple[Saved, Origins]:
        """Write datasets directly to the store folder and return the write summary and each dataset's origins."""
        tie_breakers = get_tie_breakers(df.drop(self.key))
        if is_spread:
            partitioned_df = df
        elif time_bounds is not None:
            partitioned_df = repartition_by_bounds(df, "time_ns", time_bounds)
        else:
            partitioned_df = repartition_by_range(
                df, *[self.key] * (partition_expr is None), "time_ns", *tie_breakers
            )
        if partition_expr is not None:
            partitioned_df = partitioned_df.withColumn(self.key, partition_expr)

        metrics = Observation()
        origin_col = (
            col(ORIGIN_COLUMN)
            if ORIGIN_COLUMN in df.columns
            else lit(None).cast("long")
        )
        origins_agg = sort_array(collect_set(struct(self.key, origin_col))).alias(
            "supplies"
        )
        sorted_df = partitioned_df.observe(
            metrics, origins_agg, *time_summary_aggs()
        ).sortWithinPartitions(self.key, "time_ns", *tie_breakers)
        # Even a few rows can produce many files, so stop AQE from coalescing to its usual megabyte-sized partitions.
        with tuned(
            self.spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k"
        ):
            overwrite_partitions(sorted_df, self.path, self.key)

        summary, origins = metrics.get, {}
        for name, origin in summary.pop("supplies"):
            origins.setdefault(name, []).append(origin)
        return Saved(partitioned_df.schema, list(origins), **summary), {
            _to_partition_value(name): dataset_origins
            for name, dataset_origins in origins.items()
        }

    def _stage_spared_rows(
        self,
        staging_store: "DataSetStore",
        schema: StructType,
        written_origins: Origins,
        retained_origins: Origins,
    ) -> tuple[StructType, Origins]:
        """Merge retained rows into the staged datasets, and stage an empty dataset where no rows remain.

        Return the resulting schema and the origins of all staged datasets.
        """
        if origins_to_merge := {
            name: origins for name, origins in retained_origins.items() if origins
        }:
            new_df = staging_store.read_named(
                origins_to_merge.keys() & written_origins.keys(), schema
            )
            merge_result, origins = staging_store._write(
                union_lossless([new_df, self._rows_of(origins_to_merge)])
            )
            schema = merge_result.schema
            written_origins = written_origins | origins
        staging_store._write_empty(
            retained_origins.keys() - written_origins.keys(), schema
        )
        return schema, dict.fromkeys(retained_origins, []) | written_origins

    def _write_empty(self, names: Set[str], schema: StructType) -> None:
        if not names:
            return
        first, *others = map(self._folder_of, names)
        _create_writer(
            create_empty_df(self.spark, schema).drop(self.key), "errorifexists", ()
        ).parquet(f"{self.path}/{first}")
        folder = Folder(self.spark, self.path)
        for other in others:
            folder.copy(first, other)

    def _rows_of(self, origins: Origins) -> DataFrame:
        """Read the rows that match the given dataset and origin pairs, keeping all columns of those datasets."""
        scans = scan_data_sets(self.spark, list(map(self.path_of, origins)))
        named_scans = [
            scan.withColumn(self.key, data_set_name_column()) for scan in scans
        ]
        df = union_lossless(
            [*named_scans, create_empty_df(self.spark, f"{ORIGIN_COLUMN} bigint")]
        )
        composite_key = concat_ws("/", self.key, col(ORIGIN_COLUMN).cast("string"))
        selected_keys = [
            name if origin is None else f"{name}/{origin}"
            for name, dataset_origins in origins.items()
            for origin in dataset_origins
        ]
        return df.filter(composite_key.isin(selected_keys))


def _to_partition_value(name: object) -> str:
    return _DEFAULT_PARTITION_NAME if name in (None, "") else str(name)
