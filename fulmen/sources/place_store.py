"""Observations clustered by location, so that querying a region's full history scans only a small part of the store."""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, isnotnull, when
from pyspark.sql.types import StructType

from fulmen.functions.geo import Box
from fulmen.functions.z_order import z_order_ranges, with_z_order_key
from fulmen.sources.layouts import read_paths
from fulmen.sources.store import COMPRESSION, repartition_by_range
from fulmen.sources.workspace import find_latest_version, new_version_path

# Minimum number of files per store, regardless of its size, and maximum number of rows per file.
MIN_FILES = 64
MAX_ROWS_PER_FILE = 4_000_000
ROWS_PER_ROW_GROUP = 100_000

_TABLE_NAME = "by_place"


class BoxRead(NamedTuple):
    """The `rows` within a bounding box, with the number of files and rows scanned and the store's totals."""

    rows: DataFrame
    files_read: int
    n_files: int
    rows_read: int
    n_rows: int


@dataclass(frozen=True)
class PlaceStore:
    """Rows sorted by Z-order key and then by time, with a file index for data skipping.

    Files are split by row count, so a dense location spans many files. The index stores each file's key range and
    bounding box. A query opens only files that overlap it on both, and uses its key ranges to skip row groups.
    """

    spark: SparkSession
    path: str
    schema: StructType

    @classmethod
    def write(
        cls,
        observations: DataFrame,
        folder: str,
        rows_per_group: int = ROWS_PER_ROW_GROUP,
    ) -> "PlaceStore":
        """Write a new version of the store to a folder. Rows without coordinates are kept and sort first."""
        keyed_df = with_z_order_key(observations)
        store = cls(
            observations.sparkSession,
            new_version_path(folder, _TABLE_NAME),
            keyed_df.schema,
        )
        rows_per_file = min(
            math.ceil(observations.count() / MIN_FILES), MAX_ROWS_PER_FILE
        )
        size_options = {
            "maxRecordsPerFile": rows_per_file,
            "parquet.block.row.count.limit": rows_per_group,
        }
        sorted_df = repartition_by_range(
            keyed_df, "place_key", "time_ns"
        ).sortWithinPartitions("place_key", "time_ns")
        sorted_df.write.options(compression=COMPRESSION, **size_options).parquet(
            f"{store.path}/rows"
        )

        min_max_stats = [
            agg_fn(when(isnotnull("place_key"), col(name))).alias(
                f"{agg_fn.__name__}_{name}"
            )
            for name in ("place_key", "latitude", "longitude")
            for agg_fn in (F.min, F.max)
        ]
        by_file = store._scan([f"{store.path}/rows"]).groupBy(
            col("_metadata.file_name").alias("file_name")
        )
        by_file.agg(count("*").alias("n_obs"), *min_max_stats).write.parquet(
            f"{store.path}/directory"
        )
        return store

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PlaceStore":
        """Open the latest complete version in a folder."""
        return cls.at(
            spark, find_latest_version(spark, folder, _TABLE_NAME, "directory/_SUCCESS")
        )

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "PlaceStore":
        """Open the version stored at `path`."""
        return cls(spark, path, spark.read.parquet(f"{path}/rows").schema)

    def read(self) -> DataFrame:
        """Return all rows, including those without coordinates."""
        return self._scan([f"{self.path}/rows"]).drop("place_key")

    def read_box(self, box: Box) -> BoxRead:
        """Return exactly the rows that satisfy `box.holds()`, along with scan metrics."""
        key_ranges = z_order_ranges(box)

        def build_overlap_predicate(min_col: str, max_col: str) -> str:
            return (
                " OR ".join(
                    f"{min_col} <= {high} AND {max_col} >= {low}"
                    for low, high in key_ranges
                )
                or "false"
            )

        overlaps_box = (
            expr(build_overlap_predicate("min_place_key", "max_place_key"))
            & ((col("min_latitude") <= box.north) & (col("max_latitude") >= box.south))
            & ((col("min_longitude") <= box.east) & (col("max_longitude") >= box.west))
        )
        file_index_df = self.spark.read.parquet(f"{self.path}/directory")
        file_names, n_files, rows_read, n_rows = file_index_df.agg(
            collect_list(when(overlaps_box, col("file_name"))),
            count("*"),
            F.sum(when(overlaps_box, col("n_obs"))),
            F.sum("n_obs"),
        ).first()
        scanned_df = self._scan([f"{self.path}/rows/{name}" for name in file_names])
        matched_df = (
            scanned_df.filter(build_overlap_predicate("place_key", "place_key"))
            .filter(box.holds())
            .drop("place_key")
        )
        return BoxRead(
            matched_df, len(file_names), n_files, rows_read or 0, n_rows or 0
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        return read_paths(self.spark, paths, self.schema)
