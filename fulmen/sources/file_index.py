"""A raw table with an index of each file's actual time range, used to skip files in time-range queries.

Declared time ranges are unreliable, since observations can predate their source file by hours.
"""

import logging
import posixpath
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, substring_index

from fulmen.functions.times import merge_time_summary_aggs, time_summary_aggs, utc_date
from fulmen.operators.skew import BY_SOURCE_PARTITION, HotKeys
from fulmen.sources.layouts import list_data_files, read_grouped_by_schema
from fulmen.sources.parts import select_parts_to_compact, publish_state
from fulmen.sources.store import COMPRESSION, append_atomically, repartition_by_range
from fulmen.sources.tables import (
    FILE_INDEX_PATH,
    MERGED_INDEX_PATH,
    IndexParts,
    Reach,
    in_reach,
    union_by_name,
)
from fulmen.sources.workspace import exists, materialize, generate_run_id, tidy_scope

log = logging.getLogger(__name__)

ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class IndexedTable:
    """A table of the Parquet files under `path`, whose rows have a `file_id` and the raw timestamp `time_ns`.

    The index, at `<path>/_file_index`, has one entry per data file and source file (`file_id`) with rows in it.
    Rows and entries are append-only, and each batch is atomic. Jobs discover the index automatically and also read
    any unindexed files; given `files` as the table location, they trust the index and skip the directory listing.

    Index batches are compacted whenever `merge_after` of them accumulate, which keeps the index to a few files.
    """

    spark: SparkSession
    path: str
    time_ns: Column
    merge_after: int = 16

    def add(self, df: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Append and index the rows of source files that are not already in the table.

        Rows are sorted by time and partitioned by date, so an early outlier does not widen a data file's time range.
        """
        self.update()
        with tidy_scope(self.spark):
            row_counts = df.groupBy("file_id").agg(count("*").alias("n"))
            existing_ids = (
                self.entries().select("file_id", lit(True).alias("held")).distinct()
            )
            files = materialize(
                row_counts.join(existing_ids, "file_id", "left"), "delivered-files"
            )
            n_files, n_existing = files.agg(count("*"), count("held")).first()
            if n_existing == n_files:
                return
            if n_existing:
                new_df = HotKeys.among(files, ["file_id"]).join(
                    df, files.filter("held"), BY_SOURCE_PARTITION, "left_anti"
                )
                df = new_df.select(df.columns)
            partitioned = repartition_by_range(
                df.withColumn("_time", self.time_ns), "_time"
            )
            sorted_df = partitioned.withColumn(
                "raw_date", utc_date("_time")
            ).sortWithinPartitions("raw_date", "_time")
            append_atomically(
                sorted_df.drop("_time"),
                self.path,
                "raw_date",
                maxRecordsPerFile=rows_per_file,
            )
        self.update()

    def update(self) -> list[str]:
        """Index any unindexed data files, from any writer, and return their names. No other data file is opened."""
        if not exists(self.spark, self.path):
            return []
        files = list_data_files(self.spark, [self.path])
        if not all(self._root in file for file in files):
            raise ValueError(
                f"{self.path} is a single file, and only a folder of files can have an index"
            )
        indexed = set(self.files())
        names = (file.rpartition(self._root)[2] for file in files)
        if not (
            new_files := [
                name for name in names if f"{self.path}/{name}" not in indexed
            ]
        ):
            return []

        encoded_path = substring_index("_metadata.file_path", self._root, -1).alias(
            "stored_file"
        )
        columns = (
            encoded_path,
            col("file_id").cast("long"),
            self.time_ns.alias("time_ns"),
        )
        scans = read_grouped_by_schema(
            self.spark, [f"{self.path}/{name}" for name in new_files]
        )
        timestamps = union_by_name(scan.select(*columns) for scan in scans)
        time_ranges = timestamps.groupBy("stored_file", "file_id").agg(
            *time_summary_aggs()
        )
        time_ranges = time_ranges.withColumn(
            "stored_file", expr("url_decode(replace(stored_file, '+', '%2B'))")
        )
        # Each file also gets an entry with no time range; otherwise every update would rescan the empty files.
        entries = union_by_name(
            [
                time_ranges,
                self.spark.createDataFrame(pa.table({"stored_file": new_files})),
            ]
        )
        append_atomically(
            entries.hint("rebalance").sortWithinPartitions("first_time_ns"),
            f"{self.path}/{FILE_INDEX_PATH}",
        )
        self._merge_entries()
        log.info("Indexed %d files of %s", len(new_files), self.path)
        return new_files

    def entries(self) -> DataFrame:
        return IndexParts.of(self.spark, self.path).read(self.spark, self.path)

    def spans(self) -> DataFrame:
        """Return the row count and the min and max raw timestamp per source `file_id`, reading only the index."""
        return (
            self.entries()
            .filter("n_obs > 0")
            .groupBy("file_id")
            .agg(*merge_time_summary_aggs())
        )

    def files(self, time_range: Reach = None) -> list[str]:
        """List the data files with an index entry overlapping `time_range`, or all indexed files if it is None."""
        entries = (
            self.entries()
            if time_range is None
            else self.entries().filter(in_reach(time_range))
        )
        return sorted(
            f"{self.path}/{name}"
            for (name,) in entries.select("stored_file").distinct().collect()
        )

    def _merge_entries(self) -> None:
        merged, batches = IndexParts.of(self.spark, self.path)
        if len(batches) < self.merge_after:
            return
        parts_to_compact = {
            name: merged.pop(name)
            for name in select_parts_to_compact(merged, len(batches))
        }
        folder = f"{self.path}/{MERGED_INDEX_PATH}"
        name = generate_run_id()
        entries = IndexParts(parts_to_compact, batches).read(self.spark, self.path)
        sorted_df = repartition_by_range(entries, "first_time_ns").sortWithinPartitions(
            "first_time_ns"
        )
        sorted_df.write.parquet(f"{folder}/{name}", compression=COMPRESSION)
        merged[name] = len(batches) + sum(parts_to_compact.values())
        publish_state(self.spark, folder, {"merged": merged, "last_batch": batches[-1]})

    @property
    def _root(self) -> str:
        """The path segment preceding each data file's name. Names are relative so that the table can be moved."""
        return f"/{posixpath.basename(self.path)}/"
