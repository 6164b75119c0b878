"""A partitioned Parquet table with a primary key that supports idempotent batch inserts and upserts."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from fulmen.operators.ordering import last_per_key
from fulmen.sources.store import append_rows, read_or_empty, overwrite_partitions
from fulmen.sources.workspace import (
    read_text,
    tidy_scope,
    write_intermediate,
    write_text,
)


@dataclass(frozen=True)
class KeyedTable:
    """The table `name` in `folder`. Rows with equal `keys` must share a value of `partition`, the last column.

    Writes touch only the affected partitions. Partition values are collected to the driver, so they must have low
    cardinality (dates, or a fixed number of buckets) and be valid directory names without escaping. If batches are
    clustered on the `near` column, such as a timestamp, inserts read only existing rows within the batch's range.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: str
    keys: Sequence[str]
    partition: str
    near: str | None = None

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the given partitions, or all by default. The result is empty if nothing has been written yet."""
        if partitions is None:
            return read_or_empty(self.spark, [self.path], self.schema)
        paths = [f"{self.path}/{self.partition}={value}" for value in partitions]
        return read_or_empty(self.spark, paths, self.schema, basePath=self.path)

    def partitions_of(self, df: DataFrame) -> list:
        return sorted(df.agg(collect_set(self.partition)).first()[0])

    def insert_missing(self, df: DataFrame, partitions: list | None = None) -> None:
        """Append the rows whose key is not already in the table. Rows with equal keys must be exact duplicates.

        The input is shuffled once, by key.
        """
        partitions = self.partitions_of(df) if partitions is None else partitions
        if partitions:
            existing = self.around(df, partitions)
            incoming = (
                df.select(existing.columns)
                .repartition(*self.keys)
                .dropDuplicates(self.keys)
            )
            append_rows(
                incoming.join(existing, list(self.keys), "left_anti"),
                self.path,
                self.partition,
            )

    def around(self, df: DataFrame, partitions: list) -> DataFrame:
        """Return the existing rows that could be duplicates of rows in `df`."""
        existing = self.read(partitions)
        if self.near is None or not existing.inputFiles():
            return existing
        return existing.filter(
            col(self.near).between(*df.agg(F.min(self.near), F.max(self.near)).first())
        )

    def upsert(
        self,
        df: DataFrame,
        order_by: Sequence[str] = (),
        partitions: list | None = None,
    ) -> None:
        """Upsert `df`, keeping the latest row per key according to `order_by`. Ties go to the incoming row.

        Merged partitions are fully staged before they overwrite the existing ones. If the overwrite is interrupted,
        the next call completes it first, so rows from earlier batches cannot be lost.
        """
        self.recover()
        partitions = self.partitions_of(df) if partitions is None else partitions
        if not partitions:
            return
        existing = self.read(partitions)
        combined = existing.withColumn("_new", lit(False)).union(
            df.select(*existing.columns, lit(True))
        )
        merged = (
            last_per_key(combined, self.keys, [*order_by, "_new"])
            .drop("_new")
            .hint("rebalance", self.partition)
        )
        if not existing.inputFiles():
            overwrite_partitions(merged, self.path, self.partition)
            return
        with tidy_scope(self.spark):
            staging_path = write_intermediate(merged, f"staged-{self.name}")
            write_text(self.spark, self._pending_note, staging_path)
            self._publish(staging_path)

    def recover(self) -> None:
        """Complete an interrupted `upsert`. Call this before deriving the next update from the table's rows."""
        if staging_path := read_text(self.spark, self._pending_note):
            self._publish(staging_path)

    @property
    def _pending_note(self) -> str:
        return f"{self.path}.pending"

    def _publish(self, staging_path: str) -> None:
        overwrite_partitions(
            self.spark.read.schema(self.schema).parquet(staging_path),
            self.path,
            self.partition,
        )
        write_text(self.spark, self._pending_note, "")
