"""An append-only Parquet table bucketed by key, so that joins on that key never shuffle the table."""

import re
import secrets
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fulmen.session import tuned
from fulmen.sources.parts import publish_state, read_state
from fulmen.sources.store import COMPRESSION
from fulmen.sources.workspace import Folder, generate_run_id

# Captures the bucket ID from the name of a file written by Spark.
_BUCKET_FILE_PATTERN = re.compile(r"part-.*_([0-9]+)\.c[0-9]+\.")


@dataclass(frozen=True)
class BucketedTable:
    """A table at `path` in Spark's bucketed layout. `keys` must be non-null, and `n_buckets` must never change.

    Spark only supports bucketing through its catalog. The table is registered as an external table only while a
    query is being planned, so it needs no metastore and any session can open it.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    n_buckets: int

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        with self._registered() as table_name:
            return self.spark.table(table_name)

    def alike(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to match the table's bucketing."""
        return df.repartition(self.n_buckets, *self.keys)

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join `df` with the table on the bucket keys. Only `df` is shuffled."""
        return self.alike(df).join(self.read().hint("merge"), list(self.keys), how)

    def append(self, df: DataFrame) -> None:
        """Append rows already partitioned with `alike`, which adds at most one file per bucket."""
        # Spark may push a join below `alike`, and would then repartition the table to match an earlier shuffle.
        with self._registered() as table_name, tuned(
            self.spark, "spark.sql.shuffle.partitions", self.n_buckets
        ):
            df.select(self.spark.table(table_name).columns).write.insertInto(table_name)

    def insert_missing(self, df: DataFrame) -> None:
        """Deduplicate `df` and append the rows that are not already in the table."""
        existing = self.read().hint("merge")
        incoming = self.alike(df.select(existing.columns)).distinct()
        conditions = [incoming[name] == existing[name] for name in self.keys]
        conditions += [
            incoming[name].eqNullSafe(existing[name])
            for name in existing.drop(*self.keys).columns
        ]
        # By default, Spark shuffles both sides when the join keys include columns beyond the bucket keys.
        with tuned(
            self.spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
        ):
            self.append(incoming.join(existing, conditions, "left_anti"))

    def compact(self, most_files: int = 1) -> str | None:
        """Rewrite each bucket as one sorted file if any has more than `most_files`, and return the obsolete directory.

        Nothing is shuffled or deleted. The new files become visible atomically. Concurrent appends are not allowed.
        """
        old_path = self._location()
        generation = generate_run_id()
        file_counts = Counter(
            match[1]
            for name in Folder(self.spark, old_path).names()
            if (match := _BUCKET_FILE_PATTERN.match(name))
        )
        if max(file_counts.values(), default=0) <= most_files:
            return None
        # Force a bucketed scan, which Spark would otherwise skip for a query with no join or aggregation.
        force_bucketed_scan = tuned(
            self.spark, "spark.sql.sources.bucketing.autoBucketedScan.enabled", "false"
        )
        with force_bucketed_scan, self._registered(
            f"{self._generations}/{generation}"
        ) as table_name:
            self.read().write.insertInto(table_name)
        publish_state(self.spark, self._generations, {"generation": generation})
        return old_path

    @property
    def _generations(self) -> str:
        return f"{self.path}.compacted"

    def _location(self) -> str:
        generation = read_state(self.spark, self._generations).get("generation")
        return f"{self._generations}/{generation}" if generation else self.path

    @contextmanager
    def _registered(self, path: str | None = None) -> Iterator[str]:
        table_name = f"fulmen_{uuid.uuid4().hex}"
        keys = ", ".join(self.keys)
        folder = Folder(self.spark, path or self._location())
        folder.make("")
        location = folder.qualified().replace("\\", "\\\\").replace("'", "\\'")
        # A unique attempt ID prevents this write from committing files left behind by a crashed one.
        self.spark.sql(
            f"""CREATE TABLE {table_name} ({self.schema}) USING parquet
            OPTIONS (compression '{COMPRESSION}', 'mapreduce.job.application.attempt.id' '{secrets.randbits(31)}')
            CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"""
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
