"""Base class for streaming jobs: file sources, checkpointing and micro-batch writes to tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fulmen.sources.keyed_table import KeyedTable
from fulmen.sources.schemas import TABLE_SCHEMAS, to_ddl
from fulmen.sources.tables import table_path
from fulmen.sources.workspace import cached, tidy_scope

MAX_FILES_PER_BATCH = 10_000


class StreamJob(ABC):
    """Stream files from the `<landing_dir>/<input>.parquet` directories and maintain tables in `<out_dir>/<name>`.

    Spark retries the uncommitted micro-batch after a failure, so `apply` must be idempotent. Together with
    the checkpoint stored next to the tables, this gives exactly-once semantics.
    """

    name: str
    inputs: tuple[str, ...]
    arrival_column: str

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.folder = spark, f"{out_dir}/{self.name}"

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the stream whose micro-batches are passed to `apply`, given one stream per input."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Batch ids increase, and a retried batch keeps its id."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the result for all files processed so far from the stored tables."""

    def start(
        self,
        landing_dir: str,
        max_files_per_batch: int = MAX_FILES_PER_BATCH,
        **trigger,
    ) -> StreamingQuery:
        """Start the query from its checkpoint. `trigger` is forwarded to `DataStreamWriter.trigger`."""
        streams = [
            self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
            .option("maxFilesPerTrigger", max_files_per_batch)
            .parquet(table_path(landing_dir, name))
            for name in self.inputs
        ]
        return (
            self.transform(*streams)
            .writeStream.option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger or {"processingTime": "1 minute"})
            .foreachBatch(self._apply_cached)
            .start()
        )

    def catch_up(
        self, landing_dir: str, max_files_per_batch: int = MAX_FILES_PER_BATCH
    ) -> None:
        """Process the files that arrived since the last run, then stop."""
        self.start(
            landing_dir, max_files_per_batch, availableNow=True
        ).awaitTermination()

    def table(
        self,
        name: str,
        schema: str,
        keys: list[str],
        partition: str,
        near: str | None = None,
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.folder, name, schema, keys, partition, near)

    def _apply_cached(self, batch: DataFrame, batch_id: int) -> None:
        with tidy_scope(self.spark), cached(batch):
            self.apply(batch, batch_id)
