"""Streaming ingestion of the catalogue feed and incoming archives."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    date_from_unix_date,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
)

from fulmen.functions.names import CYCLE_KEY, data_date
from fulmen.operators import catalog
from fulmen.sources import archives
from fulmen.sources.registry import Registry
from fulmen.sources.store import overwrite_partitions, repartition_by_range
from fulmen.sources.tables import read_table
from fulmen.sources.workspace import cached, materialize, resolve_output_folder, tidied
from fulmen.streaming.job import StreamJob
from fulmen.streaming.replay import replay


def _to_partition_date(date_text: Column | str) -> Column:
    """Parse a yyyyMMdd string into a partition date. Invalid dates and years outside 20xx map to 1970-01-01."""
    parsed_date = regexp_replace(date_text, r"\A(20..)(..)(..)\z", "$1-$2-$3").try_cast(
        "date"
    )
    return coalesce(parsed_date, date_from_unix_date(lit(0)))


class NewProducts(StreamJob):
    """Maintain the `queue` table, with one entry for each cycle that is listed remotely but has no local file."""

    name = "catalog_stream"
    inputs = ("remote_products",)
    arrival_column = "published_at"

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        registry: Registry,
        local_files: DataFrame,
    ):
        super().__init__(spark, out_dir)
        self._registry = registry
        local_cycles = catalog.all_local_cycles(
            catalog.index_local_files(local_files)
        ).select(CYCLE_KEY)
        # Sort by date so that predicate pushdown skips the row groups outside a batch's dates.
        self._held = materialize(
            repartition_by_range(local_cycles, "date_text").sortWithinPartitions(
                "date_text"
            ),
            "held-cycles",
        )
        cycle_ddl = (
            "prefix string, date_text string, counter string, product_name string"
        )
        self._issues = self.table(
            "issues",
            f"{cycle_ddl}, published_at timestamp_ntz, data_day date",
            ["product_name"],
            "data_day",
        )
        self._queue = self.table(
            "queue",
            f"{cycle_ddl}, n_issues bigint, first_published timestamp_ntz, data_day date",
            CYCLE_KEY,
            "data_day",
        )
        self._rejected = self.table(
            "rejected_names",
            "product_name string, reason string",
            ["product_name"],
            "reason",
        )

    def transform(self, listings: DataFrame) -> DataFrame:
        registered = listings.filter(
            self._registry.product_of("collection_code").isNotNull()
        )
        return catalog.with_name_fields(
            registered.select("product_name", "published_at")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._rejected.insert_missing(catalog.rejected_names(batch))
        local_cycles = self._held.filter(
            col("date_text").isin(batch.agg(collect_set("date_text")).first()[0])
        )
        missing = catalog.find_missing_products(
            batch.distinct(), local_cycles
        ).withColumn("data_day", _to_partition_date("date_text"))
        with cached(missing):
            partitions = self._issues.partitions_of(missing)
            self._issues.insert_missing(missing, partitions)
        issues_by_cycle = self._issues.read(partitions).groupBy(*CYCLE_KEY, "data_day")
        entries = issues_by_cycle.agg(
            F.max(struct("published_at", "product_name"))["product_name"].alias(
                "product_name"
            ),
            count("*").alias("n_issues"),
            F.min("published_at").alias("first_published"),
        )
        overwrite_partitions(
            entries.hint("rebalance", "data_day"), self._queue.path, "data_day"
        )

    def result(self) -> DataFrame:
        return self._queue.read().drop("data_day")


class ArchiveIngest(StreamJob):
    """Upsert the latest version of each data file into `bodies` and record corrupt archives in `bad_archives`.

    The payload of each version is written once, to `contents`, so replacing a file rewrites only metadata rows.
    """

    name = "archive_stream"
    inputs = ("zip_archives",)
    arrival_column = "landed_at"

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        archive_ddl = "archive_id bigint, landed_at timestamp_ntz"
        self._bodies = self.table(
            "bodies",
            f"member_name string, {archive_ddl}, size_bytes bigint, sha256 string, data_day date",
            keys=["member_name"],
            partition="data_day",
        )
        self._contents = self.table(
            "contents",
            "member_name string, archive_id bigint, content binary, data_day date",
            keys=["archive_id", "member_name"],
            partition="data_day",
        )
        self._bad = self.table(
            "bad_archives",
            f"{archive_ddl}, zip_path string, error string, landed_on date",
            ["archive_id"],
            "landed_on",
        )

    def transform(self, zip_archives: DataFrame) -> DataFrame:
        return archives.unpack(zip_archives)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._bad.insert_missing(
            archives.bad_archives(batch).withColumn(
                "landed_on", col("landed_at").cast("date")
            )
        )
        bodies = archives.bodies(batch).withColumn(
            "data_day", _to_partition_date(data_date("member_name"))
        )
        partitions = self._bodies.partitions_of(bodies)
        self._contents.insert_missing(bodies, partitions)
        with_metadata = bodies.withColumns(
            {"size_bytes": length("content"), "sha256": sha2("content", 256)}
        )
        self._bodies.upsert(with_metadata, archives.LANDING_ORDER, partitions)

    def result(self) -> DataFrame:
        return self._bodies.read().select(
            "member_name", "archive_id", "size_bytes", "sha256"
        )

    def current_bodies(self) -> DataFrame:
        """Return the latest version of each data file, including its `content`."""
        return self._contents.read().join(
            self._bodies.read(), ["archive_id", "member_name", "data_day"]
        )


@tidied
def stream_new_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Queue each missing product once, deduplicating repeated catalogue listings and re-issues."""
    registry = Registry.load(spark, data_dir)
    local_files = read_table(spark, data_dir, "local_files")
    return replay(
        NewProducts(
            spark, resolve_output_folder(spark, out_dir), registry, local_files
        ),
        data_dir,
    )


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpack archives as they arrive and keep the latest version of each data file."""
    return replay(ArchiveIngest(spark, resolve_output_folder(spark, out_dir)), data_dir)
