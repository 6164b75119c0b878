"""Maintain a current-state table of raw flashes, upserting redelivered flashes over their earlier versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, pmod, shiftright

from fulmen.functions.numbers import replace_nans_with_nulls
from fulmen.operators.ordering import last_per_key
from fulmen.sources.keyed_table import KeyedTable
from fulmen.sources.schemas import DELIVERY_ORDER
from fulmen.sources.tables import read_table
from fulmen.sources.workspace import resolve_output_folder
from fulmen.streaming.replay import arrival_batch_filters

# IDs are sequential and bucketed in ranges of 2**22, so a batch only touches a few buckets.
_BUCKET_BITS = 22
_NUM_BUCKETS = 4_096
_VERSION_COLUMNS = [
    "flash_id",
    "file_id",
    "flash_time",
    "latitude",
    "longitude",
    "radiance",
    "received_at",
    "bucket",
]


class CurrentFlashes:
    """The `current_flashes` table. Applying batches is idempotent and order-independent."""

    def __init__(self, spark: SparkSession, folder: str):
        self._current = KeyedTable(
            spark,
            folder,
            "current_flashes",
            "flash_id bigint, file_id bigint, flash_time bigint, latitude double, longitude double,"
            " radiance double, received_at timestamp_ntz, n_versions bigint, bucket int",
            keys=["flash_id"],
            partition="bucket",
        )
        # Track which files delivered each flash, to distinguish a replayed batch from a new version.
        self._deliveries = KeyedTable(
            spark,
            folder,
            "flash_deliveries",
            "flash_id bigint, file_id bigint, bucket int",
            keys=["flash_id", "file_id"],
            partition="bucket",
        )

    def apply(self, batch_df: DataFrame) -> None:
        bucket = pmod(shiftright("flash_id", _BUCKET_BITS), lit(_NUM_BUCKETS)).cast(
            "int"
        )
        incoming_df = batch_df.withColumn("bucket", bucket).select(_VERSION_COLUMNS)
        buckets = self._current.partitions_of(incoming_df)
        self._current.recover()
        self._deliveries.insert_missing(incoming_df, buckets)

        incoming_keys = incoming_df.select("flash_id").distinct()
        version_counts = (
            self._deliveries.read(buckets)
            .groupBy("flash_id")
            .agg(count("*").alias("n_versions"))
        )
        existing_df = (
            self._current.read(buckets)
            .join(incoming_keys, "flash_id", "left_semi")
            .select(_VERSION_COLUMNS)
        )
        latest_df = last_per_key(
            existing_df.union(incoming_df), ["flash_id"], DELIVERY_ORDER
        )
        self._current.upsert(
            latest_df.join(version_counts, "flash_id"), partitions=buckets
        )

    def read(self) -> DataFrame:
        return self._current.read().drop("bucket")


def flash_redelivery_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert raw flashes into `current_flashes` batch by batch, replaying the first batch at the end."""
    flashes = read_table(spark, data_dir, "raw_flashes")
    table = CurrentFlashes(spark, resolve_output_folder(spark, out_dir))
    batch_filters = arrival_batch_filters(flashes, "received_at", batches)
    for batch_filter in [*batch_filters, batch_filters[0]]:
        table.apply(flashes.filter(batch_filter))
    return replace_nans_with_nulls(table.read())
