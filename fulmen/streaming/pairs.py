"""Stream-stream join of groups to their flashes. The two products arrive separately and in either order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    try_subtract,
)

from fulmen.functions.numbers import floor_div
from fulmen.functions.times import SECOND_US, from_micros, to_micros
from fulmen.operators.skew import salted_join
from fulmen.sources.workspace import cached, resolve_output_folder
from fulmen.streaming.job import StreamJob
from fulmen.streaming.replay import replay

# A flash and a group match only if their arrival times differ by at most this much.
MAX_ARRIVAL_GAP_US = 3_600 * SECOND_US


class FlashGroupJoin(StreamJob):
    """Maintain the `flash_groups` table, with one row per group version and matching flash version.

    Both inputs are buffered in the `arrivals` table, partitioned by arrival date. A batch is joined only to
    rows received within an hour of it but, unlike with a watermark, buffered rows are never evicted.
    """

    name = "pair_stream"
    inputs = ("raw_groups", "raw_flashes")
    arrival_column = "received_at"

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self._arrivals = self.table(
            "arrivals",
            "is_flash boolean, id bigint, file_id bigint, flash_id bigint, time_ns bigint, number_of_groups int,"
            " received_us bigint, received_on date",
            keys=["id", "file_id", "is_flash"],
            partition="received_on",
            near="received_us",
        )
        self._pairs = self.table(
            "flash_groups",
            "group_id bigint, group_file_id bigint, flash_file_id bigint, flash_id bigint, offset_ns bigint,"
            " number_of_groups int, received_us bigint, received_on date",
            keys=["group_id", "group_file_id", "flash_file_id"],
            partition="received_on",
            near="received_us",
        )

    def transform(self, groups: DataFrame, flashes: DataFrame) -> DataFrame:
        def to_arrivals(df: DataFrame, kind: str, *extra_columns: str) -> DataFrame:
            return df.filter(isnotnull("flash_id")).select(
                lit(kind == "flash").alias("is_flash"),
                col(f"{kind}_id").alias("id"),
                "file_id",
                "flash_id",
                col(f"{kind}_time").alias("time_ns"),
                to_micros("received_at").alias("received_us"),
                col("received_at").cast("date").alias("received_on"),
                *extra_columns,
            )

        streams = to_arrivals(flashes, "flash", "number_of_groups"), to_arrivals(
            groups, "group"
        )
        return DataFrame.unionByName(*streams, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        date_sets = [
            collect_set(_offset_received_date(offset_us))
            for offset_us in (-MAX_ARRIVAL_GAP_US, 0, MAX_ARRIVAL_GAP_US)
        ]
        dates_before, dates, dates_after, min_us, max_us = batch.agg(
            *date_sets, F.min("received_us"), F.max("received_us")
        ).first()
        if not dates:
            return
        nearby_dates = sorted({*dates_before, *dates_after})
        in_range = col("received_us").between(
            min_us - MAX_ARRIVAL_GAP_US, max_us + MAX_ARRIVAL_GAP_US
        )
        # Join the batch before storing it, so that only rows from earlier batches are read from the table.
        candidates = (
            self._arrivals.read(nearby_dates).unionByName(batch).filter(in_range)
        )
        flashes = candidates.filter("is_flash").join(
            batch.select("flash_id").distinct(), "flash_id", "left_semi"
        )
        # Duplicate flashes would fan out the join. Duplicate groups only repeat pairs, which are deduplicated on insert.
        flash_versions = flashes.dropDuplicates(["flash_id", "file_id"])
        with cached(
            _join_groups_to_flashes(candidates.filter(~col("is_flash")), flash_versions)
        ) as pairs:
            self._pairs.insert_missing(pairs, nearby_dates)
        self._arrivals.insert_missing(batch, dates)

    def result(self) -> DataFrame:
        return self._pairs.read().drop("received_us", "received_on")


def _offset_received_date(offset_us: int) -> Column:
    return from_micros(f"received_us + {offset_us}").cast("date")


def _join_groups_to_flashes(groups: DataFrame, flashes: DataFrame) -> DataFrame:
    """Join on flash id and arrival-hour bucket, so that versions received far apart are never compared."""
    hour = floor_div("received_us", MAX_ARRIVAL_GAP_US)
    exploded_flashes = flashes.select(
        "flash_id",
        explode(sequence(hour - 1, hour + 1)).alias("hour"),
        struct(flashes.columns).alias("flash"),
    )
    return (
        salted_join(
            groups.withColumn("hour", hour),
            exploded_flashes,
            ["flash_id", "hour"],
            "id",
        )
        .filter(
            F.abs(col("received_us") - col("flash.received_us")) <= MAX_ARRIVAL_GAP_US
        )
        .select(
            col("id").alias("group_id"),
            col("file_id").alias("group_file_id"),
            col("flash.file_id").alias("flash_file_id"),
            "flash_id",
            try_subtract("time_ns", "flash.time_ns").alias("offset_ns"),
            "flash.number_of_groups",
            "received_us",
            "received_on",
        )
    )


def stream_flash_group_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join incoming groups to the versions of their flash that were received within an hour of them."""
    return replay(
        FlashGroupJoin(spark, resolve_output_folder(spark, out_dir)), data_dir
    )
