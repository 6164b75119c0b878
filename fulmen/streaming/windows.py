"""Incremental windowed aggregations that accept arbitrarily late data."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct, window

from fulmen.functions.numbers import sum_valid_measures
from fulmen.functions.times import utc_timestamp
from fulmen.operators.detector import frame_end_ns, passes_all_filters
from fulmen.operators.gridding import Grid
from fulmen.sources.schemas import to_ddl
from fulmen.sources.workspace import cached, resolve_output_folder
from fulmen.streaming.job import StreamJob
from fulmen.streaming.replay import replay


def _window_start() -> Column:
    return col("window.start").alias("window_start")


class _WindowedAggregation(StreamJob):
    """Add each batch's `totals`, grouped by `keys`, to a date-partitioned table. The stream itself is stateless.

    Each stored row records the id of the last batch added to it, which makes retries idempotent.
    """

    table_name: str
    keys: dict[str, str]
    totals: dict[str, str]

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        schema = self.keys | self.totals | {"last_batch": "bigint", "obs_date": "date"}
        self._counts = self.table(
            self.table_name, to_ddl(schema), list(self.keys), "obs_date"
        )

    @abstractmethod
    def count(self, df: DataFrame) -> DataFrame:
        """Group `df` by `keys` and compute the `totals` columns."""

    def transform(self, df: DataFrame) -> DataFrame:
        return df

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        metadata_columns = {
            "last_batch": lit(batch_id),
            "obs_date": col("window_start").cast("date"),
        }
        with cached(self.count(batch).withColumns(metadata_columns)) as batch_totals:
            self._counts.recover()
            dates = self._counts.partitions_of(batch_totals)
            stored = self._counts.read(dates).select(
                *self.keys, struct(*self.totals, "last_batch").alias("old")
            )
            pending = batch_totals.join(stored, list(self.keys), "left").filter(
                "old IS NULL OR old.last_batch < last_batch"
            )
            running_totals = {
                name: expr(f"{name} + coalesce(old.{name}, 0)") for name in self.totals
            }
            self._counts.upsert(pending.withColumns(running_totals), partitions=dates)

    def result(self) -> DataFrame:
        return self._counts.read().select(*self.keys, *self.totals)


class GridAccumulation(_WindowedAggregation):
    """Maintain `group_maps`: group count and total radiance per ten-minute window and one-degree cell."""

    name = "grid_stream"
    inputs = ("raw_groups",)
    arrival_column = "received_at"
    table_name = "group_maps"
    keys = {"window_start": "timestamp_ntz", "lat_c": "double", "lon_c": "double"}
    totals = {"n_obs": "bigint", "total_radiance": "double"}

    def count(self, groups: DataFrame) -> DataFrame:
        grid = Grid()
        return (
            grid.place(groups)
            .withColumn("time", utc_timestamp("group_time"))
            .groupBy(window("time", "10 minutes"), "iy", "ix")
            .agg(
                F.count("*").alias("n_obs"),
                sum_valid_measures("radiance").alias("total_radiance"),
            )
            .select(_window_start(), *grid.centres(), *self.totals)
        )


class SectorRates(_WindowedAggregation):
    """Maintain `sector_rates`: event count and noise share per camera, in ten-minute windows sliding by five minutes."""

    name = "sector_stream"
    inputs = ("detector_events",)
    # Detector events have no arrival timestamp, so they are replayed in file order.
    arrival_column = "file_id"
    table_name = "sector_rates"
    keys = {"sector": "string", "window_start": "timestamp_ntz"}
    totals = {"n_events": "bigint", "n_passed": "bigint"}

    def count(self, events: DataFrame) -> DataFrame:
        return (
            events.withColumn("time_ns", frame_end_ns())
            .withColumn("time", utc_timestamp("time_ns"))
            .groupBy("sector", window("time", "10 minutes", "5 minutes"))
            .agg(
                F.count("*").alias("n_events"),
                count_if(passes_all_filters()).alias("n_passed"),
            )
            .select("sector", _window_start(), *self.totals)
        )

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .withColumn("noise_share", expr("(n_events - n_passed) / n_events"))
        )


def stream_grid_accumulation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update ten-minute accumulation maps of groups as files arrive."""
    return replay(
        GridAccumulation(spark, resolve_output_folder(spark, out_dir)), data_dir
    )


def stream_sector_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor each camera's event rate and noise share in sliding windows."""
    return replay(SectorRates(spark, resolve_output_folder(spark, out_dir)), data_dir)
