"""Sessionize flashes into lightning episodes per one-degree cell, for warnings and all-clears."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    sequence,
    when,
)

from fulmen.functions.geo import GLOBAL_BBOX, grid_cell_columns
from fulmen.functions.numbers import floor_div
from fulmen.functions.times import MINUTE_NS, utc_date, utc_timestamp
from fulmen.operators.climatology import CELL_KEY
from fulmen.operators.intervals import with_chain_start
from fulmen.operators.skew import salted_join
from fulmen.sources.workspace import (
    cached,
    glob_paths,
    resolve_output_folder,
    write_text,
)
from fulmen.streaming.job import StreamJob
from fulmen.streaming.replay import replay

SESSION_GAP_MINUTES = 30
_TIME_SPAN_COLUMNS = ("first_time", "last_time")


class CellEpisodes(StreamJob):
    """Maintain the `episodes` table. An episode ends when its cell has no flashes for more than thirty minutes.

    A late flash can extend an episode or merge two. An episode merged into an earlier one stays in the table
    as a tombstone, flagged `absorbed`, so that consumers can retract it. Flash ids are stored in `sightings`
    because distinct counts are not additive across merged episodes.

    Time is bucketed into slots as long as the session gap, so all flashes in one cell and slot share an episode.
    """

    name = "episode_stream"
    inputs = ("raw_flashes",)
    arrival_column = "received_at"

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self._sightings = self.table(
            "sightings",
            "cell_y int, cell_x int, slot bigint, flash_id bigint, obs_date date",
            keys=["flash_id", *CELL_KEY, "slot"],
            partition="obs_date",
        )
        self._episodes = self.table(
            "episodes",
            "cell_y int, cell_x int, first_time timestamp_ntz, last_time timestamp_ntz, n_flashes bigint,"
            " first_slot bigint, last_slot bigint, absorbed boolean, first_date date",
            keys=[*CELL_KEY, "first_time"],
            partition="first_date",
        )

    def transform(self, flashes: DataFrame) -> DataFrame:
        return flashes.filter(GLOBAL_BBOX.holds() & isnotnull("flash_time")).select(
            *grid_cell_columns(1),
            floor_div("flash_time", SESSION_GAP_MINUTES * MINUTE_NS).alias("slot"),
            "flash_id",
            utc_timestamp("flash_time").alias("time"),
            utc_date("flash_time").alias("obs_date"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        dates, first_slot, last_slot = batch.agg(
            collect_set("obs_date"), F.min("slot"), F.max("slot")
        ).first()
        if not dates:
            return
        self._episodes.recover()
        self._sightings.insert_missing(batch, dates)
        in_range = (col("last_slot") >= first_slot - 1) & (
            col("first_slot") <= last_slot + 1
        )
        with cached(
            _compute_changed_episodes(batch, self.stored_around(dates).filter(in_range))
        ) as changed:
            days = sequence(
                *[col(column).cast("date") for column in _TIME_SPAN_COLUMNS]
            )
            affected_dates, max_span = (
                changed.select(posexplode(days))
                .agg(collect_set("col"), F.max("pos"))
                .first()
            )
            if max_span > self._longest_days():
                write_text(self.spark, f"{self._episodes.path}.longest/{max_span}", "")
            active = _count_flashes(
                changed, self._sightings.read(affected_dates)
            ).withColumn("absorbed", lit(False))
            tombstones = changed.select(
                *CELL_KEY,
                explode("absorbs").alias("first_time"),
                lit(True).alias("absorbed"),
            )
            updates = active.unionByName(tombstones, allowMissingColumns=True)
            updates_with_date = updates.withColumn(
                "first_date", col("first_time").cast("date")
            )
            self._episodes.upsert(updates_with_date, partitions=affected_dates)

    def result(self) -> DataFrame:
        return (
            self._episodes.read()
            .filter("NOT absorbed")
            .select(*CELL_KEY, *_TIME_SPAN_COLUMNS, "n_flashes")
        )

    def stored_around(self, dates: list[date]) -> DataFrame:
        """Read the episodes that may overlap or adjoin `dates`, pruning partitions by the maximum episode span."""
        offsets = range(-self._longest_days() - 1, 2)
        return self._episodes.read(
            {day + timedelta(offset) for day in dates for offset in offsets}
        ).filter("NOT absorbed")

    def _longest_days(self) -> int:
        """Return the maximum number of date boundaries that any episode has crossed.

        Each new maximum is stored as the name of its own marker file, so no update can be lost.
        """
        markers = glob_paths(self.spark, f"{self._episodes.path}.longest/[0-9]*")
        return max((int(marker.rpartition("/")[2]) for marker in markers), default=0)


def _compute_changed_episodes(
    sightings: DataFrame, stored_episodes: DataFrame
) -> DataFrame:
    """Return the episodes with new sightings. `absorbs` lists the start times of the stored episodes each supersedes."""
    new_intervals = (
        sightings.groupBy(*CELL_KEY, col("slot").alias("first_slot"))
        .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
        .withColumn("last_slot", col("first_slot"))
    )
    intervals = new_intervals.withColumn("is_new", lit(True)).union(
        stored_episodes.select(*new_intervals.columns, lit(False))
    )
    is_superseded = ~col("is_new") & (col("first_time") > col("chain_start"))
    return (
        with_chain_start(
            intervals,
            CELL_KEY,
            _TIME_SPAN_COLUMNS,
            expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"),
        )
        .groupBy(*CELL_KEY, "chain_start")
        .agg(
            F.max("last_time").alias("last_time"),
            F.min("first_slot").alias("first_slot"),
            F.max("last_slot").alias("last_slot"),
            collect_list(when(is_superseded, col("first_time"))).alias("absorbs"),
            bool_or("is_new").alias("is_changed"),
        )
        .filter("is_changed")
        .withColumnRenamed("chain_start", "first_time")
    )


def _count_flashes(episodes: DataFrame, sightings: DataFrame) -> DataFrame:
    episode_columns = [*CELL_KEY, *_TIME_SPAN_COLUMNS, "first_slot", "last_slot"]
    slots = episodes.select(
        *episode_columns, explode(sequence("first_slot", "last_slot")).alias("slot")
    )
    episode_flashes = salted_join(sightings, slots, [*CELL_KEY, "slot"], "flash_id")
    return episode_flashes.groupBy(episode_columns).agg(
        count_distinct("flash_id").alias("n_flashes")
    )


def stream_cell_episodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track lightning episodes per one-degree cell, using a thirty-minute session gap."""
    return replay(CellEpisodes(spark, resolve_output_folder(spark, out_dir)), data_dir)
