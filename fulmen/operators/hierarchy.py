"""Assembly of one corrected record per flash, with its groups and their events nested inside.

Events dominate the data volume, so they are shuffled only twice: by group, then to the task that writes their record.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    count,
    explode,
    grouping,
    isnotnull,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
)

from fulmen.functions.times import utc_date
from fulmen.operators.correction import RawTimes, correct
from fulmen.operators.events import (
    PIXEL_COLUMNS,
    assemble_events,
    event_count,
    event_group_numbers,
)
from fulmen.operators.lookup import ShiftLookup
from fulmen.operators.ordering import last_per_key, top_n_per_group
from fulmen.operators.skew import HotKeys, salted_join
from fulmen.sources.schemas import DELIVERY_ORDER
from fulmen.sources.store import with_range_index
from fulmen.sources.tables import union_by_name
from fulmen.sources.workspace import materialize

# Number of groups and events that one task can sort and nest in memory.
ROWS_PER_TASK = 400_000

_GROUP_KEY = ["cycle_id", "group_no"]
_CHUNK_KEY = ["file_id", "chunk_no"]
# Partition a cycle's groups in blocks of 2**8, because adjacent rows compress better together.
_BUNDLE_BITS = 8
# Columns that groups and events inherit from their flash.
_FLASH_PARTITION_COLUMNS = ["flash_id", "flash_date", "_range"]
# Structs sort by field order, so the time must come first.
_EVENT_FIELDS = [
    "time_ns",
    "sector",
    *PIXEL_COLUMNS,
    "latitude",
    "longitude",
    "radiance",
]
_GROUP_FIELDS = [
    "time_ns",
    "group_id",
    *_GROUP_KEY,
    "latitude",
    "longitude",
    "radiance",
]


@dataclass(frozen=True)
class Hierarchy:
    """The latest version of every flash and group, the raw event chunks, and the landing times of their files."""

    flashes: DataFrame
    groups: DataFrame
    chunks: DataFrame
    groups_of_chunks: DataFrame
    files: DataFrame
    large_flashes: HotKeys
    n_groups: int
    n_events: int

    @classmethod
    def of(
        cls, flashes: DataFrame, groups: DataFrame, chunks: DataFrame, files: DataFrame
    ) -> "Hierarchy":
        large_flashes, n_groups = _profile_groups(groups)
        groups_of_chunks, n_events = _profile_chunks(chunks)
        return cls(
            materialize(
                last_per_key(flashes, ["flash_id"], DELIVERY_ORDER), "current-flashes"
            ),
            last_per_key(
                groups.select("flash_id", *_GROUP_FIELDS, *DELIVERY_ORDER),
                ["group_id"],
                DELIVERY_ORDER,
            ),
            chunks,
            groups_of_chunks,
            files.select("file_id", "landed_at"),
            large_flashes,
            n_groups,
            n_events,
        )

    def sizes(self) -> tuple[int, int]:
        """Return the group and event counts, including those not in any record. Duplicate chunks count once."""
        return self.n_groups, self.n_events

    def records(self, lookup: ShiftLookup) -> DataFrame:
        """Return each flash with nested `groups` and their `events`, both sorted by corrected time.

        All three levels are corrected using the flash's date. A group's events come from the latest file that
        contains any. Rows without a corrected time are dropped along with their children. The result is
        range-partitioned by ascending corrected flash time, so it can be written without another shuffle.
        """

        def apply_correction(df: DataFrame) -> DataFrame:
            return correct(df, lookup, col("flash_date")).filter(isnotnull("time_ns"))

        def build_child_rows(
            df: DataFrame, fields: list[str], struct_name: str
        ) -> DataFrame:
            return apply_correction(df).select(
                "_range", "flash_id", "group_id", struct(*fields).alias(struct_name)
            )

        shuffle_partitions = int(
            self.flashes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_partitions = max(
            math.ceil(sum(self.sizes()) / ROWS_PER_TASK), shuffle_partitions
        )
        bounds = RawTimes.of(self.flashes, tasks=n_partitions).corrected_bounds(lookup)
        dated_flashes = self.flashes.withColumn("flash_date", utc_date("time_ns"))
        flashes = materialize(
            with_range_index(
                apply_correction(dated_flashes), "_range", "time_ns", bounds
            ),
            "corrected-flashes",
        )
        groups = self.large_flashes.join(
            self.groups.filter(isnotnull("flash_id")),
            flashes.select(_FLASH_PARTITION_COLUMNS),
            "group_id",
        )
        flash_struct = struct(*[f"`{name}`" for name in self.flashes.columns])
        levels = [
            flashes.select("_range", "flash_id", flash_struct.alias("flash")),
            build_child_rows(groups, _GROUP_FIELDS, "group"),
            build_child_rows(
                self._events_of(groups, n_partitions), _EVENT_FIELDS, "event"
            ),
        ]
        return _build_nested_records(
            union_by_name(levels).repartitionById(len(bounds) + 1, "_range")
        )

    def _events_of(self, groups: DataFrame, n_partitions: int) -> DataFrame:
        """Return the events from each group's latest file. Inputs are co-partitioned by group to avoid reshuffling."""
        join_key = ["_task", *_GROUP_KEY]

        def partition_by_group(df: DataFrame) -> DataFrame:
            partition_id = pmod(
                F.hash("cycle_id", shiftright("group_no", _BUNDLE_BITS)),
                lit(n_partitions),
            )
            return (
                df.dropna(subset=_GROUP_KEY)
                .withColumn("_task", partition_id)
                .repartitionById(n_partitions, "_task")
            )

        events = assemble_events(self.chunks)
        landed_chunks = salted_join(
            self.groups_of_chunks, self.files, ["file_id"], "chunk_no", "left"
        )
        group_files = landed_chunks.select(
            "cycle_id", "landed_at", "file_id", explode("group_no").alias("group_no")
        )
        latest_files = last_per_key(
            partition_by_group(group_files), join_key, ["landed_at", "file_id"]
        )
        parent_groups = partition_by_group(
            groups.select(*_GROUP_KEY, "group_id", *_FLASH_PARTITION_COLUMNS)
        ).join(latest_files, join_key)
        deduplicated_events = top_n_per_group(
            partition_by_group(events),
            [*join_key, *_CHUNK_KEY, "sector", "event_no"],
            ["time_ns"],
            1,
        )
        return deduplicated_events.join(parent_groups, [*join_key, "file_id"])


def _profile_groups(groups: DataFrame) -> tuple[HotKeys, int]:
    """Find the hot keys (flashes with very many groups) and count distinct groups in a single pass."""
    grouped = groups.groupingSets([["flash_id"], ["group_id"]], "flash_id", "group_id")
    counts = grouped.agg(count("*").alias("n"), grouping("flash_id").alias("is_group"))
    metrics = Observation()
    counts_per_flash = counts.observe(metrics, F.sum("is_group").alias("n")).filter(
        isnotnull("flash_id")
    )
    return HotKeys.among(counts_per_flash, ["flash_id"]), metrics.get["n"] or 0


def _profile_chunks(chunks: DataFrame) -> tuple[DataFrame, int]:
    """Return the group numbers in each distinct chunk and those chunks' total event count, in a single pass."""
    summaries = chunks.select(
        *_CHUNK_KEY,
        "cycle_id",
        event_group_numbers().alias("group_no"),
        event_count().alias("n"),
    )
    metrics = Observation()
    distinct_chunks = (
        summaries.distinct().observe(metrics, F.sum("n").alias("n")).drop("n")
    )
    return materialize(distinct_chunks, "groups-of-chunks"), metrics.get["n"] or 0


def _build_nested_records(levels: DataFrame) -> DataFrame:
    """Nest `flash`, `group` and `event` rows into records within each `_range` partition, without a shuffle."""
    flash, group = (any_value(name, True).alias(name) for name in ("flash", "group"))
    events = sort_array(collect_list(when(isnotnull("group_id"), col("event")))).alias(
        "events"
    )
    groups = sort_array(
        collect_list(col("group").withField("events", col("events")))
    ).alias("groups")
    by_group = levels.groupBy("_range", "flash_id", "group_id").agg(
        flash, group, events
    )
    return (
        by_group.groupBy("_range", "flash_id")
        .agg(flash, groups)
        .select("flash.*", "groups")
    )
