"""Write flashes, groups and events together as nested records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, flatten, inline, size

from fulmen.functions.numbers import replace_nans_with_nulls
from fulmen.functions.times import utc_date
from fulmen.operators.hierarchy import Hierarchy
from fulmen.operators.lookup import ShiftLookup
from fulmen.plans.correction.products import build_shift_lookup
from fulmen.sources.store import DataSetStore
from fulmen.sources.tables import read_observations, read_table
from fulmen.sources.workspace import resolve_output_folder, tidied

log = logging.getLogger(__name__)

_BOUNDING_BOX_EXPRS = [
    f"array_{agg_name}(filter(events.{axis}, degrees -> NOT isnan(degrees))) AS {side}"
    for side, agg_name, axis in (
        ("north", "max", "latitude"),
        ("south", "min", "latitude"),
        ("west", "min", "longitude"),
        ("east", "max", "longitude"),
    )
]
# Spark only prunes fields of nested arrays if the read schema omits them. One event field is enough for counting.
_COUNT_READ_SCHEMA = "groups array<struct<cycle_id: {cycle_id}, group_no: {group_no}, events: array<struct<sector: string>>>>"


@tidied
def flash_hierarchy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lookup: ShiftLookup | None = None,
) -> DataFrame:
    """Write corrected flashes with their groups and events to `flash_records` by day, and summarise each record."""
    flashes_df, groups_df = (
        read_observations(spark, data_dir, name)
        for name in ("raw_flashes", "raw_groups")
    )
    chunks_df, files_df = (
        read_table(spark, data_dir, name)
        for name in ("raw_event_chunks", "local_files")
    )
    hierarchy = Hierarchy.of(flashes_df, groups_df, chunks_df, files_df)
    lookup = lookup or build_shift_lookup(spark, data_dir).materialized()

    store = DataSetStore(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/flash_records",
        "obs_date",
        keeps_lists=True,
    )
    write_result = store.save(
        hierarchy.records(lookup), utc_date("time_ns"), is_spread=True
    )
    summary_df = (
        store.read_back(write_result)
        .withColumn("events", flatten("groups.events"))
        .selectExpr(
            "flash_id",
            "time_ns",
            "latitude",
            "longitude",
            "groups.group_id AS group_ids",
            "bigint(array_size(events)) AS n_events",
            *_BOUNDING_BOX_EXPRS,
        )
    )

    # Groups with the same cycle_id and group_no share their events, so count those events only once.
    saved_groups_df = store.read_named(
        write_result.names, _COUNT_READ_SCHEMA.format_map(dict(groups_df.dtypes))
    ).select(inline("groups"))
    counts_df = saved_groups_df.groupBy("cycle_id", "group_no").agg(
        count("*"), F.max(size("events"))
    )
    saved_counts = counts_df.agg(
        *[F.sum(col(name)) for name in counts_df.columns[2:]]
    ).first()
    unmatched_counts = [
        n_total - (n_saved or 0)
        for n_total, n_saved in zip(hierarchy.sizes(), saved_counts)
    ]
    log.info("%d groups and %d events are in no record", *unmatched_counts)
    return replace_nans_with_nulls(summary_df)
