"""Arranging saved observations by position, and reading the history of regions from there."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from fulmen.functions.geo import Box
from fulmen.functions.numbers import sum_valid_measures
from fulmen.functions.times import time_summary_aggs, utc_date
from fulmen.operators.batches import DEFAULT_NUM_BATCHES
from fulmen.operators.lookup import ShiftLookup
from fulmen.plans.store.maintenance import (
    get_or_create_flash_store,
    reprocess_daily_batches,
)
from fulmen.sources.place_copy import PlaceCopy
from fulmen.sources.place_store import PlaceStore
from fulmen.sources.schemas import TABLE_SCHEMAS, to_ddl
from fulmen.sources.tables import read_saved_flashes, union_by_name
from fulmen.sources.workspace import resolve_output_folder, tidied

log = logging.getLogger(__name__)

# Bounding boxes (north, south, west, east) of the regions reported by default.
REGIONS = (
    (20, -20, -20, 20),
    (10, -5, -10, 15),
    (47, 36, 6, 19),
    (-2, -2.5, 14.5, 15),
    (90, 40, -180, 180),
)


def saved_place_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boxes: Sequence[Sequence[float]] = REGIONS,
) -> DataFrame:
    """Write all saved flashes to a spatially clustered store and query it for each bounding box's daily history."""
    return compute_daily_history(
        PlaceStore.write(
            read_saved_flashes(spark, data_dir), resolve_output_folder(spark, out_dir)
        ),
        boxes,
    )


@tidied
def saved_place_upkeep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boxes: Sequence[Sequence[float]] = REGIONS,
    batches: int = DEFAULT_NUM_BATCHES,
    lookup: ShiftLookup | None = None,
) -> DataFrame:
    """Reprocess the raw flashes into `<out_dir>/store` in batches of days, syncing its spatial copy after each batch.

    A new store is first seeded from the `saved_flashes` table. Returns each box's daily history, read from the copy.
    """
    store = get_or_create_flash_store(
        spark, data_dir, resolve_output_folder(spark, out_dir)
    )
    spatial_copy = PlaceCopy(store, to_ddl(TABLE_SCHEMAS["saved_flashes"]))
    spatial_copy.update()
    for batch_df in reprocess_daily_batches(spark, data_dir, batches, lookup):
        store.save(batch_df)
        spatial_copy.update()
    return compute_daily_history(spatial_copy, boxes)


def compute_daily_history(
    store: PlaceStore | PlaceCopy, boxes: Sequence[Sequence[float]]
) -> DataFrame:
    """Aggregate flash counts, first and last times, and total radiance by bounding box and UTC date.

    Boxes are given as (north, south, west, east) and numbered from 1.
    """
    if not boxes:
        raise ValueError("At least one box is needed")
    box_dfs = []
    for box_no, box in enumerate(boxes, start=1):
        box_df, *scan_stats = store.read_box(Box(*box))
        log.info(
            "Box %d opens %d of %d files, which hold %d of %d rows", box_no, *scan_stats
        )
        box_dfs.append(box_df.withColumn("box_no", lit(box_no)))
    n_obs, first_time, last_time = time_summary_aggs()
    n_flashes = count_distinct("flash_id").alias("n_flashes")
    total_radiance = sum_valid_measures("radiance")
    grouped_by_day = union_by_name(box_dfs).groupBy(
        "box_no", utc_date("time_ns").alias("obs_date")
    )
    return grouped_by_day.agg(
        n_obs, n_flashes, first_time, last_time, total_radiance.alias("total_radiance")
    )
