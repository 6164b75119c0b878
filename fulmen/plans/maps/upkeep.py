"""Incrementally update the store's accumulation map while days are reprocessed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from fulmen.operators.batches import DEFAULT_NUM_BATCHES
from fulmen.operators.lookup import ShiftLookup
from fulmen.operators.stored_map import StoredMap
from fulmen.plans.store.maintenance import (
    get_or_create_flash_store,
    reprocess_daily_batches,
)
from fulmen.sources.tables import union_by_name
from fulmen.sources.workspace import resolve_output_folder, tidied


@tidied
def accumulation_map_upkeep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    lookup: ShiftLookup | None = None,
) -> DataFrame:
    """Reprocess the raw flashes into `<out_dir>/store` in batches of days, updating `<out_dir>/map` after each batch.

    A new store is initialised from the `saved_flashes` table. The result contains every cell that has flashes before
    or after reprocessing, with the number of observations removed and added.
    """
    folder = resolve_output_folder(spark, out_dir)
    store = get_or_create_flash_store(spark, data_dir, folder)
    stored_map = StoredMap(store, f"{folder}/map")
    stored_map.update()
    history = [stored_map.read().selectExpr("iy", "ix", "n_obs AS n_before")]

    for flashes in reprocess_daily_batches(spark, data_dir, batches, lookup):
        store.save(flashes)
        if stored_map.update():
            history.append(stored_map.read().select("iy", "ix", "n_removed", "n_added"))

    history.append(
        stored_map.read().withColumns({"n_removed": lit(0), "n_added": lit(0)})
    )
    counts = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("n_before", "n_removed", "n_added", "n_obs", "n_files")
    ]
    by_cell = union_by_name(history).groupBy(*stored_map.grid.centres())
    return by_cell.agg(*counts, F.max("last_time_ns").alias("last_time_ns")).filter(
        "n_before > 0 OR n_obs > 0"
    )
