"""Audit a reprocessing run before its results are passed downstream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fulmen.operators.lookup import ShiftLookup
from fulmen.operators.revisions import summarize_last_save_changes
from fulmen.plans.store.maintenance import (
    get_or_create_flash_store,
    saved_period_overwrite,
)
from fulmen.sources.store import write_table
from fulmen.sources.workspace import resolve_output_folder, tidied


@tidied
def saved_overwrite_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lookup: ShiftLookup | None = None,
) -> DataFrame:
    """Reprocess the raw flashes into `<out_dir>/store` and write a per-day diff summary to the `changes` table.

    Flashes are matched on `flash_id`. If there are no raw flashes, nothing is saved and the result is empty. Use
    `DataSetStore.take_back` to roll back unintended changes.
    """
    folder = resolve_output_folder(spark, out_dir)
    store = get_or_create_flash_store(spark, data_dir, folder)
    previous_manifest = store.manifest()
    saved_period_overwrite(spark, data_dir, folder, lookup)
    changes = summarize_last_save_changes(store, ["flash_id"]).filter(
        lit(store.manifest() != previous_manifest)
    )
    return write_table(changes, folder, "changes")
