"""Load any combination of saved datasets as a single time-ordered sequence."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fulmen.operators.ordering import salted_order_by
from fulmen.operators.sorted_runs import merge_sorted_runs, with_run_positions
from fulmen.plans.store.maintenance import get_or_create_flash_store
from fulmen.sources.layouts import collect_column_types, union_lossless
from fulmen.sources.store import data_set_name_column, scan_data_sets, get_tie_breakers
from fulmen.sources.workspace import resolve_output_folder, tidied

log = logging.getLogger(__name__)


def load_in_time_order(
    spark: SparkSession, paths: Sequence[str], name_col: str = "saved_name"
) -> DataFrame:
    """Load datasets or whole stores sorted by time, with each row's source dataset name in `name_col`.

    Columns and numeric types may differ between the datasets; see `layouts.union_lossless`. Logs the row count
    and each column's stored and merged types.
    """
    scans = scan_data_sets(spark, paths)
    combined_df = union_lossless(
        [scan.withColumn(name_col, data_set_name_column()) for scan in scans]
    )
    log.info("Loaded %d observations in %d layouts", combined_df.count(), len(scans))
    for column, data_types in collect_column_types(
        scan.schema for scan in scans
    ).items():
        stored_types = ", ".join(data_type.simpleString() for data_type in data_types)
        log.info(
            "  %s: stored as %s, loaded as %s",
            column,
            stored_types,
            combined_df.schema[column].dataType.simpleString(),
        )
    return salted_order_by(
        combined_df, "time_ns", name_col, *get_tie_breakers(combined_df.drop(name_col))
    )


def number_in_time_order(
    spark: SparkSession, paths: Sequence[str], name_col: str = "saved_name"
) -> DataFrame:
    """Load saved datasets or whole stores, adding the dataset name in `name_col` and a time-ordered `seq_no`.

    Ties are broken by dataset, then by saved order within the dataset. Saved files are already sorted, so only rows
    where datasets overlap are shuffled; all other rows are numbered in place.
    """
    scans = [
        with_run_positions(scan).withColumn(name_col, data_set_name_column())
        for scan in scan_data_sets(spark, paths)
    ]
    combined_df = union_lossless(scans)
    return merge_sorted_runs(
        combined_df, "seq_no", [name_col, *get_tie_breakers(combined_df.drop(name_col))]
    )


@tidied
def saved_run_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Number the flashes in `<out_dir>/store` in time order, sorting only where its datasets overlap.

    A new store is first seeded from the `saved_flashes` table.
    """
    store = get_or_create_flash_store(
        spark, data_dir, resolve_output_folder(spark, out_dir)
    )
    if not store.manifest():
        return store.read(
            "seq_no bigint, time_ns bigint, saved_file string, flash_id bigint"
        )
    return number_in_time_order(spark, [store.path], store.key).select(
        "seq_no", "time_ns", "saved_file", "flash_id"
    )
