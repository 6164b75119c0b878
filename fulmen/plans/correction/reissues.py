"""Reprocessing the raw periods in which observations were re-issued, without touching any other."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, struct, zeroifnull

from fulmen.functions.numbers import floor_div, sum_valid_measures
from fulmen.functions.periods import HOUR, TimeUnit
from fulmen.functions.times import time_summary_aggs, utc_timestamp
from fulmen.operators.correction import RawTimes
from fulmen.operators.lookup import ShiftLookup
from fulmen.operators.skew import BY_SOURCE_PARTITION, HotKeys
from fulmen.plans.correction.products import (
    CheckedSave,
    Selection,
    load_raw,
    build_shift_lookup,
)
from fulmen.sources.registry import FLASHES, GROUPS, name_pattern
from fulmen.sources.schemas import DELIVERY_ORDER, ORIGIN_COLUMN
from fulmen.sources.workspace import (
    materialize,
    resolve_output_folder,
    tidied,
    tidy_scope,
)

log = logging.getLogger(__name__)

_ID_COLUMNS = {FLASHES: "flash_id", GROUPS: "group_id"}


def resave_reissued(
    spark: SparkSession,
    data_dir: str,
    product: str,
    unit: TimeUnit,
    out_dir: str,
    lookup: ShiftLookup | None = None,
) -> list[int]:
    """Reprocess the raw flash or group periods that contain outdated rows, dropping those rows. Return the origins.

    A row is outdated if its ID has a later delivery in any period. The new rows replace exactly the rows previously
    written from the same origin periods, including those in the preceding partition, even if no rows remain.
    """
    with tidy_scope(spark):
        selection = Selection(product)
        flagged_df = _with_outdated_flag(
            load_raw(spark, data_dir, selection), _ID_COLUMNS[product]
        )
        period_number = floor_div("time_ns", unit.length_ns)
        stale_periods = set(
            flagged_df.filter("_outdated").agg(collect_set(period_number)).first()[0]
        )
        log.info(
            "%d raw %ss of %s hold outdated rows",
            len(stale_periods),
            unit.name,
            product,
        )
        if not stale_periods:
            return []

        # This range predicate is pushed down to the scan, which then skips periods outside the affected range.
        range_filter = col("time_ns").between(
            min(stale_periods) * unit.length_ns,
            min((max(stale_periods) + 1) * unit.length_ns, 2**63) - 1,
        )
        current_df = flagged_df.filter(
            range_filter & period_number.isin(stale_periods) & ~col("_outdated")
        )
        current_df = materialize(current_df.drop("_outdated"), "current-rows")
        raw_times = replace(RawTimes.of(current_df, unit), numbers=stale_periods)
        pattern, lookup = name_pattern(
            spark, data_dir, product
        ), lookup or build_shift_lookup(spark, data_dir)
        write_plan = CheckedSave.of_rows(
            current_df, raw_times, selection, pattern, out_dir, lookup
        )
        write_plan.write(by_origin=True)
        return sorted(write_plan.replacement.origins)


def _with_outdated_flag(raw_df: DataFrame, id_column: str) -> DataFrame:
    """Flag the rows whose ID has a later delivery. The right side of the join contains only reissued IDs."""
    delivery_order = struct(*DELIVERY_ORDER)
    versions_df = (
        raw_df.groupBy(id_column)
        .agg(count("*"), F.min(delivery_order), F.max(delivery_order))
        .toDF(id_column, "n", "_first", "_last")
    )
    reissued_df = materialize(
        versions_df.filter("_first < _last").drop("_first"), "reissued"
    )
    joined_df = HotKeys.among(reissued_df, [id_column]).join(
        raw_df, reissued_df.drop("n"), BY_SOURCE_PARTITION, "left"
    )
    return joined_df.select(
        *raw_df.columns,
        (delivery_order < col("_last")).eqNullSafe(True).alias("_outdated"),
    )


@tidied
def resave_by_origin(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lookup: ShiftLookup | None = None,
) -> DataFrame:
    """Write all groups by hour, reprocess the raw hours with reissues, and compare the store before and after.

    Returns one row per output partition and `raw_hour` that contributed to it in the initial write.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    lookup = lookup or build_shift_lookup(spark, data_dir).materialized()
    initial_plan = CheckedSave.of(
        spark, data_dir, Selection(GROUPS), HOUR, output_dir, lookup
    )
    key_columns = ["saved_name", ORIGIN_COLUMN]

    def compute_stored_totals() -> DataFrame:
        stored_df = initial_plan.store.read(
            f"time_ns bigint, radiance double, {ORIGIN_COLUMN} bigint, saved_name string"
        )
        totals_df = stored_df.groupBy(key_columns).agg(
            *time_summary_aggs(), sum_valid_measures("radiance").alias("total_radiance")
        )
        return materialize(totals_df, "origin-totals")

    initial_plan.write()
    before_df = compute_stored_totals().select(
        *key_columns, col("n_obs").alias("n_before")
    )
    reprocessed_origins = resave_reissued(
        spark, data_dir, GROUPS, HOUR, output_dir, lookup
    )
    return before_df.join(compute_stored_totals(), key_columns, "left").select(
        "saved_name",
        utc_timestamp(ORIGIN_COLUMN).alias("raw_hour"),
        col(ORIGIN_COLUMN).isin(reprocessed_origins).alias("resaved"),
        "n_before",
        zeroifnull("n_obs").alias("n_after"),
        "first_time_ns",
        "last_time_ns",
        zeroifnull("total_radiance").alias("total_radiance"),
    )
