"""Data quality checks: validation of the delivered products and reconciliation between them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    try_subtract,
    when,
)

from fulmen.functions.geo import GLOBAL_BBOX
from fulmen.functions.numbers import is_not_null_or_nan
from fulmen.functions.times import utc_timestamp
from fulmen.operators.events import PIXEL_COLUMNS
from fulmen.operators.skew import HotKeys
from fulmen.sources.schemas import DELIVERY_ORDER


def validate_flashes(flashes: DataFrame, files: DataFrame) -> DataFrame:
    """Deduplicate identical flash rows, adding `n_copies` and a `verdict`: 'ok' or the first failed check."""
    flash_timestamp = utc_timestamp("flash_time")
    verdict = (
        when(isnull("flash_time"), "no_time")
        .when(
            ~is_not_null_or_nan("latitude") | ~is_not_null_or_nan("longitude"),
            "no_position",
        )
        .when(~GLOBAL_BBOX.holds(), "off_globe")
        .when(isnull("start_time") | isnull("end_time"), "unknown_file")
        .when(
            (flash_timestamp < col("start_time"))
            | (flash_timestamp >= col("end_time")),
            "outside_file",
        )
        .when(~is_not_null_or_nan("radiance") | (col("radiance") < 0), "bad_radiance")
        .otherwise("ok")
    )
    deduplicated = flashes.groupBy(flashes.columns).agg(count("*").alias("n_copies"))
    file_time_ranges = files.select("file_id", "start_time", "end_time")
    joined = HotKeys.of(flashes, ["file_id"]).join(
        deduplicated, file_time_ranges, "flash_id", "left"
    )
    return joined.select(*deduplicated.columns, verdict.alias("verdict"))


def _reconciliation_verdict(no_parent_verdict: str, no_children_verdict: str) -> Column:
    return (
        when(~col("delivered"), no_parent_verdict)
        .when(col("n_found") == 0, no_children_verdict)
        .when(isnull("n_declared"), "undeclared")
        .when(col("n_declared") == col("n_found"), "match")
        .otherwise("mismatch")
        .alias("verdict")
    )


def reconcile_flashes(flashes: DataFrame, groups: DataFrame) -> DataFrame:
    """Compare the group count declared in each flash's latest delivery with the distinct groups received."""
    latest_delivery = F.max(struct(*DELIVERY_ORDER, "number_of_groups"))
    declared_counts = flashes.groupBy("flash_id").agg(
        latest_delivery["number_of_groups"].alias("n_declared"),
        lit(True).alias("delivered"),
    )
    actual_counts = (
        groups.filter(isnotnull("flash_id"))
        .groupBy("flash_id")
        .agg(
            count_distinct("group_id").alias("n_found"),
            try_subtract(F.max("group_time"), F.min("group_time")).alias("span_ns"),
        )
    )
    return (
        declared_counts.join(actual_counts, "flash_id", "full")
        .fillna({"n_found": 0, "delivered": False})
        .select(
            "flash_id",
            "n_declared",
            "n_found",
            "span_ns",
            _reconciliation_verdict("no_flash", "no_groups"),
        )
    )


def reconcile_groups(groups: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each group's declared event count with the distinct pixels received for it."""
    group_key = ["cycle_id", "group_no"]
    declared_counts = groups.groupBy(group_key).agg(
        F.max("number_of_events").alias("n_declared"), lit(True).alias("delivered")
    )
    grouped_events = events.filter(isnotnull("group_no")).groupBy(group_key)
    return (
        declared_counts.join(
            grouped_events.agg(
                count_distinct("sector", *PIXEL_COLUMNS).alias("n_found")
            ),
            group_key,
            "full",
        )
        .fillna({"n_found": 0, "delivered": False})
        .select(
            *group_key,
            "n_declared",
            "n_found",
            _reconciliation_verdict("no_group", "no_events")
        )
    )
