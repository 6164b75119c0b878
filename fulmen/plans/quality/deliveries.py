"""Data quality jobs for raw flashes, groups and events as delivered."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit

from fulmen.functions.numbers import replace_nans_with_nulls
from fulmen.functions.times import merge_time_summary_aggs, time_summary_aggs, utc_date
from fulmen.operators import quality
from fulmen.operators.events import (
    PIXEL_COLUMNS,
    assemble_events,
    find_length_mismatches,
)
from fulmen.sources.registry import EVENTS, FLASHES, GROUPS
from fulmen.sources.store import write_table
from fulmen.sources.tables import read_validated, read_table
from fulmen.sources.workspace import materialize, resolve_output_folder


def event_sector_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the per-camera arrays of the event files into one uncorrected row per event."""
    return replace_nans_with_nulls(
        assemble_events(read_table(spark, data_dir, "raw_event_chunks"))
    )


def event_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the variables in each event file that must be dropped on load because of an array length mismatch."""
    return find_length_mismatches(read_table(spark, data_dir, "raw_event_chunks"))


def observation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, first time and last time of each product's raw observations, per day and over 'all' days."""
    times_by_product = {
        FLASHES: read_table(spark, data_dir, "raw_flashes").select("flash_time"),
        GROUPS: read_table(spark, data_dir, "raw_groups").select("group_time"),
        EVENTS: assemble_events(
            read_table(spark, data_dir, "raw_event_chunks"), values=[]
        ).select("time_ns"),
    }
    product_dfs = [
        df.toDF("time_ns").withColumn("product", lit(product))
        for product, df in times_by_product.items()
    ]
    grouped_by_day = reduce(DataFrame.union, product_dfs).groupBy(
        "product", utc_date("time_ns").alias("date")
    )
    day_labels = array(coalesce(col("date").cast("string"), lit("unknown")), lit("all"))
    return (
        grouped_by_day.agg(*time_summary_aggs())
        .withColumn("day_label", explode(day_labels))
        .groupBy("product", "day_label")
        .agg(*merge_time_summary_aggs())
    )


def raw_flash_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate raw flashes against their source file and physical limits; write `clean_flashes` and `quarantine`."""
    folder = resolve_output_folder(spark, out_dir)
    flashes, files = (
        read_validated(spark, data_dir, name) for name in ("raw_flashes", "local_files")
    )
    validated_df = materialize(quality.validate_flashes(flashes, files), "verdicts")
    is_valid = col("verdict") == "ok"
    write_table(
        validated_df.filter(is_valid).select(flashes.columns), folder, "clean_flashes"
    )
    write_table(validated_df.filter(~is_valid), folder, "quarantine")
    return validated_df.select("flash_id", "file_id", "n_copies", "verdict")


def flash_group_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every flash has its declared groups, and find orphan groups whose flash is missing."""
    flashes, groups = (
        read_table(spark, data_dir, name) for name in ("raw_flashes", "raw_groups")
    )
    return quality.reconcile_flashes(flashes, groups)


def group_event_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every group has its declared events, and find orphan events whose group is missing."""
    events = assemble_events(
        read_table(spark, data_dir, "raw_event_chunks"),
        values=["group_no", *PIXEL_COLUMNS],
    )
    return quality.reconcile_groups(read_table(spark, data_dir, "raw_groups"), events)
