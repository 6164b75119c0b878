"""Operators for raw detector events (level L0) and noise-filtered detector events (level L1B)."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    try_add,
    try_divide,
    when,
)

from fulmen.functions.numbers import nan_to_null
from fulmen.functions.times import MILLISECOND_NS
from fulmen.operators.components import label_adjacent_cells
from fulmen.operators.events import PIXEL_COLUMNS
from fulmen.operators.gridding import ADJACENT_OFFSETS, explode_by_offsets
from fulmen.operators.skew import HotKeys
from fulmen.sources.schemas import FILTER_COLUMNS
from fulmen.sources.tables import SchemaError
from fulmen.sources.workspace import materialize

FRAME_NS = MILLISECOND_NS
WINDOW_COLUMNS = ("pixel_radiance", "pixel_background_radiance")
# Counters that are no longer needed once the event time has been computed.
TELEMETRY_COLUMNS = (
    "event_chunk_id",
    "local_frame_index",
    "integration_start_time",
    "integration_frame_index",
)


def frame_end_ns() -> Column:
    """Return the event time, defined as the end of the frame in which the event was detected."""
    elapsed_frames = col("integration_frame_index").cast("long") + 1
    return try_add(col("integration_start_time"), elapsed_frames * FRAME_NS)


def passes(filter_name: str) -> Column:
    """Return whether the given filter classified the event as lightning. Null values do not pass."""
    return col(FILTER_COLUMNS[filter_name]).eqNullSafe(0)


def passes_all_filters() -> Column:
    return reduce(and_, map(passes, FILTER_COLUMNS))


def window_value(window: str, row_offset: int = 0, col_offset: int = 0) -> Column:
    """Return the value of a 3x3 window at an offset from its centre, or null if the window is missing or truncated."""
    return expr(f"get(get({window}, {1 + row_offset}), {1 + col_offset})")


def net_radiance(row_offset: int = 0, col_offset: int = 0) -> Column:
    """Return the background-subtracted radiance at an offset from the window centre, or null if unknown."""
    radiance, background = (
        window_value(window, row_offset, col_offset) for window in WINDOW_COLUMNS
    )
    return nan_to_null(radiance - background)


def to_observations(
    events: DataFrame,
    filtered: bool,
    keep_filter_values: bool = False,
    keep_windows: bool = False,
) -> DataFrame:
    """Prepare detector events for correction: add `time_ns`, drop telemetry and, if `filtered`, remove noise."""
    if missing_columns := [
        name for name in TELEMETRY_COLUMNS if name not in events.columns
    ]:
        raise SchemaError(f"Detector events lack {missing_columns}")
    if filtered:
        events = events.filter(passes_all_filters())
    if not keep_windows:
        events = events.withColumns(
            {window: window_value(window) for window in WINDOW_COLUMNS}
        )
    if not keep_filter_values:
        events = events.drop(*[name for name in events.columns if "filter" in name])
    return events.withColumn("time_ns", frame_end_ns()).drop(*TELEMETRY_COLUMNS)


def compute_centre_contrast(events: DataFrame) -> DataFrame:
    """Return each event's central pixel radiance and whether its net radiance exceeds that of its eight neighbours."""
    radiance, background = (
        nan_to_null(window_value(window)) for window in WINDOW_COLUMNS
    )
    neighbour_columns = {
        f"around_{index}": net_radiance(*offset)
        for index, offset in enumerate(ADJACENT_OFFSETS)
    }
    neighbour_sum = sum(coalesce(name, lit(0.0)) for name in neighbour_columns)
    non_null_count = sum(isnotnull(name).cast("int") for name in neighbour_columns)
    return events.withColumns(
        {"net_radiance": net_radiance(), **neighbour_columns}
    ).select(
        "event_id",
        radiance.alias("radiance"),
        background.alias("background"),
        "net_radiance",
        nan_to_null(try_divide(neighbour_sum, non_null_count)).alias("neighbour_net"),
        (col("net_radiance") > greatest(*neighbour_columns)).alias("is_peak"),
    )


def summarize_filter_rejections(events: DataFrame) -> DataFrame:
    """Count rejected events per sector and filter, including how many were rejected by that filter alone."""
    rejection_flags = [(~passes(name)).alias(name) for name in FILTER_COLUMNS]
    combination_counts = events.groupBy("sector", *rejection_flags).agg(
        count("*").alias("n")
    )
    n_rejections = sum(col(name).cast("int") for name in FILTER_COLUMNS)

    def count_events_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    return (
        combination_counts.withColumn("votes", n_rejections)
        .unpivot(
            ["sector", "votes", "n"], list(FILTER_COLUMNS), "filter_name", "rejects"
        )
        .groupBy("sector", "filter_name")
        .agg(
            F.sum("n").alias("n_events"),
            count_events_if(col("votes") == 0).alias("n_passed"),
            count_events_if(col("rejects")).alias("n_rejected"),
            count_events_if(col("rejects") & (col("votes") == 1)).alias("n_only"),
        )
        .withColumn("rejected_share", col("n_rejected") / col("n_events"))
    )


def find_hot_pixels(
    events: DataFrame, min_events: int = 5, min_cycles: int = 3
) -> DataFrame:
    """Find pixels that fire in several cycles and more often than their eight neighbours combined."""
    pixel_key = ["sector", "detector_row", "detector_column"]
    renamed = events.withColumnsRenamed(dict(zip(PIXEL_COLUMNS, pixel_key[1:])))
    counts = materialize(
        renamed.groupBy(pixel_key).agg(
            count("*").alias("n_events"),
            count_distinct("cycle_id").alias("n_cycles"),
            count_if(passes_all_filters()).alias("n_passed"),
        ),
        "pixel-counts",
    )
    candidates = counts.filter(
        (col("n_events") >= min_events) & (col("n_cycles") >= min_cycles)
    )
    neighbours = explode_by_offsets(
        candidates.select(*pixel_key, struct(candidates.columns).alias("busy")),
        ADJACENT_OFFSETS,
        *pixel_key[1:],
    )
    return (
        neighbours.join(counts.select(*pixel_key, "n_events"), pixel_key, "left")
        .groupBy("busy")
        .agg(coalesce(F.sum("n_events"), lit(0)).alias("n_around"))
        .select("busy.*", "n_around")
        .filter(col("n_events") > col("n_around"))
    )


def label_event_groups(events: DataFrame) -> DataFrame:
    """Label events that pass all filters with their group: the connected pixels in the same camera and frame."""
    frame_key = ["time_ns", "cycle_id", "sector"]
    pixel_key = [*frame_key, *PIXEL_COLUMNS]
    valid_events = (
        events.filter(passes_all_filters())
        .withColumn("time_ns", frame_end_ns())
        .filter(isnotnull("time_ns"))
        .select("event_id", *pixel_key)
    )
    pixels = materialize(
        valid_events.groupBy(pixel_key).agg(
            F.min("event_id").alias("node"), count("*").alias("n")
        ),
        "lit-pixels",
    )
    labelled = label_adjacent_cells(pixels, frame_key, *PIXEL_COLUMNS)
    group_sizes = materialize(
        labelled.groupBy("label").agg(F.sum("n").alias("n")), "group-sizes"
    )
    pixel_groups = HotKeys.among(group_sizes, ["label"]).join(
        labelled, group_sizes.withColumnRenamed("n", "group_size"), "node"
    )
    labelled_events = HotKeys.among(pixels, pixel_key).join(
        valid_events, pixel_groups, "event_id"
    )
    return labelled_events.select(
        "event_id", col("label").alias("group_label"), "group_size"
    )
