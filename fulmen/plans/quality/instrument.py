"""Jobs that monitor the four cameras for noise, faulty pixels, calibration drift and overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from fulmen.functions.geo import GLOBAL_BBOX
from fulmen.functions.times import MILLISECOND_NS
from fulmen.operators import detector, sketches
from fulmen.operators.coverage import count_by_cameras
from fulmen.operators.events import PIXEL_COLUMNS, assemble_events
from fulmen.operators.proximity import Neighbourhood, find_cross_side_pairs
from fulmen.sources.store import write_table
from fulmen.sources.tables import read_saved_flashes, read_table
from fulmen.sources.workspace import resolve_output_folder, tidied

SAME_LIGHT_NEIGHBOURHOOD = Neighbourhood(km=10, ns=2 * MILLISECOND_NS)


def radiance_window_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the central pixel of each detector event's 3x3 windows and compare it with its neighbours."""
    return detector.compute_centre_contrast(
        read_table(spark, data_dir, "detector_events")
    )


def l1b_filter_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per camera, the events each noise filter rejects and those rejected by that filter alone."""
    return detector.summarize_filter_rejections(
        read_table(spark, data_dir, "detector_events")
    )


@tidied
def detector_hot_pixels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the `pixel_mask` table of hot pixels, which trigger far more often than their neighbours."""
    mask = detector.find_hot_pixels(read_table(spark, data_dir, "detector_events"))
    return write_table(mask, resolve_output_folder(spark, out_dir), "pixel_mask")


def camera_overlap_pairs(
    spark: SparkSession, data_dir: str, reach: Neighbourhood = SAME_LIGHT_NEIGHBOURHOOD
) -> DataFrame:
    """Match coincident filtered events from two different cameras to detect double counting and clock offsets."""
    events = detector.to_observations(
        read_table(spark, data_dir, "detector_events"), filtered=True
    )
    valid_events = events.filter(GLOBAL_BBOX.holds() & isnotnull("time_ns"))
    valid_events = valid_events.select(
        "event_id", "sector", "time_ns", "latitude", "longitude"
    )
    return find_cross_side_pairs(valid_events, "event_id", "sector", reach).select(
        *[col(side)["event_id"].alias(f"event_{side}") for side in "ab"],
        *[col(side)["sector"].alias(f"sector_{side}") for side in "ab"],
        "dt_ns",
        "distance_km",
    )


def camera_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count saved flashes by the set of cameras whose field of view contains them."""
    return count_by_cameras(
        read_saved_flashes(spark, data_dir),
        read_table(spark, data_dir, "camera_outlines"),
    )


def approx_radiance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each camera's daily radiance quantiles to monitor calibration drift."""
    events = assemble_events(
        read_table(spark, data_dir, "raw_event_chunks"), values=["radiance"]
    )
    return sketches.estimate_radiance_quantiles(events)


def approx_active_pixels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the daily `pixel_sketches` table and estimate daily and cumulative distinct counts of active pixels."""
    events = assemble_events(
        read_table(spark, data_dir, "raw_event_chunks"), values=PIXEL_COLUMNS
    )
    daily_sketches = write_table(
        sketches.pixel_sketches(events),
        resolve_output_folder(spark, out_dir),
        "pixel_sketches",
    )
    return sketches.estimate_active_pixels(daily_sketches)
