"""Jobs that recluster events into groups and groups into flashes, and detect and track storms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fulmen.functions.times import MILLISECOND_NS, MINUTE_NS
from fulmen.operators import detector, storms
from fulmen.operators.proximity import Neighbourhood, dbscan_clusters
from fulmen.sources.tables import read_saved_flashes, read_table
from fulmen.sources.workspace import tidied

FLASH_NEIGHBOURHOOD = Neighbourhood(km=16.5, ns=330 * MILLISECOND_NS)
STORM_NEIGHBOURHOOD = Neighbourhood(km=15, ns=10 * MINUTE_NS)


@tidied
def events_to_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster filtered detector events into groups of adjacent pixels triggered in the same camera and frame."""
    return detector.label_event_groups(read_table(spark, data_dir, "detector_events"))


@tidied
def groups_to_flashes(
    spark: SparkSession, data_dir: str, reach: Neighbourhood = FLASH_NEIGHBOURHOOD
) -> DataFrame:
    """Recluster groups into flashes across file boundaries, for comparison with the delivered flashes."""
    return storms.recluster_groups(
        storms.get_latest_groups(read_table(spark, data_dir, "raw_groups")), reach
    )


@tidied
def largest_flashes(spark: SparkSession, data_dir: str, per_day: int = 10) -> DataFrame:
    """Return each day's widest flashes, ranked by the maximum distance between any two of their groups."""
    return storms.find_widest_flashes(
        storms.get_latest_groups(read_table(spark, data_dir, "raw_groups")), per_day
    )


@tidied
def storm_clusters(
    spark: SparkSession,
    data_dir: str,
    reach: Neighbourhood = STORM_NEIGHBOURHOOD,
    min_neighbours: int = 5,
) -> DataFrame:
    """Cluster saved flashes into storms with spatiotemporal DBSCAN, labelling isolated flashes as noise."""
    flashes = storms.deduplicate_flashes(read_saved_flashes(spark, data_dir))
    clustered_df = dbscan_clusters(flashes, "flash_id", reach, min_neighbours)
    return clustered_df.select("flash_id", "kind", col("label").alias("storm_label"))


@tidied
def storm_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track lightning areas across consecutive ten-minute slots, including splits and merges."""
    flashes = storms.deduplicate_flashes(read_saved_flashes(spark, data_dir))
    return storms.track_areas(flashes, slot_ns=10 * MINUTE_NS, cell_degrees=0.25)
