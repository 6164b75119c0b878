"""Jobs that compute spatial and temporal lightning statistics from the saved flashes."""

from pyspark.sql import DataFrame, SparkSession

from fulmen.operators import climatology
from fulmen.sources.store import write_table
from fulmen.sources.tables import read_saved_flashes
from fulmen.sources.workspace import resolve_output_folder


def monthly_flash_density(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the `climatology` table: flashes per square kilometre per day, by month and one-degree cell."""
    density = climatology.monthly_density(read_saved_flashes(spark, data_dir)).hint(
        "rebalance", "month_start"
    )
    return write_table(
        density,
        resolve_output_folder(spark, out_dir),
        "climatology",
        partition_by=["month_start"],
    )


def diurnal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of flashes by local solar hour for each five-degree cell."""
    return climatology.diurnal_cycle(read_saved_flashes(spark, data_dir))


def lightning_hotspots(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Rank the most active quarter-degree cells that are local maxima within one degree."""
    return climatology.find_hotspots(read_saved_flashes(spark, data_dir), top)


def thunder_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days with lightning, the longest streak and the peak day for each one-degree cell."""
    return climatology.compute_thunder_days(read_saved_flashes(spark, data_dir))


def lightning_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sudden increases in a cell's two-minute flash rate, a warning sign of severe storms."""
    return climatology.detect_lightning_jumps(read_saved_flashes(spark, data_dir))
