"""Streaming job that corrects flashes as their files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from fulmen.functions.numbers import replace_nans_with_nulls
from fulmen.functions.times import utc_date
from fulmen.operators.correction import correct
from fulmen.operators.lookup import ShiftLookup
from fulmen.sources.schemas import TABLE_SCHEMAS, to_ddl
from fulmen.sources.tables import read_table
from fulmen.sources.workspace import cached, resolve_output_folder, tidied
from fulmen.streaming.job import StreamJob
from fulmen.streaming.replay import replay


class CorrectFlashes(StreamJob):
    """Appends each delivered flash exactly once to `corrected_flashes`, a table partitioned by corrected date."""

    name = "flash_stream"
    inputs = ("raw_flashes",)
    arrival_column = "received_at"

    def __init__(self, spark: SparkSession, out_dir: str, lookup: ShiftLookup):
        super().__init__(spark, out_dir)
        self._lookup = lookup
        column_types = {
            "time_ns" if name == "flash_time" else name: data_type
            for name, data_type in TABLE_SCHEMAS["raw_flashes"].items()
        }
        schema = to_ddl(column_types | {"obs_date": "date"})
        self._store = self.table(
            "corrected_flashes",
            schema,
            ["flash_id", "file_id"],
            "obs_date",
            near="time_ns",
        )

    def transform(self, flashes_df: DataFrame) -> DataFrame:
        return flashes_df.withColumnRenamed("flash_time", "time_ns").filter(
            isnotnull("time_ns")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        corrected_df = correct(batch_df, self._lookup, utc_date("time_ns")).filter(
            isnotnull("time_ns")
        )
        with cached(
            corrected_df.withColumn("obs_date", utc_date("time_ns"))
        ) as cached_df:
            self._store.insert_missing(cached_df)

    def result(self) -> DataFrame:
        stored_df = self._store.read()
        return replace_nans_with_nulls(
            stored_df.select(
                "flash_id", "file_id", "obs_date", "time_ns", "latitude", "longitude"
            )
        )


@tidied
def stream_correct_flashes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lookup: ShiftLookup | None = None,
) -> DataFrame:
    """Correct flashes as they arrive and append each delivery to the date-partitioned table exactly once."""
    lookup = (
        lookup
        or ShiftLookup.prepare(read_table(spark, data_dir, "lut_native")).materialized()
    )
    return replay(
        CorrectFlashes(spark, resolve_output_folder(spark, out_dir), lookup), data_dir
    )
