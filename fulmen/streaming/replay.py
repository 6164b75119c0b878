"""Backfill a streaming job by replaying historical tables in arrival order."""

from pyspark.sql import DataFrame

from fulmen.operators.batches import arrival_batch_filters
from fulmen.sources.tables import read_table, table_path
from fulmen.sources.workspace import exists
from fulmen.streaming.job import StreamJob

NUM_DELIVERIES = 3


def replay(
    job: StreamJob, data_dir: str, num_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Write the job's inputs to its `landing` directory in several deliveries, process each, and return the result.

    The query stops after each delivery and restarts from its checkpoint, as a scheduled job would. It can
    continue streaming from that directory afterwards.
    """
    landing_dir = f"{job.folder}/landing"
    if exists(job.spark, landing_dir):
        raise FileExistsError(
            f"{landing_dir} exists: a second replay would deliver every row again"
        )
    tables = {name: read_table(job.spark, data_dir, name) for name in job.inputs}
    for batch_filter in arrival_batch_filters(
        tables[job.inputs[0]], job.arrival_column, num_deliveries
    ):
        for name, df in tables.items():
            df.filter(batch_filter).write.mode("append").parquet(
                table_path(landing_dir, name)
            )
        job.catch_up(landing_dir)
    return job.result()
