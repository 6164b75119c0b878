"""Track the download backlog over time in a ledger that fetch jobs can also use as their file inventory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fulmen.operators.batches import DEFAULT_NUM_BATCHES, arrival_batch_filters
from fulmen.operators.ledger import FetchLedger
from fulmen.sources.registry import Registry
from fulmen.sources.store import write_table
from fulmen.sources.tables import read_table
from fulmen.sources.workspace import resolve_output_folder, tidied

log = logging.getLogger(__name__)


@tidied
def fetch_backlog_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Load listings and local files into `<out_dir>/ledger` in arrival order and return each product's daily backlog.

    Malformed names are written to `rejected_names`. Pass the ledger directory to `incremental_fetch` as `ledger_dir`.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    registry = Registry.load(spark, data_dir)
    ledger = FetchLedger(spark, f"{output_dir}/ledger")
    listings_df = read_table(spark, data_dir, "remote_products").withColumn(
        "arrived_at", col("published_at")
    )
    files_df = read_table(spark, data_dir, "local_files").withColumn(
        "arrived_at", col("landed_at")
    )

    arrivals_df = listings_df.select("arrived_at").union(files_df.select("arrived_at"))
    for batch_filter in arrival_batch_filters(arrivals_df, "arrived_at", batches):
        ledger.add_files(files_df.filter(batch_filter))
        matched_df = ledger.with_held_at(
            ledger.add_listings(listings_df.filter(batch_filter), registry)
        )
        n_listed, n_local = matched_df.agg(count("*"), count("held_at")).first()
        log.info("A batch lists %d products, of which %d are local", n_listed, n_local)
    write_table(ledger.rejected_names(), output_dir, "rejected_names")
    return ledger.backlog(list(registry.collections))
