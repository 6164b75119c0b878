"""Request queue jobs. An invalid request is flagged with a status and never blocks the others."""

import logging

from pyspark.sql import DataFrame, SparkSession

from fulmen.operators import requests
from fulmen.operators.events import PIXEL_COLUMNS, assemble_events
from fulmen.operators.lookup import ShiftLookup
from fulmen.operators.request_batch import RequestBatch
from fulmen.plans.correction.products import build_shift_lookup
from fulmen.sources.registry import EVENTS, OBSERVATION_TABLES, Registry
from fulmen.sources.store import write_table
from fulmen.sources.tables import read_observations, read_table, union_by_name
from fulmen.sources.workspace import resolve_output_folder, tidied

log = logging.getLogger(__name__)


def _queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_requests")


def request_period_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's period string into its kind, start and end, and flag malformed periods."""
    return requests.with_period_fields(_queue(spark, data_dir)).select(
        "request_id", "kind", *requests.PERIOD_COLUMNS
    )


def request_save_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which requests can be saved, resolve their output names and flag those a later request overwrites."""
    return requests.resolve_save_names(
        _queue(spark, data_dir), Registry.load(spark, data_dir)
    )


def request_file_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each request's local files in name order, and write unmatched requests to `requests_without_files`."""
    files = read_table(spark, data_dir, "local_files")
    matched_df, unmatched_df = requests.match_request_files(
        _queue(spark, data_dir), files, Registry.load(spark, data_dir)
    )
    unmatched_df = write_table(
        unmatched_df, resolve_output_folder(spark, out_dir), "requests_without_files"
    )
    log.info("%d requests find no file", unmatched_df.count())
    return matched_df


def catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the remote products that overlap each request's period and return the name of the first."""
    remote_products = read_table(spark, data_dir, "remote_products")
    return requests.search_catalog(
        _queue(spark, data_dir), remote_products, Registry.load(spark, data_dir)
    )


@tidied
def late_file_reruns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the `reruns` table: saved periods to reprocess because raw files arrived after their last run."""
    files = read_table(spark, data_dir, "local_files")
    stale_periods = requests.find_stale_periods(
        _queue(spark, data_dir), files, Registry.load(spark, data_dir)
    )
    return write_table(stale_periods, resolve_output_folder(spark, out_dir), "reruns")


@tidied
def run_request_batch(
    spark: SparkSession, data_dir: str, lookup: ShiftLookup | None = None
) -> DataFrame:
    """Load, correct and filter observations for the whole queue in one batch, and report each request's results."""
    files = read_table(spark, data_dir, "local_files")
    batch = RequestBatch(_queue(spark, data_dir), files, Registry.load(spark, data_dir))

    chunks = batch.rows_needed(EVENTS, read_table(spark, data_dir, "raw_event_chunks"))
    product_dfs = [
        assemble_events(chunks, values=["latitude", "longitude", *PIXEL_COLUMNS])
    ]
    for product, table_name in OBSERVATION_TABLES.items():
        product_dfs.append(
            batch.rows_needed(product, read_observations(spark, data_dir, table_name))
        )
    return batch.answer(
        union_by_name(product_dfs), lookup or build_shift_lookup(spark, data_dir)
    )
