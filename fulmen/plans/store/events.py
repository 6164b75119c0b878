"""Partition raw event chunks by their actual time span, so queries for short periods can prune most of them."""

import logging

from pyspark.sql import DataFrame, SparkSession

from fulmen.operators.events import SPAN_DATE_COLUMNS, with_time_span
from fulmen.operators.requests import chunks_needed
from fulmen.sources.store import write_table
from fulmen.sources.tables import Overlay, read_validated, read_table
from fulmen.sources.workspace import (
    find_latest_version,
    materialize,
    resolve_output_folder,
    tidied,
)

log = logging.getLogger(__name__)

_STORE_NAME = "event_chunks"


@tidied
def event_period_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all event chunks partitioned by the dates they span, and count the chunks each event request reads.

    A file's declared time range is ignored because events can fall outside it. Requests that match no chunks are
    also written to the `requests_without_chunks` table.
    """
    folder = resolve_output_folder(spark, out_dir)
    chunks = write_table(
        with_time_span(read_validated(spark, data_dir, "raw_event_chunks")),
        folder,
        _STORE_NAME,
        SPAN_DATE_COLUMNS,
    )
    requests, files = (
        read_table(spark, data_dir, name) for name in ("run_requests", "local_files")
    )
    chunk_counts = materialize(chunks_needed(requests, chunks, files), "chunks-needed")
    unmatched_df = write_table(
        chunk_counts.filter("n_chunks = 0").select("request_id"),
        folder,
        "requests_without_chunks",
    )
    log.info("%d requests need no chunk", unmatched_df.count())
    return chunk_counts


def overlay_event_store(spark: SparkSession, data_dir: str, out_dir: str) -> Overlay:
    """Return an overlay of `data_dir` that reads event chunks from the latest `event_period_store` output."""
    return Overlay(
        data_dir,
        replaced={"raw_event_chunks": find_latest_version(spark, out_dir, _STORE_NAME)},
    )
