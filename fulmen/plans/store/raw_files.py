"""Store raw flashes, groups and detector events with an index of each file's actual time span."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fulmen.operators.batches import DEFAULT_NUM_BATCHES, arrival_batch_filters
from fulmen.operators.detector import frame_end_ns
from fulmen.operators.requests import compute_file_demand
from fulmen.sources.file_index import IndexedTable
from fulmen.sources.registry import FILTERED_DETECTOR_EVENTS, OBSERVATION_TABLES
from fulmen.sources.schemas import TABLE_SCHEMAS
from fulmen.sources.tables import (
    Overlay,
    find_column_containing,
    read_validated,
    read_table,
    table_path,
    union_by_name,
)
from fulmen.sources.workspace import resolve_output_folder, tidied

INDEXED_TABLES = OBSERVATION_TABLES | {FILTERED_DETECTOR_EVENTS: "detector_events"}


def open_indexed_table(spark: SparkSession, store_dir: str, name: str) -> IndexedTable:
    """Open one of the `INDEXED_TABLES` in `store_dir`, which may be a data folder that other writers add files to."""
    time_expr = (
        frame_end_ns()
        if name == "detector_events"
        else col(find_column_containing(TABLE_SCHEMAS[name], "time"))
    )
    return IndexedTable(spark, table_path(store_dir, name), time_expr)


def overlay_file_index(spark: SparkSession, data_dir: str, store_dir: str) -> Overlay:
    """Return an overlay of `data_dir` that reads flashes, groups and detector events via the indexes in `store_dir`."""
    return Overlay(
        data_dir,
        {
            name: open_indexed_table(spark, store_dir, name).files
            for name in INDEXED_TABLES.values()
        },
    )


@tidied
def raw_file_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Ingest raw files into an indexed store in batches, and return each file's actual time span and request demand.

    Files already in the store at `out_dir` are skipped. Pass that folder to `overlay_file_index` to run corrections
    from the store.
    """
    folder = resolve_output_folder(spark, out_dir)
    span_dfs, time_dfs = [], []
    for product, name in INDEXED_TABLES.items():
        raw_df = read_validated(spark, data_dir, name)
        table = open_indexed_table(spark, folder, name)
        for batch_filter in arrival_batch_filters(raw_df, "file_id", batches):
            table.add(raw_df.filter(batch_filter))
        stored_df = read_table(spark, overlay_file_index(spark, data_dir, folder), name)
        span_dfs.append(table.spans().select(lit(product).alias("product"), "*"))
        time_dfs.append(
            stored_df.select(
                lit(product).alias("product"), "file_id", table.time_ns.alias("time_ns")
            )
        )
    requests, files = (
        read_table(spark, data_dir, name) for name in ("run_requests", "local_files")
    )
    return compute_file_demand(
        requests, union_by_name(span_dfs), union_by_name(time_dfs), files
    )
