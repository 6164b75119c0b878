"""Merge time-sorted files into one global order, sorting only where their time ranges overlap.

The files' min and max timestamps split the time axis into ranges. If all rows in a range come from one file, their
row numbers are derived from their index in that file, with no shuffle. Only rows in ranges shared by several files
are shuffled and sorted.

Planning collects a few numbers per file, which is less than the file listing that the Spark driver already holds.
"""

import logging
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, xxhash64

from fulmen.operators.ordering import with_row_number
from fulmen.sources.store import bigint_array_literal, with_range_index

log = logging.getLogger(__name__)

_MIN_LONG = -(2**63)


def with_run_positions(scan: DataFrame) -> DataFrame:
    """Add the file path hash and row index that `merge_sorted_runs` requires to a Parquet scan."""
    return scan.withColumns(
        {"_run": xxhash64("_metadata.file_path"), "_place": col("_metadata.row_index")}
    )


def merge_sorted_runs(
    runs: DataFrame, output_column: str, tiebreakers: Sequence[Column | str]
) -> DataFrame:
    """Number rows from 1 by `time_ns` (nulls first), then `tiebreakers`. Each file must already be in that order."""
    with_time = runs.withColumn("_time", coalesce("time_ns", lit(_MIN_LONG)))
    run_spans = with_time.groupBy("_run").agg(F.min("_time"), F.max("_time")).collect()
    bounds = sorted(
        {
            bound
            for _, min_time, max_time in run_spans
            for bound in (max(min_time - 1, _MIN_LONG), max_time)
        }
    )
    with_range = with_range_index(with_time, "_stretch", "_time", bounds)
    range_stats = (
        with_range.groupBy("_stretch")
        .agg(F.min("_run") < F.max("_run"), count("*"), F.min("_place"))
        .collect()
    )

    # Per-range offset, added to a row's index in its file or to its row number across all overlapping ranges.
    offsets = [0] * (len(bounds) + 1)
    ranges_by_overlap = {False: [], True: []}
    counts_by_overlap = {False: 0, True: 0}
    for range_id, has_overlap, n_rows, min_row_index in sorted(range_stats):
        offsets[range_id] = (
            counts_by_overlap[False]
            if has_overlap
            else sum(counts_by_overlap.values()) + 1 - min_row_index
        )
        ranges_by_overlap[has_overlap].append(range_id)
        counts_by_overlap[has_overlap] += n_rows
    log.info(
        "%d of %d rows lie where files overlap and are sorted",
        counts_by_overlap[True],
        sum(counts_by_overlap.values()),
    )

    def filter_ranges(range_ids: list[int]) -> DataFrame:
        def overlaps_any_range(min_time: int, max_time: int) -> bool:
            return bisect_left(range_ids, bisect_left(bounds, min_time)) < bisect_left(
                range_ids, bisect_left(bounds, max_time) + 1
            )

        run_ids = [run_id for run_id, *span in run_spans if overlaps_any_range(*span)]
        return with_range.filter(_in_list_sql("_run", run_ids)).filter(
            _in_list_sql("_stretch", range_ids)
        )

    numbered = filter_ranges(ranges_by_overlap[False]).withColumn(
        output_column, col("_place")
    )
    if ranges_by_overlap[True]:
        numbered = numbered.unionByName(
            with_row_number(
                filter_ranges(ranges_by_overlap[True]),
                output_column,
                ["time_ns", *tiebreakers],
            )
        )
    numbered = numbered.withColumn(
        output_column,
        col(output_column) + get(bigint_array_literal(offsets), "_stretch"),
    )
    return numbered.drop("_run", "_place", "_time", "_stretch")


def _in_list_sql(column: str, values: list[int]) -> str:
    return (
        f"{column} IN ({', '.join(f'{value}L' for value in values)})"
        if values
        else "false"
    )
