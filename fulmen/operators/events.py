"""Flatten event files, which store one array per camera and variable, into one row per event."""

import itertools
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from fulmen.functions.numbers import floor_div
from fulmen.functions.sql import struct_sql
from fulmen.functions.times import HOUR_NS, utc_date
from fulmen.sources.schemas import (
    EVENT_VARIABLES,
    FRAME_VARIABLES,
    SECTORS,
    sector_list,
)

PIXEL_COLUMNS = ("central_pixel_detector_row", "central_pixel_detector_column")
EVENTS_PER_CHUNK = 1_000
SPAN_COLUMNS = ("first_time_ns", "last_time_ns")
SPAN_DATE_COLUMNS = ("first_date", "last_date")
# Events without a camera are stored in separate arrays. They have a null sector and are read unless sectors are given.
_UNKNOWN_SECTOR = "unknown"
UNKNOWN_SECTOR_LISTS = {
    sector_list(name, _UNKNOWN_SECTOR): f"array<{dtype}>"
    for name, dtype in EVENT_VARIABLES.items()
}
_TIME_VARIABLES = ("epoch_time", "time_offset")
_ARRAY_MIN_MAX = ("array_min", "array_max")


def _validate_sectors(sectors: Sequence[str]) -> None:
    if not sectors or not set(sectors) <= set(SECTORS):
        raise ValueError(
            f"Sectors must be one or more of {list(SECTORS)}, not {list(sectors)}"
        )


def _get_sector_variables(chunks: DataFrame, sector: str) -> list[str]:
    suffix = sector_list("", sector)
    return [
        name.removesuffix(suffix) for name in chunks.columns if name.endswith(suffix)
    ]


def _resolve_sectors(
    chunks: DataFrame, sectors: Sequence[str] = SECTORS
) -> Sequence[str]:
    return (
        (*sectors, _UNKNOWN_SECTOR)
        if sectors is SECTORS and UNKNOWN_SECTOR_LISTS.keys() <= set(chunks.columns)
        else sectors
    )


def select_sectors(events: DataFrame, sectors: Sequence[str] | None) -> DataFrame:
    """Return events once per occurrence of their sector in `sectors`, or all events if `sectors` is None."""
    if sectors is None:
        return events
    _validate_sectors(sectors)
    matching_sectors = F.filter(
        lit(list(sectors)), lambda sector: sector == col("sector")
    )
    return events.filter(col("sector").isin(*sectors)).withColumn(
        "sector", explode(matching_sectors)
    )


def assemble_events(
    chunks: DataFrame,
    sectors: Sequence[str] = SECTORS,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per event of `sectors`, with chunk-level columns, `sector`, `event_no`, `time_ns` and `values`.

    The length of `time_offset` determines the number of events. Arrays of a different length cannot be aligned and
    yield nulls. Listing a sector twice duplicates its events. Only the requested arrays are read, in a single scan;
    `values` defaults to all per-event variables.
    """
    _validate_sectors(sectors)
    if values is None:
        values = [
            name
            for name in _get_sector_variables(chunks, sectors[0])
            if name not in (*_TIME_VARIABLES, *FRAME_VARIABLES)
        ]
    variables = [*_TIME_VARIABLES, *values]
    chunk_columns = [
        f"`{name}`"
        for name in chunks.columns
        if not name.endswith("_sector") and name != "crs"
    ]
    sector_structs = [
        struct_sql(
            {
                "sector": sector_literal,
                **{name: sector_list(name, sector) for name in variables},
            }
        )
        for sector in _resolve_sectors(chunks, sectors)
        for sector_literal in [
            "string(NULL)" if sector == _UNKNOWN_SECTOR else f"'{sector}'"
        ]
    ]
    aligned_arrays = [
        f"IF(array_size({name}) = array_size(time_offset), {name}, array()) AS {name}"
        for name in variables
    ]
    event_fields = [
        "try_add(event.epoch_time, event.time_offset) AS time_ns",
        *[f"event.{name}" for name in values],
    ]
    return (
        chunks.selectExpr(*chunk_columns, f"inline(array({', '.join(sector_structs)}))")
        .selectExpr(*chunk_columns, "sector", *aligned_arrays)
        .selectExpr(
            *chunk_columns,
            "sector",
            f"posexplode(arrays_zip({', '.join(variables)})) AS (event_no, event)",
        )
        .selectExpr(*chunk_columns, "sector", "event_no", *event_fields)
    )


def event_times(sectors: Sequence[str] = SECTORS) -> Column:
    """Return an array of a chunk's non-null event times across `sectors`."""
    sector_times = [
        f"IF(array_size({epoch}) = array_size({offset}), zip_with({epoch}, {offset}, (a, b) -> try_add(a, b)), array())"
        for epoch, offset in map(_time_list_columns, sectors)
    ]
    return expr(f"array_compact(concat({', '.join(sector_times)}))")


def event_count() -> Column:
    """Return the number of events in a chunk, including those with a null time."""
    return sum(
        coalesce(array_size(offset), lit(0))
        for _, offset in map(_time_list_columns, SECTORS)
    )


def event_group_numbers() -> Column:
    """Return an array of the distinct non-null group numbers of a chunk's events."""
    column_pairs = [
        (sector_list("group_no", sector), sector_list("time_offset", sector))
        for sector in SECTORS
    ]
    sector_groups = [
        f"IF(array_size({groups}) = array_size({offset}), {groups}, array())"
        for groups, offset in column_pairs
    ]
    return expr(f"array_compact(array_distinct(concat({', '.join(sector_groups)})))")


def with_time_span(chunks: DataFrame) -> DataFrame:
    """Add min and max event times as `SPAN_COLUMNS` and prepare for a write partitioned by `SPAN_DATE_COLUMNS`.

    Chunks without any event time get sentinel dates that overlap no period.
    """
    with_span = chunks.withColumn("_times", event_times(_resolve_sectors(chunks)))
    with_span = with_span.withColumns(
        dict(zip(SPAN_COLUMNS, (array_min("_times"), array_max("_times"))))
    ).drop("_times")
    dates = [
        coalesce(utc_date(column), lit(sentinel))
        for column, sentinel in zip(SPAN_COLUMNS, (date(9999, 1, 1), date(1970, 1, 1)))
    ]
    with_dates = with_span.withColumns(dict(zip(SPAN_DATE_COLUMNS, dates))).withColumn(
        "_hour", floor_div(SPAN_COLUMNS[0], HOUR_NS)
    )
    return (
        with_dates.hint("rebalance", "_hour")
        .drop("_hour")
        .sortWithinPartitions(*SPAN_DATE_COLUMNS, SPAN_COLUMNS[0])
    )


def prune_chunks_by_time(
    chunks: DataFrame,
    time_range_ns: tuple[int, int] | None,
    sectors: Sequence[str] = SECTORS,
) -> DataFrame:
    """Return chunks that may contain an event within `time_range_ns` (inclusive), or all chunks if it is None.

    Stored span columns enable partition pruning and row group skipping. Other tables are filtered on array min/max.
    """
    _validate_sectors(sectors)
    if time_range_ns is not None:
        start, end = (f"{bound}L" for bound in time_range_ns)
        if {*SPAN_COLUMNS, *SPAN_DATE_COLUMNS} <= set(chunks.columns):
            date_pruned = chunks.filter(
                (col("first_date") <= utc_date(end))
                & (col("last_date") >= utc_date(start))
            )
            chunks = date_pruned.filter(
                f"first_time_ns <= {end} AND last_time_ns >= {start}"
            )
        else:
            earliest, latest = (
                f"CAST({func}({{0}}) AS DECIMAL(20)) + {func}({{1}})"
                for func in _ARRAY_MIN_MAX
            )
            overlap_template = f"{earliest} <= {end} AND {latest} >= {start}"
            chunks = chunks.filter(
                " OR ".join(
                    overlap_template.format(*_time_list_columns(sector))
                    for sector in sectors
                )
            )
    return chunks.drop(*SPAN_COLUMNS, *SPAN_DATE_COLUMNS)


def pack_event_chunks(
    events: DataFrame, file_keys: Sequence[str], position_column: str
) -> DataFrame:
    """Invert `assemble_events`, ordering events by `position_column` within each file identified by `file_keys`."""
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in EVENT_VARIABLES.items()
        if name not in events.columns
    }
    events, sectors = events.withColumns(missing_columns).fillna(
        _UNKNOWN_SECTOR, ["sector"]
    ), (*SECTORS, _UNKNOWN_SECTOR)
    chunk_no = (
        floor_div(position_column, EVENTS_PER_CHUNK).cast("int").alias("chunk_no")
    )
    event = struct(position_column, *EVENT_VARIABLES)
    sector_aggs = [
        sort_array(collect_list(when(col("sector") == name, event))).alias(name)
        for name in sectors
    ]
    array_columns = [
        f"`{sector}`.{name} AS {sector_list(name, sector)}"
        for sector in sectors
        for name in EVENT_VARIABLES
    ]
    return (
        events.groupBy(*file_keys, chunk_no)
        .agg(*sector_aggs)
        .selectExpr(*file_keys, "chunk_no", *array_columns)
    )


def _time_list_columns(sector: str) -> list[str]:
    return [sector_list(name, sector) for name in _TIME_VARIABLES]


def find_length_mismatches(chunks: DataFrame) -> DataFrame:
    """Find, per file and sector, the variables whose array length differs from the sector's event count."""
    variable_sector_pairs = [
        (variable, sector)
        for sector in SECTORS
        for variable in _get_sector_variables(chunks, sector)
    ]
    sizes = [
        f"coalesce(array_size({name}), 0) AS {name}"
        for name in itertools.starmap(sector_list, variable_sector_pairs)
    ]
    stack_args = [
        f"'{sector}', '{variable}', {sector_list('time_offset', sector)}, {sector_list(variable, sector)}"
        for variable, sector in variable_sector_pairs
    ]
    # Deduplicate chunks after projecting to array lengths to avoid shuffling the arrays.
    return (
        chunks.selectExpr("file_id", "chunk_no", *sizes)
        .distinct()
        .selectExpr(
            "file_id",
            f"stack({len(variable_sector_pairs)}, {', '.join(stack_args)}) AS (sector, variable_name, events, found)",
        )
        .filter("events > 0 OR found > 0")
        .groupBy("file_id", "sector", "variable_name")
        .agg(
            count_if(col("events") != col("found")).alias("n_bad_chunks"),
            F.sum("events").alias("n_events"),
            F.sum("found").alias("n_values"),
        )
        .filter(col("n_bad_chunks") > 0)
    )
