"""Answering a whole queue of requests in one pass over the observations.

Requests that ask the same thing are one `question`. A busy file is still asked for by many questions, so its
corrected rows are summarised in zones of one camera, minute and square degree. A question takes the summary of
each zone that it covers, and looks at single rows only in the zones that its bounds cut through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    forall,
    isnotnull,
    isnull,
    least,
    lit,
    sha2,
    struct,
    to_date,
    to_json,
    unhex,
    when,
)

from fulmen.functions.periods import is_savable
from fulmen.functions.sql import floor_div_sql, struct_sql
from fulmen.functions.times import SECOND_NS, merge_time_summary_aggs, time_summary_aggs
from fulmen.operators.correction import correct
from fulmen.operators.lookup import ShiftLookup
from fulmen.operators.requests import (
    PERIOD_COLUMNS,
    join_periods_to_files,
    with_period_fields,
)
from fulmen.operators.skew import (
    BY_SOURCE_PARTITION,
    ROWS_PER_SPLIT,
    HotKeys,
    salted_join,
)
from fulmen.sources.registry import EVENTS, Registry
from fulmen.sources.schemas import SECTORS
from fulmen.sources.workspace import materialize

_OPTION_COLUMNS = ("ll_box", "rc_box", "sectors")
# Identifies a file read for one product and corrected for one date.
_FILE_READ_KEY = ["file_id", "product", "start_date"]
# The dimensions a request can filter on, mapped to their SQL expressions over a corrected row.
_DIMENSION_EXPRS = {
    "second": floor_div_sql("time_ns", SECOND_NS),
    "latitude": "nanvl(latitude, NULL)",
    "longitude": "nanvl(longitude, NULL)",
    "pixel_row": "central_pixel_detector_row",
    "pixel_column": "central_pixel_detector_column",
}
# `min` and `max` ignore nulls, so each dimension must be null in either all rows of a zone or none.
_ZONE_EXPRS = {
    "minute": "at.second div 60",
    "sector": "sector",
    "cell_y": "floor(at.latitude)",
    "cell_x": "floor(at.longitude)",
    "no_row": "isnull(at.pixel_row)",
    "no_column": "isnull(at.pixel_column)",
}


def is_valid_request(registry: Registry) -> Column:
    """Return a predicate that checks a request's arguments are valid and compatible. Requires the period fields."""

    def is_valid_box(name: str) -> Column:
        return isnull(name) | ((array_size(name) == 4) & forall(name, isnotnull))

    def is_valid_sector(sector: Column) -> Column:
        return sector.isNotNull() & sector.isin(*SECTORS)

    return (
        registry.knows("product")
        & (col("kind") != "invalid")
        & (~col("save_output") | is_savable("kind"))
        & is_valid_box("ll_box")
        & is_valid_box("rc_box")
        & (isnull("sectors") | forall("sectors", is_valid_sector))
        & ((col("product") == EVENTS) | (isnull("sectors") & isnull("rc_box")))
    )


class RequestBatch:
    """A batch of requests. Construction validates them and resolves their files without reading any observations."""

    def __init__(self, requests: DataFrame, files: DataFrame, registry: Registry):
        query_params = struct("product", "in_dir", "period_text", *_OPTION_COLUMNS)
        query_hash = when(
            is_valid_request(registry), unhex(sha2(to_json(query_params), 256))
        )
        self._requests = materialize(
            with_period_fields(requests).withColumn("question", query_hash), "requests"
        )

        queries = self._requests.filter(isnotnull("question"))
        queries = queries.select(
            "question", "product", "in_dir", *PERIOD_COLUMNS, *_OPTION_COLUMNS
        ).distinct()
        matched_files = join_periods_to_files(queries, files, registry).withColumn(
            "start_date", to_date("period_start")
        )
        file_reads = matched_files.select(
            *_FILE_READ_KEY, "question", "sectors", _requested_ranges().alias("wanted")
        )
        self._readings = materialize(file_reads, "request-files")

    def rows_needed(self, product: str, raw_df: DataFrame) -> DataFrame:
        """Return the raw rows of a product's matched files, once per `start_date` they must be corrected for."""
        required_reads = (
            self._readings.filter(col("product") == product)
            .select(_FILE_READ_KEY)
            .distinct()
        )
        return salted_join(raw_df, required_reads, ["file_id"], BY_SOURCE_PARTITION)

    def answer(self, observations: DataFrame, lookup: ShiftLookup) -> DataFrame:
        """Each request's `status` and time summary, given the observations from `rows_needed`."""
        zoned_rows = materialize(
            _assign_zones(correct(observations, lookup, col("start_date"))),
            "corrected-rows",
        )
        zero_counts = self._readings.selectExpr("question", "0L AS n_obs")
        partial_results = self._partial_answers(zoned_rows).unionByName(
            zero_counts, allowMissingColumns=True
        )
        query_results = partial_results.groupBy("question").agg(
            *merge_time_summary_aggs()
        )

        status = (
            when(isnull("question"), "bad_request")
            .when(isnull("n_obs"), "no_files")
            .otherwise("ok")
        )
        request_results = salted_join(
            self._requests, query_results, ["question"], "request_id", "left"
        )
        return request_results.select(
            "request_id",
            status.alias("status"),
            "n_obs",
            "first_time_ns",
            "last_time_ns",
        )

    def _partial_answers(self, zoned_rows: DataFrame) -> DataFrame:
        """Return partial time summaries per query, from fully covered zones and from individual rows."""
        # A sector that is listed twice counts twice.
        sector_occurrences = array_size(
            F.filter("sectors", lambda sector: sector == col("zone.sector"))
        )
        overlapping_zones = materialize(
            join_with_zones(
                self._readings, materialize(_summarize_zones(zoned_rows), "zones")
            )
            .withColumn("listings", coalesce(sector_occurrences, lit(1)))
            .filter((col("listings") > 0) & _meets_bounds(lower="high", upper="low"))
            .withColumn("covered", _meets_bounds(lower="low", upper="high")),
            "touched-zones",
        )
        covered_zones = overlapping_zones.filter("covered").withColumn(
            "n_obs", col("n_obs") * col("listings")
        )
        partial_zones = overlapping_zones.filter("NOT covered").selectExpr(
            *_FILE_READ_KEY, "zone", "n_obs AS n", "question", "listings", "wanted"
        )
        partial_zones = materialize(partial_zones, "cut-zones")
        hot_keys = HotKeys.among(
            partial_zones.select(*_FILE_READ_KEY, "zone", "n").distinct(),
            [*_FILE_READ_KEY, "zone"],
        )
        matched_rows = hot_keys.join(
            zoned_rows, partial_zones, BY_SOURCE_PARTITION
        ).filter(_meets_bounds(lower="at", upper="at"))
        return covered_zones.select(
            "question", "n_obs", "first_time_ns", "last_time_ns"
        ).union(matched_rows.select("question", "listings", "time_ns", "time_ns"))


def join_with_zones(
    file_reads: DataFrame, zones: DataFrame, pairs_per_task: int = ROWS_PER_SPLIT
) -> DataFrame:
    """Join each query to the zones of the files it reads, salting hot files to spread their queries across tasks."""
    query_counts, zone_counts = (
        df.groupBy(_FILE_READ_KEY).count() for df in (file_reads, zones)
    )
    file_counts = query_counts.toDF(*_FILE_READ_KEY, "questions").join(
        zone_counts.toDF(*_FILE_READ_KEY, "zones"), _FILE_READ_KEY
    )
    pair_counts = file_counts.withColumn(
        "n", col("questions") * least("zones", lit(pairs_per_task))
    )
    return HotKeys.among(pair_counts, _FILE_READ_KEY, pairs_per_task).join(
        file_reads, zones, "question"
    )


def _assign_zones(corrected_rows: DataFrame) -> DataFrame:
    """Return rows with a non-null time, with their dimension values in the struct `at` and their `zone`."""
    points = corrected_rows.filter(isnotnull("time_ns")).withColumn(
        "at", expr(struct_sql(_DIMENSION_EXPRS))
    )
    return points.selectExpr(
        *_FILE_READ_KEY, f"{struct_sql(_ZONE_EXPRS)} AS zone", "time_ns", "at"
    )


def _summarize_zones(zoned_rows: DataFrame) -> DataFrame:
    """Compute each zone's time summary and the `low` and `high` corners of its bounding box."""
    low, high = (
        struct_sql({name: f"{agg_func}(at.{name})" for name in _DIMENSION_EXPRS})
        for agg_func in ("min", "max")
    )
    return zoned_rows.groupBy(*_FILE_READ_KEY, "zone").agg(
        *time_summary_aggs(), expr(low).alias("low"), expr(high).alias("high")
    )


def _requested_ranges() -> Column:
    """Return a request's inclusive range for each dimension; null for unbounded dimensions."""

    def box_range_sql(box: str, first_index: int, last_index: int) -> str:
        bounds = {
            "first": f"nanvl(get({box}, {first_index}), NULL)",
            "last": f"nanvl(get({box}, {last_index}), NULL)",
        }
        return f"IF({box} IS NULL, NULL, {struct_sql(bounds)})"

    ranges = {
        "second": struct_sql(
            {
                "first": "to_unix_timestamp(period_start)",
                "last": "to_unix_timestamp(period_end) - 1",
            }
        ),
        "latitude": box_range_sql("ll_box", 1, 0),
        "longitude": box_range_sql("ll_box", 2, 3),
        "pixel_row": box_range_sql("rc_box", 0, 1),
        "pixel_column": box_range_sql("rc_box", 2, 3),
    }
    return expr(struct_sql(ranges))


def _meets_bounds(lower: str, upper: str) -> Column:
    """Return a predicate that checks point `lower` against all `wanted` lower bounds and `upper` against all upper bounds."""
    conditions = [
        f"(wanted.{name} IS NULL OR ({lower}.{name} >= wanted.{name}.first AND {upper}.{name} <= wanted.{name}.last))"
        for name in _DIMENSION_EXPRS
    ]
    return expr(" AND ".join(conditions))
