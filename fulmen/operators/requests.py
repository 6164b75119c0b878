"""Batch operations on the request queue. Each request specifies a product, a period, a folder and optional filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    struct,
    when,
)

from fulmen.functions.periods import is_savable, parse_period_columns, saved_name
from fulmen.functions.sql import floor_div_sql
from fulmen.functions.times import SECOND_NS, SECOND_US, from_micros
from fulmen.operators.catalog import match_files_to_products
from fulmen.operators.columns import with_columns_no_inline
from fulmen.operators.events import SPAN_COLUMNS, event_count, event_times
from fulmen.operators.intervals import overlap_join, with_interval_counts
from fulmen.operators.ordering import with_row_number
from fulmen.operators.skew import HotKeys, salted_join
from fulmen.sources.registry import EVENTS, Registry
from fulmen.sources.tables import union_by_name
from fulmen.sources.workspace import materialize

PERIOD_COLUMNS = ("period_start", "period_end")
COVERAGE_COLUMNS = ("start_time", "end_time")


def with_period_fields(requests: DataFrame) -> DataFrame:
    return with_columns_no_inline(requests, parse_period_columns("period_text"))


def filter_valid_requests(requests: DataFrame, registry: Registry) -> DataFrame:
    """Return requests with a registered product and a valid period, adding the parsed period columns."""
    return with_period_fields(requests.filter(registry.knows("product"))).filter(
        col("kind") != "invalid"
    )


def join_periods_to_files(
    periods: DataFrame, files: DataFrame, registry: Registry
) -> DataFrame:
    """Join each period to the files with the same `product` and `in_dir` that overlap or touch it."""
    candidates = match_files_to_products(files, registry).withColumnRenamed(
        "folder", "in_dir"
    )
    return overlap_join(
        periods, candidates, ["in_dir", "product"], PERIOD_COLUMNS, COVERAGE_COLUMNS
    )


def match_request_files(
    requests: DataFrame, files: DataFrame, registry: Registry
) -> tuple[DataFrame, DataFrame]:
    """Return each request's matching files, numbered in name order, and the requests with no match.

    Files are matched and numbered once per distinct search key, regardless of how many requests share it.
    """
    search_keys = ["in_dir", "product", *PERIOD_COLUMNS]
    valid_requests = materialize(
        filter_valid_requests(requests, registry).select("request_id", *search_keys),
        "requests",
    )
    matches = join_periods_to_files(
        valid_requests.select(search_keys).distinct(), files, registry
    ).select(*search_keys, "file_id", "file_name")
    numbered = with_row_number(
        matches, "file_no", ["file_name", "file_id"], search_keys
    )
    hot_keys = HotKeys.of(valid_requests, search_keys)
    matched = hot_keys.join(valid_requests, numbered, "request_id")
    unmatched = hot_keys.join(
        valid_requests,
        numbered.select(search_keys).distinct(),
        "request_id",
        "left_anti",
    )
    return (
        matched.select(
            "request_id", "file_id", "file_name", col("file_no").cast("int")
        ),
        unmatched,
    )


def resolve_save_names(requests: DataFrame, registry: Registry) -> DataFrame:
    """Return each save request's validation status, its output name, and whether a later request overwrites it."""
    status = (
        when(~registry.knows("product"), "unknown_product")
        .when(~is_savable("kind"), "bad_period")
        .otherwise("ok")
    )
    output_name = when(
        status == "ok",
        saved_name(registry.name_pattern_of("product"), col("period_text")),
    )
    save_requests = with_period_fields(requests.filter("save_output")).select(
        "request_id",
        "in_dir",
        status.alias("status"),
        output_name.alias("saved_name"),
        struct("submitted_at", "request_id").alias("turn"),
    )
    save_requests = materialize(save_requests, "saves")
    output_keys = ["in_dir", "saved_name"]
    latest_per_output = save_requests.groupBy(output_keys).agg(
        F.max("turn").alias("last_turn")
    )
    valid_saves = salted_join(
        save_requests, latest_per_output, output_keys, "request_id"
    )
    return (
        valid_saves.withColumn("overwritten", col("turn") < col("last_turn"))
        .unionByName(
            save_requests.filter(col("status") != "ok"), allowMissingColumns=True
        )
        .select("request_id", "status", "saved_name", "overwritten")
    )


def search_catalog(
    requests: DataFrame, listings: DataFrame, registry: Registry
) -> DataFrame:
    """Return, per request, the count, total size and earliest of its collection's products that overlap its period.

    All stations deliver the same cycles and many requests share a period, so both sides are reduced to their
    distinct intervals before the join.
    """
    search_keys = ["collection_code", *PERIOD_COLUMNS]
    valid_requests = materialize(
        filter_valid_requests(requests, registry)
        .filter(col("period_start") < col("period_end"))
        .select(
            "request_id",
            registry.collection_of("product").alias("collection_code"),
            *PERIOD_COLUMNS,
        ),
        "searches",
    )
    cycles = materialize(
        listings.select("product_name", "collection_code", *COVERAGE_COLUMNS, "size_kb")
        .distinct()
        .groupBy("collection_code", *COVERAGE_COLUMNS)
        .agg(
            count("*").alias("listed"),
            F.sum("size_kb").alias("kb"),
            F.min("product_name").alias("name"),
        ),
        "listed-cycles",
    )
    search_results = (
        overlap_join(
            valid_requests.select(search_keys).distinct(),
            cycles,
            ["collection_code"],
            PERIOD_COLUMNS,
            COVERAGE_COLUMNS,
        )
        .filter(
            (col("start_time") < col("period_end"))
            & (col("end_time") > col("period_start"))
        )
        .groupBy(search_keys)
        .agg(
            F.sum("listed").alias("n_products"),
            F.sum("kb").alias("total_kb"),
            F.min(struct("start_time", "name"))["name"].alias("first_product"),
        )
    )
    return (
        salted_join(valid_requests, search_results, search_keys, "request_id", "left")
        .select("request_id", "n_products", "total_kb", "first_product")
        .fillna(0, ["n_products", "total_kb"])
    )


def find_stale_periods(
    requests: DataFrame, files: DataFrame, registry: Registry
) -> DataFrame:
    """Return saved periods with late-arriving raw files, i.e. files that landed after the latest save request."""
    period_keys = ["in_dir", "product", "period_text"]
    save_requests = filter_valid_requests(
        requests.filter("save_output"), registry
    ).filter(is_savable("kind"))
    saved_periods = materialize(
        save_requests.groupBy(*period_keys, *PERIOD_COLUMNS).agg(
            F.max("submitted_at").alias("last_run")
        ),
        "saved",
    )
    return (
        join_periods_to_files(saved_periods, files, registry)
        .groupBy(*period_keys, "last_run")
        .agg(
            count("*").alias("n_files"),
            count_if(col("landed_at") > col("last_run")).alias("n_late"),
            F.max("landed_at").alias("last_landed"),
        )
        .filter(col("n_late") > 0)
    )


def chunks_needed(
    requests: DataFrame, chunks: DataFrame, files: DataFrame
) -> DataFrame:
    """Count the data each event request must read from its folder. `chunks` must include the time span columns.

    A request's time window extends one second past its period to allow for light travel time. It reads every chunk
    overlapping that window: `n_chunks` chunks in `n_files` files, with `n_events` events, `n_in_reach` of them inside it.
    Windows are whole seconds, so chunks and events are pre-aggregated by second before joining the distinct search keys.
    """
    search_keys = ["in_dir", *PERIOD_COLUMNS]
    count_columns = ["n_chunks", "n_events", "n_in_reach"]
    event_requests = with_period_fields(
        requests.filter(col("product") == EVENTS)
    ).filter("period_start < period_end")
    event_requests = materialize(
        event_requests.select("request_id", *search_keys), "event-requests"
    )

    chunk_times = chunks.select(
        "file_id",
        "chunk_no",
        *SPAN_COLUMNS,
        event_count().alias("n"),
        event_times().alias("times"),
    )
    chunk_times = materialize(
        chunk_times.dropDuplicates(["file_id", "chunk_no"]), "chunk-times"
    )
    chunks_with_dir = salted_join(
        chunk_times,
        files.selectExpr("file_id", "folder AS in_dir"),
        ["file_id"],
        "chunk_no",
    )
    by_span = chunks_with_dir.groupBy(
        "in_dir",
        "file_id",
        *[
            _floor_to_second(bound).alias(name)
            for bound, name in zip(SPAN_COLUMNS, COVERAGE_COLUMNS)
        ],
    )
    events = chunks_with_dir.select("in_dir", explode("times").alias("time_ns"))
    events_per_second = events.groupBy(
        "in_dir", _floor_to_second("time_ns").alias("start_time")
    ).agg(count("*").alias("n_in_reach"))
    totals = by_span.agg(
        count("*").alias("n_chunks"), F.sum("n").alias("n_events")
    ).unionByName(
        events_per_second.withColumn("end_time", col("start_time")),
        allowMissingColumns=True,
    )

    overlaps = overlap_join(
        event_requests.select(search_keys).distinct(),
        materialize(totals, "spans"),
        ["in_dir"],
        PERIOD_COLUMNS,
        COVERAGE_COLUMNS,
    )
    search_totals = (
        overlaps.groupBy(search_keys)
        .agg(count_distinct("file_id"), *map(F.sum, count_columns))
        .toDF(*search_keys, "n_files", *count_columns)
    )
    return (
        salted_join(event_requests, search_totals, search_keys, "request_id", "left")
        .select("request_id", "n_files", *count_columns)
        .fillna(0)
    )


def compute_file_demand(
    requests: DataFrame, spans: DataFrame, times: DataFrame, files: DataFrame
) -> DataFrame:
    """Add request counts (`n_requests`) and rows served (`n_served`) to file `spans`, keyed by `product` and `file_id`.

    A request's time window extends one second past its period. It reads the files of its product and folder whose span
    overlaps that window, and is served their raw `times` inside it. Every request that started by a file's last
    timestamp overlaps the file unless it ended before the first, so cumulative counts suffice and avoid a range join.
    """
    file_keys = ["product", "file_id"]
    rows_per_second = times.groupBy(
        *file_keys, _floor_to_second("time_ns").alias("second")
    ).agg(count("*").alias("n"))
    endpoints = spans.unpivot(
        file_keys, ["first_time_ns", "last_time_ns"], "edge", "time_ns"
    )
    points = union_by_name(
        [
            rows_per_second,
            endpoints.select(
                *file_keys, "edge", _floor_to_second("time_ns").alias("second")
            ),
        ]
    )
    points = materialize(points.filter(isnotnull("second")), "file-seconds")
    points_with_dir = salted_join(
        points, files.selectExpr("file_id", "folder AS in_dir"), ["file_id"], "second"
    )

    request_periods = with_period_fields(requests).filter("period_start < period_end")
    interval_counts = with_interval_counts(
        points_with_dir,
        "second",
        request_periods,
        ["in_dir", "product"],
        PERIOD_COLUMNS,
    )
    request_delta = expr(
        "CASE edge WHEN 'last_time_ns' THEN n_started WHEN 'first_time_ns' THEN -n_ended END"
    )
    rows_served = expr("n * (n_started - n_ended)")
    demand = interval_counts.groupBy(file_keys).agg(
        F.sum(request_delta).alias("n_requests"), F.sum(rows_served).alias("n_served")
    )
    return spans.join(demand, file_keys, "left").fillna(0, ["n_requests", "n_served"])


def _floor_to_second(time_ns: str) -> Column:
    return from_micros(f"{floor_div_sql(time_ns, SECOND_NS)} * {SECOND_US}")
