"""Operations on time intervals bounded by timezone-naive timestamps: overlaps, gaps and chains."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    to_unix_timestamp,
    when,
    zeroifnull,
)

from fulmen.operators.skew import PAIRS_PER_TILE, tiled_join
from fulmen.sources.workspace import materialize

Span = tuple[str, str]

# Buckets are 2**12 seconds (68 minutes) wide at level 0 and 32 times as wide at each further level.
_BASE_BITS = 12
_LEVEL_BITS = 5
_LEVELS = 6


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: Span,
    right_span: Span,
    pairs_per_task: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Join rows with equal `keys` where each interval starts no later than the other ends. Nulls never match.

    When two intervals overlap, one contains the other's start. Both cases are equi-joins on time buckets, so a row
    is only compared with rows close in time, and each pair is emitted once. Skewed buckets are split across
    tasks.
    """

    def with_bounds(df: DataFrame, span: Span, bounds_col: str) -> DataFrame:
        endpoints = [to_unix_timestamp(col(name)) for name in span]
        non_null_df = df.filter(isnotnull(span[0]) & isnotnull(span[1]))
        return non_null_df.withColumn(
            bounds_col,
            struct(least(*endpoints).alias("low"), greatest(*endpoints).alias("high")),
        )

    left_bounded = with_bounds(left, left_span, "_left")
    right_bounded = with_bounds(right, right_span, "_right")
    right_starts_in_left = _join_on_contained_start(
        left_bounded, "_left", right_bounded, "_right", keys, pairs_per_task
    )
    left_starts_in_right = _join_on_contained_start(
        right_bounded, "_right", left_bounded, "_left", keys, pairs_per_task
    )
    return (
        right_starts_in_left.unionByName(
            left_starts_in_right.filter(col("_left.low") != col("_right.low"))
        )
        .filter(
            (col(left_span[0]) <= col(right_span[1]))
            & (col(right_span[0]) <= col(left_span[1]))
        )
        .drop("_left", "_right")
    )


def _join_on_contained_start(
    outer: DataFrame,
    outer_col: str,
    inner: DataFrame,
    inner_col: str,
    keys: Sequence[str],
    pairs_per_task: int,
) -> DataFrame:
    """Join rows where the `outer` interval contains the start of the `inner` interval.

    Each outer interval, regardless of length, is bucketed at the finest level where it covers at most 33 buckets.
    """

    def bucket_id(seconds_col: str) -> Column:
        return call_function(
            "shiftright", col(seconds_col), col("_level") * _LEVEL_BITS + _BASE_BITS
        )

    duration = col(f"{outer_col}.high") - col(f"{outer_col}.low")
    level = sum(
        (duration >= 2 ** (_BASE_BITS + _LEVEL_BITS * i)).cast("int")
        for i in range(1, _LEVELS)
    )
    outer_with_level = outer.withColumn("_level", level)
    bucketed_df = outer_with_level.withColumn(
        "_bucket",
        explode(
            sequence(bucket_id(f"{outer_col}.low"), bucket_id(f"{outer_col}.high"))
        ),
    )
    probe_df = (
        inner.withColumn("_level", explode(lit(list(range(_LEVELS)))))
        .filter(col("_level") <= outer_with_level.agg(F.max("_level")).scalar())
        .withColumn("_bucket", bucket_id(f"{inner_col}.low"))
    )
    return (
        tiled_join(bucketed_df, probe_df, ["_bucket", "_level", *keys], pairs_per_task)
        .filter(
            col(f"{inner_col}.low").between(
                col(f"{outer_col}.low"), col(f"{outer_col}.high")
            )
        )
        .drop("_level", "_bucket")
    )


def with_interval_counts(
    points: DataFrame,
    time_col: str,
    intervals: DataFrame,
    keys: Sequence[str],
    span: Span,
) -> DataFrame:
    """Add the counts of intervals with matching `keys` that started by, and ended before, each point's `time_col`.

    `n_started` minus `n_ended` is the number of intervals containing the point. A sweep line computes both without
    a range join. Each day is processed separately, and only daily totals are carried forward.
    """
    start, end = span
    # On equal timestamps, starts sort before points and ends sort after them.
    endpoints = intervals.selectExpr(
        *keys,
        f"stack(2, {start}, 0, 1L, 0L, {end}, 2, 0L, 1L) AS ({time_col}, _turn, _up, _down)",
    )
    endpoints = endpoints.groupBy(*keys, time_col, "_turn").agg(
        F.sum("_up").alias("_up"), F.sum("_down").alias("_down")
    )
    timeline = points.withColumn("_turn", lit(1)).unionByName(
        endpoints, allowMissingColumns=True
    )
    timeline = materialize(
        timeline.withColumn("_day", col(time_col).cast("date")), "sweep"
    )

    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intraday_window = (
        Window.partitionBy(*keys, "_day")
        .orderBy(time_col, "_turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    count_cols = {"n_started": "_up", "n_ended": "_down"}
    daily_totals = timeline.groupBy(*keys, "_day").agg(
        *[F.sum(delta).alias(name) for name, delta in count_cols.items()]
    )
    prior_totals = daily_totals.withColumns(
        {name: zeroifnull(F.sum(name).over(prior_days_window)) for name in count_cols}
    )
    running_totals = {
        name: col(name) + zeroifnull(F.sum(delta).over(intraday_window))
        for name, delta in count_cols.items()
    }
    return (
        timeline.join(prior_totals, [*keys, "_day"])
        .withColumns(running_totals)
        .filter("_turn = 1")
        .select(*points.columns, *count_cols)
    )


def _max_preceding_end(
    end_col: str, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max(end_col).over(preceding_window)


def find_coverage_gaps(
    intervals: DataFrame, keys: Sequence[str], span: Span
) -> DataFrame:
    """Return `gap_start` and `gap_end` for each uncovered period between the intervals of a key.

    Each day is processed separately; only its maximum end time is carried forward to later days.
    """
    start, end = span
    deduplicated_df = intervals.groupBy(*keys, start).agg(F.max(end).alias(end))
    dated_df = deduplicated_df.withColumn("_day", col(start).cast("date"))
    daily_max_ends = dated_df.groupBy(*keys, "_day").agg(F.max(end).alias(end))
    prior_max_ends = daily_max_ends.select(
        *keys, "_day", _max_preceding_end(end, keys, ["_day"]).alias("_carried")
    )
    covered_until = greatest(
        "_carried", _max_preceding_end(end, [*keys, "_day"], [start])
    )
    return (
        dated_df.join(prior_max_ends, [*keys, "_day"])
        .select(*keys, covered_until.alias("gap_start"), col(start).alias("gap_end"))
        .filter(col("gap_start") < col("gap_end"))
    )


def with_chain_start(
    intervals: DataFrame, keys: Sequence[str], span: Span, max_gap: Column
) -> DataFrame:
    """Sessionize intervals, adding `chain_start`: the start of each run with no gap longer than `max_gap`.

    One task processes all intervals of a key, so pass aggregates (such as one per time slot), not raw observations.
    """
    start, end = span
    prev_max_end = _max_preceding_end(end, keys, span)
    is_chain_start = prev_max_end.isNull() | (col(start) > prev_max_end + max_gap)
    running_window = Window.partitionBy(*keys).orderBy(*span)
    return intervals.withColumn(
        "chain_start", when(is_chain_start, col(start))
    ).withColumn("chain_start", F.max("chain_start").over(running_window))
