"""Split a historical table into batches by arrival order for incremental jobs."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from fulmen.functions.times import from_micros, to_micros

DEFAULT_NUM_BATCHES = 3


def arrival_batch_filters(
    df: DataFrame, arrival_column: str, n_batches: int
) -> list[Column]:
    """Return filter conditions that split `df` into up to `n_batches` consecutive batches of similar size."""
    arrival = col(arrival_column)
    is_timestamp = dict(df.dtypes)[arrival_column] == "timestamp_ntz"
    probabilities = [i / n_batches for i in range(n_batches)]
    numeric_arrival = to_micros(arrival_column) if is_timestamp else arrival
    quantiles = (
        df.agg(percentile_approx(numeric_arrival, probabilities, 100)).first()[0] or []
    )
    boundaries = [
        from_micros(value) if is_timestamp else lit(value)
        for value in sorted(set(quantiles[1:]))
    ]
    if not boundaries:
        return [lit(True)]
    middle_filters = [
        (arrival > low) & (arrival <= high) for low, high in pairwise(boundaries)
    ]
    return [arrival <= boundaries[0], *middle_filters, arrival > boundaries[-1]]
