"""Ordered deduplication, top-N and row numbering that never shuffle an entire group into one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
)

from fulmen.session import tuned
from fulmen.sources.store import repartition_by_range, write_table
from fulmen.sources.workspace import materialize

# `monotonically_increasing_id` stores the row index in the low 33 bits and the partition ID in the upper bits.
_ROW_BITS = 33


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest `order_by` values for each key."""
    return _min_or_max_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key."""
    return _min_or_max_per_key(df, keys, order_by, F.max)


def _min_or_max_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_columns)).alias("picked")
    )
    return deduplicated.select(*keys, "picked.*").select(df.columns)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per group, ranked in `place`. Spark applies the limit per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def salted_order_by(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort like `orderBy`, salting with the source partition ID to spread tied rows across tasks."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def with_sort_key(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, adding a `sort_key` that is increasing but not consecutive."""
    sorted_df = repartition_by_range(df, *order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("sort_key", monotonically_increasing_id())


def write_sorted(
    df: DataFrame, order_by: Sequence[Column | str], folder: str, name: str
) -> DataFrame:
    """Write a globally sorted table and read it back with a `sort_key` built from the file number and row index."""
    with tuned(df.sparkSession, "spark.sql.files.maxRecordsPerFile", 0):
        written_df = write_table(
            repartition_by_range(df, *order_by).sortWithinPartitions(*order_by),
            folder,
            name,
        )
    partition_id = regexp_extract("_metadata.file_name", "part-([0-9]+)", 1).cast(
        "long"
    )
    return written_df.withColumn(
        "sort_key", shiftleft(partition_id, _ROW_BITS) + col("_metadata.row_index")
    )


def with_row_number_from_sort_key(
    materialized_df: DataFrame, name: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Convert the `sort_key` of materialized rows to consecutive row numbers, starting at 1 in each group.

    Each range partition numbers its own rows and adds the group's row count from preceding partitions. At most
    one group carries over into a partition, so the broadcast offsets never outnumber the shuffle partitions.
    """
    with_range_id = materialized_df.withColumn(
        "_range", shiftright("sort_key", _ROW_BITS)
    )
    preceding_window = (
        Window.partitionBy(*group_by or [lit(0)])
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        with_range_id.groupBy("_range", *group_by)
        .count()
        .select(
            "_range", *group_by, F.sum("count").over(preceding_window).alias("_offset")
        )
        .filter(isnotnull("_offset"))
    )
    if group_by:
        local_row_number = F.row_number().over(
            Window.partitionBy("_range", *group_by).orderBy("sort_key")
        )
    else:
        local_row_number = col("sort_key") % 2**_ROW_BITS + 1
    return (
        with_range_id.join(broadcast(offsets), ["_range", *group_by], "left")
        .withColumn(name, local_row_number + coalesce("_offset", lit(0)))
        .drop("_range", "_offset", "sort_key")
    )


def with_row_number(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a `row_number` column that scales to groups of any size. The `group_by` columns must not be null."""
    return with_row_number_from_sort_key(
        materialize(with_sort_key(df, [*group_by, *order_by]), "sorted"), name, group_by
    )
