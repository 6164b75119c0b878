"""What differs between two versions of some observations, such as a data set and the one that it replaced."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit, try_subtract, when

from fulmen.sources.layouts import SchemaError, union_lossless
from fulmen.sources.schemas import ORIGIN_COLUMN, to_ddl
from fulmen.sources.store import DataSetStore, load_with_names, create_empty_df


def diff_versions(
    old: DataFrame, new: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Return each id's `change` type, row counts (`n_old`, `n_new`) and shift in earliest timestamp (`moved_ns`).

    `change` is 'added', 'removed', 'unchanged' if both versions have the same multiset of rows, or else 'revised'.
    Comparison is null-safe, including ids, and NaN equals NaN. Numeric types may differ; a missing column counts as null.

    No join is used: identical rows are pre-aggregated before the shuffle, so a hot id does not cause skew.
    """
    combined = union_lossless(
        [old.withColumn("_is_new", lit(False)), new.withColumn("_is_new", lit(True))]
    )
    if missing := [name for name in id_columns if name not in combined.columns]:
        raise SchemaError(f"The observations have no column {', '.join(missing)}")
    data_columns = [col(f"`{name}`") for name in combined.drop("_is_new").columns]
    side_filters = {"_old": ~col("_is_new"), "_new": col("_is_new")}
    row_counts = combined.groupBy(data_columns).agg(
        *[count_if(condition).alias(side) for side, condition in side_filters.items()]
    )

    def min_time(side: str) -> Column:
        return F.min(when(col(side) > 0, col("time_ns")))

    change_type = (
        when(F.sum("_old") == 0, "added")
        .when(F.sum("_new") == 0, "removed")
        .when(bool_and(col("_old") == col("_new")), "unchanged")
        .otherwise("revised")
    )
    time_shift = try_subtract(min_time("_new"), min_time("_old"))
    count_aggs = [F.sum(side).alias(f"n{side}") for side in side_filters]
    return row_counts.groupBy(*id_columns).agg(
        change_type.alias("change"), *count_aggs, time_shift.alias("moved_ns")
    )


def summarize_last_save_changes(
    store: DataSetStore, id_columns: Sequence[str]
) -> DataFrame:
    """Return before and after row counts, and id counts by change type, for each data set in the store's last save.

    `max_moved_ns` is the largest absolute time shift of an id present in both versions, or null if there is none. The
    origin column is ignored. Only these data sets and the versions they replaced are read; those empty in both are omitted.
    """
    if last_saved := store.last_saved():
        new = load_with_names(
            store.spark, list(map(store.path_of, last_saved)), store.key
        )
    else:
        new = create_empty_df(
            store.spark,
            to_ddl(
                dict.fromkeys((store.key, *id_columns), "string")
                | {"time_ns": "bigint"}
            ),
        )
    replaced_paths = list(filter(None, last_saved.values()))
    old = (
        load_with_names(store.spark, replaced_paths, store.key)
        if replaced_paths
        else new.limit(0)
    )
    change_types = "added", "removed", "revised", "unchanged"
    by_data_set = diff_versions(
        old.drop(ORIGIN_COLUMN), new.drop(ORIGIN_COLUMN), [store.key, *id_columns]
    ).groupBy(store.key)
    return by_data_set.agg(
        F.sum("n_old").alias("n_before"),
        F.sum("n_new").alias("n_after"),
        *[
            count_if(col("change") == change_type).alias(f"n_{change_type}")
            for change_type in change_types
        ],
        F.max(F.abs("moved_ns")).alias("max_moved_ns"),
    )
