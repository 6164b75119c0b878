"""Joins for skewed data, where a few hot keys may account for a large share of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

ROWS_PER_SPLIT = 250_000
PAIRS_PER_TILE = 1_000_000
# Caps the broadcast list of hot keys. Any key beyond the cap has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# Enough to spread a key evenly across all tasks; more splits would only add replication of the other side.
SPLITS_PER_TASK = 32
# Salts by source partition, for rows with no unique id, including exact duplicates.
BY_SOURCE_PARTITION = "spark_partition_id()"


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for a single task. `splits` is None if there are no hot keys."""

    keys: list[str]
    splits: DataFrame | None

    @classmethod
    def among(
        cls,
        key_counts: DataFrame,
        keys: Sequence[str],
        rows_per_split: int = ROWS_PER_SPLIT,
    ) -> "HotKeys":
        """Detect hot keys from precomputed per-key row counts in column `n`."""
        max_splits = SPLITS_PER_TASK * int(
            key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        hot_keys = (
            key_counts.filter(f"n > {rows_per_split}")
            .orderBy(desc("n"))
            .limit(MAX_HOT_KEYS)
        )
        hot_keys = hot_keys.selectExpr(
            *keys, f"least(ceil(n / {rows_per_split}), {max_splits}) AS _splits"
        )
        collected = hot_keys.collect()
        return cls(
            list(keys),
            (
                broadcast(
                    key_counts.sparkSession.createDataFrame(collected, hot_keys.schema)
                )
                if collected
                else None
            ),
        )

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], rows_per_split: int = ROWS_PER_SPLIT
    ) -> "HotKeys":
        return cls.among(
            df.groupBy(*keys).agg(count("*").alias("n")), keys, rows_per_split
        )

    def join(
        self, left: DataFrame, right: DataFrame, salt_by: str, how: str = "inner"
    ) -> DataFrame:
        """Compute `left.join(right, keys, how)`, salting hot keys by `salt_by` to spread their rows across tasks.

        Only `right` rows with a hot key are replicated. `how` must be an inner join or any kind of left join.
        """
        return self.join_salted(self.salted(left, salt_by), right, how)

    @property
    def salted_keys(self) -> list[str]:
        return self.keys if self.splits is None else [*self.keys, "_salt"]

    def salted(self, df: DataFrame, salt_by: str) -> DataFrame:
        """Apply only the salting step of `join`, for data partitioned by `salted_keys` once and joined many times."""
        # Null keys never match, so those rows can go to any task.
        has_null_key = " OR ".join(f"{key} IS NULL" for key in self.keys)
        return self._with_salt(
            df,
            f"pmod(xxhash64({salt_by}), IF({has_null_key}, {2**62}, coalesce(_splits, 1)))",
        )

    def join_salted(
        self, salted_left: DataFrame, right: DataFrame, how: str = "inner"
    ) -> DataFrame:
        replicated = self._with_salt(
            right, "explode(sequence(0, coalesce(_splits, 1) - 1))"
        )
        return salted_left.join(replicated, self.salted_keys, how).drop("_salt")

    def _with_salt(self, df: DataFrame, salt_sql: str) -> DataFrame:
        if self.splits is None:
            return df
        return (
            df.join(self.splits, self.keys, "left")
            .withColumn("_salt", expr(salt_sql))
            .drop("_splits")
        )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Detect the hot keys in `left`, then join with `HotKeys.join`."""
    return HotKeys.of(left, keys).join(left, right, salt_by, how)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either or both sides.

    Each hot key's cross product is partitioned into a grid of near-square tiles. A record is replicated only along
    its own row or column of the grid, so the larger side is split the most and replicated the least.
    """
    tagged_keys = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    key_counts = tagged_keys.groupBy(*keys).agg(
        expr("count_if(_is_left) AS _height"), expr("count_if(!_is_left) AS _width")
    )
    n_pairs = col("_height").cast("double") * col("_width")
    max_tiles = SPLITS_PER_TASK * int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tiles = least(ceil(n_pairs / pairs_per_tile), lit(max_tiles))
    left_splits = least(ceil(sqrt(n_tiles * col("_height") / col("_width"))), n_tiles)
    hot_keys = (
        key_counts.filter(n_pairs > pairs_per_tile)
        .orderBy(n_pairs.desc())
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = hot_keys.select(
        *keys, left_splits.alias("_down"), ceil(n_tiles / left_splits).alias("_across")
    )
    if not (collected := hot_keys.collect()):
        return left.join(right, list(keys))
    split_counts = broadcast(
        left.sparkSession.createDataFrame(collected, hot_keys.schema)
    )

    def assign_tiles(df: DataFrame, salt_column: str, replica_column: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), coalesce(salt_column, lit(1)))
        salted = df.join(split_counts, list(keys), "left").withColumn(salt_column, salt)
        return salted.withColumn(
            replica_column,
            expr(f"explode(sequence(0, coalesce({replica_column}, 1) - 1))"),
        )

    tile_keys = ["_down", "_across"]
    return (
        assign_tiles(left, *tile_keys)
        .join(assign_tiles(right, *reversed(tile_keys)), [*keys, *tile_keys])
        .drop(*tile_keys)
    )
