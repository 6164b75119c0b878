"""Build a generalized suffix array over many strings on Spark, using the DC3 difference cover algorithm.

Suffixes at positions 1 and 2 modulo 3 form the sample. Their leading triples are sorted and assigned lexicographic
names, and the resulting strings, two thirds as long, are ranked recursively. Each remaining suffix can then be compared
with any sample suffix using one or two symbols and a sample rank, and is merged in. See Karkkainen, Sanders and
Burkhardt, "Linear Work Suffix Array Construction" (2006). Every sort is range-partitioned with ties spread across
partitions, so no symbol becomes a hot key.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, lead, spark_partition_id

from fulmen.sources.workspace import materialize, tidy_scope

# Terminates every string and sorts before every symbol, so it must not be used as a symbol.
END_SENTINEL = -(2**63)
_SUFFIX_KEY = ["string", "place"]
# Recursion stops at this comparison depth, where a single sort can compare all the remaining symbols.
_BASE_CASE_DEPTH = 4

# A function that materializes a DataFrame under a label.
type _Store = Callable[[DataFrame, str], DataFrame]


def compute_suffix_ranks(symbols: DataFrame, depth: int) -> DataFrame:
    """Replace the `symbol` at each (`string`, `place`) with the `rank` of its suffix, numbered consecutively from 0.

    All three input columns are BIGINT, and `place` must be consecutive from 0 within each string. Suffixes are ordered
    by at least their first `depth` symbols; pass the length of the longest string to sort them fully.
    """
    partial_ranks = _compute_partial_ranks(
        symbols.select(*_SUFFIX_KEY, "symbol"), depth, stride=1
    )
    return partial_ranks.groupBy(_SUFFIX_KEY).agg(F.sum("rank").alias("rank"))


def _compute_partial_ranks(symbols: DataFrame, depth: int, stride: int) -> DataFrame:
    """Run one DC3 recursion level, whose strings consist of positions a multiple of `stride` apart.

    Returns one or two rows per suffix, whose `rank` values sum to the rank of that suffix.
    """
    residue = expr(f"place DIV {stride} % 3")
    with tidy_scope(symbols.sparkSession) as materialize_result:
        if stride > 1 and depth <= _BASE_CASE_DEPTH:
            prefixes = _with_lead_columns(symbols, "symbol", stride, depth - 1)
            sorted_df, _ = _sort_and_count(
                prefixes,
                prefixes.drop(*_SUFFIX_KEY).columns,
                ["true"],
                materialize_result,
            )
            return sorted_df.select(*_SUFFIX_KEY, col("before_0").alias("rank"))

        triples = _with_lead_columns(symbols, "symbol", stride).filter(residue != 0)
        sample, n_ties = _sort_and_count(
            triples, ["symbol", "symbol_1", "symbol_2"], ["true"], materialize
        )
        if depth <= 3 or not n_ties:
            sample_ranks = sample.select(*_SUFFIX_KEY, col("before_0").alias("rank"))
        else:
            reduced_symbols = sample.select(*_SUFFIX_KEY, col("name").alias("symbol"))
            sample_ranks = _compute_partial_ranks(
                reduced_symbols, math.ceil(depth / 3), 3 * stride
            )

        combined = symbols.unionByName(
            sample_ranks, allowMissingColumns=True
        ).repartition("string")
        with_ranks = combined.groupBy(_SUFFIX_KEY).agg(
            F.max("symbol").alias("symbol"), F.sum("rank").alias("rank")
        )
        with_leads = _with_lead_columns(
            _with_lead_columns(with_ranks, "symbol", stride), "rank", stride
        )
        return _merge_suffix_ranks(
            with_leads.withColumn("residue", residue), materialize_result
        )


def _with_lead_columns(
    df: DataFrame, column: str, stride: int, count: int = 2
) -> DataFrame:
    window_spec = Window.partitionBy("string", col("place") % stride).orderBy("place")
    return df.withColumns(
        {
            f"{column}_{step}": lead(column, step, END_SENTINEL).over(window_spec)
            for step in range(1, count + 1)
        }
    )


def _merge_suffix_ranks(suffixes: DataFrame, materialize_fn: _Store) -> DataFrame:
    """Compute the ranks of all suffixes from the sample ranks.

    Residue 0 is sorted once with residue 1, where both reach a sample position after one symbol, and once with
    residue 2, where both do so after two. A suffix's rank is the sum of its predecessor counts in these two lists.
    """
    key_exprs = (
        "IF(list = 1, rank_1, symbol_1) AS second",
        "IF(list = 1, 0, rank_2) AS third",
    )
    exploded = suffixes.selectExpr(
        "*", "explode(IF(residue = 0, array(1L, 2L), array(residue))) AS list"
    )
    exploded = exploded.selectExpr(*_SUFFIX_KEY, "rank", "symbol", "list", *key_exprs)
    conditions = [
        f"list = {list_id} AND rank IS {negation} NULL"
        for list_id in (1, 2)
        for negation in ("", "NOT")
    ]
    counts_df, _ = _sort_and_count(
        exploded, ["symbol", "list", "second", "third"], conditions, materialize_fn
    )
    partial_rank_sql = (
        "array(before_0 + before_1, rank + before_0, before_3, rank + before_2)[kind]"
    )
    return counts_df.select(*_SUFFIX_KEY, expr(partial_rank_sql).alias("rank"))


def _sort_and_count(
    df: DataFrame,
    keys: Sequence[str],
    conditions: Sequence[str],
    materialize_fn: _Store,
) -> tuple[DataFrame, int]:
    """Sort suffixes by `keys` and replace those columns with their dense rank, `name`.

    Each row matches one of `conditions`, whose index becomes its `kind`; `before_<k>` counts preceding rows of kind k.
    Also returns the number of rows whose key repeats an earlier one. Running counts are computed per partition, and
    the driver derives global offsets from the first and last row of each partition.
    """
    count_cols = [*(f"before_{kind}" for kind in range(len(conditions))), "name"]
    classified = df.withColumn(
        "kind",
        expr(f"array_position(array({', '.join(conditions)}), true) - 1").cast("int"),
    )
    sorted_df = classified.repartitionByRange(*keys, *_SUFFIX_KEY).sortWithinPartitions(
        *keys, *_SUFFIX_KEY
    )
    sorted_df = sorted_df.withColumn("part", spark_partition_id())
    schema_fields = [
        sorted_df.drop(*keys).schema.toDDL(),
        *(f"{name} bigint" for name in count_cols),
        "key array<bigint>",
    ]
    local_counts = sorted_df.mapInArrow(
        lambda batches: _count(batches, keys, count_cols), ", ".join(schema_fields)
    )
    local_counts = materialize_fn(local_counts, "sorted-suffixes")

    offsets = []
    totals = np.zeros(len(count_cols), np.int64)
    previous_key = None
    boundary_rows = sorted(
        local_counts.filter("key IS NOT NULL")
        .select("part", array(count_cols), "kind", "key")
        .collect()
    )
    for partition_id, partition_rows in itertools.groupby(
        boundary_rows, lambda row: row.part
    ):
        partition_rows = list(partition_rows)
        totals[-1] -= partition_rows[0].key == previous_key
        offsets.append((partition_id, *totals))
        _, last_counts, last_kind, previous_key = partition_rows[-1]
        totals += last_counts
        totals[last_kind] += 1

    columns = np.array(offsets, np.int64).reshape(-1, 1 + len(count_cols)).T
    offsets = df.sparkSession.createDataFrame(
        pa.table(list(columns), ["part", *(f"{name}_at" for name in count_cols)])
    )
    global_counts = local_counts.join(broadcast(offsets), "part").withColumns(
        {c: col(c) + col(f"{c}_at") for c in count_cols}
    )
    return global_counts, int(totals[:-1].sum() - totals[-1])


def _count(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], count_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Compute running counts within one sorted partition. `key` is populated only for its first and last rows."""
    totals = np.zeros(len(count_cols), np.int64)
    last_key = None
    for batch, next_batch in itertools.pairwise(itertools.chain(batches, [None])):
        key_values = np.column_stack([batch[name].to_numpy() for name in keys])
        is_new_key = np.append(
            not np.array_equal(key_values[0], last_key),
            (key_values[1:] != key_values[:-1]).any(axis=1),
        )
        kind_mask = batch["kind"].to_numpy() == np.arange(len(count_cols) - 1)[:, None]
        running_counts = totals[:, None] + np.cumsum([*kind_mask, is_new_key], axis=1)
        boundary_keys = [None] * len(batch)
        if last_key is None:
            boundary_keys[0] = key_values[0]
        if next_batch is None:
            boundary_keys[-1] = key_values[-1]
        totals = running_counts[:, -1].copy()
        last_key = key_values[-1]
        running_counts[:-1] -= kind_mask
        non_key_cols = {
            name: batch[name] for name in batch.column_names if name not in keys
        }
        yield pa.record_batch(
            non_key_cols
            | dict(zip(count_cols, running_counts))
            | {"key": pa.array(boundary_keys, pa.list_(pa.int64()))}
        )
