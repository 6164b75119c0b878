"""Connected components of large graphs by repeated local contraction.

Each iteration finds the components within each partition and emits their minimum node ID as a candidate label for
their nodes. Conflicting candidates for a node are linked, and only those links become the next iteration's edges. No
task holds more than its own partition of the edges, even for a giant component. See Lacki, Mirrokni and Wlodarczyk,
"Connected Components at Scale via Local Contractions" (2018).
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    xxhash64,
)

from fulmen.operators.gridding import ADJACENT_OFFSETS, explode_by_offsets
from fulmen.operators.skew import salted_join
from fulmen.sources.workspace import drop_materialized, materialize, tidy_scope

# A task needs about 150 bytes of memory per edge.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, along: Sequence[str] = ()
) -> DataFrame:
    """Return each `node` with its component's minimum node ID as `label`, given edges between BIGINT `a` and `b`.

    Self-loops are ignored. If connected edges have similar values in the `along` columns, such as a timestamp, the
    first iteration range-partitions on them and leaves only components that cross a partition boundary unresolved.
    """
    spark = edges.sparkSession
    with tidy_scope(spark) as materialize_result:
        edges = materialize(
            edges.filter(col("a") != col("b")).select(*along, "a", "b"), "edges"
        )
        n_partitions = max(
            math.ceil(edges.count() / edges_per_task),
            spark.sparkContext.defaultParallelism,
        )
        range_keys, label_stack = list(along) or [_random_endpoint(seed=0)], []
        while n_partitions:
            label_stack.append(
                materialize(
                    _aggregate_candidate_labels(
                        edges.repartitionByRange(n_partitions, *range_keys, "a", "b")
                    ),
                    "offers",
                )
            )
            drop_materialized(edges)
            contracted_edges = label_stack[-1].select(
                col("label").alias("a"), explode("declined").alias("b")
            )
            edges = materialize(contracted_edges.distinct(), "edges")
            n_partitions, range_keys = math.ceil(edges.count() / edges_per_task), [
                _random_endpoint(seed=len(label_stack))
            ]

        labels = label_stack.pop().select("node", "label")
        while label_stack:
            joined = salted_join(
                label_stack.pop(),
                labels.toDF("label", "lower"),
                ["label"],
                "node",
                "left",
            )
            labels = joined.select("node", coalesce("lower", "label").alias("label"))
        return materialize_result(labels, "components")


def label_nodes(
    nodes: DataFrame, edges: DataFrame, along: Sequence[str] = ()
) -> DataFrame:
    """Add the component `label` of each row's `node`. Isolated nodes are labelled with their own ID."""
    labelled = nodes.join(connected_components(edges, along=along), "node", "left")
    return labelled.withColumn("label", coalesce("label", "node"))


def label_adjacent_cells(
    cells: DataFrame, group_keys: Sequence[str], row_column: str, col_column: str
) -> DataFrame:
    """Label distinct grid cells, each identified by `node`, with their 8-connected component."""
    cell_key = [*group_keys, row_column, col_column]
    forward_offsets = [offset for offset in ADJACENT_OFFSETS if offset > (0, 0)]
    neighbours = explode_by_offsets(
        cells.select(*cell_key, col("node").alias("a")),
        forward_offsets,
        row_column,
        col_column,
    )
    return label_nodes(
        cells,
        neighbours.join(cells.select(*cell_key, col("node").alias("b")), cell_key),
        along=cell_key,
    )


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find on one partition's edges, returning the nodes and the minimum node ID of each one's component."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(endpoint_indices, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return nodes, nodes[parent]


def _random_endpoint(seed: int) -> Column:
    """Return a sort key that co-locates all edges of a random, seed-dependent subset of the nodes."""
    return least(*[xxhash64(endpoint, lit(seed)) for endpoint in "ab"])


def _aggregate_candidate_labels(edges: DataFrame) -> DataFrame:
    """Return each `node`'s minimum candidate as `label` and the rest, at most one per partition, as `declined`."""
    candidates = edges.select("a", "b").mapInArrow(
        _label_partition, "node bigint, offer bigint"
    )
    aggregated = candidates.groupBy("node").agg(
        F.min("offer").alias("label"), collect_set("offer").alias("offers")
    )
    return aggregated.select(
        "node", "label", array_remove("offers", col("label")).alias("declined")
    )


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        nodes, labels = find_local_components(
            *(column.to_numpy() for column in pa.Table.from_batches(batches).columns)
        )
        yield pa.record_batch({"node": nodes, "offer": labels})
