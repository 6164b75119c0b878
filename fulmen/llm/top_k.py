"""Exact top-k inner-product search using the no-random-access (NRA) algorithm.

Candidates are hash-partitioned into shards sized to fit in a task's memory. Each shard builds one list per dimension,
sorted once by magnitude, and processes the queries in blocks. The lists are scanned sequentially, only as deep as a
query requires. The scanned prefix gives a lower and an upper bound on every candidate's score. A query terminates as
soon as no other candidate can beat its k highest lower bounds, and only those k exact scores are computed. See Fagin,
Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2003).
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    size,
    transform,
)

from fulmen.operators.ordering import top_n_per_group
from fulmen.sources.workspace import materialize, tidy_scope

# Fractions of the lists scanned at which bounds are checked. Bounds converge late for dense vectors.
PRUNING_CHECKPOINTS = (0.25, 0.5, 0.8, 0.87, 0.91, 0.94, 0.96, 0.98, 0.99, 1.0)
# Target number of vector components per shard. Each uses up to 200 bytes of task memory.
COMPONENTS_PER_SHARD = 2**21
# Minimum candidates per shard when shrinking shards to use all cores.
_MIN_SHARD_SIZE = 1024
# When at most this fraction of candidates can still qualify, tracking them individually is cheaper than bounding all.
_SPARSE_FRACTION = 1 / 16
_INT64_INFO = np.iinfo(np.int64)


class Reading(NamedTuple):
    """Scan snapshot at one depth: `seen` holds scanned components (else 0); `slack` bounds unscanned magnitudes."""

    seen: np.ndarray
    slack: np.ndarray


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and each `embedding` quantized to an integer `vector` as floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x.cast("double")) < math.inf, lit(False))
    )
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(isnotnull("vec_id") & is_finite).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_size: int = 64,
    shard_size: int | None = None,
) -> DataFrame:
    """Return up to `k` highest inner products per query as (query_id, rank, vec_id, score).

    Both inputs must come from `quantize`. Self-matches are excluded, and ties are broken by the smaller id. Rows are
    deduplicated by id, keeping the maximum vector. Shorter vectors are zero-padded. Arithmetic is exact at any
    magnitude, except that reported scores are clamped to the BIGINT range. The result is empty if either input is
    empty.

    Each task holds `shard_size` candidates (by default, as many as fit) and the bounds for `block_size` queries.
    Candidates are partitioned across tasks, and queries are replicated to every task.
    """
    spark = queries.sparkSession
    with tidy_scope(spark) as persist_result:
        queries, candidates = (
            materialize(
                rows.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors"
            )
            for rows in (queries, candidates)
        )
        space = _Space.of(queries, candidates)
        n_candidates = candidates.count()
        shard_size = shard_size or math.ceil(
            COMPONENTS_PER_SHARD / max(space.width, block_size)
        )
        target_parallelism = min(
            spark.sparkContext.defaultParallelism, n_candidates // _MIN_SHARD_SIZE
        )
        n_shards = max(math.ceil(n_candidates / shard_size), target_parallelism, 1)

        sharded_candidates = candidates.selectExpr(
            "*", "false AS asks", f"int(pmod(xxhash64(vec_id), {n_shards})) AS shard"
        )
        replicated_queries = queries.selectExpr(
            "*", "true", f"explode(sequence(0, {n_shards - 1}))"
        )
        shards = (
            sharded_candidates.union(replicated_queries)
            .repartitionById(n_shards, "shard")
            .sortWithinPartitions("asks", "vec_id")
        )
        shard_top_k = shards.mapInArrow(
            lambda batches: _search_shard(batches, space, k, block_size),
            "query_id bigint, vec_id bigint, score bigint",
        )
        top_k = top_n_per_group(shard_top_k, ["query_id"], [desc("score"), "vec_id"], k)
        return persist_result(
            top_k.select("query_id", col("place").alias("rank"), "vec_id", "score"),
            "top-k",
        )


def scan_sorted_lists(candidates: np.ndarray) -> Iterator[Reading]:
    """Scan all dimensions in lockstep by descending magnitude, yielding a snapshot at each of `PRUNING_CHECKPOINTS`."""
    order = np.argsort(-np.abs(candidates), axis=0, kind="stable")
    values = np.take_along_axis(candidates, order, axis=0)
    seen = np.zeros_like(candidates)
    unseen_mask = np.ones_like(candidates)
    depth = 0
    for end in sorted(
        {math.ceil(fraction * len(candidates)) for fraction in PRUNING_CHECKPOINTS}
    ):
        np.put_along_axis(seen, order[depth:end], values[depth:end], axis=0)
        np.put_along_axis(unseen_mask, order[depth:end], 0, axis=0)
        depth = end
        yield Reading(seen.copy(), unseen_mask * np.abs(values[depth - 1]))


def settle(
    queries: np.ndarray, snapshots: Iterable[Reading], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` candidate indices and the index of the snapshot at which it terminated.

    Ties are broken by the lower index. No further snapshots are consumed once all queries have terminated.
    """
    top_indices = np.empty((len(queries), k), int)
    stop_steps = np.empty(len(queries), int)
    active, shortlist = np.arange(len(queries)), None
    for step, (seen, slack) in enumerate(snapshots):
        active_queries = queries[active]
        partial_scores = _inner_products(active_queries, seen, shortlist)
        max_error = _inner_products(np.abs(active_queries), slack, shortlist)
        lower = partial_scores - max_error
        upper = partial_scores + max_error
        threshold = np.partition(lower, -k, axis=1)[:, [-k]]
        above = upper > threshold
        tied = upper == threshold
        n_viable = np.count_nonzero(above | tied, axis=1)
        # Stop if only k candidates are viable, or all are certain to exceed or to equal the threshold (ties go by index).
        done = (n_viable == k) | ~(
            (above & (lower <= threshold)) | (tied & (lower < threshold))
        ).any(axis=1)
        open_slots = k - above[done].sum(axis=1, keepdims=True)
        selected = above[done] | (
            tied[done] & (tied[done].cumsum(axis=1, dtype=np.int32) <= open_slots)
        )

        indices = (
            np.broadcast_to(np.arange(len(seen)), partial_scores.shape)
            if shortlist is None
            else shortlist
        )
        top_indices[active[done]], stop_steps[active[done]] = (
            indices[done][selected].reshape(-1, k),
            step,
        )
        if done.all():
            break
        active = active[~done]
        max_viable = n_viable[~done].max()
        if max_viable <= _SPARSE_FRACTION * len(seen):
            viable_first = np.argsort((upper < threshold)[~done], axis=1, kind="stable")
            shortlist = indices[
                np.flatnonzero(~done)[:, None], np.sort(viable_first[:, :max_viable])
            ]
    return top_indices, stop_steps


def _inner_products(
    queries: np.ndarray, candidates: np.ndarray, shortlist: np.ndarray | None
) -> np.ndarray:
    """Compute each query's inner products with its `shortlist` of candidates, or with all candidates if None."""
    return (
        queries @ candidates.T
        if shortlist is None
        else (candidates[shortlist] @ queries[:, :, None])[:, :, 0]
    )


class _Space(NamedTuple):
    """The maximum vector length and the fastest dtype that represents all scores and bounds exactly."""

    width: int
    exact: type

    @classmethod
    def of(cls, *dfs: DataFrame) -> "_Space":
        agg_exprs = (
            F.max(size("vector")),
            F.max(array_max("vector")),
            F.min(array_min("vector")),
        )
        stats = [
            df.agg(*agg_exprs).toDF("width", "high", "low").fillna(0).first()
            for df in dfs
        ]
        width = max(1, *(row.width for row in stats))
        max_abs_score = width * math.prod(max(row.high, -row.low, 1) for row in stats)
        return cls(
            width,
            (
                np.float32
                if max_abs_score < 2**24
                else np.float64 if max_abs_score < 2**53 else object
            ),
        )

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        matrix = np.zeros((len(vectors), self.width), np.int64)
        has_value = (
            np.arange(self.width) < pc.list_value_length(vectors).to_numpy()[:, None]
        )
        matrix[has_value] = pc.list_flatten(vectors).to_numpy()
        return matrix.astype(self.exact)


class _Shard:
    """One task's candidates, sorted by id, with lazily computed and cached scan snapshots."""

    def __init__(self, rows: pa.Table, space: _Space):
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = space.matrix(rows["vector"])
        self._space = space
        self._read, self._unread = [], scan_sorted_lists(self._vectors)

    def best_for(self, block: pa.RecordBatch, k: int) -> pa.RecordBatch:
        # Fetch one extra result, since a query may match itself.
        queries = self._space.matrix(block["vector"])
        n_results = min(k + 1, len(self._ids))
        top_indices, _ = settle(queries, self._readings(), n_results)
        scores = (
            _inner_products(queries, self._vectors, top_indices)
            .ravel()
            .clip(_INT64_INFO.min, _INT64_INFO.max)
            .astype(np.int64)
        )
        query_ids = np.repeat(block["vec_id"].to_numpy(), n_results)
        match_ids = self._ids[top_indices.ravel()]
        return pa.record_batch(
            {"query_id": query_ids, "vec_id": match_ids, "score": scores}
        ).filter(query_ids != match_ids)

    def _readings(self) -> Iterator[Reading]:
        yield from self._read
        for snapshot in self._unread:
            self._read.append(snapshot)
            yield snapshot


def _search_shard(
    batches: Iterator[pa.RecordBatch], space: _Space, k: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top matches within one shard. All candidate rows must precede the query rows."""
    parts = (
        batch.filter(pc.equal(batch["asks"], is_query))
        for batch in batches
        for is_query in (False, True)
    )
    shard = None
    for is_query, group in itertools.groupby(
        filter(len, parts), lambda part: part["asks"][0].as_py()
    ):
        if not is_query:
            shard = _Shard(pa.Table.from_batches(group), space)
        elif shard:
            blocks = (
                part.slice(start, block_size)
                for part in group
                for start in range(0, len(part), block_size)
            )
            yield from (shard.best_for(block, k) for block in blocks)
