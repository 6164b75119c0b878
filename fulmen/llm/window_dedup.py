"""Deduplicate long word sequences, keeping the first occurrence and using fixed blocks as match anchors.

1. Split each text into non-overlapping blocks of half a window and index them. Every window contains a full block.
2. Probe the index with every rolling n-gram of that length. Texts are partitioned into shards and the index into
   buckets of bounded size; a shard sends a bucket four bytes per distinct fingerprint and gets back those that hit.
3. Shuffle only the hits with their words. Verify each hit by extending it in both directions, then merge the
   resulting spans into maximal exact repeats.

Nothing is broadcast or collected. To handle skew, a block with many hits is extended in splits, each of which emits its
earliest copy of every window. Even a passage shared by a third of all texts is fully deduplicated without overloading
a task.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fulmen.llm.fixed_blocks import (
    DEDUPED_TEXT_SCHEMA,
    MATCH_SCHEMA,
    HIT_SCHEMA,
    DUPLICATE_SPAN_SCHEMA,
    FINGERPRINT_COUNTS_SCHEMA,
    FixedBlockIndex,
)
from fulmen.llm.words import sanitize_text
from fulmen.sources.workspace import materialize

# Per-row overhead added to the text size, so that shards of empty texts are also bounded.
_ROW_BYTES = 32
# Minimum shard size when shrinking shards to increase parallelism.
_MIN_SHARD_BYTES = 100_000


@dataclass(frozen=True)
class WindowDeduplicator:
    """Removes every sequence of `window` consecutive words that also occurs earlier in the corpus.

    Each task processes about `shard_bytes` of text, using roughly 20 times that in memory, and extends at most about
    `crowd` hits per block. Neither setting affects which words are removed.
    """

    window: int = 20
    shard_bytes: int = 8_000_000
    crowd: int = 2_000

    def __post_init__(self) -> None:
        if min(self.window, self.shard_bytes, self.crowd) < 1:
            raise ValueError("The window, the shards and the crowd must have a size")

    def remove(self, documents: DataFrame, keep_layout: bool = True) -> DataFrame:
        """Return `doc_id`, `n_words`, `n_removed`, `repeats` and the deduplicated `text` for each input row.

        Occurrences are ordered by id, then by start position, so the first is kept unless a later one overlaps it.
        Windows are matched against the original input and never span two texts. Each repeat records that the words
        from `start` up to `end` also occur at `source_start` in document `source_id`. If `keep_layout` is false, the
        remaining words are joined with single spaces.

        Null or empty text has no words and yields an empty string. A very long text is processed whole by its shard's
        task. Null ids sort last, and rows with the same id are ordered by text hash. Among duplicate rows, one counts
        as the first occurrence. Other columns are ignored, and empty input produces empty output.
        """
        texts, n_partitions = self._keyed_texts(documents)
        block_index = FixedBlockIndex(self.window, n_buckets=n_partitions)

        def partition_and_group(
            df: DataFrame, partition_col: str, key: Column | str
        ) -> GroupedData:
            with_partition_id = df.withColumn(
                partition_col, pmod(key, lit(n_partitions)).cast("int")
            )
            return with_partition_id.repartitionById(
                n_partitions, partition_col
            ).groupBy(partition_col)

        shards = partition_and_group(texts, "shard", xxhash64("doc_id", "tie"))

        def cogroup_with_texts(
            df: DataFrame, func: Callable[..., pa.Table], schema: pa.Schema, *args: bool
        ) -> DataFrame:
            cogrouped = shards.cogroup(partition_and_group(df, "shard", "shard"))
            return cogrouped.applyInArrow(
                lambda left, right: func(left, right, *args), from_arrow_schema(schema)
            )

        fingerprint_counts = _apply_in_arrow(
            shards, block_index.tally, FINGERPRINT_COUNTS_SCHEMA
        )
        probe_results = materialize(
            _apply_in_arrow(
                partition_and_group(fingerprint_counts, "bucket", "bucket"),
                block_index.probe,
                FINGERPRINT_COUNTS_SCHEMA,
            ),
            "block-hits",
        )

        salt = expr(
            f"pmod(xxhash64(doc_id, tie, row, start DIV {self.crowd}), ceil(n_hits / {self.crowd}))"
        )
        routing_cols = {
            "task": xxhash64("block", salt),
            "crowded": col("n_hits") > self.crowd,
        }
        hits = (
            cogroup_with_texts(probe_results, block_index.hits, HIT_SCHEMA)
            .withColumns(routing_cols)
            .drop("block", "n_hits")
        )
        matches = _apply_in_arrow(
            partition_and_group(hits, "task", "task"), block_index.extend, MATCH_SCHEMA
        )

        partition_key = when(isnull("context"), col("shard")).otherwise(
            xxhash64("context")
        )
        duplicate_spans = _apply_in_arrow(
            partition_and_group(matches, "task", partition_key),
            block_index.settle,
            DUPLICATE_SPAN_SCHEMA,
        )
        return cogroup_with_texts(
            duplicate_spans, block_index.cut, DEDUPED_TEXT_SCHEMA, keep_layout
        )

    def _keyed_texts(self, documents: DataFrame) -> tuple[DataFrame, int]:
        """Return the texts with a `tie` column that breaks ties between equal ids, and the number of shards needed."""
        texts = documents.select(
            col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        texts = texts.withColumn("tie", xxhash64("text"))
        row_bytes = octet_length("text").cast("long") + _ROW_BYTES
        key_sizes = texts.groupBy("doc_id", "tie").agg(
            F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
        )
        n_bytes, max_duplicate_bytes = (
            key_sizes.agg(F.sum("all"), F.max(col("all") - col("one")))
            .fillna(1)
            .first()
        )
        if max_duplicate_bytes > self.shard_bytes:
            # Duplicates of one row would overflow a shard, so salt the tiebreaker with the input partition id.
            texts = materialize(
                texts.withColumn("tie", col("tie").bitwiseXOR(spark_partition_id())),
                "texts",
            )
        shuffle_partitions = int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return texts, max(
            math.ceil(n_bytes / self.shard_bytes),
            min(shuffle_partitions, n_bytes // _MIN_SHARD_BYTES),
        )


def _apply_in_arrow(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: pa.Schema
) -> DataFrame:
    return groups.applyInArrow(lambda group: func(group), from_arrow_schema(schema))
