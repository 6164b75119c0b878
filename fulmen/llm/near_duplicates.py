"""Near-duplicate clustering using circulant MinHash LSH, with every edge verified on the full shingle sets.

Candidate pairs are never materialized as rows. Exact duplicates are reduced to one representative. The members of a
bucket are grouped under its lowest id (the pivot) and split into blocks of bounded size. A task compares the texts in
a block and returns a spanning forest. This resolves every bucket that fits in one block, and every larger bucket whose
members all end up in one component, as happens with a large cluster of near-duplicates.

In the remaining buckets, members outside the main component are compared with all others, one block pair at a time.
If there are many of them, e.g. when texts share a template, they are first regrouped by their rarest shingles, of which
any two matching texts share at least one, with the shortest text as pivot (positional prefix filtering; Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). No match between texts that share a bucket is missed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    lit,
    row_number,
    sha2,
    size,
    struct,
    unhex,
)

from fulmen.llm.minhash import CirculantMinHash, JaccardSimilarity
from fulmen.llm.words import iter_chunk_slices, sanitize_text
from fulmen.operators.components import label_nodes, find_local_components
from fulmen.operators.sieve import BloomFilter
from fulmen.operators.skew import HotKeys
from fulmen.sources.workspace import materialize, tidy_scope

# Target number of shingles per block. A text's weight is its shingle count, clamped to [MIN_TEXT_WEIGHT, block size].
BLOCK_SHINGLES = 200_000
MIN_TEXT_WEIGHT = 1_000
# Prefix filtering shuffles one row per shingle, which costs about as much as replicating each text to this many blocks.
_SMALL_BLOCK_COUNT = 16


@dataclass(frozen=True)
class NearDuplicateFinder:
    """Finds connected components of texts that meet the `similarity` threshold."""

    similarity: JaccardSimilarity = JaccardSimilarity()
    minhash: CirculantMinHash = CirculantMinHash()
    block_shingles: int = BLOCK_SHINGLES

    def components(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` (the component's lowest id) and `kept` for each input row.

        Texts that are null or have no words match nothing. Rows with a null id also match nothing, and get a null
        component. Both are kept. Long texts are not truncated. Rows that share an id remain separate rows in the same
        component. Other columns are ignored, and empty input produces empty output.
        """
        texts = documents.select(
            col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        texts = texts.withColumn("digest", unhex(sha2("text", 256)))
        with tidy_scope(documents.sparkSession) as materialize_result:
            signatures = materialize(
                _with_lsh_buckets(texts, self.similarity, self.minhash), "signatures"
            )
            eligible = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
            weight = expr(
                f"least(greatest(max(n_shingles), {MIN_TEXT_WEIGHT}), {self.block_shingles}) AS weight"
            )
            distinct_texts = eligible.groupBy("digest").agg(
                F.min("doc_id").alias("node"),
                count("*").alias("n"),
                weight,
                first("buckets").alias("buckets"),
            )
            distinct_texts = materialize(distinct_texts, "distinct-texts")
            duplicate_digests = distinct_texts.filter("n > 1").select("digest", "node")
            exact_duplicates = HotKeys.among(distinct_texts, ["digest"]).join(
                eligible, duplicate_digests, "doc_id"
            )

            edges = exact_duplicates.selectExpr("doc_id AS a", "node AS b").union(
                self._links(distinct_texts, texts)
            )
            labelled = label_nodes(
                signatures.selectExpr("doc_id AS node", "n_shingles"), edges
            )
            output_exprs = [
                "node AS doc_id",
                "n_shingles",
                "label AS component_id",
                "node <=> label AS kept",
            ]
            return materialize_result(
                labelled.selectExpr(*output_exprs), "near-duplicates"
            )

    def drop(self, documents: DataFrame) -> DataFrame:
        """Return the input rows that `components` marks as kept, unmodified and deduplicated by id and text."""
        components = self.components(documents)
        rows = documents.select(
            "doc_id",
            sha2(sanitize_text(), 256).alias("digest"),
            struct("*").alias("row"),
        )
        deduplicated = BloomFilter(components.filter("NOT kept"), "doc_id").unlisted(
            rows
        )
        if (
            not components.filter("kept")
            .groupBy("doc_id")
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            deduplicated = deduplicated.dropDuplicates(["doc_id", "digest"])
        return deduplicated.select("row.*")

    def _links(self, distinct_texts: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges over the distinct texts that yield the same components as all verified within-bucket matches."""
        entries = distinct_texts.select("node", explode("buckets").alias("bucket"))
        buckets = entries.groupBy("bucket").agg(
            F.min("node").alias("pivot"), count("*").alias("n")
        )
        buckets = materialize(buckets.filter("n > 1"), "shared-buckets")
        members = (
            HotKeys.among(buckets, ["bucket"])
            .join(entries, buckets, "node")
            .select("pivot", "node")
            .distinct()
        )
        members = materialize(
            members.join(distinct_texts.select("node", "digest", "weight"), "node"),
            "neighbours",
        )

        prefiltered = BloomFilter(members, "node").probably_listed(
            texts.withColumnRenamed("doc_id", "node")
        )
        member_texts = prefiltered.join(members, ["node", "digest"], "left_semi")
        candidates = materialize(
            member_texts.dropDuplicates(["node", "digest"]).drop("digest"),
            "candidate-texts",
        )

        edge_dfs = []
        unresolved = self._meet_pivots(
            members.selectExpr("pivot", "node", "weight", "node AS label"),
            candidates,
            edge_dfs,
        )
        if (
            unresolved is not None
            and not self._contests(unresolved)
            .filter(col("outer") > _SMALL_BLOCK_COUNT)
            .isEmpty()
        ):
            unresolved = self._meet_pivots(
                self._by_rare_shingles(unresolved, candidates), candidates, edge_dfs
            )
        if unresolved is not None:
            edge_dfs.append(self._links_between_blocks(unresolved, candidates))
        return reduce(DataFrame.union, edge_dfs)

    def _meet_pivots(
        self, members: DataFrame, candidates: DataFrame, edge_dfs: list[DataFrame]
    ) -> DataFrame | None:
        """Compare each `pivot` group's component-labelled members in blocks, and append the edges to `edge_dfs`.

        Returns the members of groups that still span multiple blocks and multiple components, or None if there are none.
        Each has its updated label and its group's `main` component, which is shared by the many pivots of a large cluster.
        """
        group_stats = members.groupBy("pivot").agg(
            count("*").alias("n"),
            self._blocks_for("weight").alias("n_blocks"),
            expr("max(IF(node = pivot, label, NULL)) AS pivot_label"),
            _has_multiple_components(),
        )
        group_stats = materialize(group_stats.filter("mixed"), "neighbourhoods")
        if edge_dfs and group_stats.isEmpty():
            return None
        members = HotKeys.among(group_stats, ["pivot"]).join(
            members, group_stats, "node"
        )
        to_compare = members.filter(
            "n_blocks = 1 OR node = pivot OR NOT label <=> pivot_label"
        )
        block_ids = "IF(node = pivot, sequence(0, n_blocks - 1), array(pmod(xxhash64(node), n_blocks)))"
        edge_dfs.append(
            self._compare(
                to_compare.selectExpr(
                    "node", "pivot", f"explode({block_ids}) AS block"
                ),
                candidates,
            )
        )
        if group_stats.filter("n_blocks > 1").isEmpty():
            return None

        multi_block = members.filter("n_blocks > 1").select("pivot", "node", "weight")
        multi_block = materialize(
            label_nodes(multi_block, reduce(DataFrame.union, edge_dfs)),
            "divided-neighbourhoods",
        )
        component_sizes = multi_block.groupBy("pivot", "label").count()
        main_components = component_sizes.groupBy("pivot").agg(
            F.sum("count").alias("n"),
            F.max(struct("count", "label")).label.alias("main"),
            _has_multiple_components(),
        )
        main_components = materialize(
            main_components.filter("mixed").drop("mixed"), "mixed-neighbourhoods"
        )
        if main_components.isEmpty():
            return None
        unresolved = (
            HotKeys.among(main_components, ["pivot"])
            .join(multi_block, main_components, "node")
            .drop("pivot", "n")
        )
        return materialize(unresolved.distinct(), "contested-texts")

    def _by_rare_shingles(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Regroup members by prefix filtering, so that any two matching texts in different components share a pivot.

        Shingles that occur in multiple components are ordered rarest first. Given the first shingle two texts share,
        their overlap is at most the number remaining from that position (`left`), which bounds the other text's size.
        """
        texts = (
            members.select("node", "label", "weight")
            .distinct()
            .join(candidates, "node")
        )
        texts = _with_shingles(texts, self.similarity).withColumn(
            "size", size("shingles").cast("long")
        )
        texts = materialize(texts, "shingles")
        postings = texts.select(
            "node", "label", "size", explode("shingles").alias("shingle")
        )
        doc_freqs = postings.groupBy("shingle").agg(
            count("*").alias("n"), _has_multiple_components()
        )
        doc_freqs = materialize(
            doc_freqs.filter("mixed").drop("mixed"), "shingle-spread"
        )

        remaining = (
            row_number()
            .over(Window.partitionBy("node").orderBy(desc("n"), "shingle"))
            .cast("long")
        )
        shared = (
            HotKeys.among(doc_freqs, ["shingle"])
            .join(postings, doc_freqs, "node")
            .withColumn("left", remaining)
            .drop("n")
        )
        percent = self.similarity.percent
        max_size = expr(f"left * {100 + percent} DIV {percent} - size")
        prefixes = materialize(
            shared.filter(f"100 * left >= {percent} * size").withColumn(
                "cap", max_size
            ),
            "prefixes",
        )

        groups = prefixes.groupBy("shingle").agg(
            count("*").alias("n"),
            F.min(struct("size", "node")).alias("shortest"),
            F.max("cap").alias("highest_cap"),
            _has_multiple_components(),
        )
        groups = materialize(
            groups.filter("mixed AND highest_cap >= shortest.size"), "prefix-groups"
        )
        eligible = HotKeys.among(groups, ["shingle"]).join(prefixes, groups, "node")
        eligible = eligible.filter(
            "cap >= shortest.size AND size <= highest_cap"
        ).selectExpr("shortest.node AS pivot", "node")
        return materialize(
            eligible.distinct().join(texts.select("node", "label", "weight"), "node"),
            "neighbours",
        )

    def _contests(self, members: DataFrame) -> DataFrame:
        """Count the blocks needed for the members inside (`inner`) and outside (`outer`) each `main` component."""
        return members.groupBy("main").agg(
            count("*").alias("n"),
            self._blocks_for("IF(label = main, 0, weight)").alias("outer"),
            greatest(self._blocks_for("IF(label = main, weight, 0)"), lit(1)).alias(
                "inner"
            ),
        )

    def _links_between_blocks(
        self, members: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Find the remaining edges among the labelled members of each `main` group by comparing pairs of blocks."""
        block_counts = materialize(self._contests(members), "contests")
        # Outer blocks are numbered first and paired with every other block. Inner blocks are never paired with each other.
        own_block = "IF(label = main, outer + pmod(xxhash64(node), inner), pmod(xxhash64(node), outer)) AS own"
        other_block = (
            "explode(sequence(0, outer + IF(label = main, 0, inner) - 1)) AS other"
        )
        pairs = (
            HotKeys.among(block_counts, ["main"])
            .join(members, block_counts, "node")
            .selectExpr("node", "main", own_block, other_block)
        )
        pair_id = "greatest(own, other) * (greatest(own, other) - 1) DIV 2 + least(own, other) AS block"
        return self._compare(
            pairs.filter("own != other").selectExpr("node", "main AS pivot", pair_id),
            candidates,
        )

    def _blocks_for(self, weight_expr: str) -> Column:
        return ceil(F.sum(expr(weight_expr)) / self.block_shingles)

    def _compare(self, blocks: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return a spanning forest of the matches in each (`pivot`, `block`). Blocks are assigned to tasks round-robin."""
        similarity = self.similarity

        def build_spanning_forest(block: pa.Table) -> pa.Table:
            nodes = block["node"].to_numpy()
            src, dst = similarity.links(block["text"].combine_chunks())
            return pa.table(
                find_local_components(nodes[src], nodes[dst]), names=["a", "b"]
            )

        n_tasks = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        assigned = blocks.withColumn(
            "task", expr(f"int(pmod(hash(pivot) + block, {n_tasks}))")
        )
        grouped = (
            assigned.join(candidates, "node")
            .repartitionById(n_tasks, "task")
            .groupBy("task", "pivot", "block")
        )
        return materialize(
            grouped.applyInArrow(build_spanning_forest, "a bigint, b bigint").filter(
                "a != b"
            ),
            "links",
        )


def _has_multiple_components() -> Column:
    """Return an aggregate that is true if the group contains more than one component."""
    return (F.min("label") < F.max("label")).alias("mixed")


def _with_lsh_buckets(
    texts: DataFrame, similarity: JaccardSimilarity, minhash: CirculantMinHash
) -> DataFrame:
    """Replace `text` with its shingle count (`n_shingles`) and LSH `buckets`."""

    def build_columns(shingle_sets: list[np.ndarray]) -> dict[str, list]:
        return {
            "n_shingles": list(map(len, shingle_sets)),
            "buckets": list(minhash.buckets(shingle_sets)),
        }

    return _map_shingle_sets(
        texts, similarity, build_columns, "n_shingles bigint, buckets array<bigint>"
    )


def _with_shingles(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Replace `text` with its hashed `shingles`."""

    def build_columns(shingle_sets: list[np.ndarray]) -> dict[str, list]:
        return {"shingles": [hashes.view(np.int64) for hashes in shingle_sets]}

    return _map_shingle_sets(texts, similarity, build_columns, "shingles array<bigint>")


def _map_shingle_sets(
    texts: DataFrame,
    similarity: JaccardSimilarity,
    build_columns: Callable[[list[np.ndarray]], dict[str, list]],
    columns_ddl: str,
) -> DataFrame:
    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                passthrough = {
                    name: batch[name][chunk]
                    for name in batch.column_names
                    if name != "text"
                }
                yield pa.record_batch(
                    passthrough
                    | build_columns(similarity.shingle_hashes(batch["text"][chunk]))
                )

    return texts.mapInArrow(
        transform_batches, f"{texts.drop('text').schema.toDDL()}, {columns_ddl}"
    )
