"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the schema of `docs`, including extra columns, so nulls in them pass through and their names cannot collide. Texts are
never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from fulmen.llm.mixing import mix_documents
from fulmen.llm.near_duplicates import NearDuplicateFinder
from fulmen.llm.quality_rules import filter_by_quality
from fulmen.llm.queries import MIX_CONFIG, build_packing_manifest, read_corpus_table
from fulmen.llm.substring_dedup import remove_duplicate_spans
from fulmen.sources.workspace import drop_materialized, tidy_scope


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text."""
    return filter_by_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster and deduplicate identical rows.

    Null and empty texts never count as duplicates and are retained.
    """
    return NearDuplicateFinder().drop(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte substring and drop documents that become empty.

    Null and empty texts pass through unchanged. Identical rows count as duplicates of each other.
    """
    return remove_duplicate_spans(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source, including null, meets its target.

    Null and empty texts have a word count of zero and are sampled like any other document from their source.
    """
    return mix_documents(docs, MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into sequences, so a document sampled twice is packed twice.

    A null or empty text contributes only its end-of-document token. Long texts are split into sequence-length chunks.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", keep_good),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        with tidy_scope(spark) as materialize_result:
            previous_df, docs = docs, materialize_result(
                stage(spark, docs, sf_dir), name
            )
        if stage_index:
            drop_materialized(previous_df)
    return docs
