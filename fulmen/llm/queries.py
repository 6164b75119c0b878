"""Jobs that run each text operator over a full table in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    log2,
    octet_length,
)

from fulmen.llm.html_text import TokenWeights, extract_main_text
from fulmen.llm.licenses import scan_licenses
from fulmen.llm.mixing import MixConfig, plan_mix
from fulmen.llm.near_duplicates import NearDuplicateFinder
from fulmen.llm.packing import pack_pieces
from fulmen.llm.periodic_runs import find_runs
from fulmen.llm.quality_classifier import FactorisationMachine
from fulmen.llm.quality_rules import QualityRules, compute_quality_metrics
from fulmen.llm.spelling_variants import (
    count_words,
    group_variants,
    extract_word_occurrences,
)
from fulmen.llm.substring_dedup import find_duplicate_spans
from fulmen.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from fulmen.llm.top_k import quantize, search_top_k
from fulmen.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from fulmen.llm.window_dedup import WindowDeduplicator
from fulmen.sources.tables import table_path
from fulmen.sources.workspace import materialize

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
MIX_CONFIG = MixConfig(weights=(5, 2, 1), share=1.5, max_epochs=2)
VOCABULARY_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
QUALITY_SCORE_THRESHOLD = 0.7


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, by rule or by host reputation."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return build_packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the weighted source mix."""
    return plan_mix(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "text", "source"
        ),
        MIX_CONFIG,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and apply the cutoffs certified for its language, if any."""
    metrics_df = materialize(
        compute_quality_metrics(read_corpus_table(spark, data_dir, "documents")).drop(
            "row"
        ),
        "text-statistics",
    )
    evaluated = QualityRules.calibrate(
        metrics_df, read_corpus_table(spark, data_dir, "labels")
    ).judge(metrics_df)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", failed_rules, "certified"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantized inner product, excluding self-matches."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=64)
    return search_top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the labels of a 25% holdout split.

    The metadata features are the text's size bucket and an ASCII-only flag, so a score depends only on the text.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    is_holdout = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    n_bytes, n_chars = (
        coalesce(length_fn("text"), lit(0)) for length_fn in (octet_length, length)
    )
    metadata = [floor(log2(n_bytes + 1)), n_bytes == n_chars]
    model = FactorisationMachine.fit(
        documents,
        read_corpus_table(spark, data_dir, "labels").filter(~is_holdout),
        metadata,
    )
    return model.score(documents, metadata).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate 200-byte substrings; report removal counts and the remaining text's hash per document."""
    return find_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "row.doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(CAST(array_join(CAST(parts AS ARRAY<STRING>), '') AS BINARY), 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles overlap by at least 75%, and keep the first of each cluster."""
    return NearDuplicateFinder().components(
        read_corpus_table(spark, data_dir, "documents")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licences that each document declares."""
    licenses_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return licenses_df.withColumn("licenses", array_join("licenses", ","))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using token weights learned from pages that mark up their main content."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, TokenWeights.learn(pages))


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans in which a document repeats the same sequence at least four times in a row."""
    return summarize_periodic_runs(read_corpus_table(spark, data_dir, "documents"))


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows; report removal counts and the remaining text's hash per document."""
    deduplicated = WindowDeduplicator(window=20).remove(
        read_corpus_table(spark, data_dir, "documents"), keep_layout=False
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        "sha2(text, 256) AS kept_sha256",
        "bigint(size(repeats)) AS n_repeats",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the documents to its canonical spelling."""
    return group_variants(
        count_words(
            extract_word_occurrences(read_corpus_table(spark, data_dir, "documents"))
        )
    )


def summarize_periodic_runs(documents: DataFrame) -> DataFrame:
    """Return each document's run count, longest run (first on ties), and hashes of its runs and collapsed text."""
    longest_run_sql = "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1) AS longest"
    runs_csv_sql = "array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, chr(10))), '')"
    runs_df = find_runs(documents.select("doc_id", "text"), keep_layout=False)
    return runs_df.selectExpr("*", longest_run_sql).selectExpr(
        "row.doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2({runs_csv_sql}, 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed sequences, with its token ids replaced by a checksum."""
    pieces = tokenize_into_pieces(
        documents,
        resolve_tokenizer_path(VOCABULARY_FILE),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))
