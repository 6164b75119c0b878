"""Exact substring deduplication: use a suffix array to remove long byte strings that recur in a corpus.

A byte-level suffix array would shuffle dozens of times the corpus size. This one is built over phrases
(see `anchors`), of which there are about 50 times fewer, and the result is still byte-exact:

1. Convert each distinct text to a string of phrases. A phrase that occurs only once cannot be part of a duplicate,
   so it terminates the string.
2. Rank all suffixes of these strings with DC3, comparing every phrase contained in any of their windows.
3. Compare each suffix, including the bytes around its anchor, with its neighbours in the array. This finds nearly all
   duplicate windows.
4. Check the unresolved windows exactly. The array ignores the bytes before an anchor, so at the boundaries of a
   duplicate span the matching window may not be adjacent, although it is always among the suffixes with the same
   first phrase.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lag,
    lit,
    lpad,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from fulmen.llm.anchors import Anchors, ByteRanges, find_anchors
from fulmen.llm.suffix_array import compute_suffix_ranks
from fulmen.llm.words import iter_chunk_slices
from fulmen.operators.skew import HotKeys
from fulmen.sources.workspace import drop_materialized, materialize, tidy_scope

MIN_REPEAT_BYTES = 200
# Number of adjacent suffixes compared in one block, regardless of any shared prefix.
SUFFIXES_PER_BLOCK = 2048

_SPAN_FIELDS = ByteRanges._fields
_MATCH_SCHEMA = pa.schema(
    {
        "text_key": pa.binary(),
        "start": pa.int64(),
        "end": pa.int64(),
        "window": pa.binary(),
    }
)


def find_duplicate_spans(
    documents: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    block_size: int = SUFFIXES_PER_BLOCK,
) -> DataFrame:
    """Return each input `row` with `n_bytes`, its duplicate `spans` (start, end) and the `parts` between them.

    A byte of the UTF-8 text is a duplicate if it lies in a window of `length` bytes that also occurs at any other
    position, in the same text or another. All occurrences are marked, including the first. Spans are maximal and
    sorted. Null texts are treated as empty, and long texts are not truncated. Repeated rows count as duplicates, and
    null ids are handled like any other id. Empty input yields empty output.
    """
    rows = documents.select(struct("*").alias("row"), _text_key(), _text_bytes())
    spans = repeated_spans(
        rows.drop("row").filter(F.length("bytes") >= length), length, block_size
    )
    joined = rows.join(spans, "text_key", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    # Bind the text to a lambda variable so that it is fetched once rather than once per span.
    parts_sql = """transform(array(bytes), whole -> zip_with(
        array_prepend(spans.end, 0L),
        array_append(spans.start, CAST(length(whole) AS BIGINT)),
        (first, last) -> substring(whole, first + 1, last - first)
    ))[0]"""
    return joined.selectExpr(
        "row",
        "CAST(length(bytes) AS BIGINT) AS n_bytes",
        "spans",
        f"{parts_sql} AS parts",
    )


def remove_duplicate_spans(
    documents: DataFrame, length: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from each text, and update `n_chars` if present.

    A multi-byte character split by a span boundary is removed entirely. Documents left with no text are dropped.
    Documents without duplicate spans, including those with null or empty text, are returned unchanged.
    """

    @arrow_udf("string")
    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        cleaned_texts = []
        for text, start, end in zip(
            *(column.to_pylist() for column in (texts.fill_null(b""), starts, ends))
        ):
            parts = map(slice, [0, *end], [*start, None])
            cleaned_texts.append(
                "".join(text[part].decode(errors="ignore") for part in parts)
            )
        return pa.array(cleaned_texts, pa.string())

    has_spans = size("spans") > 0
    # Mark the UDF non-deterministic so that Spark does not duplicate the call in the filter.
    cleaned_text = remove_spans.asNondeterministic()(
        when(has_spans, col("row.text").cast("binary")), "spans.start", "spans.end"
    )
    deduplicated = (
        find_duplicate_spans(documents, length)
        .withColumn("rest", cleaned_text)
        .filter(~has_spans | (col("rest") != ""))
    )
    updated_row = col("row").withField(
        "text", col("rest").cast(documents.schema["text"].dataType)
    )
    if "n_chars" in documents.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("rest").cast(documents.schema["n_chars"].dataType)
        )
    return deduplicated.select(
        when(has_spans, updated_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def repeated_spans(texts: DataFrame, length: int, block_size: int) -> DataFrame:
    """Return the maximal duplicate `spans` per `text_key`. Each input `bytes` value must be at least `length` long."""
    with tidy_scope(texts.sparkSession) as materialize_result:
        arrays_ddl = f"anchors array<{_bigint_struct_ddl(Anchors._fields)}>, periodic array<{_bigint_struct_ddl(_SPAN_FIELDS)}>"
        schema = f"text_key binary, digest binary, n_bytes bigint, {arrays_ddl}"
        parsed = texts.mapInArrow(
            lambda batches: _extract_anchors(batches, length), schema
        )
        parsed = materialize(
            parsed.withColumn("number", monotonically_increasing_id()), "phrases"
        )
        duplicates = _find_exact_duplicates(parsed.drop("anchors", "periodic"))
        distinct = parsed.join(
            duplicates.filter("NOT stands_in").select("number"), "number", "left_anti"
        )
        suffixes = _find_shared_anchors(
            distinct.select("text_key", inline("anchors")), length
        )
        full_text_spans = duplicates.selectExpr("text_key", "0L", "n_bytes").distinct()
        known_spans = materialize(
            distinct.select("text_key", inline("periodic")).union(full_text_spans),
            "evident-repeats",
        )
        drop_materialized(parsed)

        with tidy_scope(texts.sparkSession) as materialize_intermediate:
            ranks = compute_suffix_ranks(
                suffixes, depth=suffixes.agg(F.max("n_in_reach")).first()[0] or 1
            )
            texts_with_suffixes = _with_suffixes(
                texts, suffixes.join(ranks, ["string", "place"])
            )
            contexts = _with_context(
                materialize_intermediate(texts_with_suffixes, "texts-with-suffixes")
            )
        drop_materialized(suffixes)
        block_results = contexts.groupBy(
            expr(f"rank DIV {block_size}").alias("block")
        ).applyInArrow(
            lambda block: _find_block_duplicates(block, length),
            "text_key binary, start bigint, end bigint, window binary",
        )
        block_results = materialize(block_results, "repeat-findings")
        matches = (
            block_results.filter("window IS NULL")
            .unionByName(_find_cross_block_duplicates(block_results))
            .drop("window")
        )
        return materialize_result(
            _merge_spans(matches.union(known_spans)), "repeated-spans"
        )


def _bigint_struct_ddl(names: tuple[str, ...]) -> str:
    return f"struct<{', '.join(f'{name}: bigint' for name in names)}>"


def _text_bytes() -> Column:
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("bytes")


def _text_key() -> Column:
    """Build a join key from `doc_id` and a text hash, which distinguishes texts with null or duplicate ids."""
    return unhex(
        concat_ws("", F.hex("doc_id"), lpad(F.hex(xxhash64("text")), 16, "0"))
    ).alias("text_key")


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    def group_by_text(
        records: Anchors | ByteRanges, boundaries: np.ndarray
    ) -> pa.Array:
        offsets = np.searchsorted(records.start, boundaries).astype(np.int32)
        text_starts = np.repeat(boundaries[:-1], np.diff(offsets))
        fields = [
            values if name == "symbol" else values - text_starts
            for name, values in records._asdict().items()
        ]
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, records._fields)
        )

    for batch in batches:
        for chunk in iter_chunk_slices(batch["bytes"]):
            texts = batch["bytes"][chunk].to_pylist()
            boundaries = np.cumsum([0, *map(len, texts)])
            anchors, periodic = (
                group_by_text(records, boundaries)
                for records in find_anchors(b"".join(texts), boundaries[1:], length)
            )
            key_cols = {
                "text_key": batch["text_key"][chunk],
                "digest": list(map(_digest, texts)),
            }
            yield pa.record_batch(
                key_cols
                | {
                    "n_bytes": np.diff(boundaries),
                    "anchors": anchors,
                    "periodic": periodic,
                }
            )


def _digest(content: bytes | np.ndarray) -> bytes:
    return hashlib.blake2b(content, digest_size=16).digest()


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return all duplicated texts. `stands_in` flags one representative per group to match against other texts."""
    groups = texts.groupBy("digest").agg(
        count("*").alias("n"), F.min("number").alias("first")
    )
    groups = materialize(groups.filter("n > 1"), "copied-texts")
    duplicates = HotKeys.among(groups, ["digest"]).join(texts, groups, "number")
    return materialize(
        duplicates.selectExpr(
            "number", "text_key", "n_bytes", "number = first AS stands_in"
        ),
        "copies",
    )


def _find_shared_anchors(anchors: DataFrame, length: int) -> DataFrame:
    """Return anchors whose phrase recurs, with their contiguous run's id (`string`) and position in it (`place`).

    An anchor's windows start at or before the anchor, so none of them fully contains a phrase that starts more than
    half a window after it. `n_in_reach` counts the phrases up to that point; later symbols of the suffix cannot affect
    its windows.
    """
    shared_phrases = materialize(
        anchors.groupBy("symbol").agg(count("*").alias("n")).filter("n > 1"),
        "shared-phrases",
    )
    hot_keys = HotKeys.among(shared_phrases, ["symbol"], SUFFIXES_PER_BLOCK)
    # The number of shared phrases grows with the corpus, so force a sort-merge join rather than a broadcast.
    shared_anchors = hot_keys.join(
        anchors, shared_phrases.hint("merge"), "text_key, at", "left_semi"
    )

    window_spec = Window.partitionBy("text_key").orderBy("at")
    is_contiguous = lag("end").over(window_spec).eqNullSafe(col("start") + length - 1)
    n_in_reach = count("*").over(window_spec.rangeBetween(0, length // 2))
    annotated = shared_anchors.withColumns(
        {"continues": is_contiguous, "n_in_reach": n_in_reach}
    )
    # The window function leaves each text's anchors adjacent and sorted, so they get consecutive ids.
    numbered = annotated.withColumn("number", monotonically_increasing_id())
    run_start = F.max(when(~col("continues"), col("number"))).over(window_spec)
    suffixes = numbered.withColumn("string", run_start).withColumn(
        "place", col("number") - col("string")
    )
    return materialize(suffixes.drop("continues", "number"), "suffixes")


def _with_suffixes(texts: DataFrame, ranked_suffixes: DataFrame) -> DataFrame:
    """Return one row per text that has ranked suffixes, with those suffixes collected in `wanted`."""
    suffixes_by_text = ranked_suffixes.groupBy("text_key").agg(
        collect_list(struct("rank", *Anchors._fields)).alias("wanted")
    )
    return texts.join(suffixes_by_text, "text_key").dropDuplicates(["text_key"])


def _with_context(texts_with_suffixes: DataFrame) -> DataFrame:
    """Explode `wanted` into one row per suffix, adding the bytes covered by its windows as `context`."""
    suffixes = texts_with_suffixes.select("text_key", "bytes", inline("wanted"))
    return suffixes.withColumn(
        "context", expr("substring(bytes, start + 1, end - start)")
    ).drop("bytes")


def _find_block_duplicates(block: pa.Table, length: int) -> pa.Table:
    """Return the duplicate spans in one suffix array block, plus digests of windows that may recur in other blocks."""
    block = block.sort_by("rank")
    symbol, anchor_pos, start, end = (
        block[name].to_numpy() for name in Anchors._fields
    )
    # Align rows on their anchors so that equal windows occupy the same columns.
    half_window = length // 2
    origin = anchor_pos - half_window
    columns = np.arange(half_window + length, dtype=np.int32)
    low, high = ((bound - origin).astype(np.int32)[:, None] for bound in (start, end))
    data = np.zeros((len(anchor_pos), len(columns)), np.uint8)
    data[(columns >= low) & (columns < high)] = bytearray().join(
        block["context"].to_numpy()
    )
    is_valid = (columns[: half_window + 1] >= low) & (
        columns[: half_window + 1] <= high - length
    )

    # The cumulative counts may overflow, but cannot complete a full wraparound within one window.
    mismatches = np.pad(
        np.cumsum(data[1:] != data[:-1], axis=1, dtype=np.min_scalar_type(length)),
        ((0, 0), (1, 0)),
    )
    is_equal = (
        (mismatches[:, length:] == mismatches[:, : half_window + 1])
        & is_valid[1:]
        & is_valid[:-1]
    )
    equals_previous = np.pad(is_equal, ((1, 0), (0, 0)))
    is_duplicate = equals_previous | np.pad(is_equal, ((0, 1), (0, 0)))

    # Exact check: an unresolved window can only match in the same column, among suffixes with the same first phrase.
    is_group_start = np.append(True, symbol[1:] != symbol[:-1])
    group = np.cumsum(is_group_start) - 1
    at_boundary = (group == 0) | (group == group[-1])
    unresolved = (
        np.logical_or.reduceat(is_valid & ~is_duplicate, np.flatnonzero(is_group_start))
        & (np.bincount(group) > 2)[:, None]
    )
    row, column = np.nonzero(
        is_valid & ~equals_previous & (unresolved[group] | at_boundary[:, None])
    )
    windows = sliding_window_view(data, length, axis=1)[row, column]
    encoded = pa.Array.from_buffers(
        pa.binary(length), len(row), [None, pa.py_buffer(windows)]
    ).dictionary_encode()
    window_ids = encoded.indices.to_numpy()
    is_duplicate[row, column] |= np.bincount(window_ids)[window_ids] > 1

    first_indices = np.unique(window_ids, return_index=True)[1]
    candidate_indices = first_indices[at_boundary[row[first_indices]]]
    digests = list(map(_digest, windows[candidate_indices]))
    candidate_starts = (origin[row] + column)[candidate_indices]
    candidates = [
        block["text_key"].take(row[candidate_indices]),
        candidate_starts,
        candidate_starts + length,
        digests,
    ]

    edge_rows, edges = np.nonzero(
        np.diff(is_duplicate, axis=1, prepend=False, append=False)
    )
    edges = edges + origin[edge_rows]
    spans = [
        block["text_key"].take(edge_rows[::2]),
        edges[::2],
        edges[1::2] + length - 1,
        pa.nulls(len(edges) // 2),
    ]
    return pa.concat_tables(
        [pa.table(arrays, schema=_MATCH_SCHEMA) for arrays in (spans, candidates)]
    )


def _find_cross_block_duplicates(block_results: DataFrame) -> DataFrame:
    """Return the candidate windows emitted by more than one block. Each block emits a distinct window only once."""
    windows = block_results.filter("window IS NOT NULL")
    return windows.join(
        windows.groupBy("window").count().filter("count > 1"), "window", "left_semi"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    window_spec = Window.partitionBy("text_key").orderBy(*_SPAN_FIELDS)
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = spans.withColumn("gap", col("start") > previous_max_end).withColumn(
        "run", count_if("gap").over(window_spec)
    )
    merged = runs.groupBy("text_key", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("text_key").agg(
        sort_array(collect_list(struct(*_SPAN_FIELDS))).alias("spans")
    )
