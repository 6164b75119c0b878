"""Detection and collapsing of periodic runs: spans in which a word or phrase repeats consecutively.

A span has period q if its words q positions apart are identical, so it corresponds to a pair of equal spans that start
q apart. It is a run (it cannot be extended in either direction) if and only if that pair is maximal. Runs are therefore
derived from the maximal pairs (see `maximal_pairs`) with no extension step. Runs never cross texts, so no shuffle is needed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, size, struct, when

from fulmen.llm.maximal_pairs import find_close_maximal_pairs
from fulmen.llm.word_spans import (
    covered,
    drop_words,
    group_records_by_text,
    replace_text,
)
from fulmen.llm.words import Words, iter_chunk_slices, sanitize_text


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a run: at least `min_length` words, and at least `min_exponent` times its smallest period."""

    min_length: int = 6
    min_exponent: int = 4

    def __post_init__(self) -> None:
        if self.min_exponent < 2 or self.min_length < 1:
            raise ValueError("A run must have words and hold its period at least twice")

    @property
    def least_overlap(self) -> int:
        """The minimum number of words in a run after its first period."""
        periods = range(1, self.min_length + 1)
        return min(
            max(self.min_length, self.min_exponent * period) - period
            for period in periods
        )


def find_runs(
    documents: DataFrame,
    thresholds: RunThresholds = RunThresholds(),
    keep_layout: bool = True,
) -> DataFrame:
    """Return each input `row` with its `n_words`, its `runs`, and its text with every run `collapsed` to one period.

    Each run has a `start` (zero-based word index), a `length` and its smallest `period`. Runs may overlap or nest, and
    are sorted by start, then period. A word is dropped if it falls after the first period of any run that contains it.
    If `keep_layout` is False, the remaining words are joined with single spaces.

    A null or empty text has no words or runs, and collapses to an empty string. Long texts are searched in full, for
    periods of any length, using a few hundred bytes of memory per word. Duplicate rows are preserved, all input columns
    are nested in `row` regardless of their names, and empty input produces empty output.
    """

    @arrow_udf(
        "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    )
    def find_runs_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _find_runs_in_batch(texts[chunk], thresholds, keep_layout)
                for chunk in iter_chunk_slices(texts)
            ]
        )

    # Mark the UDF as non-deterministic so that Spark does not duplicate the call in downstream filters.
    result = find_runs_udf.asNondeterministic()(sanitize_text())
    return documents.select(struct("*").alias("row"), result.alias("found")).select(
        "row", "found.*"
    )


def collapse_runs(
    documents: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Collapse the runs in each document and update `n_chars`. Documents without runs are unchanged."""
    collapsed_row = replace_text(col("row"), col("collapsed"), documents.schema)
    output_row = when(size("runs") > 0, collapsed_row).otherwise(col("row"))
    return (
        find_runs(documents, thresholds).select(output_row.alias("row")).select("row.*")
    )


def _find_runs_in_batch(
    texts: pa.Array, thresholds: RunThresholds, keep_layout: bool
) -> pa.StructArray:
    words = Words.of(texts)
    text_ends = np.cumsum(words.counts)
    # Give each text its own symbol range and sentinel, so one suffix array covers the batch and no pair spans two texts.
    alphabet_size = len(words.vocabulary) + 1
    symbols = np.insert(
        words.text * np.int64(alphabet_size) + words.ids + 1,
        text_ends,
        np.arange(len(texts)) * alphabet_size,
    )

    # A long run also yields maximal pairs at multiples of its period. Those are shorter, so the smallest period comes first.
    period_by_span = {}
    for start, distance, overlap in find_close_maximal_pairs(
        symbols, thresholds.least_overlap, thresholds.min_exponent - 1
    ):
        if distance + overlap >= thresholds.min_length:
            period_by_span.setdefault((start, distance + overlap), distance)
    sorted_runs = sorted(
        (start, period, length) for (start, length), period in period_by_span.items()
    )
    start, period, length = np.array(sorted_runs, np.int64).reshape(-1, 3).T

    text_index = symbols[start] // alphabet_size
    start_word = start - text_index
    runs = {
        "start": start_word - (text_ends - words.counts)[text_index],
        "length": length,
        "period": period,
    }
    drop_mask = covered(len(words.ids), start_word + period, start_word + length)
    columns = (
        words.counts,
        group_records_by_text(runs, text_index, len(texts)),
        drop_words(texts, words, drop_mask, keep_layout),
    )
    return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])
