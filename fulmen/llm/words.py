"""Vectorized word splitting and basic statistics for the texts within a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
# Texts are processed in chunks of about this size; each chunk needs roughly 20 times as much memory.
CHUNK_BYTES = 2_000_000

TEXT_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_letter_words",
    "n_upper_words",
)


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over consecutive slices of whole texts, each about `CHUNK_BYTES` plus at most one long text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    )
    boundaries = (np.flatnonzero(np.diff(chunk_ids)) + 1).tolist()
    return map(slice, [0, *boundaries], [*boundaries, len(texts)])


def factorize_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Encode rows of non-negative integer columns as collision-free codes from 0, in order of first appearance."""
    key, key_range = np.int64(0), 1
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if key_range * radix >= 2**63:
            key, uniques = pd.factorize(key)
            key_range = len(uniques)
        key = key * radix + column
        key_range = key_range * radix
    return pd.factorize(key)[0]


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each code produced by `factorize_rows`."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch, in order: `ids` indexes `vocabulary`, and `text` indexes the source texts."""

    vocabulary: pa.Array
    ids: np.ndarray
    text: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        non_empty = pc.not_equal(word_lists.flatten(), "")
        encoded = word_lists.flatten().filter(non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a hash of each vocabulary word that is stable across tasks."""
        return np.fromiter(
            map(
                xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
            ),
            np.uint64,
        )

    def total(self, vocabulary_values: pa.Array) -> np.ndarray:
        """Sum values over the words of each text, given one value per vocabulary entry."""
        values = vocabulary_values.to_numpy(zero_copy_only=False)[self.ids]
        return np.bincount(self.text, values, len(self.counts)).astype(np.int64)

    def windows(self, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the text index of every sliding window of `width` words, and an array of word id + 1 per offset.

        A text with at least one word but fewer than `width` produces a single zero-padded window.
        """
        positions = np.arange(len(self.ids))
        remaining = np.cumsum(self.counts)[self.text] - positions
        starts = positions[(remaining >= width) | (remaining == self.counts[self.text])]
        padded, remaining = (
            np.append(self.ids + 1, np.zeros(width, self.ids.dtype)),
            remaining[starts],
        )
        return self.text[starts], [
            padded[starts + offset] * (offset < remaining) for offset in range(width)
        ]


def text_statistics(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the `TEXT_STATISTICS` for each text.

    Lines are split on line feeds and blank lines are ignored; a duplicate line equals an earlier line of the same text.
    A repeat word belongs to a trigram that occurs at least twice in its text.
    """

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    lines = pc.split_pattern(texts, "\n")
    non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    line_text_indices = pc.list_parent_indices(lines).filter(non_blank).to_numpy()
    line_codes = factorize_rows(
        [
            line_text_indices,
            lines.flatten().filter(non_blank).dictionary_encode().indices.to_numpy(),
        ]
    )

    word_codes = factorize_rows([words.text, words.ids])
    # Word codes are never shared between texts, so a trigram spanning two texts cannot match another.
    trigram_codes = factorize_rows([word_codes[:-2], word_codes[1:-1], word_codes[2:]])
    repeat_starts = np.flatnonzero(np.bincount(trigram_codes)[trigram_codes] > 1)
    is_repeat = np.zeros(len(word_codes), bool)
    is_repeat[repeat_starts] = is_repeat[repeat_starts + 1] = is_repeat[
        repeat_starts + 2
    ] = True

    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ),
        "n_lines": count_per_text(line_text_indices),
        "n_dup_lines": count_per_text(
            line_text_indices[~is_first_occurrence(line_codes)]
        ),
        "n_repeat_words": count_per_text(words.text[is_repeat]),
        "n_distinct_words": count_per_text(words.text[is_first_occurrence(word_codes)]),
        "n_letter_words": words.total(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_upper_words": words.total(pc.utf8_is_upper(words.vocabulary)),
    }
