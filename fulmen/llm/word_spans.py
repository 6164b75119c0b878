"""Remove word spans from the texts within a task and write the resulting texts back to their rows."""

import itertools
import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import length
from pyspark.sql.types import StructType

from fulmen.llm.words import WORD_PATTERN, Words

_WORD_AND_GAP_PATTERN = re.compile(rf"{WORD_PATTERN}[\x20\x09-\x0D]*")


def covered(n_words: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by any [start, end) span. Spans may overlap."""
    coverage = np.cumsum(
        np.bincount(start, minlength=n_words + 1)
        - np.bincount(end, minlength=n_words + 1)
    )
    return coverage[:n_words] > 0


def drop_words(
    texts: pa.Array, words: Words, drop_mask: np.ndarray, preserve_whitespace: bool
) -> pa.Array:
    """Remove the words selected by `drop_mask` from the texts.

    With `preserve_whitespace`, each remaining word keeps its trailing whitespace, and texts with no dropped words
    are unchanged. Otherwise the remaining words are joined with single spaces.
    """
    if not preserve_whitespace:
        kept_words = words.vocabulary.take(words.ids[~drop_mask])
        return pc.binary_join(
            _to_list_array(kept_words, words.text[~drop_mask], len(texts)),
            pa.scalar(" ", kept_words.type),
        )
    results = texts.to_pylist()
    ends = np.cumsum(words.counts)
    for text_index in np.unique(words.text[drop_mask]).tolist():
        keep_mask = ~drop_mask[
            ends[text_index] - words.counts[text_index] : ends[text_index]
        ]
        results[text_index] = "".join(
            itertools.compress(
                _WORD_AND_GAP_PATTERN.findall(results[text_index]), keep_mask.tolist()
            )
        )
    return pa.array(results, texts.type)


def group_records_by_text(
    fields: Mapping[str, np.ndarray | pa.Array], text_indices: np.ndarray, n_texts: int
) -> pa.Array:
    """Group records into one list of structs per text. Records must be sorted by `text_indices`."""
    return _to_list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
        text_indices,
        n_texts,
    )


def replace_text(row: Column, text: Column, schema: StructType) -> Column:
    """Replace the `text` field of a document struct, and update `n_chars` if `schema` includes it."""
    updated = row.withField("text", text.cast(schema["text"].dataType))
    if "n_chars" not in schema.names:
        return updated
    return updated.withField("n_chars", length(text).cast(schema["n_chars"].dataType))


def _to_list_array(
    values: pa.Array, text_indices: np.ndarray, n_texts: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(n_texts + 1)).astype(np.int32), values
    )
