"""Turning documents into token ids, cut into pieces that fit a training sequence."""

import os
import struct
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from fulmen.llm.words import iter_chunk_slices, sanitize_text

# Ids are stored as bytes in this layout.
TOKEN_ID_DTYPE = np.dtype("<u4")
# A worker remembers the ids of recent words in about this much memory.
MAX_CACHE_BYTES = 100_000_000
_CACHE_ENTRY_BYTES = 140


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in `folder`, by default in the one that the environment variable TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    documents: DataFrame, vocabulary: Path | str, capacity: int, end_id: int
) -> DataFrame:
    """Each row's ids, followed by `end_id`, as rows (doc_id, piece, start, length, ids).

    Only documents of more than `capacity` ids are cut, into full pieces after a first one that takes the remainder.
    A null or empty text is the end id alone. The names of special tokens are ordinary text. Repeated rows give
    repeated pieces, and other columns are ignored. The vocabulary, a `tokenizers` file, is needed only where this
    is called; its size is all that is broadcast.
    """
    shared = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(vocabulary).read_text("utf-8")}
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps its copy of a broadcast from task to task, and with it the words that it has encoded.
        encoder = shared.value.setdefault(
            "encoder", _CachingEncoder(shared.value["definition"])
        )
        for batch in batches:
            for part in iter_chunk_slices(batch["text"]):
                ids, ends = encoder.encode(batch["text"][part])
                sizes = np.diff(ends, prepend=0) + 1
                yield _split_into_pieces(
                    batch["doc_id"][part], np.insert(ids, ends, end_id), sizes, capacity
                )

    texts = documents.select(
        documents["doc_id"].cast("long"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-sizes // capacity)
    document = np.repeat(np.arange(len(sizes)), counts)
    piece = np.arange(len(document)) - (np.cumsum(counts) - counts)[document]
    end = sizes[document] - capacity * (counts[document] - 1 - piece)
    length = np.minimum(end, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(document),
            "piece": piece.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": _to_binary_array(
                ids, np.append(0, np.cumsum(length)) * TOKEN_ID_DTYPE.itemsize
            ).cast(pa.binary()),
        }
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of `_cut_bytes`."""
    values = pa.concat_arrays([values]).cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Places before, between and after the bytes at which plain byte-level splitting starts afresh in any context.

    Judged by ASCII characters only: where letters end, where white space begins, at a space that leads a word, and
    after a line feed that stands alone.
    """
    padded = np.pad(data, (2, 2), constant_values=0xFF)
    printable = (padded > 0x20) & (padded < 0x7F)
    letter = (padded | 0x20) - np.uint8(ord("a")) < 26
    space = padded == ord(" ")
    line_feed = padded == ord("\n")
    earlier, before, here, after = (
        slice(start, start + len(data) + 1) for start in range(4)
    )
    return (
        (letter[before] & printable[here] & ~letter[here])
        | (printable[before] & (space[here] | line_feed[here]))
        | (space[here] & printable[after])
        | (printable[earlier] & line_feed[before] & printable[here])
    )


class _CachingEncoder:
    """A tokenizer that encodes each distinct word once, where its rules make words independent of each other."""

    def __init__(self, definition: str):
        self._definition = definition
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end."""
        data, offsets = _from_binary_array(texts)
        is_cut = (
            _find_token_boundaries(data)
            if self._is_plain_byte_level()
            else np.zeros(len(data) + 1, bool)
        )
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)

        words = _to_binary_array(data, cuts).dictionary_encode()
        ids, ends = _from_binary_array(
            self._ids_of(words.dictionary.to_numpy(zero_copy_only=False)).take(
                words.indices
            )
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            ends[np.searchsorted(cuts, offsets[1:])] // TOKEN_ID_DTYPE.itemsize,
        )

    def _is_plain_byte_level(self) -> bool:
        splitter = self._tokenizer.pre_tokenizer
        added = self._tokenizer.get_added_tokens_decoder().values()
        plain = self._tokenizer.normalizer is None and all(
            token.special for token in added
        )
        byte_level = isinstance(splitter, pre_tokenizers.ByteLevel)
        return (
            plain
            and byte_level
            and splitter.use_regex
            and not splitter.add_prefix_space
        )

    def _ids_of(self, words: np.ndarray) -> pa.Array:
        if self._memo_bytes > MAX_CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        found = list(map(self._memo.get, words))
        new = [place for place, ids in enumerate(found) if ids is None]
        encoded = self._tokenizer.encode_batch_fast(
            [word.decode() for word in words[new]], add_special_tokens=False
        )
        for place, word, encoding in zip(new, words[new], encoded):
            found[place] = self._memo[word] = struct.pack(
                f"<{len(encoding)}I", *encoding.ids
            )
            self._memo_bytes += len(word) + len(found[place]) + _CACHE_ENTRY_BYTES
        return pa.array(found, pa.large_binary())
