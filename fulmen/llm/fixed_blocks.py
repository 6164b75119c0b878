"""Per-task steps for finding duplicate windows with a fixed-block index. Orchestrated by `window_dedup`."""

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from fulmen.llm.word_spans import covered, drop_words, group_records_by_text
from fulmen.llm.words import Words, is_first_occurrence, factorize_rows

# Fingerprints of block-length windows and their counts, packed as 32-bit integers per (shard, bucket) pair.
FINGERPRINT_COUNTS_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "bucket": pa.int32(),
        "indexed": pa.bool_(),
        "prints": pa.binary(),
        "counts": pa.binary(),
    }
)
_POSITION_FIELDS = {"shard": pa.int32(), "row": pa.int32(), "start": pa.int32()}
# `context` holds the words from `start` onward; `before` is the number of them that precede the matched block.
_CONTEXT_FIELDS = {
    "doc_id": pa.int64(),
    "tie": pa.int64(),
    "before": pa.int32(),
    "context": pa.string(),
}
_SOURCE_FIELDS = {
    "end": pa.int32(),
    "source_id": pa.int64(),
    "source_start": pa.int32(),
}
HIT_SCHEMA = pa.schema(
    _POSITION_FIELDS | _CONTEXT_FIELDS | {"block": pa.int64(), "n_hits": pa.int64()}
)
DUPLICATE_SPAN_SCHEMA = pa.schema(_POSITION_FIELDS | _SOURCE_FIELDS)
# Either a duplicate span, or an unresolved window whose earlier occurrence, if any, is in another task.
MATCH_SCHEMA = pa.schema(_POSITION_FIELDS | _SOURCE_FIELDS | _CONTEXT_FIELDS)
_SPAN_TYPE = pa.struct({"start": pa.int32()} | _SOURCE_FIELDS)
DEDUPED_TEXT_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "n_words", "n_removed"), pa.int64())
    | {"repeats": pa.list_(_SPAN_TYPE), "text": pa.string()}
)

# The odd multiplier from SplitMix64.
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_LOW_32_BITS_MASK = 2**32 - 1
_NO_HIT = 2**63 - 1


@dataclass(frozen=True)
class _Shard:
    """One shard's tokenized texts in deterministic order.

    For each word, `number` is its index within its text and `left` is the number of words remaining, itself included.
    """

    rows: pa.Table
    words: Words
    number: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, texts: pa.Table) -> "_Shard":
        rows = _sort_table(texts, "doc_id", "tie")
        words = Words.of(rows["text"].combine_chunks())
        n_remaining = np.cumsum(words.counts)[words.text] - np.arange(len(words.ids))
        return cls(rows, words, words.counts[words.text] - n_remaining, n_remaining)


@dataclass(frozen=True)
class FixedBlockIndex:
    """An index of fixed-size blocks, hash-partitioned into `n_buckets` buckets.

    A block is half a `window` long, so every window contains at least one complete block.
    """

    window: int
    n_buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    @property
    def reach(self) -> int:
        """The number of words needed to extend a block to a full window."""
        return self.window - self.block

    def tally(self, texts: pa.Table) -> pa.Table:
        """Count the fingerprints of a shard's rolling block-length windows.

        Aligned, non-overlapping blocks are flagged as `indexed` and counted separately from the rest.
        """
        shard = _Shard.of(texts)
        keys = self._rolling_keys(shard)
        is_aligned = shard.number % self.block == 0
        buckets = np.arange(self.n_buckets)
        count_tables = []
        for indexed in (True, False):
            unique_keys, counts = np.unique(
                keys[(keys >= 0) & (is_aligned == indexed)], return_counts=True
            )
            shard_ids = np.full_like(buckets, texts["shard"][0].as_py())
            groups = pa.table(
                [shard_ids, buckets, np.full(len(buckets), indexed)],
                FINGERPRINT_COUNTS_SCHEMA.names[:3],
            )
            count_tables.append(_packed(groups, unique_keys >> 32, unique_keys, counts))
        return pa.concat_tables(count_tables)

    def probe(self, fingerprint_counts: pa.Table) -> pa.Table:
        """Return a bucket's entries that match an indexed block at another position, with that block's total count."""
        row_indices, keys, counts = _unpack_fingerprint_counts(fingerprint_counts)
        index = pd.Index(
            pd.unique(keys[fingerprint_counts["indexed"].to_numpy()[row_indices]])
        )
        block_ids = index.get_indexer(keys) + 1
        totals = np.bincount(block_ids, counts)[block_ids]
        is_hit = (block_ids > 0) & (totals > 1)
        return _packed(
            fingerprint_counts.select(FINGERPRINT_COUNTS_SCHEMA.names[:3]),
            row_indices[is_hit],
            keys[is_hit],
            np.minimum(totals[is_hit], _LOW_32_BITS_MASK),
        )

    def hits(self, texts: pa.Table, probe_results: pa.Table) -> pa.Table:
        """Return a shard's hits, each with the surrounding words needed to extend it.

        A window with several hits is assigned to the one with the lowest fingerprint. That choice depends only on
        the window's words, so all its occurrences are routed to the same block.
        """
        shard = _Shard.of(texts)
        keys = self._rolling_keys(shard)
        _, hit_keys, totals = _unpack_fingerprint_counts(probe_results)
        hit_keys, first_entry = np.unique(hit_keys, return_index=True)
        hit_index = pd.Index(hit_keys).get_indexer(keys)

        sort_keys = np.where(
            hit_index >= 0,
            (keys & _LOW_32_BITS_MASK) << 30 | np.arange(len(keys)),
            _NO_HIT,
        )
        sort_keys = np.pad(sort_keys, (0, self.reach), constant_values=_NO_HIT)
        min_keys = reduce(
            np.minimum,
            (sort_keys[step : step + len(keys)] for step in range(self.reach + 1)),
        )
        window_starts = np.flatnonzero(
            (min_keys != _NO_HIT) & (shard.left >= self.window)
        )
        block_start, first_window, n_windows = np.unique(
            min_keys[window_starts] % 2**30, return_index=True, return_counts=True
        )

        start = window_starts[first_window]
        row = shard.words.text[start]
        columns = {
            name: shard.rows[name].take(row) for name in ("shard", "doc_id", "tie")
        }
        columns |= {
            "row": row,
            "start": shard.number[start],
            "block": keys[block_start],
            "n_hits": totals[first_entry[hit_index[block_start]]],
        }
        columns |= {
            "before": block_start - start,
            "context": _extract_phrases(
                shard.words, start, n_windows + self.window - 1
            ),
        }
        return pa.table(columns, HIT_SCHEMA)

    def extend(self, hits: pa.Table) -> pa.Table:
        """Extend hits into duplicate spans. For skewed (`crowded`) blocks, also emit windows with no earlier match here.

        A block's hits are extended as a group, one word at a time to the left and right, and the group splits where
        their words differ. Hits that share a group for a full window are duplicates of its earliest member. This
        avoids pairwise comparisons, and matches are based on the actual words rather than fingerprints.
        """
        hits = _sort_table(hits, "doc_id", "tie", "row", "start")
        words = Words.of(hits["context"].combine_chunks())
        start, n_before, is_skewed = (
            hits[name].to_numpy() for name in ("start", "before", "crowded")
        )
        block_start = np.cumsum(words.counts) - words.counts + n_before
        n_after = words.counts - n_before - self.block

        def refine_groups(group_ids: np.ndarray, offset: int) -> np.ndarray:
            return factorize_rows(
                [group_ids, words.ids.take(block_start + offset, mode="clip")]
            )

        block_groups = factorize_rows(
            words.ids[block_start + offset] for offset in range(self.block)
        )
        left_groups = accumulate(
            range(-1, -self.reach - 1, -1), refine_groups, initial=block_groups
        )
        right_groups = list(
            accumulate(
                range(self.block, self.window), refine_groups, initial=block_groups
            )
        )

        duplicate_spans, unresolved = [], []
        for n_left, (left_ids, right_ids) in enumerate(
            zip(left_groups, reversed(right_groups))
        ):
            full_windows = np.flatnonzero(
                (n_before >= n_left) & (n_after >= self.reach - n_left)
            )
            group_ids = factorize_rows(
                [left_ids[full_windows], right_ids[full_windows]]
            )
            is_first = is_first_occurrence(group_ids)
            duplicates, sources = (
                full_windows[~is_first],
                full_windows[is_first][group_ids[~is_first]],
            )
            window_start = start + n_before - n_left

            span_columns = {
                "start": window_start[duplicates],
                "end": window_start[duplicates] + self.window,
            }
            span_columns |= {
                "source_id": hits["doc_id"].take(sources),
                "source_start": window_start[sources],
            }
            duplicate_spans.append(
                pa.table(
                    {name: hits[name].take(duplicates) for name in ("shard", "row")}
                    | span_columns,
                    DUPLICATE_SPAN_SCHEMA,
                )
            )

            unmatched = full_windows[is_first & is_skewed[full_windows]]
            window_columns = {
                name: hits[name].take(unmatched)
                for name in ("shard", "row", "doc_id", "tie")
            }
            window_columns |= {
                "start": window_start[unmatched],
                "before": np.full(len(unmatched), n_left),
            }
            window_columns["context"] = _extract_phrases(
                words,
                block_start[unmatched] - n_left,
                np.full(len(unmatched), self.window),
            )
            unresolved.append(
                pa.table(window_columns, pa.schema(_POSITION_FIELDS | _CONTEXT_FIELDS))
            )
        return pa.concat_tables(
            [self._chained(pa.concat_tables(duplicate_spans)), *unresolved],
            promote_options="default",
        )

    def settle(self, matches: pa.Table) -> pa.Table:
        """Return the duplicate spans in `matches`, plus those found across the partitions of skewed blocks."""
        local_spans, unresolved = (
            matches.filter(matches[name].is_valid()) for name in ("end", "context")
        )
        cross_partition_spans = self.extend(
            unresolved.append_column(
                "crowded", pa.array(np.zeros(len(unresolved), bool))
            )
        )
        return pa.concat_tables(
            spans.select(DUPLICATE_SPAN_SCHEMA.names)
            for spans in (local_spans, cross_partition_spans)
        )

    def cut(
        self, texts: pa.Table, duplicate_spans: pa.Table, keep_layout: bool
    ) -> pa.Table:
        """Remove the words covered by duplicate spans from a shard's texts."""
        shard = _Shard.of(texts)
        merged_spans = self._chained(duplicate_spans)
        words, n_texts = shard.words, len(texts)
        row, start, end = (
            merged_spans[name].to_numpy() for name in ("row", "start", "end")
        )
        text_offset = (np.cumsum(words.counts) - words.counts)[row]
        drop_mask = covered(len(words.ids), text_offset + start, text_offset + end)
        spans_by_text = group_records_by_text(
            {
                field.name: merged_spans[field.name].combine_chunks()
                for field in _SPAN_TYPE
            },
            row,
            n_texts,
        )
        deduped_texts = drop_words(
            shard.rows["text"].combine_chunks(), words, drop_mask, keep_layout
        )
        n_removed = np.bincount(words.text[drop_mask], minlength=n_texts)
        return pa.table(
            [
                shard.rows["doc_id"],
                words.counts,
                n_removed,
                spans_by_text,
                deduped_texts,
            ],
            schema=DEDUPED_TEXT_SCHEMA,
        )

    def _rolling_keys(self, shard: _Shard) -> np.ndarray:
        """Return the (bucket, fingerprint) key of the block starting at each word, or -1 if no window contains it."""
        word_hashes = np.pad(
            shard.words.vocabulary_hashes()[shard.words.ids], (0, self.block)
        )
        hashes = np.zeros(len(shard.left), np.uint64)
        for step in range(self.block):
            hashes += word_hashes[step : step + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        high_bits = (hashes >> np.uint64(32)).astype(np.int64)
        keys = (high_bits % self.n_buckets) << 32 | (
            hashes.view(np.int64) ^ high_bits
        ) & _LOW_32_BITS_MASK
        return np.where(
            (shard.left >= self.block) & (shard.number + shard.left >= self.window),
            keys,
            -1,
        )

    def _chained(self, spans: pa.Table) -> pa.Table:
        """Merge duplicate spans that are consecutive in both the text and its source."""
        if not len(spans):
            return spans
        spans = _sort_table(spans, *_POSITION_FIELDS)
        shard, row, start, end, source_start = (
            spans[name].to_numpy()
            for name in (*_POSITION_FIELDS, "end", "source_start")
        )
        merge_keys = np.stack(
            [
                shard,
                row,
                spans["source_id"].fill_null(_NO_HIT).to_numpy(),
                source_start - start,
            ]
        )
        is_boundary = (merge_keys[:, 1:] != merge_keys[:, :-1]).any(axis=0) | (
            start[1:] != end[:-1] - self.window + 1
        )
        merged = spans.filter(np.append(True, is_boundary))
        return merged.set_column(
            merged.column_names.index("end"),
            "end",
            pa.array(end[np.append(is_boundary, True)]),
        )


def _sort_table(table: pa.Table, *names: str) -> pa.Table:
    return table.sort_by([(name, "ascending") for name in names])


def _extract_phrases(words: Words, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """Return the given word ranges as space-separated strings."""
    offsets = np.append(0, np.cumsum(length)).astype(np.int32)
    tokens = words.vocabulary.take(
        words.ids[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], length)]
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens.cast(pa.string())), " "
    )


def _packed(
    groups: pa.Table, group_indices: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack entries into one `FINGERPRINT_COUNTS_SCHEMA` row per non-empty group. `group_indices` must be sorted."""
    offsets = np.searchsorted(group_indices, np.arange(len(groups) + 1)).astype(
        np.int32
    ) * np.int32(4)
    columns = [
        pa.Array.from_buffers(
            pa.binary(), len(groups), [None, *map(pa.py_buffer, (offsets, values))]
        )
        for values in (keys.astype(np.uint32), counts.astype(np.uint32))
    ]
    return pa.table(
        [*groups.columns, *columns], schema=FINGERPRINT_COUNTS_SCHEMA
    ).filter(np.diff(offsets) > 0)


def _unpack_fingerprint_counts(
    table: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack `FINGERPRINT_COUNTS_SCHEMA` rows into each entry's row index, (bucket, fingerprint) key and count."""
    fingerprints, counts = (
        np.frombuffer(b"".join(table[name].to_pylist()), np.uint32)
        for name in ("prints", "counts")
    )
    row_indices = np.repeat(
        np.arange(len(table), dtype=np.int32),
        pc.binary_length(table["prints"]).to_numpy() // 4,
    )
    return (
        row_indices,
        (table["bucket"].to_numpy().astype(np.int64) << 32)[row_indices] | fingerprints,
        counts,
    )
