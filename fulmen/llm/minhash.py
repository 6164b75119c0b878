"""Circulant MinHash signatures over word shingles, and exact Jaccard comparison of the texts within a task.

C-MinHash uses two permutations instead of one per signature coordinate: the first permutes the shingles, and the
second is circularly shifted by one position for each coordinate. See Li and Li, "C-MinHash: Improving Minwise Hashing
with Circulant Permutation" (2022).
"""

import itertools
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from fulmen.llm.words import Words, is_first_occurrence, factorize_rows

# Shingles are processed in batches of this size to bound memory use regardless of text length.
_SHINGLE_BATCH_SIZE = 2048
# The odd multiplier from SplitMix64.
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Treats texts as similar if their sets of `width`-word shingles have a Jaccard index of at least `percent`.

    Only ASCII letters are lowercased. A text shorter than `width` words is one shingle, and one without words has none.
    """

    width: int = 5
    percent: int = 75

    def shingle_hashes(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the 64-bit hashes of each text's distinct shingles."""
        words = Words.of(pc.ascii_lower(texts))
        text_ids, word_id_columns = words.windows(self.width)
        word_hashes = np.append(np.uint64(0), words.vocabulary_hashes())
        hashes = _hash_rows([word_hashes[word_ids] for word_ids in word_id_columns])
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        sorted_hashes = (
            np.sort(hashes[start:end]) for start, end in itertools.pairwise(offsets)
        )
        return [
            np.append(values[:1], values[1:][values[1:] != values[:-1]])
            for values in sorted_hashes
        ]

    def links(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs of similar texts in a bounded batch, comparing actual shingles rather than hashes."""
        text_ids, word_id_columns = Words.of(pc.ascii_lower(texts)).windows(self.width)
        shingle_ids = factorize_rows(word_id_columns)
        is_first = is_first_occurrence(factorize_rows([text_ids, shingle_ids]))
        text_ids = text_ids[is_first]
        shingle_ids = shingle_ids[is_first]
        set_sizes = np.bincount(text_ids, minlength=len(texts))

        is_shared = np.bincount(shingle_ids) > 1
        text_ids = text_ids[is_shared[shingle_ids]]
        column_ids = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
        intersection = np.zeros((len(texts), len(texts)), np.int64)
        for start in range(0, is_shared.sum(), _SHINGLE_BATCH_SIZE):
            in_batch = (column_ids >= start) & (
                column_ids < start + _SHINGLE_BATCH_SIZE
            )
            incidence_matrix = np.zeros(
                (len(texts), column_ids[in_batch].max() - start + 1), np.float32
            )
            incidence_matrix[text_ids[in_batch], column_ids[in_batch] - start] = 1
            intersection += (incidence_matrix @ incidence_matrix.T).astype(np.int64)
        union = set_sizes[:, None] + set_sizes - intersection
        return np.nonzero(
            np.triu(
                (intersection > 0) & (100 * intersection >= self.percent * union), 1
            )
        )


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes signatures of `bands` * `rows` coordinates over a universe of 2 ** `universe_bits` shingle hashes.

    Two texts with similarity s share no LSH band with probability about (1 - s ** rows) ** bands. With the defaults,
    this false negative rate is one in eighty million at s = 0.75, and far lower at higher similarities.
    """

    bands: int = 48
    rows: int = 4
    universe_bits: int = 20
    seed: int = 0

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        return tuple(
            rng.permutation(2**self.universe_bits).astype(np.uint32) for _ in range(2)
        )

    @cached_property
    def _shifted(self) -> np.ndarray:
        """A view whose row x holds the second permutation's values at x, x + 1, ..., wrapping around at the end."""
        permutation = self.permutations[1]
        signature_length = self.bands * self.rows
        return sliding_window_view(
            np.resize(permutation, len(permutation) + signature_length - 1),
            signature_length,
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        permuted = self.permutations[0][hashes % np.uint64(2**self.universe_bits)]
        min_hashes = np.full(self.bands * self.rows, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(permuted), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                self._shifted[permuted[start : start + _SHINGLE_BATCH_SIZE]].min(
                    axis=0
                ),
                out=min_hashes,
            )
        return min_hashes

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the LSH bucket keys, with one row per shingle set and one column per band."""
        signatures = np.array(
            [self.signature(hashes) for hashes in shingle_sets]
        ).reshape(len(shingle_sets), self.bands, self.rows)
        band_ids = np.arange(1, self.bands + 1, dtype=np.uint64)
        return _hash_rows([band_ids, *np.moveaxis(signatures, 2, 0)]).view(np.int64)


def _hash_rows(columns: list[np.ndarray]) -> np.ndarray:
    hashes = np.uint64(0)
    for column in columns:
        hashes = (hashes + column) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(31)
    return hashes
