"""Represent a text as a short sequence of overlapping, content-defined k-grams (minimizers).

A window is any `window_size` consecutive bytes. Its anchor is the start of its minimizer: the k-gram of half the
window size with the lowest hash (Schleimer et al., "Winnowing", 2003). Identical windows therefore select the same
k-gram at the same offset, regardless of their position. Adjacent windows usually share an anchor, so a text has about
one anchor per `window_size / 4` bytes, and each window belongs to exactly one anchor.
"""

from typing import NamedTuple

import numpy as np
import xxhash

# Windows processed per batch, sized to fit the CPU cache regardless of text length.
_WINDOW_BATCH_SIZE = 15_000
# Sentinel for windows that cross a text boundary.
_NO_ANCHOR = -1
# The odd number nearest to 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


class Anchors(NamedTuple):
    """Each anchor's k-gram hash (`symbol`), position (`at`), and the byte range of its windows (`start`, `end`)."""

    symbol: np.ndarray
    at: np.ndarray
    start: np.ndarray
    end: np.ndarray


class ByteRanges(NamedTuple):
    start: np.ndarray
    end: np.ndarray


def find_anchors(
    buffer: bytes, text_ends: np.ndarray, window_size: int
) -> tuple[Anchors, ByteRanges]:
    """Return the anchors and short-period repeating ranges of concatenated texts ending at `text_ends`.

    A periodic range has an anchor in every period and consists of duplicate windows. Only its first periods keep their
    anchors, since every later window duplicates one of theirs. Each text must have at least `window_size` bytes.
    """
    kgram_size = (window_size + 1) // 2
    data = np.frombuffer(buffer, np.uint8)
    n_windows = len(buffer) - window_size + 1
    anchor_batches = []
    prev_minimizer = _NO_ANCHOR
    for first in range(0, n_windows, _WINDOW_BATCH_SIZE):
        minimizers = first + _find_minimizers(
            data[first : first + _WINDOW_BATCH_SIZE + window_size - 1],
            window_size,
            kgram_size,
        )
        for boundary in (
            text_ends[
                slice(
                    *np.searchsorted(
                        text_ends, [first, first + len(minimizers) + window_size]
                    )
                )
            ]
            - first
        ):
            minimizers[max(boundary - window_size + 1, 0) : boundary] = _NO_ANCHOR
        run_starts = np.flatnonzero(
            np.append(
                minimizers[0] != prev_minimizer, minimizers[1:] != minimizers[:-1]
            )
        )
        anchor_batches.append((minimizers[run_starts], first + run_starts))
        prev_minimizer = minimizers[-1]
    positions, start = map(np.concatenate, zip(*anchor_batches))
    end = np.append(start[1:], n_windows) + window_size - 1
    hashes = np.array(
        [
            xxhash.xxh3_64_intdigest(buffer[pos : pos + kgram_size]) >> 1
            for pos in positions.tolist()
        ]
    )

    keep_mask = positions != _NO_ANCHOR
    periodic_ranges = []
    same_as_next = (hashes[1:] == hashes[:-1]) & keep_mask[1:] & keep_mask[:-1]
    for first, last in (
        np.flatnonzero(np.diff(same_as_next, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    ):
        low = positions[first]
        high = positions[last] + kgram_size
        period = positions[first + 1] - positions[first]
        if (
            high - low >= window_size + period
            and buffer[low : high - period] == buffer[low + period : high]
        ):
            periodic_ranges.append((low, high))
            run = slice(first, last + 1)
            keep_mask[run] = (start[run] < low + period) | (end[run] > high)
    anchors = Anchors(
        hashes[keep_mask], positions[keep_mask], start[keep_mask], end[keep_mask]
    )
    return anchors, ByteRanges(*np.array(periodic_ranges, np.int64).reshape(-1, 2).T)


def _find_minimizers(data: np.ndarray, window_size: int, kgram_size: int) -> np.ndarray:
    """Return the position of each window's leftmost lowest-hash k-gram.

    Both the rolling hash and the sliding minimum are computed by repeatedly doubling their width.
    """
    hashes = data + np.uint32(1)
    for step in _doubling_steps(kgram_size):
        hashes = _mix_hashes(hashes[:-step]) + hashes[step:]
    sort_keys = _mix_hashes(hashes).astype(np.uint64) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(window_size - kgram_size + 1):
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
    return sort_keys.astype(np.uint32).astype(np.int64)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    product = hashes * _HASH_MULTIPLIER
    return product ^ (product >> np.uint32(15))


def _doubling_steps(width: int) -> list[int]:
    return [
        min(2**power, width - 2**power) for power in range((width - 1).bit_length())
    ]
