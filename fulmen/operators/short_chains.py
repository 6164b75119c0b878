"""Task-local labelling of the connected components (chains) contained in one segment of time-ordered sites."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fulmen.operators.components import find_local_components

# Row comparison budget per segment. Rows in cell pairs that exceed it are marked as boundary sites.
_MAX_COMPARISONS = 1_000_000
# Packs three spatial indices into a single key. Collisions only add candidate pairs.
_CELL_KEY_STRIDES = np.array([2**42, 2**21, 1])


def label_short_chains(
    batches: Iterator[pa.RecordBatch], chord: float, ns: int, stretch_rows: int
) -> Iterator[pa.RecordBatch]:
    """Replace each site's `cell` with its segment-local component `label` and the flags `_is_end` and `_is_open`.

    `_is_end` marks boundary sites, which may have further neighbours. `_is_open` marks components that contain a
    boundary site; all other components are complete.
    """
    for sites in _iter_segments(batches, stretch_rows):
        (times, *coords), cells = (
            [field.to_numpy() for field in sites[name].flatten()]
            for name in ("at", "cell")
        )
        component_ids = np.arange(len(sites))
        is_boundary = np.full(len(sites), True)
        if np.isfinite([times, *coords]).all():
            component_ids, is_boundary = _find_local_chains(
                times, np.array(coords), np.array(cells), chord, ns
            )
        node_order = pc.sort_indices(sites["node"]).to_numpy()
        unique_ids, min_node_idx = np.unique(
            component_ids[node_order], return_index=True
        )
        labels = sites["node"].take(
            node_order[min_node_idx][np.searchsorted(unique_ids, component_ids)]
        )
        labelled = (
            sites.drop_columns("cell")
            .append_column("label", labels)
            .append_column("_is_end", [is_boundary])
        )
        yield from labelled.append_column(
            "_is_open", [np.isin(component_ids, component_ids[is_boundary])]
        ).to_batches()


def _iter_segments(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= n_rows:
            table = pa.Table.from_batches(buffer)
            yield table[:n_rows]
            buffer = table[n_rows:].to_batches()
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _find_local_chains(
    times: np.ndarray, coords: np.ndarray, cells: np.ndarray, chord: float, ns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's component id and whether it is a boundary site."""
    # For each row, the index of the first row past its time window.
    window_end = np.searchsorted(times, np.minimum(times, 2**63 - 1 - ns) + ns, "right")
    order = np.lexsort(cells)
    cell_starts = np.flatnonzero(np.r_[True, np.diff(cells[:, order]).any(axis=0)])
    cell_sizes = np.diff(cell_starts, append=len(order))
    first_row = order[cell_starts]
    last_row = order[cell_starts + cell_sizes - 1]

    def is_within_distance(deltas: np.ndarray) -> np.ndarray:
        return np.sqrt(sum(deltas**2)) <= chord

    def merge_components(
        component_ids: np.ndarray, i: np.ndarray, j: np.ndarray
    ) -> np.ndarray:
        is_edge = (
            (j < window_end[i])
            & (i < window_end[j])
            & is_within_distance(coords[:, i] - coords[:, j])
        )
        old_ids, new_ids = find_local_components(
            component_ids[i[is_edge]], component_ids[j[is_edge]]
        )
        id_map = np.arange(len(component_ids))
        id_map[old_ids] = new_ids
        return id_map[component_ids]

    component_ids = np.empty_like(order)
    component_ids[order] = np.repeat(first_row, cell_sizes)
    bbox_min, bbox_max = (
        ufunc.reduceat(coords[:, order], cell_starts, axis=1)
        for ufunc in (np.minimum, np.maximum)
    )
    unresolved_pairs = np.empty((2, 0), int)
    for a, b in _iter_nearby_cell_pairs(
        cells[1:, first_row], first_row, window_end[last_row]
    ):
        is_candidate = is_within_distance(
            np.maximum(
                bbox_min[:, a] - bbox_max[:, b], bbox_min[:, b] - bbox_max[:, a]
            ).clip(min=0)
        )
        a, b = a[is_candidate], b[is_candidate]
        component_ids = merge_components(component_ids, first_row[a], first_row[b])
        unresolved_pairs = np.hstack([unresolved_pairs, [a, b]])
        unresolved_pairs = unresolved_pairs[
            :, np.not_equal(*component_ids[first_row[unresolved_pairs]])
        ]

    a, b = unresolved_pairs[:, np.argsort(cell_sizes[unresolved_pairs].prod(axis=0))]
    n_comparisons = cell_sizes[a] * cell_sizes[b]
    within_budget = np.cumsum(n_comparisons) <= _MAX_COMPARISONS
    pair_idx, offset = _expand_counts(n_comparisons[within_budget])
    offset_a, offset_b = np.divmod(offset, cell_sizes[b[pair_idx]])
    component_ids = merge_components(
        component_ids,
        order[cell_starts[a[pair_idx]] + offset_a],
        order[cell_starts[b[pair_idx]] + offset_b],
    )

    is_boundary = window_end == len(times)
    is_boundary[: window_end[0]] = True
    is_boundary[order] |= np.repeat(
        np.isin(np.arange(len(cell_sizes)), [a[~within_budget], b[~within_budget]]),
        cell_sizes,
    )
    return component_ids, is_boundary


def _iter_nearby_cell_pairs(
    indices: np.ndarray, first_row: np.ndarray, window_end: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate cell pairs (a, b), one direction at a time, where `first_row[a] < first_row[b] < window_end[a]`.

    Neighbours are at most two cells apart along each axis, so they fall in the same or adjacent two-cell blocks.
    """
    block_keys, block_idx = np.unique(
        _CELL_KEY_STRIDES @ (indices >> 1), return_inverse=True
    )
    order = np.lexsort([first_row, block_idx])
    sort_keys = (block_idx[order] << 32) + first_row[order]
    for direction in itertools.product((-1, 0, 1), repeat=3):
        neighbour_keys = block_keys + _CELL_KEY_STRIDES @ direction
        neighbour_idx = np.searchsorted(block_keys, neighbour_keys).clip(
            max=len(block_keys) - 1
        )
        a = order[(block_keys[neighbour_idx] == neighbour_keys)[block_idx[order]]]
        start, end = (
            np.searchsorted(sort_keys, (neighbour_idx[block_idx[a]] << 32) + row)
            for row in (first_row[a] + 1, window_end[a])
        )
        pair_idx, offset = _expand_counts(end - start)
        yield a[pair_idx], order[start[pair_idx] + offset]


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index `i` repeated `counts[i]` times, along with the offsets 0 to `counts[i] - 1`."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]
