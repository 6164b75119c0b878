"""An incrementally maintained accumulation map of a whole store. Update cost scales with the data that changed."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when, zeroifnull

from fulmen.operators.gridding import Grid
from fulmen.sources.layouts import read_paths
from fulmen.sources.parts import publish_state, read_state
from fulmen.sources.store import (
    COMPRESSION,
    DataSetStore,
    data_set_name_column,
    scan_data_sets,
)
from fulmen.sources.tables import union_by_name
from fulmen.sources.workspace import materialize, generate_run_id, tidy_scope

log = logging.getLogger(__name__)

_CELL_KEY = ["iy", "ix"]
_CONTRIBUTIONS_SCHEMA = "data_set string, counted_in string, iy int, ix int, n_obs bigint, last_time_ns bigint"
_CELLS_SCHEMA = "iy int, ix int, n_obs bigint, n_files bigint, last_time_ns bigint, n_removed bigint, n_added bigint"


@dataclass(frozen=True)
class _MapState:
    """The latest update id and, per data set, the last processed save and the update that stores its contributions."""

    grid: list[float]
    update: str | None = None
    save_ids: dict[str, str] = field(default_factory=dict)
    counted_in: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class StoredMap:
    """Observation counts on `grid` for all data sets in `store`, persisted at `path`.

    Each data set's contributions (count and latest timestamp per cell) are stored alongside the map. An update
    subtracts the old contributions of changed data sets and adds their new ones. Each update writes to its own folder
    and is committed only once complete, so an interrupted update leaves the map unchanged.
    """

    store: DataSetStore
    path: str
    grid: Grid = Grid()

    def read(self) -> DataFrame:
        """Return `n_obs`, the number of contributing files (`n_files`) and `last_time_ns` for each cell.

        `n_removed` and `n_added` are the last update's deltas. Empty cells appear only if that update emptied them.
        """
        return self._cells(self._state())

    def update(self) -> list[str]:
        """Apply the saves since the last update and return the names of the changed data sets. No others are read."""
        state = self._state()
        manifest = self.store.manifest()
        save_ids = {name: data_set.save_id for name, data_set in manifest.items()}
        changed = sorted(
            {name for name, _ in save_ids.items() ^ state.save_ids.items()}
        )
        if not changed:
            return []

        update_id = generate_run_id()
        upserted = [name for name in changed if name in manifest]
        unchanged = {
            name: state.counted_in[name] for name in state.counted_in.keys() - changed
        }
        new_state = _MapState(
            state.grid,
            update_id,
            save_ids,
            unchanged | dict.fromkeys(upserted, update_id),
        )
        self._write(self._count(upserted, update_id), update_id, "shares")
        with tidy_scope(self.store.spark):
            cells = _apply_count_deltas(
                self._cells(state),
                self._shares(state, changed),
                self._shares(new_state, upserted),
            )
            cells = _resolve_latest_time(
                materialize(cells, "map-cells"), lambda: self._shares(state, unchanged)
            )
            self._write(cells, update_id, "cells")

        publish_state(self.store.spark, self.path, asdict(new_state))
        log.info("The map in %s follows %d changed data sets", self.path, len(changed))
        return changed

    def _state(self) -> _MapState:
        grid = [*self.grid.area, self.grid.resolution]
        state = _MapState(**read_state(self.store.spark, self.path) or {"grid": grid})
        if state.grid != grid:
            raise ValueError(f"The map in {self.path} was counted on another grid")
        return state

    def _count(self, names: list[str], update_id: str) -> DataFrame:
        """The shares of data sets, from their observations."""
        if not names:
            return read_paths(self.store.spark, [], _CONTRIBUTIONS_SCHEMA)
        scans = scan_data_sets(self.store.spark, list(map(self.store.path_of, names)))
        coords = [col(axis).cast("double") for axis in ("latitude", "longitude")]
        observations = union_by_name(
            scan.select(data_set_name_column().alias("data_set"), "time_ns", *coords)
            for scan in scans
        )
        by_cell = self.grid.place(observations).groupBy(
            "data_set", lit(update_id).alias("counted_in"), *_CELL_KEY
        )
        contributions = by_cell.agg(
            count("*").alias("n_obs"), F.max("time_ns").alias("last_time_ns")
        )
        return contributions.sortWithinPartitions("data_set")

    def _shares(self, state: _MapState, names: Iterable[str]) -> DataFrame:
        """Read the stored contributions of the named data sets, skipping any that are not in `state`."""
        update_ids = {
            name: state.counted_in[name] for name in names if name in state.counted_in
        }
        paths = sorted(
            {f"{self.path}/{update_id}/shares" for update_id in update_ids.values()}
        )
        contributions = read_paths(self.store.spark, paths, _CONTRIBUTIONS_SCHEMA)
        if not update_ids:
            return contributions
        current_versions = pa.table(
            {"data_set": list(update_ids), "counted_in": list(update_ids.values())}
        )
        pruned = contributions.filter(
            col("data_set").between(min(update_ids), max(update_ids))
        )
        return pruned.join(
            self.store.spark.createDataFrame(current_versions),
            current_versions.column_names,
            "left_semi",
        )

    def _cells(self, state: _MapState) -> DataFrame:
        return read_paths(
            self.store.spark,
            [f"{self.path}/{state.update}/cells"] if state.update else [],
            _CELLS_SCHEMA,
        )

    def _write(self, df: DataFrame, update_id: str, table_name: str) -> None:
        df.write.parquet(
            f"{self.path}/{update_id}/{table_name}", compression=COMPRESSION
        )


def _apply_count_deltas(
    cells: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Return each cell's updated totals and its latest timestamp in each of the three inputs."""
    sources = {"before": cells.filter("n_obs > 0"), "removed": removed, "added": added}
    combined = union_by_name(
        df.withColumn("part", lit(source)) for source, df in sources.items()
    ).fillna(1, "n_files")

    def value_from(source: str, name: str) -> Column:
        return when(col("part") == source, col(name))

    sign = when(col("part") == "removed", -1).otherwise(1)
    return combined.groupBy(_CELL_KEY).agg(
        *[F.sum(sign * col(name)).alias(name) for name in ("n_obs", "n_files")],
        *[
            zeroifnull(F.sum(value_from(source, "n_obs"))).alias(f"n_{source}")
            for source in ("removed", "added")
        ],
        *[
            F.max(value_from(source, "last_time_ns")).alias(f"last_{source}")
            for source in sources
        ],
    )


def _resolve_latest_time(
    cells: DataFrame, load_unchanged_contributions: Callable[[], DataFrame]
) -> DataFrame:
    """Resolve each cell's latest timestamp. Max is not invertible, so a removed max is recomputed from unchanged contributions."""
    max_removed = col("last_removed") == col("last_before")
    max_superseded = (col("last_added") >= col("last_before")).eqNullSafe(True)
    cells_to_recompute = cells.filter(
        max_removed & ~max_superseded & (col("n_obs") > col("n_added"))
    )
    last_unchanged = lit(None)
    if not cells_to_recompute.isEmpty():
        unchanged_times = (
            load_unchanged_contributions()
            .groupBy(_CELL_KEY)
            .agg(F.max("last_time_ns").alias("last_other"))
        )
        cells = cells.join(unchanged_times, _CELL_KEY, "left")
        last_unchanged = col("last_other")
    latest = greatest(
        "last_added", when(max_removed, last_unchanged).otherwise(col("last_before"))
    )
    return cells.select(
        *_CELL_KEY,
        "n_obs",
        "n_files",
        latest.alias("last_time_ns"),
        "n_removed",
        "n_added",
    )
