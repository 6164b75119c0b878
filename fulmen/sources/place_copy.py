"""A spatially clustered, incrementally updated copy of a store that reduces the data scanned by bounding box queries.

The copy consists of segments, each a `PlaceStore` holding a snapshot of some data sets as of specific saves. A read
compares those save IDs with the store's manifest, skips stale data sets, and falls back to the source store for
anything missing from the copy. An outdated copy therefore slows reads down but never changes their results.
"""

import logging
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fulmen.functions.geo import Box
from fulmen.sources.layouts import union_lossless
from fulmen.sources.parts import select_parts_to_compact, publish_state, read_state
from fulmen.sources.place_store import BoxRead, PlaceStore
from fulmen.sources.store import (
    ManifestEntry,
    DataSetStore,
    load_data_sets,
    load_with_names,
    create_empty_df,
)
from fulmen.sources.workspace import exists, glob_paths

log = logging.getLogger(__name__)

_COPY_FOLDER = "_by_place"
_DATA_SET_COLUMN = "_data_set"


@dataclass(frozen=True)
class _Segment:
    """Segment metadata: `copied` maps each data set to its save ID and row count; `current` lists up-to-date ones."""

    copied: dict[str, tuple[str | None, int]]
    current: set[str]

    @property
    def n_current(self) -> int:
        return sum(self.copied[name][1] for name in self.current)

    @property
    def is_mostly_outdated(self) -> bool:
        return not self.current or 2 * self.n_current < sum(
            n_rows for _, n_rows in self.copied.values()
        )

    def current_among(self, df: DataFrame) -> DataFrame:
        return df.filter(~col(_DATA_SET_COLUMN).isin(self.copied.keys() - self.current))


@dataclass(frozen=True)
class PlaceCopy:
    """A spatial copy kept in the folder of `store`. An empty store reads as an empty DataFrame with schema `layout`."""

    store: DataSetStore
    layout: str = "time_ns bigint, latitude double, longitude double"

    @property
    def path(self) -> str:
        return f"{self.store.path}/{_COPY_FOLDER}"

    def update(self) -> list[str]:
        """Copy the data sets saved since the last update and return their names. No other source data set is read.

        They are written to a new segment, and smaller or mostly outdated segments are compacted into it. Data sets
        without a save ID are skipped because changes to them cannot be detected.
        """
        spark = self.store.spark
        manifest = self.store.manifest()
        segments = self._segments(manifest)
        to_copy = [
            name
            for name in _find_uncopied_data_sets(segments, manifest)
            if manifest[name].save_id
        ]
        to_compact = {
            name: segments.pop(name)
            for name in list(segments)
            if segments[name].is_mostly_outdated
        }
        if not (to_copy or to_compact):
            return []

        dfs = (
            [
                load_with_names(
                    spark, list(map(self.store.path_of, to_copy)), _DATA_SET_COLUMN
                )
            ]
            if to_copy
            else []
        )
        row_counts = dict.fromkeys(to_copy, 0) | dict(
            dfs[0].groupBy(_DATA_SET_COLUMN).count().collect() if to_copy else ()
        )
        n_rows = sum(row_counts.values()) + sum(
            segment.n_current for segment in to_compact.values()
        )
        for name in select_parts_to_compact(
            {name: segment.n_current for name, segment in segments.items()}, n_rows
        ):
            to_compact[name] = segments.pop(name)
        for name, segment in to_compact.items():
            row_counts |= {
                data_set: segment.copied[data_set][1] for data_set in segment.current
            }
            dfs += (
                [segment.current_among(self._open(name).read())]
                if segment.current
                else []
            )

        state = {name: segment.copied for name, segment in segments.items()}
        if dfs:
            new_segment = PlaceStore.write(
                union_lossless(dfs), self.path
            ).path.removeprefix(f"{self.path}/")
            # A data set overwritten during the update may have been copied in either version, so omit its save ID.
            save_ids = {
                name: entry.save_id
                for name, entry in self.store.manifest().items()
                if entry == manifest.get(name)
            }
            state[new_segment] = {
                name: (save_ids.get(name), count) for name, count in row_counts.items()
            }
        publish_state(spark, self.path, state)
        log.info(
            "Copied %d data sets to %s, which has %d segments",
            len(to_copy),
            self.path,
            len(state),
        )
        return to_copy

    def read_box(self, box: Box) -> BoxRead:
        """Return exactly the store's current rows that satisfy `box.holds()`. Scan metrics cover only the copy."""
        spark = self.store.spark
        manifest = self.store.manifest()
        segments = {
            name: segment
            for name, segment in self._segments(manifest).items()
            if segment.current
        }
        scans = {name: self._open(name).read_box(box) for name in segments}
        dfs = [
            segments[name].current_among(scan.rows).drop(_DATA_SET_COLUMN)
            for name, scan in scans.items()
        ]
        if uncopied := _find_uncopied_data_sets(segments, manifest):
            log.info(
                "%d data sets are not in %s, and are read whole",
                len(uncopied),
                self.path,
            )
            dfs.append(
                load_data_sets(spark, list(map(self.store.path_of, uncopied))).filter(
                    box.holds()
                )
            )
        metrics = (
            sum(getattr(scan, metric) for scan in scans.values())
            for metric in BoxRead._fields[1:]
        )
        return BoxRead(
            union_lossless(dfs or [create_empty_df(spark, self.layout)]), *metrics
        )

    def segments(self) -> list[str]:
        """Return the paths of the active segments. Any other segment has been compacted and is never read again."""
        return [
            f"{self.path}/{name}" for name in read_state(self.store.spark, self.path)
        ]

    def _segments(self, manifest: dict[str, ManifestEntry]) -> dict[str, _Segment]:
        live_saves = {(name, entry.save_id) for name, entry in manifest.items()}
        return {
            segment: _Segment(
                copied,
                {
                    name
                    for name, (save_id, _) in copied.items()
                    if (name, save_id) in live_saves
                },
            )
            for segment, copied in read_state(self.store.spark, self.path).items()
        }

    def _open(self, segment: str) -> PlaceStore:
        return PlaceStore.at(self.store.spark, f"{self.path}/{segment}")


def _find_uncopied_data_sets(
    segments: dict[str, _Segment], manifest: dict[str, ManifestEntry]
) -> list[str]:
    return sorted(
        set(manifest).difference(*[segment.current for segment in segments.values()])
    )


def load_box(spark: SparkSession, paths: Sequence[str], box: Box) -> DataFrame:
    """Load the rows within a bounding box from data sets or whole stores, using a store's `PlaceCopy` if present."""
    paths = [str(path).rstrip("/") for path in paths]
    stores_with_copy = sorted(
        {
            path
            for path in paths
            if glob_paths(spark, f"{path}/{_COPY_FOLDER}/states")
            and exists(spark, path)
        }
    )
    dfs = [
        PlaceCopy(DataSetStore.at(spark, path)).read_box(box).rows
        for path in stores_with_copy
    ]
    if other_paths := [
        path
        for path in paths
        if path not in stores_with_copy
        and posixpath.dirname(path) not in stores_with_copy
    ]:
        dfs.append(load_data_sets(spark, other_paths).filter(box.holds()))
    return union_lossless(dfs)
