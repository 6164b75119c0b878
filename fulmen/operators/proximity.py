"""Spatiotemporal proximity operators: neighbour pairs, single-linkage clustering and DBSCAN.

In a storm, a large share of all rows can be neighbours of each other, so clustering never enumerates all row
pairs. Instead, rows are aggregated into grid cells small enough that all rows in a cell are neighbours, and the
cells are linked. See Gan and Tao, "DBSCAN Revisited" (2015), for the approach.

Most clusters are short-lived and are labelled within their partition after sorting by time (see `short_chains`).
Only the boundary points of the remaining clusters are linked with joins.
"""

import itertools
import math
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from fulmen.functions import extents
from fulmen.functions.extents import AXES, point_to_extent, distance
from fulmen.functions.geo import chord_to_arc_km, to_cartesian, arc_to_chord_km
from fulmen.operators.components import connected_components, label_nodes
from fulmen.operators.short_chains import label_short_chains
from fulmen.operators.skew import HotKeys, salted_join
from fulmen.sources.store import repartition_by_range
from fulmen.sources.workspace import materialize

# Two cells are compared row by row only if one has at most this many rows; otherwise both are subdivided first.
SMALL_CELL_MAX_ROWS = 256
# A row in a pair join can have many matches, so hot blocks are salted at a lower threshold than in a plain join.
PAIRING_ROWS_PER_SPLIT = 2_000
# Number of consecutive rows that a task searches for complete clusters at a time.
ROWS_PER_SEGMENT = 100_000

_POINT_FIELDS = ("t", *AXES)
# Neighbour joins are keyed on blocks of 2**4 cells along each axis.
_BLOCK_DEPTH = -4


@dataclass(frozen=True)
class Neighbourhood:
    """Two observations are neighbours if at most `km` (great-circle) and at most `ns` apart."""

    km: float
    ns: int

    def links(self, a: str, b: str) -> Column:
        return expr(self._linked(a, b))

    def links_any(self, points: str, b: str) -> Column:
        return expr(f"exists({points}, point -> {self._linked('point', b)})")

    def may_link(self, a: str, b: str) -> Column:
        """Return a predicate that is false if no point in extent `a` can be a neighbour of a point in extent `b`."""
        time_condition = f"{extents.axis_gap(a, b, 't')} <= {self.ns}"
        return expr(
            f"{time_condition} AND {extents.min_distance(a, b)} <= {arc_to_chord_km(self.km)}D"
        )

    def cell(self, point: str, depth: int = 0) -> Column:
        """Return a point's grid cell, with the cell size halved `depth` times along every axis."""
        return expr(
            extents.struct_sql(
                {
                    field: self._index(f"{point}.{field}", field, depth)
                    for field in _POINT_FIELDS
                }
            )
        )

    def own_block(self, point: str) -> Column:
        """Return the key of the block containing a point and its whole cell. Hash collisions only add candidates."""
        return xxhash64(
            *[
                expr(self._index(f"{point}.{field}", field, _BLOCK_DEPTH))
                for field in _POINT_FIELDS
            ]
        )

    def in_nearby_blocks(self, rows: DataFrame, extent: str) -> DataFrame:
        """Replicate each row to every `block` that could contain a neighbour of its extent."""
        for field in _POINT_FIELDS:
            margin = self.ns if field == "t" else f"{self.km}D"
            first, last = (
                self._index(
                    f"coalesce({sql_func}({bound}, {margin}), {bound})",
                    field,
                    _BLOCK_DEPTH,
                )
                for sql_func, bound in (
                    ("try_subtract", f"{extent}.low.{field}"),
                    ("try_add", f"{extent}.high.{field}"),
                )
            )
            # A block is wider than a cell plus both margins, so there are at most two blocks per axis.
            blocks_sql = (
                f"explode(IF({first} = {last}, array({first}), array({first}, {last})))"
            )
            rows = rows.withColumn(f"_block_{field}", expr(blocks_sql))
        block_columns = [f"_block_{field}" for field in _POINT_FIELDS]
        return rows.withColumn("block", xxhash64(*block_columns)).drop(*block_columns)

    def _linked(self, a: str, b: str) -> str:
        return f"abs({a}.t - {b}.t) <= {self.ns} AND {distance(a, b)} <= {arc_to_chord_km(self.km)}D"

    def _index(self, value: str, field: str, depth: int) -> str:
        if field == "t":
            return (
                f"shiftright({value}, {max((self.ns + 1).bit_length() - 1 - depth, 0)})"
            )
        side = arc_to_chord_km(self.km) / math.sqrt(len(AXES)) * (1 - 1e-9)
        return f"floor({value} / {math.ldexp(side, -depth)}D)"


def to_sites(observations: DataFrame) -> DataFrame:
    """Replace `time_ns`, `latitude` and `longitude` with the struct `at` (time and Cartesian coordinates)."""
    coordinates = [value.alias(axis) for axis, value in to_cartesian().items()]
    with_point = observations.withColumn(
        "at", struct(col("time_ns").alias("t"), *coordinates)
    )
    return with_point.drop("time_ns", "latitude", "longitude")


def find_cross_side_pairs(
    observations: DataFrame, id_column: str, side: str, reach: Neighbourhood
) -> DataFrame:
    """Return neighbour pairs with different `side` values, as structs `a` (the lower value) and `b`.

    Also returns `dt_ns` and `distance_km`. Rows on the same side are never joined, however many are co-located.
    """
    sites = to_sites(observations)
    right = sites.select(
        reach.own_block("at").alias("block"), side, struct("*").alias("b")
    )
    block_counts = materialize(
        right.groupBy("block", side).agg(count("*").alias("n")), "occupied-blocks"
    )
    left = (
        reach.in_nearby_blocks(
            sites.select(struct("*").alias("a")), point_to_extent("a.at")
        )
        .join(block_counts.drop("n"), "block")
        .filter(col("a")[side] < col(side))
    )
    hot_keys = HotKeys.among(block_counts, ["block", side], PAIRING_ROWS_PER_SPLIT)
    return (
        hot_keys.join(right, left, f"b.{id_column}")
        .filter(reach.links("a.at", "b.at"))
        .selectExpr("a", "b", "b.at.t - a.at.t AS dt_ns")
        .withColumn("distance_km", chord_to_arc_km(expr(distance("a.at", "b.at"))))
    )


def single_linkage_clusters(
    observations: DataFrame,
    id_column: str,
    reach: Neighbourhood,
    small_cell_max_rows: int = SMALL_CELL_MAX_ROWS,
    stretch_rows: int = ROWS_PER_SEGMENT,
) -> DataFrame:
    """Add a `label` to each observation: the lowest ID in its single-linkage cluster."""
    sorted_observations = repartition_by_range(
        observations, "time_ns"
    ).sortWithinPartitions("time_ns")
    sites = to_sites(sorted_observations).withColumnRenamed(id_column, "node")
    return _label_linked_sites(
        sites, reach, small_cell_max_rows, stretch_rows
    ).withColumnRenamed("node", id_column)


def dbscan_clusters(
    observations: DataFrame,
    id_column: str,
    reach: Neighbourhood,
    min_neighbours: int,
    small_cell_max_rows: int = SMALL_CELL_MAX_ROWS,
) -> DataFrame:
    """Run exact DBSCAN and return each ID with its `kind` ('core', 'border' or 'noise') and cluster `label`.

    A core point has at least `min_neighbours` neighbours, including itself. A cluster's label is its lowest core
    point ID, and a border point takes the lowest label among its neighbouring core points.
    """
    sites = _materialize_sites(observations, id_column, reach).select(
        "node", "at", "cell"
    )
    cell_counts = materialize(
        sites.groupBy("cell").agg(count("*").alias("n")), "cell-sizes"
    )

    # All rows in a dense cell are core points, so neighbours are only counted for the few rows in each sparse cell.
    # Each row has a fixed number of surrounding cells, which keeps this step linear in the row count.
    sparse_cells = cell_counts.filter(col("n") < min_neighbours).select("cell")
    sparse_sites = HotKeys.among(cell_counts, ["cell"]).join(
        sites, sparse_cells, "node", "left_semi"
    )
    neighbour_counts = (
        _join_neighbours(sparse_sites.drop("cell"), sites.drop("cell"), reach)
        .groupBy("a.node", "a.at")
        .count()
    )
    non_cores = materialize(
        neighbour_counts.filter(col("count") < min_neighbours).drop("count"), "loose"
    )

    cores = sites.drop("cell").join(non_cores.select("node"), "node", "left_anti")
    cores = (
        repartition_by_range(cores, "at.t")
        .sortWithinPartitions("at.t")
        .withColumn("point", col("at"))
    )
    core_clusters = _label_linked_sites(
        cores, reach, small_cell_max_rows, ROWS_PER_SEGMENT
    )
    labelled_cores = materialize(
        core_clusters.withColumnRenamed("point", "at"), "labelled-cores"
    )
    border_labels = (
        _join_neighbours(non_cores, labelled_cores, reach)
        .groupBy("a.node")
        .agg(F.min("b.label").alias("label"))
    )
    border_and_noise = non_cores.join(border_labels, "node", "left").withColumn(
        "kind", expr("IF(label IS NULL, 'noise', 'border')")
    )
    clustered = labelled_cores.withColumn("kind", lit("core")).unionByName(
        border_and_noise
    )
    return clustered.select(col("node").alias(id_column), "kind", "label")


def _label_linked_sites(
    sites: DataFrame, reach: Neighbourhood, small_cell_max_rows: int, stretch_rows: int
) -> DataFrame:
    """Replace each site's `at` with its cluster `label`. The input must be range-partitioned and sorted by time."""
    label_partition = partial(
        label_short_chains,
        chord=arc_to_chord_km(reach.km),
        ns=reach.ns,
        stretch_rows=stretch_rows,
    )
    output_schema = (
        sites.schema.toNullable()
        .add("label", "long")
        .add("_is_end", "boolean")
        .add("_is_open", "boolean")
    )
    locally_labelled = sites.withColumn("cell", reach.cell("at")).mapInArrow(
        label_partition, output_schema
    )
    locally_labelled = materialize(
        locally_labelled.withColumn("at", when(col("_is_end"), col("at"))),
        "short-chains",
    )

    boundary_sites = locally_labelled.filter("_is_end").select(
        "node", "at", reach.cell("at").alias("cell"), col("label").alias("piece")
    )
    edges = (
        _Cells.of(materialize(boundary_sites, "sites"), reach)
        .label_sites(small_cell_max_rows)
        .selectExpr("piece AS a", "label AS b")
    )
    label_mapping = connected_components(edges.distinct()).toDF("label", "_joined")
    closed_clusters, open_clusters = (
        locally_labelled.filter(condition).drop("at", "_is_end", "_is_open")
        for condition in ("NOT _is_open", "_is_open")
    )
    open_clusters = salted_join(open_clusters, label_mapping, ["label"], "node", "left")
    return closed_clusters.unionByName(
        open_clusters.withColumn("label", coalesce("_joined", "label")).drop("_joined")
    )


def _materialize_sites(
    observations: DataFrame, id_column: str, reach: Neighbourhood
) -> DataFrame:
    sites = to_sites(observations).withColumnRenamed(id_column, "node")
    return materialize(sites.withColumn("cell", reach.cell("at")), "sites")


def _with_block_keys(
    left: DataFrame, right: DataFrame, extent: str, reach: Neighbourhood
) -> tuple[DataFrame, DataFrame]:
    """Wrap rows in structs `a` and `b`, with a `block` join key that matches when `b`'s point is near `a`'s extent."""
    keyed_left = reach.in_nearby_blocks(left.select(struct("*").alias("a")), extent)
    return keyed_left, right.select(
        reach.own_block("at").alias("block"), struct("*").alias("b")
    )


def _join_nearby_cells(
    cells: DataFrame, extent: str, reach: Neighbourhood
) -> DataFrame:
    """Self-join nearby cells as `a` and `b`. The number of cells per block is bounded, and hot blocks are salted."""
    keyed_left, keyed_right = _with_block_keys(cells, cells, extent, reach)
    return HotKeys.of(keyed_right, ["block"], PAIRING_ROWS_PER_SPLIT).join(
        keyed_right, keyed_left, "b.at"
    )


def _join_neighbours(
    sparse_sites: DataFrame, sites: DataFrame, reach: Neighbourhood
) -> DataFrame:
    """Join each site `a` from a sparse cell to every neighbouring site `b`."""
    keyed_left, keyed_right = _with_block_keys(
        sparse_sites, sites, point_to_extent("a.at"), reach
    )
    return salted_join(keyed_right, keyed_left, ["block"], "b.node").filter(
        reach.links("a.at", "b.at")
    )


@dataclass(frozen=True)
class _Cells:
    """Sites and their per-`cell` summaries: row count `n`, `extent`, and the lowest `node` with its point."""

    sites: DataFrame
    summaries: DataFrame
    crowded: HotKeys
    reach: Neighbourhood

    @classmethod
    def of(cls, sites: DataFrame, reach: Neighbourhood, *extra_keys: str) -> "_Cells":
        summaries = sites.groupBy("cell", *extra_keys).agg(
            count("*").alias("n"),
            F.min("node").alias("node"),
            expr(extents.representative_point_agg("at", "node", _POINT_FIELDS)).alias(
                "at"
            ),
            expr(extents.extent_agg("at", _POINT_FIELDS)).alias("extent"),
        )
        summaries = materialize(summaries, "cells")
        return cls(sites, summaries, HotKeys.among(summaries, ["cell"]), reach)

    def label_sites(self, small_cell_max_rows: int) -> DataFrame:
        """Add the cluster `label` to each site.

        One representative row per cell is enough to connect nearly all cells in a dense region. Only nearby cells
        that remain in different clusters are then compared in full.
        """
        representative_pairs = _join_nearby_cells(
            self.summaries.select("node", "at"), point_to_extent("a.at"), self.reach
        )
        linked_pairs = representative_pairs.filter("a.node < b.node").filter(
            self.reach.links("a.at", "b.at")
        )
        edges = linked_pairs.selectExpr("a.at.t", "a.node AS a", "b.node AS b")
        labelled_cells = materialize(
            label_nodes(self.summaries, edges, along=["t"]).drop("node"),
            "chained-cells",
        )
        candidate_pairs = _join_nearby_cells(
            labelled_cells, "a.extent", self.reach
        ).filter("a.label < b.label")
        label_mapping = connected_components(
            self._verified_links(candidate_pairs, small_cell_max_rows)
        ).toDF("label", "joined")
        cell_labels = salted_join(
            labelled_cells.select("cell", "label"),
            label_mapping,
            ["label"],
            "cell",
            "left",
        )
        return self._join(
            cell_labels.selectExpr("cell", "coalesce(joined, label) AS label")
        )

    def _join(self, per_cell_df: DataFrame, how: str = "inner") -> DataFrame:
        return self.crowded.join(self.sites, per_cell_df, "node", how)

    def _verified_links(self, pairs: DataFrame, small_cell_max_rows: int) -> DataFrame:
        """Return the labels `a` and `b` of cell pairs connected by at least one pair of neighbouring rows."""
        cells, edge_dfs = self, []
        pairs = pairs.selectExpr(
            "struct(a.label AS a, b.label AS b) AS labels", "a", "b"
        )
        both_large = least("a.n", "b.n") > small_cell_max_rows
        for depth in itertools.count(1):
            pairs = materialize(
                pairs.filter(self.reach.may_link("a.extent", "b.extent")), "cell-pairs"
            )
            edge_dfs.append(cells._links_by_rows(pairs.filter(~both_large)))
            if pairs.filter(both_large).isEmpty():
                break
            confirmed_edges = (
                pairs.filter(self.reach.links("a.at", "b.at"))
                .select("labels")
                .distinct()
            )
            edge_dfs.append(confirmed_edges)
            cells, pairs = cells._halved(
                pairs.filter(both_large).join(confirmed_edges, "labels", "left_anti"),
                depth,
            )
        return reduce(DataFrame.unionByName, edge_dfs).select("labels.*").distinct()

    def _halved(self, pairs: DataFrame, depth: int) -> tuple["_Cells", DataFrame]:
        """Subdivide the paired cells and return the child cells and their candidate pairs."""
        child_pairs = pairs.selectExpr(
            "labels", "a.cell AS parent_a", "b.cell AS parent_b"
        )
        parent_cells = child_pairs.selectExpr(
            "explode(array(parent_a, parent_b)) AS cell"
        ).distinct()
        child_columns = {"parent": col("cell"), "cell": self.reach.cell("at", depth)}
        sites = materialize(
            self._join(parent_cells, "left_semi").withColumns(child_columns), "sites"
        )
        cells = _Cells.of(sites, self.reach, "parent")
        for side in "ab":
            children = cells.summaries.selectExpr(
                f"parent AS parent_{side}", f"struct(*) AS {side}"
            )
            child_pairs = child_pairs.join(children, f"parent_{side}")
        return cells, child_pairs.select("labels", "a", "b")

    def _links_by_rows(self, pairs: DataFrame) -> DataFrame:
        """Return the `labels` of linked pairs, found by joining the smaller cell's points to the other cell's rows."""
        oriented_pairs = pairs.selectExpr(
            "labels",
            "IF(a.n <= b.n, a, b).cell AS cell",
            "IF(a.n <= b.n, b, a) AS other",
        )
        probes = (
            self._join(oriented_pairs)
            .filter(self.reach.may_link(point_to_extent("at"), "other.extent"))
            .groupBy("labels", col("cell").alias("small"), "other.cell")
            .agg(collect_list("at").alias("probes"))
        )
        return (
            self._join(probes)
            .filter(self.reach.links_any("probes", "at"))
            .select("labels")
        )
