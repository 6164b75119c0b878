"""Spatiotemporal analysis of flashes and storms: deduplication, clustering, extents and tracking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    expr,
    isnotnull,
    struct,
    try_subtract,
)

from fulmen.functions.extents import extent_agg, max_distance, longest_side
from fulmen.functions.geo import GLOBAL_BBOX, chord_to_arc_km, grid_cell_columns
from fulmen.functions.numbers import floor_div
from fulmen.functions.times import slot_start, utc_date
from fulmen.operators.components import label_nodes, label_adjacent_cells
from fulmen.operators.diameter import compute_diameters
from fulmen.operators.ordering import first_per_key, last_per_key, top_n_per_group
from fulmen.operators.proximity import Neighbourhood, to_sites, single_linkage_clusters
from fulmen.operators.skew import HotKeys
from fulmen.sources.schemas import DELIVERY_ORDER
from fulmen.sources.workspace import materialize


def deduplicate_flashes(flashes: DataFrame) -> DataFrame:
    """One located row per `flash_id` of saved flashes, whose files overlap: its earliest version."""
    sort_columns = ["time_ns", "latitude", "longitude"]
    return first_per_key(
        flashes.filter(GLOBAL_BBOX.holds()).select("flash_id", *sort_columns),
        ["flash_id"],
        sort_columns,
    )


def get_latest_groups(groups: DataFrame) -> DataFrame:
    """Return the latest delivery of each raw group, dropping it if it lacks a timestamp or valid coordinates."""
    deliveries = groups.select(
        "group_id",
        "flash_id",
        col("group_time").alias("time_ns"),
        "latitude",
        "longitude",
        *DELIVERY_ORDER
    )
    latest = last_per_key(deliveries, ["group_id"], DELIVERY_ORDER).drop(
        *DELIVERY_ORDER
    )
    return latest.filter(GLOBAL_BBOX.holds() & isnotnull("time_ns"))


def recluster_groups(groups: DataFrame, neighbourhood: Neighbourhood) -> DataFrame:
    """Cluster the latest groups into flashes by single linkage, and count the distinct delivered flashes per cluster."""
    labelled = materialize(
        single_linkage_clusters(groups, "group_id", neighbourhood), "clustered-groups"
    )
    clusters = materialize(
        labelled.groupBy("label").agg(
            count("*").alias("n"), count_distinct("flash_id").alias("n_delivered")
        ),
        "clusters",
    )
    return (
        HotKeys.among(clusters, ["label"])
        .join(labelled, clusters, "group_id")
        .select(
            "group_id",
            col("label").alias("cluster_label"),
            col("n").alias("cluster_size"),
            "n_delivered",
        )
    )


def find_widest_flashes(groups: DataFrame, top_n: int) -> DataFrame:
    """Return each day's `top_n` flashes by diameter, the greatest distance between two of a flash's latest groups.

    Bounding boxes prune nearly all flashes; exact diameters are computed only for the remaining candidates.
    """
    points = materialize(to_sites(groups.filter(isnotnull("flash_id"))), "group-points")
    summaries = points.groupBy("flash_id").agg(
        count("*").alias("n"),
        expr(extent_agg("at")).alias("extent"),
        utc_date("min(at.t)").alias("obs_date"),
        try_subtract(F.max("at.t"), F.min("at.t")).alias("duration_ns"),
    )
    flashes = materialize(summaries, "flash-extents")

    def to_metres(chord_sql: str) -> Column:
        return F.round(chord_to_arc_km(expr(chord_sql)) * 1000).cast("long")

    def sort_key(chord_sql: str) -> Column:
        return struct((-to_metres(chord_sql)).alias("narrowness"), "flash_id")

    # Each day's top N by diameter lower bound set the threshold that a candidate's upper bound must reach.
    lower_bounds = flashes.select(
        "obs_date", sort_key(longest_side("extent")).alias("standing")
    )
    thresholds = top_n_per_group(
        lower_bounds, ["obs_date"], ["standing"], top_n
    ).groupBy("obs_date")
    thresholds = thresholds.agg(F.max("standing").alias("bar"))
    # Safe to broadcast: one row per date, and nanosecond timestamps span fewer than 214,000 dates.
    candidates = flashes.join(broadcast(thresholds), "obs_date")
    candidates = candidates.filter(
        sort_key(max_distance("extent", "extent")) <= col("bar")
    )
    candidates = materialize(candidates.drop("bar"), "contenders")

    with_diameter = candidates.join(
        compute_diameters(points, candidates, "flash_id", "group_id"), "flash_id"
    )
    with_diameter = with_diameter.withColumn("extent_m", to_metres("diameter_km"))
    return top_n_per_group(
        with_diameter, ["obs_date"], [desc("extent_m"), "flash_id"], top_n
    ).select(
        "obs_date",
        "place",
        "flash_id",
        "extent_m",
        col("n").alias("n_groups"),
        "duration_ns",
    )


def track_areas(flashes: DataFrame, slot_ns: int, cell_degrees: float) -> DataFrame:
    """Find connected areas of active cells per time slot, and link them into tracks where consecutive slots share a cell."""
    cell_keys = ["cell_y", "cell_x"]
    cells = flashes.groupBy(
        floor_div("time_ns", slot_ns).alias("slot"), *grid_cell_columns(cell_degrees)
    ).agg(F.min("flash_id").alias("node"), count("*").alias("n_flashes"))
    cells = materialize(
        label_adjacent_cells(materialize(cells, "active-cells"), ["slot"], *cell_keys),
        "areas",
    )

    previous_cells = cells.select(
        (col("slot") + 1).alias("slot"), *cell_keys, col("label").alias("a")
    )
    current_cells = cells.select("slot", *cell_keys, col("label").alias("b"))
    edges = materialize(
        previous_cells.join(current_cells, ["slot", *cell_keys])
        .select("slot", "a", "b")
        .distinct(),
        "area-links",
    )

    areas = cells.groupBy(col("label").alias("node")).agg(
        F.min("slot").alias("slot"),
        count("*").alias("n_cells"),
        F.sum("n_flashes").alias("n_flashes"),
    )
    for endpoint, degree_column in (("b", "n_parents"), ("a", "n_children")):
        degrees = edges.groupBy(col(endpoint).alias("node")).agg(
            count("*").alias(degree_column)
        )
        areas = areas.join(degrees, "node", "left").fillna(0, [degree_column])
    return label_nodes(areas, edges, along=["slot"]).select(
        col("node").alias("area_label"),
        col("label").alias("track_label"),
        slot_start("slot", slot_ns).alias("slot_start"),
        "n_cells",
        "n_flashes",
        "n_parents",
        "n_children",
    )
