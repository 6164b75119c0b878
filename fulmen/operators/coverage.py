"""Point-in-polygon join of positions against the cameras' fields of view."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    signum,
    sort_array,
    struct,
    transform,
    when,
)

from fulmen.functions.geo import GLOBAL_BBOX, grid_cell_index, grid_cell_columns
from fulmen.operators.skew import salted_join
from fulmen.sources.workspace import materialize

BAND_DEGREES = 0.25
TILE_DEGREES = 2
# Edges are counted once per band. Limits the broadcast bands and tiles to tens of MB; above it, use a shuffle join.
MAX_BROADCAST_EDGES = 200_000


def outline_edges(outlines: DataFrame) -> DataFrame:
    """Return one row per `edge` (from vertex `a` to vertex `b`) of each sector's closed outline."""
    vertices = col("vertices")

    def build_edge(vertex: Column, index: Column) -> Column:
        return struct(
            vertex.alias("a"),
            get(vertices, (index + 1) % array_size(vertices)).alias("b"),
        )

    return outlines.select(
        "sector", explode(transform(vertices, build_edge)).alias("edge")
    )


def _explode_edge_cells(axis: str, limit: float, cell_degrees: float) -> Column:
    """Explode an edge into one row per grid cell it spans along `lat` or `lon`."""
    clamped_coords = [
        greatest(least(f"edge.{endpoint}.{axis}", lit(limit)), lit(-limit))
        for endpoint in "ab"
    ]
    return explode(
        sequence(*[grid_cell_index(coord, cell_degrees) for coord in clamped_coords])
    )


def _edges_by_band(outlines: DataFrame) -> DataFrame:
    """Group edges by latitude `band` into `views`, an array of sectors with their edges that intersect the band."""
    return (
        outline_edges(outlines)
        .withColumn("band", _explode_edge_cells("lat", GLOBAL_BBOX.north, BAND_DEGREES))
        .groupBy("band", "sector")
        .agg(collect_list("edge").alias("edges"))
        .groupBy("band")
        .agg(
            sort_array(collect_list(struct("sector", "edges"))).alias("views"),
            F.sum(array_size("edges")).alias("n_edges"),
        )
    )


def _find_edge_free_tiles(outlines: DataFrame) -> DataFrame:
    """Return the global tiles that overlap no edge's bounding box, with their centre coordinates."""
    edge_tiles = (
        outline_edges(outlines)
        .withColumn(
            "cell_y", _explode_edge_cells("lat", GLOBAL_BBOX.north, TILE_DEGREES)
        )
        .withColumn(
            "cell_x", _explode_edge_cells("lon", GLOBAL_BBOX.east, TILE_DEGREES)
        )
    )
    n_rows = 180 // TILE_DEGREES
    n_cols = 360 // TILE_DEGREES
    return (
        outlines.sparkSession.range(n_rows * n_cols)
        .selectExpr(
            f"int(id div {n_cols} - {n_rows // 2}) AS cell_y",
            f"int(id % {n_cols} - {n_cols // 2}) AS cell_x",
        )
        .join(edge_tiles, ["cell_y", "cell_x"], "left_anti")
        .withColumn("latitude", (col("cell_y") + 0.5) * TILE_DEGREES)
        .withColumn("longitude", (col("cell_x") + 0.5) * TILE_DEGREES)
    )


def with_cameras(
    observations: DataFrame,
    outlines: DataFrame,
    max_broadcast_edges: int = MAX_BROADCAST_EDGES,
) -> DataFrame:
    """Add to located observations `cameras`, the sorted sectors whose outline holds them, edges included.

    Most rows lie in a tile without edges and take the answer of its centre. The others cast a ray along their
    latitude, which can only cross the few edges of their band.
    """
    bands = materialize(_edges_by_band(outlines), "outline-bands")
    band = grid_cell_index("latitude", BAND_DEGREES)
    cameras = coalesce(
        F.filter("views", lambda view: _point_in_polygon(view["edges"]))["sector"],
        array(),
    )
    points = observations.filter(GLOBAL_BBOX.holds()).withColumn("band", band)
    if (bands.agg(F.sum("n_edges")).first()[0] or 0) > max_broadcast_edges:
        joined = salted_join(points, bands, ["band"], "longitude", "left")
        return joined.select(*observations.columns, cameras.alias("cameras"))

    tiles = (
        _find_edge_free_tiles(outlines)
        .withColumn("band", band)
        .join(broadcast(bands), "band", "left")
    )
    return (
        points.select("*", *grid_cell_columns(TILE_DEGREES))
        .join(
            broadcast(tiles.select("cell_y", "cell_x", cameras.alias("of_tile"))),
            ["cell_y", "cell_x"],
            "left",
        )
        .withColumn("band", when(isnull("of_tile"), col("band")))
        .join(broadcast(bands), "band", "left")
        .select(*observations.columns, coalesce("of_tile", cameras).alias("cameras"))
    )


def _point_in_polygon(edges: Column) -> Column:
    """Apply the even-odd rule as a product of signs: each crossing flips the sign, and a point on an edge gives 0."""
    lat, lon = col("latitude"), col("longitude")

    def crossing_sign(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        cross_product = (b["lon"] - a["lon"]) * (lat - a["lat"]) - (lon - a["lon"]) * (
            b["lat"] - a["lat"]
        )
        spans_lat = (a["lat"] > lat) != (b["lat"] > lat)
        at_vertex_lat = (a["lat"] == lat) | (b["lat"] == lat)
        on_edge = (
            at_vertex_lat
            & (cross_product == 0)
            & ((a["lon"] - lon) * (b["lon"] - lon) <= 0)
        )
        return (
            when(spans_lat, signum(cross_product * (a["lat"] - b["lat"])))
            .when(on_edge, 0.0)
            .otherwise(1.0)
        )

    return aggregate(edges, lit(1.0), lambda acc, edge: acc * crossing_sign(edge)) <= 0


def count_by_cameras(flashes: DataFrame, outlines: DataFrame) -> DataFrame:
    """Count rows and distinct flashes by the combination of cameras covering their position."""
    cameras = col("cameras")
    cameras_label = when(array_size(cameras) > 0, array_join(cameras, "+")).otherwise(
        "none"
    )
    return (
        with_cameras(flashes, outlines)
        .select(
            "flash_id",
            cameras_label.alias("cameras"),
            array_size(cameras).alias("n_cameras"),
        )
        .groupBy("cameras", "n_cameras")
        .agg(count("*").alias("n_obs"), count_distinct("flash_id").alias("n_flashes"))
    )
