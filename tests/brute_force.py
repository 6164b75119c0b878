"""Brute-force reference implementations of the spatial operators."""

import math
from datetime import date

import numpy as np

EARTH_RADIUS_KM = 6370.997


def chord_distances(lat_a, lon_a, lat_b, lon_b) -> np.ndarray:
    """Return the pairwise chord distances in km between the points `a` and the points `b`."""

    def to_cartesian(lat, lon) -> np.ndarray:
        lat = np.radians(np.atleast_1d(lat))
        lon = np.radians(np.atleast_1d(lon))
        return EARTH_RADIUS_KM * np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
        )

    return np.linalg.norm(
        to_cartesian(lat_a, lon_a)[:, None] - to_cartesian(lat_b, lon_b), axis=2
    )


def great_circle_distances(lat, lon) -> np.ndarray:
    return (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(
            np.minimum(chord_distances(lat, lon, lat, lon) / (2 * EARTH_RADIUS_KM), 1)
        )
    )


def neighbours(points: list[tuple], km: float, ns: int) -> np.ndarray:
    """Which (id, time, latitude, longitude) points are within reach of each other."""
    _, times, lat, lon = map(np.array, zip(*points))
    times = times.astype(object)
    return (great_circle_distances(lat, lon) <= km) & (
        np.abs(times[:, None] - times) <= ns
    )


def component_labels(nodes, edges) -> dict:
    """Label each node with the smallest node in its connected component, using flood fill."""
    adjacency = {node: [] for node in nodes}
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    labels = {}
    for root in sorted(adjacency):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in labels:
                labels[node] = root
                frontier += adjacency[node]
    return labels


def dbscan(points: list[tuple], km: float, ns: int, min_neighbours: int) -> list[tuple]:
    ids = np.array([point[0] for point in points])
    adjacency = neighbours(points, km, ns)
    is_core = adjacency.sum(axis=1) >= min_neighbours
    labels = component_labels(
        ids[is_core].tolist(),
        ids[np.argwhere(adjacency & is_core & is_core[:, None])].tolist(),
    )
    assignments = []
    for i, node in enumerate(ids.tolist()):
        label = min(
            (labels[neighbour] for neighbour in ids[adjacency[i] & is_core].tolist()),
            default=None,
        )
        assignments.append(
            (
                node,
                "core" if is_core[i] else "noise" if label is None else "border",
                label,
            )
        )
    return sorted(assignments)


def lookup_shift(
    lut: list[dict], day: date, lat: float | None, lon: float | None
) -> tuple[float, float, float]:
    """The latitude, longitude and time shift of one position, straight from the look-up rows."""
    if lat is None or lon is None or math.isnan(lat) or math.isnan(lon):
        return 0.0, 0.0, 0.0
    month_a = day.month if day.day >= 15 else (day.month - 2) % 12 + 1
    month_b = day.month if day.day <= 15 else day.month % 12 + 1
    mid_a = date(day.year, month_a, 15)
    mid_b = date(day.year, month_b, 15)
    span = (mid_b - mid_a).days or 1
    elapsed = (day - mid_a).days
    lut_a, lut_b = (
        {row["src_id"]: row for row in lut if row["month_no"] == month}
        for month in (month_a, month_b)
    )
    pixels = [
        {
            name: (lut_b[src_id][name] - value) / span * elapsed + value
            for name, value in lut_a[src_id].items()
        }
        for src_id in sorted(lut_a.keys() & lut_b.keys())
    ]
    pixels = [pixel for pixel in pixels if not math.isnan(pixel["lat"] + pixel["lon"])]

    west_edges = np.arange(-90, 90, 0.125)[::-1]
    north_edges = np.arange(90, -90, -0.125)
    centre_lon = west_edges[np.abs(west_edges - lon).argmin()] + 0.0625
    centre_lat = north_edges[np.abs(north_edges - lat).argmin()] - 0.0625
    distances = chord_distances(
        centre_lat, centre_lon, [p["lat"] for p in pixels], [p["lon"] for p in pixels]
    )[0]
    if not pixels or distances.min() > 50:
        return 0.0, 0.0, 0.0
    nearest = pixels[distances.argmin()]
    return (
        nearest["new_lat_ice"] - nearest["lat"],
        nearest["new_lon_ice"] - nearest["lon"],
        nearest["temporal_shift"],
    )
