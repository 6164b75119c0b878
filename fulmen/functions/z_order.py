"""Z-order (Morton) keys for geographic positions, so that nearby positions usually get nearby keys.

Latitude and longitude are each quantized into 65,536 bins, and the key interleaves the bits of the two bin indices.
Each cell of the resulting quadtree therefore maps to one contiguous key range. Out-of-range coordinates are clamped.
"""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, greatest, least, lit, when

from fulmen.functions.geo import GLOBAL_BBOX, Box
from fulmen.functions.numbers import is_not_null_or_nan

_BITS_PER_AXIS = 16
_AXIS_BOUNDS = {
    "latitude": (GLOBAL_BBOX.south, GLOBAL_BBOX.north),
    "longitude": (GLOBAL_BBOX.west, GLOBAL_BBOX.east),
}
# (shift, mask) pairs that insert a zero before each bit of a 16-bit value.
_BIT_SPREAD_STEPS = ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555))
# Maximum number of quadtree cells used to cover the longer side of a bounding box.
CELLS_PER_SIDE = 16


def with_z_order_key(df: DataFrame) -> DataFrame:
    """Add the Z-order key column `place_key`, which is null where latitude or longitude is null or NaN."""
    bin_cols = {}
    for axis, (low, high) in _AXIS_BOUNDS.items():
        clamped = least(greatest(col(axis).cast("double"), lit(low)), lit(high))
        bin_cols[f"_{axis}_bits"] = least(
            floor((clamped - low) / (high - low) * 2**_BITS_PER_AXIS),
            lit(2**_BITS_PER_AXIS - 1),
        )
    bits_df = df.withColumns(bin_cols)
    for shift, mask in _BIT_SPREAD_STEPS:
        bits_df = bits_df.withColumns(
            {
                col_name: expr(
                    f"({col_name} | shiftleft({col_name}, {shift})) & {mask}"
                )
                for col_name in bin_cols
            }
        )
    key = when(
        is_not_null_or_nan("latitude") & is_not_null_or_nan("longitude"),
        expr("2 * _latitude_bits + _longitude_bits"),
    )
    return bits_df.withColumn("place_key", key).drop(*bin_cols)


def z_order_ranges(bbox: Box) -> list[tuple[int, int]]:
    """Return ascending, inclusive key ranges that cover the bounding box with few false positives."""
    if not (bbox.south <= bbox.north and bbox.west <= bbox.east):
        return []
    bin_bounds = [_step(value, "latitude") for value in (bbox.south, bbox.north)]
    bin_bounds += [_step(value, "longitude") for value in (bbox.west, bbox.east)]
    for level in itertools.count():
        south, north, west, east = (bin_index >> level for bin_index in bin_bounds)
        if max(north - south, east - west) < CELLS_PER_SIDE:
            break
    cell_keys = sorted(
        2 * _spread_bits(y) + _spread_bits(x)
        for y in range(south, north + 1)
        for x in range(west, east + 1)
    )
    consecutive_runs = (
        list(run)
        for _, run in itertools.groupby(
            enumerate(cell_keys), lambda pair: pair[1] - pair[0]
        )
    )
    return [
        (run[0][1] * 4**level, (run[-1][1] + 1) * 4**level - 1)
        for run in consecutive_runs
    ]


def _step(degrees: float, axis: str) -> int:
    low, high = _AXIS_BOUNDS[axis]
    return min(
        math.floor(
            (min(max(degrees, low), high) - low) / (high - low) * 2**_BITS_PER_AXIS
        ),
        2**_BITS_PER_AXIS - 1,
    )


def _spread_bits(bits: int) -> int:
    for shift, mask in _BIT_SPREAD_STEPS:
        bits = (bits | bits << shift) & mask
    return bits
