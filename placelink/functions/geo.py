"""Geospatial expressions: coordinate validation, geohashing and distances.

Coordinates are passed as column names and are in degrees.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METERS = 6_371_008.8
METERS_PER_DEGREE = math.radians(EARTH_RADIUS_METERS)

USABLE = "USABLE"
INVALID_POSITION_STATUSES = ("MISSING", "ZERO", "OUT_OF_RANGE")

_GEOHASH_DIGITS = "0123456789bcdefghjkmnpqrstuvwxyz"

# A geohash digit interleaves three bits of one axis with two of the other. This table is indexed
# by those two values, so a single lookup replaces bit-by-bit interleaving.
_DIGIT_BY_AXES = "".join(
    _GEOHASH_DIGITS[
        (three_bits & 4) << 2
        | (two_bits & 2) << 2
        | (three_bits & 2) << 1
        | (two_bits & 1) << 1
        | three_bits & 1
    ]
    for three_bits in range(8)
    for two_bits in range(4)
)


def is_usable_position(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that coordinates are valid for matching, using predicates that push down to a Parquet scan.

    The sources use zero for an unknown coordinate. Null coordinates never evaluate to true.
    """
    return F.expr(
        f"{latitude} != 0 AND {latitude} BETWEEN -90 AND 90"
        f" AND {longitude} != 0 AND {longitude} BETWEEN -180 AND 180"
    )


def position_status(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Return ``USABLE``, or the first of ``INVALID_POSITION_STATUSES`` that applies to either coordinate."""
    missing, zero, out_of_range = INVALID_POSITION_STATUSES
    return (
        F.when(is_usable_position(latitude, longitude), USABLE)
        .when(F.isnull(latitude) | F.isnull(longitude), missing)
        .when((F.col(latitude) == 0) | (F.col(longitude) == 0), zero)
        .otherwise(out_of_range)
    )


def geohash(
    precision: int, latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Encode a valid position as a geohash of ``precision`` characters (at most 12)."""
    lon_bits = (5 * precision + 1) // 2
    lat_bits = 5 * precision // 2
    lon_bin = _bin_index_sql(longitude, 360, lon_bits)
    lat_bin = _bin_index_sql(latitude, 180, lat_bits)
    digits = []
    for position in range(precision):
        if position % 2 == 0:
            lon_bits, lat_bits = lon_bits - 3, lat_bits - 2
            index = f"(shiftright({lon_bin}, {lon_bits}) & 7) * 4 + (shiftright({lat_bin}, {lat_bits}) & 3)"
        else:
            lon_bits, lat_bits = lon_bits - 2, lat_bits - 3
            index = f"(shiftright({lat_bin}, {lat_bits}) & 7) * 4 + (shiftright({lon_bin}, {lon_bits}) & 3)"
        digits.append(f"substr('{_DIGIT_BY_AXES}', {index} + 1, 1)")
    return F.expr(f"concat({', '.join(digits)})")


def haversine_meters(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the great-circle distance between two points (Sinnott 1984), or null if any coordinate is null."""
    return F.expr(f"""CASE WHEN {lat1} + {lon1} + {lat2} + {lon2} IS NOT NULL THEN
            2 * {EARTH_RADIUS_METERS}D * asin(least(1D, sqrt(
                pow(sin(radians({lat2} - {lat1}) / 2), 2)
                + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)
            ))) END""")


def _bin_index_sql(degrees: str, span: int, bits: int) -> str:
    """Build SQL for a coordinate's index among ``2 ** bits`` equal-width bins; the last includes its upper bound."""
    return f"int(least(floor(({degrees} + {span // 2}) / {span} * {2**bits}), {2**bits - 1}))"
