"""A 3D spatial grid of cubes that turns radius searches into equi-joins.

A chord is never longer than its arc, so all points within a given great-circle distance of a
position lie in the cubes within that distance along each axis. This also holds at the poles and
across the antimeridian.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.functions.geo import EARTH_RADIUS_METERS

AXES = ("x", "y", "z")

# A single cube with this side length contains the whole globe.
GRID_EXTENT_METERS = 2**24

# Added to the search radius so that rounding errors cannot exclude points on the boundary.
TOLERANCE_METERS = 1e-5

_UNIT_VECTOR_SQL = (
    "cos(radians(latitude)) * cos(radians(longitude))",
    "cos(radians(latitude)) * sin(radians(longitude))",
    "sin(radians(latitude))",
)


def with_cartesian_coords(df: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` and ``z``, derived from ``latitude`` and ``longitude``, in meters from the grid's corner."""
    axis_exprs = (
        f"{EARTH_RADIUS_METERS}D * (1 + {component}) AS {axis}"
        for axis, component in zip(AXES, _UNIT_VECTOR_SQL)
    )
    return df.selectExpr("*", *axis_exprs)


def cube_key(cube_size: float) -> Column:
    """Return the join key of the cube containing a row's position."""
    return F.expr(
        f"xxhash64({', '.join(f'floor({axis} / {cube_size}D)' for axis in AXES)})"
    )


def explode_nearby_cubes(
    df: DataFrame, radius_meters: float, cube_size: float
) -> DataFrame:
    """Explode each row into one per ``cube`` within the radius: at most eight if ``cube_size`` is twice the radius."""
    padded_radius = min(radius_meters, GRID_EXTENT_METERS) + TOLERANCE_METERS
    index_cols = [f"_{axis}" for axis in AXES]
    explode_exprs = (f"""explode(sequence(
            floor(greatest({axis} - {padded_radius}D, 0) / {cube_size}D),
            floor(least({axis} + {padded_radius}D, {2 * EARTH_RADIUS_METERS}D) / {cube_size}D)
        )) AS {index_col}""" for axis, index_col in zip(AXES, index_cols))
    return df.selectExpr("*", *explode_exprs).selectExpr(
        *df.columns, f"xxhash64({', '.join(index_cols)}) AS cube"
    )
