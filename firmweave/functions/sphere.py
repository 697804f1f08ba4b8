"""Geospatial distance functions and a grid index for neighbour search.

The grid consists of 3D cubes that intersect the Earth's surface. Unlike a latitude/longitude grid, it has a uniform
cell size, no discontinuity at the antimeridian and no concentration of cells at the poles.

A *point* is a struct of ``latitude`` and ``longitude`` in degrees. A *position* is its Cartesian equivalent.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    conv,
    cos,
    explode,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_M = 6_371_000
# Tolerance added to every radius, so that rounding errors can't put a neighbour outside the searched cells.
MARGIN_M = 0.01
AXES = ("x", "y", "z")


def haversine_distance_m(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two points by the haversine formula. The result is exactly symmetric."""
    sin_half_dlat, sin_half_dlon = (
        sin(radians(F.abs(a[name] - b[name])) / 2) for name in ("latitude", "longitude")
    )
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(a["latitude"]))
        * cos(radians(b["latitude"]))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def to_cartesian(point: Column) -> Column:
    """Convert a point to Earth-centred ``x``, ``y`` and ``z`` coordinates in metres."""
    latitude = radians(point["latitude"])
    longitude = radians(point["longitude"])
    unit_vector = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    return struct(
        *[
            (EARTH_RADIUS_M * component).alias(axis)
            for axis, component in zip(AXES, unit_vector)
        ]
    )


def may_be_within_radius(a: Column, b: Column, radius_m: float) -> Column:
    """Prefilter pairs of positions without trigonometry. All pairs within the radius pass."""
    return (
        sum((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in AXES)
        <= _arc_to_chord(radius_m) ** 2
    )


def chord_distance_m(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two positions. It ranks pairs the same way as great-circle distance."""
    return _euclidean_norm([a[axis] - b[axis] for axis in AXES])


def z_order_index(point: Column) -> Column:
    """Return a point's Z-order index at a resolution of 1-2 cm. Close indices usually mean nearby points."""
    normalized_coords = (point["latitude"] + 90) / 180, (point["longitude"] + 180) / 360
    # Parsing binary digits as base 4 inserts a zero bit before each one, ready for interleaving.
    lat_bits, lon_bits = (
        conv(F.bin(floor(coord * (2**31 - 1))), 4, 10).cast("bigint")
        for coord in normalized_coords
    )
    return 2 * lat_bits + lon_bits


def bounding_box(position: Column) -> Column:
    """Aggregate a group's positions into a bounding box with ``low`` and ``high`` corners."""
    low, high = (
        struct(*[agg_func(position[axis]).alias(axis) for axis in AXES])
        for agg_func in (F.min, F.max)
    )
    return struct(low.alias("low"), high.alias("high"))


def box_within_distance(
    box: Column, position: Column, chord_m: Column | float
) -> Column:
    """Check whether any part of a box is within a Euclidean distance of a position, allowing for rounding error."""
    axis_distances = [
        greatest(
            box["low"][axis] - position[axis],
            position[axis] - box["high"][axis],
            lit(0.0),
        )
        for axis in AXES
    ]
    return _euclidean_norm(axis_distances) <= chord_m + MARGIN_M


def box_intersects_circle(box: Column, position: Column, radius_m: float) -> Column:
    """Check whether a box may contain a point within the radius of a position."""
    return box_within_distance(box, position, _arc_to_chord(radius_m))


def box_within_circle(box: Column, position: Column, radius_m: float) -> Column:
    """Check whether every point in a box is guaranteed to be within the radius of a position."""
    max_distances = [
        greatest(position[axis] - box["low"][axis], box["high"][axis] - position[axis])
        for axis in AXES
    ]
    return _euclidean_norm(max_distances) <= _arc_to_chord(radius_m) - 2 * MARGIN_M


def grid_cell(position: Column, radius_m: float) -> Column:
    """Return the cell containing a position, in a grid sized for the given radius."""
    return struct(
        *[
            floor(position[axis] / (2 * _arc_to_chord(radius_m))).alias(axis)
            for axis in AXES
        ]
    )


def explode_candidate_cells(
    df: DataFrame, position: Column, radius_m: float
) -> DataFrame:
    """Explode each row into one row per ``cell`` that its search circle may overlap.

    The cell width equals the circle's diameter, so each row has eight candidate cells.
    """
    chord_m, exploded = _arc_to_chord(radius_m), df
    for axis in AXES:
        min_cell, max_cell = (
            floor((position[axis] + offset) / (2 * chord_m))
            for offset in (-chord_m, chord_m)
        )
        exploded = exploded.withColumn(
            f"_{axis}", explode(sequence(min_cell, max_cell))
        )
    return exploded.select(
        *df.columns,
        struct(*[col(f"_{axis}").alias(axis) for axis in AXES]).alias("cell"),
    )


def _euclidean_norm(parts: list[Column]) -> Column:
    return sqrt(sum(part * part for part in parts))


def _arc_to_chord(radius_m: float) -> float:
    """Convert a great-circle distance to its chord length, plus the rounding tolerance."""
    return (
        2 * EARTH_RADIUS_M * math.sin(min(radius_m / EARTH_RADIUS_M, math.pi) / 2)
        + MARGIN_M
    )
