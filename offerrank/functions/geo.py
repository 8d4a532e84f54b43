"""Distances between points given in WGS-84 degrees."""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    atan2,
    coalesce,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    log2,
    rint,
    sequence,
    signum,
    sin,
    sqrt,
    struct,
    transform,
    when,
)

# The WGS-84 ellipsoid.
EQUATOR_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
POLE_RADIUS_KM = EQUATOR_RADIUS_KM * (1 - FLATTENING)

# Latitudes count to 0.1 mm, which bounds how closely a path can hug the equator.
_LATITUDE_DECIMALS = 9
_BISECTION_STEPS = 48


class Point(NamedTuple):
    latitude: Column
    longitude: Column


def point_from_columns(suffix: str = "") -> Point:
    """The point held in the columns `latitude<suffix>` and `longitude<suffix>`."""
    return Point(col(f"latitude{suffix}"), col(f"longitude{suffix}"))


def squared_degree_distance(one: Point, other: Point) -> Column:
    """Squared latitude difference plus squared longitude difference: cheap, and enough for pruning."""
    north = one.latitude - other.latitude
    east = one.longitude - other.longitude
    return north * north + east * east


def half_precision(degrees: Column) -> Column:
    """The nearest IEEE half-precision value (11 significant bits, ties to even), as a double."""
    exponent = greatest(floor(log2(F.abs(degrees))), lit(-14))
    step = F.pow(lit(2.0), exponent - 10)
    return rint(degrees / step) * step


def geodesic_km(one: Point, other: Point) -> Column:
    """The shortest distance on the WGS-84 ellipsoid, to within a millimetre; null without coordinates.

    The series are Vincenty's (1975). That paper's iteration fails near antipodes,
    so the starting course is found by bisection instead: with the points arranged as in Karney
    ("Algorithms for geodesics", 2013), the longitude reached grows steadily with the course. The
    expression is costly; apply it to distinct pairs of places and join the result.
    """
    first = _reduced_latitude(one.latitude)
    second = _reduced_latitude(other.latitude)
    gap = F.abs(one.longitude - other.longitude)
    # Start south of the equator, at the point farther from it, and travel east.
    depth = greatest(F.abs(first), F.abs(second))
    goal = -signum(first * second) * least(F.abs(first), F.abs(second))
    ends = struct(
        sin(depth).alias("sin_depth"),
        cos(depth).alias("cos_depth"),
        sin(goal).alias("sin_goal"),
        F.radians(least(gap, 360 - gap)).alias("span"),
    )
    return when((first == second) & (gap == 0), 0.0).when(
        (first + second + gap).isNotNull(), _let(ends, _geodesic_length)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all its uses in `body`; lambdas get no common-subexpression pass."""
    return transform(array(value), body)[0]


def _reduced_latitude(degrees: Column) -> Column:
    radians = F.radians(F.round(degrees, _LATITUDE_DECIMALS))
    return atan2((1 - FLATTENING) * sin(radians), cos(radians))


def _geodesic_length(ends: Column) -> Column:
    def steer(course: Column, step: Column) -> Column:
        overshoot = (
            _let(_auxiliary_arc(ends, course), _longitude_difference) - ends["span"]
        )
        return course - signum(overshoot) * math.pi / F.pow(lit(2.0), step + 1)

    # The nearer the equator, the more a small change of course moves the end of the path.
    halvings = _BISECTION_STEPS - coalesce(log2(ends["sin_depth"]).cast("int"), lit(0))
    course = aggregate(sequence(lit(1), halvings), lit(0.0), steer)
    along_equator = (ends["sin_depth"] == 0) & (
        ends["span"] <= (1 - FLATTENING) * math.pi
    )
    return when(along_equator, EQUATOR_RADIUS_KM * ends["span"]).otherwise(
        _let(course, lambda found: _let(_auxiliary_arc(ends, found), _arc_length))
    )


def _auxiliary_arc(ends: Column, course: Column) -> Column:
    """On the auxiliary sphere, the path that leaves `course` radians south of east, up to the goal."""
    depth, goal = ends["sin_depth"], ends["sin_goal"]
    heading = cos(course) * ends["cos_depth"]
    north_at_start = -sin(course) * ends["cos_depth"]
    north_at_goal = sqrt(
        north_at_start * north_at_start + (depth - goal) * (depth + goal)
    )
    return struct(
        heading.alias("heading"),
        atan2(depth, north_at_start).alias("to_equator"),
        atan2(goal, north_at_goal).alias("from_equator"),
        (
            atan2(heading * depth, north_at_start)
            + atan2(heading * goal, north_at_goal)
        ).alias("turn"),
    )


def _arc_terms(arc: Column) -> tuple[Column, Column, Column]:
    """The arc's angle, the cosine of twice its midpoint, and cos² of its azimuth at the equator."""
    return (
        arc["to_equator"] + arc["from_equator"],
        cos(arc["from_equator"] - arc["to_equator"]),
        1 - arc["heading"] * arc["heading"],
    )


def _longitude_difference(arc: Column) -> Column:
    angle, middle, tilt = _arc_terms(arc)
    c = FLATTENING / 16 * tilt * (4 + FLATTENING * (4 - 3 * tilt))
    series = angle + c * sin(angle) * (
        middle + c * cos(angle) * (2 * middle * middle - 1)
    )
    return arc["turn"] - (1 - c) * FLATTENING * arc["heading"] * series


def _arc_length(arc: Column) -> Column:
    angle, middle, tilt = _arc_terms(arc)
    u2 = tilt * ((EQUATOR_RADIUS_KM / POLE_RADIUS_KM) ** 2 - 1)
    a = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    b = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    sine, squared = sin(angle), middle * middle
    inner = cos(angle) * (2 * squared - 1) - b / 6 * middle * (4 * sine * sine - 3) * (
        4 * squared - 3
    )
    return F.abs(POLE_RADIUS_KM * a * (angle - b * sine * (middle + b / 4 * inner)))
