"""Tests for column expressions against known values."""

import math
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from offerrank.functions.geo import (
    geodesic_km,
    half_precision,
    point_from_columns,
    squared_degree_distance,
)
from offerrank.functions.times import (
    DAY,
    OPEN_END_TIMESTAMP,
    elapsed_units,
    floor_div,
    epoch_micros,
    datetime_to_micros,
    month_label,
)
from offerrank.functions.values import flag_equal, subtract_clamped, non_null_equal
from offerrank.sources.storage import create_small_dataframe
from tests.support import collect_tuples

POINT_PAIR_SCHEMA = (
    "latitude_a double, longitude_a double, latitude_b double, longitude_b double"
)


def evaluate_column(spark, rows, schema, column):
    return [
        value
        for (value,) in collect_tuples(
            create_small_dataframe(spark, rows, schema).select(column.alias("value"))
        )
    ]


def compute_distances_km(spark, rows):
    return evaluate_column(
        spark,
        rows,
        POINT_PAIR_SCHEMA,
        geodesic_km(point_from_columns("_a"), point_from_columns("_b")),
    )


def test_geodesic_matches_published_distances(spark):
    expected_km = {
        (0, 0, 0, 1): 111.319491,
        (0, 179.5, 0, -179.5): 111.319491,
        (1e-9, 0, -1e-9, 90): 10018.754171,
        (0, 0, 90, 0): 10001.965729,
        (90, 0, -90, 17): 20003.931459,
        (0, 0, 0, 180): 20003.931459,
        (30, 10, -30, -170): 20003.931459,
        (90, 0, 90, 120): 0.0,
        # The short-distance and nearly antipodal examples from Karney, "Algorithms for geodesics".
        (-30.12345, 0, -30.12344, 0.00005): 0.004944208,
        (-30, 0, 29.9, 179.8): 19989.832828,
    }
    assert compute_distances_km(spark, list(expected_km)) == pytest.approx(
        list(expected_km.values()), abs=1e-6
    )


def test_geodesic_is_zero_for_equal_points_and_null_without_coordinates(spark):
    assert compute_distances_km(
        spark, [(35.7, 139.7, 35.7, 139.7), (None, None, 1, 1), (1, 1, 2, None)]
    ) == [0.0, None, None]


def test_geodesic_is_symmetric_and_close_to_great_circle_distance(spark):
    rng = random.Random(0)
    pairs = [
        tuple(rng.uniform(-limit, limit) for limit in (90, 180, 90, 180))
        for _ in range(150)
    ]
    pairs += [
        (lat, 0, sign * lat, lon)
        for lat in (0, 0.1, 45)
        for lon in (3, 179.7)
        for sign in (1, -1)
    ]
    forward_km = compute_distances_km(spark, pairs)
    reverse_km = compute_distances_km(spark, [pair[2:] + pair[:2] for pair in pairs])

    def great_circle_km(*degrees):
        lat_a, lon_a, lat_b, lon_b = map(math.radians, degrees)
        return 6371 * math.acos(
            math.sin(lat_a) * math.sin(lat_b)
            + math.cos(lat_a) * math.cos(lat_b) * math.cos(lon_a - lon_b)
        )

    assert forward_km == reverse_km
    assert forward_km == pytest.approx(
        [great_circle_km(*pair) for pair in pairs], rel=0.006
    )


def test_squared_degree_distance_omits_square_root(spark):
    assert evaluate_column(
        spark,
        [(1, 1, 4, 5)],
        POINT_PAIR_SCHEMA,
        squared_degree_distance(point_from_columns("_a"), point_from_columns("_b")),
    ) == [25.0]


def test_half_precision_matches_numpy(spark):
    rng = random.Random(1)
    values = [
        139.691704,
        35.689521,
        0.0,
        128.0625,
        128.1875,
        -127.99,
        64.0,
        1e-6,
        2e-8,
        math.nextafter(32, 0),
    ]
    values += [rng.uniform(-180, 180) for _ in range(500)]
    rounded = evaluate_column(spark, zip(values), "x double", half_precision(col("x")))
    assert rounded[:2] == [139.75, 35.6875]
    assert rounded == [float(np.float16(value)) for value in values]


def test_elapsed_days_are_whole_24_hour_spans_truncated_toward_zero(spark):
    start = datetime(2012, 1, 8, 12)
    end = datetime(2012, 1, 10)
    dst_interval = datetime(2012, 3, 10, 3), datetime(2012, 3, 11, 2, 30)
    intervals = [
        (start, end),
        (end, start),
        dst_interval,
        (start, OPEN_END_TIMESTAMP),
        (start, None),
    ]
    assert evaluate_column(
        spark,
        intervals,
        "a timestamp_ntz, b timestamp_ntz",
        elapsed_units("a", "b", DAY),
    ) == [1, -1, 0, 91404, None]


def test_epoch_micros_and_month_label_ignore_session_time_zone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2012, 3, 11, 2, 30),
        datetime(9999, 12, 1),
    ]
    assert evaluate_column(
        spark, zip(timestamps), "t timestamp_ntz", epoch_micros("t")
    ) == [datetime_to_micros(ts) for ts in timestamps]
    assert evaluate_column(
        spark, zip(timestamps), "t timestamp_ntz", month_label("t")
    ) == ["1969-12", "2012-03", "9999-12"]


def test_floor_division_rounds_down(spark):
    numbers = [-11, -10, -1, 0, 9, 2**62 + 1]
    assert evaluate_column(
        spark, zip(numbers), "n bigint", floor_div(col("n"), 10)
    ) == [n // 10 for n in numbers]


def test_nulls_never_compare_equal(spark):
    pairs = [("f", "f"), ("F", "f"), ("f", None), (None, None)]
    assert evaluate_column(
        spark, pairs, "a string, b string", non_null_equal("a", "b")
    ) == [True, False, False, False]
    assert evaluate_column(
        spark, pairs, "a string, b string", flag_equal("a", "f")
    ) == [1, 0, 1, 0]
    assert evaluate_column(
        spark, zip([0, 1, 5, None]), "n int", subtract_clamped("n", 1)
    ) == [0, 0, 4, 0]
