"""Tests that compare sketch-based estimates with exact results."""

from collections import Counter

import numpy as np
import pytest

from offerrank.reports.sketches import (
    QUANTILE_FEATURES,
    approx_audience_sizes,
    approx_feature_quantiles,
    approx_hot_keys,
    merge_audience_sketches,
)
from tests.support import connect_duckdb, collect_tuples

AUDIENCE_SQL = """
    SELECT ['genre_month', 'genre', 'month', 'all'][grouping(genre_name, visit_month) + 1],
           genre_name, visit_month, count(*), count(DISTINCT user_id)
    FROM (SELECT *, strftime(i_date, '%Y-%m') AS visit_month FROM visits) JOIN offers_train USING (offer_id)
    WHERE user_id IS NOT NULL
    GROUP BY CUBE (genre_name, visit_month)
    HAVING count(*) > 0
"""


@pytest.fixture(params=["awkward_dir", "sample_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_audience_sizes_are_within_tolerance_and_sketches_are_mergeable(
    spark, data_dir, tmp_path
):
    exact = {
        row[:3]: row[3:]
        for row in connect_duckdb(data_dir).sql(AUDIENCE_SQL).fetchall()
    }
    estimates = {
        row[:3]: row[3:]
        for row in collect_tuples(approx_audience_sizes(spark, data_dir, str(tmp_path)))
    }
    assert estimates == {
        group: (views, pytest.approx(users, rel=0.03))
        for group, (views, users) in exact.items()
    }

    sketches_df = spark.read.parquet(f"{tmp_path}/audience_sketches")
    merged = {
        row[:3]: row[3:]
        for row in collect_tuples(
            merge_audience_sketches(sketches_df.union(sketches_df))
        )
    }
    assert merged == {
        group: (2 * views, pytest.approx(users, rel=0.03))
        for group, (views, users) in exact.items()
    }


def test_quantiles_are_observed_values_within_rank_error_tolerance(spark, data_dir):
    examples = (
        connect_duckdb(data_dir)
        .sql(
            "FROM visits JOIN users USING (user_id) JOIN offers_train USING (offer_id)"
        )
        .df()
    )
    rows = sorted(collect_tuples(approx_feature_quantiles(spark, data_dir)))
    for feature in QUANTILE_FEATURES:
        for purchase_flag in (0, 1):
            values = (
                examples[feature][examples.purchase_flg == purchase_flag]
                .dropna()
                .to_numpy()
            )
            quantiles = [row[2:] for row in rows if row[:2] == (feature, purchase_flag)]
            assert [row[:2] for row in quantiles] == [
                (percentile, len(values)) for percentile in range(1, 100) if len(values)
            ]
            assert [row[2] for row in quantiles] == sorted(row[2] for row in quantiles)
            for percentile, _, value in quantiles:
                assert value in values
                assert (
                    np.mean(values < value) - 0.005
                    <= percentile / 100
                    <= np.mean(values <= value) + 0.005
                )


def test_hot_keys_match_exact_counts_at_one_percent_threshold(spark, data_dir):
    expected = []
    for key_type in ("offer", "user"):
        counts = Counter(
            key
            for (key,) in connect_duckdb(data_dir)
            .sql(f"SELECT {key_type}_id FROM visits")
            .fetchall()
            if key
        )
        expected += [
            (key_type, key, n, counts.total())
            for key, n in counts.items()
            if n * 100 >= counts.total()
        ]
    assert sorted(collect_tuples(approx_hot_keys(spark, data_dir))) == sorted(expected)
