"""Tests for validation, tuning and non-tree models, using holdout accuracy or brute-force references."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from offerrank.models.factors import latent_factor_top10
from offerrank.models.propensity import purchase_propensity_logit
from offerrank.models.segments import user_taste_segments
from tests.made_up import NOON, make_purchase_line, offer, make_user, view, write_tables
from tests.support import connect_duckdb, collect_tuples


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("studies")


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_logistic_regression_matches_newtons_method_optimum(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    examples = connect_duckdb(data_dir).sql("""
        SELECT user_id, offer_id, max(purchase_flg) AS target, genre_name, 1 AS intercept,
               coalesce(price_rate / 100, 0), ln(1 + greatest(discount_price, 0)) / 10, coalesce(age / 100, 0),
               coalesce(sex_id = 'f', false), coalesce(u.pref_name = o.pref_name, false)
        FROM visits JOIN users u USING (user_id) JOIN offers_train o USING (offer_id)
        GROUP BY ALL ORDER BY user_id, offer_id
        """).df()
    features = np.hstack(
        [examples.iloc[:, 4:], pd.get_dummies(examples.genre_name)]
    ).astype(float)
    weights = np.zeros(features.shape[1])
    ridge = np.diag([0] + [0.001] * (features.shape[1] - 1))
    for _ in range(20):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (probs - examples.target.to_numpy()) / len(features)
            + ridge @ weights
        )
        weights -= np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features / len(features) + ridge,
            gradient,
        )

    predictions = (
        purchase_propensity_logit(spark, data_dir, str(tmp_path))
        .orderBy("user_id", "offer_id")
        .toPandas()
    )
    assert predictions.target.tolist() == examples.target.tolist()
    assert predictions.probability.tolist() == pytest.approx(probs, abs=1e-7)
    assert pq.read_table(tmp_path / "propensity_weights")[
        "weight"
    ].to_pylist() == pytest.approx(weights, abs=1e-5)


def test_logistic_regression_handles_single_class(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        users=[make_user("u")],
        offers_train=[offer("o")],
        visits=[view("u", "o", NOON, 1)],
    )
    assert collect_tuples(purchase_propensity_logit(spark, data_dir)) == [
        ("u", "o", 1, 1.0)
    ]


def test_latent_factor_ranking_matches_saved_factors_and_ranks_purchased_category_first(
    spark, planted, planted_dir, tmp_path
):
    recommendations = defaultdict(list)
    for user_id, _, offer_id, affinity in sorted(
        collect_tuples(latent_factor_top10(spark, planted_dir, str(tmp_path)))
    ):
        recommendations[user_id].append((offer_id, affinity))
    user_factors = dict(
        collect_tuples(pq.read_table(tmp_path / "latent_factors" / "users"))
    )
    category_factors = {
        row[:2]: row[2]
        for row in collect_tuples(pq.read_table(tmp_path / "latent_factors" / "kinds"))
    }
    offers = planted["offers_train"] + planted["offers_test"]
    category_by_offer = {
        row["offer_id"]: (row["capsule_text"], row["pref_name"]) for row in offers
    }
    purchased = {
        (row["user_id"], category_by_offer[row["offer_id"]])
        for row in planted["purchases"]
    }

    assert recommendations.keys() == {user_id for user_id, _ in purchased}
    scorable_ids = [
        row["offer_id"]
        for row in planted["offers_test"]
        if category_by_offer[row["offer_id"]] in category_factors
    ]
    for user_id, ranked_offers in recommendations.items():
        expected = sorted(
            (
                -np.dot(
                    user_factors[user_id],
                    category_factors[category_by_offer[candidate_id]],
                ),
                candidate_id,
            )
            for candidate_id in scorable_ids
        )[:10]
        assert ranked_offers == [
            (candidate_id, pytest.approx(-neg_affinity))
            for neg_affinity, candidate_id in expected
        ]
        assert (user_id, category_by_offer[ranked_offers[0][0]]) in purchased


def test_segments_are_compact_and_distances_match_centroids(
    spark, sample_dir, tmp_path
):
    pairs = (
        connect_duckdb(sample_dir)
        .sql(
            "SELECT DISTINCT user_id, offer_id, genre_name FROM purchases JOIN offers_train USING (offer_id)"
        )
        .df()
        .dropna()
    )
    genre_shares = pd.crosstab(pairs.user_id, pairs.genre_name, normalize="index")
    assignments = (
        user_taste_segments(spark, sample_dir, str(tmp_path))
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    centroids = genre_shares.groupby(assignments.segment).mean()
    sq_distances = ((genre_shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert assignments.n_offers.to_dict() == Counter(
        pairs.user_id
    ) and centroids.index.tolist() == list(range(8))
    assert assignments.sq_distance.tolist() == pytest.approx(
        sq_distances[range(len(assignments)), assignments.segment]
    )
    assert np.mean(sq_distances.argmin(axis=1) == assignments.segment) >= 0.95
    assert (
        assignments.sq_distance.sum()
        <= 0.6 * ((genre_shares - genre_shares.mean()) ** 2).to_numpy().sum()
    )
    assert {
        row[0]: row[1]
        for row in collect_tuples(pq.read_table(tmp_path / "taste_segments"))
    } == Counter(assignments.segment)


def test_few_distinct_genre_distributions_get_one_segment_each(spark, tmp_path):
    baskets = {"ann": "a", "bob": "a", "cat": "ab", "dan": "b"}
    data_dir = write_tables(
        tmp_path,
        offers_train=[offer(offer_id, genre_name=offer_id) for offer_id in "ab"],
        purchases=[
            make_purchase_line("p", user_id, offer_id)
            for user_id, offer_ids in baskets.items()
            for offer_id in offer_ids
        ],
    )
    assignments = {
        row[0]: row[2:] for row in collect_tuples(user_taste_segments(spark, data_dir))
    }
    assert assignments["ann"] == assignments["bob"] and set(assignments.values()) == {
        (0, 0),
        (1, 0),
        (2, 0),
    }


@pytest.mark.parametrize(
    "job", [purchase_propensity_logit, latent_factor_top10, user_taste_segments]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
