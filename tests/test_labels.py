"""Tests for positive and negative examples and the content table built from them."""

from collections import Counter, defaultdict

import pyarrow.compute as pc
import pytest
from offerrank.plans.negatives import negative_examples
from offerrank.plans.positives import positive_examples
from offerrank.reports.assumptions import doubtful_negatives
from tests.made_up import (
    DAY,
    HOUR,
    NOON,
    SECOND,
    make_purchase_line,
    offer,
    make_user,
    view,
    write_tables,
)
from tests.support import run_reference_query, settings, collect_tuples


def group_negatives_by_purchase(negatives_df) -> dict[str, list[str]]:
    offers_by_purchase = defaultdict(list)
    for purchase_id, draw, _, _, offer_id, target in sorted(
        collect_tuples(negatives_df)
    ):
        offers_by_purchase[purchase_id].append(offer_id)
        assert (draw, target) == (len(offers_by_purchase[purchase_id]), 0)
    return offers_by_purchase


def test_positives_use_inclusive_display_window_and_full_purchase_history(
    spark, tmp_path
):
    display_end = NOON + 2 * DAY
    data_dir = write_tables(
        tmp_path,
        offers_train=[offer("a"), offer("b", NOON, display_end + 9 * DAY)],
        purchases=[
            make_purchase_line("at start", "u1", "a", NOON),
            make_purchase_line("at end", "u2", "a", display_end),
            make_purchase_line("too late", "u3", "a", display_end + SECOND),
            make_purchase_line("also too late", "u4", "a", display_end + 20 * DAY),
            make_purchase_line("while both show", "u4", "b", NOON + HOUR),
        ],
    )
    assert sorted(
        row[:2] for row in collect_tuples(positive_examples(spark, data_dir))
    ) == [
        ("at end", "a"),
        ("at start", "a"),
        ("while both show", "a"),
        ("while both show", "b"),
    ]


def test_negatives_fill_quota_from_candidate_pool_regardless_of_row_order(
    spark, awkward, awkward_dir, tmp_path, request
):
    candidate_pools = defaultdict(set)
    for row in run_reference_query(awkward_dir, "displayed_offers").to_pylist():
        if row["is_open"] and not row["is_bought"]:
            candidate_pools[row["purchase_id"]].add(row["offer_id"])
    negatives = group_negatives_by_purchase(negative_examples(spark, awkward_dir))

    assert (
        min(map(len, candidate_pools.values()))
        < 9
        < max(map(len, candidate_pools.values()))
    )
    assert negatives.keys() == candidate_pools.keys()
    for purchase_id, offer_ids in negatives.items():
        assert set(offer_ids) <= candidate_pools[purchase_id]
        assert (
            len(offer_ids)
            == len(set(offer_ids))
            == min(9, len(candidate_pools[purchase_id]))
        )

    request.getfixturevalue("at_scale")
    reversed_dir = write_tables(
        tmp_path, **{name: rows[::-1] for name, rows in awkward.items()}
    )
    assert (
        group_negatives_by_purchase(negative_examples(spark, reversed_dir)) == negatives
    )


def test_negatives_are_independent_of_tile_and_batch_size(
    spark, awkward_dir, monkeypatch
):
    expected = group_negatives_by_purchase(negative_examples(spark, awkward_dir))
    monkeypatch.setattr("offerrank.plans.negatives._TILE_BITS", 5)
    monkeypatch.setattr("offerrank.plans.negatives._PICKS_PER_PORTION", 70)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert (
            len(expected) > 64
            and group_negatives_by_purchase(negative_examples(spark, awkward_dir))
            == expected
        )


def test_negative_sampling_is_seeded_and_uniform_across_display_durations(
    spark, tmp_path
):
    offers = [
        offer(f"o{n}", NOON - n * n * HOUR, NOON + (1 + n % 7) ** 3 * HOUR)
        for n in range(45)
    ]
    purchases = [make_purchase_line(f"p{n}", "u", "o0") for n in range(2200)]
    data_dir = write_tables(
        tmp_path, users=[make_user("u")], offers_train=offers, purchases=purchases
    )
    negatives = group_negatives_by_purchase(negative_examples(spark, data_dir))

    # With 43 degrees of freedom, chi-squared exceeds 80 with probability below 0.001 under uniform sampling.
    for sample in (
        [offer_id for ids in negatives.values() for offer_id in ids],
        [ids[0] for ids in negatives.values()],
    ):
        counts, expected_count = Counter(sample), len(sample) / 44
        assert len(counts) == 44
        assert (
            sum(
                (count - expected_count) ** 2 / expected_count
                for count in counts.values()
            )
            < 80
        )
    assert len({frozenset(ids) for ids in negatives.values()}) == len(purchases)
    assert (
        group_negatives_by_purchase(negative_examples(spark, data_dir, seed=1))
        != negatives
    )


def test_samples_all_remaining_offers_when_most_are_purchased(spark, tmp_path):
    offers = [offer(f"o{n}") for n in range(600)]
    purchases = [make_purchase_line("p", "u", row["offer_id"]) for row in offers[3:]]
    data_dir = write_tables(
        tmp_path, users=[make_user("u")], offers_train=offers, purchases=purchases
    )
    assert sorted(
        group_negatives_by_purchase(negative_examples(spark, data_dir))["p"]
    ) == ["o0", "o1", "o2"]


def test_user_withdrawing_at_display_start_is_eligible(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        users=[
            make_user("on time", withdraw_date=NOON),
            make_user("gone", withdraw_date=NOON - SECOND),
        ],
        offers_train=[offer("a")],
        purchases=[
            make_purchase_line(user_id, user_id, "other")
            for user_id in ("on time", "gone", "unknown")
        ],
    )
    assert group_negatives_by_purchase(negative_examples(spark, data_dir)) == {
        "on time": ["a"]
    }


def test_flagged_visit_without_purchase_line_is_reported_as_doubtful_negative(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        users=[make_user("u")],
        offers_train=[
            offer(offer_id) for offer_id in ("on a line", "flagged", "viewed", "unseen")
        ],
        purchases=[
            make_purchase_line("p", "u", "on a line"),
            make_purchase_line("q", "u", "on a line"),
        ],
        visits=[
            view("u", "on a line", NOON, 1),
            view("u", "flagged", NOON, 1),
            *[view("u", "viewed")] * 3,
        ],
    )
    actual = sorted(collect_tuples(doubtful_negatives(spark, data_dir)))
    assert actual == [("u", "flagged", 2, 1, True), ("u", "viewed", 2, 3, False)]
