"""End-to-end tests on synthetic data where users buy cheap local offers, a pattern every model must learn."""

import re
from collections import defaultdict
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from offerrank.cli import main
from offerrank.models.trees import score
from tests.made_up import export_as_csv, view
from tests.support import read_csv_lines, collect_tuples


def check_lists(recommendations, output_dir, source_tables):
    users = {row["user_id"]: row for row in source_tables["users"]}
    offers = {row["offer_id"]: row for row in source_tables["offers_test"]}
    lists_by_profile = defaultdict(set)
    roster_key = itemgetter("user_id", "line_no")
    assert sorted(map(roster_key, recommendations)) == sorted(
        map(roster_key, source_tables["roster"])
    )
    for row in recommendations:
        ranked = list(
            zip(
                (-probability for probability in row["scores"]),
                row["purchased_coupons"].split(),
                strict=True,
            )
        )
        assert ranked == sorted(set(ranked)) and len(ranked) == row["n_offers"] <= 10
        assert all(0 <= probability <= 1 for probability in row["scores"])
        user = users.get(row["user_id"])
        if user is None:
            assert (row["purchased_coupons"], row["scores"]) == ("", [])
        elif user["pref_name"] != "nowhere" and row["user_id"] != "u003":
            lists_by_profile[user["sex_id"], user["age"], user["pref_name"]].add(
                row["purchased_coupons"]
            )
            top_offers = [offers[offer_id] for _, offer_id in ranked[:3]]
            assert all(
                offer["pref_name"] == user["pref_name"]
                and offer["discount_price"] < 1000
                for offer in top_offers
            )
    assert all(len(distinct_lists) == 1 for distinct_lists in lists_by_profile.values())

    (csv_path,) = output_dir.glob("*.csv")
    assert re.fullmatch(r"[a-z]+_\d{10}\.csv", csv_path.name)
    expected_lines = [
        f"{row['user_id']},{row['purchased_coupons']}"
        for row in sorted(recommendations, key=lambda row: row["line_no"])
    ]
    assert read_csv_lines(csv_path) == (
        {"USER_ID_hash,PURCHASED_COUPONS"},
        expected_lines,
    )


def brute_force_top_ten(scored_df) -> dict[str, list[str]]:
    """Return each user's top ten offers by brute force, using the maximum score per user-offer pair."""
    sort_keys_by_user = defaultdict(dict)
    for probability, user_id, offer_id in sorted(
        collect_tuples(scored_df.select("score", "user_id", "offer_id"))
    ):
        sort_keys_by_user[user_id][offer_id] = (-probability, offer_id)
    return {
        user_id: sorted(offers, key=offers.get)[:10]
        for user_id, offers in sort_keys_by_user.items()
    }


def test_run_with_missing_source_writes_no_output(spark, planted, tmp_path, capsys):
    source_dir = export_as_csv(
        tmp_path / "csv",
        {name: rows for name, rows in planted.items() if name != "roster"},
    )
    assert (
        main(
            [
                "recommend",
                "--source",
                source_dir,
                "--output",
                f"{tmp_path}/run",
                "--model",
                "visit",
            ]
        )
        == 2
    )
    assert "roster.csv" in capsys.readouterr().err
    assert not (tmp_path / "run").exists()
