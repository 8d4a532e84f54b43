"""Tests for shuffle, broadcast and memory usage of jobs over the large logs. All IDs and events are synthetic."""

import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from offerrank.incremental.counters import CounterTable
from offerrank.lists.backtests import weekly_map_backtest
from offerrank.operators.joins import (
    BROADCAST_SETTING,
    semi_join_filter,
    prefilter_by_key_hash,
)
from offerrank.operators.skew import HOT_KEY_SETTING
from offerrank.plans.counters import add_model_counters
from offerrank.plans.negatives import negative_examples
from offerrank.plans.positives import join_display_intervals
from offerrank.plans.wide_tables import visit_wide_tables
from offerrank.reports import quality
from offerrank.reports.assumptions import doubtful_negatives
from offerrank.sources.exports import profile_columns
from offerrank.sources.tables import open_tables
from offerrank.streaming.sessions import VisitSessions, sessionize
from offerrank.streaming.view_labels import ViewLabels
from offerrank.streaming.visit_log import VisitIngest
from tests.made_up import (
    DAY,
    HOUR,
    LOCATIONS,
    NOON,
    SECOND,
    make_purchase_line,
    make_listing,
    offer,
    roster,
    make_user,
    view,
    write_tables,
)
from tests.support import assert_same_rows, get_executed_plan, settings, collect_tuples
from tests.test_streaming import drain, write_landing_files


def make_hashed_id(*parts) -> str:
    return hashlib.md5(repr(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def site():
    """Generate 6,000 sessions over one week, each with five views of two offers and one purchase."""
    rng = random.Random(1)
    user_ids = [make_hashed_id("user", n) for n in range(1500)]
    offers = [
        offer(
            make_hashed_id("offer", n),
            NOON + n % 7 * DAY,
            genre_name=str(n % 9),
            pref_name="p",
        )
        for n in range(700)
    ]
    purchases, visits = [], []
    for n in range(6000):
        buyer_id, viewed_offers = rng.choice(user_ids), rng.sample(offers, 2)
        session_start = viewed_offers[0]["dispfrom"] + rng.randrange(86_400) * SECOND
        purchases.append(
            make_purchase_line(
                make_hashed_id("purchase", n),
                buyer_id,
                viewed_offers[0]["offer_id"],
                session_start + HOUR,
            )
        )
        visits += [
            view(
                buyer_id,
                viewed_offers[step % 2]["offer_id"],
                session_start + 300 * step * SECOND,
            )
            for step in range(5)
        ]
    rng.shuffle(visits)
    user_tables = {
        "users": [make_user(user_id) for user_id in user_ids],
        "roster": roster(user_ids),
    }
    return user_tables | {
        "offers_train": offers,
        "purchases": purchases,
        "visits": visits,
        "locations": LOCATIONS,
    }


@pytest.fixture(scope="module")
def site_dir(tmp_path_factory, site):
    return write_tables(tmp_path_factory.mktemp("site"), **site)


@pytest.fixture
def shuffled(spark):
    """Disable automatic broadcast joins and yield a function returning the bytes shuffled since the test began."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda: sum(
            spark._jvm.java.io.File(str(path)).length()
            for path in list_shuffle_files() - existing_files
        )


def test_negative_sampling_does_not_shuffle_individual_samples(
    spark, site, site_dir, shuffled
):
    assert negative_examples(spark, site_dir).count() == 9 * len(site["purchases"])
    assert shuffled() / len(site["purchases"]) < 600


def test_unmatched_negatives_and_views_are_shuffled_only_as_hashes(
    spark, site, site_dir, shuffled
):
    sampled_pairs = collect_tuples(
        negative_examples(spark, site_dir).select("user_id", "offer_id")
    )
    sampling_bytes = shuffled()
    actual = collect_tuples(doubtful_negatives(spark, site_dir))
    assert {row[:2] for row in actual} == set(sampled_pairs) & {
        (row["user_id"], row["offer_id"]) for row in site["visits"]
    }
    assert actual and (shuffled() - 2 * sampling_bytes) / len(sampled_pairs) < 30


@pytest.mark.parametrize(
    ("limit", "kept"),
    [("2", [[3, 4], [3, 3, 4, 4]]), ("1", [[1, 2, 3, 4], [3, 3, 4, 4, 5, 5]])],
)
def test_hash_prefilter_applies_only_when_matches_fit_broadcast_limit(
    spark, limit, kept
):
    with settings(spark, {BROADCAST_SETTING: limit}):
        filtered_dfs = prefilter_by_key_hash(
            spark.range(1, 5), spark.range(3, 6).union(spark.range(3, 6)), ["id"]
        )
        assert [
            sorted(key for (key,) in collect_tuples(df)) for df in filtered_dfs
        ] == kept


def test_wide_candidates_join_offer_columns_without_shuffle(spark, tmp_path, shuffled):
    data_dir = write_tables(
        tmp_path,
        users=[
            make_user(make_hashed_id("user", n), pref_name="home") for n in range(1000)
        ],
        offer_areas_test=[
            make_listing(make_hashed_id("offer", n), "home") for n in range(200)
        ],
        locations=[{"pref_name": "home", "latitude": 35.0, "longitude": 138.0}],
    )
    assert ("candidates", 200_000, "pref_name_home", 200_000) in collect_tuples(
        visit_wide_tables(spark, data_dir, data_dir)
    )
    assert shuffled() / 200_000 < 3


def test_labelling_shuffles_views_once_end_to_end(
    spark, site, site_dir, shuffled, tmp_path
):
    write_landing_files(
        tmp_path, "all", visits=site["visits"], purchases=site["purchases"]
    )
    n_views = len(drain(ViewLabels, spark, site_dir, tmp_path))
    assert shuffled() / n_views < 120


def test_late_purchase_relabels_hot_key_across_midnight(
    spark, empty_dir, at_scale, tmp_path
):
    view_times = [NOON + step * HOUR / 2 for step in range(60)]
    purchase_time = NOON + DAY + HOUR
    write_landing_files(
        tmp_path,
        "first",
        visits=[view("u", "a", time) for time in view_times * 2],
        purchases=[],
    )
    drain(ViewLabels, spark, empty_dir, tmp_path)
    write_landing_files(
        tmp_path, "late", purchases=[make_purchase_line("p", "u", "a", purchase_time)]
    )
    labels = [
        (
            (1, purchase_time)
            if purchase_time - DAY <= time <= purchase_time
            else (0, None)
        )
        for time in view_times
    ]
    expected = [("u", "a", time, *label) for time, label in zip(view_times, labels)]
    assert sorted(drain(ViewLabels, spark, empty_dir, tmp_path)) == expected


def test_ingest_shuffles_each_view_once(spark, site, site_dir, shuffled, tmp_path):
    write_landing_files(tmp_path, "all", visits=site["visits"])
    n_views = len(drain(VisitIngest, spark, site_dir, tmp_path))
    assert shuffled() / n_views < 110


def test_sessionization_shuffles_once_without_skew(
    spark, site, site_dir, shuffled, tmp_path
):
    write_landing_files(tmp_path, "all", visits=site["visits"])
    assert sum(
        row[3] for row in drain(VisitSessions, spark, site_dir, tmp_path)
    ) == len(site["visits"])
    assert shuffled() / len(site["visits"]) < 90


def test_hot_key_handling_produces_same_sessions(spark, site_dir):
    visits = open_tables(spark, site_dir).visits
    expected = sessionize(visits).toArrow()
    with settings(spark, {HOT_KEY_SETTING: "25"}):
        assert_same_rows(sessionize(visits), expected)


def test_visit_batch_is_counted_and_merged_in_one_pass(
    spark, site, site_dir, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    written_row_counts = []

    def spy_write(writer, *args, **options):
        written_row_counts.append(
            writer._df.count() if "user_id" in writer._df.columns else 0
        )
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    visits = open_tables(spark, site_dir).visits
    counters = CounterTable(spark, str(tmp_path))
    for condition in ("user_id < '4'", "user_id >= '4'"):
        counters.merge(condition, visits.where(condition))
    assert counters.read().count() == sum(written_row_counts) == len(site["visits"])


def test_oversized_display_intervals_and_semi_join_keys_are_not_broadcast(
    spark, site_dir
):
    tables = open_tables(spark, site_dir)
    with settings(spark, {BROADCAST_SETTING: "100"}):
        filtered_purchases = tables.purchases.transform(
            semi_join_filter(tables.users, ["user_id"])
        )
        assert "Broadcast" not in get_executed_plan(
            join_display_intervals(filtered_purchases, tables.offers_train)
        )


def test_integrity_rules_do_not_broadcast_large_tables_or_shuffle_visits(
    spark, site_dir
):
    with settings(spark, {BROADCAST_SETTING: "100"}):
        plans = [
            get_executed_plan(joined_df)
            for _, joined_df, _ in quality._build_integrity_rules(
                open_tables(spark, site_dir)
            )
        ]
    purchases_plan, visits_plan, *_, roster_plan = plans
    assert [
        plan.count("SortMergeJoin")
        for plan in (purchases_plan, visits_plan, roster_plan)
    ] == [2, 0, 1]


def test_profiling_scans_each_column_separately(spark, site_dir):
    profile = profile_columns(
        {
            "purchases": open_tables(spark, site_dir).purchases.select(
                "purchase_id", "offer_id"
            )
        }
    )
    assert ("purchases", "purchase_id", 6000, 0, 6000, 32 * 6000) in collect_tuples(
        profile
    )
    assert get_executed_plan(profile).count("FileScan") == 2


def test_counters_and_user_join_share_one_shuffle(spark, site, site_dir, shuffled):
    tables = open_tables(spark, site_dir)
    assert len(
        collect_tuples(add_model_counters(tables.visits).join(tables.users, "user_id"))
    ) == len(site["visits"])
    assert shuffled() / len(site["visits"]) < 50
