"""Tests for the side outputs written by the dataset and report jobs."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from offerrank.lists.nearby import daily_eligible_lists, nearest_offer_lists
from offerrank.plans.labels import shuffled_training_rows
from offerrank.plans.users import located_users
from offerrank.plans.visit import PruningSettings, training_rows
from offerrank.plans.wide_tables import content_wide_tables, visit_wide_tables
from offerrank.reports.assumptions import coordinate_rounding_effect
from offerrank.reports.quality import source_integrity_report
from offerrank.reports.training_data import time_split_class_balance
from offerrank.sources.tables import open_tables
from tests.made_up import (
    make_purchase_line,
    make_listing,
    offer,
    make_user,
    view,
    write_tables,
)
from tests.support import read_csv_lines, connect_duckdb, settings, collect_tuples


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_output_preserves_roster_order_and_empty_lists(
    spark, awkward_dir, at_scale, tmp_path, single_file
):
    recommendations = collect_tuples(
        nearest_offer_lists(spark, awkward_dir, str(tmp_path), single_file).orderBy(
            "line_no"
        )
    )
    headers, lines = read_csv_lines(tmp_path / "nearest_offer_lists")
    assert headers == {"USER_ID_hash,PURCHASED_COUPONS"}
    assert lines == [f"{user_id},{offers}" for user_id, _, _, offers in recommendations]
    assert "nobody," in lines
    assert (tmp_path / "nearest_offer_lists").is_file() == single_file


def test_wide_content_candidates_match_training_columns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        users=[make_user("u", sex_id="f")],
        offers_train=[offer("a", genre_name="old"), offer("b", genre_name="both")],
        offers_test=[offer("c", genre_name="both"), offer("d", genre_name="new")],
        purchases=[make_purchase_line("p", "u", "a")],
    )
    content_wide_tables(spark, data_dir, data_dir)
    output_dir = tmp_path / "content_wide_tables"
    training = pq.read_table(output_dir / "training_set")
    candidates = pq.read_table(output_dir / "candidates")
    assert candidates.column_names == training.drop_columns("target").column_names
    selected_columns = [
        name
        for name in candidates.column_names
        if name.startswith(("offer_id", "genre_name", "sex_id"))
    ]
    assert selected_columns == [
        "offer_id",
        "genre_name_both",
        "genre_name_old",
        "sex_id_f",
    ]
    assert sorted(collect_tuples(training.select([*selected_columns, "target"]))) == [
        ("a", 0, 1, 1, 1),
        ("b", 1, 0, 1, 0),
    ]
    assert sorted(collect_tuples(candidates.select(selected_columns))) == [
        ("c", 1, 0, 1),
        ("d", 0, 0, 1),
    ]


def test_half_precision_rounding_affects_radius_filter_and_can_be_disabled(
    spark, tmp_path
):
    longitudes = {"home": 138.0, "edge": 139.82}
    data_dir = write_tables(
        tmp_path,
        users=[make_user("u", pref_name="home")],
        offer_areas_train=[make_listing("o", "edge")] * 2,
        visits=[view("u", "o")] * 3,
        locations=[
            {"pref_name": name, "latitude": 35.0, "longitude": lon}
            for name, lon in longitudes.items()
        ],
    )
    tables = open_tables(spark, data_dir)
    assert (
        training_rows(tables).count(),
        training_rows(tables, PruningSettings(half_precision=False)).count(),
    ) == (0, 6)
    report = collect_tuples(coordinate_rounding_effect(spark, data_dir))
    assert report == [("home", "edge", pytest.approx(1.82**2), 1.875**2, "lost", 6)]


def test_shuffle_is_a_seeded_permutation_written_in_order(
    spark, sample_dir, tmp_path, request
):
    baseline = (
        shuffled_training_rows(spark, sample_dir)
        .toPandas()
        .sort_values("row_pos", ignore_index=True)
    )
    request.getfixturevalue("at_scale")
    shuffled_training_rows(spark, sample_dir, str(tmp_path))
    part_files = sorted(tmp_path.glob("*/part-*"))

    assert len(part_files) > 1
    assert pq.read_table(part_files).to_pandas().equals(baseline)
    assert baseline.row_pos.tolist() == list(range(1, len(baseline) + 1))
    pairs_sql = "SELECT user_id, offer_id, max(purchase_flg) FROM visits WHERE user_id IS NOT NULL GROUP BY ALL"
    assert sorted(zip(baseline.user_id, baseline.offer_id, baseline.target)) == sorted(
        connect_duckdb(sample_dir).sql(pairs_sql).fetchall()
    )

    reseeded = shuffled_training_rows(spark, sample_dir, seed=1).toPandas()
    merged = baseline.merge(reseeded, on=["user_id", "offer_id", "target"])
    for column in ("user_id", "offer_id", "target", "row_pos_y"):
        assert abs(np.corrcoef(merged.row_pos_x, merged[column].rank())[0, 1]) < 0.05


def test_integrity_report_writes_all_violations(spark, awkward_dir, tmp_path):
    report = collect_tuples(source_integrity_report(spark, awkward_dir, str(tmp_path)))
    violations = collect_tuples(spark.read.parquet(f"{tmp_path}/integrity_violations"))
    assert Counter(rule for rule, _ in violations) == {
        rule: n_violations for rule, _, n_violations in report
    }
    assert any(
        rule == "roster_unknown_user" and '"user_id":"nobody"' in record
        for rule, record in violations
    )


def test_time_split_and_daily_list_outputs_are_partitioned(
    spark, awkward_dir, tmp_path
):
    for split, n_negatives, n_positives, _, _ in collect_tuples(
        time_split_class_balance(spark, awkward_dir, str(tmp_path))
    ):
        assert (
            pq.read_table(tmp_path / "visit_time_split" / f"split={split}").num_rows
            == n_negatives + n_positives
        )
    daily_eligible_lists(spark, awkward_dir, str(tmp_path))
    partitions = sorted(
        path.name for path in tmp_path.glob("daily_eligible_lists/list_date=*")
    )
    assert partitions == [f"list_date=2012-06-{day}" for day in range(24, 31)]
