"""Tests for the CLI commands. The main `recommend` tests are with the recommender tests."""

import pyarrow.parquet as pq
import pytest

from offerrank.cli import main
from offerrank.incremental.purchase_history import PurchaseHistory
from offerrank.jobs import BATCH_JOBS
from tests.made_up import (
    to_arrow_table,
    export_as_csv,
    make_purchase_line,
    offer,
    write_tables,
)
from tests.support import assert_same_rows, run_reference_query, collect_tuples


def test_jobs_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    assert (
        dict(
            line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
        ).keys()
        == BATCH_JOBS.keys()
    )


def test_loads_csv_exports_and_runs_job(spark, awkward, awkward_dir, tmp_path):
    assert (
        main(
            [
                "load",
                "--source",
                export_as_csv(tmp_path / "csv", awkward),
                "--output",
                f"{tmp_path}/tables",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "run",
                "offer_funnel",
                "--data",
                f"{tmp_path}/tables",
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert_same_rows(
        pq.read_table(tmp_path / "results" / "offer_funnel"),
        run_reference_query(awkward_dir, "offer_funnel"),
    )


def test_merge_is_idempotent(spark, awkward, awkward_dir, tmp_path):
    for _ in range(2):
        assert (
            main(
                [
                    "merge",
                    "history",
                    "--data",
                    awkward_dir,
                    "--label",
                    "monday",
                    "--output",
                    str(tmp_path),
                ]
            )
            == 0
        )
    line_count = (
        PurchaseHistory(spark, f"{tmp_path}/history")
        .read()
        .groupBy()
        .sum("n_lines")
        .first()[0]
    )
    assert line_count == len(awkward["purchases"])


def test_stream_ingests_visits_from_landing_directory(
    spark, awkward, awkward_dir, tmp_path
):
    (tmp_path / "visits").mkdir()
    pq.write_table(
        to_arrow_table("visits", awkward["visits"][:1] * 3),
        tmp_path / "visits" / "first.parquet",
    )
    path_args = [
        "--landing",
        str(tmp_path),
        "--data",
        awkward_dir,
        "--output",
        str(tmp_path),
    ]
    assert main(["stream", "visit_ingest", *path_args]) == 0
    assert spark.read.parquet(f"{tmp_path}/visit_ingest/visit_log").count() == 1


def test_evaluate_scores_lists_against_test_offer_purchases(spark, tmp_path):
    user_offer_pairs = [
        ("ann", "1"),
        ("ann", "3"),
        ("ann", "3"),
        ("bob", "past"),
        ("unlisted", "1"),
    ]
    purchases = [make_purchase_line("p", *pair) for pair in user_offer_pairs]
    data_dir = write_tables(
        tmp_path, offers_test=list(map(offer, "123")), test_week_purchases=purchases
    )
    (tmp_path / "lists.csv").write_text(
        "USER_ID_hash,PURCHASED_COUPONS\nann,1 2 3\nbob,1\ncat,\n"
    )
    assert (
        main(
            [
                "evaluate",
                "--lists",
                f"{tmp_path}/lists.csv",
                "--data",
                data_dir,
                "--output",
                data_dir,
            ]
        )
        == 0
    )
    assert collect_tuples(pq.read_table(tmp_path / "evaluation")) == [
        (3, 1, 2, pytest.approx(5 / 6 / 3))
    ]


def test_time_split_is_configurable(spark, awkward_dir, tmp_path):
    path_args = ["--data", awkward_dir, "--output", str(tmp_path)]
    assert (
        main(
            [
                "run",
                "baseline_score_metrics",
                *path_args,
                "--start",
                "2012-06-01",
                "--weeks",
                "52",
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "results" / "baseline_score_metrics")[
        "split"
    ].to_pylist() == ["train"]


def test_recommend_rejects_unsupported_model_setting(
    spark, empty_dir, tmp_path, capsys
):
    assert (
        main(
            [
                "recommend",
                "--data",
                empty_dir,
                "--output",
                str(tmp_path),
                "--model",
                "visit",
                "--trees",
                "3",
            ]
        )
        == 2
    )
    assert "the visit model has no setting trees" in capsys.readouterr().err
