"""Streaming results must match a single batch over all rows despite out-of-order events, restarts and crashes."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from offerrank.jobs import STREAM_JOBS
from offerrank.sources.batch_tables import AppendTable
from offerrank.sources.tables import open_tables
from offerrank.streaming.aggregates import OfferDemand, PairCounters
from offerrank.streaming.purchases import ListRefresh, PositivePairs
from offerrank.streaming.sessions import VisitSessions
from offerrank.streaming.view_labels import ViewLabels
from offerrank.streaming.visit_log import RetainedVisits, VisitIngest
from tests.made_up import (
    DAY,
    HOUR,
    NOON,
    to_arrow_table,
    make_purchase_line,
    offer,
    view,
    write_tables,
)
from tests.support import run_reference_query, run_concurrently, collect_tuples


def write_landing_files(base_dir, name, **logs):
    for table, rows in logs.items():
        (base_dir / "landing" / table).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(table, rows),
            base_dir / "landing" / table / f"{name}.parquet",
        )


def drain(job_class, spark, data_dir, base_dir) -> list[tuple]:
    job = job_class(
        open_tables(spark, data_dir),
        f"{base_dir}/landing",
        f"{base_dir}/job",
        max_files=1,
    )
    job.drain()
    return collect_tuples(job.read())


@pytest.fixture(scope="module")
def replay(spark, awkward, awkward_dir, tmp_path_factory):
    """Run two micro-batches per job, simulate a crash by deleting the last checkpoint commit, then run a third."""
    logs = {
        table: random.Random(13).sample(awkward[table], len(awkward[table]))
        for table in ("visits", "purchases")
    }

    def run_with_crash(job_class, base_dir):
        for batch_id in range(2):
            write_landing_files(
                base_dir,
                batch_id,
                **{table: rows[batch_id::3] for table, rows in logs.items()},
            )
        drain(job_class, spark, awkward_dir, base_dir)
        for name in ("1", ".1.crc"):
            (base_dir / "job" / "checkpoint" / "commits" / name).unlink()
        write_landing_files(
            base_dir, 2, **{table: rows[2::3] for table, rows in logs.items()}
        )
        return Counter(drain(job_class, spark, awkward_dir, base_dir))

    job_classes = [
        job_class for name, job_class in STREAM_JOBS.items() if name != "visit_scoring"
    ]
    futures = run_concurrently(
        {
            job_class: partial(
                run_with_crash, job_class, tmp_path_factory.mktemp("stream")
            )
            for job_class in job_classes
        }
    )
    return lambda job_class: futures[job_class].result()


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        if all(row[key] is not None for key in keys):
            groups[tuple(row[key] for key in keys)].append(row)
    return groups


def get_event_times(rows):
    return [row["i_date"] for row in rows]


def count_purchases(rows):
    return sum(row["purchase_flg"] for row in rows)


def test_ingest_deduplicates_views(replay, awkward):
    views = {
        row[:-1] for row in collect_tuples(to_arrow_table("visits", awkward["visits"]))
    }
    assert replay(VisitIngest) == Counter((*row, f"{row[2]:%Y-%m}") for row in views)


def test_pair_counters(replay, awkward):
    assert replay(PairCounters) == Counter(
        (
            *pair,
            len(rows),
            count_purchases(rows),
            min(get_event_times(rows)),
            max(get_event_times(rows)),
        )
        + (max(count_purchases(rows) - 1, 0), max(len(rows) - 2, 0))
        for pair, rows in group_rows(awkward["visits"], "user_id", "offer_id").items()
    )


def test_offer_demand(replay, awkward):
    def assign_sliding_windows(row):
        latest_start = row["i_date"].replace(
            hour=row["i_date"].hour // 6 * 6, minute=0, second=0, microsecond=0
        )
        return [
            row | {"start": latest_start - 6 * offset * HOUR} for offset in range(4)
        ]

    window_groups = group_rows(
        (
            windowed
            for row in awkward["visits"]
            for windowed in assign_sliding_windows(row)
        ),
        "offer_id",
        "start",
    )
    assert replay(OfferDemand) == Counter(
        (
            offer_id,
            start,
            start + DAY,
            len(rows),
            count_purchases(rows),
            count_purchases(rows) / len(rows),
        )
        for (offer_id, start), rows in window_groups.items()
    )


def test_retained_visits_match_training_rows_and_warm_candidates(replay, awkward_dir):
    expected = Counter(
        (row["user_id"], row["offer_id"], row["purchase_flg"], is_test, row["distance"])
        for is_test, name in enumerate(["visit_training_set", "visit_candidates"])
        for row in run_reference_query(awkward_dir, name).to_pylist()
        if row.get("warm", True)
    )
    actual = replay(RetainedVisits).elements()
    assert (
        Counter(
            (*pair, flag, is_test, distance)
            for *pair, _, flag, is_test, _, _, distance in actual
        )
        == expected
    )


def test_sessions(replay, awkward):
    sessions = []
    for visits in group_rows(
        sorted(awkward["visits"], key=lambda row: row["i_date"]), "user_id"
    ).values():
        for previous, visit in zip([None, *visits], visits):
            if not previous or visit["i_date"] - previous["i_date"] >= timedelta(
                minutes=30
            ):
                sessions.append([])
            sessions[-1].append(visit)
    assert replay(VisitSessions) == Counter(
        (
            rows[0]["user_id"],
            min(get_event_times(rows)),
            max(get_event_times(rows)),
            len(rows),
            len(group_rows(rows, "offer_id")),
            count_purchases(rows),
        )
        for rows in sessions
    )


def test_late_visit_merges_two_sessions(spark, empty_dir, tmp_path):
    write_landing_files(
        tmp_path,
        "first",
        visits=[
            view("u", "a", NOON + hours * HOUR) for hours in (-0.4, 0, 0.9, 1.3, 1.8)
        ],
    )
    assert len(drain(VisitSessions, spark, empty_dir, tmp_path)) == 3
    write_landing_files(
        tmp_path, "late", visits=[view("u", "b", NOON + 0.45 * HOUR, 1)]
    )
    assert sorted(drain(VisitSessions, spark, empty_dir, tmp_path)) == [
        ("u", NOON - 0.4 * HOUR, NOON + 1.3 * HOUR, 5, 2, 1),
        ("u", NOON + 1.8 * HOUR, NOON + 1.8 * HOUR, 1, 1, 0),
    ]


def test_visit_extends_multi_day_session(spark, empty_dir, tmp_path):
    write_landing_files(
        tmp_path,
        "first",
        visits=[view("u", "a", NOON + step * HOUR / 3) for step in range(300)],
    )
    drain(VisitSessions, spark, empty_dir, tmp_path)
    write_landing_files(tmp_path, "next", visits=[view("u", "a", NOON + 100 * HOUR)])
    assert drain(VisitSessions, spark, empty_dir, tmp_path) == [
        ("u", NOON, NOON + 100 * HOUR, 301, 1, 0)
    ]


@pytest.mark.parametrize(
    "kind", [VisitSessions, ViewLabels, PositivePairs, ListRefresh]
)
def test_small_batch_with_late_row_prunes_partitions(
    spark, tmp_path, monkeypatch, kind
):
    def make_logs(*events):
        return {
            "visits": [view(*event) for event in events],
            "purchases": [make_purchase_line(str(event), *event) for event in events],
        }

    def spy_read(table, parts=None):
        stored_partitions = table.latest().runs.keys()
        read_fractions.append(
            len(stored_partitions if parts is None else stored_partitions & set(parts))
            / len(stored_partitions)
        )
        return original_read(table, parts)

    original_read = AppendTable.read
    read_fractions = []
    data_dir = write_tables(
        tmp_path / "tables", offers_train=[offer("a", NOON, NOON + 99 * DAY)]
    )
    job = kind(open_tables(spark, data_dir), f"{tmp_path}/landing", f"{tmp_path}/job")
    write_landing_files(
        tmp_path,
        "month",
        **make_logs(*((f"u{i}", "a", NOON + i % 30 * DAY) for i in range(90))),
    )
    job.drain()
    write_landing_files(
        tmp_path, "small", **make_logs(("u1", "a", NOON), ("u1", "a", NOON + 30 * DAY))
    )
    monkeypatch.setattr(AppendTable, "read", spy_read)
    job.drain()
    assert 0 < max(read_fractions) <= 0.2


def test_view_labels(replay, awkward):
    purchases_by_pair = group_rows(awkward["purchases"], "user_id", "offer_id")
    expected = Counter()
    for user_id, offer_id, view_time in group_rows(
        awkward["visits"], "user_id", "offer_id", "i_date"
    ):
        matches = [
            time
            for time in get_event_times(purchases_by_pair[user_id, offer_id])
            if view_time <= time <= view_time + DAY
        ]
        expected[
            user_id, offer_id, view_time, int(bool(matches)), min(matches, default=None)
        ] += 1
    assert replay(ViewLabels) == expected


def test_positive_pairs(replay, awkward_dir):
    examples = group_rows(
        run_reference_query(awkward_dir, "positive_examples").to_pylist(),
        "user_id",
        "offer_id",
    )
    expected = Counter(
        (*pair, len(rows), min(get_event_times(rows)))
        for pair, rows in examples.items()
    )
    assert replay(PositivePairs) == expected


def test_earlier_purchase_line_from_another_user_retracts_pair(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables", offers_train=[offer("a")])
    write_landing_files(
        tmp_path, "first", purchases=[make_purchase_line("p", "ann", "a", NOON + HOUR)]
    )
    assert drain(PositivePairs, spark, data_dir, tmp_path) == [
        ("ann", "a", 1, NOON + HOUR)
    ]
    write_landing_files(
        tmp_path, "late", purchases=[make_purchase_line("p", "bob", "a", NOON)]
    )
    assert drain(PositivePairs, spark, data_dir, tmp_path) == [("bob", "a", 1, NOON)]


def test_list_refresh(replay, awkward, awkward_dir):
    recommendations = group_rows(
        run_reference_query(awkward_dir, "content_profile_top10")
        .sort_by("rank")
        .to_pylist(),
        "user_id",
    )
    train_offer_ids = {row["offer_id"] for row in awkward["offers_train"]}
    assert replay(ListRefresh) == Counter(
        (
            *user_key,
            len(train_offer_ids & {row["offer_id"] for row in rows}),
            " ".join(row["offer_id"] for row in recommendations[user_key]),
        )
        + (max(get_event_times(rows)),)
        for user_key, rows in group_rows(awkward["purchases"], "user_id").items()
    )
