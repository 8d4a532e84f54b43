"""Sessionization: a user's consecutive visits share a session if they are less than 30 minutes apart."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lag, lit, when

from offerrank.functions.times import floor_div, epoch_micros
from offerrank.operators.skew import HotKeys
from offerrank.plans.counters import get_signed_in_visits
from offerrank.sources.schemas import VISIT_CORE_COLUMNS, project_schema
from offerrank.sources.storage import COMPACT_CODEC, materialize
from offerrank.streaming.revising import (
    EVENT_DAY,
    RecomputeJob,
    Revision,
    get_covered_days,
    filter_within_periods,
)

SESSION_GAP = timedelta(minutes=30)
# Partition for the rare sessions longer than a day. All other sessions are partitioned by start date.
_LONG = "long"


def sessionize(visits: DataFrame) -> DataFrame:
    """Aggregate visits into one row per user and session. Visits of non-hot users are shuffled only once."""
    hot_keys = HotKeys.find(visits, ["user_id"])
    if not hot_keys.any(["user_id"]):
        return _sessionize_by_user(visits)
    is_hot = hot_keys.holds(["user_id"])
    return _sessionize_by_user(visits.where(~is_hot)).unionByName(
        _sessionize_by_time_bucket(visits.where(is_hot))
    )


def _sessionize_by_user(visits: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("i_date")
    event_time = col("i_date")
    is_same_session = event_time - lag(event_time).over(user_window) < lit(SESSION_GAP)
    return (
        visits.withColumn("opening", when(is_same_session, None).otherwise(event_time))
        .withColumn("session_start", F.max("opening").over(user_window))
        .groupBy("user_id", "session_start")
        .agg(
            F.max(event_time).alias("session_end"),
            count("*").alias("views"),
            count_distinct("offer_id").alias("n_offers"),
            F.sum("purchase_flg").alias("purchases"),
        )
    )


def _sessionize_by_time_bucket(visits: DataFrame) -> DataFrame:
    """Compute sessions for users with too many visits for a single task.

    Visits in the same time bucket of width `SESSION_GAP` always share a session, so session boundaries
    are computed over buckets. Even a crawler has at most 48 buckets per day.
    """
    time_bucket = floor_div(
        epoch_micros("i_date"), SESSION_GAP // timedelta(microseconds=1)
    )
    bucket_stats = materialize(
        visits.groupBy("user_id", time_bucket.alias("cell"), "offer_id").agg(
            F.min("i_date").alias("first"),
            F.max("i_date").alias("last"),
            count("*").alias("views"),
            F.sum("purchase_flg").alias("purchases"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("cell")
    is_same_session = col("first") - lag("last").over(user_window) < lit(SESSION_GAP)
    bucket_sessions = (
        bucket_stats.groupBy("user_id", "cell")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opening", when(is_same_session, None).otherwise(col("first")))
        .select(
            "user_id", "cell", F.max("opening").over(user_window).alias("session_start")
        )
    )
    return (
        bucket_stats.join(bucket_sessions, ["user_id", "cell"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("views").alias("views"),
            count_distinct("offer_id").alias("n_offers"),
            F.sum("purchases").alias("purchases"),
        )
    )


class VisitSessions(RecomputeJob):
    """Maintain view, offer and purchase counts per session. A late visit can extend a stored session or merge two."""

    event_schema = project_schema("visits", VISIT_CORE_COLUMNS)
    schema = {
        "user_id": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "views": "bigint",
        "n_offers": "bigint",
        "purchases": "bigint",
    }
    keys = ["user_id", "session_start", "session_end"]
    results_divided_by = f"if(session_end - session_start > INTERVAL 1 DAY, '{_LONG}', string(date(session_start)))"

    def events(self) -> DataFrame:
        return get_signed_in_visits(self.arrivals("visits"))

    def revise(self, new_events: DataFrame) -> Revision:
        gap = lit(SESSION_GAP)
        since = col("since")
        until = col("until")
        # A new visit affects a stored session only if a previously logged visit is within the session gap of it.
        gap_periods = new_events.withColumns(
            {"since": col("i_date") - gap, "until": col("i_date") + gap}
        )
        max_logged_time = (
            self.earlier_events(get_covered_days(gap_periods))
            .select(F.max("i_date"))
            .scalar()
        )
        by_user_day = gap_periods.where(since < max_logged_time).groupBy(
            "user_id", expr(EVENT_DAY).alias("day")
        )
        daily_bounds = materialize(
            by_user_day.agg(
                F.min("i_date").alias("since"), F.max("i_date").alias("until")
            ),
            COMPACT_CODEC,
        )
        search_periods = daily_bounds.select("user_id", since - gap, until + gap).toDF(
            "visitor", "since", "until"
        )
        start_days = get_covered_days(
            search_periods.withColumn("since", since - lit(timedelta(days=1)))
        )
        overlaps_period = expr(
            "user_id = visitor AND session_end > since AND session_start < until"
        )
        affected_sessions = self.table.read(
            [*start_days, _LONG],
            lambda df: df.join(search_periods, overlaps_period, "left_semi"),
        )

        affected_keys = materialize(affected_sessions.select(*self.keys))
        periods = affected_keys.toDF("user_id", "since", "until")
        prior_events = materialize(
            filter_within_periods(
                self.earlier_events(get_covered_days(periods)), periods, ["user_id"]
            )
        )
        return Revision(
            sessionize(new_events.unionByName(prior_events)), replacing=affected_keys
        )
