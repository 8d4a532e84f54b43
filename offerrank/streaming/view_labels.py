"""Label views by whether a purchase follows within the attribution window."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit, sequence, when

from offerrank.functions.times import epoch_micros
from offerrank.operators.joins import fits_broadcast, union_by_name
from offerrank.operators.running import preceding_min, add_preceding_aggregates
from offerrank.operators.skew import HotKeys
from offerrank.plans.counters import get_signed_in_visits
from offerrank.sources.batch_tables import add_subpartition
from offerrank.sources.schemas import PAIR_KEYS, project_schema
from offerrank.streaming.revising import (
    EVENT_DAY,
    RecomputeJob,
    Revision,
    get_covered_days,
    filter_within_periods,
)

ATTRIBUTION_WINDOW = timedelta(hours=24)


class ViewLabels(RecomputeJob):
    """Label each view by whether the user purchased the offer within 24 hours, regardless of arrival order."""

    keys = [*PAIR_KEYS, "i_date"]
    event_schema = {**project_schema("visits", keys), "is_purchase": "boolean"}
    schema = {
        **project_schema("visits", keys),
        "target": "int",
        "bought_at": "timestamp_ntz",
    }
    results_kin = f"user_id, {EVENT_DAY}, hour(i_date)"

    def events(self) -> DataFrame:
        streams = {
            False: get_signed_in_visits(self.arrivals("visits")),
            True: self.arrivals("purchases"),
        }
        return union_by_name(
            df.select(*self.keys, lit(is_purchase).alias("is_purchase"))
            for is_purchase, df in streams.items()
        )

    def revise(self, new_events: DataFrame) -> Revision:
        """Label new and affected views. Duplicate views produce identical rows with the same key.

        Labelling and writing share a single shuffle by day.
        """
        window = lit(ATTRIBUTION_WINDOW)
        event_time = col("i_date")
        is_purchase = col("is_purchase")
        # Replicate each purchase to every day that its lookback window overlaps.
        since = when(is_purchase, event_time - window).otherwise(event_time)
        days = explode(sequence(since.cast("date"), event_time.cast("date")))
        sources = {True: new_events, False: self._affected(new_events)}
        events = union_by_name(
            df.withColumn("is_new", lit(is_new)) for is_new, df in sources.items()
        ).withColumn("day", days)

        events = add_subpartition(events, "day", *PAIR_KEYS)
        keys = [*PAIR_KEYS, "day", "lane"]
        hot_keys = HotKeys.find(events, keys)
        # Order by descending event time, with purchases before views that have the same timestamp.
        with_next_purchase = add_preceding_aggregates(
            events if hot_keys.any(keys) else events.repartition("day", "lane"),
            keys,
            -(epoch_micros("i_date") + is_purchase.cast("int")),
            hot_keys,
            next_purchase=preceding_min(when(is_purchase, event_time)),
            next_new_purchase=preceding_min(
                when(is_purchase & col("is_new"), event_time)
            ),
        )
        changed_views = with_next_purchase.where(
            ~is_purchase
            & (col("is_new") | (col("next_new_purchase") <= event_time + window))
        )
        bought_at = when(
            col("next_purchase") <= event_time + window, col("next_purchase")
        )
        labelled_views = changed_views.withColumns(
            {"bought_at": bought_at, "target": bought_at.isNotNull().cast("int")}
        )
        return Revision(labelled_views, arranged=not hot_keys.any(keys))

    def _affected(self, new_events: DataFrame) -> DataFrame:
        """Return a superset of the previously logged events needed for labelling.

        Includes views in a new purchase's lookback window, and purchases attributable to those views or to new ones.
        """
        window = lit(ATTRIBUTION_WINDOW)
        event_time = col("i_date")
        is_purchase = col("is_purchase")
        lookback = new_events.where(is_purchase).select(
            *PAIR_KEYS, (event_time - window).alias("since"), event_time.alias("until")
        )
        lookahead = new_events.where(~is_purchase).select(
            event_time.alias("since"), (event_time + window).alias("until")
        )
        lookback_days = get_covered_days(lookback)
        views = self.earlier_events(lookback_days).where(~is_purchase)
        if fits_broadcast(self.spark, lookback.count()):
            views = filter_within_periods(views, broadcast(lookback), PAIR_KEYS)
        return union_by_name(
            [
                views,
                self.earlier_events(
                    [*lookback_days, *get_covered_days(lookahead)]
                ).where(is_purchase),
            ]
        )
