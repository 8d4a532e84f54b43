"""Base class for jobs in which a late event can update or retract results near its event time."""

from abc import abstractmethod
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, sequence
from pyspark.sql.streaming import DataStreamWriter

from offerrank.sources.batch_tables import AppendTable, UpsertTable
from offerrank.sources.schemas import PAIR_KEYS, Schema
from offerrank.sources.storage import COMPACT_CODEC, materialize
from offerrank.streaming.job import StreamJob, for_each_batch

EVENT_DAY = "CAST(i_date AS DATE)"
# Sorting each day this way clusters a user's repeated IDs, which improves file and shuffle compression.
_EVENT_ORDER = (*PAIR_KEYS, "i_date")


class Revision(NamedTuple):
    """Recomputed `rows` and, if results can be deleted, the existing rows they replace; see `upsert`."""

    rows: DataFrame
    replacing: DataFrame | None = None
    arranged: bool = False


class RecomputeJob(StreamJob):
    """Append each batch to an event log partitioned by day, then recompute results from the affected days only.

    Both writes are idempotent by batch ID, so after a crash between them only the second is retried.
    """

    event_schema: Schema
    schema: Schema
    keys: list[str]
    results_divided_by = EVENT_DAY
    results_kin = ""

    @abstractmethod
    def events(self) -> DataFrame:
        """Return the stream of events to append to the log."""

    @abstractmethod
    def revise(self, new_events: DataFrame) -> Revision:
        """Compute the result changes caused by `new_events`, which are already in the log."""

    @property
    def log(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.output_dir}/events", self.event_schema, EVENT_DAY
        )

    @property
    def table(self) -> UpsertTable:
        path = f"{self.output_dir}/results"
        return UpsertTable(
            self.spark,
            path,
            self.schema,
            self.keys,
            self.results_divided_by,
            kin=self.results_kin,
        )

    def earlier_events(self, days: list[str]) -> DataFrame:
        """Return the events on `days` that were logged before the current batch."""
        return (
            self.log.read(days)
            .where(col("batch_no") < self.log.latest().number)
            .drop("batch_no")
        )

    def writer(self) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: str) -> None:
            if not self.table.holds(batch_id):
                new_events = materialize(
                    batch_df.sortWithinPartitions(expr(EVENT_DAY), *_EVENT_ORDER),
                    COMPACT_CODEC,
                )
                self.log.append(batch_id, new_events, _EVENT_ORDER)
                self.table.upsert(batch_id, *self.revise(new_events))

        return for_each_batch(self.events(), process_batch)

    def read(self) -> DataFrame:
        return self.table.read()


def _explode_days() -> Column:
    return explode(
        sequence(col("since").cast("date"), col("until").cast("date"))
    ).alias("day")


def get_covered_days(periods: DataFrame) -> list[str]:
    """Return the distinct days that overlap any [`since`, `until`] period."""
    days = periods.select(_explode_days()).distinct().select(col("day").cast("string"))
    return [day for (day,) in days.collect()]


def filter_within_periods(
    events: DataFrame, periods: DataFrame, keys: list[str], until: Column | None = None
) -> DataFrame:
    """Return the events within any [`since`, `until`] period for their key. Also joins on day to reduce key skew."""
    daily_periods = periods.select(
        *(col(key).alias(f"period_{key}") for key in keys),
        "since",
        "until",
        _explode_days(),
    )
    join_conditions = [expr(f"{key} = period_{key}") for key in keys] + [
        expr(f"{EVENT_DAY} = day")
    ]
    in_period = col("i_date").between(
        col("since"), col("until") if until is None else until
    )
    return events.join(daily_periods, [*join_conditions, in_period], "left_semi")
