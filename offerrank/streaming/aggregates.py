"""Streaming count aggregations. Spark pre-aggregates each micro-batch, so a hot key updates its state only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import DataStreamWriter

from offerrank.plans.counters import build_counter_columns, get_signed_in_visits
from offerrank.sources.batch_tables import UpsertTable
from offerrank.sources.schemas import PAIR_KEYS
from offerrank.streaming.job import StreamJob, upsert_updates


class PairCounters(StreamJob):
    """Maintain the scoring counters for each user-offer pair as of its latest visit."""

    schema = {
        "user_id": "string",
        "offer_id": "string",
        "views": "bigint",
        "purchases": "bigint",
        "first_view": "timestamp_ntz",
        "last_view": "timestamp_ntz",
        "purchase_cumsum": "bigint",
        "visit_cumcount": "bigint",
    }

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.output_dir}/pair_counters", self.schema, PAIR_KEYS
        )

    def writer(self) -> DataStreamWriter:
        totals = (
            get_signed_in_visits(self.arrivals("visits"))
            .groupBy(*PAIR_KEYS)
            .agg(
                count("*").alias("views"),
                F.sum("purchase_flg").alias("purchases"),
                F.min("i_date").alias("first_view"),
                F.max("i_date").alias("last_view"),
            )
        )
        return upsert_updates(
            totals.withColumns(build_counter_columns("views", "purchases")), self.table
        )

    def read(self) -> DataFrame:
        return self.table.read()


class OfferDemand(StreamJob):
    """Count each offer's views and purchases over 24-hour windows that slide every six hours."""

    schema = {
        "offer_id": "string",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "views": "bigint",
        "purchases": "bigint",
        "purchase_rate": "double",
    }

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            f"{self.output_dir}/offer_demand",
            self.schema,
            ["offer_id", "window_start"],
        )

    def writer(self) -> DataStreamWriter:
        demand = (
            self.arrivals("visits")
            .groupBy("offer_id", window("i_date", "24 hours", "6 hours"))
            .agg(count("*").alias("views"), F.sum("purchase_flg").alias("purchases"))
            .withColumns(
                {
                    "window_start": col("window.start"),
                    "window_end": col("window.end"),
                    "purchase_rate": col("purchases") / col("views"),
                }
            )
        )
        return upsert_updates(demand, self.table)

    def read(self) -> DataFrame:
        return self.table.read()
