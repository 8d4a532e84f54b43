"""Streaming jobs that append visits to a partitioned table with exactly-once semantics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from offerrank.functions.times import HOUR, floor_div, epoch_micros, month_label
from offerrank.operators.joins import union_by_name
from offerrank.plans.counters import find_hot_users_and_offers, get_signed_in_visits
from offerrank.plans.offers import locate_listings
from offerrank.plans.visit import filter_visits_by_distance, build_user_features
from offerrank.sources.batch_tables import AppendTable, add_subpartition
from offerrank.sources.schemas import SCHEMAS, VISIT_CORE_COLUMNS, project_schema
from offerrank.sources.storage import materialize, materialize_all
from offerrank.streaming.job import StreamJob, for_each_batch


class VisitIngest(StreamJob):
    """Ingest each view exactly once, even if it arrives late or is redelivered.

    The stored log serves as the deduplication state. Each batch reads only its own month partitions
    and compares full rows only for views with a matching hash.
    """

    view = [name for name in SCHEMAS["visits"] if name != "received_at"]
    schema = {
        **project_schema("visits", view),
        "digest": "bigint",
        "visit_month": "string",
    }

    @property
    def table(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.output_dir}/visit_log",
            self.schema,
            divided_by="visit_month",
        )

    def writer(self) -> DataStreamWriter:
        derived_cols = {
            "digest": xxhash64(*self.view),
            "visit_month": month_label("i_date"),
        }
        return for_each_batch(
            self.arrivals("visits").select(*self.view).withColumns(derived_cols),
            self._append,
        )

    def _append(self, batch_df: DataFrame, batch_id: str) -> None:
        existing = self.table.read(self.table.parts_of(batch_df))
        overlapping = batch_df.where(
            col("i_date") <= existing.select(F.max("i_date")).scalar()
        )
        hash_matches = materialize(
            existing.join(
                materialize(overlapping.select("digest").distinct()),
                "digest",
                "left_semi",
            )
        )

        # A single shuffle deduplicates and partitions by month, co-locating each user's views from the same hour.
        split_key = when(col("user_id").isNull(), col("digest")).otherwise(
            floor_div(epoch_micros("i_date"), HOUR)
        )
        combined = add_subpartition(
            union_by_name([batch_df, hash_matches]), "visit_month", "user_id", split_key
        )
        grouped = combined.repartition("visit_month", "lane").groupBy(
            *self.schema, "lane"
        )
        new_views = grouped.agg(count("batch_no").alias("stored")).where("stored = 0")
        self.table.append(batch_id, new_views, ["user_id", "i_date"], arranged=True)

    def read(self) -> DataFrame:
        return self.table.read().select(*self.view, "visit_month")


class RetainedVisits(StreamJob):
    """Join visits to offer listings, drop distant non-purchase visits and append the rest, partitioned by `test`."""

    schema = {
        **project_schema("visits", VISIT_CORE_COLUMNS),
        "test": "int",
        "pref_name": "string",
        "small_area_name": "string",
        "distance": "double",
    }

    @property
    def table(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.output_dir}/retained_visits",
            self.schema,
            divided_by="test",
        )

    def writer(self) -> DataStreamWriter:
        areas = self.tables.stacked("offer_areas")
        users, listings = materialize_all(
            build_user_features(self.tables),
            locate_listings(areas, self.tables.locations),
        )

        # Join per micro-batch rather than on the stream, so each batch's hot offer and user keys can be split.
        def append_batch(batch_df: DataFrame, batch_id: str) -> None:
            self.table.append(
                batch_id,
                filter_visits_by_distance(
                    batch_df, users, listings, find_hot_users_and_offers(batch_df)
                ),
            )

        return for_each_batch(
            get_signed_in_visits(self.arrivals("visits")), append_batch
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*self.schema)
