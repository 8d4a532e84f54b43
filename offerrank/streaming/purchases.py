"""Per-user results updated incrementally from the purchase stream.

Raw purchase rows are not stored. The state that later batches need is kept in keyed tables, and each
batch reads only the buckets containing its keys. Writes are idempotent by batch ID, so after a crash
only the missing writes are retried.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, count, lit
from pyspark.sql.streaming import DataStreamWriter

from offerrank.concurrency import run_concurrently
from offerrank.functions.values import or_empty
from offerrank.lists.profile import rank_offers_by_profile
from offerrank.operators.joins import union_by_name
from offerrank.operators.ranking import collect_offer_lists
from offerrank.operators.skew import HotKeys
from offerrank.plans.positives import (
    get_purchased_pairs,
    deduplicate_purchases,
    positive_pairs,
    join_display_intervals,
)
from offerrank.sources.batch_tables import UpsertTable
from offerrank.sources.schemas import (
    OFFER_CATEGORY_COLUMNS,
    PAIR_KEYS,
    Schema,
    project_schema,
)
from offerrank.sources.storage import materialize
from offerrank.streaming.job import StreamJob, for_each_batch


class _PurchaseJob(StreamJob):
    schema: Schema
    keys: list[str]

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Update the state and result tables with one micro-batch."""

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.output_dir}/results", self.schema, self.keys
        )

    def state(self, name: str, keys: Sequence[str], *value_cols: str) -> UpsertTable:
        """Return a keyed state table with the given purchase columns."""
        return UpsertTable(
            self.spark,
            f"{self.output_dir}/{name}",
            project_schema("purchases", [*keys, *value_cols]),
            keys,
        )

    def writer(self) -> DataStreamWriter:
        purchases = self.arrivals("purchases").select(
            "purchase_id", *PAIR_KEYS, "i_date"
        )
        return for_each_batch(
            purchases,
            lambda batch_df, batch_id: self.apply(materialize(batch_df), batch_id),
        )

    def read(self) -> DataFrame:
        return self.table.read()


class PositivePairs(_PurchaseJob):
    """Incrementally maintain the positive training pairs.

    A late-arriving row with an earlier timestamp can change a purchase's time or user, which may retract a pair.
    """

    schema = {
        **project_schema("purchases", PAIR_KEYS),
        "n_purchases": "bigint",
        "first_purchase": "timestamp_ntz",
    }
    keys = PAIR_KEYS

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        purchase_state = self.state("first_lines", ["purchase_id"], "user_id", "i_date")
        user_state = self.state("occasions", ["user_id", "purchase_id"], "i_date")
        pair_state = self.state("bought", PAIR_KEYS)
        if purchase_state.holds(batch_id):
            return
        existing = materialize(purchase_state.lookup(batch_df))
        affected = union_by_name([existing, batch_df])
        deduplicated = materialize(deduplicate_purchases(affected))
        run_concurrently(
            self.spark,
            lambda: user_state.upsert(batch_id, deduplicated, replacing=existing),
            lambda: pair_state.upsert(batch_id, get_purchased_pairs(batch_df)),
        )

        purchases, pairs, old_results = (
            table.lookup(affected, ["user_id"])
            for table in (user_state, pair_state, self.table)
        )
        intervals = join_display_intervals(pairs, self.tables.offers_train)
        self.table.upsert(
            batch_id,
            positive_pairs(purchases, intervals, HotKeys.find(purchases, ["user_id"])),
            old_results,
        )
        # Write this table last: a retried batch must still see each purchase's previous user.
        purchase_state.upsert(batch_id, deduplicated)


class ListRefresh(_PurchaseJob):
    """Refresh profile-based offer lists only for users with a purchase in the batch."""

    schema = {
        "user_id": "string",
        "profile_size": "bigint",
        "purchased_coupons": "string",
        "last_purchase": "timestamp_ntz",
    }
    keys = ["user_id"]

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        if self.table.holds(batch_id):
            return
        pair_state = self.state("bought", PAIR_KEYS, "i_date")
        pair_state.upsert(
            batch_id,
            union_by_name([pair_state.lookup(batch_df), batch_df])
            .groupBy(*PAIR_KEYS)
            .agg(F.max("i_date").alias("i_date")),
        )

        offers = self.tables.offers_train.select(
            "offer_id", *OFFER_CATEGORY_COLUMNS, lit(True).alias("is_known")
        )
        purchases = materialize(
            pair_state.lookup(batch_df, ["user_id"]).join(offers, "offer_id", "left")
        )
        buyers = purchases.groupBy("user_id").agg(
            count("is_known").alias("profile_size"),
            F.max("i_date").alias("last_purchase"),
        )
        offer_lists = buyers.join(
            collect_offer_lists(
                rank_offers_by_profile(purchases, self.tables.offers_test)
            ),
            "user_id",
            "left",
        )
        self.table.upsert(
            batch_id,
            offer_lists.withColumn(
                "purchased_coupons", array_join(or_empty("offer_ids"), " ")
            ),
        )
