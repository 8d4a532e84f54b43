"""Per-user purchase history, updated incrementally from batches of purchase lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from offerrank.sources.batch_tables import UpsertTable
from offerrank.sources.schemas import PAIR_KEYS
from offerrank.sources.storage import scratch_scope

_SCHEMA = {
    "user_id": "string",
    "offer_id": "string",
    "n_lines": "bigint",
    "last_purchase": "timestamp_ntz",
    "first_batch": "int",
    "last_batch": "int",
}


class PurchaseHistory:
    """Purchase counts stored as one row per user-offer pair, so a merge never rewrites a user's full list."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.table = UpsertTable(spark, table_dir, _SCHEMA, PAIR_KEYS)

    def merge(self, batch_label: str, purchases: DataFrame) -> None:
        """Merge a batch of purchase lines. No-op if `batch_label` has already been merged."""
        if self.table.holds(batch_label):
            return
        batch_number = lit(self.table.batch_count() + 1)
        incoming = purchases.select(
            *PAIR_KEYS, lit(1), "i_date", batch_number, batch_number
        ).toDF(*_SCHEMA)
        with scratch_scope(purchases.sparkSession):
            grouped = (
                self.table.lookup(purchases).unionByName(incoming).groupBy(*PAIR_KEYS)
            )
            merged = grouped.agg(
                F.sum("n_lines"),
                F.max("last_purchase"),
                F.min("first_batch"),
                F.max("last_batch"),
            )
            self.table.upsert(batch_label, merged.toDF(*_SCHEMA))

    def read(self) -> DataFrame:
        """Return one row per user with sorted `offer_ids` (including duplicates) and the latest batch's `change`."""
        latest_batch = self.table.batch_count()
        offer_counts = sort_array(
            collect_list(struct("offer_id", col("n_lines").cast("int").alias("times")))
        )
        offer_ids = flatten(
            transform(
                offer_counts,
                lambda offer: array_repeat(offer["offer_id"], offer["times"]),
            )
        )
        change = (
            when(F.max("last_batch") < latest_batch, "kept")
            .when(F.min("first_batch") == latest_batch, "inserted")
            .otherwise("updated")
        )
        return (
            self.table.read()
            .groupBy("user_id")
            .agg(
                offer_ids.alias("offer_ids"),
                F.sum("n_lines").alias("n_lines"),
                count("*").alias("n_offers"),
                F.max("last_purchase").alias("last_purchase"),
                change.alias("change"),
            )
        )
