"""Cumulative visit counters that account for late-arriving visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when, xxhash64

from offerrank.operators.joins import union_by_name
from offerrank.operators.running import add_cumulative_sums
from offerrank.operators.skew import HotKeys
from offerrank.plans.counters import (
    build_counter_columns,
    add_running_counts,
    get_signed_in_visits,
    visit_sort_key,
)
from offerrank.sources.batch_tables import UpsertTable
from offerrank.sources.schemas import PAIR_KEYS, VISIT_CORE_COLUMNS, project_schema
from offerrank.sources.storage import materialize, scratch_scope

_SCHEMA = {
    **project_schema("visits", VISIT_CORE_COLUMNS),
    "batch": "int",
    "place_in_batch": "bigint",
    "views_so_far": "bigint",
    "purchases_so_far": "bigint",
    "revised": "boolean",
}


class CounterTable:
    """Table with one row per signed-in visit. A merge writes only new rows and existing rows that sort after them."""

    def __init__(self, spark: SparkSession, table_dir: str):
        keys = [*PAIR_KEYS, "batch", "place_in_batch"]
        colocation_expr = "user_id, offer_id, batch, place_in_batch DIV 1000"
        self.table = UpsertTable(spark, table_dir, _SCHEMA, keys, kin=colocation_expr)

    def merge(self, batch_label: str, visits: DataFrame) -> None:
        """Merge the next batch of visits. Existing rows sort first when timestamp and purchase flag are tied."""
        if self.table.holds(batch_label):
            return
        batch_number = self.table.batch_count() + 1
        metadata = {"batch": lit(batch_number), "revised": lit(False)}
        with scratch_scope(visits.sparkSession):
            if batch_number == 1:
                changes = add_running_counts(visits).withColumns(
                    {**metadata, "place_in_batch": col("views_so_far")}
                )
            else:
                changes = self._interleave(
                    get_signed_in_visits(visits).withColumns(metadata), batch_number
                )
            self.table.upsert(batch_label, changes)

    def _interleave(self, incoming: DataFrame, batch_number: int) -> DataFrame:
        """In one pass, compute running totals for new visits and add preceding new visits to existing totals."""
        is_new = col("batch") == batch_number
        purchase_flag = col("purchase_flg")
        combined = union_by_name([self._stored_like(incoming), incoming])
        merged = add_cumulative_sums(
            combined.sortWithinPartitions(*PAIR_KEYS),
            PAIR_KEYS,
            visit_sort_key() * 2 + is_new.cast("int"),
            HotKeys.find(combined, PAIR_KEYS),
            new_views=is_new.cast("int"),
            new_purchases=is_new.cast("int") * purchase_flag,
            all_views=lit(1),
            all_purchases=purchase_flag,
        )
        totals = {
            f"{name}_so_far": when(is_new, col(f"all_{name}")).otherwise(
                expr(f"{name}_so_far + new_{name}")
            )
            for name in ("views", "purchases")
        }
        counters = struct(
            *build_counter_columns("views_so_far", "purchases_so_far").values()
        )
        return (
            merged.where(col("new_views") > 0)
            .withColumns(
                {
                    "counters_before": counters,
                    "place_in_batch": coalesce("place_in_batch", "new_views"),
                }
            )
            .withColumns(totals)
            .withColumn(
                "revised",
                col("revised") | (~is_new & (counters != col("counters_before"))),
            )
        )

    def _stored_like(self, incoming: DataFrame) -> DataFrame:
        """Return existing visits whose user-offer key hash matches an incoming visit.

        Hash collisions are harmless: those rows have no new views, so `_interleave` filters them out.
        """
        key_hashes = materialize(
            incoming.select(xxhash64(*PAIR_KEYS).alias("digest")).distinct()
        )

        def filter_by_key_hash(existing: DataFrame) -> DataFrame:
            return existing.join(
                key_hashes, xxhash64(*PAIR_KEYS) == col("digest"), "left_semi"
            )

        return materialize(
            self.table.read(self.table.changes.parts_of(incoming), filter_by_key_hash)
        )

    def read(self) -> DataFrame:
        """Return visits with their counters. `revised` flags rows whose counters were changed by a later batch."""
        visits = self.table.read().withColumns(
            build_counter_columns("views_so_far", "purchases_so_far")
        )
        return visits.select(
            *VISIT_CORE_COLUMNS, "batch", "purchase_cumsum", "visit_cumcount", "revised"
        )
