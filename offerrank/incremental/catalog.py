"""Offer catalog, updated incrementally from correction files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, lit, struct, when

from offerrank.operators.joins import union_by_name
from offerrank.operators.ranking import top_k
from offerrank.sources.batch_tables import AppendTable, UpsertTable
from offerrank.sources.offer_files import (
    LINEAGE_SCHEMA,
    REJECTED_SCHEMA,
    parse_offer_files,
)
from offerrank.sources.schemas import OFFERS_SCHEMA
from offerrank.sources.storage import scratch_scope

_INITIAL = "initial"


class OfferCatalog:
    """Offer table with row-level lineage, which makes merges idempotent and order-independent."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self._initial = AppendTable(
            spark, f"{table_dir}/initial", OFFERS_SCHEMA, divided_by="0"
        )
        self.offers = UpsertTable(
            spark,
            f"{table_dir}/offers",
            {**OFFERS_SCHEMA, **LINEAGE_SCHEMA},
            ["offer_id"],
        )
        self.quarantine = UpsertTable(
            spark, f"{table_dir}/quarantine", REJECTED_SCHEMA, ["file_id", "line_no"]
        )

    def exists(self) -> bool:
        return self.offers.batch_count() > 0

    def start(self, offers: DataFrame) -> None:
        """Write the initial catalog snapshot. No-op if the catalog already exists."""
        if not self.exists():
            null_lineage = {
                name: lit(None).cast(dtype) for name, dtype in LINEAGE_SCHEMA.items()
            }
            self._initial.append(_INITIAL, offers)
            self.offers.upsert(_INITIAL, self._initial.read().withColumns(null_lineage))

    def merge(self, batch_label: str, files: DataFrame) -> None:
        """Upsert the latest valid record for each offer, replacing the whole row, and quarantine invalid lines."""
        if self.offers.holds(batch_label):
            return
        with scratch_scope(files.sparkSession):
            accepted, rejected = parse_offer_files(files)
            self.quarantine.upsert(batch_label, rejected)
            existing = self.offers.lookup(accepted)
            versions = union_by_name(
                [
                    existing.withColumn("is_new", lit(False)),
                    accepted.withColumn("is_new", lit(True)),
                ]
            )
            latest = top_k(
                versions,
                ["offer_id"],
                [*map(desc_nulls_last, LINEAGE_SCHEMA), "is_new"],
                k=1,
            )
            self.offers.upsert(batch_label, latest.where("is_new"))

    def read(self) -> DataFrame:
        """Return the catalog with each row's `file_id` and its `change` relative to the initial snapshot."""
        initial = self._initial.read().select(
            "offer_id", struct(*OFFERS_SCHEMA).alias("initial")
        )
        change = (
            when(col("file_id").isNull(), "kept")
            .when(col("initial").isNull(), "inserted")
            .when(col("initial") == struct(*OFFERS_SCHEMA), "unchanged")
            .otherwise("updated")
        )
        return (
            self.offers.read()
            .join(initial, "offer_id", "left")
            .select(*OFFERS_SCHEMA, "file_id", change.alias("change"))
        )
