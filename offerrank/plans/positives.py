"""Positive examples: offers that a user purchased and that were on display at the time of any of their purchases."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from offerrank.operators.intervals import count_events_in_intervals, interval_join
from offerrank.operators.joins import disable_broadcast_if_large
from offerrank.operators.skew import HotKeys
from offerrank.sources.schemas import PAIR_KEYS
from offerrank.sources.storage import materialize_all
from offerrank.sources.tables import open_tables


def deduplicate_purchases(purchases: DataFrame) -> DataFrame:
    """Return one row per purchase ID, with the user and time of its earliest line (ties broken by lowest user ID)."""
    earliest = purchases.groupBy("purchase_id").agg(
        F.min(struct("i_date", "user_id")).alias("line")
    )
    return earliest.select("purchase_id", "line.user_id", "line.i_date")


def get_purchased_pairs(purchases: DataFrame) -> DataFrame:
    """Return the distinct user-offer pairs in the purchase lines."""
    return purchases.select(*PAIR_KEYS).distinct()


class Shopping(NamedTuple):
    """Labelling inputs, each materialized once: deduplicated purchases (`occasions`) and purchased pairs (`bought`)."""

    occasions: DataFrame
    bought: DataFrame

    @classmethod
    def of(cls, purchases: DataFrame) -> "Shopping":
        return cls(
            *materialize_all(
                deduplicate_purchases(purchases), get_purchased_pairs(purchases)
            )
        )


def join_display_intervals(
    purchased_pairs: DataFrame, offers: DataFrame, offer_key: str = "offer_id"
) -> DataFrame:
    """Inner join purchased pairs to their offers' display intervals, returning `offer_key` as `offer_id`."""
    joined = purchased_pairs.join(
        disable_broadcast_if_large(offers).select(
            *{"offer_id", offer_key}, "dispfrom", "dispend"
        ),
        "offer_id",
    )
    return joined.select(
        col(offer_key).alias("offer_id"),
        *purchased_pairs.drop("offer_id").columns,
        "dispfrom",
        "dispend"
    )


def positive_pairs(
    purchases: DataFrame, purchased_pairs: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return the pairs from `join_display_intervals` whose display interval contains any of their user's `purchases`."""
    pair_counts = count_events_in_intervals(
        purchases,
        "i_date",
        purchased_pairs,
        "dispfrom",
        "dispend",
        ["user_id"],
        hot_keys,
    )
    return pair_counts.select(
        *PAIR_KEYS,
        col("n_events").alias("n_purchases"),
        col("first_event").alias("first_purchase")
    )


def positive_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each purchase, return the training offers on display at that time that its user ever purchased."""
    tables = open_tables(spark, data_dir)
    purchased_pairs = join_display_intervals(
        get_purchased_pairs(tables.purchases), tables.offers_train
    )
    positives = interval_join(
        deduplicate_purchases(tables.purchases),
        "i_date",
        purchased_pairs,
        "dispfrom",
        "dispend",
        ["user_id"],
    )
    return positives.select(
        "purchase_id", "offer_id", "user_id", "i_date", lit(1).alias("target")
    )
