"""Point-in-time features, computed only from earlier events to prevent label leakage."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit

from offerrank.functions.times import (
    DAY,
    SECOND,
    elapsed_units,
    timestamp_ntz_literal,
    epoch_micros,
)
from offerrank.operators.joins import union_by_name
from offerrank.operators.ranking import top_k
from offerrank.operators.running import (
    preceding_max,
    preceding_sum,
    add_preceding_aggregates,
)
from offerrank.operators.skew import HotKeys
from offerrank.operators.training import DEFAULT_SPLIT
from offerrank.plans.counters import get_signed_in_visits
from offerrank.plans.positives import get_purchased_pairs
from offerrank.sources.schemas import PAIR_KEYS, VISIT_CORE_COLUMNS
from offerrank.sources.tables import open_tables


def _select_with_event_time(
    df: DataFrame, *columns: Column | str, delay: int = 0
) -> DataFrame:
    """Select `columns` and an event time `at`: `i_date` in epoch microseconds plus `delay`."""
    return df.select(*columns, (epoch_micros("i_date") + delay).alias("at"))


def prior_visit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add aggregates of strictly earlier visits to each signed-in visit, per user-offer pair and per user."""
    visits = get_signed_in_visits(open_tables(spark, data_dir).visits)
    hot_keys = HotKeys.find(visits, ["user_id"], PAIR_KEYS)
    pair_features = add_preceding_aggregates(
        _select_with_event_time(visits, "*", lit(1).alias("recent")),
        PAIR_KEYS,
        col("at"),
        hot_keys,
        pair_views=preceding_sum("recent"),
        pair_purchases=preceding_sum("purchase_flg"),
        last_view=preceding_max("i_date"),
    )
    events = union_by_name(
        [
            pair_features,
            _select_with_event_time(
                visits, "user_id", lit(-1).alias("recent"), delay=7 * DAY
            ),
        ]
    )
    user_features = add_preceding_aggregates(
        events,
        ["user_id"],
        col("at"),
        hot_keys,
        user_views_7d=preceding_sum("recent"),
        user_purchases=preceding_sum("purchase_flg"),
    )
    return user_features.where(col("recent") == 1).select(
        *VISIT_CORE_COLUMNS,
        "pair_views",
        "pair_purchases",
        elapsed_units("last_view", "i_date", SECOND).alias("seconds_since_view"),
        "user_views_7d",
        "user_purchases",
    )


def offer_demand_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the offer's prior sales counts to each visit: all-time and over the trailing 24 hours."""
    tables = open_tables(spark, data_dir)
    sales = tables.purchases.groupBy("purchase_id", "offer_id").agg(
        F.min("i_date").alias("i_date")
    )
    events = union_by_name(
        [
            _select_with_event_time(tables.visits, *VISIT_CORE_COLUMNS),
            _select_with_event_time(
                sales,
                "offer_id",
                col("i_date").alias("sold_at"),
                lit(1).alias("recent"),
            ),
            _select_with_event_time(
                sales, "offer_id", lit(-1).alias("recent"), delay=DAY
            ),
        ]
    )
    demand = add_preceding_aggregates(
        events,
        ["offer_id"],
        col("at"),
        HotKeys.find(union_by_name([tables.visits, tables.purchases]), ["offer_id"]),
        sales_before=preceding_sum(col("sold_at").isNotNull().cast("int")),
        sales_24h=preceding_sum("recent"),
        last_sale=preceding_max("sold_at"),
    )
    return demand.where(col("recent").isNull()).select(
        *VISIT_CORE_COLUMNS, "sales_before", "sales_24h", "last_sale"
    )


def user_activity_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_SPLIT.end
) -> DataFrame:
    """Aggregate each user's views, purchases, spend and most purchased genre before the training cutoff."""
    tables = open_tables(spark, data_dir).require(
        "users", "visits", "purchases", "offers_train"
    )
    before_cutoff = col("i_date") < timestamp_ntz_literal(cutoff)
    visits = get_signed_in_visits(tables.visits).where(before_cutoff)
    purchase_lines = tables.purchases.where(before_cutoff)

    view_stats = visits.groupBy("user_id").agg(
        count("*").alias("views"),
        count_distinct("offer_id").alias("offers_viewed"),
        count_distinct(col("i_date").cast("date")).alias("active_days"),
        F.max("i_date").alias("last_view"),
    )
    purchase_stats = (
        purchase_lines.distinct()
        .join(
            tables.offers_train.select("offer_id", "discount_price"), "offer_id", "left"
        )
        .groupBy("user_id")
        .agg(
            count_distinct("purchase_id").alias("n_purchases"),
            F.max("i_date").alias("last_purchase"),
            F.sum(col("item_count") * col("discount_price")).alias("spend"),
        )
    )
    genres = tables.offers_train.select(
        "offer_id", col("genre_name").alias("top_genre")
    ).dropna()
    genre_counts = (
        get_purchased_pairs(purchase_lines)
        .join(genres, "offer_id")
        .groupBy("user_id", "top_genre")
        .count()
    )
    top_genres = top_k(
        genre_counts, ["user_id"], [desc("count"), "top_genre"], k=1
    ).select("user_id", "top_genre")
    return (
        tables.users.select("user_id")
        .join(view_stats, "user_id", "left")
        .join(purchase_stats, "user_id", "left")
        .join(top_genres, "user_id", "left")
        .fillna(0)
    )
