"""View-to-purchase conversion reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    struct,
    try_divide,
)

from offerrank.functions.times import SECOND, elapsed_units, epoch_micros
from offerrank.operators.joins import semi_join_filter, union_by_name
from offerrank.operators.running import (
    preceding_max,
    preceding_min,
    preceding_sum,
    add_preceding_aggregates,
)
from offerrank.operators.skew import HotKeys
from offerrank.plans.content import place_distances
from offerrank.sources.schemas import PAIR_KEYS
from offerrank.sources.tables import open_tables

DISTANCE_BUCKET_KM = 50


def conversion_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views and purchase rate per genre and 50 km user-to-shop distance bucket (-1 if unknown)."""
    tables = open_tables(spark, data_dir).require(
        "visits", "users", "offers_train", "locations"
    )
    user_prefectures = tables.users.select(
        "user_id", col("pref_name").alias("pref_name_user")
    )
    offers = tables.offers_train.select(
        "offer_id", "genre_name", col("pref_name").alias("pref_name_coupon")
    )
    distance_bucket = coalesce(
        floor(col("dist") / DISTANCE_BUCKET_KM) * DISTANCE_BUCKET_KM, lit(-1)
    ).cast("int")
    total_views = F.sum("pair_views")
    total_purchases = F.sum("pair_purchases")
    return (
        tables.visits.groupBy(*PAIR_KEYS)
        .agg(
            count("*").alias("pair_views"),
            F.sum("purchase_flg").alias("pair_purchases"),
        )
        .join(user_prefectures, "user_id")
        .join(offers, "offer_id")
        .join(
            place_distances(tables.locations),
            ["pref_name_user", "pref_name_coupon"],
            "left",
        )
        .groupBy("genre_name", distance_bucket.alias("band_km"))
        .agg(
            total_views.alias("views"),
            total_purchases.alias("purchases"),
            count_distinct("user_id").alias("viewers"),
            (total_purchases / total_views).alias("purchase_rate"),
            (F.sum(col("dist") * col("pair_views")) / total_views).alias("mean_km"),
        )
    )


def offer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listings, views, viewers, buyers, conversion and revenue for each training offer."""
    tables = open_tables(spark, data_dir).require(
        "offers_train", "offer_areas_train", "visits", "purchases"
    )
    events = union_by_name(
        [
            tables.offer_areas_train.select("offer_id", lit(1).alias("listings")),
            tables.visits.select(*PAIR_KEYS, lit(1).alias("views")),
            tables.purchases.distinct().select(
                *PAIR_KEYS, lit(1).alias("lines"), col("item_count").alias("units")
            ),
        ]
    )
    pair_totals = events.groupBy(*PAIR_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("listings", "views", "lines", "units"))
    )
    has_viewed = col("user_id").isNotNull() & col("views").isNotNull()
    has_purchased = col("lines").isNotNull()
    funnel = pair_totals.groupBy("offer_id").agg(
        F.sum("listings").alias("listings"),
        F.sum("views").alias("views"),
        count_if(has_viewed).alias("viewers"),
        count_if(has_purchased).alias("buyers"),
        count_if(has_viewed & has_purchased).alias("viewing_buyers"),
        F.sum("units").alias("units"),
    )
    return (
        tables.offers_train.join(funnel, "offer_id", "left")
        .fillna(0, funnel.columns)
        .select(
            *funnel.drop("units").columns,
            try_divide("viewing_buyers", "viewers").alias("conversion"),
            "units",
            (col("units") * col("discount_price")).alias("revenue"),
        )
    )


def purchase_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the views preceding each purchase: count, first and last view, lead time and first referrer."""
    tables = open_tables(spark, data_dir)
    purchases = tables.purchases.groupBy("purchase_id", *PAIR_KEYS).agg(
        F.min("i_date").alias("bought_at")
    )
    views = tables.visits.transform(semi_join_filter(tables.purchases, PAIR_KEYS))
    touchpoint = struct(
        "i_date", col("referrer").isNull().alias("is_direct"), "referrer"
    )
    # Shift purchases forward by one microsecond so that views with the same timestamp count as preceding.
    events = union_by_name(
        [
            views.select(
                *PAIR_KEYS,
                "i_date",
                touchpoint.alias("arrival"),
                epoch_micros("i_date").alias("at"),
            ),
            purchases.withColumn("at", epoch_micros("bought_at") + 1),
        ]
    )
    events_with_history = add_preceding_aggregates(
        events,
        PAIR_KEYS,
        col("at"),
        HotKeys.find(union_by_name([tables.visits, tables.purchases]), PAIR_KEYS),
        views=preceding_sum(col("i_date").isNotNull().cast("int")),
        first_arrival=preceding_min("arrival"),
        last_view=preceding_max("i_date"),
    )
    return (
        events_with_history.where(col("bought_at").isNotNull())
        .withColumn("first_view", col("first_arrival.i_date"))
        .select(
            *purchases.columns,
            "views",
            "first_view",
            "last_view",
            elapsed_units("first_view", "bought_at", SECOND).alias("lead_seconds"),
            col("first_arrival.referrer").alias("first_referrer"),
        )
    )
