"""Offer-to-offer and user-to-user similarity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    sqrt,
    struct,
    xxhash64,
)

from offerrank.functions.values import or_zero
from offerrank.operators.cleaning import melt
from offerrank.operators.overlap import find_similar_sets, top_cooccurring_items
from offerrank.operators.ranking import LIST_LENGTH, top_k
from offerrank.plans.positives import get_purchased_pairs
from offerrank.sources.schemas import OFFER_CATEGORY_COLUMNS
from offerrank.sources.storage import materialize, materialize_all
from offerrank.sources.tables import Tables, open_tables

# Individual offers expire within days, but their kind (fine-grained category and prefecture) recurs.
KIND_KEYS = ["capsule_text", "pref_name"]


def count_purchases_by_kind(tables: Tables) -> DataFrame:
    """Count the distinct training offers purchased per user and offer kind, as `strength`."""
    offer_kinds = tables.offers_train.select("offer_id", *KIND_KEYS).dropna()
    purchases = get_purchased_pairs(tables.purchases).join(offer_kinds, "offer_id")
    return purchases.groupBy("user_id", *KIND_KEYS).agg(count("*").alias("strength"))


def similar_past_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten past offers most similar to each test offer by attributes and price, with buyer counts.

    Attributes are compared once per distinct combination. Past offers are then joined only for
    the highest match counts needed to reach ten candidates.
    """
    tables = open_tables(spark, data_dir).require(
        "offers_test", "offers_train", "purchases"
    )
    past_offers = tables.offers_train.select(
        col("offer_id").alias("past_offer_id"),
        col("discount_price").alias("past_price"),
        struct(*OFFER_CATEGORY_COLUMNS).alias("combination"),
    )
    combinations = (
        past_offers.groupBy("combination").count().select("*", "combination.*")
    )
    match_counts = materialize(
        melt(combinations, OFFER_CATEGORY_COLUMNS, keep=["combination", "count"])
        .join(
            melt(
                tables.offers_test,
                OFFER_CATEGORY_COLUMNS,
                keep=["offer_id", "discount_price"],
            ),
            ["column_name", "value"],
        )
        .groupBy("combination", "count", "offer_id", "discount_price")
        .agg(count("*").cast("int").alias("matches"))
    )
    preceding_window = (
        Window.partitionBy("offer_id")
        .orderBy(desc("matches"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    top_match_counts = (
        match_counts.groupBy("offer_id", "matches")
        .agg(F.sum("count").alias("offers"))
        .withColumn("better_offers", or_zero(F.sum("offers").over(preceding_window)))
        .where(col("better_offers") < LIST_LENGTH)
    )
    top_combinations = materialize(
        match_counts.join(top_match_counts, ["offer_id", "matches"], "left_semi")
    )
    candidates = past_offers.join(top_combinations, "combination").withColumn(
        "price_gap", F.abs(col("discount_price") - col("past_price"))
    )
    ranked = top_k(
        candidates,
        ["offer_id"],
        [desc("matches"), asc_nulls_last("price_gap"), "past_offer_id"],
    )
    buyer_counts = (
        get_purchased_pairs(tables.purchases)
        .groupBy("offer_id")
        .count()
        .toDF("past_offer_id", "buyers")
    )
    return ranked.join(buyer_counts, "past_offer_id", "left").select(
        "offer_id",
        "rank",
        "past_offer_id",
        "matches",
        "price_gap",
        or_zero("buyers").alias("buyers"),
    )


def co_purchased_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten offers most often co-purchased with each offer. Counts are exact and include heavy buyers."""
    purchases = get_purchased_pairs(open_tables(spark, data_dir).purchases).toDF(
        "basket", "item"
    )
    basket_items, buyer_counts = materialize_all(
        purchases, purchases.groupBy("item").count()
    )
    return (
        top_cooccurring_items(basket_items)
        .join(buyer_counts.toDF("item", "buyers"), "item")
        .join(buyer_counts.toDF("other", "other_buyers"), "other")
        .select(
            col("item").alias("offer_id"),
            "rank",
            col("other").alias("other_offer_id"),
            col("shared").alias("shared_buyers"),
            (
                col("shared") / sqrt(col("buyers").cast("double") * col("other_buyers"))
            ).alias("cosine"),
        )
    )


def approx_lookalike_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's approximate top ten similar users, by overlap of purchased offer kinds."""
    kind_counts = count_purchases_by_kind(open_tables(spark, data_dir))
    kind_sets = kind_counts.groupBy(col("user_id").alias("id")).agg(
        collect_list(xxhash64(*KIND_KEYS)).alias("members")
    )
    return find_similar_sets(materialize(kind_sets)).select(
        col("id").alias("user_id"),
        "rank",
        col("other").alias("other_user_id"),
        "similarity",
    )
