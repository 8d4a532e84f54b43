"""Content-based recommendation lists built from the categories and locations of purchased offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
)

from offerrank.functions.values import or_zero
from offerrank.lists.nearby import find_nearest_offers
from offerrank.operators.cleaning import melt, value_counts
from offerrank.operators.joins import union_by_name
from offerrank.operators.numbering import running_sums
from offerrank.operators.ranking import (
    LIST_LENGTH,
    select_top_offers,
    collect_in_rank_order,
    global_top_k,
    top_k,
)
from offerrank.operators.skew import spread
from offerrank.plans.positives import get_purchased_pairs
from offerrank.sources.schemas import OFFER_CATEGORY_COLUMNS, PAIR_KEYS
from offerrank.sources.storage import materialize
from offerrank.sources.tables import Tables, open_tables


def rank_offers_by_profile(profiles: DataFrame, offers_test: DataFrame) -> DataFrame:
    """Return each user's top ten test offers, ranked by attributes shared with the offers in their profile.

    `profiles` has one row per user and purchased offer, with its categories. It is pre-aggregated by
    category value, so even a heavy buyer contributes at most one row per value to the join.
    """
    preferences = spread(
        value_counts(profiles, OFFER_CATEGORY_COLUMNS, keep=["user_id"]), "user_id"
    )
    attributes = melt(offers_test, OFFER_CATEGORY_COLUMNS, keep=["offer_id"])
    scores = (
        preferences.join(attributes, ["column_name", "value"])
        .groupBy(*PAIR_KEYS)
        .agg(F.sum("n_rows").alias("score"))
    )
    return select_top_offers(scores).select("user_id", "rank", "offer_id", "score")


def _profile_top10(tables: Tables) -> DataFrame:
    return rank_offers_by_profile(
        get_purchased_pairs(tables.purchases).join(tables.offers_train, "offer_id"),
        tables.offers_test,
    )


def content_profile_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the test offers for each buyer by how well they match the buyer's past purchases."""
    return _profile_top10(open_tables(spark, data_dir))


def blended_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each roster user's proximity and profile rankings by Borda count, with ten points for rank 1."""
    tables = open_tables(spark, data_dir)
    tables.require(
        "roster",
        "users",
        "offer_areas_test",
        "locations",
        "purchases",
        "offers_train",
        "offers_test",
    )
    nearest_offers = find_nearest_offers(tables).select(
        "user_id", posexplode("offer_ids").alias("place", "offer_id")
    )
    candidates = union_by_name(
        [
            nearest_offers.select(*PAIR_KEYS, (col("place") + 1).alias("near_rank")),
            _profile_top10(tables).select(
                *PAIR_KEYS, col("rank").alias("profile_rank")
            ),
        ]
    )
    rank_cols = ("near_rank", "profile_rank")
    borda_scores = (
        candidates.repartition("user_id")
        .join(tables.roster, "user_id", "left_semi")
        .groupBy(*PAIR_KEYS)
        .agg(*(F.min(rank_col).alias(rank_col) for rank_col in rank_cols))
        .withColumn(
            "points",
            sum(or_zero(LIST_LENGTH + 1 - col(rank_col)) for rank_col in rank_cols),
        )
    )
    ranked = top_k(borda_scores, ["user_id"], [desc("points"), "offer_id"])
    return ranked.select("user_id", "rank", "offer_id", "points", *rank_cols)


def cold_start_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend offers to users with no purchases by popularity in their segment (sex, age decade, prefecture).

    Offers are matched on genre and large area. Overall sales break ties and pad
    the lists of segments with few purchases.
    """
    tables = open_tables(spark, data_dir).require(
        "users", "purchases", "offers_train", "offers_test"
    )
    category_keys = ["genre_name", "large_area_name"]
    # A struct makes the join key null-safe, since null fields compare as equal.
    segment = struct("sex_id", floor(col("age") / 10).alias("decade"), "pref_name")
    users = tables.users.select("user_id", segment.alias("segment"))
    segment_scores = materialize(
        get_purchased_pairs(tables.purchases)
        .join(users, "user_id")
        .join(tables.offers_train, "offer_id")
        .groupBy("segment", *category_keys)
        .agg(count("*").alias("segment_score"))
    )
    overall_scores = segment_scores.groupBy(*category_keys).agg(
        F.sum("segment_score").alias("overall_score")
    )
    offers = (
        tables.offers_test.select("offer_id", *category_keys)
        .join(overall_scores, category_keys, "left")
        .fillna({"overall_score": 0})
    )

    # Only an offer with a segment score can displace one of the overall top ten.
    fallback_offers = global_top_k(
        offers,
        [-col("overall_score"), col("offer_id")],
        struct("offer_id", "overall_score"),
    )
    cold_start_users = users.join(
        tables.purchases.select("user_id").distinct(), "user_id", "left_anti"
    )
    segments = users.select("segment").distinct().withColumn("fillers", fallback_offers)
    scores = (
        union_by_name(
            [
                segment_scores.join(offers, category_keys),
                segments.select("segment", inline("fillers")),
            ]
        )
        .groupBy("segment", "offer_id", "overall_score")
        .agg(or_zero(F.max("segment_score")).alias("segment_score"))
    )
    ranked = top_k(
        scores, ["segment"], [desc("segment_score"), desc("overall_score"), "offer_id"]
    )
    entry = struct("rank", "offer_id", "segment_score", "overall_score")
    lists = materialize(
        ranked.groupBy("segment").agg(collect_in_rank_order(entry).alias("entries"))
    )
    return cold_start_users.join(lists, "segment").select("user_id", inline("entries"))


def offer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test offer's share of the slots in the profile lists, including offers never recommended."""
    tables = open_tables(spark, data_dir).require(
        "purchases", "offers_train", "offers_test"
    )
    exposure_stats = (
        _profile_top10(tables)
        .groupBy("offer_id")
        .agg(
            count("*").alias("n_lists"),
            count_if(col("rank") == 1).alias("n_first"),
            avg("rank").alias("mean_rank"),
        )
    )
    offers = materialize(
        tables.offers_test.select("offer_id")
        .join(exposure_stats, "offer_id", "left")
        .fillna({"n_lists": 0, "n_first": 0})
    )
    total_slots = offers.select(F.sum("n_lists")).scalar()
    ranked = running_sums(
        offers, [desc("n_lists"), "offer_id"], place=lit(1), slots_so_far=col("n_lists")
    )
    return ranked.select(
        *offers.columns,
        try_divide("n_lists", total_slots).alias("slot_share"),
        col("place").cast("int").alias("exposure_rank"),
        try_divide("slots_so_far", total_slots).alias("cumulative_share"),
    )
