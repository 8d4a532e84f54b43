"""Ranking metrics for delivered recommendation lists and two baseline recommenders."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_list,
    concat,
    count,
    date_add,
    explode,
    try_divide,
)

from offerrank.functions.times import (
    DAY,
    floor_div,
    timestamp_ntz_literal,
    epoch_micros,
    datetime_to_micros,
)
from offerrank.functions.values import or_empty, or_zero
from offerrank.operators.joins import union_by_name
from offerrank.operators.metrics import average_precision
from offerrank.operators.numbering import number_rows
from offerrank.operators.ranking import (
    LIST_LENGTH,
    select_top_offers,
    collect_offer_lists,
    global_top_k,
    top_k,
)
from offerrank.operators.skew import spread
from offerrank.operators.training import DEFAULT_SPLIT, TimeSplit
from offerrank.plans.positives import get_purchased_pairs
from offerrank.sources.schemas import PAIR_KEYS
from offerrank.sources.storage import materialize
from offerrank.sources.tables import open_tables

# Each purchased offer fans out to a few dozen scored candidates.
_PURCHASES_PER_TASK = 25_000


def evaluate_lists(recommendations: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return one summary row with the user count, buyer count, hits and MAP@10 over all users with a list."""
    user_metrics = average_precision(
        recommendations, get_purchased_pairs(purchases), ["user_id"]
    )
    return (
        recommendations.select("user_id")
        .join(user_metrics, "user_id", "left")
        .agg(
            count("*").alias("n_users"),
            count("n_truth").alias("n_buyers"),
            or_zero(F.sum("hits")).alias("hits"),
            avg(or_zero("average_precision")).alias("map_at_10"),
        )
    )


def holdout_map_at_10(
    spark: SparkSession, data_dir: str, split: TimeSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Compute AP per roster user and overall MAP@10 for the highest-local-discount baseline on holdout offers."""
    tables = open_tables(spark, data_dir).require(
        "roster", "users", "offers_train", "purchases"
    )
    holdout_offers = tables.offers_train.where(split.is_valid())
    discount_rate = col("price_rate")
    discount_order = [discount_rate.isNull(), -discount_rate, col("offer_id")]
    local_top = collect_offer_lists(
        top_k(holdout_offers, ["pref_name"], discount_order), ["pref_name"]
    )
    # With k local offers, at most k of the global top ten are duplicates, so the rest are enough to pad the list.
    global_top = global_top_k(holdout_offers, discount_order, col("offer_id"))
    padded_offer_ids = F.slice(
        array_distinct(concat(or_empty("offer_ids"), global_top)), 1, LIST_LENGTH
    )
    recommendations = materialize(
        tables.roster.join(tables.users, "user_id", "left")
        .join(materialize(local_top), "pref_name", "left")
        .select("user_id", padded_offer_ids.alias("offer_ids"))
    )

    ground_truth = get_purchased_pairs(tables.purchases).join(
        holdout_offers, "offer_id", "left_semi"
    )
    user_metrics = materialize(
        average_precision(recommendations, ground_truth, ["user_id"]).drop("offer_ids")
    )
    total_ap = user_metrics.select(or_zero(F.sum("average_precision"))).scalar()
    mean_ap = try_divide(total_ap, tables.roster.select(count("*")).scalar())
    return (
        recommendations.join(user_metrics, "user_id", "left")
        .fillna(0)
        .withColumn("map_at_10", mean_ap)
    )


def weekly_map_backtest(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DEFAULT_SPLIT.start,
    weeks: int = 24,
) -> DataFrame:
    """Backtest weekly MAP@10, ranking each week's new offers by the user's prior purchases.

    An offer scores one point per previously purchased offer with the same genre and prefecture. Lists are
    built only for users who purchased one of that week's offers, since average precision is 0 for all others.
    """
    tables = open_tables(spark, data_dir).require("roster", "offers_train", "purchases")
    segment_keys = ["genre_name", "pref_name"]
    user_week_keys = ["user_id", "week"]

    def get_week_index(timestamp_col: str) -> Column:
        return floor_div(
            epoch_micros(timestamp_col) - datetime_to_micros(start), 7 * DAY
        )

    offers = tables.offers_train.select(
        "offer_id", *segment_keys, get_week_index("dispfrom").alias("week")
    )
    in_period = col("week").between(0, weeks - 1)
    candidates = offers.where(in_period)
    first_purchases = materialize(
        tables.purchases.groupBy(*PAIR_KEYS)
        .agg(F.min(get_week_index("i_date")).alias("bought_in"))
        .join(tables.roster, "user_id", "left_semi")
        .join(offers, "offer_id")
    )
    ground_truth = first_purchases.where(in_period).select(*user_week_keys, "offer_id")
    buyers = ground_truth.select(*user_week_keys).distinct()

    # Offers in a genre-prefecture segment tie, as do all zero-score offers, so only each group's ten lowest ids can rank.
    eligible = materialize(
        top_k(candidates, ["week", *segment_keys], ["offer_id"]).drop("rank")
    )
    # Encode offer ids as order-preserving integers, pack them into arrays and explode only after the last shuffle.
    offer_index = materialize(
        number_rows(eligible.select("offer_id").distinct(), ["offer_id"], "offer_no")
    )
    indexed = materialize(eligible.join(offer_index, "offer_id"))
    offer_nos = collect_list("offer_no").alias("offer_nos")
    per_segment = indexed.groupBy("week", *segment_keys).agg(offer_nos)
    fallbacks = top_k(indexed, ["week"], ["offer_no"]).groupBy("week").agg(offer_nos)
    history = first_purchases.groupBy("user_id", *segment_keys, "bought_in").count()
    prior_history = history.join(buyers, "user_id").where(
        col("bought_in") < col("week")
    )
    score_inputs = union_by_name(
        [
            prior_history.join(materialize(per_segment), ["week", *segment_keys]),
            buyers.join(materialize(fallbacks), "week"),
        ]
    )
    scores = (
        spread(
            score_inputs,
            *user_week_keys,
            at_least=first_purchases.count() // _PURCHASES_PER_TASK,
        )
        .withColumn("offer_id", explode("offer_nos"))
        .groupBy(*user_week_keys, "offer_id")
        .agg(or_zero(F.sum("count")).alias("score"))
    )
    recommendations = materialize(
        collect_offer_lists(select_top_offers(scores, user_week_keys), user_week_keys)
    )
    indexed_truth = ground_truth.join(offer_index, "offer_id", "left").select(
        *user_week_keys, col("offer_no").alias("offer_id")
    )
    weekly_metrics = (
        average_precision(recommendations, indexed_truth, user_week_keys)
        .groupBy("week")
        .agg(
            count("*").alias("n_buyers"),
            F.sum("hits").alias("hits"),
            F.sum("average_precision").alias("total"),
        )
    )
    return (
        spark.range(weeks, numPartitions=1)
        .toDF("week")
        .join(
            candidates.groupBy("week").agg(count("*").alias("n_candidates")),
            "week",
            "left",
        )
        .join(weekly_metrics, "week", "left")
        .fillna(0)
        .select(
            date_add(
                timestamp_ntz_literal(start).cast("date"), (col("week") * 7).cast("int")
            ).alias("week_start"),
            "n_candidates",
            "n_buyers",
            "hits",
            try_divide("total", tables.roster.select(count("*")).scalar()).alias(
                "map_at_10"
            ),
        )
    )
