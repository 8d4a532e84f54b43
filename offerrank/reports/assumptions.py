"""Reports that validate the dataset jobs' simplifying assumptions against the rest of the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from offerrank.functions.geo import point_from_columns, squared_degree_distance
from offerrank.functions.values import or_zero
from offerrank.operators.cleaning import fill_with_mode
from offerrank.operators.joins import join_salted, prefilter_by_key_hash
from offerrank.operators.ranking import top_k
from offerrank.plans.counters import find_hot_users_and_offers, get_signed_in_visits
from offerrank.plans.negatives import sample_negatives
from offerrank.plans.offers import locate_listings
from offerrank.plans.positives import Shopping
from offerrank.plans.users import locate
from offerrank.plans.visit import RADIUS_LIMIT, build_user_features
from offerrank.sources.schemas import PAIR_KEYS
from offerrank.sources.tables import open_tables


def _get_most_frequent_prefecture(df: DataFrame, key: str) -> DataFrame:
    """Return the most frequent `pref_name` per key and its `count`, breaking ties by ascending name."""
    return top_k(
        df.groupBy(key, "pref_name").count(), [key], [desc("count"), "pref_name"], k=1
    ).drop("rank")


def inferred_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's assumed home prefecture with the one they purchased from most often.

    Missing user prefectures are imputed with the mode. The inferred prefecture comes from the
    buyer's small area on each purchase, mapped to a prefecture using the listings.
    """
    tables = open_tables(spark, data_dir).require(
        "users", "purchases", "offer_areas_train", "offer_areas_test"
    )
    listings = tables.stacked("offer_areas").dropna(
        subset=["small_area_name", "pref_name"]
    )
    area_lookup = _get_most_frequent_prefecture(listings, "small_area_name")
    purchase_origins = (
        tables.purchases.join(area_lookup, "small_area_name")
        .select("user_id", "purchase_id", "pref_name")
        .distinct()
    )
    inferred = _get_most_frequent_prefecture(purchase_origins, "user_id").toDF(
        "user_id", "inferred_pref", "n_purchases"
    )
    users = fill_with_mode(
        tables.users.withColumn("was_filled", col("pref_name").isNull()), "pref_name"
    )
    return users.join(inferred, "user_id", "left").select(
        "user_id",
        col("pref_name").alias("assumed_pref"),
        "was_filled",
        "inferred_pref",
        or_zero("n_purchases").alias("n_purchases"),
        (col("pref_name") == col("inferred_pref")).alias("agrees"),
    )


def doubtful_negatives(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """List the sampled negatives that the user viewed or purchased according to the visit log.

    Negative sampling only excludes pairs in the purchases table, which is missing some purchases.
    """
    tables = open_tables(spark, data_dir).require(
        "purchases", "offers_train", "users", "visits"
    )
    negatives = sample_negatives(tables, Shopping.of(tables.purchases), seed=seed)
    negatives, views = prefilter_by_key_hash(
        negatives, get_signed_in_visits(tables.visits), PAIR_KEYS
    )
    sample_counts = negatives.groupBy(*PAIR_KEYS).agg(count("*").alias("n_draws"))
    view_stats = views.groupBy(*PAIR_KEYS).agg(
        count("*").alias("views"), (F.max("purchase_flg") == 1).alias("was_bought")
    )
    return sample_counts.join(view_stats, PAIR_KEYS)


def coordinate_rounding_effect(
    spark: SparkSession, data_dir: str, limit: float = RADIUS_LIMIT
) -> DataFrame:
    """Find the user and listing prefecture pairs that coordinate rounding moves across the pruning radius.

    Returns the exact and rounded distances and the rows (one per view and listing) that the visit
    training set gains or loses, to help decide whether to disable half precision.
    """
    tables = open_tables(spark, data_dir).require(
        "visits", "users", "offer_areas_train", "locations"
    )
    home_columns = ["pref_name_user", "latitude_user", "longitude_user"]
    non_purchase_visits = get_signed_in_visits(tables.visits).where(
        col("purchase_flg") == 0
    )
    view_counts = (
        join_salted(
            non_purchase_visits,
            build_user_features(tables),
            "user_id",
            find_hot_users_and_offers(non_purchase_visits),
        )
        .groupBy("offer_id", *home_columns)
        .agg(count("*").alias("views"))
    )
    listing_counts = tables.offer_areas_train.groupBy("offer_id", "pref_name").agg(
        count("*").alias("listings")
    )
    prefecture_pairs = (
        view_counts.join(listing_counts, "offer_id")
        .groupBy(*home_columns, "pref_name")
        .agg(F.sum(col("views") * col("listings")).alias("n_rows"))
    )
    for name, geocode in (
        ("exact_distance", locate),
        ("rounded_distance", locate_listings),
    ):
        distance = squared_degree_distance(
            point_from_columns("_user"), point_from_columns()
        )
        prefecture_pairs = (
            geocode(prefecture_pairs, tables.locations)
            .withColumn(name, distance)
            .drop("latitude", "longitude")
        )
    is_within_radius = col("rounded_distance") < limit
    return prefecture_pairs.where(
        is_within_radius != (col("exact_distance") < limit)
    ).select(
        col("pref_name_user").alias("home_pref"),
        col("pref_name").alias("listing_pref"),
        "exact_distance",
        "rounded_distance",
        when(is_within_radius, "gained").otherwise("lost").alias("effect"),
        "n_rows",
    )
