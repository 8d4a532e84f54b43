"""Diagnostics and baseline model metrics for the visit dataset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from offerrank.concurrency import run_concurrently
from offerrank.functions.geo import point_from_columns, squared_degree_distance
from offerrank.functions.values import or_zero, non_null_equal
from offerrank.lists.nearby import find_offers_within_radius
from offerrank.operators.joins import union_by_name
from offerrank.operators.metrics import label_counts, score_metrics
from offerrank.operators.skew import spread
from offerrank.operators.training import DEFAULT_SPLIT, TimeSplit
from offerrank.plans import visit
from offerrank.plans.counters import join_users_and_offers
from offerrank.plans.positives import get_purchased_pairs
from offerrank.plans.users import locate, geocode_users
from offerrank.sources.schemas import PAIR_KEYS
from offerrank.sources.storage import (
    leaves_no_scratch,
    materialize,
    materialize_all,
    resolve_output_root,
    store,
)
from offerrank.sources.tables import Tables, open_tables

DRIFT_FEATURES = (
    "capsule_text",
    "genre_name",
    "large_area_name",
    "price_rate",
    "dispperiod",
    "is_female",
    "age",
    "same_pref",
    *visit.COUNTER_COLUMNS,
)
RADIUS_CHOICES = (0.5, 1.0, 2.0, visit.RADIUS_LIMIT, 5.0, 10.0, 25.0)


def _build_report_spine(
    spark: SparkSession, column: str, values: Sequence
) -> DataFrame:
    """Return one row per value, so that a report also includes groups with no data."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )


@leaves_no_scratch
def time_split_class_balance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Write the visit training rows partitioned by time split, and report the class balance of each split."""
    training_rows = visit.training_rows(open_tables(spark, data_dir)).withColumn(
        "split", split.label()
    )
    stored = store(
        training_rows,
        f"{resolve_output_root(spark, output_dir)}/visit_time_split",
        partition_by=["split"],
    )
    counts = stored.groupBy("split").agg(
        *label_counts("purchase_flg"), count_distinct("offer_id").alias("n_offers")
    )
    return (
        _build_report_spine(spark, "split", ["train", "valid", "dropped"])
        .join(counts, "split", "left")
        .fillna(0)
        .withColumn(
            "positive_rate",
            try_divide("positives", col("negatives") + col("positives")),
        )
    )


def candidate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, pairs, users and offers in the visit candidates, and the roster users with no candidates.

    Cold-start rows are never built: their counts are the offers near each user's home, minus those replaced by warm pairs.
    """
    tables = open_tables(spark, data_dir)
    candidates = visit.Candidates.find(tables)
    user_locations = candidates.users.select("user_id", *visit.HOME_COLUMNS)

    def count_candidates(
        df: DataFrame, keys: list[str], warm: bool = False, sign: int = 1
    ) -> DataFrame:
        counts = df.groupBy(*keys).agg(
            (count("*") * sign).alias("n_rows"), lit(sign).alias("n_pairs")
        )
        return counts.withColumn(
            "scope", explode(lit(["warm" if warm else "cold", "all"]))
        )

    def sum_counts(df: DataFrame, *keys: str) -> DataFrame:
        sums = df.groupBy("scope", *keys).agg(
            F.sum("n_rows").alias("n_rows"), F.sum("n_pairs").alias("n_pairs")
        )
        return sums.where(col("n_pairs") > 0)

    nearby_counts, pair_counts = materialize_all(
        count_candidates(candidates.nearby, [*visit.HOME_COLUMNS, "offer_id"]),
        union_by_name(
            [
                count_candidates(candidates.warm, PAIR_KEYS, warm=True),
                count_candidates(candidates.displaced(), PAIR_KEYS, sign=-1),
            ]
        ),
    )
    user_totals = sum_counts(
        union_by_name(
            [
                pair_counts,
                user_locations.join(
                    sum_counts(nearby_counts, *visit.HOME_COLUMNS), visit.HOME_COLUMNS
                ),
            ]
        ),
        "user_id",
    )
    scope_totals = (
        user_totals.join(tables.roster, "user_id", "left")
        .groupBy("scope")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_pairs").alias("n_pairs"),
            count("*").alias("n_users"),
            count("line_no").alias("on_roster"),
        )
    )
    users_per_location = user_locations.groupBy(*visit.HOME_COLUMNS).agg(
        count("*").alias("n_pairs")
    )
    offer_totals = sum_counts(
        union_by_name(
            [
                pair_counts,
                nearby_counts.drop("n_pairs").join(
                    users_per_location, visit.HOME_COLUMNS
                ),
            ]
        ),
        "offer_id",
    )
    return (
        _build_report_spine(spark, "scope", ["warm", "cold", "all"])
        .join(scope_totals, "scope", "left")
        .join(
            offer_totals.groupBy("scope").agg(count("*").alias("n_offers")),
            "scope",
            "left",
        )
        .fillna(0)
        .withColumn(
            "roster_missing",
            tables.roster.select(count("*")).scalar() - col("on_roster"),
        )
        .drop("on_roster")
    )


def _build_weighted_candidates(tables: Tables) -> DataFrame:
    """Build the visit candidates with cold-start rows collapsed per user profile; `copies` sums to the full row count."""
    candidates = visit.Candidates.find(tables)
    profiles = candidates.users.groupBy(*visit.PROFILE_COLUMNS).agg(
        F.min("user_id").alias("user_id"), count("*").alias("copies")
    )
    cold_start = union_by_name(
        [
            candidates.near(spread(profiles, *visit.PROFILE_COLUMNS)),
            candidates.displaced().withColumn("copies", lit(-1)),
        ]
    )
    return union_by_name(
        [
            candidates.warm.withColumn("copies", lit(1)),
            visit.build_cold_start_rows(cold_start, "copies"),
        ]
    )


def train_serving_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature distribution drift between the visit model's training rows and serving candidates."""
    tables = open_tables(spark, data_dir)

    def count_levels(df: DataFrame, count_column: str) -> DataFrame:
        string_features = df.select(
            "copies", *(col(name).cast("string") for name in DRIFT_FEATURES)
        )
        unpivoted = string_features.unpivot(
            "copies", list(DRIFT_FEATURES), "feature", "level"
        )
        return materialize(
            unpivoted.groupBy("feature", "level").agg(
                F.sum("copies").alias(count_column)
            )
        )

    dataset_counts = run_concurrently(
        spark,
        lambda: count_levels(
            visit.training_rows(tables).withColumn("copies", lit(1)), "trained"
        ),
        lambda: count_levels(_build_weighted_candidates(tables), "served"),
    )
    level_counts = (
        union_by_name(dataset_counts)
        .groupBy("feature", "level")
        .agg(
            *(
                or_zero(F.sum(count_column)).alias(count_column)
                for count_column in ("trained", "served")
            )
        )
    )

    def compute_share(count_column: str) -> Column:
        total = (
            union_by_name(dataset_counts)
            .where(col("feature") == DRIFT_FEATURES[0])
            .select(F.sum(count_column))
            .scalar()
        )
        return try_divide(count_column, total)

    shares = level_counts.withColumns(
        {
            "train_share": compute_share("trained"),
            "serve_share": compute_share("served"),
        }
    )
    unseen_share = col("serve_share") * (col("train_share") == 0).cast("int")
    drift = shares.groupBy("feature").agg(
        count_if(col("trained") > 0).alias("train_levels"),
        count_if(col("served") > 0).alias("candidate_levels"),
        (F.sum(F.abs(col("train_share") - col("serve_share"))) / 2).alias(
            "total_variation"
        ),
        F.sum(unseen_share).alias("unseen_share"),
    )
    report = _build_report_spine(spark, "feature", DRIFT_FEATURES).join(
        drift, "feature", "left"
    )
    return report.fillna({"train_levels": 0, "candidate_levels": 0})


def _count_purchased_pairs_by_distance(
    tables: Tables, user_locations: DataFrame
) -> DataFrame:
    """Count purchased `pairs` per offer and user location, with the `distance` to the offer's nearest listing."""
    grouped_pairs = (
        get_purchased_pairs(tables.purchases)
        .join(user_locations, "user_id")
        .groupBy("offer_id", "latitude", "longitude")
    )
    pair_counts = grouped_pairs.agg(count("*").alias("pairs")).toDF(
        "offer_id", "latitude_user", "longitude_user", "pairs"
    )
    listings = locate(
        tables.offer_areas_train.select("offer_id", "pref_name").distinct(),
        tables.locations,
    )
    return (
        pair_counts.join(listings, "offer_id")
        .groupBy(*pair_counts.columns)
        .agg(
            F.min(
                squared_degree_distance(
                    point_from_columns("_user"), point_from_columns()
                )
            ).alias("distance")
        )
        .where(col("distance").isNotNull())
    )


def radius_tradeoff(
    spark: SparkSession, data_dir: str, limits: Sequence[float] = RADIUS_CHOICES
) -> DataFrame:
    """Report the candidate count and purchase recall for each pruning radius.

    Users in the same prefecture have the same distances, so they are counted per prefecture instead of joined to offers.
    """
    tables = open_tables(spark, data_dir)
    tables.require(
        "users", "locations", "offer_areas_train", "offer_areas_test", "purchases"
    )
    user_locations = geocode_users(tables)
    exploded_limits = explode(lit(list(limits)))
    is_within_radius = col("distance") < col("limit")

    users_per_prefecture = user_locations.groupBy("pref_name").agg(
        count("*").alias("residents")
    )
    candidate_counts = (
        find_offers_within_radius(
            tables.offer_areas_test, tables.locations, max(limits)
        )
        .withColumn("limit", exploded_limits)
        .where(is_within_radius)
        .groupBy("limit", "pref_name")
        .count()
        .join(users_per_prefecture, "pref_name")
        .groupBy("limit")
        .agg(
            F.sum(col("count") * col("residents")).alias("candidate_pairs"),
            F.sum("residents").alias("served"),
        )
    )
    purchase_counts = (
        _count_purchased_pairs_by_distance(tables, user_locations)
        .withColumn("limit", exploded_limits)
        .groupBy("limit")
        .agg(
            F.sum("pairs").alias("bought_pairs"),
            F.sum(when(is_within_radius, col("pairs"))).alias("kept_pairs"),
        )
    )
    return (
        _build_report_spine(spark, "limit", limits)
        .join(candidate_counts, "limit", "left")
        .join(purchase_counts, "limit", "left")
        .fillna(0)
        .select(
            col("limit").cast("decimal(4,2)").alias("radius_limit"),
            "candidate_pairs",
            (tables.users.select(count("*")).scalar() - col("served")).alias(
                "users_without"
            ),
            "bought_pairs",
            "kept_pairs",
            try_divide("kept_pairs", "bought_pairs").alias("recall"),
        )
    )


def baseline_score_metrics(
    spark: SparkSession, data_dir: str, split: TimeSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Compute exact log loss, Brier score and ROC AUC for a smoothed purchase rate per genre and locality."""
    tables = open_tables(spark, data_dir).require("visits", "users", "offers_train")
    offers = tables.offers_train.where(split.is_train() | split.is_valid()).select(
        "offer_id",
        "genre_name",
        col("pref_name").alias("shop"),
        split.label().alias("split"),
    )
    segment_counts = (
        join_users_and_offers(tables.visits, tables.users, offers)
        .groupBy(
            "split", "genre_name", non_null_equal("pref_name", "shop").alias("is_local")
        )
        .agg(*label_counts("purchase_flg"))
    )

    def sum_train_counts(count_column: str) -> Column:
        train_count = when(col("split") == "train", col(count_column))
        return or_zero(
            F.sum(train_count).over(Window.partitionBy("genre_name", "is_local"))
        )

    smoothed_rate = (sum_train_counts("positives") + 1) / (
        sum_train_counts("positives") + sum_train_counts("negatives") + 2
    )
    counts_by_score = (
        segment_counts.withColumn("score", smoothed_rate)
        .groupBy("split", "score")
        .agg(
            F.sum("negatives").alias("negatives"), F.sum("positives").alias("positives")
        )
    )
    return score_metrics(counts_by_score, ["split"])
