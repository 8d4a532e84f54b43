"""Validation of delivered recommendation lists and evaluation against test-week purchases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    map_from_entries,
    size,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
)

from offerrank.functions.values import or_empty, or_zero
from offerrank.operators.joins import (
    broadcast_if_small,
    tiled_cross_join,
    union_by_name,
)
from offerrank.operators.metrics import average_precision
from offerrank.operators.ranking import LIST_LENGTH
from offerrank.plans.positives import get_purchased_pairs
from offerrank.sources.list_files import (
    DELIVERY_USER_KEYS,
    get_latest_lists,
    parse_list_lines,
)
from offerrank.sources.storage import materialize, materialize_all
from offerrank.sources.tables import Tables, open_tables

_LINE_KEYS = ["delivery", "file_id", "line_no", "user_id"]
# Smaller differences in average precision are floating-point error and count as ties.
_TOLERANCE = 1e-9


def get_test_week_purchases(tables: Tables) -> DataFrame:
    """Return the (user, offer) pairs purchased in the test week, limited to roster users and test offers."""
    purchases = get_purchased_pairs(tables.test_week_purchases).join(
        tables.offers_test, "offer_id", "left_semi"
    )
    return purchases.join(tables.roster, "user_id", "left_semi")


def add_ranking_metrics(
    lists: DataFrame, ground_truth: DataFrame, keys: list[str]
) -> DataFrame:
    """Add `n_truth`, `hits` and `average_precision` to materialized lists; all are 0 for users with no purchases."""
    metrics = average_precision(
        lists, lists.select(*keys).join(ground_truth, "user_id"), keys
    ).drop("offer_ids")
    return lists.join(metrics, keys, "left").fillna(
        0, ["n_truth", "hits", "average_precision"]
    )


def delivered_lists_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delivery's MAP@10 over the full roster, with its hit and malformed line counts."""
    tables = open_tables(spark, data_dir).require(
        "list_files", "roster", "offers_test", "test_week_purchases"
    )
    lines, ground_truth = materialize_all(
        parse_list_lines(tables.list_files), get_test_week_purchases(tables)
    )
    lists = materialize(
        get_latest_lists(lines).join(tables.roster, "user_id", "left_semi")
    )
    totals = (
        add_ranking_metrics(lists, ground_truth, DELIVERY_USER_KEYS)
        .groupBy("delivery")
        .agg(
            count("*").alias("n_listed"),
            F.sum("hits").alias("hits"),
            F.sum("average_precision").alias("total"),
        )
    )
    return (
        lines.groupBy("delivery")
        .agg(count_if(col("kind") == "bad_line").alias("bad_lines"))
        .join(totals, "delivery", "left")
        .fillna(0)
        .select(
            "delivery",
            "bad_lines",
            "n_listed",
            ground_truth.select(count_distinct("user_id")).scalar().alias("n_buyers"),
            "hits",
            try_divide("total", lit(tables.roster.count())).alias("map_at_10"),
        )
    )


def delivered_lists_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format, users and offers of the delivered list files, returning one row per violation.

    Short and empty lists are allowed. A valid delivery produces no rows.
    """
    tables = open_tables(spark, data_dir).require("list_files", "roster", "offers_test")
    lines = materialize(parse_list_lines(tables.list_files))
    records = lines.where(col("kind") == "record")
    line_position = struct("file_id", "line_no")
    latest_positions, deliveries = materialize_all(
        records.groupBy(*DELIVERY_USER_KEYS).agg(F.max(line_position).alias("latest")),
        tables.list_files.select("delivery").distinct(),
    )
    offers = broadcast_if_small(
        tables.offers_test.select("offer_id"), tables.offers_test.count()
    )
    unknown_offers = records.withColumn("offer_id", explode("offer_ids")).join(
        offers, "offer_id", "left_anti"
    )
    expected_users = tiled_cross_join(
        tables.roster.select("user_id"),
        "user_id",
        deliveries,
        "delivery",
        deliveries.count(),
    )
    violations = {
        "unknown_user": records.join(
            tables.roster.select("user_id"), "user_id", "left_anti"
        ),
        "superseded": records.join(latest_positions, DELIVERY_USER_KEYS).where(
            line_position < col("latest")
        ),
        "too_long": records.where(size("offer_ids") > LIST_LENGTH),
        "repeated_offer": records.where(
            size(array_distinct("offer_ids")) < size("offer_ids")
        ),
        "unknown_offer": unknown_offers.select(*_LINE_KEYS).distinct(),
        "missing_user": expected_users.join(
            latest_positions, DELIVERY_USER_KEYS, "left_anti"
        ),
    }
    malformed = lines.where(col("kind").isin("bad_header", "bad_line")).withColumn(
        "problem", col("kind")
    )
    labeled_violations = (
        df.withColumn("problem", lit(problem)) for problem, df in violations.items()
    )
    return union_by_name([malformed, *labeled_violations]).select(
        *_LINE_KEYS, "problem"
    )


def delivery_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deliveries pairwise: per-user wins, the MAP difference with its standard error, and offer overlap.

    All roster users are included; a user without a record is treated as having an empty list.
    """
    tables = open_tables(spark, data_dir).require(
        "list_files", "roster", "offers_test", "test_week_purchases"
    )
    lists, deliveries = materialize_all(
        get_latest_lists(parse_list_lines(tables.list_files)),
        tables.list_files.select("delivery").distinct(),
    )
    pair_cols = ["delivery_a", "delivery_b"]
    n_deliveries = deliveries.count()
    pairs = tiled_cross_join(
        deliveries.toDF(pair_cols[0]),
        pair_cols[0],
        deliveries.toDF(pair_cols[1]),
        pair_cols[1],
        n_deliveries,
    )
    pairs = materialize(pairs.where(col(pair_cols[0]) < col(pair_cols[1])))

    outcome = struct("delivery", struct("offer_ids", "average_precision"))
    metrics = add_ranking_metrics(
        lists, get_test_week_purchases(tables), DELIVERY_USER_KEYS
    )
    user_outcomes = metrics.groupBy("user_id").agg(
        map_from_entries(collect_list(outcome)).alias("outcomes")
    )

    def get_pair_values(field: str) -> list[Column]:
        return [
            try_element_at("outcomes", delivery_col)[field]
            for delivery_col in pair_cols
        ]

    ap_a, ap_b = map(or_zero, get_pair_values("average_precision"))
    roster_outcomes = tables.roster.join(user_outcomes, "user_id", "left")
    pair_stats = (
        tiled_cross_join(
            roster_outcomes, "user_id", pairs, pair_cols[0], n_deliveries**2
        )
        .groupBy(*pair_cols)
        .agg(
            count("*").alias("n_users"),
            count_if(ap_a - ap_b > _TOLERANCE).alias("a_wins"),
            count_if(ap_b - ap_a > _TOLERANCE).alias("b_wins"),
            avg(ap_a - ap_b).alias("map_gap"),
            (stddev_samp(ap_a - ap_b) / sqrt(count("*"))).alias("std_error"),
            avg(
                size(array_intersect(*map(or_empty, get_pair_values("offer_ids"))))
            ).alias("mean_shared"),
        )
    )
    return pairs.join(pair_stats, pair_cols, "left").fillna(
        0, ["n_users", "a_wins", "b_wins"]
    )
