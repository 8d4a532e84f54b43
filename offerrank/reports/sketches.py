"""Approximate visit log statistics computed from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from offerrank.functions.times import month_label
from offerrank.operators.joins import join_salted, union_by_name
from offerrank.plans.counters import (
    find_hot_users_and_offers,
    get_signed_in_visits,
    join_users_and_offers,
)
from offerrank.sources.storage import resolve_output_root, store
from offerrank.sources.tables import open_tables

# 2^14 registers: 8 kB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 2_000
QUANTILE_FEATURES = (
    "price_rate",
    "catalog_price",
    "discount_price",
    "validperiod",
    "age",
)
KEY_COLUMN_BY_ENTITY = {"offer": "offer_id", "user": "user_id"}


def build_audience_sketches(visits: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute the view count and a HyperLogLog sketch of viewers per genre and month."""
    return (
        join_salted(
            get_signed_in_visits(visits),
            offers,
            "offer_id",
            find_hot_users_and_offers(visits),
        )
        .groupBy("genre_name", month_label("i_date").alias("visit_month"))
        .agg(
            count("*").alias("views"),
            hll_sketch_agg(xxhash64("user_id"), SKETCH_BITS).alias("sketch"),
        )
    )


def merge_audience_sketches(sketches: DataFrame) -> DataFrame:
    """Merge `build_audience_sketches` output from one or more runs into a cube over genre and month."""
    levels = lit(["genre_month", "genre", "month", "all"])
    totals = sketches.cube("genre_name", "visit_month").agg(
        get(levels, grouping_id().cast("int")).alias("level"),
        F.sum("views").alias("views"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("viewers"),
    )
    return totals.select("level", "genre_name", "visit_month", "views", "viewers")


def approx_audience_sizes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct viewers by genre and month, computing totals from the stored sketches alone."""
    tables = open_tables(spark, data_dir)
    sketches = build_audience_sketches(tables.visits, tables.offers_train)
    return merge_audience_sketches(
        store(sketches, f"{resolve_output_root(spark, output_dir)}/audience_sketches")
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of the numeric features per class, for binning and outlier detection."""
    tables = open_tables(spark, data_dir).require("visits", "users", "offers_train")
    examples = join_users_and_offers(tables.visits, tables.users, tables.offers_train)
    probabilities = [percentile / 100 for percentile in range(1, 100)]
    summaries = examples.groupBy("purchase_flg").agg(
        *(
            struct(
                count(name).alias("n_values"),
                percentile_approx(
                    col(name).cast("bigint"), probabilities, QUANTILE_ACCURACY
                ).alias("values"),
            ).alias(name)
            for name in QUANTILE_FEATURES
        )
    )
    return (
        summaries.unpivot("purchase_flg", list(QUANTILE_FEATURES), "feature", "summary")
        .select("*", posexplode("summary.values").alias("place", "value"))
        .select(
            "feature",
            "purchase_flg",
            (col("place") + 1).alias("percentile"),
            "summary.n_values",
            "value",
        )
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the offers and users (such as crawlers) that account for at least `min_share` of the visit log.

    A frequent-items sketch returns a few hundred candidate keys without shuffling the keys, and has
    no false negatives. A second scan computes exact counts for those candidates only.
    """
    visits = open_tables(spark, data_dir).visits

    def count_candidate_keys(entity: str, column: str) -> DataFrame:
        keys = visits.select(col(column).alias("key")).dropna()
        candidates = keys.freqItems(["key"], min_share / 2).first()[0]
        candidate_key = when(col("key").isin(candidates), col("key"))
        counts = keys.groupBy(candidate_key.alias("key_value")).agg(
            count("*").alias("n_rows")
        )
        summary = counts.agg(
            collect_list(struct("*")).alias("keys"), F.sum("n_rows").alias("total_rows")
        )
        return summary.select(lit(entity).alias("kind"), inline("keys"), "total_rows")

    key_counts = union_by_name(
        count_candidate_keys(entity, column)
        for entity, column in KEY_COLUMN_BY_ENTITY.items()
    )
    return key_counts.where(
        col("key_value").isNotNull() & (col("n_rows") / col("total_rows") >= min_share)
    )
