"""Top-k selection and ordered lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

LIST_LENGTH = 10


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return the first `k` rows per key by `order`, with a 1-based `rank`.

    Spark also applies the limit on the map side, so a hot key shuffles at most `k` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).where(col("rank") <= k)


def collect_in_rank_order(value: Column | str) -> Column:
    """Aggregate the values of a `top_k` group into an array ordered by `rank`."""
    value = col(value) if isinstance(value, str) else value
    return sort_array(collect_list(struct("rank", value.alias("value"))))["value"]


def global_top_k(
    df: DataFrame, sort_cols: Sequence[Column], value: Column, k: int = LIST_LENGTH
) -> Column:
    """Return an array-valued scalar subquery with `value` from the first `k` rows by ascending `sort_cols`."""
    top_rows = (
        df.select(struct(*sort_cols).alias("rank"), value.alias("value"))
        .orderBy("rank")
        .limit(k)
    )
    return top_rows.select(collect_in_rank_order("value")).scalar()


def select_top_offers(
    scores: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return the top ten offers per key by `score`, breaking ties by lowest `offer_id`."""
    return top_k(scores, keys, [desc("score"), "offer_id"])


def collect_offer_lists(
    ranked: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return one row per key with its ranked offers as the array `offer_ids`."""
    return ranked.groupBy(*keys).agg(
        collect_in_rank_order("offer_id").alias("offer_ids")
    )


def collect_scored_lists(
    scores: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Collect the result of `select_top_offers` into `offer_ids` and `scores` arrays, one row per key."""
    arrays = collect_in_rank_order("offer_id").alias(
        "offer_ids"
    ), collect_in_rank_order("score").alias("scores")
    return select_top_offers(scores, keys).groupBy(*keys).agg(*arrays)
