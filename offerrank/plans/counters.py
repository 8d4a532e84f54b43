"""Running view and purchase counts for each user-offer pair in the visit log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from offerrank.functions.times import epoch_micros
from offerrank.functions.values import subtract_clamped
from offerrank.operators.joins import join_salted
from offerrank.operators.running import add_cumulative_sums
from offerrank.operators.skew import HotKeys
from offerrank.sources.schemas import PAIR_KEYS, VISIT_CORE_COLUMNS
from offerrank.sources.tables import open_tables


def get_signed_in_visits(visits: DataFrame) -> DataFrame:
    """Return the user, offer, time and label of visits with a non-null `user_id`."""
    return visits.where(col("user_id").isNotNull()).select(*VISIT_CORE_COLUMNS)


def find_hot_users_and_offers(events: DataFrame) -> HotKeys:
    """Detect hot users, offers and user-offer pairs, such as crawlers and long-running vouchers."""
    return HotKeys.find(
        events.where(col("user_id").isNotNull()), ["user_id"], ["offer_id"], PAIR_KEYS
    )


def join_users_and_offers(
    visits: DataFrame, users: DataFrame, offers: DataFrame
) -> DataFrame:
    """Inner join signed-in visits to `offers` and `users`, salting hot keys."""
    hot_keys = find_hot_users_and_offers(visits)
    return join_salted(
        join_salted(get_signed_in_visits(visits), offers, "offer_id", hot_keys),
        users,
        "user_id",
        hot_keys,
    )


def visit_sort_key() -> Column:
    """Return an integer sort key that orders visits by time, with views before purchases on ties."""
    return epoch_micros("i_date") * 2 + col("purchase_flg")


def build_counter_columns(views_col: str, purchases_col: str) -> dict[str, Column]:
    """Build the visit model's two counter features from running counts that include the current visit.

    Neither is a count of prior events: purchase flags 0, 1, 0, 1, 0 give purchase counters
    0, 0, 0, 1, 1 and visit counters 0, 0, 1, 2, 3. The purchase counter therefore leaks the label
    on repeat purchases; see `prior_visit_features` for counters without label leakage.
    """
    return {
        "purchase_cumsum": subtract_clamped(purchases_col, 1),
        "visit_cumcount": subtract_clamped(views_col, 2),
    }


def add_running_counts(visits: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Return signed-in visits with `views_so_far` and `purchases_so_far` per user-offer pair, including the current visit."""
    counts = {"views_so_far": lit(1), "purchases_so_far": col("purchase_flg")}
    hot_keys = hot_keys or find_hot_users_and_offers(visits)
    # Sorting groups repeated IDs together, so the shuffle data compresses much better.
    sorted_visits = get_signed_in_visits(visits).sortWithinPartitions(*PAIR_KEYS)
    if not hot_keys.any(["user_id"]):
        # Partition by user so that a downstream join with users can reuse this shuffle.
        sorted_visits = sorted_visits.repartition("user_id")
    return add_cumulative_sums(
        sorted_visits, PAIR_KEYS, visit_sort_key(), hot_keys, **counts
    )


def add_model_counters(visits: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Return signed-in visits with the features from `build_counter_columns`."""
    count_cols = ("views_so_far", "purchases_so_far")
    return (
        add_running_counts(visits, hot_keys)
        .withColumns(build_counter_columns(*count_cols))
        .drop(*count_cols)
    )


def visit_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the visit model's running purchase and visit counters for each signed-in visit."""
    return add_model_counters(open_tables(spark, data_dir).visits)
