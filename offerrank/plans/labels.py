"""Labelled training rows derived directly from the visit log: aggregated, class-weighted or shuffled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from offerrank.operators.training import balanced_weight, class_counts, shuffle
from offerrank.plans.counters import get_signed_in_visits
from offerrank.sources.schemas import PAIR_KEYS
from offerrank.sources.storage import resolve_output_root, store
from offerrank.sources.tables import open_tables


def label_viewed_pairs(visits: DataFrame) -> DataFrame:
    """Return one row per user and viewed offer, with `target` 1 if any view led to a purchase."""
    return (
        get_signed_in_visits(visits)
        .groupBy(*PAIR_KEYS)
        .agg(F.max("purchase_flg").cast("int").alias("target"))
    )


def visit_pair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits to the minimum label per user-offer pair, and flag pairs with conflicting labels."""
    min_label = F.min("purchase_flg")
    max_label = F.max("purchase_flg")
    return (
        get_signed_in_visits(open_tables(spark, data_dir).visits)
        .groupBy(*PAIR_KEYS)
        .agg(
            min_label.cast("int").alias("target"),
            (min_label != max_label).alias("conflict"),
            count("*").alias("n_rows"),
        )
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight signed-in visits so that purchases (the minority class) and views have equal total weight."""
    visits = get_signed_in_visits(open_tables(spark, data_dir).visits)
    return visits.withColumn(
        "weight", balanced_weight("purchase_flg", class_counts(visits, "purchase_flg"))
    )


def shuffled_training_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write the labelled pairs in a reproducible random order, for models that train on rows sequentially."""
    shuffled = shuffle(
        label_viewed_pairs(open_tables(spark, data_dir).visits), PAIR_KEYS, seed
    )
    return store(
        shuffled.orderBy("row_pos"),
        f"{resolve_output_root(spark, output_dir)}/shuffled_training_rows",
    )
