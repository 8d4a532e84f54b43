"""Collaborative filtering on offer kinds, since upcoming offers have no purchase history (cold start)."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from offerrank.concurrency import run_concurrently
from offerrank.lists.neighbours import KIND_KEYS, count_purchases_by_kind
from offerrank.models.trees import choose_partition_count
from offerrank.operators.joins import tiled_cross_join
from offerrank.operators.numbering import number_rows
from offerrank.operators.ranking import select_top_offers
from offerrank.sources.storage import materialize, resolve_output_root, store
from offerrank.sources.tables import open_tables

NUM_FACTORS = 16


def fit_als_factors(
    ratings: DataFrame, model_dir: str, factors: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Fit implicit-feedback ALS on `count_purchases_by_kind`, then save and return `user_factors` and `kind_factors`."""
    spark = ratings.sparkSession
    n_ratings = ratings.count()
    users, kinds = run_concurrently(
        spark,
        lambda: number_rows(ratings.select("user_id").distinct(), ["user_id"], "user"),
        lambda: number_rows(ratings.select(*KIND_KEYS).distinct(), KIND_KEYS, "item"),
    )
    if n_ratings:
        n_blocks = choose_partition_count(n_ratings)
        als = ALS(
            rank=factors,
            implicitPrefs=True,
            alpha=10.0,
            regParam=0.1,
            ratingCol="strength",
            seed=seed,
        )
        model = als.setNumBlocks(n_blocks).fit(
            materialize(ratings.join(users, "user_id").join(kinds, KIND_KEYS))
        )
        user_factors, kind_factors = model.userFactors, model.itemFactors
    else:
        user_factors = kind_factors = users.select("user", array().cast("array<float>"))
    return run_concurrently(
        spark,
        lambda: store(
            users.join(user_factors.toDF("user", "user_factors"), "user").drop("user"),
            f"{model_dir}/users",
        ),
        lambda: store(
            kinds.join(kind_factors.toDF("item", "kind_factors"), "item").drop("item"),
            f"{model_dir}/kinds",
        ),
    )


def latent_factor_top10(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factors: int = NUM_FACTORS,
    seed: int = 0,
) -> DataFrame:
    """Rank upcoming offers by each buyer's learned affinity for the offer kind, excluding kinds with no purchases."""
    tables = open_tables(spark, data_dir).require(
        "purchases", "offers_train", "offers_test"
    )
    model_dir = f"{resolve_output_root(spark, output_dir)}/latent_factors"
    users, kinds = fit_als_factors(
        materialize(count_purchases_by_kind(tables)), model_dir, factors, seed
    )
    offers = tables.offers_test.join(kinds, KIND_KEYS).select(
        "offer_id", "kind_factors"
    )
    affinity = sum(
        col("user_factors")[i].cast("double") * col("kind_factors")[i]
        for i in range(factors)
    )
    candidates = tiled_cross_join(
        users, "user_id", offers, "offer_id", tables.offers_test.count()
    )
    return select_top_offers(candidates.withColumn("score", affinity)).select(
        "user_id", "rank", "offer_id", "score"
    )
