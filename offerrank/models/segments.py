"""K-means segmentation of buyers by the genre distribution of their purchases."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    first,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from offerrank.concurrency import parallel_map
from offerrank.functions.values import or_zero
from offerrank.models.trees import repartition_for_training
from offerrank.operators.encoding import Layout
from offerrank.plans.positives import get_purchased_pairs
from offerrank.sources.storage import (
    checkpoint,
    materialize,
    resolve_output_root,
    store,
)
from offerrank.sources.tables import Tables, open_tables

NUM_SEGMENTS = 8
# k-means converges to a local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 4


def compute_genre_shares(tables: Tables) -> tuple[DataFrame, list[str]]:
    """Return each buyer's `n_offers` and genre share array `mix`, along with the genre names in array order."""
    offers = tables.offers_train.select("offer_id", "genre_name").dropna()
    genres = [genre for _, genre in Layout.learn(offers, ["genre_name"]).slots]
    count_by_genre = map_from_entries(collect_list(struct("genre_name", "count")))
    counts = (
        get_purchased_pairs(tables.purchases)
        .join(offers, "offer_id")
        .groupBy("user_id", "genre_name")
        .count()
        .groupBy("user_id")
        .agg(F.sum("count").alias("n_offers"), count_by_genre.alias("by_genre"))
    )
    genre_names = lit(genres).cast("array<string>")
    shares = transform(
        genre_names,
        lambda genre: or_zero(try_element_at("by_genre", genre)) / col("n_offers"),
    )
    return counts.select("user_id", "n_offers", shares.alias("mix")), genres


def cluster_genre_shares(shares: DataFrame, k: int, seed: int) -> DataFrame:
    """Cluster distinct genre share vectors, weighted by `users`, into `k` non-empty segments (one each if fewer).

    Adds `segment`, its centroid `mean`, and `sq_distance`, the squared distance to that centroid.
    """
    n_points = shares.count()
    assigned = shares.withColumn("segment", lit(0))
    if n_points > k:
        points = checkpoint(
            repartition_for_training(shares, n_points, ["mix"]).withColumn(
                "features", array_to_vector("mix")
            )
        )
        models = parallel_map(
            shares.sparkSession,
            lambda restart: KMeans(
                k=k, weightCol="users", maxIter=100, seed=seed + restart
            ).fit(points),
            range(_NUM_RESTARTS),
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        assigned = best_model.transform(points).withColumnRenamed(
            "prediction", "segment"
        )

    clustered = _add_centroid_distances(assigned)
    # MLlib may return fewer than k clusters. Seed each empty one with the point farthest from its centroid.
    used_segments = {
        row.segment for row in clustered.select("segment").distinct().collect()
    }
    for empty_segment in sorted(set(range(min(k, n_points))) - used_segments):
        outlier = clustered.orderBy(desc("sq_distance"), "mix").first().mix
        updated_segment = when(col("mix") == lit(outlier), empty_segment).otherwise(
            col("segment")
        )
        clustered = _add_centroid_distances(
            clustered.withColumn("segment", updated_segment)
        )
    return clustered


def _add_centroid_distances(assigned: DataFrame) -> DataFrame:
    assigned = materialize(assigned.select("mix", "users", "segment"))
    weighted_mean = Summarizer.mean(array_to_vector("mix"), col("users").cast("double"))
    centroids = assigned.groupBy("segment").agg(
        vector_to_array(weighted_mean).alias("mean")
    )
    sq_diffs = zip_with(
        "mix", "mean", lambda share, mean: (share - mean) * (share - mean)
    )
    sq_distance = aggregate(sq_diffs, lit(0.0), lambda acc, x: acc + x)
    # Safe to broadcast: there is only one centroid per segment.
    return materialize(
        assigned.join(broadcast(centroids), "segment").withColumn(
            "sq_distance", sq_distance
        )
    )


def user_taste_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = NUM_SEGMENTS,
    seed: int = 0,
) -> DataFrame:
    """Segment buyers by purchased genres, and save each segment's size and mean genre shares."""
    buyers, genres = compute_genre_shares(open_tables(spark, data_dir))
    buyers = materialize(buyers)
    clustered = cluster_genre_shares(
        materialize(buyers.groupBy("mix").agg(count("*").alias("users"))), k, seed
    )
    shares = map_from_arrays(lit(genres).cast("array<string>"), first("mean"))
    profiles = clustered.groupBy("segment").agg(
        F.sum("users").alias("n_users"), shares.alias("genre_shares")
    )
    store(profiles, f"{resolve_output_root(spark, output_dir)}/taste_segments")
    return buyers.join(clustered, "mix").select(
        "user_id", "n_offers", "segment", "sq_distance"
    )
