"""Reports on the bipartite user-offer purchase graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from offerrank.operators.graph import bipartite_pagerank, connected_components
from offerrank.operators.joins import union_by_name
from offerrank.plans.positives import get_purchased_pairs
from offerrank.sources.storage import materialize
from offerrank.sources.tables import open_tables


def offer_walk_rank(
    spark: SparkSession, data_dir: str, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score offer popularity with PageRank on the purchase graph, so that heavy buyers cannot dominate."""
    edges = get_purchased_pairs(open_tables(spark, data_dir).purchases)
    return bipartite_pagerank(
        edges, "offer_id", "user_id", steps, damping
    ).withColumnRenamed("degree", "buyers")


def purchase_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer and purchased offer to a connected component, identified by its lowest user id.

    Co-purchase methods cannot recommend across components.
    """
    pairs = materialize(get_purchased_pairs(open_tables(spark, data_dir).purchases))
    # Represent each offer by one of its buyers to contract the graph to user nodes only.
    representatives = materialize(
        pairs.groupBy("offer_id").agg(F.min("user_id").alias("node"))
    )
    edges = pairs.join(representatives, "offer_id").select(
        col("user_id").alias("one"), col("node").alias("other")
    )
    user_components = materialize(connected_components(edges))

    offer_components = representatives.join(user_components, "node").select(
        "offer_id", "root"
    )
    nodes = union_by_name(
        df.select(lit(node_type), "*").toDF("node_type", "node_id", "root")
        for node_type, df in (("user", user_components), ("offer", offer_components))
    )
    is_user = col("node_type") == "user"
    component_stats = nodes.groupBy("root").agg(
        F.min(when(is_user, col("node_id"))).alias("component"),
        count_if(is_user).alias("n_users"),
        count_if(~is_user).alias("n_offers"),
    )
    return nodes.join(materialize(component_stats), "root").drop("root")
