"""Iterative graph algorithms built on joins and partial aggregation, so high-degree nodes need no adjacency list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from offerrank.operators.joins import broadcast_if_small
from offerrank.operators.skew import get_hot_key_threshold, spread
from offerrank.sources.storage import cached, materialize, materialize_all

# Reusing a hash seed across passes lets the lowest-hash node of a dense subgraph contract it quickly.
_PASSES_PER_DRAW = 5
_STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the undirected (`one`, `other`) edge list with the `root` of its connected component.

    Each pass merges a node into the lowest-hash node among itself and its neighbours
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). A constant
    fraction of the nodes is eliminated per pass, so even long chains converge in O(log n) passes.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        seed = lit(len(mappings) // _PASSES_PER_DRAW)
        priorities = [
            struct(xxhash64(seed, endpoint), col(endpoint).alias("id"))
            for endpoint in ("one", "other")
        ]
        candidates = edges.select(
            explode(array("one", "other")).alias("node"),
            least(*priorities).alias("draw"),
        )
        mapping = materialize(
            candidates.groupBy("node").agg(F.min("draw")["id"].alias("root"))
        )
        n_nodes = mapping.count()
        mappings.append((mapping, n_nodes))
        lookup = broadcast_if_small(mapping, n_nodes)
        edges = materialize(
            edges.join(lookup.toDF("one", "one_root"), "one")
            .join(lookup.toDF("other", "other_root"), "other")
            .where(col("one_root") != col("other_root"))
            .select(
                least("one_root", "other_root").alias("one"),
                greatest("one_root", "other_root").alias("other"),
            )
            .distinct()
        )

    # Compose the mappings in reverse, starting from the smallest, so each table is joined only once.
    roots, n_roots = mappings.pop()
    for mapping, n_nodes in reversed(mappings):
        resolved = mapping.join(
            broadcast_if_small(roots.toDF("root", "final_root"), n_roots),
            "root",
            "left",
        )
        roots = resolved.select("node", coalesce("final_root", "root").alias("root"))
        n_roots = n_nodes
    return roots


def bipartite_pagerank(
    edges: DataFrame, node_col: str, other_col: str, n_steps: int, damping: float
) -> DataFrame:
    """Return the PageRank `score` and `degree` of each node in `node_col` after `n_steps` synchronous iterations.

    `edges` must hold distinct (`node_col`, `other_col`) pairs. Each side's scores depend only on the
    other side's scores from the previous iteration, so each iteration computes just one side.
    """
    edges, *counts = materialize_all(
        edges, edges.groupBy(node_col).count(), edges.groupBy(other_col).count()
    )
    degrees = dict(zip((node_col, other_col), counts))
    uniform_score = 1 / max(1, counts[0].union(counts[1]).count())
    bucket_size = get_hot_key_threshold(edges.sparkSession)

    def count_salt_buckets(degree_col: str) -> Column:
        return ceil(col(degree_col) / bucket_size)

    def build_outgoing_edges(source: str, target: str) -> DataFrame:
        """Partition and sort the edges once for all iterations, salting high-degree nodes to avoid skew."""
        salted_edges = (
            edges.join(degrees[source].toDF(source, "source_degree"), source)
            .join(degrees[target].toDF(target, "target_degree"), target)
            .select(
                col(source).alias("node"),
                pmod(xxhash64(target), count_salt_buckets("source_degree")).alias(
                    "lane"
                ),
                col(target).alias("target"),
                "target_degree",
            )
        )
        return spread(salted_edges, "node", "lane").sortWithinPartitions("node", "lane")

    first_col, second_col = (
        (node_col, other_col) if n_steps % 2 == 0 else (other_col, node_col)
    )
    directed_edges = [
        build_outgoing_edges(first_col, second_col),
        build_outgoing_edges(second_col, first_col),
    ]
    scores = (
        degrees[first_col]
        .toDF("node", "degree")
        .withColumn("score", lit(uniform_score))
    )
    with cached(directed_edges[0]), cached(directed_edges[1]):
        for step in range(1, n_steps + 1):
            contributions = scores.select(
                "node",
                explode(sequence(lit(0), count_salt_buckets("degree") - 1)).alias(
                    "lane"
                ),
                (col("score") / col("degree")).alias("share"),
            )
            scores = (
                directed_edges[(step - 1) % 2]
                .join(contributions, ["node", "lane"])
                .groupBy(
                    col("target").alias("node"), col("target_degree").alias("degree")
                )
                .agg(
                    ((1 - damping) * uniform_score + damping * F.sum("share")).alias(
                        "score"
                    )
                )
            )
            if step % _STEPS_PER_CHECKPOINT == 0 or step == n_steps:
                scores = materialize(scores)
    return scores.withColumnRenamed("node", node_col)
