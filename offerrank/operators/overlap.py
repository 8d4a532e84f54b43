"""Nearest neighbours by set overlap, without generating all pairs in large groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_sort,
    array_union,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    dense_rank,
    desc,
    explode,
    flatten,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from offerrank.functions.values import or_zero
from offerrank.operators.joins import union_by_name
from offerrank.operators.large_baskets import LargeBaskets
from offerrank.operators.ranking import LIST_LENGTH, top_k
from offerrank.operators.skew import spread
from offerrank.sources.storage import materialize

MAX_SMALL_BASKET_SIZE = 128

# A set's blocking keys are its individual members and all subsets of a few small random samples.
_SAMPLE_SIZE = 5
_SAMPLES = 4


def top_cooccurring_items(
    memberships: DataFrame,
    k: int = LIST_LENGTH,
    max_small_basket_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return each item's exact top `k` `other` items by shared basket count, breaking ties by lowest ID.

    `memberships` holds distinct (`basket`, `item`) rows. Returns `item`, `other`, `shared`, `rank`.

    Only baskets of up to `max_small_basket_size` items are expanded into pairs, which is linear in
    the input size. Large baskets are counted by *equivalence class*: items that belong to exactly
    the same large baskets. Items that share no small basket have the same count as their classes,
    so only the lowest IDs of the top classes need to be added as candidates.
    """
    basket_sizes = materialize(
        memberships.groupBy("basket")
        .agg(count("*").alias("size"))
        .where(col("size") > 1)
    )
    is_small = col("size") <= max_small_basket_size
    small_baskets = (
        spread(
            memberships.join(basket_sizes.where(is_small), "basket", "left_semi"),
            "basket",
        )
        .groupBy("basket")
        .agg(collect_list("item").alias("items"))
    )
    pairs = small_baskets.select(explode("items").alias("item"), "items").select(
        "item", explode("items").alias("other"), lit(1).alias("shared")
    )
    large_baskets = basket_sizes.where(~is_small)
    if large_baskets.isEmpty():
        counts = _sum_cooccurrences(pairs)
    else:
        counts = _add_large_basket_counts(
            pairs, memberships.join(large_baskets, "basket", "left_semi"), k
        )
    return top_k(counts, ["item"], [desc("shared"), "other"], k)


def _sum_cooccurrences(pairs: DataFrame) -> DataFrame:
    non_self_pairs = pairs.where(col("item") != col("other"))
    return non_self_pairs.groupBy("item", "other").agg(F.sum("shared").alias("shared"))


def _add_large_basket_counts(
    small_pairs: DataFrame, memberships: DataFrame, k: int
) -> DataFrame:
    """Return total co-occurrence counts for the small-basket pairs and all other top-`k` candidates."""
    # Identify each class by a 128-bit hash of its baskets to avoid collecting basket lists.
    signature = struct(
        *(
            bit_xor(xxhash64(lit(half), "basket")).alias(half)
            for half in ("high", "low")
        )
    )
    signatures = materialize(memberships.groupBy("item").agg(signature.alias("digest")))
    representatives = materialize(
        signatures.groupBy("digest").agg(F.min("item").alias("class"))
    )
    classes = materialize(
        signatures.join(representatives, "digest").select("item", "class")
    )
    other_classes = classes.toDF("other", "other_class")
    large_baskets = LargeBaskets.of(
        memberships.withColumnRenamed("item", "class").join(
            representatives, "class", "left_semi"
        )
    )

    # Take k + 1 because the results may include a self-match.
    lowest_ids = top_k(other_classes, ["other_class"], ["other"], k + 1).drop("rank")
    top_candidates = top_k(
        large_baskets.closest(k + 1).join(lowest_ids, "other_class"),
        ["class"],
        [desc("overlap"), "other"],
        k + 1,
    )
    large_pairs = classes.join(materialize(top_candidates), "class").select(
        "item", "other", lit(0).alias("shared")
    )
    small_basket_counts = _sum_cooccurrences(union_by_name([small_pairs, large_pairs]))
    pairs = materialize(
        small_basket_counts.join(classes, "item", "left").join(
            other_classes, "other", "left"
        )
    )
    both_have_class = col("class").isNotNull() & col("other_class").isNotNull()
    with_overlaps = pairs.where(both_have_class).join(
        large_baskets.overlaps(pairs.where(both_have_class)),
        ["class", "other_class"],
        "left",
    )
    total = col("shared") + or_zero("overlap")
    return union_by_name([with_overlaps, pairs.where(~both_have_class)]).select(
        "item", "other", total.alias("shared")
    )


def find_similar_sets(sets: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each set's approximate top `k` `other` sets by Jaccard `similarity`, with their `rank`.

    `sets` has an `id` and distinct `members`. For a given intersection, smaller sets are more
    similar, so each subset only needs the `k + 1` smallest sets containing it as candidates.
    Sets of up to five members use all their subsets, so matches between them are exact; larger
    sets use a sample. The work per set is bounded even if many sets share a member or are identical.
    """
    keyed = spread(sets, "id").withColumn(
        "subset", explode(_subset_keys(col("members")))
    )
    candidates = (
        top_k(keyed, ["subset"], [size("members"), "id"], k + 1)
        .groupBy("subset")
        .agg(
            collect_list(
                struct(col("id").alias("other"), col("members").alias("theirs"))
            ).alias("holders")
        )
        .where(size("holders") > 1)
    )
    intersection_size = size(array_intersect("members", "theirs"))
    scored_pairs = (
        keyed.join(materialize(candidates), "subset")
        .select("id", "members", inline("holders"))
        .where(col("id") != col("other"))
        .select(
            "id",
            "other",
            (
                intersection_size
                / (size("members") + size("theirs") - intersection_size)
            ).alias("similarity"),
        )
    )
    # Use dense_rank so that a neighbour matched through several subsets occupies only one rank.
    rank = dense_rank().over(
        Window.partitionBy("id").orderBy(desc("similarity"), "other")
    )
    return scored_pairs.withColumn("rank", rank).where(col("rank") <= k).distinct()


def _subset_keys(members: Column) -> Column:
    """Return one blocking key per selected subset: the order-independent XOR of its members' hashes."""
    hashes = transform(members, lambda member: xxhash64(member))

    def hash_sample_subsets(seed: Column) -> Column:
        shuffled = array_sort(
            transform(hashes, lambda key: struct(xxhash64(seed, key), key.alias("key")))
        )
        return aggregate(
            F.slice(shuffled["key"], 1, _SAMPLE_SIZE),
            array().cast("array<bigint>"),
            lambda acc, key: concat(
                acc,
                array(key),
                transform(acc, lambda subset_key: subset_key.bitwiseXOR(key)),
            ),
        )

    seeds = sequence(lit(1), when(size(members) > _SAMPLE_SIZE, _SAMPLES).otherwise(1))
    return array_union(hashes, flatten(transform(seeds, hash_sample_subsets)))
