"""Exact top-k item co-occurrence over large baskets, without materializing all pairs.

A few seed candidates give each item class a lower bound on its k-th highest overlap. All other
candidates are pruned with two guaranteed upper bounds before their overlap is computed.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from offerrank.operators.joins import union_by_name
from offerrank.operators.numbering import number_rows
from offerrank.operators.ranking import top_k
from offerrank.operators.skew import spread
from offerrank.sources.storage import materialize

_CLASS_PAIR_KEYS = ["class", "other_class"]
_STRIP_CLASSES = 2_000


class LargeBaskets(NamedTuple):
    """Basket memberships (`members`) and per-class statistics (`summaries`).

    `width` is the number of baskets containing a class. Each basket sets one bit of the class's
    64-bit `mask`, and `hidden` counts the bit collisions. In `members`, `rest` is the number of
    remaining baskets for the class, including the current one, ordered from smallest to largest.
    """

    members: DataFrame
    summaries: DataFrame

    @classmethod
    def of(cls, memberships: DataFrame) -> "LargeBaskets":
        """Build an instance from distinct (`basket`, `class`) rows."""
        basket_ranks = number_rows(
            memberships.groupBy("basket").count(), [desc("count"), "basket"], "place"
        )
        reindexed = materialize(
            memberships.join(basket_ranks, "basket").select(
                col("place").alias("basket"), "class"
            )
        )
        mask = expr("bit_or(shiftleft(1L, int(basket % 64)))")
        summaries = materialize(
            reindexed.groupBy("class").agg(
                count("*").alias("width"),
                mask.alias("mask"),
                (count("*") - bit_count(mask)).alias("hidden"),
            )
        )
        return cls(
            materialize(
                number_rows(reindexed, ["basket"], "rest", ["class"]).join(
                    summaries, "class"
                )
            ),
            summaries,
        )

    def overlaps(self, pairs: DataFrame) -> DataFrame:
        """Count shared baskets as `overlap` for each distinct (`class`, `other_class`) pair.

        Only the class with fewer baskets is expanded. Pairs with no overlap are omitted.
        """
        widths = self.summaries.select("class", "width")
        with_widths = (
            pairs.select(*_CLASS_PAIR_KEYS)
            .distinct()
            .join(widths, "class")
            .join(_with_other_prefix(widths), "other_class")
        )
        ordered_pair = expr(
            "if(width <= other_width, array(class, other_class), array(other_class, class))"
        )
        baskets = self.members.select("basket", "class")
        return (
            with_widths.select(
                *_CLASS_PAIR_KEYS,
                ordered_pair[0].alias("narrow"),
                ordered_pair[1].alias("wide"),
            )
            .join(baskets.toDF("basket", "narrow"), "narrow")
            .join(baskets.toDF("basket", "wide"), ["basket", "wide"], "left_semi")
            .groupBy(*_CLASS_PAIR_KEYS)
            .agg(count("*").alias("overlap"))
        )

    def closest(self, k: int) -> DataFrame:
        """Return the top `k` `other_class` matches for each `class` by `overlap`.

        Self-matches are included. Ties are broken by lowest ID.
        """

        def select_top_overlaps(overlap_counts: DataFrame) -> DataFrame:
            return top_k(overlap_counts, ["class"], [desc("overlap"), "other_class"], k)

        # Classes with the most baskets are likely matches. The lowest IDs resolve all ties at an overlap of 1.
        seeds = union_by_name(
            top_k(self.members, ["basket"], order, k)
            for order in ([desc("width"), "class"], ["class"])
        )
        seed_pairs = self.members.join(
            seeds.select("basket", col("class").alias("other_class")), "basket"
        )
        seed_top_k = materialize(select_top_overlaps(self.overlaps(seed_pairs)))
        lower_bounds = seed_top_k.where(col("rank") == k).selectExpr(
            "class", "overlap AS floor", "other_class AS last"
        )
        return select_top_overlaps(
            union_by_name(
                [
                    seed_top_k.drop("rank"),
                    self.overlaps(self._challengers(lower_bounds)),
                ]
            ).distinct()
        ).drop("rank")

    def _challengers(self, lower_bounds: DataFrame) -> DataFrame:
        """Return candidate pairs that could enter the top k with an overlap of at least 2.

        A candidate must be able to exceed its class's `floor`, or tie it with an ID below `last`.
        This is prefix filtering: a pair is found in its smallest shared basket, where the remaining
        baskets of both classes still include the full overlap. Each basket is salted by `strip` to
        distribute it across tasks.
        """
        min_overlap = greatest("floor", lit(2))
        probes = self.members.join(lower_bounds, "class", "left").where(
            col("rest") >= min_overlap
        )
        salt_counts = materialize(
            probes.groupBy("basket").agg(
                ceil(count("*") / _STRIP_CLASSES).alias("strips")
            )
        )
        probes = probes.join(salt_counts, "basket").withColumn(
            "strip", pmod(xxhash64("class"), "strips")
        )
        candidates = _with_other_prefix(self.members.where(col("rest") >= 2)).join(
            salt_counts, "basket"
        )
        candidates = candidates.withColumn(
            "strip", explode(sequence(lit(0), col("strips") - 1))
        )

        mask_bound = expr("bit_count(mask & other_mask) + least(hidden, other_hidden)")
        upper_bound = least("rest", "other_rest", mask_bound)
        loses_tie = coalesce(
            (upper_bound == col("floor")) & (col("other_class") >= col("last")),
            lit(False),
        )
        join_keys = ["basket", "strip"]
        return (
            spread(probes, *join_keys)
            .join(candidates, join_keys)
            .where((upper_bound >= min_overlap) & ~loses_tie)
        )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name != "basket"}
    )
