"""Mix sources to target weights with Pareto order sampling, using only DataFrame functions.

If a source's target is 1.4 times its size, every document gets one guaranteed copy. The remaining 0.4 is
sampled following Rosén, "On sampling with probability proportional to size" (1997): documents are
ranked by random odds divided by their inclusion odds, and the lowest ratios are selected. Like the
targets, the sample size is fixed in words. No source is ever sorted or summed in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from offerrank.functions.values import or_zero
from offerrank.llm.rows import broadcast_or_shuffle_join, deduplicate_by_key
from offerrank.llm.runtime import stores_result
from offerrank.operators.joins import broadcast_if_small, join_null_safe
from offerrank.operators.numbering import number_rows, running_sums
from offerrank.sources.storage import materialize


@dataclass(frozen=True)
class MixSettings:
    """Size and sampling settings for a mix.

    The mix contains `total_share` times the corpus word count, with at most `max_copies` of any document.
    The inclusion probability of a sampled copy is proportional to document size raised to `size_power`,
    capped at 1. With a power of 1 the longest documents are always included; with 0 sampling is uniform.
    """

    total_share: float = 1.5
    max_copies: int = 2
    size_power: float = 1.0
    seed: int = 0


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order with nulls last."""
    sources = number_rows(
        materialize(docs.select("source").distinct()),
        [asc_nulls_last("source")],
        "place",
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return sources.select(
        "source",
        get(weights, ((col("place") - 1) % len(cycle)).cast("int")).alias("weight"),
    )


@stores_result
def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings | None = None
) -> DataFrame:
    """Compute the `copies` of each document (`doc_id`, `source`, `text`) needed to match the source `weights`.

    Also returns the `size` in words, the `source_size`, the source's `target`, the words `taken` and the
    `inclusion` probability of a sampled copy. A source's shortfall is redistributed to the others by
    weight. Each source misses its target by at most half of one sampled document.

    A null source is treated like any other, and sources without a positive weight get no copies. Null and
    blank texts have size 0 and no copies. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    settings = settings or MixSettings()
    size = (
        or_zero(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = materialize(
        deduplicate_by_key(docs.select("doc_id", "source", "text")).select(
            "doc_id", "source", size
        )
    )
    histogram = materialize(
        doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    sources = _with_sampling_scale(
        _compute_source_targets(histogram, weights, settings),
        histogram,
        settings.size_power,
    )

    inclusion = when(
        col("size") > 0,
        least(lit(1.0), col("scale") * F.pow("size", settings.size_power)),
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(settings.seed), "doc_id"), 12) + 0.5
    ) / 2**52
    with_odds = (
        join_null_safe(
            doc_sizes, broadcast_if_small(sources, sources.count()), ["source"]
        )
        .withColumn("inclusion", or_zero(inclusion))
        .withColumn(
            "odds_ratio",
            try_divide(
                uniform * (1 - col("inclusion")), (1 - uniform) * col("inclusion")
            ),
        )
    )
    cumulative = running_sums(
        with_odds,
        [asc_nulls_last("odds_ratio"), "doc_id"],
        ["source"],
        reached=col("size"),
    )
    is_sampled = col("reached") - col("size") / 2 < col("remainder")
    copies = when(col("size") > 0, col("whole") + is_sampled.cast("int")).otherwise(0)
    return cumulative.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        "source",
        copies.cast("int").alias("copies"),
        "inclusion",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, settings: MixSettings | None = None
) -> DataFrame:
    """Return one row per copy from `plan_mix`, with a 1-based `copy_no` that replaces any column of that name."""
    docs = deduplicate_by_key(docs).drop("copy_no")
    copy_counts = (
        plan_mix(docs, weights, settings)
        .where("copies > 0")
        .selectExpr("doc_id", "copies AS copy_no")
    )
    return broadcast_or_shuffle_join(docs, copy_counts, "doc_id").withColumn(
        "copy_no", explode(sequence(lit(1), "copy_no"))
    )


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return each `source` with its `source_size` and `target`, both in words."""
    sizes = histogram.groupBy("source").agg(F.sum("words").alias("source_size"))
    weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    cap = when(
        col("weight").isNotNull(), col("source_size") * float(settings.max_copies)
    ).otherwise(0.0)
    sources = materialize(
        join_null_safe(sizes, weights, ["source"], "left").withColumn("cap", cap)
    )
    spare_capacity = sources.agg(
        or_zero(F.sum("cap") - settings.total_share * F.sum("source_size"))
    ).first()[0]
    level = (
        _compute_water_fill_levels(sources.withColumn("spare", lit(spare_capacity)), [])
        .first()
        .level
    )
    return sources.select(
        "source",
        "source_size",
        least("cap", col("weight") * (level or 0.0)).alias("target"),
    )


def _with_sampling_scale(
    targets: DataFrame, histogram: DataFrame, size_power: float
) -> DataFrame:
    """Split each target into `whole` copies and a `remainder`, and add the inclusion probability `scale`.

    The scale is chosen so that the expected number of sampled words equals the remainder.
    """
    sources = targets.withColumn(
        "whole", or_zero(floor(try_divide("target", "source_size")))
    )
    sources = sources.withColumn(
        "remainder", col("target") - col("whole") * col("source_size")
    )
    size_bins = join_null_safe(histogram, sources, ["source"]).select(
        "source",
        col("words").alias("cap"),
        (col("words") * F.pow("size", size_power)).alias("weight"),
        (col("source_size") - col("remainder")).alias("spare"),
    )
    scales = _compute_water_fill_levels(size_bins, ["source"]).withColumnRenamed(
        "level", "scale"
    )
    return materialize(join_null_safe(sources, scales, ["source"], "left"))


def _compute_water_fill_levels(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and find the `level` where sum(min(`cap`, level * `weight`)) = sum(`cap`) - `spare`.

    If the rows with the highest cap-to-weight ratio are the ones below their caps, the level follows from
    two running sums. Any wrong cutoff for those rows gives a lower level, so the maximum is correct.
    """
    df = df.where("weight > 0 AND cap > 0").withColumn(
        "room", col("cap") / col("weight")
    )
    sums = running_sums(
        df, [desc("room")], keys, caps=col("cap"), weights=col("weight")
    )
    return sums.groupBy(*keys).agg(
        F.max((col("caps") - col("spare")) / col("weights")).alias("level")
    )
