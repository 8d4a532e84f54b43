"""Hot key detection and repartitioning helpers for skewed data."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    when,
    xxhash64,
)

HOT_KEY_SETTING = "spark.offerrank.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
# Any key outside the top 10,000 accounts for a negligible fraction of the rows.
MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_HOT_KEY = 100


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is split across tasks."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_parallelism(spark: SparkSession) -> int:
    """Return the target tasks per stage: the default parallelism or, on a cluster, the shuffle partition count if higher."""
    cores = spark.sparkContext.defaultParallelism
    if spark.sparkContext.master.startswith("local"):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


@dataclass(frozen=True)
class HotKeys:
    """Hashes and row fractions of the keys with at least `min_rows` rows, for each set of key columns.

    Operators use a different execution strategy for hot keys but produce the same results. Sampling
    therefore affects only performance, not correctness, and can use any table that is cheap to
    scan and has similar row counts per key.
    """

    shares: dict[tuple[str, ...], dict[int, float]]
    min_rows: float

    @classmethod
    def find(cls, df: DataFrame, *key_sets: Sequence[str]) -> "HotKeys":
        """Detect hot keys for all key sets in one sampling pass.

        Unless the threshold is set explicitly, a hot key must also fill half an average partition.
        """
        spark = df.sparkSession
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / get_hot_key_threshold(spark))
        min_share = (
            0 if spark.conf.get(HOT_KEY_SETTING, None) else 0.5 / get_parallelism(spark)
        )
        # Prepend a constant key to get the total sample size in the same pass.
        key_hashes = array(lit(0), *(xxhash64(*keys) for keys in key_sets))
        sample = df.select(*{key for keys in key_sets for key in keys}).sample(
            fraction, seed=0
        )
        key_counts = (
            sample.select(posexplode(key_hashes).alias("key_set", "digest"))
            .groupBy("key_set", "digest")
            .count()
        )
        frequent_keys = key_counts.where(
            col("count") >= get_hot_key_threshold(spark) * fraction
        ).orderBy(desc("count"), "key_set")
        top_keys = frequent_keys.take(MAX_HOT_KEYS)

        sample_size = top_keys[0]["count"] if top_keys else 0
        shares = {tuple(keys): {} for keys in key_sets}
        for key_set_index, key_hash, count in top_keys[1:]:
            if count >= min_share * sample_size:
                shares[tuple(key_sets[key_set_index - 1])][key_hash] = (
                    count / sample_size
                )
        return cls(
            shares,
            max(get_hot_key_threshold(spark), min_share * sample_size / fraction),
        )

    def any(self, keys: Sequence[str]) -> bool:
        return bool(self.shares[tuple(keys)])

    def holds(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return xxhash64(*keys).isin(list(self.shares[tuple(keys)]))

    def pieces(self, keys: Sequence[str], total_splits: int) -> Column:
        """Return the number of splits for each row's key.

        A hot key gets its share of `total_splits`, rounded up to a power of two (at least 2).
        All other keys get 1.
        """
        hashes_by_split_count = defaultdict(list)
        for key_hash, share in self.shares[tuple(keys)].items():
            hashes_by_split_count[
                2 ** math.ceil(math.log2(max(2, share * total_splits)))
            ].append(key_hash)
        return coalesce(
            *(
                when(xxhash64(*keys).isin(hashes), num_splits)
                for num_splits, hashes in hashes_by_split_count.items()
            ),
            lit(1),
        )


def spread(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Repartition `df` by `keys` across all cores, with a minimum of `at_least` partitions.

    Use before an expensive or row-multiplying step. Adaptive query execution sizes partitions by
    their input and would otherwise coalesce them.
    """
    return df.repartition(max(at_least, get_parallelism(df.sparkSession)), *keys)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 1 in `copy_no`.

    Large counts are split into chunks that are exploded in parallel.
    """
    chunk_size = lit(get_hot_key_threshold(df.sparkSession)).cast("bigint")
    chunks = df.withColumn("_first", explode(sequence(lit(1), count_col, chunk_size)))
    chunk_end = least(col("_first") + chunk_size - 1, col(count_col))
    return (
        spread(chunks, *chunks.columns)
        .withColumn("copy_no", explode(sequence("_first", chunk_end)))
        .drop("_first", count_col)
    )
