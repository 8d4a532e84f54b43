"""Salted, tiled and grid joins, and size-checked broadcasts."""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from offerrank.functions.geo import Point, squared_degree_distance
from offerrank.operators.skew import HotKeys, get_parallelism, spread
from offerrank.sources.storage import materialize

BROADCAST_SETTING = "spark.offerrank.broadcastRows"
DEFAULT_BROADCAST_ROWS = 100_000
_TILE_SIDE = 2_000


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether `row_count` is within the configured broadcast threshold."""
    return row_count <= int(
        spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame, max_row_count: int) -> DataFrame:
    """Add a broadcast hint if `max_row_count`, a known upper bound for `df`, is within the threshold."""
    return broadcast(df) if fits_broadcast(df.sparkSession, max_row_count) else df


def disable_broadcast_if_large(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if a materialized DataFrame has too many rows to broadcast.

    Spark estimates size from file sizes, scaled by the fraction of columns read. This severely
    underestimates ID columns.
    """
    return df if fits_broadcast(df.sparkSession, df.count()) else df.hint("merge")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality.

    Downstream steps cannot reuse this join's partitioning, so adaptive query execution (AQE) can
    split skewed partitions. AQE will not do so for a regular join followed by a group-by on the
    same key.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def semi_join_filter(
    lookup: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps the rows whose `keys` occur in `lookup`.

    The distinct keys are materialized first so that Spark knows their size. It can then broadcast
    a small key set to avoid shuffling the filtered table, or split hot keys when the set is large.
    """
    distinct_keys = disable_broadcast_if_large(
        materialize(lookup.select(*keys).distinct())
    )
    return lambda df: join_null_safe(df, distinct_keys, keys, "left_semi")


def prefilter_by_key_hash(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Filter two materialized DataFrames to the rows whose key hash occurs in both.

    Use before an inner join on long keys that rarely match. Only key hashes are shuffled. If there
    are too many matching hashes to broadcast, both inputs are returned unchanged.
    """
    key_hash = xxhash64(*keys)
    tagged_hashes = (
        df.select(key_hash.alias("_digest"), lit(side).alias("_side"))
        for side, df in enumerate((left, right))
    )
    matched = (
        union_by_name(tagged_hashes)
        .groupBy("_digest")
        .agg((F.min("_side") < F.max("_side")).alias("_both"))
        .where("_both")
    )
    common_hashes = materialize(matched.select("_digest"))
    if not fits_broadcast(left.sparkSession, common_hashes.count()):
        return left, right
    return tuple(
        df.join(broadcast(common_hashes), key_hash == col("_digest"), "left_semi")
        for df in (left, right)
    )


def join_salted(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    hot_keys: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting hot keys in `left` and replicating their matches in `right`.

    AQE only splits partitions whose input is large. Salting also helps when the join itself
    multiplies or widens the rows.
    """
    keys = [on] if isinstance(on, str) else on
    if not hot_keys.any(keys):
        return left.join(right, keys, how)
    num_salts = hot_keys.pieces(keys, 4 * get_parallelism(left.sparkSession))
    salted = left.withColumn("_salt", pmod(F.hash(*left.columns), num_salts))
    replicated = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def tiled_cross_join(
    left: DataFrame, left_id: str, right: DataFrame, right_id: str, max_right_rows: int
) -> DataFrame:
    """Compute a cross join as an equi-join on tiles, for results that need the full Cartesian product.

    If `max_right_rows`, a known upper bound for `right`, is within the broadcast threshold, the
    result stays partitioned by `left_id`. Otherwise both sides are shuffled by tile, so that no
    task holds an entire side.
    """

    def add_tile_axis(
        df: DataFrame, key: str, other_df: DataFrame, row_count: int, axis_col: str
    ):
        num_buckets = max(1, math.ceil(row_count / _TILE_SIDE))
        return (
            df.withColumn(axis_col, pmod(F.hash(key), lit(num_buckets))),
            other_df.withColumn(
                axis_col, explode(sequence(lit(0), lit(num_buckets - 1)))
            ),
        )

    if fits_broadcast(right.sparkSession, max_right_rows):
        right, left = add_tile_axis(
            right, right_id, spread(left, left_id), max_right_rows, "_column"
        )
        return left.join(broadcast(right), "_column").drop("_column")
    left, right = add_tile_axis(left, left_id, right, left.count(), "_row")
    right, left = add_tile_axis(right, right_id, left, max_right_rows, "_column")
    tile_keys = ["_row", "_column"]
    return (
        spread(left, *tile_keys)
        .join(spread(right, *tile_keys), tile_keys)
        .drop(*tile_keys)
    )


def join_within_radius(
    left: DataFrame,
    left_point: Point,
    right: DataFrame,
    right_point: Point,
    squared_radius: float,
) -> DataFrame:
    """Join rows whose squared-degree `distance` is below `squared_radius`, dropping rows without coordinates.

    Points are assigned to grid cells at least one radius wide, so only neighbouring cells are compared.
    """
    cell_width = math.sqrt(squared_radius) * 1.001

    def to_cell_index(degrees: Column) -> Column:
        return floor(degrees / cell_width)

    def explode_neighbour_cells(degrees: Column) -> Column:
        return explode(sequence(to_cell_index(degrees) - 1, to_cell_index(degrees) + 1))

    left_cells = left.withColumn(
        "_north", explode_neighbour_cells(left_point.latitude)
    ).withColumn("_east", explode_neighbour_cells(left_point.longitude))
    right_cells = right.withColumns(
        {
            "_north": to_cell_index(right_point.latitude),
            "_east": to_cell_index(right_point.longitude),
        }
    )
    return (
        right_cells.join(left_cells, ["_north", "_east"])
        .drop("_north", "_east")
        .withColumn("distance", squared_degree_distance(left_point, right_point))
        .where(col("distance") < squared_radius)
    )
