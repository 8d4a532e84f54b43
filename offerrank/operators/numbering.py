"""Row numbers and running sums in any sort order, without moving a whole group to one partition.

Rows are range-partitioned, sorted and materialized to make their order stable. Each partition
then only needs an offset: the total of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from offerrank.functions.values import or_zero
from offerrank.operators.joins import join_null_safe
from offerrank.sources.storage import materialize

SortOrder = Sequence[Column | str]


def number_rows(
    rows: DataFrame, order: SortOrder, name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within `keys` as column `name`. `order` should have no ties."""
    partitioned = _materialize_sorted_partitions(rows, keys, order)
    partition_stats = partitioned.groupBy(*keys, "_run").agg(
        count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    offsets = partition_stats.select(
        *keys,
        "_run",
        (_sum_preceding_partitions("_size", keys) - col("_first") + 1).alias("_shift")
    )
    return join_null_safe(partitioned, offsets, [*keys, "_run"]).select(
        *rows.columns, (col("_serial") + col("_shift")).alias(name)
    )


def running_sums(
    rows: DataFrame, order: SortOrder, keys: Sequence[str] = (), **values: Column
) -> DataFrame:
    """Add a running sum within `keys` for each of `values`, including the current row."""
    partitioned = _materialize_sorted_partitions(rows, keys, order)
    partition_sums = partitioned.groupBy(*keys, "_run").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = partition_sums.withColumns(
        {name: _sum_preceding_partitions(name, keys) for name in values}
    )
    cumulative_window = (
        Window.partitionBy(*keys, "_run")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return join_null_safe(partitioned, offsets, [*keys, "_run"]).select(
        *rows.columns,
        *(
            (F.sum(value).over(cumulative_window) + col(name)).alias(name)
            for name, value in values.items()
        )
    )


def _materialize_sorted_partitions(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    ordered = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    return materialize(
        ordered.withColumns(
            {"_run": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )


def _sum_preceding_partitions(value_col: str, keys: Sequence[str]) -> Column:
    """Sum `value_col` over preceding partitions. The window only reads one summary row per key and partition."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("_run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return or_zero(F.sum(value_col).over(window))
