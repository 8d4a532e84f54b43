"""Skew-aware running aggregates, used to build point-in-time features.

An as-of join is a union of events and probes followed by `add_preceding_aggregates`. A sliding
window count also adds an expiry event with weight -1. The cost is one shuffle and sort.

Hot keys are split into position ranges (*slices*) that are processed by separate tasks. Each slice
starts with a *carry* row holding the aggregates of the preceding slices. Oversized slices are
split again, down to a single position, whose rows need no sorting.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from offerrank.functions.values import or_zero
from offerrank.operators.joins import join_null_safe, union_by_name
from offerrank.operators.skew import MAX_HOT_KEYS, HotKeys, repeat_rows
from offerrank.sources.storage import materialize

# Slice widths for positions in microseconds: 72 minutes, 66 milliseconds and 1 microsecond.
_SLICE_BITS = (32, 16, 0)


class RunningAggregate(NamedTuple):
    """A value expression and an aggregate function that can also merge its own partial results."""

    value: Column
    aggregate: Callable[[str], Column]


def preceding_sum(value: Column | str) -> RunningAggregate:
    """Define a sum over the preceding values, or 0 if there are none."""
    return RunningAggregate(_to_column(value), F.sum)


def preceding_max(value: Column | str) -> RunningAggregate:
    """Define a maximum over the preceding values, or null if there are none."""
    return RunningAggregate(_to_column(value), F.max)


def preceding_min(value: Column | str) -> RunningAggregate:
    """Define a minimum over the preceding values, or null if there are none."""
    return RunningAggregate(_to_column(value), F.min)


def add_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    hot_keys: HotKeys | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add `aggregates` over the rows with the same keys and a strictly smaller integer `position`.

    Keys are compared null-safely. Hot keys are detected from `df` unless `hot_keys` is given.
    """
    groups = _build_window_groups(df, keys, position, hot_keys, aggregates)
    result = _apply_window_aggregates(
        groups.rows, _preceding_window(groups.keys), aggregates
    ).where(~col("_is_carry"))
    if groups.crowds is not None:
        result = union_by_name([result, groups.crowds])
    output_cols = (
        or_zero(name).alias(name) if agg.aggregate is F.sum else name
        for name, agg in aggregates.items()
    )
    return result.select(*df.columns, *output_cols)


def add_cumulative_sums(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    hot_keys: HotKeys | None = None,
    **values: Column,
) -> DataFrame:
    """Add running sums including the current row. Rows with the same key and `position` must be exact duplicates."""
    aggregates = {name: preceding_sum(value) for name, value in values.items()}
    groups = _build_window_groups(df, keys, position, hot_keys, aggregates)
    cumulative_window = _preceding_window(groups.keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    result = _apply_window_aggregates(groups.rows, cumulative_window, aggregates).where(
        ~col("_is_carry")
    )
    if groups.crowds is not None:
        duplicates = repeat_rows(
            groups.crowds.groupBy(*df.columns, *values).count(), "count"
        )
        cumulative_sums = {
            name: or_zero(name) + col("copy_no") * value
            for name, value in values.items()
        }
        result = union_by_name([result, duplicates.withColumns(cumulative_sums)])
    return result.select(*df.columns, *values)


class _WindowGroups(NamedTuple):
    """Data and carry `rows`, with the `keys` that partition them into groups small enough to sort.

    `crowds` holds the rows of oversized single-position slices, with their preceding aggregates
    already joined.
    """

    rows: DataFrame
    keys: list[str]
    crowds: DataFrame | None = None


def _build_window_groups(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    hot_keys: HotKeys | None,
    aggregates: dict[str, RunningAggregate],
) -> _WindowGroups:
    hot_keys, keys = hot_keys or HotKeys.find(df, keys), list(keys)
    values = {name: agg.value for name, agg in aggregates.items()}
    df = df.withColumns(
        {"_position": position.cast("bigint"), "_is_carry": lit(False), **values}
    )
    if not hot_keys.any(keys):
        return _WindowGroups(df, keys)

    is_hot = hot_keys.holds(keys)
    for bits in _SLICE_BITS:
        name = f"_slice_{bits}"
        df = df.withColumn(name, when(is_hot, shiftright("_position", bits)))
        slices = (
            df.where(is_hot)
            .groupBy(*keys, name)
            .agg(
                count("*").alias("_size"),
                *(
                    agg.aggregate(agg_name).alias(agg_name)
                    for agg_name, agg in aggregates.items()
                ),
            )
            .withColumns(
                {"_position": shiftleft(name, bits) - 1, "_is_carry": lit(True)}
            )
        )
        carry_rows = materialize(
            _apply_window_aggregates(slices, _preceding_window(keys), aggregates)
        )
        df, keys = union_by_name([df, carry_rows.drop("_size")]), [*keys, name]

        hot_slices = (
            carry_rows.where(col("_size") >= hot_keys.min_rows)
            .orderBy(desc("_size"))
            .limit(MAX_HOT_KEYS)
        )
        key_hashes = [
            key_hash for (key_hash,) in hot_slices.select(xxhash64(*keys)).collect()
        ]
        if not key_hashes:
            return _WindowGroups(df, keys)
        is_hot = col(name).isNotNull() & xxhash64(*keys).isin(key_hashes)

    # At most `MAX_HOT_KEYS` carry rows are broadcast.
    preceding_aggregates = broadcast(
        carry_rows.where(is_hot).select(*keys, *aggregates)
    )
    hot_position_rows = join_null_safe(
        df.where(is_hot & ~col("_is_carry")).drop(*aggregates),
        preceding_aggregates,
        keys,
    )
    return _WindowGroups(df.where(~is_hot), keys, hot_position_rows)


def _preceding_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("_position")
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def _apply_window_aggregates(
    df: DataFrame, window: WindowSpec, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    return df.withColumns(
        {name: agg.aggregate(name).over(window) for name, agg in aggregates.items()}
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
