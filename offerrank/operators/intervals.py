"""Interval joins and counts over closed time intervals that avoid a cross join."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    when,
)

from offerrank.functions.times import DAY, epoch_days, floor_div, epoch_micros
from offerrank.functions.values import or_empty
from offerrank.operators.joins import fits_broadcast, union_by_name
from offerrank.operators.running import (
    preceding_min,
    preceding_sum,
    add_preceding_aggregates,
)
from offerrank.operators.skew import HotKeys
from offerrank.sources.storage import materialize

# Maximum number of cut points per day for which an array scan is used instead of a window.
_CUTS_PER_DAY_THRESHOLD = 48
_BUCKET_DAYS = [4, 128]


def interval_join(
    events: DataFrame,
    time_col: str,
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Join events to intervals on `keys` where `start_col <= time_col <= end_col`.

    Time bucketing turns the range join into an equi-join and distributes hot keys across buckets.
    Each interval uses a bucket width at which it covers only a few buckets, and each event is
    replicated once per width. Intervals are first clipped to the date range of the events, so
    open-ended intervals stay cheap.
    """
    day, width = epoch_days(time_col), col("_width")
    first_day = greatest(epoch_days(start_col), events.select(F.min(day)).scalar())
    last_day = least(epoch_days(end_col), events.select(F.max(day)).scalar())
    candidate_widths = (
        when(col("_last") - col("_first") <= 2 * days, days) for days in _BUCKET_DAYS
    )
    bucketed = (
        intervals.withColumns({"_first": first_day, "_last": last_day})
        .where(col("_first") <= col("_last"))
        .withColumn("_width", coalesce(*candidate_widths, lit(_BUCKET_DAYS[-1])))
        .withColumn(
            "_bucket",
            explode(expr("sequence(floor(_first / _width), floor(_last / _width))")),
        )
    )
    return (
        events.withColumn("_width", explode(lit(_BUCKET_DAYS)))
        .withColumn("_bucket", floor(day / width))
        .join(bucketed, [*keys, "_width", "_bucket"])
        .where(col(time_col).between(col(start_col), col(end_col)))
        .drop("_width", "_bucket", "_first", "_last")
    )


def count_events_in_intervals(
    events: DataFrame,
    time_col: str,
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    keys: Sequence[str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Return the distinct intervals that contain matching events, with `n_events` and `first_event`.

    Equivalent to `interval_join` grouped by interval, but without generating the pairs: the count
    is the number of events at or after the start minus the number after the end.
    """
    endpoints = array(
        struct((epoch_micros(start_col) - 1).alias("_at"), lit(1).alias("_sign")),
        struct(epoch_micros(end_col).alias("_at"), lit(-1).alias("_sign")),
    )
    timeline = union_by_name(
        [
            intervals.select("*", inline(endpoints)),
            events.select(
                *keys,
                epoch_micros(time_col).alias("_at"),
                col(time_col).alias("_time"),
                lit(1).alias("_event")
            ),
        ]
    )
    aggregated = add_preceding_aggregates(
        timeline,
        keys,
        -col("_at"),
        hot_keys,
        _later=preceding_sum("_event"),
        _next=preceding_min("_time"),
    )
    return (
        aggregated.where(col("_sign").isNotNull())
        .groupBy(*intervals.columns)
        .agg(
            F.sum(col("_sign") * col("_later")).alias("n_events"),
            F.min("_next").alias("first_event"),
        )
        .where(col("n_events") > 0)
    )


class ContainmentIndex(NamedTuple):
    """Indexed intervals (`spans`) and query intervals (`probes`), with one row per interval and `block`.

    In each of a probe's blocks, the spans that contain it are the top `covering` spans by latest
    end. A span appears in at most one block of any given probe.
    """

    spans: DataFrame
    probes: DataFrame


def build_containment_index(
    spans: DataFrame, probes: DataFrame, keys: Sequence[str], cut_points: DataFrame
) -> ContainmentIndex:
    """Index the spans that contain each probe: `span.start <= probe.start` and `span.end >= probe.end`.

    Both DataFrames must have `keys` (compared null-safely), plus `start` and `end` in microseconds.
    The same comparisons apply to inverted intervals, where `start > end`.

    Start times are compressed to small ranks. As in a Fenwick tree, the ranks below r decompose
    into one block per set bit of r. Within a block only end times need comparing, which is done
    with a running count. The cost is O((spans + probes) * log(ranks)), regardless of the number
    of matching pairs.

    `cut_points` has a single column of rank boundaries. It must contain either every probe's start
    or the microsecond before every span's start; pass whichever has fewer distinct values.
    """
    ranked, num_levels = _rank_starts(spans, probes, cut_points)
    level = col("_level")
    prefix = call_function("shiftright", col("_rank"), level)
    with_blocks = (
        ranked.withColumn("_level", explode(sequence(lit(0), lit(num_levels - 1))))
        .where((prefix % 2 == 1) == col("_is_probe"))
        .withColumn("block", shiftright(prefix, 1) * num_levels + level)
    )
    is_probe = col("_is_probe").cast("int")
    with_counts = add_preceding_aggregates(
        with_blocks,
        [*keys, "block"],
        is_probe - col("end"),
        covering=preceding_sum(1 - is_probe),
    )
    return ContainmentIndex(
        spans=with_blocks.where(~col("_is_probe")).select(*spans.columns, "block"),
        probes=with_counts.where("_is_probe").select(
            *probes.columns, "block", "covering"
        ),
    )


def _rank_starts(
    spans: DataFrame, probes: DataFrame, cut_points: DataFrame
) -> tuple[DataFrame, int]:
    """Return the union of spans and probes with a `_rank` column, and the bit width of that rank.

    A span ranks below a probe if and only if `span.start <= probe.start`. The rank increases after
    each cut point and is computed per day to avoid a global sort.
    """
    is_probe = col("_is_probe")
    start = col("start")
    cut_points = (
        cut_points.toDF("start").distinct().withColumn("_day", floor_div(start, DAY))
    )
    stats = (
        cut_points.groupBy("_day")
        .count()
        .agg(F.min("_day"), F.max("_day"), F.max("count"), F.sum("count"))
        .first()
    )
    first_day, last_day, max_daily_cuts, total_cuts = (value or 0 for value in stats)

    tagged_dfs = spans.withColumn("_is_probe", lit(False)), probes.withColumn(
        "_is_probe", lit(True)
    )
    combined = union_by_name(tagged_dfs).withColumn("_day", floor_div(start, DAY))
    if max_daily_cuts <= _CUTS_PER_DAY_THRESHOLD and fits_broadcast(
        combined.sparkSession, total_cuts
    ):
        daily_cuts = broadcast(
            cut_points.groupBy("_day").agg(collect_list("start").alias("_cuts"))
        )
        with_cut_counts = combined.join(daily_cuts, "_day", "left").withColumn(
            "_passed",
            size(F.filter(or_empty("_cuts"), lambda cut_point: cut_point < start)),
        )
    else:
        timeline = union_by_name([combined, cut_points])
        with_cut_counts = add_preceding_aggregates(
            timeline,
            ["_day"],
            start,
            _passed=preceding_sum(is_probe.isNull().cast("int")),
        )

    num_days = last_day - first_day + 3
    ranks_per_day = max_daily_cuts + 1
    day_index = least(greatest(col("_day") - first_day + 1, lit(0)), lit(num_days - 1))
    rank = day_index * ranks_per_day + col("_passed") + is_probe.cast("int")
    ranked = (
        with_cut_counts.where(is_probe.isNotNull())
        .withColumn("_rank", rank)
        .drop("_day", "_cuts", "_passed")
    )
    return materialize(ranked), (num_days * ranks_per_day).bit_length()
