"""Tests for the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from offerrank.functions.geo import point_from_columns
from offerrank.functions.times import DAY
from offerrank.operators.cleaning import fill_with_mode, translate_values
from offerrank.operators.intervals import build_containment_index
from offerrank.operators.joins import (
    BROADCAST_SETTING,
    join_salted,
    join_within_radius,
    tiled_cross_join,
    union_by_name,
)
from offerrank.operators.numbering import number_rows, running_sums
from offerrank.operators.ranking import collect_scored_lists
from offerrank.operators.running import (
    preceding_max,
    preceding_min,
    preceding_sum,
    add_cumulative_sums,
    add_preceding_aggregates,
)
from offerrank.operators.skew import HOT_KEY_SETTING, HotKeys, repeat_rows
from offerrank.operators.training import balanced_weight, class_counts
from offerrank.sources.storage import create_small_dataframe
from tests.support import get_executed_plan, settings, collect_tuples


@pytest.mark.parametrize("hot_from", ["100000", "60", "18", "5", "1"])
def test_preceding_aggregates_use_strictly_earlier_rows_per_key(spark, hot_from):
    rng = random.Random(2)
    positions = [
        sign * (1 << bits) + offset
        for sign in (-1, 1)
        for bits in (0, 16, 32, 45)
        for offset in (-1, 0, 1)
    ]
    rows = [
        (
            row_id,
            rng.choice(["hot", "hot", None, None, "a", "b"]),
            rng.choice(positions),
            rng.choice([None, -3, 1, 8]),
        )
        for row_id in range(300)
    ]

    def compute_expected_row(row_id, key, position, value):
        preceding = [
            row[3]
            for row in rows
            if row[1] == key and row[2] < position and row[3] is not None
        ]
        return (
            row_id,
            key,
            position,
            value,
            sum(preceding),
            max(preceding, default=None),
            min(preceding, default=None),
        )

    df = create_small_dataframe(spark, rows, "n int, key string, at bigint, v int")
    with settings(spark, {HOT_KEY_SETTING: hot_from}):
        result_df = add_preceding_aggregates(
            df,
            ["key"],
            col("at"),
            total=preceding_sum("v"),
            top=preceding_max("v"),
            low=preceding_min("v"),
        )
        assert sorted(collect_tuples(result_df)) == [
            compute_expected_row(*row) for row in rows
        ]


def test_sampling_detects_hot_key(spark):
    df = spark.range(600_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000).alias("key")
    )
    is_hot = HotKeys.find(df, ["key"]).holds(["key"])
    assert collect_tuples(df.where(is_hot).groupBy("key").count()) == [(-1, 200_000)]


@pytest.mark.parametrize(
    "position", ["id * 100000000", "id * 100", "7"], ids=["a year", "a burst", "copies"]
)
def test_cumulative_sums_distribute_single_key_across_partitions(spark, position):
    df = spark.range(300_000, numPartitions=4).selectExpr(
        "'only' AS key", f"{position} AS at"
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            HOT_KEY_SETTING: "10000",
        },
    ):
        result_df = add_cumulative_sums(df, ["key"], col("at"), n=lit(1)).select(
            "n", spark_partition_id()
        )
        running_counts, partition_ids = zip(*collect_tuples(result_df))
    assert sorted(running_counts) == list(range(1, 300_001))
    assert max(Counter(partition_ids).values()) < 150_000


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, at_scale):
    left_df = spark.range(900).withColumn(
        "key", when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    )
    right_df = create_small_dataframe(
        spark, [(7, "a"), (7, "b"), (4, "c"), (None, "d")], "key bigint, name string"
    )
    joined_df = join_salted(
        left_df, right_df, "key", HotKeys.find(left_df, ["key"]), "left"
    )
    assert Counter(collect_tuples(joined_df)) == Counter(
        collect_tuples(left_df.join(right_df, "key", "left"))
    )
    assert (
        len(
            {
                partition_id
                for key, partition_id in collect_tuples(
                    joined_df.select("key", spark_partition_id())
                )
                if key == 7
            }
        )
        > 2
    )


def test_repeat_rows_distributes_large_count_across_partitions(spark, at_scale):
    repeated_df = repeat_rows(
        create_small_dataframe(
            spark, [("a", 1), ("b", 12), ("c", 301)], "key string, n bigint"
        ),
        "n",
    )
    rows = collect_tuples(repeated_df.select("key", "copy_no", spark_partition_id()))
    expected = [
        (key, i + 1)
        for key, count in (("a", 1), ("b", 12), ("c", 301))
        for i in range(count)
    ]
    assert sorted(row[:2] for row in rows) == expected
    assert len({partition_id for key, _, partition_id in rows if key == "c"}) == 4


def test_row_numbers_and_running_sums_continue_across_partitions(spark, at_scale):
    rng = random.Random(3)
    rows = [
        (rng.choice(["a", "a", "b", None]), value)
        for value in rng.sample(range(1000), 200)
    ]
    df = create_small_dataframe(spark, rows, "key string, v int")
    numbered = collect_tuples(number_rows(df, [desc("v")], "n", ["key"]))
    sums = collect_tuples(running_sums(df, [desc("v")], ["key"], so_far=col("v")))
    for key in ("a", "b", None):
        values = sorted(
            (value for row_key, value in rows if row_key == key), reverse=True
        )
        assert {v: n for row_key, v, n in numbered if row_key == key} == {
            v: n + 1 for n, v in enumerate(values)
        }
        assert {v: total for row_key, v, total in sums if row_key == key} == dict(
            zip(values, accumulate(values))
        )


@pytest.mark.parametrize("broadcast_rows", ["100000", "0"])
@pytest.mark.parametrize("cut_side", ["spans", "probes"])
def test_containment_index_finds_each_containing_span_once(
    spark, cut_side, broadcast_rows
):
    rng = random.Random(4)

    def generate_intervals(count, days):
        times = [day * DAY + offset for day in days for offset in (-1, 0, 1, 500, 501)]
        return [
            (interval_id, rng.choice(["x", None]), rng.choice(times), rng.choice(times))
            for interval_id in range(count)
        ]

    spans = generate_intervals(80, (-2, 0, 1, 40))
    probes = generate_intervals(80, (-9, 0, 1, 2, 40, 90))
    boundaries = (
        [span[2] - 1 for span in spans]
        if cut_side == "spans"
        else [probe[2] for probe in probes]
    )
    with settings(spark, {BROADCAST_SETTING: broadcast_rows}):
        index = build_containment_index(
            create_small_dataframe(
                spark, spans, "span int, key string, start bigint, end bigint"
            ),
            create_small_dataframe(
                spark, probes, "probe int, key string, start bigint, end bigint"
            ),
            ["key"],
            create_small_dataframe(spark, zip(boundaries), "cut bigint"),
        )
    indexed_spans = sorted(collect_tuples(index.spans), key=lambda span: -span[3])
    matches = Counter()
    for probe_id, key, _, _, block, n_containing in collect_tuples(index.probes):
        block_span_ids = [
            span[0] for span in indexed_spans if (span[1], span[4]) == (key, block)
        ]
        matches.update((probe_id, span_id) for span_id in block_span_ids[:n_containing])
    assert matches == Counter(
        (probe[0], span[0])
        for probe, span in product(probes, spans)
        if span[1] == probe[1] and span[2] <= probe[2] and span[3] >= probe[3]
    )


@pytest.mark.parametrize(
    ("broadcast_rows", "join"),
    [("100000", "BroadcastHashJoin"), ("0", "SortMergeJoin")],
)
def test_tiled_cross_join_returns_cartesian_product_via_equi_join(
    spark, broadcast_rows, join
):
    with settings(
        spark,
        {
            BROADCAST_SETTING: broadcast_rows,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        pairs_df = tiled_cross_join(
            spark.range(2001).toDF("a"), "a", spark.range(2002).toDF("b"), "b", 2002
        )
        summary_df = pairs_df.agg(F.count("*"), F.sum(col("a") * col("b")))
        assert join in get_executed_plan(summary_df)
        assert collect_tuples(summary_df) == [
            (2001 * 2002, sum(range(2001)) * sum(range(2002)))
        ]


def test_radius_join_returns_exactly_the_pairs_strictly_within_radius(spark):
    rng = random.Random(5)
    points = [(rng.randrange(-8, 9) / 2, rng.randrange(-8, 9) / 2) for _ in range(60)]
    left_df = create_small_dataframe(
        spark, [*points, (None, None)], "latitude_a double, longitude_a double"
    )
    joined_df = join_within_radius(
        left_df,
        point_from_columns("_a"),
        left_df.toDF("latitude", "longitude"),
        point_from_columns(),
        4.0,
    )
    all_pairs = (
        a + b + ((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2,)
        for a, b in product(points, points)
    )
    assert Counter(collect_tuples(joined_df)) == Counter(
        pair for pair in all_pairs if pair[-1] < 4
    )


def test_union_by_name_aligns_columns_and_keeps_duplicates(spark):
    first_df = create_small_dataframe(spark, [(1, 2)], "a int, b int")
    second_df = create_small_dataframe(spark, [(2,), (2,)], "b int")
    assert Counter(collect_tuples(union_by_name([first_df, second_df]))) == {
        (1, 2): 1,
        (None, 2): 2,
    }


def test_translation_requires_exact_match_and_is_applied_once(spark):
    terms = [
        ("pref", "北県", "南県"),
        ("pref", "北県", "南県"),
        ("pref", "南県", "South"),
        ("genre", "x", "y"),
    ]
    translations_df = create_small_dataframe(
        spark, terms, "dictionary string, jpn string, en string"
    )
    df = create_small_dataframe(spark, zip(["北県", "北県 ", "x", None]), "name string")
    assert Counter(
        collect_tuples(translate_values(df, translations_df, {"name": "pref"}))
    ) == Counter(zip(["南県", "北県 ", "x", None]))


@pytest.mark.parametrize(
    ("values", "filled"), [(["b", "a", "b", "a"], "a"), ([""], ""), ([], None)]
)
def test_fill_with_mode_ignores_nulls_and_breaks_ties_by_lowest_value(
    spark, values, filled
):
    df = create_small_dataframe(spark, zip([None, None, None, *values]), "name string")
    assert Counter(collect_tuples(fill_with_mode(df, "name"))) == Counter(
        zip([filled] * 3 + values)
    )


def test_scored_lists_apply_map_side_top_ten_and_break_ties_by_id(spark):
    scores = [("u", f"o{i:02}", float(i // 2)) for i in range(14)]
    lists_df = collect_scored_lists(
        create_small_dataframe(
            spark, scores, "user_id string, offer_id string, score double"
        ).repartition(3)
    )
    ((_, offer_ids, top_scores),) = collect_tuples(lists_df)
    assert offer_ids == [
        "o12",
        "o13",
        "o10",
        "o11",
        "o08",
        "o09",
        "o06",
        "o07",
        "o04",
        "o05",
    ]
    assert top_scores == [6, 6, 5, 5, 4, 4, 3, 3, 2, 2]
    assert "10, Partial" in get_executed_plan(lists_df)


@pytest.mark.parametrize(
    ("labels", "weights"), [([0] * 9 + [1], {0: 10 / 18, 1: 5}), ([1, 1], {1: 1})]
)
def test_balanced_weights(spark, labels, weights):
    df = create_small_dataframe(spark, zip(labels), "label int")
    assert (
        dict(
            collect_tuples(
                df.select("label", balanced_weight("label", class_counts(df, "label")))
            )
        )
        == weights
    )
