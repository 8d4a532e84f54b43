"""Tests for the query plans that most affect performance at scale."""

import re

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from offerrank.operators.intervals import interval_join
from offerrank.plans.counters import join_users_and_offers
from offerrank.plans.negatives import negative_examples
from tests.support import settings, collect_tuples


def count_exploded_rows(df: DataFrame) -> int:
    """Execute the plan and return the total output row count of its Generate (explode) nodes."""

    def count_generated_rows(node) -> int:
        n_rows = (
            node.metrics().apply("numOutputRows").value()
            if node.nodeName() == "Generate"
            else 0
        )
        return n_rows + sum(
            count_generated_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_generated_rows(df._jdf.queryExecution().executedPlan())


def test_interval_join_does_not_explode_long_intervals_per_day(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        start = "TIMESTAMP_NTZ '2011-07-01'"
        events_df = spark.range(365).selectExpr(
            "id", f"{start} + make_dt_interval(id) AS time"
        )
        intervals_df = spark.range(365).selectExpr(
            "id", f"{start} AS since", f"{start} + INTERVAL 365 DAYS AS until"
        )
        joined_df = interval_join(
            events_df, "time", intervals_df, "since", "until", ["id"]
        )
        assert joined_df.count() == 365 and count_exploded_rows(joined_df) <= 6 * 365


def test_negative_sampling_avoids_string_ids_as_leading_sort_keys(
    spark, awkward_dir, monkeypatch
):
    original_write = DataFrameWriter.parquet
    plans = []

    def record_plan_and_write(writer, *args, **kwargs):
        if "draw" in writer._df.columns:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    negative_examples(spark, awkward_dir)
    leading_sort_keys = set(re.findall(r"Sort \[(\w+)#", plans[0]))
    assert leading_sort_keys and not leading_sort_keys & {"offer_id", "user_id"}


def test_negative_sampling_materializes_one_row_per_purchase(
    spark, awkward, awkward_dir, monkeypatch
):
    original_write = DataFrameWriter.parquet
    row_counts = []

    def record_count_and_write(writer, *args, **kwargs):
        if "purchase_id" in writer._df.columns:
            row_counts.append(writer._df.count())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_count_and_write)
    n_purchases = len({row["purchase_id"] for row in awkward["purchases"]})
    assert negative_examples(spark, awkward_dir).count() > 2 * n_purchases
    assert max(row_counts) == n_purchases


def test_join_distributes_skewed_user_across_partitions(spark, at_scale):
    visits_df = spark.range(900).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS user_id",
        "string(id) AS offer_id",
        "TIMESTAMP_NTZ '2012-01-01' AS i_date",
        "0 AS purchase_flg",
    )
    users_df, offers_df = (
        spark.range(900).selectExpr(f"string(id) AS {key}")
        for key in ("user_id", "offer_id")
    )
    joined_df = join_users_and_offers(visits_df, users_df, offers_df).withColumn(
        "task", spark_partition_id()
    )
    rows_per_partition = [
        count
        for _, count in collect_tuples(
            joined_df.where("user_id = '0'").groupBy("task").count()
        )
    ]
    assert sum(rows_per_partition) == 300 and max(rows_per_partition) < 200
