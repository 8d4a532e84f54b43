"""Wide-format exports of both datasets, for ML libraries outside Spark that expect one named column per feature.

The tables are too large to inspect, so the jobs return control totals for consumers to validate against:
the row count and column sum for each exported table and added column, computed from the written files.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline, lit

from offerrank.concurrency import parallel_map, run_concurrently
from offerrank.operators.encoding import Layout, as_flat_columns, as_indicator_columns
from offerrank.operators.joins import (
    broadcast_if_small,
    join_salted,
    disable_broadcast_if_large,
    union_by_name,
)
from offerrank.plans import content, visit
from offerrank.plans.counters import find_hot_users_and_offers
from offerrank.plans.offer_features import OfferVectors
from offerrank.sources.storage import (
    leaves_no_scratch,
    materialize,
    resolve_output_root,
    quoted,
)
from offerrank.sources.tables import open_tables
from offerrank.sources.wide_files import WideTable

# Few enough columns for vectorized reads and whole-stage codegen; with hundreds, Spark processes row by row.
_COLUMNS_PER_SCAN = 32


@leaves_no_scratch
def visit_wide_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export both visit tables with the same schema, with one column per area count and category level."""
    tables = open_tables(spark, data_dir)
    path = f"{resolve_output_root(spark, output_dir)}/visit_wide_tables"
    training, candidates, offers, hot_keys = run_concurrently(
        spark,
        lambda: visit.training_rows(tables),
        lambda: visit.candidate_rows(tables).drop("warm"),
        lambda: OfferVectors.build(tables).store(path),
        lambda: find_hot_users_and_offers(tables.visits),
    )
    vectors = offers.rows.drop("test", "vector_size")
    # Candidates need only the test offers' vectors. Broadcasting those when small avoids shuffling the large side.
    test_vectors = materialize(
        vectors.join(tables.offer_areas_test, "offer_id", "left_semi")
    )
    joined = (
        join_salted(
            training, disable_broadcast_if_large(vectors), "offer_id", hot_keys
        ),
        join_salted(
            candidates,
            broadcast_if_small(test_vectors, test_vectors.count()),
            "offer_id",
            hot_keys,
        ),
    )
    training, candidates = (as_flat_columns(df, offers.layout) for df in joined)
    return _export_tables(path, training_set=training, candidates=candidates)


@leaves_no_scratch
def content_wide_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export both content tables, one-hot encoding categories with the levels found in the training set."""
    tables = open_tables(spark, data_dir)
    path = f"{resolve_output_root(spark, output_dir)}/content_wide_tables"
    datasets = run_concurrently(
        spark,
        lambda: materialize(content.training_rows(tables)),
        lambda: content.candidate_rows(tables),
    )
    layout = Layout.learn(datasets[0], content.CATEGORIES)
    training, candidates = (
        as_indicator_columns(df, layout, content.CATEGORIES) for df in datasets
    )
    return _export_tables(path, training_set=training, candidates=candidates)


def _export_tables(path: str, **tables: WideTable) -> DataFrame:
    def export_table(table_name: str) -> DataFrame:
        exported = tables[table_name].store(f"{path}/{table_name}")
        column_batches = list(batched(tables[table_name].added, _COLUMNS_PER_SCAN)) or [
            ()
        ]
        return union_by_name(
            _compute_column_totals(exported, columns) for columns in column_batches
        ).select(lit(table_name).alias("table_name"), "*")

    return union_by_name(parallel_map(SparkSession.active(), export_table, tables))


def _compute_column_totals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    sum_exprs = ", ".join(f"coalesce(sum({quoted(name)}), 0)" for name in columns)
    totals_by_column = arrays_zip(
        lit(list(columns)).cast("array<string>").alias("column_name"), "total"
    )
    totals = df.selectExpr(
        "count(*) AS n_rows", f"CAST(array({sum_exprs}) AS ARRAY<BIGINT>) AS total"
    )
    return totals.select("n_rows", inline(totals_by_column))
