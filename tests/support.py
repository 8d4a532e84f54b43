"""Test helpers for comparing results, reading job output and overriding Spark configuration."""

import math
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from offerrank.models.trees import ForestSettings
from offerrank.operators.joins import BROADCAST_SETTING
from offerrank.operators.skew import HOT_KEY_SETTING
from offerrank.plain_sql import render_sql
from offerrank.sources.schemas import SCHEMAS

# Force the large-cluster code paths: split hot keys, and disable broadcast joins and partition coalescing.
AT_SCALE_SETTINGS = {
    HOT_KEY_SETTING: "12",
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SMALL_FOREST = ForestSettings(trees=16)


def connect_duckdb(data_dir: str):
    """Open an in-memory DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Run the reference SQL query `name` in DuckDB and return the result."""
    return connect_duckdb(data_dir).sql(render_sql(name)).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    def sort_key(column):
        if pa.types.is_floating(column.type):
            return pc.round(column, 7)
        return (
            pc.binary_join(column.cast(pa.list_(pa.string())), " ")
            if pa.types.is_list(column.type)
            else column
        )

    floats_last = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    keys = pa.table(
        {str(index): sort_key(column) for index, column in enumerate(floats_last)}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles may differ by `tolerance`."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        dtypes = [
            getattr(column.type, "value_type", column.type)
            for column in (actual_col, expected_col)
        ]
        assert dtypes[0] == dtypes[1], (name, *dtypes)
        if actual_col.equals(expected_col):
            continue
        for index, (left, right) in enumerate(
            zip(actual_col.to_pylist(), expected_col.to_pylist())
        ):
            are_floats = isinstance(left, float) and isinstance(right, float)
            is_equal = (
                math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
                if are_floats
                else left == right
            )
            assert is_equal, (
                name,
                actual.slice(index, 1).to_pylist(),
                expected.slice(index, 1).to_pylist(),
            )


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, using Arrow so the local time zone does not affect timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def read_csv_lines(csv_path: Path | str) -> tuple[set[str], list[str]]:
    """Return the distinct headers and the data lines, in part-file order, of a CSV directory or file."""
    paths = (
        [Path(csv_path)]
        if Path(csv_path).is_file()
        else sorted(Path(csv_path).glob("part-*"))
    )
    parts = [path.read_text(encoding="utf-8").splitlines() for path in paths]
    return {part[0] for part in parts}, [line for part in parts for line in part[1:]]


def pairwise_auc(scores_and_labels: list[tuple[float, int]]) -> float:
    """Compute ROC AUC from its definition by comparing every positive-negative pair."""
    positives, negatives = (
        [score for score, label in scores_and_labels if label == target]
        for target in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def run_concurrently[K](tasks: dict[K, Callable[[], object]]) -> dict[K, Future]:
    """Run tasks in threads, as small jobs mostly wait. Return futures so each test gets its own result or error."""
    with ThreadPoolExecutor(6) as pool:
        return {key: pool.submit(task) for key, task in tasks.items()}


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
