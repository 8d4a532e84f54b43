"""Tests for training trees inside Spark tasks versus fitting them with MLlib."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from offerrank.models import trees
from offerrank.models.trees import ForestSettings, fit_forest, score
from offerrank.operators.encoding import Layout, build_feature_pipeline
from tests.support import collect_tuples

SETTINGS = ForestSettings(trees=12, rows_per_tree=300)
COUNTS = (15_000, 5_000)


def build_numeric_encoding(*numeric_columns):
    return build_feature_pipeline(
        Layout(tuple((name, None) for name in numeric_columns)), missing=-1
    )


@pytest.fixture
def rows(spark):
    return spark.range(20_000).selectExpr(
        "id", "int(id % 4 = 0) AS x", "id AS noise", "int(id % 4 = 0) AS label"
    )


@pytest.fixture
def fitted_rows(monkeypatch):
    """Record the number of training rows in each MLlib fit."""
    original_fit = RandomForestClassifier._fit
    row_counts = []

    def spy_fit(estimator, train_df):
        row_counts.append(train_df.count())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestClassifier, "_fit", spy_fit)
    return row_counts


def test_forest_avoids_per_tree_fits_and_is_independent_of_partitioning(
    spark, rows, fitted_rows, tmp_path
):
    def collect_scores(model):
        return collect_tuples(
            score(model, rows.where("id % 401 = 0")).select("x", "score")
        )

    encoding = build_numeric_encoding("x", "noise")
    first, second = (
        PipelineModel(
            [
                *encoding.stages,
                fit_forest(
                    rows.repartition(num_partitions), ["id"], encoding, COUNTS, SETTINGS
                ),
            ]
        )
        for num_partitions in (2, 7)
    )
    forest = first.stages[-1]
    assert fitted_rows == [1, 1]
    assert (
        forest.getNumTrees,
        forest.getMaxDepth(),
        forest.featureImportances.toArray().tolist(),
    ) == (12, 30, [1, 0])
    first.save(str(tmp_path / "model"))
    assert (
        collect_scores(first)
        == collect_scores(second)
        == collect_scores(PipelineModel.load(str(tmp_path / "model")))
    )
    assert all(probability == x for x, probability in collect_scores(first))

    nodes_df = spark.read.parquet(
        str(next(tmp_path.glob("model/stages/*RandomForest*/data")))
    ).select("nodeData.*")
    roots = collect_tuples(
        nodes_df.where("id = 0").select("rawCount", col("impurityStats")[1])
    )
    assert [sample_size for sample_size, _ in roots] == [300] * 12 and len(
        set(roots)
    ) > 4


def test_per_node_feature_sampling_is_deterministic(rows):
    encoding = build_numeric_encoding("x", "noise", *"abcdefg")
    wide_df = rows.withColumns({name: F.hash("id", lit(name)) for name in "abcdefg"})
    first, second = (
        fit_forest(
            wide_df.repartition(num_partitions), ["id"], encoding, COUNTS, SETTINGS
        )
        for num_partitions in (2, 7)
    )
    assert first.featureImportances == second.featureImportances
    assert (
        0.5 < first.featureImportances[0] < 1
        and len({tree.depth for tree in first.trees}) > 1
    )


def test_bootstrap_sampling_sorts_only_key_columns(rows, monkeypatch):
    original_number_rows = trees.number_rows
    sorted_columns = set()

    def spy_number_rows(df, *args):
        sorted_columns.update(df.columns)
        return original_number_rows(df, *args)

    monkeypatch.setattr(trees, "number_rows", spy_number_rows)
    assert (
        fit_forest(
            rows, ["id"], build_numeric_encoding("x", "noise"), COUNTS, SETTINGS
        ).featureImportances[0]
        == 1
    )
    assert sorted_columns & set(rows.columns) == {"id"}


def test_falls_back_to_mllib_when_bootstrap_exceeds_task_limit(
    rows, fitted_rows, monkeypatch
):
    monkeypatch.setattr(trees, "_MAX_TASK_CELLS", 500)
    assert (
        fit_forest(
            rows, ["id"], build_numeric_encoding("x", "noise"), COUNTS, SETTINGS
        ).getNumTrees
        == 12
    )
    assert fitted_rows == [300] * 12
