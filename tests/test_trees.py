"""Tests for random forest and boosting behaviour on synthetic data with a known signal."""

import inspect
import math
from dataclasses import replace

import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from offerrank.models.trees import ForestSettings, fit_forest, score
from offerrank.operators.encoding import Layout, build_feature_pipeline
from offerrank.operators.training import class_counts
from offerrank.sources.storage import create_small_dataframe
from tests.support import settings as session_settings
from tests.support import collect_tuples


@pytest.fixture
def encoding(spark):
    return build_feature_pipeline(Layout((("x", None), ("noise", None))), missing=-1)


def test_unseen_categories_and_nulls_preserve_training_layout(spark):
    layout = Layout.learn(
        create_small_dataframe(spark, zip(["b", "a", None]), "kind string"),
        ["kind"],
        ["n"],
    )
    df = create_small_dataframe(
        spark, [(1, "b"), (2, "z"), (None, None)], "n int, kind string"
    )
    vectors = (
        build_feature_pipeline(layout, missing=-1)
        .transform(df)
        .select("features")
        .collect()
    )
    assert [row.features.toArray().tolist() for row in vectors] == [
        [1, 0, 1],
        [2, 0, 0],
        [-1, 0, 0],
    ]


def make_labelled_examples(spark, match_rate):
    """Return weighted rows representing 1,000 examples per x, where a `match_rate` fraction have label == x."""
    rows = [
        (x, 0, label, 1000 * (match_rate if label == x else 1 - match_rate))
        for x in (0, 1)
        for label in (0, 1)
    ]
    return create_small_dataframe(
        spark, rows, "x int, noise int, label int, weight double"
    )


def test_forest_balances_classes_and_is_independent_of_parallelism(
    spark, encoding, monkeypatch
):
    df = spark.range(16_000).selectExpr(
        "id", "id % 2 AS x", "0 AS noise", "int(id % 100 IN (0, 1, 3, 5)) AS label"
    )
    scores, counts = [], class_counts(df, "label")
    for cores in (2, 7):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        parallelism_conf = dict.fromkeys(
            ["spark.sql.leafNodeDefaultParallelism", "spark.sql.shuffle.partitions"],
            str(cores),
        )
        with session_settings(spark, parallelism_conf):
            forest = fit_forest(
                df.repartition(cores), ["id"], encoding, counts, ForestSettings(trees=7)
            )
        assert forest.getNumTrees == len(forest.trees) == 7
        scored_df = score(PipelineModel([*encoding.stages, forest]), df.limit(2))
        scores.append(dict(collect_tuples(scored_df.select("x", "score"))))
    assert scores[0] == scores[1] == pytest.approx({0: 0.33, 1: 0.6}, abs=0.04)


def test_forest_weights_classes_equally_after_downsampling(spark, encoding):
    df = spark.range(20_000).selectExpr(
        "id", "0 AS x", "0 AS noise", "int(id % 20 = 0) AS label"
    )
    forest = fit_forest(
        df,
        ["id"],
        encoding,
        (19_000, 1_000),
        ForestSettings(trees=5, max_class_rows=2_000),
    )
    assert score(
        PipelineModel([*encoding.stages, forest]), df
    ).first().score == pytest.approx(0.5, abs=0.03)


def test_forest_trained_on_single_class_produces_scores(spark, encoding):
    df = spark.range(30).selectExpr("id", "id AS x", "0 AS noise", "0 AS label")
    forest = fit_forest(df, ["id"], encoding, (30, 0), ForestSettings(trees=2))
    assert set(
        collect_tuples(
            score(PipelineModel([*encoding.stages, forest]), df).select("score")
        )
    ) == {(0.0,)}


def test_subsampled_trees_fit_only_their_own_sample_of_full_dataset(
    spark, encoding, monkeypatch, tmp_path
):
    original_fit = RandomForestClassifier._fit
    samples = []

    def spy_fit(estimator, train_df):
        samples.append([row.features[1] for row in train_df.collect()])
        return original_fit(estimator, train_df)

    def collect_scores(model):
        return collect_tuples(
            score(model, df.where("id % 401 = 0")).select("x", "score")
        )

    monkeypatch.setattr(RandomForestClassifier, "_fit", spy_fit)
    df = spark.range(20_000).selectExpr(
        "id", "int(id % 4 = 0) AS x", "id AS noise", "int(id % 4 = 0) AS label"
    )
    settings = ForestSettings(trees=4, rows_per_tree=300)
    counts = (15_000, 5_000)
    first_model, second_model = (
        PipelineModel(
            [
                *encoding.stages,
                fit_forest(
                    df.repartition(n_partitions), ["id"], encoding, counts, settings
                ),
            ]
        )
        for n_partitions in (2, 7)
    )
    assert [len(sample) for sample in samples] == [300] * 8 and len(
        set().union(*samples)
    ) > 1100
    assert all(min(sample) < 1_000 and max(sample) > 19_000 for sample in samples)
    assert first_model.stages[-1].getNumTrees == 4 and sum(
        first_model.stages[-1].featureImportances
    ) == pytest.approx(1)
    first_model.save(str(tmp_path / "model"))
    assert (
        collect_scores(first_model)
        == collect_scores(second_model)
        == collect_scores(PipelineModel.load(str(tmp_path / "model")))
    )
    assert all(
        round(probability) == x for x, probability in collect_scores(first_model)
    )
