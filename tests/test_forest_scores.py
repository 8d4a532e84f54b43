"""Tests for batched forest scoring versus MLlib's row-by-row scoring."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from offerrank.models.trees import ForestSettings, fit_forest, score
from offerrank.operators.encoding import Layout, build_feature_pipeline
from offerrank.operators.training import class_counts
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def rows(spark):
    """Build a dataset with noisy labels to produce deep trees and enough zeros to make some vectors sparse."""
    numeric_exprs = (
        f"if(id % 3 = 0, 0, nullif(hash(id, {n}) % 9, 5)) AS x{n}" for n in range(8)
    )
    other_exprs = "string(nullif(id % 4, 0)) AS kind", "int(hash(id) > 0) AS label"
    return spark.range(900).selectExpr("id", *numeric_exprs, *other_exprs)


@pytest.fixture(scope="module")
def model(rows):
    train_df = rows.where("kind IS DISTINCT FROM '3'")
    encoding = build_feature_pipeline(
        Layout.learn(train_df, ["kind"], [f"x{n}" for n in range(8)]), missing=-1
    )
    forest = fit_forest(
        train_df,
        ["id"],
        encoding,
        class_counts(train_df, "label"),
        ForestSettings(trees=5),
    )
    return PipelineModel([*encoding.stages, forest])


def test_forest_is_broadcast_once_for_all_batches(rows, model, monkeypatch):
    first_scores = collect_tuples(score(model, rows))
    monkeypatch.setattr(RandomForestClassificationModel, "save", None)
    assert collect_tuples(score(model, rows)) == first_scores
