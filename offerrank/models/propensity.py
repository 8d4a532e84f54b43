"""Logistic regression baseline for the tree models. Its optimum is unique, so results are reproducible.

The model is fitted with Newton's method, using one aggregation over the examples per step. It converges
to machine precision in about seven passes, compared with roughly two hundred for MLlib's L-BFGS.
"""

from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, expr, greatest, lit, log1p

from offerrank.concurrency import run_concurrently
from offerrank.functions.values import flag_equal, or_zero, non_null_equal
from offerrank.operators.encoding import Layout
from offerrank.operators.joins import broadcast_if_small
from offerrank.operators.training import class_counts
from offerrank.plans.labels import label_viewed_pairs
from offerrank.sources.schemas import PAIR_KEYS
from offerrank.sources.storage import (
    materialize,
    resolve_output_root,
    create_small_dataframe,
    store,
)
from offerrank.sources.tables import Tables, open_tables

# Multiplier on the sum of squared coefficients added to the mean log loss. The intercept is not regularized.
L2_PENALTY = 0.0005
NUMERIC_FEATURES = (
    "intercept",
    "reduction",
    "log_price",
    "scaled_age",
    "is_female",
    "same_pref",
)

_MAX_ITERATIONS = 50
_TOLERANCE = 1e-7


class LogitModel(NamedTuple):
    """Logistic regression weights for `NUMERIC_FEATURES` and for each genre indicator."""

    numbers: np.ndarray
    genres: dict[str, float]

    def predict(self, examples: DataFrame) -> DataFrame:
        """Append the predicted `probability` column."""
        genre_weights = create_small_dataframe(
            examples.sparkSession,
            self.genres.items(),
            "genre_name string, genre_weight double",
        )
        margin = or_zero("genre_weight") + sum(
            col(name) * float(w) for name, w in zip(NUMERIC_FEATURES, self.numbers)
        )
        joined = examples.join(
            broadcast_if_small(genre_weights, len(self.genres)), "genre_name", "left"
        )
        return joined.withColumn("probability", 1 / (1 + exp(-margin)))

    def named_weights(self) -> dict[str, float]:
        genre_weights = {
            f"genre_name_{genre}": weight for genre, weight in self.genres.items()
        }
        return dict(zip(NUMERIC_FEATURES, self.numbers.tolist())) | genre_weights


def fit_logit(examples: DataFrame, initial_model: LogitModel) -> LogitModel:
    """Fit weights that minimize the L2-regularized log loss. `target` must contain both classes."""
    model = initial_model
    for _ in range(_MAX_ITERATIONS):
        step = _newton_step(examples, model)
        model = LogitModel(
            model.numbers - step.numbers,
            {name: w - step.genres[name] for name, w in model.genres.items()},
        )
        if max(map(abs, step.named_weights().values())) < _TOLERANCE:
            return model
    raise ArithmeticError(
        f"the logistic model did not converge in {_MAX_ITERATIONS} steps"
    )


def _newton_step(examples: DataFrame, model: LogitModel) -> LogitModel:
    """Aggregate the gradient and Hessian per genre on the cluster, then solve the small linear system on the driver."""
    probability = col("probability")
    error = probability - col("target")
    variance = probability * (1 - probability)
    genre_stats = (
        model.predict(examples)
        .groupBy("genre_name")
        .agg(
            count("*").alias("n"),
            array(*(F.sum(error * col(name)) for name in NUMERIC_FEATURES)).alias(
                "slope"
            ),
            array(
                *(
                    F.sum(variance * expr(f"{a} * {b}"))
                    for a, b in product(NUMERIC_FEATURES, repeat=2)
                )
            ).alias("bend"),
        )
        .collect()
    )
    n_features = len(NUMERIC_FEATURES)
    ridge = 2 * L2_PENALTY * sum(row.n for row in genre_stats)
    penalties = ridge * (np.arange(n_features) > 0)
    grad = (
        np.sum([row.slope for row in genre_stats], axis=0) + penalties * model.numbers
    )
    hess = np.sum([row.bend for row in genre_stats], axis=0).reshape(
        n_features, n_features
    ) + np.diag(penalties)

    # Each indicator equals the intercept within its genre, and indicators are mutually exclusive, so
    # any number of them can be eliminated independently (Schur complement of a diagonal block).
    non_null_stats = [row for row in genre_stats if row.genre_name is not None]
    cross_hess = np.array([row.bend[:n_features] for row in non_null_stats]).reshape(
        -1, n_features
    )
    genre_grad = np.array(
        [row.slope[0] + ridge * model.genres[row.genre_name] for row in non_null_stats]
    )
    genre_hess = cross_hess[:, 0] + ridge
    numeric_step = np.linalg.solve(
        hess - (cross_hess.T / genre_hess) @ cross_hess,
        grad - cross_hess.T @ (genre_grad / genre_hess),
    )
    genre_step = (genre_grad - cross_hess @ numeric_step) / genre_hess
    return LogitModel(
        numeric_step,
        {
            row.genre_name: float(delta)
            for row, delta in zip(non_null_stats, genre_step)
        },
    )


def _build_training_examples(tables: Tables) -> DataFrame:
    offers = tables.offers_train.withColumnRenamed("pref_name", "shop")
    return (
        label_viewed_pairs(tables.visits)
        .join(tables.users, "user_id")
        .join(offers, "offer_id")
        .select(
            *PAIR_KEYS,
            "target",
            "genre_name",
            lit(1).alias("intercept"),
            or_zero(col("price_rate") / 100).alias("reduction"),
            (log1p(greatest("discount_price", lit(0))) / 10).alias("log_price"),
            or_zero(col("age") / 100).alias("scaled_age"),
            flag_equal("sex_id", "f").alias("is_female"),
            non_null_equal("pref_name", "shop").cast("int").alias("same_pref"),
        )
    )


def purchase_propensity_logit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a ridge logistic regression on viewed offers, save its weights and return the purchase probabilities."""
    examples = materialize(_build_training_examples(open_tables(spark, data_dir)))
    layout, (n_negatives, n_positives) = run_concurrently(
        spark,
        lambda: Layout.learn(examples, ["genre_name"]),
        lambda: class_counts(examples, "target"),
    )
    model = LogitModel(
        np.zeros(len(NUMERIC_FEATURES)), {genre: 0.0 for _, genre in layout.slots}
    )
    if n_negatives and n_positives:
        model = fit_logit(examples, model)
    else:
        # With only one class, the unregularized intercept diverges, giving a probability of 0 or 1.
        model.numbers[0] = np.inf if n_positives else -np.inf

    weights = create_small_dataframe(
        spark, model.named_weights().items(), "feature string, weight double"
    )
    store(weights, f"{resolve_output_root(spark, output_dir)}/propensity_weights")
    return model.predict(examples).select(*PAIR_KEYS, "target", "probability")
