"""Model quality tests on the large sample with default settings. Boosting takes hours; run with `pytest -m slow`."""

import math

import pytest
from pyspark.sql.functions import avg, explode, split

from offerrank.jobs import BATCH_JOBS
from offerrank.sources.schemas import PAIR_KEYS

pytestmark = pytest.mark.slow


@pytest.fixture
def run(spark, large_sample_dir):
    return lambda job_name, *args: BATCH_JOBS[job_name](spark, large_sample_dir, *args)


@pytest.mark.parametrize(
    ("model", "shares"),
    [
        ("forest", {"dist": 1, "discount_price": 0.8}),
        ("boosted", {"dist": 1, "discount_price": 0.8}),
        ("visit", {"discount_price": 1}),
    ],
)
def test_recommended_offers_are_closer_and_cheaper_than_candidate_average(
    spark, run, tmp_path, model, shares
):
    lists_df = run(f"{model}_recommendations", str(tmp_path))
    candidates_df = (
        spark.read.parquet(f"{tmp_path}/{model}_recommendations/candidates/rows")
        .select(*PAIR_KEYS, *shares)
        .distinct()
    )
    recommended_df = candidates_df.join(
        lists_df.select(
            "user_id", explode(split("purchased_coupons", " ")).alias("offer_id")
        ),
        PAIR_KEYS,
    )
    for column, max_ratio in shares.items():
        assert (
            recommended_df.agg(avg(column)).first()[0]
            < max_ratio * candidates_df.agg(avg(column)).first()[0]
        )
