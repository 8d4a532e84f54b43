"""Test mix targets against iterative redistribution, and samples against their targets and inclusion probabilities."""

import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import pyarrow.parquet as pq
import pytest

from offerrank.llm.jobs import source_mix
from offerrank.llm.mixing import MixSettings, cyclic_weights, mix_documents, plan_mix
from offerrank.sources.storage import create_small_dataframe
from tests.llm.corpus import make_documents, add_conflicting_columns
from tests.support import (
    AT_SCALE_SETTINGS,
    assert_same_rows,
    collect_records,
    settings,
    collect_tuples,
)


def compute_reference_targets(sizes: dict, weights: dict) -> dict:
    """Allocate 150% of the total size by weight, capping each source at twice its size and redistributing the excess."""
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / uncapped_weight
            for source, weight in weights.items()
            if source not in capped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, target in targets.items()
            if target > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def check_plan(plan: list[dict], docs: list[dict]) -> None:
    sizes = {
        doc["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"] or ""))
        for doc in docs
    }
    assert sorted((row["doc_id"], row["size"]) for row in plan) == sorted(sizes.items())
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row["source"]].append(row)
    totals = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    sorted_sources = sorted(totals, key=lambda source: (source is None, source))
    for source, target in compute_reference_targets(
        totals, dict(zip(sorted_sources, cycle((5, 2, 1))))
    ).items():
        rows = rows_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (totals[source], pytest.approx(target))
            for row in rows
        )
        assert all(
            row["taken"] == row["copies"] * row["size"] <= 2 * row["size"]
            for row in rows
        )
        probabilistic_sizes = [row["size"] for row in rows if 0 < row["inclusion"] < 1]
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(probabilistic_sizes, default=0) / 2 + 1e-6
        )
        if totals[source]:
            expected_words = sum(row["inclusion"] * row["size"] for row in rows)
            assert expected_words == pytest.approx(
                rows[0]["target"] % totals[source], abs=1e-6
            )


def test_sample_corpus_plan_matches_reference_targets(spark, sample_dir):
    check_plan(
        collect_records(source_mix(spark, sample_dir)),
        pq.read_table(f"{sample_dir}/documents.parquet").to_pylist(),
    )


def test_plan_handles_skew_and_edge_cases_deterministically(spark):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["B", "a", "é", "", None]
    rows = [
        (doc_id, "w " * rng.choice([1, 1, 5, 40]), None, rng.choice(sources))
        for doc_id in range(400)
    ]
    rows += [
        (400, None, None, "blank"),
        (401, " \n", None, "blank"),
        (402, "w\xa0w\x0b" * 9_000, None, "a"),
    ]
    docs_df = make_documents(spark, [*rows, rows[0], (None, "no id", None, "a")])
    plan_df = plan_mix(docs_df, cyclic_weights(docs_df, (5, 2, 1)))
    check_plan(
        collect_records(plan_df), [{"doc_id": row[0], "text": row[1]} for row in rows]
    )
    with settings(spark, AT_SCALE_SETTINGS):
        repartitioned_df = add_conflicting_columns(docs_df).repartition(5)
        assert_same_rows(
            plan_mix(repartitioned_df, cyclic_weights(repartitioned_df, (5, 2, 1))),
            plan_df,
            tolerance=0,
        )


def test_sampling_rate_matches_inclusion_probability(spark):
    docs_df = make_documents(
        spark,
        [(doc_id, "w " * (1, 3, 40)[doc_id % 3], None, "s") for doc_id in range(4_500)],
    )
    plan_df = plan_mix(
        docs_df, cyclic_weights(docs_df, [1]), MixSettings(total_share=42 / 44)
    )
    means_by_size = {
        size: means
        for size, *means in collect_tuples(
            plan_df.groupBy("size").avg("inclusion", "copies")
        )
    }
    for size, probability in {1: 0.2, 3: 0.6, 40: 1}.items():
        assert means_by_size[size] == [
            pytest.approx(probability),
            pytest.approx(probability, abs=0.03),
        ]


def test_mix_upsamples_rows_and_excludes_sources_without_weight(spark):
    rows = [
        (1, "a b", None, "x"),
        (1, "a b", None, "x"),
        (2, "c d e f", None, "y"),
        (3, "g", None, "z"),
        (4, None),
    ]
    docs_df = add_conflicting_columns(make_documents(spark, rows))
    weights_df = create_small_dataframe(
        spark, [("x", 1), ("y", 0), (None, 1)], "source string, weight int"
    )
    mixed_df = mix_documents(docs_df.selectExpr("*", "'mine' AS copy_no"), weights_df)
    assert mixed_df.columns == [*docs_df.columns, "copy_no"]
    assert Counter(collect_tuples(mixed_df.select("doc_id", "copy_no", "copies"))) == {
        (1, 1, "mine"): 1,
        (1, 2, "mine"): 1,
    }


def test_empty_input_returns_empty_plan(spark):
    docs_df = make_documents(spark, [])
    assert plan_mix(docs_df, cyclic_weights(docs_df, [1])).isEmpty()
