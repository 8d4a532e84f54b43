"""Test retries in jobs whose tasks write files directly, failing each first attempt just before it completes."""

import random
import uuid

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from offerrank.llm.jobs import archived_pages, language_model_scores
from tests.llm.corpus import generate_words, write_corpus
from tests.support import assert_same_rows


@pytest.mark.parametrize("job", [archived_pages, language_model_scores])
def test_task_retries_do_not_change_results(spark, tmp_path, monkeypatch, job):
    rng = random.Random(0)
    texts = list(enumerate([" ".join(generate_words(rng, 40)) for _ in range(15)] * 2))
    data_dir = write_corpus(
        tmp_path,
        documents=texts,
        pages=[(doc_id, None, text) for doc_id, text in texts],
    )
    baseline = job(spark, data_dir).toArrow()
    original_map_in_arrow = DataFrame.mapInArrow

    def map_in_arrow_with_failures(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                (tmp_path / f"lost-{uuid.uuid4().hex}").touch()
                raise RuntimeError("this loss is made up for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", map_in_arrow_with_failures)
    assert_same_rows(job(spark, data_dir), baseline, tolerance=0)
    assert len(baseline) == len(texts) and len(list(tmp_path.glob("lost-*"))) >= 3
