"""Test the sharded, quantised trigram model against a dict-based reference implementation."""

import math
import random
import re
import zlib
from collections import Counter
from functools import cached_property

import numpy as np
import pyarrow as pa
import pytest

from offerrank.llm import lm_scoring, varints
from offerrank.llm.jobs import language_model_scores
from offerrank.llm.lm_scoring import TrigramModel, TrigramSettings
from offerrank.llm.words import byte_lengths
from tests.llm.corpus import (
    run_reference_sql,
    make_documents,
    generate_words,
    add_conflicting_columns,
)
from tests.support import (
    AT_SCALE_SETTINGS,
    assert_same_rows,
    collect_records,
    settings,
    collect_tuples,
)

END_TOKEN = ""


def extract_trigrams(text: str | None) -> list[tuple[str, str, str]]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    padded = [END_TOKEN, END_TOKEN, *words, END_TOKEN]
    return list(zip(padded, padded[1:], padded[2:]))


class ReferenceTrigramModel:
    def __init__(self, texts):
        self.counts = Counter(
            trigram[start:]
            for text in texts
            for trigram in extract_trigrams(text)
            for start in range(3)
        )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    @cached_property
    def total(self) -> int:
        return sum(self.counts[word,] for word in self.words) + 1

    def probability(self, second_previous: str, previous: str, word: str) -> float:
        counts, vocab_size = self.counts, len(self.words)
        unigram_prob = (
            max(counts[word,] - 0.75, 0) + (0.75 * vocab_size + 1) / (vocab_size + 1)
        ) / self.total
        prior_strength = 5 * (1 + counts[previous,]) ** 0.75
        bigram_prob = (counts[previous, word] + prior_strength * unigram_prob) / (
            counts[previous,] + prior_strength
        )
        if previous == END_TOKEN:
            return bigram_prob
        prior_strength = (
            5 * (1 + counts[second_previous,] * counts[previous,] / self.total) ** 0.75
        )
        return (
            counts[second_previous, previous, word] + prior_strength * bigram_prob
        ) / (counts[second_previous, previous] + prior_strength)

    def score(self, text: str | None) -> float:
        return sum(
            count * math.log10(self.probability(*trigram))
            for trigram, count in Counter(extract_trigrams(text)).items()
        )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    return (
        [" ".join(generate_words(rng, rng.randrange(60))) for _ in range(80)]
        + ["ka ki ko"] * 40
        + [None, "", "KA É é\x0bki"]
    )


def test_reference_probabilities_sum_to_one(training):
    reference = ReferenceTrigramModel(training)
    for context in [
        (END_TOKEN, END_TOKEN),
        (END_TOKEN, "ka"),
        ("ka", "ki"),
        ("ki", "new"),
        ("new", "ka"),
    ]:
        assert sum(
            reference.probability(*context, word) for word in [*reference.words, "new"]
        ) == pytest.approx(1)


def test_scores_match_reference_regardless_of_sharding(spark, tmp_path, training):
    rng = random.Random(1)
    reference = ReferenceTrigramModel(training)
    texts = [
        *training,
        *(" ".join(generate_words(rng, 30)) for _ in range(20)),
        "new words only",
        "ka ki ko new " * 300_000,
    ]
    training_df = add_conflicting_columns(
        make_documents(spark, [*enumerate(training), (0, training[0]), (None, "no id")])
    )
    docs_df = add_conflicting_columns(
        make_documents(spark, [*enumerate(texts), (0, texts[0]), (None, "no id")])
    )

    baseline_df = TrigramModel.train(
        training_df, f"{tmp_path}/whole", TrigramSettings(steps_per_decade=1 << 24)
    ).score(docs_df)
    expected = {doc_id: reference.score(text) for doc_id, text in enumerate(texts)}
    assert baseline_df.count() == len(texts) and dict(
        collect_tuples(baseline_df.select("doc_id", "score"))
    ) == pytest.approx(expected)
    with settings(spark, AT_SCALE_SETTINGS):
        TrigramModel.train(
            training_df,
            f"{tmp_path}/cut",
            TrigramSettings(1 << 24, tokens_per_shard=60, broadcast_words=9),
        )
        assert_same_rows(
            TrigramModel.load(spark, f"{tmp_path}/cut").score(docs_df),
            baseline_df,
            tolerance=0,
        )
    assert len(list(tmp_path.glob("cut/tries/*.trie"))) > 40


def test_shard_requests_stay_compact_and_round_trip_when_shards_outnumber_document_tokens():
    # Simulate rows from two files, with the later file first.
    doc_nos = np.concatenate([(5 << 33) + np.arange(500), np.arange(500)])
    lengths = np.full(1_000, 200)
    tokens = np.random.default_rng(0).integers(1, 10_000, lengths.sum())
    encoded = pa.record_batch({"doc_no": doc_nos, "ids": varints.pack(tokens, lengths)})
    (requests,) = lm_scoring._build_shard_requests(3_000, iter([encoded]))
    assert byte_lengths(requests["visits"]).sum() < 2.2 * len(tokens)

    # With responses of one quantisation step per token, each document's sum equals its length.
    (sums,) = lm_scoring._sum_shard_responses(
        iter([requests.rename_columns({"visits": "sums"})])
    )
    assert sorted(zip(*sums.to_pydict().values())) == sorted(zip(doc_nos, lengths))


def test_handles_empty_tables(spark, tmp_path):
    model = TrigramModel.train(make_documents(spark, []), str(tmp_path))
    assert collect_tuples(model.score(make_documents(spark, [(1, "ka ki")]))) == [
        (1, 3, 0, 0, 0)
    ]
    assert model.score(make_documents(spark, [])).isEmpty()


def test_sample_corpus_matches_sql_and_held_out_reference_scores(spark, sample_dir):
    scores_df = language_model_scores(spark, sample_dir)
    texts = dict(
        collect_tuples(
            spark.read.parquet(f"{sample_dir}/documents.parquet").select(
                "doc_id", "text"
            )
        )
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    held_out_table = pa.table({"doc_id": sorted(held_out_ids)})
    assert_same_rows(
        scores_df.drop("score"),
        run_reference_sql(
            sample_dir, "unigram_base_scores", held_out_documents=held_out_table
        ),
    )

    held_out_rows = collect_records(scores_df.where("held_out"))
    reference = ReferenceTrigramModel(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    assert all(
        abs(row["score"] - reference.score(texts[row["doc_id"]]))
        <= row["n_tokens"] / 64
        for row in held_out_rows
    )
    assert sum(row["score"] > row["base_score"] for row in held_out_rows) > 0.9 * len(
        held_out_rows
    )
