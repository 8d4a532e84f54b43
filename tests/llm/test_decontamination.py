"""Test SimHash fingerprints, Hamming search and benchmark matching against brute-force references."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from offerrank.llm import decontamination
from offerrank.llm.decontamination import (
    DecontaminationSettings,
    benchmark_matches,
    drop_contaminated,
)
from offerrank.llm.jobs import benchmark_contamination
from offerrank.llm.simhash import (
    MAX_VOTES,
    join_within_hamming_radius,
    with_fingerprint,
)
from offerrank.sources.storage import create_small_dataframe
from tests.llm.corpus import (
    make_documents,
    generate_words,
    count_shingles,
    table,
    weighted_jaccard,
    add_conflicting_columns,
)
from tests.support import collect_tuples


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def max_window_similarity(text: str, item: str) -> float:
    words, item_words = (
        re.findall(r"[^\W_]+", value.lower()) for value in (text, item)
    )
    spans = (
        words[max(start, 0) : start + len(item_words)]
        for start in range(5 - len(item_words), len(words) - 4)
    )
    return max(
        weighted_jaccard(count_shingles(span), count_shingles(item_words))
        for span in spans
    )


def test_fingerprint_is_bitwise_majority(spark):
    rng = random.Random(0)
    windows = [
        [to_signed_int64(rng.getrandbits(64)) for _ in range(size)]
        for size in range(1, MAX_VOTES + 1, 2)
    ]
    for hashes, fingerprint in collect_tuples(
        with_fingerprint(
            create_small_dataframe(spark, zip(windows), "v array<long>"), col("v")
        )
    ):
        bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
        assert fingerprint == to_signed_int64(
            sum(
                (2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts)
            )
        )


@pytest.mark.parametrize("radius", [3, 9, 11])
def test_hamming_join_matches_brute_force(spark, radius):
    rng = random.Random(radius)
    index_rows = [
        (family, to_signed_int64(rng.getrandbits(64)))
        for family in (0, 1)
        for _ in range(10)
    ]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), count))
        for count in range(15)
        for _ in range(20)
    ]
    query_rows = {
        (rng.randrange(2), to_signed_int64(rng.choice(index_rows)[1] ^ mask))
        for mask in flip_masks
    }
    dfs = (
        create_small_dataframe(spark, rows, "family int, fingerprint long")
        for rows in (query_rows, index_rows)
    )
    assert set(collect_tuples(join_within_hamming_radius(*dfs, radius))) == {
        (family, query_hash, index_hash)
        for family, query_hash in query_rows
        for index_family, index_hash in index_rows
        if family == index_family
        and ((query_hash ^ index_hash) % 2**64).bit_count() <= radius
    }


def test_broadcast_index_size_is_independent_of_radius(spark, monkeypatch):
    original_broadcast, row_counts = broadcast, []

    def broadcast_spy(df):
        row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    fingerprints = spark.range(50).selectExpr(
        "0 AS family", "xxhash64(id) AS fingerprint"
    )
    for radius in (0, 11):
        assert (
            join_within_hamming_radius(fingerprints, fingerprints, radius)
            .distinct()
            .count()
            == 50
        )
    assert row_counts == [200, 200]


@pytest.fixture(scope="module")
def items():
    rng = random.Random(1)
    return [
        " ".join(generate_words(rng, length)) for length in (*range(5, 48), 150)
    ] + ["la di da " * 9 + "end"]


def test_finds_verbatim_items_at_any_length_and_offset(spark, items):
    rng = random.Random(2)
    cases = [(item_id, offset) for item_id in range(len(items)) for offset in range(10)]
    texts = [
        " ".join(
            [
                *generate_words(rng, offset),
                items[item_id].upper(),
                *generate_words(rng, offset % 3),
            ]
        )
        for item_id, offset in cases
    ]
    docs = make_documents(spark, enumerate(text.replace(" ", ",\n") for text in texts))
    two_shard_settings = DecontaminationSettings(index_rows=150_000)
    actual = collect_tuples(
        benchmark_matches(
            docs, table(spark, "benchmark", enumerate(items)), two_shard_settings
        )
    )
    assert sorted(actual) == [
        (doc_id, item_id, offset, len(items[item_id].split()), 1)
        for doc_id, (item_id, offset) in enumerate(cases)
    ]


def test_sharded_index_finds_all_items_using_only_fingerprints(
    spark, items, monkeypatch
):
    original_fn = decontamination._sharing_spans
    monkeypatch.setattr(
        decontamination, "_sharing_spans", lambda *args: original_fn(*args).limit(0)
    )
    docs = make_documents(
        spark, enumerate(f"some words before {item} and after" for item in items)
    )
    two_shard_settings = DecontaminationSettings(index_rows=1_200)
    actual = collect_tuples(
        benchmark_matches(
            docs, table(spark, "benchmark", enumerate(items)), two_shard_settings
        )
    )
    assert sorted(actual) == [
        (item_id, item_id, 3, len(item.split()), 1)
        for item_id, item in enumerate(items)
    ]


def test_scores_edited_items_by_exact_similarity(spark, at_scale, items):
    rng, texts = random.Random(3), {}
    for doc_id in range(400):
        words = items[doc_id % len(items)].split()
        for pos in rng.choice(
            [
                [0],
                [-1],
                [0, -1],
                [rng.randrange(len(words))],
                rng.sample(range(len(words)), 2),
            ]
        ):
            words[pos] = "changed"
        texts[doc_id] = " ".join(
            generate_words(rng, rng.randrange(12))
            + words
            + generate_words(rng, rng.randrange(12))
        )
    matches = benchmark_matches(
        make_documents(spark, texts.items()),
        table(spark, "benchmark", enumerate(items)),
    )
    actual = dict(
        collect_tuples(
            matches.where(col("item_id") == col("doc_id") % len(items)).select(
                "doc_id", "similarity"
            )
        )
    )
    reference = {
        doc_id: max_window_similarity(text, items[doc_id % len(items)])
        for doc_id, text in texts.items()
    }
    assert matches.count() == len(actual) and all(
        0.8 <= actual[doc_id] <= reference[doc_id] for doc_id in actual
    )
    assert (
        len(actual)
        >= 0.9 * sum(similarity >= 0.8 for similarity in reference.values())
        > 150
    )


def test_finds_items_with_middle_word_replaced_at_any_offset(spark):
    # The benchmark items and their edited copies are synthetic.
    rng, texts, expected = random.Random(5), [], []
    originals = [generate_words(rng, length) for length in range(49, 60)]
    for item_id, words in enumerate(originals):
        for offset in range(18):
            pos = len(words) // 2 + offset % 5 - 2
            texts.append(
                " ".join(
                    [
                        *generate_words(rng, offset),
                        *words[:pos],
                        "changed",
                        *words[pos + 1 :],
                        "the",
                        "end",
                    ]
                )
            )
            expected.append(
                (
                    len(expected),
                    item_id,
                    offset,
                    len(words),
                    (len(words) - 9) / (len(words) + 1),
                )
            )
    benchmark = table(spark, "benchmark", enumerate(map(" ".join, originals)))
    assert (
        sorted(
            collect_tuples(
                benchmark_matches(make_documents(spark, enumerate(texts)), benchmark)
            )
        )
        == expected
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_matches_agree_with_exhaustive_span_search(spark, threshold):
    # Synthetic copies with word insertions, deletions or substitutions, some at the start or end of the document.
    rng, texts = random.Random(6), []
    originals = [
        generate_words(rng, length) for length in (6, 9, 14, 29, 50, 70, 120)
    ] + [("la di da " * 9).split()]
    for doc_id in range(160):
        words = list(originals[doc_id % len(originals)])
        for _ in range(rng.randint(1, 2)):
            pos = rng.choice([0, len(words) - 2, rng.randrange(len(words))])
            words[pos : pos + rng.randrange(3)] = ["changed"] * rng.randrange(3)
        prefix_len, suffix_len = rng.choice(
            [(0, 60), (rng.randrange(5, 130), 0), (rng.randrange(130), 7)]
        )
        texts.append(
            " ".join(
                generate_words(rng, prefix_len)
                + words
                + generate_words(rng, suffix_len)
            )
        )
    items = list(map(" ".join, originals))
    settings = DecontaminationSettings(threshold=threshold, index_rows=60_000)
    docs = make_documents(spark, enumerate(texts))
    benchmark = table(spark, "benchmark", enumerate(items))
    actual = collect_tuples(
        benchmark_matches(docs, benchmark, settings).select("doc_id", "similarity")
    )
    reference = [
        (doc_id, max_window_similarity(text, items[doc_id % len(items)]))
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(actual) == [
        (doc_id, similarity)
        for doc_id, similarity in reference
        if similarity >= threshold
    ]


def test_handles_nulls_duplicates_and_extreme_lengths(spark, items):
    long_text = " ".join(generate_words(random.Random(4), 150_000))
    rows = [
        (1, items[20]),
        (1, items[20]),
        (2, None),
        (3, ""),
        (4, "too short"),
        (4, "too short"),
        (None, "x"),
    ]
    docs = add_conflicting_columns(
        make_documents(spark, [*rows, (5, f"{long_text} {items[30]}"), (6, long_text)])
    )
    edge_case_items = [
        (None, items[20]),
        (7, items[30]),
        (7, items[30]),
        (8, items[30]),
        (9, None),
        (10, "too short"),
    ]
    benchmark = add_conflicting_columns(table(spark, "benchmark", edge_case_items))
    actual = collect_tuples(
        benchmark_matches(docs, benchmark).select("doc_id", "item_id", "first_word")
    )
    assert sorted(actual) == [(1, None, 0), (5, 7, 150_000), (5, 8, 150_000)]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and sorted(
        collect_tuples(clean_docs.select("doc_id"))
    ) == [(2,), (3,), (4,), (4,), (6,)]


def test_handles_empty_tables(spark, items):
    assert benchmark_matches(
        make_documents(spark, []), table(spark, "benchmark", [(1, items[9])])
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents(spark, [(1, items[9])]), table(spark, "benchmark", [])
        ).count()
        == 1
    )


def test_sample_corpus_flags_are_consistent_with_substring_search(spark, sample_dir):
    benchmark_texts = pq.read_table(f"{sample_dir}/benchmark.parquet")[
        "text"
    ].to_pylist()
    texts = collect_tuples(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    flags = dict(
        collect_tuples(
            benchmark_contamination(spark, sample_dir).select("doc_id", "contaminated")
        )
    )
    assert any(flags.values()) and len(flags) == len(texts)
    for doc_id, text in texts:
        if flags[doc_id] != any(item in text for item in benchmark_texts):
            assert (
                flags[doc_id]
                and max(max_window_similarity(text, item) for item in benchmark_texts)
                >= 0.8
            )
