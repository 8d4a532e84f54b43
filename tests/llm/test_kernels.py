"""Test the NumPy kernels against pure Python reference implementations."""

import bisect
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerrank.llm import varints
from offerrank.llm.arrays import slice_by_size, run_sums, stable_argsort
from offerrank.llm.dart_minhash import WeightedSets, band_keys
from offerrank.llm.elias_fano import EliasFano, PackedInts
from offerrank.llm.ngram_trie import MISSING, open_trie, build_prefix_tree, write_trie
from offerrank.llm.words import TokenizedTexts, as_strings, ascii_folded, letters
from tests.llm.corpus import count_shingles, weighted_jaccard

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=60
)
numbers = st.one_of(st.integers(0, 300), st.integers(0, 2**50))
texts_strategy = st.lists(
    st.text("aAbÉ𝄞 \n\x0b\0\xa0", max_size=12), min_size=1, max_size=6
)


def integers(values) -> np.ndarray:
    return np.array(list(values), np.int64)


@hypothesis_settings
@given(texts_strategy)
def test_tokenization_and_hashing_match_regex_reference(texts):
    expected = [
        re.findall(r"[^\x20\x09-\x0D]+", text.replace("A", "a")) for text in texts
    ]
    tokenized = TokenizedTexts(texts, ascii_folded())
    all_words = sum(expected, [])
    assert tokenized.per_text.tolist() == list(map(len, expected))
    assert tokenized.spelled(np.arange(len(all_words))) == all_words
    assert (
        len(set(all_words))
        == len(set(tokenized.hashes()))
        == len(set(zip(all_words, tokenized.hashes())))
    )


def test_character_ngrams_are_padded_and_hashed_consistently():
    hashes, counts = TokenizedTexts(["Abc, a", "9xABC"], letters()).grams(
        np.arange(3), 3
    )
    ngrams = [" ab", "abc", "bc ", " a ", " xa", "xab", "abc", "bc "]
    assert counts.tolist() == [3, 1, 4]
    assert [hashes.tolist().index(value) for value in hashes] == [
        ngrams.index(ngram) for ngram in ngrams
    ]


def test_invalid_utf8_is_replaced():
    # Deliberately corrupted bytes.
    assert as_strings(pa.array([b"a\xffb", None]).view(pa.string())) == ["a\ufffdb", ""]


def test_empty_runs_sum_to_zero_and_oversized_row_gets_own_slice():
    assert run_sums(integers([1, 2, 4]), integers([0, 2, 0, 1, 0])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]
    assert list(slice_by_size(integers([2, 2, 9, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]


@hypothesis_settings
@given(st.lists(st.lists(numbers, max_size=5), min_size=1, max_size=5))
def test_varints_round_trip_for_full_and_sliced_arrays(runs):
    packed = varints.pack(integers(sum(runs, [])), integers(map(len, runs)))
    for start in (0, 1):
        values, lengths = varints.unpack(packed[start:])
        assert (values.tolist(), lengths.tolist()) == (
            sum(runs[start:], []),
            list(map(len, runs[start:])),
        )


@hypothesis_settings
@given(st.lists(st.lists(st.tuples(*[st.integers(-(2**62), 2**62 - 1)] * 2))))
def test_signed_pairs_round_trip(runs):
    inputs = [[pair[side] for run in runs for pair in run] for side in (0, 1)] + [
        list(map(len, runs))
    ]
    packed = varints.pack_pairs(*map(integers, inputs))
    assert [array.tolist() for array in varints.unpack_pairs(packed)] == inputs


@hypothesis_settings
@given(st.lists(st.integers(-(2**40), 2**40)))
def test_packed_integers_round_trip(values):
    assert (
        PackedInts(PackedInts.encode(integers(values)))[np.arange(len(values))].tolist()
        == values
    )


@hypothesis_settings
@given(st.lists(numbers, max_size=200).map(sorted), st.lists(numbers))
def test_elias_fano_indexing_and_search_match_sorted_list(values, extra_targets):
    sequence = EliasFano(EliasFano.encode(integers(values)))
    targets = values + extra_targets
    indices, is_match = sequence.successors(integers(targets))
    assert sequence[np.arange(len(values))].tolist() == values
    assert indices.tolist() == [
        bisect.bisect_left(values, target) for target in targets
    ]
    assert is_match.tolist() == [target in values for target in targets]


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2**11, 50_000))
    assert 64 * len(EliasFano.encode(values)) / len(values) < 12.1


def test_saved_trie_finds_exactly_the_stored_paths(tmp_path):
    rng = np.random.default_rng(1)
    stored_paths, query_paths = (
        np.unique(rng.zipf(1.5, (3_000, 3)) % 500, axis=0) for _ in range(2)
    )
    levels, _ = build_prefix_tree(stored_paths.T)
    write_trie(
        f"{tmp_path}/words.trie",
        levels,
        [-np.arange(len(level.words)) for level in levels],
    )

    trie = open_trie(f"file://{tmp_path}/words.trie")
    nodes = integers([0])
    for level, query_level in zip(
        trie, build_prefix_tree(query_paths.T)[0], strict=True
    ):
        nodes = level.children(nodes, query_level)
    index_by_path = {tuple(path): index for index, path in enumerate(stored_paths)}
    assert nodes.tolist() == [
        index_by_path.get(tuple(path), MISSING) for path in query_paths
    ]
    assert (trie[-1].values[nodes[nodes != MISSING]] == -nodes[nodes != MISSING]).all()
    assert (
        stable_argsort(*query_paths[::-1].T) == np.arange(len(query_paths))[::-1]
    ).all()


@hypothesis_settings
@given(*[st.lists(st.sampled_from("ab"), max_size=14)] * 2)
def test_shingle_similarity_matches_weighted_jaccard(left, right):
    sets = [
        WeightedSets.of_shingles(["x y", " ".join(words).upper()], 3)
        for words in (left, right)
    ]
    expected = weighted_jaccard(count_shingles(left, 3), count_shingles(right, 3))
    assert sets[0].similarities(sets[1]).tolist() == [1, expected]
    assert (
        weighted_jaccard(*(Counter(shingles.units()[1:]) for shingles in sets))
        == expected
    )


@pytest.mark.parametrize("size", [1, 30, 5_000])
def test_signature_match_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    elements = rng.integers(0, 2**64, size, np.uint64)
    weights = rng.exponential(6, (2, size))
    signatures = WeightedSets(
        np.tile(elements, 2), weights.ravel(), integers([size, size])
    ).signatures(4_000)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.isfinite(signatures).all()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.03
    )


def test_signature_is_independent_of_other_texts_in_batch():
    single, batched = (
        WeightedSets.of_shingles(batch, 2).signatures(40)
        for batch in (["a b c"], ["", "z", "a b c"])
    )
    assert (band_keys(single, 8)[0] == band_keys(batched, 8)[2]).all() and np.isinf(
        batched[0]
    ).all()
