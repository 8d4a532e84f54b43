"""A trie of word ids whose levels are Elias-Fano sequences in one memory-mapped file.

Based on Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (2017). Each level
has three sequences. Monotone pointers map each parent node to its range of children. Keys hold the
children's word ids, with each range offset by the preceding key so that they are also monotone.
Values are small integers, one per node.
"""

from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np

from offerrank.llm.arrays import find_equal_runs, run_offsets, run_indices
from offerrank.llm.elias_fano import EliasFano, PackedInts
from offerrank.llm.runtime import create_file, map_file

MISSING = -1


class Nodes(NamedTuple):
    """One uncompressed level of a prefix tree: each node's parent index and word id."""

    parents: np.ndarray
    words: np.ndarray


def build_prefix_tree(columns: Sequence[np.ndarray]) -> tuple[list[Nodes], np.ndarray]:
    """Build a prefix tree from sorted paths in columnar form. Return its levels and the path count per leaf."""
    levels = []
    nodes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        starts, run_lengths = find_equal_runs(nodes, column)
        levels.append(Nodes(nodes[starts], column[starts]))
        nodes = run_indices(run_lengths)
    return levels, run_lengths


def write_trie(
    path: str, levels: Sequence[Nodes], values: Sequence[np.ndarray]
) -> None:
    """Write a prefix tree to `path` with one integer value per node."""
    sections, n_parents = [], 1
    for (parents, words), level_values in zip(levels, values, strict=True):
        deltas = np.diff(words, prepend=0)
        first_children = find_equal_runs(parents)[0]
        deltas[first_children] = words[first_children] + 1
        pointers = run_offsets(np.bincount(parents, minlength=n_parents))
        sections += [
            EliasFano.encode(pointers),
            EliasFano.encode(run_offsets(deltas)),
            PackedInts.encode(level_values),
        ]
        n_parents = len(words)
    with create_file(path) as file:
        for section in (
            np.array([len(sections), *map(len, sections)], np.uint64),
            *sections,
        ):
            file.write(section.tobytes())


class TrieLevel(NamedTuple):
    pointers: EliasFano
    keys: EliasFano
    values: PackedInts

    def children(self, parents: np.ndarray, queries: Nodes) -> np.ndarray:
        """Return each query node's stored index, or `MISSING`. `parents` is this result for the level above."""
        found_parents = np.flatnonzero(parents != MISSING)
        base_keys, ends = np.zeros((2, len(parents)), np.int64)
        base_keys[found_parents], ends[found_parents] = (
            self.keys[self.pointers[parents[found_parents]]],
            self.pointers[parents[found_parents] + 1],
        )

        query_indices = np.flatnonzero(parents[queries.parents] != MISSING)
        parent_indices = queries.parents[query_indices]
        positions, is_match = self.keys.successors(
            base_keys[parent_indices] + queries.words[query_indices] + 1
        )
        nodes = np.full(len(queries.words), MISSING)
        nodes[query_indices] = np.where(
            is_match & (positions <= ends[parent_indices]), positions - 1, MISSING
        )
        return nodes


def open_trie(path: str) -> list[TrieLevel]:
    """Memory-map a stored trie and return its levels. Nothing is decoded up front; lookups read pages on demand."""
    data = np.frombuffer(map_file(path), np.uint64)
    header_length = 1 + int(data[0])
    sections = np.split(
        data[header_length:], np.cumsum(data[1 : header_length - 1].view(np.int64))
    )
    return [
        TrieLevel(EliasFano(pointers), EliasFano(keys), PackedInts(values))
        for pointers, keys, values in batched(sections, 3)
    ]
