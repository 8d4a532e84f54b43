"""Build the full vocabulary table of a corpus and encode texts as sequences of word ids.

Words are split on ASCII whitespace, lower-cased (A to Z only) and identified by 64-bit hashes.
Ids start at 1 in descending frequency order, so frequent words take one byte and an id determines its count.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, posexplode

from offerrank.llm import varints
from offerrank.llm.arrays import to_list_array, slice_by_size, run_sums
from offerrank.llm.runtime import Batches, map_batches
from offerrank.llm.words import (
    TEXT_CHUNK_BYTES,
    TokenizedTexts,
    ascii_folded,
    byte_lengths,
    iter_text_chunks,
)
from offerrank.operators.numbering import number_rows
from offerrank.sources.storage import materialize

# End-of-text token, also used as the context before a text's first word.
BOUNDARY_ID = 0
# Ids must fit in the upper half of a signed 64-bit sort key.
_MAX_WORDS = 2**31 - 2
# Size of the dense lookup table holding the counts of the most frequent ids.
_MAX_COMMON_WORDS = 1 << 17


@dataclass(frozen=True, eq=False)
class WordCounts:
    """Run-length encoded word counts, indexed by id. A corpus of N tokens has fewer than sqrt(2N) + 2 runs.

    The last run holds the single id shared by all out-of-vocabulary words, with count 0.
    """

    first_ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame, n_texts: int) -> "WordCounts":
        runs = (
            vocabulary.groupBy("n")
            .agg(count("*").alias("words"))
            .toArrow()
            .sort_by([("n", "descending")])
        )
        first_ids = np.cumsum(
            np.concatenate([[BOUNDARY_ID, 1], runs["words"].to_numpy()])
        )
        if first_ids[-1] > _MAX_WORDS:
            raise ValueError(f"the corpus has more than {_MAX_WORDS} distinct words")
        return cls(first_ids, np.concatenate([[n_texts], runs["n"].to_numpy(), [0]]))

    @property
    def unknown_id(self) -> int:
        return int(self.first_ids[-1])

    @property
    def tokens(self) -> int:
        """Total number of tokens, including end-of-text tokens."""
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    @property
    def distinct(self) -> int:
        """Number of distinct tokens in the corpus, including the end-of-text token."""
        return self.unknown_id - int(self.counts[BOUNDARY_ID] == 0)

    def of_ids(self, ids: np.ndarray) -> np.ndarray:
        counts = self._listed.take(ids, mode="clip")
        rare_idx = np.flatnonzero(ids >= _MAX_COMMON_WORDS)
        counts[rare_idx] = self._searched(ids[rare_idx])
        return counts

    @cached_property
    def _listed(self) -> np.ndarray:
        return self._searched(np.arange(_MAX_COMMON_WORDS))

    def _searched(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1].astype(
            np.float64
        )


def learn_vocabulary(texts: DataFrame) -> DataFrame:
    """Return the hash (`word`), count (`n`) and `id` of each distinct word in the `text` column."""
    counts = map_batches(texts.select("text"), _count_words, "word bigint, n bigint")
    return number_rows(
        materialize(counts.groupBy("word").agg(F.sum("n").alias("n"))),
        [desc("n"), "word"],
        "id",
    )


def encode(
    texts: DataFrame, vocabulary: DataFrame, unknown_id: int, n_common_words: int
) -> DataFrame:
    """Return each `doc_id` with its varint-encoded word `ids`, terminated by `BOUNDARY_ID`.

    Only the `n_common_words` most frequent words are broadcast. The rest, none of which can be a hot
    key in the training corpus, are joined with the vocabulary and restored to their original positions.
    """
    common_vocab = (
        vocabulary.where(col("id") <= n_common_words)
        .select("id", "word")
        .toArrow()
        .sort_by("id")
    )
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        pd.Index(common_vocab["word"].to_numpy())
    )
    partially_encoded = materialize(
        map_batches(
            texts,
            partial(_encode_common_words, broadcast_vocab),
            "doc_id bigint, ids binary, rare array<bigint>",
        )
    )
    rare_ids = (
        partially_encoded.select("doc_id", posexplode("rare").alias("place", "word"))
        .join(vocabulary.where(col("id") > n_common_words), "word", "left")
        .groupBy("doc_id")
        .agg(
            expr(
                f"sort_array(collect_list((place, coalesce(id, {unknown_id}) AS id))).id AS rare"
            )
        )
    )
    with_rare_ids = partially_encoded.drop("rare").join(rare_ids, "doc_id", "left")
    return map_batches(with_rare_ids, _fill_rare_word_ids, "doc_id bigint, ids binary")


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        hashes = (
            TokenizedTexts(texts, ascii_folded()).hashes().view(np.int64)
            for _, texts in iter_text_chunks(batch["text"])
        )
        if chunk_counts := [
            pa.table(list(np.unique(chunk, return_counts=True)), ["word", "n"])
            for chunk in hashes
        ]:
            totals = (
                pa.concat_tables(chunk_counts)
                .group_by("word", use_threads=False)
                .aggregate([("n", "sum")])
            )
            yield from pa.table(
                {"word": totals["word"], "n": totals["n_sum"]}
            ).to_batches()


def _encode_common_words(common: Broadcast, batches: Batches) -> Batches:
    """Encode the words found in `common`. Other words get a placeholder id of 0, and their hashes go into `rare`."""
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            words = TokenizedTexts(texts, ascii_folded())
            hashes = words.hashes().view(np.int64)
            ids = common.value.get_indexer(hashes) + 1
            rare_hashes = to_list_array(
                hashes[ids == 0], run_sums((ids == 0).astype(np.int64), words.per_text)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "ids": varints.pack(ids, words.per_text),
                    "rare": rare_hashes,
                }
            )


def _fill_rare_word_ids(batches: Batches) -> Batches:
    for batch in batches:
        for rows in slice_by_size(byte_lengths(batch["ids"]), TEXT_CHUNK_BYTES):
            ids, lengths = varints.unpack(batch["ids"][rows])
            ids[ids == 0] = batch["rare"][rows].flatten().to_numpy()
            terminated_ids = np.insert(ids, np.cumsum(lengths), BOUNDARY_ID)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "ids": varints.pack(terminated_ids, lengths + 1),
                }
            )
