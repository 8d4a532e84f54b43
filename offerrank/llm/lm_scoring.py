"""Score texts with an unpruned trigram model stored as sharded Elias-Fano tries.

The model grows with the corpus, so it is never broadcast: trigrams are shuffled to a shard keyed by their
last two words (Brants et al., "Large Language Models in Machine Translation", 2007), and only per-document
sums are returned. Trie paths are ordered (previous word, current word, second previous word), so a
trigram lookup passes through its backoff bigram.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from offerrank.llm import varints
from offerrank.llm.arrays import (
    slice_by_size,
    find_equal_runs,
    mix,
    run_offsets,
    run_sums,
    stable_argsort,
)
from offerrank.llm.ngram_trie import (
    MISSING,
    TrieLevel,
    open_trie,
    build_prefix_tree,
    write_trie,
)
from offerrank.llm.rows import get_texts_by_id
from offerrank.llm.runtime import Batches, map_batches, stores_result, tidy_scratch
from offerrank.llm.smoothing import PairTerms, base_log_probabilities
from offerrank.llm.vocabulary import BOUNDARY_ID, WordCounts, encode, learn_vocabulary
from offerrank.llm.words import TEXT_CHUNK_BYTES, byte_lengths
from offerrank.sources.files import HadoopFileSystem

_SEARCH_BATCH_BYTES = 2_000_000


@dataclass(frozen=True)
class TrigramSettings:
    """Quantisation and memory settings for a trigram model.

    Log10 terms are rounded to multiples of 1 / `steps_per_decade`. `tokens_per_shard` and
    `broadcast_words` limit memory use and do not affect results.
    """

    steps_per_decade: int = 32
    tokens_per_shard: int = 1_500_000
    broadcast_words: int = 1 << 20


@dataclass(frozen=True, eq=False)
class TrigramModel:
    """A trigram model stored in `folder` as a vocabulary table, one trie per shard and a metadata file."""

    folder: str
    shards: int
    corpus: WordCounts
    settings: TrigramSettings

    @classmethod
    def train(
        cls, docs: DataFrame, folder: str, settings: TrigramSettings | None = None
    ) -> "TrigramModel":
        """Train on all `docs` (`doc_id`, `text`) and save the model to a new `folder` shared by the executors.

        Texts and ids are handled as in `score`. A model trained on no documents scores every text as 0.
        """
        texts = get_texts_by_id(docs)
        with tidy_scratch(docs.sparkSession):
            model = _init_model_with_vocabulary(texts, folder, settings)
            _write_shards(_encode_documents(texts, model), model)
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TrigramModel":
        """Load a model saved by `train`."""
        metadata = json.loads(
            HadoopFileSystem(spark).first_line(f"{folder}/model.json")
        )
        corpus = WordCounts.of(_read_vocabulary(spark, folder), metadata["texts"])
        return cls(
            folder, metadata["shards"], corpus, TrigramSettings(**metadata["settings"])
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per `doc_id` with the log10 probability of its whole `text` as `score`.

        Also returns `n_tokens` (including the end token), `n_known` (tokens seen in training) and
        `base_score` (from a plain unigram model). A null text is treated as empty, so only its end token
        is scored. Rows with a null id are dropped, and the rest are deduplicated by id.
        """
        return _score_texts(get_texts_by_id(docs), self)

    def trie_path(self, shard: int) -> str:
        return f"{self.folder}/tries/{shard:07d}.trie"

    def quantised(self, log_probabilities: np.ndarray) -> np.ndarray:
        return np.rint(log_probabilities * self.settings.steps_per_decade).astype(
            np.int64
        )


@stores_result
def train_and_score(
    docs: DataFrame,
    is_training: Column,
    folder: str,
    settings: TrigramSettings | None = None,
) -> DataFrame:
    """Train a `TrigramModel` on the documents whose `doc_id` satisfies `is_training`, then score all documents.

    The texts are encoded only once. The result also includes the training token count as `train_tokens`.
    """
    texts = get_texts_by_id(docs)
    model = _init_model_with_vocabulary(texts.where(is_training), folder, settings)
    encoded = _encode_documents(texts, model)
    _write_shards(encoded.where(is_training), model)
    return _score_encoded_texts(encoded, model).withColumn(
        "train_tokens", lit(model.corpus.tokens).cast("bigint")
    )


@stores_result
def _score_texts(texts: DataFrame, model: TrigramModel) -> DataFrame:
    return _score_encoded_texts(_encode_documents(texts, model), model)


def _init_model_with_vocabulary(
    texts: DataFrame, folder: str, settings: TrigramSettings | None
) -> TrigramModel:
    """Learn and save the vocabulary, and return a model that has no tries yet."""
    settings = settings or TrigramSettings()
    with tidy_scratch(texts.sparkSession):
        learn_vocabulary(texts).write.parquet(f"{folder}/vocabulary")
    corpus = WordCounts.of(_read_vocabulary(texts.sparkSession, folder), texts.count())
    return TrigramModel(
        folder,
        max(1, math.ceil(corpus.tokens / settings.tokens_per_shard)),
        corpus,
        settings,
    )


def _read_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("word bigint, n bigint, id bigint").parquet(
        f"{folder}/vocabulary"
    )


@stores_result
def _encode_documents(texts: DataFrame, model: TrigramModel) -> DataFrame:
    """Encode texts as word ids. Adjacent rows get consecutive `doc_no` values, kept stable by materializing."""
    vocabulary = _read_vocabulary(texts.sparkSession, model.folder)
    encoded = encode(
        texts, vocabulary, model.corpus.unknown_id, model.settings.broadcast_words
    )
    return encoded.withColumn("doc_no", monotonically_increasing_id())


def _write_shards(encoded: DataFrame, model: TrigramModel) -> None:
    """Build each trie in its own task. Metadata is written last, so an incomplete model cannot be loaded."""
    spark = encoded.sparkSession
    trigram_counts = map_batches(
        encoded, partial(_count_trigrams, model.shards), "shard bigint, packet binary"
    )
    # Add an empty packet per shard so that every shard gets a file.
    packets = trigram_counts.union(spark.range(model.shards).select("id", lit(b"")))
    by_shard = packets.repartitionById(model.shards, col("shard").cast("int"))
    shard_stats = map_batches(by_shard, partial(_write_shard, model), "trigrams bigint")
    metadata = {
        "shards": model.shards,
        "texts": int(model.corpus.counts[BOUNDARY_ID]),
        "trigrams": shard_stats.agg(F.sum("trigrams")).first()[0],
        "settings": asdict(model.settings),
    }
    HadoopFileSystem(spark).publish(f"{model.folder}/model.json", json.dumps(metadata))


def _score_encoded_texts(encoded: DataFrame, model: TrigramModel) -> DataFrame:
    """Shuffle trigrams to their shards for lookup, then sum the partial scores per document.

    With many shards, nearly every token needs its own (document, shard) entry. Entries are therefore packed
    into about five bytes per round trip, and partial sums are shuffled back to their `origin` (the source
    chunk of texts) before being expanded into rows.
    """
    request_schema = "shard bigint, origin bigint, paths binary, visits binary"
    requests = map_batches(
        encoded.drop("doc_id"),
        partial(_build_shard_requests, model.shards),
        request_schema,
    )
    # Any task can open any trie, so requests for a hot bigram are split across tasks.
    responses = map_batches(
        _rebalance_and_sort(requests, "shard"),
        partial(_score_shard_requests, model),
        "origin bigint, sums binary",
    )
    sums = map_batches(
        _rebalance_and_sort(responses, "origin"),
        _sum_shard_responses,
        "doc_no bigint, steps bigint",
    )
    scores = sums.groupBy("doc_no").agg(
        (F.sum("steps") / model.settings.steps_per_decade).alias("score")
    )
    base_schema = "doc_no bigint, doc_id bigint, n_tokens bigint, n_known bigint, base_score double"
    return (
        map_batches(encoded, partial(_compute_base_scores, model.corpus), base_schema)
        .join(scores, "doc_no")
        .drop("doc_no")
    )


def _rebalance_and_sort(packets: DataFrame, key: str) -> DataFrame:
    return packets.hint("rebalance", key).sortWithinPartitions(key)


def _decode_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Decode texts in size-limited chunks, yielding (rows, tokens, token count per row)."""
    for batch in batches:
        for chunk in slice_by_size(byte_lengths(batch["ids"]), TEXT_CHUNK_BYTES):
            yield batch[chunk], *varints.unpack(batch["ids"][chunk])


def _build_trigram_paths(
    tokens: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's shard id and a (3, n) array of trie paths. `tokens` must end with a boundary."""
    previous = np.roll(tokens, 1)
    second_previous = np.where(previous == BOUNDARY_ID, BOUNDARY_ID, np.roll(tokens, 2))
    return _hash_partition(previous << 32 | tokens, shards), np.stack(
        [previous, tokens, second_previous]
    )


def _hash_partition(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    return (mix(keys.view(np.uint64)) % np.uint64(n_partitions)).view(np.int64)


def _sum_counts_by_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the sorted distinct columns of `keys`, with their summed `counts` appended as a final row."""
    order = stable_argsort(*keys)
    starts, run_lengths = find_equal_runs(*(row[order] for row in keys))
    return np.vstack(
        [keys.take(order[starts], axis=1), run_sums(counts[order], run_lengths)]
    )


def _count_trigrams(shards: int, batches: Batches) -> Batches:
    for _, tokens, _ in _decode_batches(batches):
        counts = _sum_counts_by_key(
            np.vstack(_build_trigram_paths(tokens, shards)), np.ones_like(tokens)
        )
        starts, lengths = find_equal_runs(counts[0])
        yield pa.record_batch(
            {
                "shard": counts[0, starts],
                "packet": varints.pack(counts[1:].T.ravel(), 4 * lengths),
            }
        )


def _write_shard(model: TrigramModel, batches: Batches) -> Batches:
    """Write one shard's trie. Counts are merged incrementally, so memory scales with its distinct trigrams."""

    def merge_counts(parts: list[np.ndarray]) -> np.ndarray:
        combined = np.hstack(parts)
        parts.clear()
        return _sum_counts_by_key(combined[:3], combined[3])

    first_batch, parts = next(batches), [np.zeros((4, 0), np.int64)]
    for batch in chain([first_batch], batches):
        for chunk in slice_by_size(byte_lengths(batch["packet"]), TEXT_CHUNK_BYTES):
            parts.append(
                varints.unpack(batch["packet"][chunk])[0].reshape(-1, 4).T.copy()
            )
            if sum(part.shape[1] for part in parts[1:]) > max(
                model.settings.tokens_per_shard, parts[0].shape[1]
            ):
                parts = [merge_counts(parts)]
    *paths, counts = merge_counts(parts)

    (contexts, bigrams, trigrams), _ = build_prefix_tree(paths)
    bigram_counts = np.bincount(trigrams.parents, counts)
    terms = PairTerms.of(
        model.corpus, contexts.words[bigrams.parents], bigrams.words, bigram_counts
    )
    values = [
        np.zeros(len(contexts.words)),
        terms.without_trigram(),
        terms.with_trigram(*trigrams, counts),
    ]
    path = model.trie_path(first_batch["shard"][0].as_py())
    write_trie(path, [contexts, bigrams, trigrams], list(map(model.quantised, values)))
    yield pa.record_batch({"trigrams": [len(counts)]})


def _build_shard_requests(shards: int, batches: Batches) -> Batches:
    """Yield the `paths` to look up per shard. `visits` maps them to documents as (`doc_no` delta, path count)."""
    for rows, tokens, lengths in _decode_batches(batches):
        doc_nos, (shard_ids, paths) = rows["doc_no"].to_numpy(), _build_trigram_paths(
            tokens, shards
        )
        order = stable_argsort(shard_ids)
        shard_ids = shard_ids[order]
        doc_offsets = np.repeat(doc_nos - doc_nos[0], lengths)[order]
        (shard_starts, paths_per_shard), (doc_starts, paths_per_doc) = find_equal_runs(
            shard_ids
        ), find_equal_runs(shard_ids, doc_offsets)
        doc_deltas, (first_doc_indices, docs_per_shard) = np.diff(
            doc_offsets[doc_starts], prepend=0
        ), find_equal_runs(shard_ids[doc_starts])
        doc_deltas[first_doc_indices] = doc_offsets[shard_starts]
        columns = {
            "shard": shard_ids[shard_starts],
            "origin": np.full(len(shard_starts), doc_nos[0]),
            "paths": varints.pack(paths.T[order].ravel(), 3 * paths_per_shard),
            "visits": varints.pack_pairs(doc_deltas, paths_per_doc, docs_per_shard),
        }
        yield pa.record_batch(columns)


def _score_shard_requests(model: TrigramModel, batches: Batches) -> Batches:
    """Yield each request's `visits` with every path count replaced by the sum of those paths' quantised terms."""
    for batch in batches:
        for start, length in zip(*find_equal_runs(batch["shard"].to_numpy())):
            trie = open_trie(model.trie_path(batch["shard"][start].as_py()))
            requests = batch.slice(start, length)
            for chunk in slice_by_size(
                byte_lengths(requests["paths"]), _SEARCH_BATCH_BYTES
            ):
                terms = _lookup_terms(
                    model,
                    trie,
                    varints.unpack(requests["paths"][chunk])[0].reshape(-1, 3).T.copy(),
                )
                doc_deltas, paths_per_doc, docs_per_request = varints.unpack_pairs(
                    requests["visits"][chunk]
                )
                sums = varints.pack_pairs(
                    doc_deltas, run_sums(terms, paths_per_doc), docs_per_request
                )
                yield pa.record_batch(
                    {"origin": requests["origin"][chunk], "sums": sums}
                )


def _sum_shard_responses(batches: Batches) -> Batches:
    """Pre-aggregate responses by `doc_no`. Adjacent responses share an origin, so few rows remain."""
    for batch in batches:
        for chunk in slice_by_size(byte_lengths(batch["sums"]), TEXT_CHUNK_BYTES):
            doc_deltas, steps, docs_per_response = varints.unpack_pairs(
                batch["sums"][chunk]
            )
            cumulative_deltas = run_offsets(doc_deltas)
            offsets = (
                batch["origin"][chunk].to_numpy()
                - cumulative_deltas[run_offsets(docs_per_response)[:-1]]
            )
            partial_sums = pa.table(
                {
                    "doc_no": cumulative_deltas[1:]
                    + np.repeat(offsets, docs_per_response),
                    "steps": steps,
                }
            )
            sums = partial_sums.group_by("doc_no", use_threads=False).aggregate(
                [("steps", "sum")]
            )
            yield from pa.table(
                {"doc_no": sums["doc_no"], "steps": sums["steps_sum"]}
            ).to_batches()


def _lookup_terms(
    model: TrigramModel, trie: list[TrieLevel], paths: np.ndarray
) -> np.ndarray:
    """Return the quantised term of each path's deepest stored node. Shared prefixes are looked up once."""
    order = stable_argsort(*paths)
    (contexts, bigrams, trigrams), path_counts = build_prefix_tree(
        paths.take(order, axis=1)
    )
    context_nodes = trie[0].children(np.zeros(1, np.int64), contexts)
    bigram_nodes = trie[1].children(context_nodes, bigrams)
    trigram_nodes = trie[2].children(bigram_nodes, trigrams)

    terms = np.empty(len(bigram_nodes), np.int64)
    is_stored = bigram_nodes != MISSING
    unseen = PairTerms.of(
        model.corpus,
        contexts.words[bigrams.parents[~is_stored]],
        bigrams.words[~is_stored],
        0,
    )
    terms[is_stored], terms[~is_stored] = trie[1].values[
        bigram_nodes[is_stored]
    ], model.quantised(unseen.without_trigram())
    terms = terms[trigrams.parents]
    is_stored = trigram_nodes != MISSING
    terms[is_stored] = trie[2].values[trigram_nodes[is_stored]]

    terms_in_input_order = np.empty(len(order), np.int64)
    terms_in_input_order[order] = np.repeat(terms, path_counts)
    return terms_in_input_order


def _compute_base_scores(corpus: WordCounts, batches: Batches) -> Batches:
    for rows, tokens, lengths in _decode_batches(batches):
        counts = corpus.of_ids(tokens)
        columns = {
            "doc_no": rows["doc_no"],
            "doc_id": rows["doc_id"],
            "n_tokens": lengths,
            "n_known": run_sums((counts > 0).astype(np.int64), lengths),
            "base_score": run_sums(base_log_probabilities(counts, corpus), lengths),
        }
        yield pa.record_batch(columns)
