"""Find nearest neighbours by inner product using a block matrix join on int8 codes and float64 rescoring.

Queries and corpus are partitioned into blocks, and each pair of blocks is processed in one task. Tiled
int8 products give lower and upper bounds on every score. Only pairs whose upper bound reaches a query's
current k-th best score are rescored and pushed to its heap, so no true neighbour is missed.
"""

import heapq
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
)

from offerrank.llm.arrays import concat_ranges, find_equal_runs
from offerrank.llm.rows import deduplicate_by_key
from offerrank.llm.runtime import ship_package
from offerrank.operators.ranking import top_k
from offerrank.operators.skew import get_parallelism

_TILE_QUERIES = 256
_TILE_VECTORS = 2_048
_RESCORE_BATCH_VALUES = 1 << 20
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class BlockSizes:
    """Number of vector components per query and corpus block. Larger blocks shuffle less but need more memory."""

    query_values: int = 1 << 20
    corpus_values: int = 1 << 20


class _Quantised(NamedTuple):
    """Vectors approximated as `scales` times int8 `codes`, with their norms and quantisation error norms."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def tiles(cls, block: pa.Table, tile_size: int) -> list["_Quantised"]:
        return [
            cls._of(block.slice(start, tile_size))
            for start in range(0, len(block), tile_size)
        ]

    @classmethod
    def _of(cls, table: pa.Table) -> "_Quantised":
        vectors = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(table), -1)
        )
        scales = np.abs(vectors).max(axis=1) / 127
        scaled = vectors / scales[:, None]
        codes = np.rint(scaled).astype(np.int8)
        norms, errors = (
            np.linalg.norm(matrix, axis=1) * scales
            for matrix in (scaled, scaled - codes)
        )
        # Pad the error bound to cover float64 rounding.
        return cls(
            table["vec_id"].to_numpy(),
            vectors,
            codes,
            scales,
            norms,
            errors + 1e-9 * norms,
        )


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 20,
    block_sizes: BlockSizes | None = None,
) -> DataFrame:
    """Return each query's top `k` corpus rows by inner product: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and `embedding`. A query never matches its own id, and ties go to the smaller
    id. Only vectors of equal dimension are compared. Inputs are deduplicated by id. Rows with a null id are
    dropped, as are vectors that are null, all zero or contain a null or non-finite value.
    """
    block_sizes = block_sizes or BlockSizes()
    ship_package(corpus.sparkSession)
    queries, n_query_blocks = _assign_blocks(
        queries, block_sizes.query_values, "query_block"
    )
    corpus, n_corpus_blocks = _assign_blocks(
        corpus, block_sizes.corpus_values, "corpus_block"
    )
    group_keys = ["dimensions", "query_block", "corpus_block"]
    n_partitions = min(
        2 * n_query_blocks * n_corpus_blocks, 16 * get_parallelism(corpus.sparkSession)
    )

    def replicate_and_group(df: DataFrame, other_block_col: str, n_blocks: int):
        replicated = df.withColumn(
            other_block_col, explode(sequence(lit(0), lit(n_blocks - 1)))
        )
        return replicated.repartition(n_partitions, *group_keys).groupBy(*group_keys)

    def search(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        return _search_block_pair(query_block, corpus_block, k)

    block_pairs = replicate_and_group(queries, "corpus_block", n_corpus_blocks).cogroup(
        replicate_and_group(corpus, "query_block", n_query_blocks)
    )
    candidates = block_pairs.applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )
    return top_k(candidates, ["query_id"], [desc("score"), "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _assign_blocks(
    df: DataFrame, block_values: int, block_col: str
) -> tuple[DataFrame, int]:
    """Return the valid rows, with `dimensions` and a block id in `block_col`, and the number of blocks."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = (
        deduplicate_by_key(
            df.select(col("vec_id").cast("bigint"), "embedding"), "vec_id"
        )
        .where(is_finite & exists("embedding", lambda value: value != 0))
        .selectExpr(
            "vec_id AS vec_id",
            "embedding AS embedding",
            "size(embedding) AS dimensions",
        )
    )
    n_blocks = math.ceil(
        (valid_df.agg(F.sum("dimensions")).first()[0] or 1) / block_values
    )
    return (
        valid_df.withColumn(block_col, pmod(F.hash("vec_id"), lit(n_blocks))),
        n_blocks,
    )


def _search_block_pair(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    corpus_tiles = _Quantised.tiles(corpus, _TILE_VECTORS)
    results = []
    for query_tile in _Quantised.tiles(queries, _TILE_QUERIES):
        # Each min-heap holds (score, -id), so its root is the next entry to evict.
        heaps: list[list[tuple[float, int]]] = [[] for _ in query_tile.ids]
        for corpus_tile in corpus_tiles:
            thresholds = np.array(
                [heap[0][0] if len(heap) == k else -np.inf for heap in heaps]
            )
            for row, score, vec_id in _rescore_top_k(
                query_tile,
                corpus_tile,
                *_find_candidate_pairs(query_tile, corpus_tile, thresholds, k),
                k,
            ):
                (heapq.heappush if len(heaps[row]) < k else heapq.heappushpop)(
                    heaps[row], (score, -vec_id)
                )
        results += [
            (query_id, -neg_id, score)
            for query_id, heap in zip(query_tile.ids.tolist(), heaps)
            for score, neg_id in heap
        ]
    return (
        pa.table(list(map(list, zip(*results))), schema=_RESULT_SCHEMA)
        if results
        else _RESULT_SCHEMA.empty_table()
    )


def _find_candidate_pairs(
    query_tile: _Quantised, corpus_tile: _Quantised, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, corpus) indices of the pairs whose upper bound reaches the query's score threshold."""
    # Floating-point matrix products are faster than integer ones, and exact while the sums fit the mantissa.
    dtype = np.float32 if query_tile.codes.shape[1] * 127**2 < 2**24 else np.float64
    estimates = (
        query_tile.codes.astype(dtype) @ corpus_tile.codes.astype(dtype).T
    ) * corpus_tile.scales
    estimates *= query_tile.scales[:, None]
    # By Cauchy-Schwarz, |q.x - q'.x'| <= |q| |x - x'| + |q - q'| (|x| + |x - x'|).
    margins = np.column_stack([query_tile.norms, query_tile.errors]) @ np.vstack(
        [corpus_tile.errors, corpus_tile.norms + corpus_tile.errors]
    )
    is_not_self = query_tile.ids[:, None] != corpus_tile.ids
    if len(corpus_tile.ids) >= k and np.isinf(thresholds).any():
        lower_bounds = np.where(is_not_self, estimates - margins, -np.inf)
        thresholds = np.maximum(
            thresholds, np.partition(lower_bounds, -k, axis=1)[:, -k]
        )
    return np.nonzero(is_not_self & (estimates + margins >= thresholds[:, None]))


def _rescore_top_k(
    query_tile: _Quantised,
    corpus_tile: _Quantised,
    query_indices: np.ndarray,
    corpus_indices: np.ndarray,
    k: int,
) -> zip:
    """Rescore pairs from the original vectors and return each query's top `k` as (query index, score, id)."""
    scores = np.empty(len(query_indices))
    batch_size = max(1, _RESCORE_BATCH_VALUES // query_tile.vectors.shape[1])
    for start in range(0, len(query_indices), batch_size):
        chunk = slice(start, start + batch_size)
        # Sum strictly left to right so that equal vectors get equal scores regardless of position.
        scores[chunk] = np.cumsum(
            query_tile.vectors[query_indices[chunk]]
            * corpus_tile.vectors[corpus_indices[chunk]],
            axis=1,
        )[:, -1]
    ids = corpus_tile.ids[corpus_indices]
    order = np.lexsort((ids, -scores, query_indices))
    top_indices = order[concat_ranges(0, find_equal_runs(query_indices[order])[1]) < k]
    return zip(
        query_indices[top_indices].tolist(),
        scores[top_indices].tolist(),
        ids[top_indices].tolist(),
    )
