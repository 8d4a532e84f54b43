"""Compute document lengths in flat, unindexed token files where a separator id ends each document.

Files are split into blocks that are scanned in parallel. A prefix scan over one summary row per block
then gives each block the number of preceding documents and the start offset of its first document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit

from offerrank.llm.rows import broadcast_or_shuffle_join
from offerrank.llm.runtime import Batches, map_batches, open_file, stores_result
from offerrank.operators.numbering import running_sums
from offerrank.operators.skew import spread
from offerrank.sources.storage import materialize

_DOCUMENT_ENDS_SCHEMA = "path string, block bigint, place bigint, start bigint, stop bigint, terminated boolean"


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the `path` and `length` in bytes of each token file in `folder`, without reading its contents."""
    return spark.read.load(folder, "binaryFile", pathGlobFilter=pattern).select(
        "path", "length"
    )


@stores_result
def document_lengths(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Return one row per document in `files` (`path`, `length` in bytes), reading token ids as NumPy `dtype`.

    The output has `path`, the zero-based `doc_no` and `first_token` within that file, and `n_tokens`
    excluding the separator. Consecutive separators produce an empty document. Tokens after the last separator
    form a document with `terminated` set to false. Empty files and rows with nulls are skipped, paths are
    deduplicated, and a file truncated mid-token raises an error.
    """
    block_bytes = block_tokens * np.dtype(dtype).itemsize
    files = (
        files.where("path IS NOT NULL AND length > 0")
        .groupBy("path")
        .agg(F.max("length").alias("length"))
    )
    blocks = files.withColumn(
        "block", explode(expr(f"sequence(0L, (length - 1) DIV {block_bytes})"))
    )
    scan_blocks = partial(_scan, separator, np.dtype(dtype), block_tokens)
    doc_ends = materialize(
        map_batches(spread(blocks, "path", "block"), scan_blocks, _DOCUMENT_ENDS_SCHEMA)
    )

    start = coalesce("start", "carried_start", lit(0))
    return broadcast_or_shuffle_join(
        doc_ends, _compute_block_offsets(doc_ends), ["path", "block"]
    ).select(
        "path",
        (col("earlier") + col("place")).alias("doc_no"),
        start.alias("first_token"),
        (col("stop") - start).alias("n_tokens"),
        "terminated",
    )


def _compute_block_offsets(doc_ends: DataFrame) -> DataFrame:
    """For each block in `doc_ends`, return the preceding document count (`earlier`) and its first document's start."""
    block_stats = doc_ends.groupBy("path", "block").agg(
        count("*").alias("own"), F.max("stop").alias("last_stop")
    )
    running_totals = materialize(
        running_sums(materialize(block_stats), ["block"], ["path"], ended=col("own"))
    )
    next_doc_starts = running_totals.selectExpr(
        "path", "ended AS earlier", "last_stop + 1 AS carried_start"
    )
    preceding_counts = running_totals.selectExpr(
        "path", "block", "ended - own AS earlier"
    )
    return materialize(
        preceding_counts.join(next_doc_starts, ["path", "earlier"], "left")
    )


def _scan(
    separator: int, dtype: np.dtype, block_tokens: int, batches: Batches
) -> Batches:
    """Yield the documents ending in each block. The first has a null `start`, as it may begin in an earlier block."""
    block_bytes = block_tokens * dtype.itemsize
    for path, length, block in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        if length % dtype.itemsize:
            raise ValueError(f"{path} ends inside a token")
        remaining_bytes = length - block * block_bytes
        with open_file(path) as file:
            tokens = np.frombuffer(
                file.read_at(min(block_bytes, remaining_bytes), block * block_bytes),
                dtype,
            )
        stops = np.flatnonzero(tokens == separator)
        if remaining_bytes <= block_bytes and tokens[-1] != separator:
            stops = np.append(stops, len(tokens))
        doc_idx = np.arange(len(stops))
        offset = block * block_tokens
        columns = {
            "path": pa.repeat(path, len(stops)),
            "block": np.full(len(stops), block),
            "place": doc_idx,
            "start": pa.array(offset + np.roll(stops, 1) + 1, mask=doc_idx == 0),
            "stop": offset + stops,
            "terminated": stops < len(tokens),
        }
        yield pa.record_batch(columns)
