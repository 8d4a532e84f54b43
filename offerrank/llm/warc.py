"""Web archives: write pages as WARC, make whole-file gzip archives splittable, and read records by index.

An archive compressed as a single gzip stream can only be read sequentially. `normalise_archives`
decompresses it once and rewrites each record as a separate gzip member, with a sidecar offset index.
This gives every task random access to any record.
"""

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from offerrank.llm.rows import broadcast_or_shuffle_join
from offerrank.llm.runtime import (
    Batches,
    create_file,
    map_batches,
    open_file,
    stores_result,
)
from offerrank.llm.warc_records import (
    CorruptArchiveError,
    build_page_record,
    parse_records,
)
from offerrank.sources.files import HadoopFileSystem
from offerrank.sources.storage import materialize, create_small_dataframe

INDEX_SUFFIX = ".idx"
_INDEX_SCHEMA = (
    "file string, offset bigint, length bigint, record_type string, url string"
)
_GZIP_FORMAT = zlib.MAX_WBITS + 16
_MAX_TASKS = 100_000
_BATCH_BYTES = 8_000_000
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.string(),
        "payload": pa.binary(),
    }
)
_HEADER_FIELDS = (
    "warc-record-id",
    "warc-type",
    "warc-target-uri",
    "warc-date",
    "warc-refers-to",
    "page-id",
)


@stores_result
def write_archives(
    pages: DataFrame,
    folder: str,
    captured: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 256_000_000,
) -> DataFrame:
    """Write one record per page (`page_id`, `url`, `html`) to gzip archives of about `archive_bytes` uncompressed.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id becomes the response
    record and the others become revisit records. A null `html` gives an empty payload, and a null `url` becomes
    about:blank. Pages with a null id are always responses, and duplicate input rows are each written. Returns
    each archive's `path`. Use these paths instead of listing `folder`, since failed tasks may leave orphaned files.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(col("page_id").cast("bigint"), "url", payload.alias("payload"))
    hashed = pages.withColumn("digest", unhex(sha2("payload", 256)))
    candidates = materialize(
        hashed.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    groups = candidates.groupBy("digest").agg(
        F.min("page_id").alias("original_id"), F.max("page_id").alias("last_id")
    )
    duplicate_groups = materialize(
        groups.where("original_id < last_id").drop("last_id")
    )
    revisits = materialize(
        broadcast_or_shuffle_join(candidates, duplicate_groups, "digest")
        .where("page_id > original_id")
        .distinct()
    )

    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = broadcast_or_shuffle_join(
        hashed, revisits, ["page_id", "digest"], "left"
    ).select(*pages.columns, "original_id")
    return map_batches(
        records, partial(_write, folder, date, archive_bytes), "path string"
    )


@stores_result
def normalise_archives(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite each gzipped archive (`path`) into `folder` with one gzip member per record and a sidecar index.

    Record bytes and order are preserved. Returns each `source` with its new `path` and `n_records`.
    For a corrupt archive, records before the corruption are kept and `error` describes the failure. Null paths
    are skipped and paths are deduplicated. Writes are idempotent: a retried task rewrites the same files.
    """
    sources = materialize(archives.select("path").dropna().distinct())
    repartitioned = sources.repartition(min(max(1, sources.count()), _MAX_TASKS))
    schema = "source string, path string, n_records bigint, error string"
    return map_batches(
        repartitioned, partial(_normalise_archive_batches, folder, level), schema
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `path`, `offset`, `length`, `record_type` and `url` from the sidecar indexes in `folder`."""
    if HadoopFileSystem(spark).exists(folder):
        entries = spark.read.json(
            folder, _INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
        )
    else:
        entries = create_small_dataframe(spark, [], _INDEX_SCHEMA)
    return entries.select(
        concat(lit(f"{folder}/"), "file").alias("path"), *entries.columns[1:]
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Read only the records listed in `index_df`. Filter the index first to avoid unnecessary reads.

    Returns `record_id`, `record_type`, `url`, `date`, `refers_to` (the referenced record), `page_id` (for
    records written by this library) and `payload`. Revisit records do not store their payload.
    """
    records = map_batches(
        index_df.select("path", "offset", "length"),
        _fetch_records,
        from_arrow_schema(_RECORD_SCHEMA).toDDL(),
    )
    return records.withColumn("page_id", col("page_id").try_cast("bigint"))


def summarise_payloads(records: DataFrame) -> DataFrame:
    """Return the `payload_bytes` and SHA-256 `payload_digest` of the full payload for each response and revisit.

    Revisits take both from the response they reference, and `refers_to` is set to its page id.
    All three are null if that response is missing.
    """
    payload_stats = materialize(
        records.where("record_type IN ('response', 'revisit')").select(
            "page_id",
            "record_type",
            expr("if(record_type = 'revisit', refers_to, record_id)").alias("holder"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
        )
    )
    responses, revisits = (
        payload_stats.where(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals = responses.selectExpr(
        "holder", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    originals = materialize(
        originals.join(
            revisits.select("holder").distinct(), "holder", "left_semi"
        ).distinct()
    )
    resolved = broadcast_or_shuffle_join(
        revisits.select("page_id", "record_type", "holder"), originals, "holder", "left"
    )
    combined = resolved.unionByName(responses, allowMissingColumns=True)
    return combined.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield rows as Python tuples, converting small slices to avoid holding a whole batch in memory twice."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def _write(folder: str, date: str, archive_bytes: int, batches: Batches) -> Batches:
    records = (build_page_record(*page, date) for page in _iter_rows(batches))
    for first_record in records:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        bytes_written = 0
        compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_FORMAT)
        with create_file(path) as file:
            for record in chain([first_record], records):
                file.write(compressor.compress(record))
                bytes_written += len(record)
                if bytes_written >= archive_bytes:
                    break
            file.write(compressor.flush())
        yield pa.record_batch({"path": [path]})


def _normalise_archive_batches(folder: str, level: int, batches: Batches) -> Batches:
    for (source,) in _iter_rows(batches):
        # Prefix a hash of the source path, since archives from different folders may share a file name.
        filename = f"{hashlib.sha256(source.encode()).hexdigest()[:12]}-{source.rpartition('/')[2]}"
        path = f"{folder}/{filename}"
        offset = 0
        n_records = 0
        error = None
        with create_file(path + INDEX_SUFFIX) as index, create_file(
            path
        ) as archive, open_file(source) as source_file:
            try:
                for record in parse_records(
                    gzip.GzipFile(fileobj=source_file, mode="rb")
                ):
                    member = zlib.compress(record.as_bytes(), level, _GZIP_FORMAT)
                    location = {
                        "file": filename,
                        "offset": offset,
                        "length": len(member),
                    }
                    metadata = {
                        "record_type": record.fields.get("warc-type"),
                        "url": record.fields.get("warc-target-uri"),
                    }
                    archive.write(member)
                    index.write(f"{json.dumps(location | metadata)}\n".encode())
                    offset, n_records = offset + len(member), n_records + 1
            except (CorruptArchiveError, gzip.BadGzipFile, zlib.error, EOFError) as exc:
                error = str(exc)
        report = {
            "source": [source],
            "path": [path],
            "n_records": [n_records],
            "error": pa.array([error], pa.string()),
        }
        yield pa.record_batch(report)


def _fetch_records(batches: Batches) -> Batches:
    buffered_rows, buffered_bytes = [], 0
    for path, entries in groupby(_iter_rows(batches), itemgetter(0)):
        with open_file(path) as file:
            for _, offset, length in entries:
                content = zlib.decompress(file.read_at(length, offset), _GZIP_FORMAT)
                (record,) = parse_records(io.BytesIO(content))
                buffered_rows.append(
                    (*map(record.fields.get, _HEADER_FIELDS), record.payload)
                )
                buffered_bytes += len(content)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(
                        list(zip(*buffered_rows)), schema=_RECORD_SCHEMA
                    )
                    buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.record_batch(list(zip(*buffered_rows)), schema=_RECORD_SCHEMA)
