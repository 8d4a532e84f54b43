"""Runtime utilities for corpus operators: code distribution, shared storage I/O and scratch cleanup."""

import ctypes
import io
import os
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from pathlib import Path
from threading import Lock
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from offerrank.llm.words import iter_text_chunks
from offerrank.sources.files import HadoopFileSystem
from offerrank.sources.storage import (
    new_unscoped_dir,
    new_scratch_dir,
    scratch_scope,
    store,
)

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parents[1]
_LOW_RESOURCE_SETTINGS = {
    # Every step is materialized, so its shuffle files can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: the JVM and the Python worker hold each one in memory at the same time.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_shipped_to: set[str] = set()
_shipping_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so executors can import it even if it is only installed on the driver."""
    sc = spark.sparkContext
    with _shipping_lock:
        # If the package is not a directory, it was imported from an archive that Spark has already distributed.
        if sc.applicationId in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_unscoped_dir(spark, 'code')}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
        HadoopFileSystem(spark).publish(path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_to.add(sc.applicationId)


def release_memory() -> None:
    """Return freed memory to the OS. Python workers are reused and would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping this package first and releasing memory after each partition."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def score_texts[Model](
    text_col: Column | str,
    model: Model,
    score_fn: Callable[[Model, list[str]], pa.Array],
    return_type: str,
) -> Column:
    """Score texts in chunks and return a `return_type` column. `model` is broadcast, so its size must be bounded."""
    spark = SparkSession.active()
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf(return_type)
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            score_fn(broadcast_model.value, texts)
            for batch in batches
            for _, texts in iter_text_chunks(batch)
        )
        release_memory()

    return score_udf(text_col)


@contextmanager
def tidy_scratch(spark: SparkSession) -> Iterator[None]:
    """Open a `scratch_scope` with `_LOW_RESOURCE_SETTINGS` applied, restoring the previous config on exit."""
    previous_conf = {key: spark.conf.get(key) for key in _LOW_RESOURCE_SETTINGS}
    try:
        for key, value in _LOW_RESOURCE_SETTINGS.items():
            spark.conf.set(key, value)
        with scratch_scope(spark):
            yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.set(key, value)


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to run eagerly, write its result to shared storage and delete its intermediate data."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_dir(df.sparkSession)
        with tidy_scratch(df.sparkSession):
            return store(operator(df, *args, **kwargs), path)

    return wrapper


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(
            path.removeprefix("file://").removeprefix("file:")
        )
    return fs.FileSystem.from_uri(path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file on shared storage for random-access reads."""
    filesystem, fs_path = _locate(path)
    return filesystem.open_input_file(fs_path)


def map_file(path: str) -> pa.Buffer:
    """Return a file's contents, memory-mapped on a mounted file system and read into memory otherwise."""
    filesystem, fs_path = _locate(path)
    with (
        pa.memory_map(fs_path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else open_file(path)
    ) as file:
        return file.read_buffer()


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename on success, so failed or retried tasks leave no partial file at `path`."""
    filesystem, fs_path = _locate(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    filesystem.move(temp_path, fs_path)


def save_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Save a model's named arrays as one compressed `.npz` file. The model must fit in memory."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    with create_file(path) as file:
        file.write(buffer.getvalue())


def load_arrays(path: str) -> dict[str, np.ndarray]:
    """Load arrays written by `save_arrays`. Pickle is disabled, so loading a model cannot execute code."""
    with (
        open_file(path) as file,
        np.load(io.BytesIO(file.read()), allow_pickle=False) as arrays,
    ):
        return dict(arrays)
