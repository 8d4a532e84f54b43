"""Storage locations and helpers for job outputs and intermediate tables."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerrank.concurrency import parallel_map
from offerrank.sources.files import HadoopFileSystem

SHARED_DIR_SETTING = "spark.checkpoint.dir"
OUTPUT_DIR_SETTING = "spark.offerrank.outputDir"
# The codec for large tables that are mostly ids, which Parquet's default codec compresses poorly.
COMPACT_CODEC = "zstd"
_SCOPE_PROPERTY = "offerrank.scratchScope"
_verified_shared_dirs: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and make it MLlib's checkpoint directory if none is set.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None)
    on_cluster = not sc.master.startswith("local")
    if sc.getCheckpointDir() is None:
        if not configured_dir and on_cluster:
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="offerrank-"))
    shared_dir = (configured_dir or sc.getCheckpointDir()).rstrip("/")
    if on_cluster and shared_dir not in _verified_shared_dirs:
        _validate_shared_dir(spark, shared_dir)
        _verified_shared_dirs.add(shared_dir)
    return shared_dir


def _validate_shared_dir(spark: SparkSession, shared_dir: str) -> None:
    """Verify that a local path is a shared mount by writing from the executors and listing the files on the driver."""
    fs = HadoopFileSystem(spark)
    num_tasks = spark.sparkContext.defaultParallelism
    if fs.is_local(shared_dir):
        with fs.temporary_folder(shared_dir) as probe_dir:
            spark.range(num_tasks, numPartitions=num_tasks).write.parquet(
                f"{probe_dir}/rows"
            )
            if len(fs.data_files(f"{probe_dir}/rows")) < num_tasks:
                raise RuntimeError(
                    f"{SHARED_DIR_SETTING} names {shared_dir}, which each machine has for itself"
                )


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the root for all intermediate tables, kept separate from outputs so a retention policy can expire them."""
    return f"{get_shared_dir(spark)}/offerrank-scratch"


def _get_application_dir(spark: SparkSession) -> str:
    return f"{_get_scratch_root(spark)}/{spark.sparkContext.applicationId}"


def get_progress_dir(spark: SparkSession, name: str) -> str:
    """Return a named scratch directory for resumable work. The path is stable across Spark applications."""
    return f"{_get_scratch_root(spark)}/progress/{name}"


def new_unscoped_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that outlives any `scratch_scope`."""
    return f"{_get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table, inside the current `scratch_scope` if there is one."""
    scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    return (
        f"{scope_dir}/{uuid.uuid4().hex}"
        if scope_dir
        else new_unscoped_dir(spark, "scratch")
    )


def resolve_output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the default output directory."""
    if output_dir:
        return output_dir
    base_dir = (
        spark.conf.get(OUTPUT_DIR_SETTING, None)
        or f"{get_shared_dir(spark)}/offerrank-outputs"
    )
    return f"{base_dir}/{uuid.uuid4().hex}"


def store(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    rows.write.options(partitionOverwriteMode="static").parquet(
        path, "overwrite", list(partition_by), codec
    )
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*map(quoted, rows.columns)) if partition_by else stored_df


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Compute `rows` once, write the result to shared scratch storage and read it back.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    return store(rows, new_scratch_dir(rows.sparkSession), codec=codec)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write everything materialized in the block to a temporary directory that is deleted on exit.

    Use this for work that writes its own outputs; a DataFrame built inside cannot be used afterwards.
    """
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with HadoopFileSystem(spark).temporary_folder(
        _get_application_dir(spark)
    ) as scope_dir:
        sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)


def leaves_no_scratch[Result](job: Callable[..., Result]) -> Callable[..., Result]:
    """Wrap a job in a `scratch_scope`. It must take the session first, and its result must not depend on scratch data."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> Result:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames in parallel."""
    return parallel_map(dfs[0].sparkSession, materialize, dfs)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the input of an iterative algorithm. Unlike `materialize`, this preserves partitioning and row order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for repeated reads within the block and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model weights, that can be read without a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).coalesce(1)


def quoted(name: str) -> str:
    """Escape a column name with backticks, for names derived from data."""
    return "`" + name.replace("`", "``") + "`"
