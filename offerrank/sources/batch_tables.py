"""Parquet tables with atomic, idempotent batch commits.

A table is partitioned, for example by key bucket or day. Each batch is written to its own directory
and becomes visible only once its commit file exists, so an interrupted write leaves the table unchanged,
and a redelivered batch is detected by its label. Concurrent writers are not supported.

Reads scan only the requested partitions. Compaction is tiered and per partition: `fan_in` runs (directories)
of one tier are merged into one run of the next, so write amplification is logarithmic. The latest
commit lists all live directories; the others may be expired by the storage retention policy.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from itertools import takewhile
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    lag,
    lit,
    pmod,
)

from offerrank.operators.joins import semi_join_filter
from offerrank.operators.skew import get_hot_key_threshold
from offerrank.sources.files import HadoopFileSystem
from offerrank.sources.schemas import Schema, to_ddl
from offerrank.sources.storage import COMPACT_CODEC

BUCKETS_SETTING = "spark.offerrank.tableBuckets"
DEFAULT_BUCKETS = 16
DEFAULT_FAN_IN = 8


def hash_bucket_expr(spark: SparkSession, key: str) -> str:
    """Return a SQL expression that buckets rows by the hash of `key`. A table's bucket count is fixed at creation."""
    return f"pmod(xxhash64({key}), {int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))})"


def add_subpartition(
    df: DataFrame, partition_col: str, *keys: Column | str
) -> DataFrame:
    """Add a `lane` column that splits each of a table's few partitions into task-sized buckets by the hash of `keys`.

    Data partitioned by `partition_col` and `lane` can be written with `arranged=True`, avoiding another shuffle.
    """
    bucket_counts = df.groupBy(partition_col).agg(
        ceil(count("*") / get_hot_key_threshold(df.sparkSession)).alias("_lanes")
    )
    joined_df = df.join(broadcast(bucket_counts), partition_col, "left")
    return joined_df.withColumn("lane", pmod(F.hash(*keys), "_lanes")).drop("_lanes")


class Commit(NamedTuple):
    """Snapshot after batch `number`: partition expression and per-partition `runs` as [directory, tier], oldest first."""

    number: int
    label: str | None
    divided_by: str
    runs: dict[str, list[list]]


class AppendTable:
    """A table that appends each labelled batch exactly once. `divided_by` is a non-null SQL partition expression."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        divided_by: str,
        fan_in: int = DEFAULT_FAN_IN,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._divided_by = divided_by
        self._fan_in = fan_in
        self._files = HadoopFileSystem(spark)

    def latest(self) -> Commit:
        """Return the latest commit. Commits are numbered consecutively from 1, so a binary search avoids a listing."""

        def is_missing(batch_no: int) -> bool:
            return not self._files.exists(self._commit_path(batch_no))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if batch_no := bisect_left(range(1, upper_bound), True, key=is_missing):
            return Commit(
                **json.loads(self._files.first_line(self._commit_path(batch_no)))
            )
        return Commit(0, None, self._divided_by, {})

    def holds(self, label: str) -> bool:
        return (
            self._files.exists(self._label_path(label)) or self.latest().label == label
        )

    def append(
        self,
        label: str,
        df: DataFrame,
        sort_by: Sequence[str] = (),
        arranged: bool = False,
    ) -> bool:
        """Commit `df` unless `label` is already committed. Return whether the batch was written.

        Files are sorted by `sort_by`. Set `arranged` to skip the rebalance when each Spark partition
        already spans only a few table partitions.
        """
        if self.holds(label):
            return False
        previous = self.latest()
        batch_no, runs = previous.number + 1, dict(previous.runs)
        batch_df = df.select(*self.schema, lit(batch_no).alias("batch_no"))
        written_partitions = self._write(
            batch_df, f"batch={batch_no}", sort_by, arranged
        )
        runs |= {
            partition: [*runs.get(partition, []), [f"batch={batch_no}", 0]]
            for partition in written_partitions
        }
        runs |= self._merge_crowded(
            {partition: runs[partition] for partition in written_partitions},
            f"_merged/batch={batch_no}",
        )

        # The latest label is read from its commit, so write a marker for it before that commit is superseded.
        if previous.number and not self._files.exists(self._label_path(previous.label)):
            self._files.touch(self._label_path(previous.label))
        commit = Commit(batch_no, label, previous.divided_by, runs)
        self._files.publish(self._commit_path(batch_no), json.dumps(commit._asdict()))
        return True

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct table partitions that the rows of `df` map to."""
        return [
            partition
            for (partition,) in self._with_part(df).select("part").distinct().collect()
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the committed rows with their `batch_no`, optionally limited to `partitions`."""
        runs = self.latest().runs
        return self._scan(
            runs
            if partitions is None
            else {partition: runs.get(partition, []) for partition in partitions}
        )

    def _condensed(self, df: DataFrame, full_partitions: list[str]) -> DataFrame:
        """Return the rows to retain during compaction. `df` includes every row of `full_partitions`."""
        return df

    def _merge_crowded(
        self, runs: dict[str, list[list]], run_dir: str
    ) -> dict[str, list[list]]:
        """Compact the newest runs of partitions that reached the fan-in, and return those partitions' updated runs."""
        runs_to_compact, updated_runs = {}, {}
        for partition, partition_runs in runs.items():
            older_runs, tier = partition_runs[:-1], 0
            # Compaction can cascade: the merged run may bring the next tier up to the fan-in too.
            while (
                len(list(takewhile(lambda run: run[1] == tier, reversed(older_runs))))
                >= self._fan_in - 1
            ):
                older_runs, tier = older_runs[: 1 - self._fan_in], tier + 1
            if tier:
                runs_to_compact[partition], updated_runs[partition] = partition_runs[
                    len(older_runs) :
                ], [*older_runs, [run_dir, tier]]
        if not runs_to_compact:
            return {}
        full_partitions = [
            partition
            for partition, new_runs in updated_runs.items()
            if len(new_runs) == 1
        ]
        written = self._write(
            self._condensed(self._scan(runs_to_compact), full_partitions), run_dir
        )
        return {
            partition: new_runs if partition in written else new_runs[:-1]
            for partition, new_runs in updated_runs.items()
        }

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.withColumn("part", expr(self.latest().divided_by).cast("string"))

    def _write(
        self,
        df: DataFrame,
        run_dir: str,
        sort_by: Sequence[str] = (),
        arranged: bool = False,
    ) -> list[str]:
        """Write one subdirectory per partition, overwriting any failed attempt, and return the partitions written."""
        partitioned_df = (
            self._with_part(df)
            if arranged
            else self._with_part(df).hint("rebalance", "part")
        )
        writer = partitioned_df.sortWithinPartitions("part", *sort_by).write.options(
            partitionOverwriteMode="static"
        )
        writer.parquet(f"{self.path}/{run_dir}", "overwrite", ["part"], COMPACT_CODEC)
        names = self._files.names(f"{self.path}/{run_dir}")
        return [
            name.removeprefix("part=") for name in names if name.startswith("part=")
        ]

    def _scan(self, runs_by_partition: dict[str, list[list]]) -> DataFrame:
        schema = {**self.schema, "batch_no": "int"}
        if paths := [
            f"{self.path}/{run_dir}/part={partition}"
            for partition, runs in runs_by_partition.items()
            for run_dir, _ in runs
        ]:
            return self.spark.read.schema(to_ddl(schema)).parquet(*paths)
        return self.spark.range(0).select(
            *(lit(None).cast(dtype).alias(name) for name, dtype in schema.items())
        )

    def _commit_path(self, batch_no: int) -> str:
        return f"{self.path}/_commits/{batch_no:09d}.json"

    def _label_path(self, label: str) -> str:
        return f"{self.path}/_labels/label-{quote(label, safe='')}"


class _ChangeLog(AppendTable):
    """A keyed table's change log. Compaction keeps the latest change per key, and tombstones only while older runs exist."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: list[str],
        divided_by: str,
        fan_in: int,
        kin: str,
    ):
        super().__init__(
            spark, path, {**schema, "deleted": "boolean"}, divided_by, fan_in
        )
        self._keys, self._kin = keys, kin

    def resolve(self, changes: DataFrame) -> DataFrame:
        keys = self._keys
        if self._kin:
            changes = changes.withColumn(
                "_kin", expr(f"hash({self._kin})")
            ).repartition("_kin")
            keys = [*keys, "_kin"]
        newest_first = Window.partitionBy(*keys).orderBy(desc("batch_no"), "deleted")
        is_latest = lag("batch_no").over(newest_first).isNull()
        return (
            changes.withColumn("is_latest", is_latest)
            .where("is_latest")
            .drop("is_latest", "_kin")
        )

    def _condensed(self, df: DataFrame, full_partitions: list[str]) -> DataFrame:
        return self._with_part(self.resolve(df)).where(
            ~(col("deleted") & col("part").isin(full_partitions))
        )


class UpsertTable:
    """A merge-on-read keyed table: it is stored as a change log, and reads resolve the latest change per key.

    `divided_by` is a SQL partition expression over the keys and defaults to a hash bucket of the first key.
    `kin` is a comma-separated list of SQL clustering expressions over the keys. Reads co-locate each small
    group of rows with equal values, so that their shared ids compress well.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        divided_by: str | None = None,
        fan_in: int = DEFAULT_FAN_IN,
        kin: str = "",
    ):
        self.schema, self.keys = schema, list(keys)
        divided_by = divided_by or hash_bucket_expr(spark, keys[0])
        self.changes = _ChangeLog(
            spark, path, schema, self.keys, divided_by, fan_in, kin
        )

    def holds(self, label: str) -> bool:
        return self.changes.holds(label)

    def batch_count(self) -> int:
        return self.changes.latest().number

    def upsert(
        self,
        label: str,
        df: DataFrame,
        replacing: DataFrame | None = None,
        arranged: bool = False,
    ) -> bool:
        """Upsert the rows of `df`, and delete the keys in `replacing` that are absent from `df`."""
        changes = df.select(*self.schema, lit(False).alias("deleted"))
        if replacing is not None:
            tombstones = replacing.select(*self.keys, lit(True).alias("deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self.changes.append(label, changes, self.keys, arranged)

    def read(
        self,
        partitions: Iterable[str] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current rows, optionally limited to `partitions`. `key_filter` runs before the deduplication shuffle."""
        return (
            self.changes.resolve(key_filter(self.changes.read(partitions)))
            .where(~col("deleted"))
            .select(*self.schema)
        )

    def lookup(self, df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
        """Return the current rows that match `df` on `keys` (default: all keys), scanning only their partitions."""
        return self.read(
            self.changes.parts_of(df), semi_join_filter(df, keys or self.keys)
        )
