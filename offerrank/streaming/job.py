"""Base class and shared helpers for streaming jobs.

Events can arrive arbitrarily late, so no job uses a watermark, which would drop late rows.
State therefore never expires and is kept in RocksDB or in persisted tables rather than on the heap.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from offerrank.operators.skew import get_parallelism
from offerrank.sources.batch_tables import UpsertTable
from offerrank.sources.schemas import SCHEMAS, to_ddl
from offerrank.sources.storage import scratch_scope
from offerrank.sources.tables import Tables

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from `<landing_dir>/visits` and `<landing_dir>/purchases`.

    Results and checkpoints are stored in `output_dir`. A new job on the same directories resumes
    where the previous one stopped, with exactly-once semantics. `tables` provides the static
    tables, and `max_files` limits the number of files per micro-batch.
    """

    def __init__(
        self,
        tables: Tables,
        landing_dir: str,
        output_dir: str,
        max_files: int | None = None,
    ):
        self.spark, self.tables = tables.spark, tables
        self.landing_dir = landing_dir
        self.output_dir = output_dir
        self.max_files = max_files

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results written so far."""

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the query, passing `trigger_options` to `DataStreamWriter.trigger`."""
        writer = (
            self.writer()
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .trigger(**trigger_options)
        )
        with _QUERY_START_LOCK, _use_state_store_defaults(self.spark):
            return writer.start()

    def drain(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()

    def arrivals(self, table_name: str) -> DataFrame:
        reader = self.spark.readStream.schema(to_ddl(SCHEMAS[table_name])).option(
            "recursiveFileLookup", True
        )
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(f"{self.landing_dir}/{table_name}")


def for_each_batch(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call `write_batch` with each micro-batch and its ID, then clean up any intermediate tables."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write_batch(batch_df, str(batch_id))

    return stream_df.writeStream.foreachBatch(process_batch)


def upsert_updates(aggregated_df: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Upsert the updated groups of a streaming aggregation into a keyed table."""

    def upsert_batch(updates_df: DataFrame, batch_id: str) -> None:
        if not table.upsert(batch_id, updates_df):
            # The batch was committed just before a crash. Spark still has to evaluate it to update the state store.
            updates_df.write.format("noop").mode("append").save()

    return for_each_batch(aggregated_df, upsert_batch).outputMode("update")


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for options the user has not set. A query copies the session config at startup."""
    defaults = {
        **STATE_STORE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
