"""Parquet writer for wide, sparse tables with hundreds of mostly zero columns.

Spark's Parquet writer encodes one value at a time. Here the rows stay narrow until they reach the
write task, which populates and encodes the added columns one row group at a time.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from offerrank.sources.files import HadoopFileSystem
from offerrank.sources.storage import COMPACT_CODEC, store

Batches = Iterator[pa.RecordBatch]

_CELLS_PER_ROW_GROUP = 1 << 24
_ROW_GROUPS_PER_FILE = 64
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class WideTable(NamedTuple):
    """A wide view of `rows` that drops the `replaced` columns and appends the `added` columns, all of type `kind`.

    `fill` maps a record batch to a matrix with one row per added column.
    """

    rows: DataFrame
    replaced: Sequence[str]
    added: Sequence[str]
    kind: DataType
    fill: Callable[[pa.RecordBatch], np.ndarray]

    @property
    def schema(self) -> StructType:
        added_fields = (
            StructField(name, self.kind, nullable=False) for name in self.added
        )
        return StructType([*self.rows.drop(*self.replaced).schema, *added_fields])

    def store(self, path: str) -> DataFrame:
        """Overwrite the Parquet table at `path` and return a DataFrame that reads it back.

        Tasks write directly to mounted file systems. Any other storage falls back to Spark's writer.
        """
        spark = self.rows.sparkSession
        schema = self.schema
        widen_batches = self._widening()
        fs = HadoopFileSystem(spark)
        wide_df = self.rows.mapInArrow(widen_batches, schema)
        if not fs.is_local(path):
            return store(wide_df, path)
        output_dir = Path(fs.local_path(path))
        groups_per_file = _ROW_GROUPS_PER_FILE
        # Skip dictionary encoding for the added columns; the codec compresses runs of zeros faster.
        dictionary_cols = self.rows.drop(*self.replaced).columns

        def write_partition(batches: Batches) -> Batches:
            """Write one partition. File names are deterministic, so a retried task overwrites the failed attempt's files."""
            row_groups = widen_batches(batches)
            for file_no, first_group in enumerate(row_groups):
                temp_path = output_dir / f".{uuid.uuid4().hex}.draft"
                with pq.ParquetWriter(
                    temp_path,
                    first_group.schema,
                    compression=COMPACT_CODEC,
                    use_dictionary=dictionary_cols,
                ) as writer:
                    for row_group in chain(
                        [first_group], islice(row_groups, groups_per_file - 1)
                    ):
                        writer.write_batch(row_group)
                temp_path.replace(
                    output_dir
                    / f"part-{TaskContext.get().partitionId():05d}-{file_no:05d}.parquet"
                )
                yield pa.record_batch({"files": [1]})

        # Write a zero-row part file so that even an empty table has a schema.
        wide_df.limit(0).write.option(_SUCCESS_MARKER_SETTING, False).parquet(
            path, "overwrite"
        )
        self.rows.mapInArrow(write_partition, "files bigint").agg(
            F.sum("files")
        ).collect()
        fs.touch(f"{path}/_SUCCESS")
        return spark.read.schema(schema).parquet(path)

    def _widening(self) -> Callable[[Batches], Batches]:
        """Build a function that converts narrow batches to wide row groups without needing this library on executors."""
        schema = to_arrow_schema(self.schema)
        fill = self.fill
        passthrough_cols = self.rows.drop(*self.replaced).columns
        row_group_size = max(1, _CELLS_PER_ROW_GROUP // len(schema))

        def to_wide_batch(table: pa.Table) -> pa.RecordBatch:
            batch = pa.concat_batches(table.to_batches())
            return pa.record_batch(
                [*batch.select(passthrough_cols).columns, *map(pa.array, fill(batch))],
                schema=schema,
            )

        def widen_batches(batches: Batches) -> Batches:
            buffer = []
            for batch in batches:
                table = pa.Table.from_batches([*buffer, batch])
                while table.num_rows >= row_group_size:
                    yield to_wide_batch(table[:row_group_size])
                    table = table[row_group_size:]
                buffer = table.to_batches() if table.num_rows else []
            if buffer:
                yield to_wide_batch(pa.Table.from_batches(buffer))

        return widen_batches
