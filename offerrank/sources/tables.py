"""Access to the source tables by name, with schema validation."""

from collections.abc import Callable
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from offerrank.concurrency import parallel_map
from offerrank.sources.schemas import SCHEMAS, Schema, SourceError

# Maps a declared type to the stored types that can be losslessly upcast to it.
_UPCASTABLE_TYPES = {
    "smallint": ("tinyint",),
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("float",),
    "timestamp_ntz": ("date",),
}


class Tables:
    """Lazily loaded source tables, accessed as `tables.users` or `tables["users"]`."""

    def __init__(
        self,
        spark: SparkSession,
        load: Callable[[str], DataFrame],
        check: Callable[[str], object] | None = None,
    ):
        self.spark = spark
        self._load, self._check = cache(load), check or self.__getitem__
        self._locks = {name: Lock() for name in SCHEMAS}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            return self._load(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def require(self, *names: str) -> "Tables":
        """Eagerly load and validate the named tables in parallel."""
        parallel_map(self.spark, self.__getitem__, names)
        return self

    def check(self, *names: str) -> None:
        """Fail fast if a named table is missing or lacks a column, without loading its data."""
        parallel_map(self.spark, self._check, names)

    def replace(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with some tables overridden, for example to backtest on an earlier period."""
        return Tables(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )

    def stacked(self, prefix: str) -> DataFrame:
        """Union `<prefix>_train` and `<prefix>_test`, adding a leading `test` column of 0 or 1."""
        train = self[f"{prefix}_train"].select(lit(0).alias("test"), "*")
        return train.unionByName(self[f"{prefix}_test"].withColumn("test", lit(1)))


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open the tables stored at `<data_dir>/<name>.parquet`, each a file or a directory."""

    def load(name: str) -> DataFrame:
        path = f"{data_dir}/{name}.parquet"
        return enforce_schema(spark.read.parquet(path), SCHEMAS[name], path)

    return Tables(spark, load)


def enforce_schema(df: DataFrame, schema: Schema, source: str) -> DataFrame:
    """Select and cast the columns of `schema`; raise `SourceError` if one is missing or has an incompatible type."""
    actual_types = dict(df.dtypes)
    for name, dtype in schema.items():
        if name not in actual_types:
            raise SourceError(f"{source} has no column {name}")
        if actual_types[name] not in (dtype, *_UPCASTABLE_TYPES.get(dtype, ())):
            raise SourceError(
                f"{source}: column {name} is {actual_types[name]}, expected {dtype}"
            )
    if list(actual_types.items()) == list(schema.items()):
        return df
    return df.select(*(col(name).cast(dtype) for name, dtype in schema.items()))
