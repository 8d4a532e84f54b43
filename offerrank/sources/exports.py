"""Loaders for the site's CSV exports."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from offerrank.concurrency import parallel_map
from offerrank.functions.times import month_label
from offerrank.functions.values import or_zero
from offerrank.operators.joins import union_by_name
from offerrank.sources.csv_files import read_csv
from offerrank.sources.files import HadoopFileSystem
from offerrank.sources.schemas import (
    DICTIONARY_BY_COLUMN,
    SCHEMAS,
    VISIT_CORE_COLUMNS,
    SourceError,
    project_schema,
    to_ddl,
)
from offerrank.sources.storage import (
    leaves_no_scratch,
    materialize,
    new_scratch_dir,
    store,
)
from offerrank.sources.tables import Tables

# The file name under which the site exports each table. `<table>.csv` is accepted as well.
EXPORT_NAMES = {
    "users": "user_list",
    "roster": "sample_submission",
    "offers_train": "coupon_list_train",
    "offers_test": "coupon_list_test",
    "offer_areas_train": "coupon_area_train",
    "offer_areas_test": "coupon_area_test",
    "purchases": "coupon_detail_train",
    "visits": "coupon_visit_train",
    "locations": "prefecture_locations",
}
EXPORTED_TABLES = (*EXPORT_NAMES, "translations")
DICTIONARY_SEPARATOR = ";"


def read_export(
    spark: SparkSession,
    source_dir: str,
    table: str,
    columns: Sequence[str] | None = None,
    splittable: bool | None = None,
) -> DataFrame:
    """Read a source table, or a subset of its columns, from a CSV file or directory in `source_dir`; see `read_csv`."""
    if table == "translations":
        return _read_dictionaries(spark, source_dir)
    schema = project_schema(table, columns or SCHEMAS[table])
    fs = HadoopFileSystem(spark)
    table_path = f"{source_dir}/{table}.csv"
    export_path = f"{source_dir}/{EXPORT_NAMES[table]}.csv"
    if fs.exists(table_path) or not fs.exists(export_path):
        return read_csv(spark, table_path, schema, splittable=splittable)
    if table != "roster":
        return read_csv(spark, export_path, schema, splittable=splittable)
    # The site's roster is a delivery file template, so `line_no` has to be derived from its line order.
    if len(fs.data_files(export_path)) > 1:
        raise SourceError(
            f"{export_path} has no column line_no and no single file to take the order from"
        )
    users = read_csv(
        spark, export_path, project_schema(table, ["user_id"]), splittable=False
    )
    return users.withColumn("line_no", monotonically_increasing_id() + 1)


def _read_dictionaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read every `translations/<dictionary>.csv`, falling back to the six known dictionary files in `source_dir`."""
    dictionary_dir = f"{source_dir}/translations"
    names = [
        name.removesuffix(".csv")
        for name in HadoopFileSystem(spark).names(dictionary_dir)
        if name.endswith(".csv")
    ]
    if not names:
        dictionary_dir, names = source_dir, DICTIONARY_BY_COLUMN.values()
    schema = project_schema("translations", ["jpn", "en"])
    dictionaries = {
        name: read_csv(
            spark, f"{dictionary_dir}/{name}.csv", schema, DICTIONARY_SEPARATOR
        )
        for name in names
    }
    return union_by_name(
        df.select(lit(name).alias("dictionary"), "*")
        for name, df in dictionaries.items()
    )


def open_exports(
    spark: SparkSession, source_dir: str, splittable: bool | None = None
) -> Tables:
    """Open the exports as source tables for a recommendation run, reading only the visit log's four core columns.

    Validating a table reads only its headers. Each table is parsed once, on first use, into a scratch table.
    """
    scratch_dir = new_scratch_dir(spark)

    def read(table: str, splittable: bool | None) -> DataFrame:
        return read_export(
            spark,
            source_dir,
            table,
            VISIT_CORE_COLUMNS if table == "visits" else None,
            splittable,
        )

    def load(table: str) -> DataFrame:
        return store(read(table, splittable), f"{scratch_dir}/{table}")

    return Tables(spark, load, check=lambda table: read(table, splittable=False))


def load_exports(
    spark: SparkSession, source_dir: str, data_dir: str, splittable: bool | None = None
) -> dict[str, DataFrame]:
    """Validate the headers of all exports, then write each one to `<data_dir>/<table>.parquet`."""
    sources = {
        table: read_export(spark, source_dir, table, splittable=splittable)
        for table in EXPORTED_TABLES
    }
    stored_dfs = parallel_map(
        spark,
        lambda table: store(sources[table], f"{data_dir}/{table}.parquet"),
        sources,
    )
    return dict(zip(sources, stored_dfs))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count, exact distinct count and total string length of every column in `tables`."""
    columns = [
        (table, name, dtype)
        for table, df in tables.items()
        for name, dtype in df.dtypes
    ]

    def select_values(column_no: int, table: str, name: str, dtype: str) -> DataFrame:
        # Adding zero normalizes -0.0 to 0.0; the two are equal but cast to different strings.
        value = col(name) + 0 if dtype == "double" else col(name)
        return tables[table].select(
            lit(column_no).alias("column_no"), value.cast("string").alias("value")
        )

    # Scan each column separately, so a task holds the distinct values of only one column.
    value_counts = (
        union_by_name(select_values(i, *column) for i, column in enumerate(columns))
        .groupBy("column_no", "value")
        .count()
    )
    profile = value_counts.groupBy("column_no").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(col("value").isNull(), col("count"))).alias("null_count"),
        count("value").alias("distinct_count"),
        F.sum(length("value") * col("count")).alias("total_chars"),
    )
    column_metadata = [
        struct(lit(i), lit(table), lit(name), lit(dtype == "string"))
        for i, (table, name, dtype) in enumerate(columns)
    ]
    return (
        value_counts.sparkSession.tvf.inline(array(*column_metadata))
        .toDF("column_no", "table_name", "column_name", "is_text")
        .join(profile, "column_no", "left")
        .fillna(0)
        .withColumn("total_chars", when(col("is_text"), or_zero("total_chars")))
        .drop("column_no", "is_text")
    )


@leaves_no_scratch
def load_visit_log(
    spark: SparkSession,
    csv_path: str,
    table_path: str,
    month: str | None = None,
    splittable: bool | None = None,
) -> DataFrame:
    """Overwrite a table partitioned by `visit_month` with the four core columns of a visit log, and return it.

    With `month` (yyyy-MM), only that partition is overwritten, and it is emptied if the log has no rows for it.
    The log is fully parsed before writing, so a malformed value leaves the table unchanged.
    """
    if month and not re.fullmatch(r"[0-9]{4}-[0-9]{2}", month):
        raise SourceError(f"{month} is no month in the form yyyy-MM")
    schema = project_schema("visits", VISIT_CORE_COLUMNS)
    visits = read_csv(spark, csv_path, schema, splittable=splittable)
    if month:
        store(
            materialize(visits.where(month_label("i_date") == month)),
            f"{table_path}/visit_month={month}",
        )
    else:
        visits_with_month = materialize(visits).withColumn(
            "visit_month", month_label("i_date")
        )
        store(
            visits_with_month.hint("rebalance", "visit_month"),
            table_path,
            partition_by=["visit_month"],
        )
    return spark.read.schema(to_ddl({**schema, "visit_month": "string"})).parquet(
        table_path
    )
