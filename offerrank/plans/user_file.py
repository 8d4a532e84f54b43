"""Visit tables for users whose home locations come from an external file, such as geocoder output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, lit

from offerrank.concurrency import parallel_map
from offerrank.functions.values import flag_equal
from offerrank.operators.joins import union_by_name
from offerrank.plans.users import suffix_location_columns
from offerrank.plans.visit import VisitTable, candidate_rows, training_rows
from offerrank.sources.csv_files import read_csv
from offerrank.sources.schemas import project_schema
from offerrank.sources.storage import (
    leaves_no_scratch,
    materialize,
    resolve_output_root,
)
from offerrank.sources.tables import open_tables

USER_FILE_SCHEMA = {
    **project_schema("users", ["user_id", "sex_id", "age", "pref_name"]),
    **project_schema("locations", ["latitude", "longitude"]),
}


def read_user_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory with the `USER_FILE_SCHEMA` columns, such as the output of `located_users`.

    The result has the same columns as `build_user_features`.
    """
    users = read_csv(spark, path, USER_FILE_SCHEMA).withColumn(
        "sex_id", flag_equal("sex_id", "f")
    )
    return suffix_location_columns(
        users.withColumnRenamed("sex_id", "is_female"), "_user"
    )


@leaves_no_scratch
def visit_tables_from_user_file(
    spark: SparkSession, data_dir: str, user_file: str, output_dir: str | None = None
) -> DataFrame:
    """Write both visit tables for the users in a CSV file, and return per-user statistics for each (`test` 0 and 1).

    Locations are not imputed, so a user without coordinates keeps only purchases and gets no cold-start rows.
    """
    tables = open_tables(spark, data_dir)
    users = materialize(read_user_file(spark, user_file))
    output_root = resolve_output_root(spark, output_dir)
    builders = {"training_set": training_rows, "candidates": candidate_rows}

    def build_table(name: str) -> DataFrame:
        df = VisitTable.build(
            tables, partial(builders[name], users=users), f"{output_root}/visit_{name}"
        ).rows
        return df.withColumn("test", lit(int(name == "candidates")))

    return (
        union_by_name(parallel_map(spark, build_table, builders))
        .groupBy("test", "user_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("purchase_flg") == 1).alias("purchase_rows"),
            count_if(~col("warm")).alias("cold_rows"),
            count_if("same_pref").alias("same_pref_rows"),
            count_distinct("offer_id").alias("n_offers"),
            avg("distance").alias("mean_distance"),
            F.max("is_female").alias("is_female"),
            F.max("age").alias("age"),
        )
    )
