"""User preparation for both datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from offerrank.functions.times import OPEN_END_TIMESTAMP, timestamp_ntz_literal
from offerrank.functions.values import flag_equal
from offerrank.operators.cleaning import fill_with_mode, translate_values
from offerrank.sources.csv_files import write_csv
from offerrank.sources.schemas import DICTIONARY_BY_COLUMN
from offerrank.sources.storage import resolve_output_root
from offerrank.sources.tables import Tables, open_tables


def locate(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the `latitude` and `longitude` of `pref_name`; null for a missing or unknown prefecture."""
    return rows.join(locations, "pref_name", "left").select(
        *rows.columns, "latitude", "longitude"
    )


def suffix_location_columns(rows: DataFrame, suffix: str) -> DataFrame:
    """Add a suffix to the location columns to avoid name collisions when joining users and offers."""
    return rows.withColumnsRenamed(
        {name: name + suffix for name in ("pref_name", "latitude", "longitude")}
    )


def geocode_users(tables: Tables) -> DataFrame:
    """Return users with coordinates, imputing missing prefectures with the mode."""
    imputed = fill_with_mode(tables.users, "pref_name").select(
        "user_id",
        "reg_date",
        coalesce("withdraw_date", timestamp_ntz_literal(OPEN_END_TIMESTAMP)).alias(
            "withdraw_date"
        ),
        "sex_id",
        flag_equal("sex_id", "f").alias("is_female"),
        "age",
        "pref_name",
    )
    return locate(imputed, tables.locations)


def translate_user_prefectures(tables: Tables) -> DataFrame:
    """Add the prefecture's English name, `pref_en`, to the output of `geocode_users`."""
    users = geocode_users(tables)
    with_pref_en = users.select(
        *users.drop("latitude", "longitude").columns,
        col("pref_name").alias("pref_en"),
        "latitude",
        "longitude",
    )
    return translate_values(
        with_pref_en,
        tables.translations,
        {"pref_en": DICTIONARY_BY_COLUMN["pref_name"]},
    )


def located_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill users' missing prefectures and withdrawal dates, add coordinates and export the table as CSV."""
    users = translate_user_prefectures(open_tables(spark, data_dir))
    write_csv(users, f"{resolve_output_root(spark, output_dir)}/located_users")
    return users
