"""Offer preparation for both datasets: cleaned offers and offers by listing area."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from offerrank.functions.geo import half_precision
from offerrank.functions.times import (
    DAY,
    OPEN_END_TIMESTAMP,
    elapsed_units,
    timestamp_ntz_literal,
)
from offerrank.operators.cleaning import translate_values
from offerrank.operators.skew import repeat_rows
from offerrank.plans.users import locate
from offerrank.sources.schemas import (
    DICTIONARY_BY_COLUMN,
    OFFER_CATEGORY_COLUMNS,
    USABLE_DAY_COLUMNS,
)
from offerrank.sources.tables import Tables, open_tables

# Fill value for missing offer attributes, and the visit model's default validity period.
MISSING_VALUE = -1
DEFAULT_VALID_DAYS = 365

PRICE_COLUMNS = ("price_rate", "catalog_price", "discount_price")
PERIOD_COLUMNS = ("dispperiod", "validperiod")
OFFER_NUMERIC_COLUMNS = (*PRICE_COLUMNS, *PERIOD_COLUMNS, *USABLE_DAY_COLUMNS)
SHOP_CATEGORY_COLUMNS = ("capsule_text", "genre_name", "large_area_name")
LISTING_ATTRIBUTES = (
    *SHOP_CATEGORY_COLUMNS,
    *PRICE_COLUMNS,
    "dispfrom",
    *PERIOD_COLUMNS,
    *USABLE_DAY_COLUMNS,
)


def cleaned(offers: DataFrame, tables: Tables) -> DataFrame:
    """Add shop coordinates to offers, translate categories to English and fill missing attributes."""
    dictionaries = {
        column: DICTIONARY_BY_COLUMN[column] for column in OFFER_CATEGORY_COLUMNS
    }
    return (
        translate_values(
            locate(offers, tables.locations), tables.translations, dictionaries
        )
        .withColumn("validfrom", coalesce("validfrom", "dispfrom"))
        .withColumn(
            "validend", coalesce("validend", timestamp_ntz_literal(OPEN_END_TIMESTAMP))
        )
        .withColumn(
            "validperiod",
            coalesce("validperiod", elapsed_units("validfrom", "validend", DAY)),
        )
        .fillna(
            dict.fromkeys(OFFER_NUMERIC_COLUMNS, MISSING_VALUE)
            | dict.fromkeys(OFFER_CATEGORY_COLUMNS, str(MISSING_VALUE))
        )
    )


def select_listing_attributes(
    offers: DataFrame, keys: tuple[str, ...] = ("offer_id",)
) -> DataFrame:
    """Select the untranslated attributes shared by all listings of an offer."""
    fill_values = {
        "validperiod": DEFAULT_VALID_DAYS,
        **dict.fromkeys(USABLE_DAY_COLUMNS, MISSING_VALUE),
    }
    return offers.select(*keys, *LISTING_ATTRIBUTES).fillna(fill_values)


def locate_listings(areas: DataFrame, locations: DataFrame) -> DataFrame:
    """Add coordinates rounded to half precision, the precision at which the pruning radius is defined."""
    rounded = locations.withColumns(
        {name: half_precision(col(name)) for name in ("latitude", "longitude")}
    )
    return locate(areas, rounded)


def add_area_counts(areas: DataFrame) -> DataFrame:
    """Add the offer's listing counts for each row's prefecture and small area; 0 if the area name is null."""

    def count_listings_by(column: str):
        n_listings = F.sum("copies").over(Window.partitionBy("offer_id", column))
        return when(col(column).isNotNull(), n_listings).otherwise(0)

    # Deduplicate first, so the windows process at most one row per offer and area.
    deduplicated = (
        areas.groupBy(*areas.columns)
        .agg(count("*").alias("copies"))
        .repartition("offer_id")
    )
    counts = {
        "pref_count": count_listings_by("pref_name"),
        "small_area_count": count_listings_by("small_area_name"),
    }
    return repeat_rows(deduplicated.withColumns(counts), "copies").drop("copy_no")


def clean_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate and geocode all train and test offers, and fill their missing values."""
    tables = open_tables(spark, data_dir).require(
        "offers_train", "offers_test", "translations", "locations"
    )
    return cleaned(tables.stacked("offers"), tables)


def offer_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per offer and listing area, with the coordinates of that area rather than the shop.

    Listings of unknown offers are kept with null attributes; offers without listings are omitted.
    """
    tables = open_tables(spark, data_dir)
    tables.require(
        "offers_train",
        "offers_test",
        "offer_areas_train",
        "offer_areas_test",
        "locations",
    )
    join_keys = ("test", "offer_id")
    listings = locate_listings(tables.stacked("offer_areas"), tables.locations)
    return listings.join(
        select_listing_attributes(tables.stacked("offers"), join_keys),
        list(join_keys),
        "left",
    )
