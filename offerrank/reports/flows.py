"""Purchase flows from buyer areas to shop prefectures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from offerrank.functions.values import or_zero
from offerrank.operators.cleaning import translate_values
from offerrank.operators.joins import join_salted
from offerrank.operators.skew import HotKeys
from offerrank.sources.schemas import DICTIONARY_BY_COLUMN
from offerrank.sources.tables import open_tables


def area_purchase_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by buyer area and shop prefecture, and add their English names.

    Uses deduplicated purchase records for training offers only. A null area or prefecture forms its own group.
    """
    tables = open_tables(spark, data_dir).require(
        "purchases", "offers_train", "locations", "translations"
    )
    shop_prefectures = tables.offers_train.select("offer_id", "pref_name")
    hot_keys = HotKeys.find(tables.purchases, ["offer_id"])
    flows = (
        join_salted(tables.purchases.distinct(), shop_prefectures, "offer_id", hot_keys)
        .groupBy("small_area_name", "pref_name")
        .agg(
            count_distinct("purchase_id").alias("n_purchases"),
            count_distinct("user_id").alias("buyers"),
            or_zero(F.sum("item_count")).alias("units"),
        )
        .join(tables.locations, "pref_name", "left")
    )
    english_aliases = {
        "small_area_name": "buyer_area_en",
        "pref_name": "shop_pref_en",
        "prefectual_office": "shop_office_en",
    }
    report = flows.select(
        col("small_area_name").alias("buyer_area"),
        col("pref_name").alias("shop_pref"),
        *(col(column).alias(name) for column, name in english_aliases.items()),
        "n_purchases",
        "buyers",
        "units",
        (
            col("n_purchases")
            / F.sum("n_purchases").over(Window.partitionBy("small_area_name"))
        ).alias("area_share"),
    )
    return translate_values(
        report,
        tables.translations,
        {
            name: DICTIONARY_BY_COLUMN[column]
            for column, name in english_aliases.items()
        },
    )
