"""Location-based recommendation lists, ranked once per home prefecture rather than per user."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    lit,
    make_dt_interval,
)

from offerrank.functions.geo import point_from_columns
from offerrank.functions.times import timestamp_ntz_literal
from offerrank.functions.values import or_empty, or_zero
from offerrank.operators.cleaning import fill_with_mode
from offerrank.operators.joins import join_within_radius
from offerrank.operators.ranking import collect_offer_lists, top_k
from offerrank.plans.users import locate
from offerrank.plans.visit import RADIUS_LIMIT, select_home_locations
from offerrank.sources.delivery import roster_lists, write_delivery
from offerrank.sources.storage import materialize, resolve_output_root, store
from offerrank.sources.tables import Tables, open_tables

TEST_WEEK_START = date(2012, 6, 24)
LIST_TIME = time(12)


def find_offers_within_radius(
    areas: DataFrame, locations: DataFrame, radius: float
) -> DataFrame:
    """Return the offers listed within `radius` of each home `pref_name`, with the `distance` to the nearest listing."""
    listings = locate(areas.select("offer_id", "pref_name"), locations)
    nearby = join_within_radius(
        select_home_locations(locations),
        point_from_columns("_user"),
        listings,
        point_from_columns(),
        radius,
    )
    return nearby.groupBy(col("pref_name_user").alias("pref_name"), "offer_id").agg(
        F.min("distance").alias("distance")
    )


def find_nearest_offers(tables: Tables, radius: float = RADIUS_LIMIT) -> DataFrame:
    """Return each user's ten nearest test offers within `radius` as `offer_ids`, omitting users with none."""
    nearby_offers = find_offers_within_radius(
        tables.offer_areas_test, tables.locations, radius
    )
    prefecture_lists = collect_offer_lists(
        top_k(nearby_offers, ["pref_name"], ["distance", "offer_id"]), ["pref_name"]
    )
    users = fill_with_mode(tables.users, "pref_name")
    return users.join(materialize(prefecture_lists), "pref_name").select(
        "user_id", "offer_ids"
    )


def nearest_offer_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the ten test offers listed nearest to each roster user's home, as a model-free fallback delivery."""
    tables = open_tables(spark, data_dir).require(
        "roster", "users", "offer_areas_test", "locations"
    )
    lists = materialize(roster_lists(tables.roster, find_nearest_offers(tables)))
    write_delivery(
        lists,
        f"{resolve_output_root(spark, output_dir)}/nearest_offer_lists",
        single_file,
    )
    return lists


def daily_eligible_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = TEST_WEEK_START,
    days: int = 7,
) -> DataFrame:
    """Write a daily list per active user of the most discounted offers displayed in their prefecture at noon."""
    tables = open_tables(spark, data_dir).require(
        "users", "offers_test", "offer_areas_test"
    )
    start_time = timestamp_ntz_literal(datetime.combine(first_day, LIST_TIME))
    list_times = explode(
        array(*(start_time + make_dt_interval(lit(day)) for day in range(days)))
    )
    list_time = col("noon")
    list_keys = ["noon", "pref_name"]

    eligible = (
        tables.offer_areas_test.select("offer_id", "pref_name")
        .dropna()
        .distinct()
        .join(
            tables.offers_test.select("offer_id", "dispfrom", "dispend", "price_rate"),
            "offer_id",
        )
        .withColumn("noon", list_times)
        .where(list_time.between(col("dispfrom"), col("dispend")))
    )
    top_offers = collect_offer_lists(
        top_k(eligible, list_keys, [desc_nulls_last("price_rate"), "offer_id"]),
        list_keys,
    )
    prefecture_lists = (
        eligible.groupBy(*list_keys)
        .agg(count("*").alias("n_eligible"))
        .join(top_offers, list_keys)
    )

    active_users = (
        fill_with_mode(tables.users, "pref_name")
        .withColumn("noon", list_times)
        .where(list_time.between(col("reg_date"), coalesce("withdraw_date", list_time)))
    )
    lists = active_users.join(materialize(prefecture_lists), list_keys, "left").select(
        list_time.cast("date").alias("list_date"),
        "user_id",
        or_zero("n_eligible").alias("n_eligible"),
        or_empty("offer_ids").alias("offer_ids"),
    )
    return store(
        lists,
        f"{resolve_output_root(spark, output_dir)}/daily_eligible_lists",
        partition_by=["list_date"],
    )
