"""The visit dataset: page views by listing area, with running counters, pruned by distance.

A user-offer pair is *warm* if at least one of its visits remains after pruning, and *cold* otherwise.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, collect_set, lit

from offerrank.concurrency import parallel_map, run_concurrently
from offerrank.functions.geo import point_from_columns, squared_degree_distance
from offerrank.functions.values import or_empty, non_null_equal
from offerrank.operators.joins import join_salted, join_within_radius
from offerrank.operators.skew import HotKeys, spread
from offerrank.plans.counters import add_model_counters, find_hot_users_and_offers
from offerrank.plans.offer_features import OfferVectors
from offerrank.plans.offers import (
    LISTING_ATTRIBUTES,
    select_listing_attributes,
    locate_listings,
    add_area_counts,
)
from offerrank.plans.users import locate, geocode_users, suffix_location_columns
from offerrank.sources.schemas import PAIR_KEYS
from offerrank.sources.storage import (
    leaves_no_scratch,
    materialize,
    resolve_output_root,
    new_scratch_dir,
    store,
)
from offerrank.sources.tables import Tables, open_tables

# The squared pruning radius, equivalent to a radius of about 1.8 degrees.
RADIUS_LIMIT = 3.33
COUNTER_COLUMNS = ("purchase_cumsum", "visit_cumcount")
HOME_COLUMNS = ["latitude_user", "longitude_user"]
# The only user attributes that a cold-start row depends on.
PROFILE_COLUMNS = ("is_female", "age", "pref_name_user", *HOME_COLUMNS)


class PruningSettings(NamedTuple):
    """The squared radius, and whether listing coordinates are rounded to half precision before computing distances."""

    limit: float = RADIUS_LIMIT
    half_precision: bool = True


DEFAULT_PRUNING = PruningSettings()


class VisitTable(NamedTuple):
    """Visit or candidate rows, with the area counts and category indicators stored once per offer."""

    rows: DataFrame
    offers: OfferVectors

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VisitTable":
        return cls(spark.read.parquet(f"{path}/rows"), OfferVectors.load(spark, path))

    @classmethod
    def build(
        cls, tables: Tables, build_rows: Callable[[Tables], DataFrame], path: str
    ) -> "VisitTable":
        """Write the output of `training_rows` or `candidate_rows` with the offer vectors, overwriting any existing table."""
        return cls(
            *run_concurrently(
                tables.spark,
                lambda: store(build_rows(tables), f"{path}/rows"),
                lambda: OfferVectors.build(tables).store(path),
            )
        )


def build_user_features(tables: Tables) -> DataFrame:
    """Build the user feature columns of the visit tables."""
    users = geocode_users(tables).select(
        "user_id", "is_female", "age", "pref_name", "latitude", "longitude"
    )
    return suffix_location_columns(users, "_user")


def select_home_locations(locations: DataFrame) -> DataFrame:
    """Select the prefectures as possible home locations, with column names matching `build_user_features`."""
    return suffix_location_columns(
        locations.select("pref_name", "latitude", "longitude"), "_user"
    )


def filter_visits_by_distance(
    visits: DataFrame,
    users: DataFrame,
    listings: DataFrame,
    hot_keys: HotKeys,
    squared_radius: float = RADIUS_LIMIT,
) -> DataFrame:
    """Return one row per visit and geocoded listing of its offer, filtered by the user-to-listing `distance`.

    Purchases are always kept. A view alone is a weak signal for an area far from the user's home,
    so views are kept only within the radius.
    """
    return (
        join_salted(
            join_salted(visits, users, "user_id", hot_keys, "left"),
            listings,
            "offer_id",
            hot_keys,
        )
        .withColumn(
            "distance",
            squared_degree_distance(point_from_columns("_user"), point_from_columns()),
        )
        .where((col("purchase_flg") == 1) | (col("distance") < squared_radius))
    )


def _build_listings(tables: Tables, split: str, pruning: PruningSettings) -> DataFrame:
    geocode = locate_listings if pruning.half_precision else locate
    listings = geocode(
        add_area_counts(tables[f"offer_areas_{split}"]), tables.locations
    )
    return listings.join(
        select_listing_attributes(tables[f"offers_{split}"]), "offer_id", "left"
    )


def _select_model_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        *PAIR_KEYS,
        "purchase_flg",
        *COUNTER_COLUMNS,
        *LISTING_ATTRIBUTES,
        "pref_count",
        "small_area_count",
        "is_female",
        "age",
        "distance",
        non_null_equal("pref_name", "pref_name_user").alias("same_pref"),
        *extra_columns,
    )


def training_rows(
    tables: Tables,
    pruning: PruningSettings = DEFAULT_PRUNING,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return the retained visits to training offers, with counters computed before pruning.

    If given, `users` overrides the output of `build_user_features`.
    """
    tables.require("visits", "offers_train", "offer_areas_train", "locations")
    user_features, hot_keys, listings = run_concurrently(
        tables.spark,
        lambda: build_user_features(tables) if users is None else users,
        lambda: find_hot_users_and_offers(tables.visits),
        lambda: materialize(_build_listings(tables, "train", pruning)),
    )
    return _select_model_columns(
        filter_visits_by_distance(
            add_model_counters(tables.visits, hot_keys),
            user_features,
            listings,
            hot_keys,
            pruning.limit,
        )
    )


class Candidates(NamedTuple):
    """Inputs to candidate generation: user features, warm rows and the listings near each home location."""

    users: DataFrame
    warm: DataFrame
    nearby: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Candidates":
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in cls._fields))

    @classmethod
    def find(
        cls,
        tables: Tables,
        pruning: PruningSettings = DEFAULT_PRUNING,
        users: DataFrame | None = None,
        path: str = "",
    ) -> "Candidates":
        """Build the inputs and write them to `path`, or to a scratch directory by default.

        If given, `users` overrides the output of `build_user_features`.
        """
        tables.require("visits", "offers_test", "offer_areas_test", "locations")
        # Counters are computed per offer, so visits to other offers can be filtered out before the shuffle.
        test_visits = tables.visits.join(
            tables.offer_areas_test, "offer_id", "left_semi"
        )
        user_features, hot_keys, listings = run_concurrently(
            tables.spark,
            lambda: build_user_features(tables) if users is None else users,
            lambda: find_hot_users_and_offers(test_visits),
            lambda: materialize(_build_listings(tables, "test", pruning)),
        )
        home_locations = (
            (select_home_locations(tables.locations) if users is None else users)
            .select(*HOME_COLUMNS)
            .distinct()
        )
        nearby = join_within_radius(
            home_locations,
            point_from_columns("_user"),
            listings,
            point_from_columns(),
            pruning.limit,
        )
        warm_rows = _select_model_columns(
            filter_visits_by_distance(
                add_model_counters(test_visits, hot_keys),
                user_features,
                listings,
                hot_keys,
                pruning.limit,
            )
        )
        parts, path = cls(
            user_features, warm_rows, nearby
        )._asdict(), path or new_scratch_dir(tables.spark)
        return cls(
            *parallel_map(
                tables.spark, lambda name: store(parts[name], f"{path}/{name}"), parts
            )
        )

    def near(self, users: DataFrame) -> DataFrame:
        """Join `users` to the listings near their home locations."""
        return users.join(self.nearby, HOME_COLUMNS)

    def displaced(self) -> DataFrame:
        """Return the rows of `near` that produce no cold-start row because their user-offer pair is warm."""
        warm_pairs = self.warm.select(*PAIR_KEYS).distinct().join(self.users, "user_id")
        return warm_pairs.join(self.nearby, [*HOME_COLUMNS, "offer_id"])


def build_cold_start_rows(user_listings: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the model columns from the output of `Candidates.near`, with the label and counters set to zero."""
    zero_columns = {
        "purchase_flg": lit(0).cast("tinyint"),
        **dict.fromkeys(COUNTER_COLUMNS, lit(0).cast("bigint")),
    }
    return _select_model_columns(
        user_listings.withColumns(zero_columns), *extra_columns
    )


def candidate_rows(
    tables: Tables,
    pruning: PruningSettings = DEFAULT_PRUNING,
    users: DataFrame | None = None,
    parts_dir: str = "",
) -> DataFrame:
    """Return the retained visits to test offers (`warm`), plus cold-start rows for all other nearby listings."""
    parts = Candidates.find(tables, pruning, users, parts_dir)
    # Join each user's warm offers (at most the test week's offers) before the fan-out to nearby
    # listings, to avoid shuffling the much larger result for an anti join.
    warm_offers = parts.warm.groupBy("user_id").agg(
        collect_set("offer_id").alias("seen")
    )
    user_listings = parts.near(
        spread(parts.users, "user_id").join(warm_offers, "user_id", "left")
    )
    cold_rows = build_cold_start_rows(
        user_listings.where(~array_contains(or_empty("seen"), col("offer_id")))
    )
    return parts.warm.withColumn("warm", lit(True)).unionByName(
        cold_rows.withColumn("warm", lit(False))
    )


@leaves_no_scratch
def visit_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the visit model's training set: one row per retained visit and listing area."""
    path = f"{resolve_output_root(spark, output_dir)}/visit_training_set"
    return VisitTable.build(open_tables(spark, data_dir), training_rows, path).rows


@leaves_no_scratch
def visit_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the candidates that the visit model scores: viewed test offers and unviewed nearby ones."""
    path = f"{resolve_output_root(spark, output_dir)}/visit_candidates"
    return VisitTable.build(open_tables(spark, data_dir), candidate_rows, path).rows
