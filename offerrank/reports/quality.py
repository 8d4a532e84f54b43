"""Data quality reports for the source tables."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
    struct,
    to_json,
    when,
)

from offerrank.operators.cleaning import categorical_columns, melt
from offerrank.operators.joins import (
    join_salted,
    disable_broadcast_if_large,
    union_by_name,
)
from offerrank.operators.numbering import number_rows
from offerrank.operators.skew import HotKeys
from offerrank.sources.exports import EXPORT_NAMES
from offerrank.sources.schemas import DICTIONARY_BY_COLUMN, PAIR_KEYS
from offerrank.sources.storage import (
    leaves_no_scratch,
    materialize,
    resolve_output_root,
    store,
)
from offerrank.sources.tables import Tables, open_tables

CHECKED_TABLES = tuple(EXPORT_NAMES)
TRANSLATED_TABLES = ("offers_train", "offers_test", "users", "locations", "purchases")
PROFILED_TABLES = ("users", "offers_train", "offers_test", "purchases")


def _flag_known_keys(
    df: DataFrame, reference: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add `flag_column`: true if the row's key exists in `reference`, otherwise null. Reference keys must be unique."""
    return df.join(
        disable_broadcast_if_large(reference).select(key, lit(True).alias(flag_column)),
        key,
        "left",
    )


def _join_users_and_displays(
    events: DataFrame, users: DataFrame, offers: DataFrame
) -> DataFrame:
    """Flag known users as `member` and add the display periods of known offers. Hot keys, including null, are salted."""
    hot_keys = HotKeys.find(events, ["user_id"], ["offer_id"])
    users = disable_broadcast_if_large(users)
    offers = disable_broadcast_if_large(offers)
    flagged = join_salted(
        events,
        users.select("user_id", lit(True).alias("member")),
        "user_id",
        hot_keys,
        "left",
    )
    return join_salted(
        flagged,
        offers.select("offer_id", "dispfrom", "dispend"),
        "offer_id",
        hot_keys,
        "left",
    )


def _flag_unknown_ids(events: DataFrame, **references: DataFrame) -> DataFrame:
    """Add `unknown_<key>` for each key: true if the row's id is missing from its reference table, otherwise null.

    Unknown ids are computed from the key column alone. There are usually few, which avoids shuffling `events`.
    """
    hot_keys = HotKeys.find(events, *([key] for key in references))
    flagged = events
    for key, reference in references.items():
        ids = _flag_known_keys(events.select(key).distinct(), reference, key, "known")
        unknown_ids = materialize(ids.where(col("known").isNull()).select(key))
        flagged = join_salted(
            flagged,
            unknown_ids.withColumn(f"unknown_{key}", lit(True)),
            key,
            hot_keys,
            "left",
        )
    return flagged


def _build_integrity_rules(
    tables: Tables,
) -> Iterator[tuple[DataFrame, DataFrame, dict[str, Column]]]:
    """Yield each source table, the table joined to its references, and the violation condition for each rule."""

    def is_null(column: str) -> Column:
        return col(column).isNull()

    offers = tables.stacked("offers")
    listings = tables.stacked("offer_areas")
    users = tables.users

    duplicate_ids = materialize(
        tables.purchases.groupBy("purchase_id").count().where(col("count") > 1)
    )
    flagged_purchases = _join_users_and_displays(tables.purchases, users, offers)
    yield tables.purchases, _flag_known_keys(
        flagged_purchases, duplicate_ids, "purchase_id", "shared"
    ), {
        "purchase_unknown_user": is_null("member"),
        "purchase_unknown_offer": is_null("dispfrom"),
        "purchase_outside_display": ~col("i_date").between(
            col("dispfrom"), col("dispend")
        ),
        "purchase_shared_id": col("shared"),
    }

    yield tables.visits, _flag_unknown_ids(
        tables.visits, user_id=users, offer_id=offers
    ), {
        "visit_no_user": is_null("user_id"),
        "visit_unknown_user": col("unknown_user_id"),
        "visit_unknown_offer": is_null("offer_id") | col("unknown_offer_id"),
    }

    flagged_listings = _flag_known_keys(
        listings, tables.locations, "pref_name", "located"
    )
    yield listings, _flag_known_keys(
        flagged_listings, offers, "offer_id", "on_offer"
    ), {
        "listing_unknown_offer": is_null("on_offer"),
        "listing_unlocated": is_null("located"),
    }

    flagged_offers = _flag_known_keys(offers, tables.locations, "pref_name", "located")
    yield offers, _flag_known_keys(
        flagged_offers, listings.select("offer_id").distinct(), "offer_id", "listed"
    ), {
        "offer_unlisted": is_null("listed"),
        "offer_unlocated": is_null("located"),
        "offer_display_backwards": col("dispend") < col("dispfrom"),
    }

    flagged_users = _flag_known_keys(users, tables.locations, "pref_name", "located")
    yield users, _flag_known_keys(
        flagged_users, tables.roster, "user_id", "on_roster"
    ), {
        "user_unlocated": is_null("located"),
        "user_membership_backwards": col("withdraw_date") < col("reg_date"),
        "user_not_on_roster": is_null("on_roster"),
    }

    yield tables.roster, _flag_known_keys(tables.roster, users, "user_id", "member"), {
        "roster_unknown_user": is_null("member")
    }


@leaves_no_scratch
def source_integrity_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count, per integrity rule, the source rows that the dataset jobs would drop or mislabel.

    The invalid rows are written to a separate table as JSON, along with the rule they violate.
    """
    violations, checked_counts = [], []
    for source, joined, rules in _build_integrity_rules(
        open_tables(spark, data_dir).require(*CHECKED_TABLES)
    ):
        violated_rules = array(
            *(when(condition, rule) for rule, condition in rules.items())
        )
        record = to_json(
            struct(*source.columns),
            {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
        )
        invalid_rows = joined.withColumn("rule", explode(violated_rules)).where(
            col("rule").isNotNull()
        )
        violations.append(invalid_rows.select("rule", record.alias("record")))
        checked_counts.append(
            source.agg(count("*").alias("checked_rows")).withColumn(
                "rule", explode(lit(list(rules)))
            )
        )

    stored = store(
        union_by_name(violations),
        f"{resolve_output_root(spark, output_dir)}/integrity_violations",
    )
    violation_counts = stored.groupBy("rule").agg(count("*").alias("bad_rows"))
    return (
        union_by_name(checked_counts).join(violation_counts, "rule", "left").fillna(0)
    )


def _count_column_values(melted_tables: dict[str, DataFrame]) -> DataFrame:
    combined = union_by_name(
        df.withColumn("table_name", lit(name)) for name, df in melted_tables.items()
    )
    return combined.groupBy("table_name", "column_name", "value").agg(
        count("*").alias("n_rows")
    )


def untranslated_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the terms missing from their translation dictionary, with the number of affected rows."""
    tables = open_tables(spark, data_dir).require(*TRANSLATED_TABLES)
    melted_tables = {
        name: melt(
            tables[name],
            [
                column
                for column in tables[name].columns
                if column in DICTIONARY_BY_COLUMN
            ],
        )
        for name in TRANSLATED_TABLES
    }
    dictionary_lookup = map_from_arrays(
        lit(list(DICTIONARY_BY_COLUMN)), lit(list(DICTIONARY_BY_COLUMN.values()))
    )
    terms = _count_column_values(melted_tables).select(
        "table_name",
        "column_name",
        col("value").alias("term"),
        dictionary_lookup[col("column_name")].alias("dictionary"),
        "n_rows",
    )
    translations = tables.translations.withColumnRenamed("jpn", "term")
    return terms.join(translations, ["dictionary", "term"], "left_anti").select(
        *terms.columns
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the values of every categorical column of users, offers and purchases."""
    tables = open_tables(spark, data_dir).require(*PROFILED_TABLES)
    group_keys = ["table_name", "column_name"]
    counts = _count_column_values(
        {
            name: melt(tables[name], categorical_columns(tables[name]))
            for name in PROFILED_TABLES
        }
    )
    ranked = number_rows(counts, [desc("n_rows"), "value"], "rank", group_keys)
    totals = ranked.groupBy(*group_keys).agg(F.sum("n_rows").alias("total"))
    # Safe to broadcast: there is one row per categorical column, so the schemas bound the size.
    return ranked.join(broadcast(totals), group_keys).select(
        *counts.columns,
        (col("n_rows") / col("total")).alias("share"),
        col("rank").cast("int"),
    )


def label_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile purchase records with purchase-flagged visits for each purchased user-offer pair.

    The content models are trained on the former and the visit model on the latter.
    """
    tables = open_tables(spark, data_dir)
    purchase_visits = tables.visits.where(
        (col("purchase_flg") == 1) & col("user_id").isNotNull()
    )
    # After the union, a null `i_date` distinguishes purchase records from visits.
    events = union_by_name(
        [
            tables.purchases.select(*PAIR_KEYS, "purchase_id"),
            purchase_visits.select(*PAIR_KEYS, "purchase_id", "i_date"),
        ]
    )
    purchase_count = col("n_purchases")
    visit_count = col("n_flagged")
    status = (
        when(visit_count == 0, "purchases_only")
        .when(purchase_count == 0, "visits_only")
        .when(purchase_count == visit_count, "agree")
        .otherwise("counts_differ")
    )
    return (
        events.distinct()
        .groupBy(*PAIR_KEYS)
        .agg(
            count_if(col("i_date").isNull()).alias("n_purchases"),
            count("i_date").alias("n_flagged"),
        )
        .withColumn("status", status)
    )
