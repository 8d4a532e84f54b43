"""Schema definitions for the source tables."""

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]

PAIR_KEYS = ["user_id", "offer_id"]
ID_COLUMNS = ("user_id", "offer_id", "purchase_id")
OFFER_CATEGORY_COLUMNS = (
    "capsule_text",
    "genre_name",
    "large_area_name",
    "pref_name",
    "small_area_name",
)
USABLE_DAY_COLUMNS = tuple(
    f"usable_date_{day}"
    for day in (
        "mon",
        "tue",
        "wed",
        "thu",
        "fri",
        "sat",
        "sun",
        "holiday",
        "before_holiday",
    )
)
# The only visit log columns that the models need.
VISIT_CORE_COLUMNS = ("user_id", "offer_id", "i_date", "purchase_flg")

# Maps each column of Japanese names to its translation dictionary.
DICTIONARY_BY_COLUMN = {
    "capsule_text": "capsule_text",
    "genre_name": "genre",
    "large_area_name": "big_area_name",
    "pref_name": "pref",
    "small_area_name": "small_area_name",
    "prefectual_office": "pref_office",
}

OFFERS_SCHEMA: Schema = {
    "offer_id": "string",
    "capsule_text": "string",
    "genre_name": "string",
    "price_rate": "bigint",
    "catalog_price": "bigint",
    "discount_price": "bigint",
    "dispfrom": "timestamp_ntz",
    "dispend": "timestamp_ntz",
    "dispperiod": "bigint",
    "validfrom": "timestamp_ntz",
    "validend": "timestamp_ntz",
    "validperiod": "bigint",
    **dict.fromkeys(USABLE_DAY_COLUMNS, "tinyint"),
    "large_area_name": "string",
    "pref_name": "string",
    "small_area_name": "string",
}
OFFER_AREAS_SCHEMA: Schema = {
    "offer_id": "string",
    "pref_name": "string",
    "small_area_name": "string",
}
PURCHASES_SCHEMA: Schema = {
    "purchase_id": "string",
    "user_id": "string",
    "offer_id": "string",
    "i_date": "timestamp_ntz",
    "item_count": "bigint",
    "small_area_name": "string",
}

SCHEMAS: Mapping[str, Schema] = {
    "users": {
        "user_id": "string",
        "reg_date": "timestamp_ntz",
        "sex_id": "string",
        "age": "smallint",
        "withdraw_date": "timestamp_ntz",
        "pref_name": "string",
    },
    "roster": {"user_id": "string", "line_no": "bigint"},
    "offers_train": OFFERS_SCHEMA,
    "offers_test": OFFERS_SCHEMA,
    "offer_areas_train": OFFER_AREAS_SCHEMA,
    "offer_areas_test": OFFER_AREAS_SCHEMA,
    "purchases": PURCHASES_SCHEMA,
    "visits": {
        "offer_id": "string",
        "user_id": "string",
        "i_date": "timestamp_ntz",
        "purchase_flg": "tinyint",
        "purchase_id": "string",
        "session_id": "string",
        "page_serial": "int",
        "referrer": "string",
        "received_at": "timestamp_ntz",
    },
    "locations": {
        "pref_name": "string",
        "prefectual_office": "string",
        "latitude": "double",
        "longitude": "double",
    },
    "translations": {"dictionary": "string", "jpn": "string", "en": "string"},
    "offer_files": {
        "file_id": "bigint",
        "delivered_at": "timestamp_ntz",
        "body": "string",
    },
    "test_week_purchases": PURCHASES_SCHEMA,
    "list_files": {"file_id": "bigint", "delivery": "string", "body": "string"},
}

# Maps lowercase header names in the site's CSV exports to column names, where the two differ.
OFFER_ALIASES = {"coupon_id_hash": "offer_id", "ken_name": "pref_name"}
HEADER_ALIASES = {
    **OFFER_ALIASES,
    "user_id_hash": "user_id",
    "view_coupon_id_hash": "offer_id",
    "purchaseid_hash": "purchase_id",
}


class SourceError(ValueError):
    """Raised when a source is missing or does not match its declared schema."""


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def project_schema(table: str, columns: Iterable[str]) -> Schema:
    """Return a source table's schema restricted to `columns`."""
    return {name: SCHEMAS[table][name] for name in columns}
