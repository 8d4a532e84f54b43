"""Ingestion of delivered offer files, stored in a table as CSV text, each with its own header."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    greatest,
    isnull,
    length,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    try_element_at,
    when,
)

from offerrank.operators.skew import spread
from offerrank.sources.csv_files import BYTE_ORDER_MARK, MISSING_MARK
from offerrank.sources.schemas import OFFER_ALIASES, OFFERS_SCHEMA
from offerrank.sources.storage import materialize, resolve_output_root, store
from offerrank.sources.tables import open_tables

REQUIRED_COLUMNS = ("offer_id", "dispfrom", "dispend")
# Lineage columns identifying a record's source. Sorting by them orders an offer's records from oldest to newest.
LINEAGE_SCHEMA = {
    "delivered_at": "timestamp_ntz",
    "file_id": "bigint",
    "line_no": "int",
}
REJECTED_SCHEMA = {
    "file_id": "bigint",
    "line_no": "int",
    "status": "string",
    "raw_line": "string",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


class OfferRecords(NamedTuple):
    """Accepted typed records with their `LINEAGE_SCHEMA` columns, and rejected lines in `REJECTED_SCHEMA`."""

    accepted: DataFrame
    rejected: DataFrame


def parse_offer_files(files: DataFrame) -> OfferRecords:
    """Split the files into lines and validate each independently, so a malformed line does not affect the others.

    A rejected line gets the first `status` that applies: `bad_shape` (malformed quoting or a wrong
    field count), `bad_value` (an invalid number or timestamp) or `missing_required`.
    """
    lines = split(regexp_replace("body", rf"\A{BYTE_ORDER_MARK}", ""), r"\r?\n")
    field_indices = array(
        *(array_position("header", name).cast("int") - 1 for name in OFFERS_SCHEMA)
    )
    records = (
        files.withColumn("lines", lines)
        .withColumn(
            "header", transform(_fields(col("lines")[0]), _normalize_column_name)
        )
        .withColumns({"width": array_size("header"), "places": field_indices})
        .select(
            "delivered_at",
            "file_id",
            "width",
            "places",
            posexplode("lines").alias("line_no", "raw_line"),
        )
        .withColumn("line_no", col("line_no") + 1)
        .where((col("line_no") > 1) & (col("raw_line") != ""))
    )
    raw_values = {
        name: get("fields", col("places")[i]) for i, name in enumerate(OFFERS_SCHEMA)
    }
    typed_df = (
        spread(records, "file_id", "line_no")
        .withColumn("fields", _fields(col("raw_line")))
        .withColumns(
            {
                name: _strict_cast(raw_values[name], dtype)
                for name, dtype in OFFERS_SCHEMA.items()
            }
        )
    )
    cast_failures = [
        raw_values[name].isNotNull() & isnull(name)
        for name, dtype in OFFERS_SCHEMA.items()
        if dtype != "string"
    ]
    status = (
        when(coalesce(array_size("fields") != col("width"), lit(True)), "bad_shape")
        .when(greatest(*cast_failures), "bad_value")
        .when(greatest(*map(isnull, REQUIRED_COLUMNS)), "missing_required")
        .otherwise("ok")
    )
    is_ok = col("status") == "ok"
    status_df = materialize(
        typed_df.withColumn("status", status).select(
            *LINEAGE_SCHEMA,
            *OFFERS_SCHEMA,
            "status",
            when(~is_ok, col("raw_line")).alias("raw_line"),
        )
    )
    return OfferRecords(
        status_df.where(is_ok).select(*OFFERS_SCHEMA, *LINEAGE_SCHEMA),
        status_df.where(~is_ok).select(*REJECTED_SCHEMA),
    )


def _fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, with missing values as null. Return null if the quoting is malformed."""

    def parse_field(field: Column) -> Column:
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        is_missing = field.isin("", '""', MISSING_MARK, f'"{MISSING_MARK}"')
        return (
            when(is_missing, None)
            .when(field.startswith('"'), unquoted)
            .otherwise(field)
        )

    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1)
    return when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        transform(fields, parse_field),
    )


def _normalize_column_name(header_field: Column) -> Column:
    aliases = map_from_arrays(
        lit(list(OFFER_ALIASES)), lit(list(OFFER_ALIASES.values()))
    )
    return coalesce(try_element_at(aliases, lower(header_field)), lower(header_field))


def _strict_cast(text: Column, dtype: str) -> Column:
    """Cast `text` to `dtype`, or null if malformed. Spark's cast alone would accept spaces, fractions and partial dates."""
    if dtype == "string":
        return text
    return when(
        text.rlike(
            _TIMESTAMP_PATTERN if dtype == "timestamp_ntz" else _INTEGER_PATTERN
        ),
        text.try_cast(dtype),
    )


def offer_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the delivered files into a typed table and a quarantine table; return every line with its status."""
    records = parse_offer_files(open_tables(spark, data_dir).offer_files)
    output_root = resolve_output_root(spark, output_dir)
    accepted = store(records.accepted, f"{output_root}/accepted_offers").withColumn(
        "status", lit("ok")
    )
    rejected = store(records.rejected, f"{output_root}/quarantined_lines")
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        "file_id", "line_no", "status", *OFFERS_SCHEMA
    )
