"""Parsing of recommendation lists from external recommenders, delivered as CSV text that may be malformed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    desc,
    get,
    lit,
    posexplode,
    replace,
    size,
    split,
    when,
)

from offerrank.operators.ranking import LIST_LENGTH, top_k
from offerrank.sources.csv_files import BYTE_ORDER_MARK
from offerrank.sources.delivery import DELIVERY_HEADER

DELIVERY_USER_KEYS = ["delivery", "user_id"]


def parse_list_lines(files: DataFrame) -> DataFrame:
    """Parse each file's first line and later non-empty lines, keyed by `delivery`, `file_id` and 1-based `line_no`.

    `kind` is `header` or `bad_header` for the first line. A later line is a `record` if it has exactly one comma,
    otherwise a `bad_line`. Double quotes are ignored. A record has a `user_id` and all its `offer_ids`.
    """
    lines = files.select(
        "delivery",
        "file_id",
        posexplode(split("body", r"\r?\n")).alias("place", "line"),
    )
    is_first_line = col("place") == 0
    unquoted = replace("line", lit('"'))
    header = ",".join(DELIVERY_HEADER.values())
    is_record = ~is_first_line & (size("fields") == 2)
    line_kind = (
        when(
            is_first_line,
            when(unquoted.isin(header, BYTE_ORDER_MARK + header), "header").otherwise(
                "bad_header"
            ),
        )
        .when(is_record, "record")
        .otherwise("bad_line")
    )
    return (
        lines.where(is_first_line | (col("line") != ""))
        .withColumn("fields", split(unquoted, ","))
        .select(
            "delivery",
            "file_id",
            (col("place") + 1).alias("line_no"),
            line_kind.alias("kind"),
            when(is_record, get("fields", 0)).alias("user_id"),
            when(is_record, array_remove(split(get("fields", 1), " "), "")).alias(
                "offer_ids"
            ),
        )
    )


def get_latest_lists(lines: DataFrame) -> DataFrame:
    """Return the first ten `offer_ids` of the latest record for each `delivery` and `user_id`."""
    latest_df = top_k(
        lines.where(col("kind") == "record"),
        DELIVERY_USER_KEYS,
        [desc("file_id"), desc("line_no")],
        k=1,
    )
    return latest_df.select(
        *DELIVERY_USER_KEYS, F.slice("offer_ids", 1, LIST_LENGTH).alias("offer_ids")
    )
