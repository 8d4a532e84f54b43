"""Join and deduplicate wide rows by id while shuffling their text as little as possible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct, to_json, xxhash64

from offerrank.operators.joins import broadcast_if_small


def broadcast_or_shuffle_join(
    df: DataFrame, lookup_df: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow, materialized `lookup_df`, by broadcast if its row count allows and by shuffle otherwise.

    Both sides of the shuffle join are plain scans, so adaptive query execution can split a hot key.
    """
    return df.join(broadcast_if_small(lookup_df, lookup_df.count()), key, how)


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null `key` and deduplicate the rest, keeping the row with the lowest hash per key."""
    df = df.where(col(key).isNotNull())
    if df.groupBy(key).count().where(col("count") > 1).isEmpty():
        return df
    row_structs = df.select(key, struct("*").alias("row"))
    return (
        row_structs.groupBy(key)
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
        .select("row.*")
    )


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return the `doc_id` and `text` columns, deduplicated with `deduplicate_by_key`."""
    return deduplicate_by_key(docs.select(col("doc_id").cast("bigint"), "text"))
