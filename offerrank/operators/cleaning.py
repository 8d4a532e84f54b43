"""Translate, impute and count categorical values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from offerrank.sources.schemas import ID_COLUMNS


def translate_values(
    df: DataFrame, translations: DataFrame, dictionary_by_column: Mapping[str, str]
) -> DataFrame:
    """Translate each value to English with a single exact-match lookup. Unmatched values and nulls are unchanged."""
    # All columns share one lookup table with a row per term, so Spark builds it only once.
    terms = translations.groupBy(col("jpn").alias("_term")).agg(
        map_from_entries(collect_set(struct("dictionary", "en"))).alias("_forms")
    )
    for column, dictionary in dictionary_by_column.items():
        english = try_element_at("_forms", lit(dictionary))
        df = (
            df.join(terms, col(column) == col("_term"), "left")
            .withColumn(column, coalesce(english, column))
            .drop("_term", "_forms")
        )
    return df


def fill_with_mode(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls with the column's most frequent value, breaking ties by the lowest value."""
    counts = df.where(col(column).isNotNull()).groupBy(column).count()
    mode = counts.orderBy(desc("count"), column).first()
    return df.fillna({column: mode[column]}) if mode else df


def categorical_columns(df: DataFrame) -> list[str]:
    """Return the names of all string columns except ID columns."""
    return [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in ID_COLUMNS
    ]


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot `columns` into `column_name` and `value`, retaining the `keep` columns and dropping null values."""
    return df.unpivot(list(keep), list(columns), "column_name", "value").where(
        col("value").isNotNull()
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Count rows (`n_rows`) per non-null value of each of `columns`, grouped by `keep`, in a single pass."""
    return (
        melt(df, columns, keep)
        .groupBy(*keep, "column_name", "value")
        .agg(count("*").alias("n_rows"))
    )
