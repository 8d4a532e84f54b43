"""Helpers for building small test corpora. All text is synthetic, including the toxic and corrupted samples."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerrank.plain_sql import render_sql
from offerrank.sources.storage import create_small_dataframe

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}
SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni no ma mi mo".split(),
    "bb": "brü schu pfe zwi lich ung ber keit".split(),
    "cc": "да ну ро ве ли жу сто при".split(),
}
TOXIC_WORDS = ("blorgface", "snivelwort", "grumpkin")
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size score words shingles count n rank root bucket item span position fingerprint copies weight target row "
    "draw toxic digest payload dimensions class_id is_duplicate found sentence_ids ids rare word lang_pred _run"
).split()


def generate_words(rng: random.Random, length: int, lang: str = "aa") -> list[str]:
    """Generate random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(length)
    ]


def table(spark, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame for the named corpus table. Omitted trailing columns are null."""
    return create_small_dataframe(spark, rows, SCHEMAS[name]).repartition(3)


def make_documents(spark, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "documents", rows)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every corpus table as a Parquet file. Tables that are not provided are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_reference_sql(
    data_dir: str, statement: str, **extra_tables: pa.Table
) -> pa.Table:
    """Run one of the library's reference SQL statements in DuckDB against the corpus tables in `data_dir`."""
    connection = duckdb.connect()
    for name, arrow_table in (
        {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in SCHEMAS}
        | extra_tables
    ).items():
        connection.register(name, arrow_table)
    return connection.sql(render_sql(statement)).to_arrow_table()


def count_shingles(words: list[str], size: int = 5) -> Counter:
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / max((left | right).total(), 1)
