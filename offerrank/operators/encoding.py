"""Feature layouts that map numeric columns and categorical levels to vector slots."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    exists,
    expr,
    from_json,
    lit,
    to_json,
    unwrap_udt,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, LongType

from offerrank.operators.cleaning import melt
from offerrank.sources.storage import create_small_dataframe
from offerrank.sources.wide_files import WideTable

# A layout is held in memory as part of a model. Columns with higher cardinality are not considered categorical.
MAX_LEVELS = 1 << 18

_LAYOUT_SCHEMA = "slot int, name string, column_name string, value string"


@dataclass(frozen=True)
class Layout:
    """The `(column, level)` pair for each feature vector slot. The level is None for numeric features."""

    slots: tuple[tuple[str, str | None], ...]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        categorical_cols: Sequence[str],
        numeric_cols: Sequence[str] = (),
    ) -> "Layout":
        """Assign slots to `numeric_cols`, then to each categorical column's non-null values in code point order."""
        levels = (
            melt(df, categorical_cols)
            .distinct()
            .orderBy("column_name", "value")
            .take(MAX_LEVELS + 1)
        )
        if len(levels) > MAX_LEVELS:
            raise ValueError(
                f"{', '.join(categorical_cols)} hold more than {MAX_LEVELS} distinct values"
            )
        levels.sort(key=lambda level: categorical_cols.index(level.column_name))
        return cls((*((column, None) for column in numeric_cols), *map(tuple, levels)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Layout":
        rows = spark.read.schema(_LAYOUT_SCHEMA).parquet(path).collect()
        return cls(tuple((row.column_name, row.value) for row in sorted(rows)))

    def save(self, spark: SparkSession, path: str) -> None:
        self.table(spark).write.parquet(path, "overwrite")

    def __len__(self) -> int:
        return len(self.slots)

    @property
    def names(self) -> list[str]:
        """Feature names: `<column>` for numeric features and `<column>_<level>` for categorical levels."""
        return [
            column if level is None else f"{column}_{level}"
            for column, level in self.slots
        ]

    def column_names(self) -> dict[int, str]:
        """Map each categorical slot to a sanitized column name that is unique even when case is ignored."""
        sanitized = {
            slot: re.sub(r"[\W_]+", "_", f"{column}_{level}")
            for slot, (column, level) in enumerate(self.slots)
            if level is not None
        }
        counts = Counter(name.casefold() for name in sanitized.values())
        return {
            slot: name if counts[name.casefold()] == 1 else f"{name}__{slot}"
            for slot, name in sanitized.items()
        }

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per slot: `slot`, `name`, `column_name` and `value`."""
        rows = [
            (slot, name, *feature)
            for slot, (name, feature) in enumerate(zip(self.names, self.slots))
        ]
        return create_small_dataframe(spark, rows, _LAYOUT_SCHEMA)

    def slots_of(self, column: str) -> range:
        """Return the contiguous range of slots assigned to `column`."""
        indices = [
            slot
            for slot, (slot_column, _) in enumerate(self.slots)
            if slot_column == column
        ]
        return range(indices[0], indices[-1] + 1) if indices else range(0)


def _slot_names_sql(categorical_cols: Sequence[str]) -> str:
    """Return a SQL expression for the array of a row's slot names, skipping null values."""
    names = ", ".join(f"concat('{column}_', {column})" for column in categorical_cols)
    return f"array_compact(array({names}))"


def build_feature_pipeline(layout: Layout, missing: float) -> PipelineModel:
    """Build a pipeline that assembles the `features` vector and can be saved with a model, including its vocabulary.

    Null numeric values are imputed with `missing`. Null or unseen levels set no indicator.
    """
    numeric_cols = [column for column, level in layout.slots if level is None]
    categorical_cols = list(
        dict.fromkeys(column for column, level in layout.slots if level is not None)
    )
    input_cols = [f"input_{name}" for name in numeric_cols]
    select_exprs = [
        f"coalesce(CAST({name} AS DOUBLE), {missing}) AS input_{name}"
        for name in numeric_cols
    ]
    encoders = []
    if categorical_cols:
        select_exprs.append(f"{_slot_names_sql(categorical_cols)} AS levels")
        encoders.append(
            CountVectorizerModel.from_vocabulary(
                layout.names[len(numeric_cols) :], "levels", "indicators"
            )
        )
        input_cols.append("indicators")
    preprocessor = SQLTransformer(
        statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"
    )
    return PipelineModel(
        [
            preprocessor,
            *encoders,
            VectorAssembler(inputCols=input_cols, outputCol="features"),
        ]
    )


def one_hot_encode(
    df: DataFrame, layout: Layout, categorical_cols: Sequence[str]
) -> DataFrame:
    """Add `hot_slots` in ascending order and the matching `hot_names`. Nulls and unseen values set no slot."""
    if not layout:
        empty_cols = {
            "hot_slots": array().cast("array<int>"),
            "hot_names": array().cast("array<string>"),
        }
        return df.withColumns(empty_cols)

    def get_name_if_known(column: str) -> Column:
        slot_range = layout.slots_of(column)
        is_known = exists(
            "hot_slots",
            lambda slot: (slot >= slot_range.start) & (slot < slot_range.stop),
        )
        return when(is_known, concat(lit(f"{column}_"), column))

    encoder = CountVectorizerModel.from_vocabulary(
        layout.names, "_levels", "_indicators"
    )
    return (
        encoder.transform(
            df.withColumn("_levels", expr(_slot_names_sql(categorical_cols)))
        )
        .withColumn("hot_slots", unwrap_udt("_indicators")["indices"])
        .withColumn(
            "hot_names", array_compact(array(*map(get_name_if_known, categorical_cols)))
        )
        .drop("_levels", "_indicators")
    )


def as_ml_vector(df: DataFrame, size: int, output_col: str) -> DataFrame:
    """Replace the `slots` and `slot_values` arrays with a sparse MLlib vector."""
    # Spark has no function to build a sparse vector, but it can parse one from its serialized form.
    vector_struct = expr(
        f"named_struct('type', 0, 'size', {size}, 'indices', slots, 'values', slot_values)"
    )
    parsed = from_json(to_json(array(vector_struct)), ArrayType(VectorUDT()))
    return df.withColumn(output_col, parsed[0]).drop("slots", "slot_values")


def as_flat_columns(df: DataFrame, layout: Layout) -> WideTable:
    """Replace the `slots` and `slot_values` arrays with one zero-filled count column per level."""
    names = layout.column_names()
    # Numeric slots map to an extra last matrix row, which is discarded.
    slot_to_index = np.full(len(layout), len(names))
    slot_to_index[list(names)] = range(len(names))

    def build_count_matrix(batch: pa.RecordBatch) -> np.ndarray:
        matrix = np.zeros((len(names) + 1, batch.num_rows), np.int64)
        slots, values = (
            batch[name].flatten().to_numpy() for name in ("slots", "slot_values")
        )
        record_indices = np.repeat(
            np.arange(batch.num_rows), batch["slots"].value_lengths().fill_null(0)
        )
        matrix[slot_to_index[slots], record_indices] = values
        return matrix[:-1]

    return WideTable(
        df,
        ("slots", "slot_values"),
        list(names.values()),
        LongType(),
        build_count_matrix,
    )


def as_indicator_columns(
    df: DataFrame, layout: Layout, categorical_cols: Sequence[str]
) -> WideTable:
    """Replace `categorical_cols` with one 0/1 column per level. Nulls and unseen values are encoded as all zeros."""
    names = layout.column_names()
    slots_by_column = groupby((layout.slots[slot] for slot in names), key=itemgetter(0))
    vocabularies = [
        (column, pa.array([level for _, level in slots], pa.string()))
        for column, slots in slots_by_column
    ]

    def build_indicator_matrix(batch: pa.RecordBatch) -> np.ndarray:
        matrix = np.zeros((len(names), batch.num_rows), np.int32)
        offset = 0
        for column, levels in vocabularies:
            level_indices = pc.index_in(batch[column], levels).fill_null(-1).to_numpy()
            matched_records = np.flatnonzero(level_indices >= 0)
            matrix[offset + level_indices[matched_records], matched_records] = 1
            offset += len(levels)
        return matrix

    return WideTable(
        df,
        categorical_cols,
        list(names.values()),
        IntegerType(),
        build_indicator_matrix,
    )
