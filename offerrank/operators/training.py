"""Training data preparation: time-based splits, class weights and seeded shuffles."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when, xxhash64

from offerrank.functions.times import timestamp_ntz_literal
from offerrank.operators.numbering import number_rows


@dataclass(frozen=True)
class TimeSplit:
    """Train/validation split by the time an offer was first displayed.

    The training period runs for `weeks` weeks from `start`. All later offers are used for validation.
    """

    start: datetime = datetime(2012, 1, 8)
    weeks: int = 23

    @property
    def end(self) -> datetime:
        return self.start + timedelta(weeks=self.weeks)

    def is_train(self, time_col: str = "dispfrom") -> Column:
        return (col(time_col) >= timestamp_ntz_literal(self.start)) & (
            col(time_col) < timestamp_ntz_literal(self.end)
        )

    def is_valid(self, time_col: str = "dispfrom") -> Column:
        return col(time_col) >= timestamp_ntz_literal(self.end)

    def label(self, time_col: str = "dispfrom") -> Column:
        """Return the split name: 'train', 'valid', or 'dropped' if the time is null or before `start`."""
        return (
            when(self.is_train(time_col), "train")
            .when(self.is_valid(time_col), "valid")
            .otherwise("dropped")
        )


DEFAULT_SPLIT = TimeSplit()


def class_counts(df: DataFrame, label_col: str) -> tuple[int, int]:
    """Return the row counts for labels 0 and 1."""
    return tuple(
        df.agg(count_if(col(label_col) == 0), count_if(col(label_col) == 1)).first()
    )


def balanced_weight(label_col: str, counts: tuple[int, int]) -> Column:
    """Return sample weights with a mean of 1 that give each non-empty class the same total weight."""
    num_classes = sum(count > 0 for count in counts)
    negative_weight, positive_weight = (
        sum(counts) / (num_classes * count) if count else 0.0 for count in counts
    )
    return when(col(label_col) == 1, positive_weight).otherwise(negative_weight)


def shuffle(df: DataFrame, id_cols: Sequence[str], seed: int) -> DataFrame:
    """Add `row_pos`, the row's position in a permutation determined only by the unique key `id_cols` and `seed`."""
    hashed = df.withColumn("_draw", xxhash64(lit(seed), *id_cols))
    return number_rows(hashed, ["_draw", *id_cols], "row_pos").drop("_draw")
