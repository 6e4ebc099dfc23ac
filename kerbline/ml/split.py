"""Split ordered rows into train, validation and test sets of exact sizes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.expressions import derive_columns, first_match, aliased_columns
from kerbline.operators.sequences import get_sort_keys_at, with_row_numbers


@dataclass(frozen=True)
class Shares:
    """The fraction of rows assigned to each split."""

    train: float = 0.70
    validation: float = 0.15
    test: float = 0.15

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or abs(sum(astuple(self)) - 1) > 1e-9:
            raise ValueError(
                f"Shares must not be negative and must add up to 1: {self}"
            )

    def ends(self, row_count: int, keep_test: bool = False) -> dict[str, int]:
        """Return the last row number of the train split and of the validation split.

        Sizes are computed with exact arithmetic and rounded half to even. With `keep_test` and at least three
        rows, if the test split would be empty, the validation and test splits get one row each instead.
        """
        train_size, validation_size = (
            round(Fraction(str(share)) * row_count)
            for share in (self.train, self.validation)
        )
        if keep_test and train_size + validation_size >= row_count > 2:
            train_size, validation_size = row_count - 2, 1
        return {
            "train": train_size,
            "validation": min(train_size + validation_size, row_count),
        }


DEFAULT_SHARES = Shares()


def with_numbered_split(
    df: DataFrame, order: Sequence[str], shares: Shares = DEFAULT_SHARES
) -> DataFrame:
    """Add `row_no` and `split` columns. The input is scanned several times, so it should be materialized."""
    split_conditions = {
        name: f"row_no <= {end}" for name, end in shares.ends(df.count()).items()
    }
    return derive_columns(
        with_row_numbers(df, order),
        {"split": first_match(split_conditions, otherwise="test")},
    )


def with_split(
    df: DataFrame,
    order: Sequence[str],
    shares: Shares = DEFAULT_SHARES,
    keep_test: bool = False,
) -> DataFrame:
    """Add `split` to a materialized table, comparing sort keys with the split boundaries to avoid a shuffle."""
    split_ends = {
        name: end for name, end in shares.ends(df.count(), keep_test).items() if end > 0
    }
    boundary_keys = get_sort_keys_at(df, order, split_ends.values())
    split_column = F.lit("test")
    for name, end in reversed(split_ends.items()):
        split_column = F.when(F.struct(*order) <= boundary_keys[end], name).otherwise(
            split_column
        )
    return df.withColumn("split", split_column)


def summarize_splits(df: DataFrame, time_column: str = "event_ts") -> DataFrame:
    """Return the row count and time range of each split."""
    return df.groupBy("split").agg(
        *aliased_columns(
            {
                "row_count": "count(*)",
                "first_time": f"min({time_column})",
                "last_time": f"max({time_column})",
            }
        )
    )


def filter_train_rows(df: DataFrame) -> DataFrame:
    return df.filter("split = 'train'")
