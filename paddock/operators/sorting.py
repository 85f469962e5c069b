"""Sorting with nulls always last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last(column: str, ascending: bool = True) -> Column:
    """Sort key of a column in either direction with nulls at the end."""
    return F.col(column).asc_nulls_last() if ascending else F.col(column).desc_nulls_last()


def sort_nulls_last(df: DataFrame, column: str, ascending: bool = True, tie_break: tuple[str, ...] = ()) -> DataFrame:
    """Sort on any column in either direction with nulls last; ``tie_break`` columns make it total.

    A global sort range-partitions the rows, so it scales with the data (no single-task sort).
    """
    return df.orderBy(nulls_last(column, ascending), *map(nulls_last, tie_break))
