"""Top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """Number rows 1..n within each group under ``order`` and keep ranks ``<= k`` (all when ``k`` is None).

    A ``row_number`` filter lets Spark cut each group to ``k`` rows before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w))
    return out if k is None else out.filter(F.col(rank_col) <= k)
