"""Keep one row per key under a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row under ``order`` (e.g. ``[F.col("fetch_id").desc()]``).

    Written as ``row_number() = 1`` so Spark inserts a group limit below the shuffle: each map task
    keeps only its best row per key before exchanging, the distributed form of a map-side combine.
    ``order`` should make the survivor unique; callers append tie-breakers for full determinism.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)
