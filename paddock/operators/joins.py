"""As-of and nearest-value joins expressed with windows and equi-joins (no Cartesian products)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SIDE = "__side"
_T = "__t"
_L = "__left"
_R = "__right"


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    right_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Backward, inclusive as-of join.

    Each ``left`` row gets the ``right_cols`` of the latest ``right`` row with the same ``by`` keys and
    ``right_time <= left_time``. Both sides are unioned and sorted once per ``by`` group; a running
    ``last(ignorenulls)`` carries the latest right row forward. Right rows sort before left rows at
    equal times, so an event at exactly the left time counts. Rows with a null time on either side
    are dropped first. One shuffle on ``by`` replaces the join-all-earlier-then-rank form.
    ``how='left'`` keeps left rows with no match (right columns null).
    """
    left_cols = list(left.columns)
    l = left.filter(F.col(left_time).isNotNull()).select(
        *[F.col(k) for k in by],
        F.col(left_time).alias(_T),
        F.lit(1).alias(_SIDE),
        F.struct(*[F.col(c) for c in left_cols]).alias(_L),
    )
    r = right.filter(F.col(right_time).isNotNull()).select(
        *[F.col(k) for k in by],
        F.col(right_time).alias(_T),
        F.lit(0).alias(_SIDE),
        F.struct(*[F.col(c) for c in right_cols]).alias(_R),
    )
    both = l.unionByName(r, allowMissingColumns=True)
    w = (
        Window.partitionBy(*by)
        .orderBy(F.col(_T), F.col(_SIDE))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = both.withColumn("__match", F.last(F.col(_R), ignorenulls=True).over(w)).filter(F.col(_SIDE) == 1)
    if how == "inner":
        carried = carried.filter(F.col("__match").isNotNull())
    return carried.select(
        *[F.col(f"{_L}.{c}").alias(c) for c in left_cols],
        *[F.col(f"__match.{c}").alias(c) for c in right_cols],
    )


def nearest_match(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_value: Column,
    right_value: str,
    max_distance: int,
    left_key: Sequence[str],
    tie_break: Sequence[Column] = (),
) -> DataFrame:
    """Match each ``left`` row to the ``right`` row of the same ``by`` keys whose integer ``right_value``
    is nearest to ``left_value``, within ``max_distance``.

    The band is expanded into ``2 * max_distance + 1`` exact probe values, so the join is a pure
    equi-join (hash or sort-merge) whatever the size of a ``by`` group. Returns the left rows that
    matched, with the right columns and ``__distance``; one row per ``left_key``.
    """
    offsets = F.array(*[F.lit(i) for i in range(-max_distance, max_distance + 1)])
    probes = left.withColumn("__offset", F.explode(offsets)).withColumn(
        "__probe", left_value + F.col("__offset")
    )
    joined = probes.join(
        right.withColumnRenamed(right_value, "__probe"),
        on=[*by, "__probe"],
        how="inner",
    ).withColumn("__distance", F.abs(F.col("__offset")))
    w = Window.partitionBy(*left_key).orderBy(F.col("__distance"), *tie_break)
    return (
        joined.withColumn("__rn", F.row_number().over(w))
        .filter(F.col("__rn") == 1)
        .drop("__rn", "__offset")
        .withColumnRenamed("__probe", right_value)
    )
