"""Partial-column upserts.

Inserting a new key copies every column; updating an existing key replaces only the listed columns,
nulls included. A null in the source overwrites, so this is not ``coalesce``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str], update_cols: Sequence[str]) -> DataFrame:
    """Apply one source batch to a target table (one row per key on both sides)."""
    cols = [c for c in target.columns]
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("__in_t"))
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("__in_s"))
    cond = [F.col(f"t_{k}").eqNullSafe(F.col(f"s_{k}")) for k in key]
    joined = t.join(s, on=cond, how="full_outer")
    in_s = F.col("__in_s").isNotNull()
    in_t = F.col("__in_t").isNotNull()
    out = []
    for c in cols:
        if c in key:
            out.append(F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
        elif c in update_cols:
            out.append(F.when(in_s, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
    return joined.select(*out)


def upsert_batches(batches: DataFrame, key: Sequence[str], batch_col: str, update_cols: Sequence[str]) -> DataFrame:
    """Apply every batch in ``batch_col`` order to an empty table, in one aggregation.

    Folding the batches one by one has a closed form: a key's insert-only columns come from the first
    batch that holds the key (its insertion), and its update columns from the last batch that holds it
    (the last write wins, nulls included). Each key must appear at most once per batch. One shuffle on
    the key with partial aggregation, whatever the number of batches.
    """
    other = [c for c in batches.columns if c not in key and c != batch_col and c not in update_cols]
    upd = [c for c in batches.columns if c in update_cols]
    agg = []
    if other:
        agg.append(F.min_by(F.struct(*other), F.col(batch_col)).alias("__first"))
    if upd:
        agg.append(F.max_by(F.struct(*upd), F.col(batch_col)).alias("__last"))
    merged = batches.groupBy(*key).agg(*agg)
    order = [c for c in batches.columns if c != batch_col]
    return merged.select(
        *[
            F.col(c) if c in key else F.col(f"__last.{c}") if c in upd else F.col(f"__first.{c}")
            for c in order
        ]
    )
