"""Shards along a Hilbert curve over several metadata columns.

Rows that are close in all the columns get close places on the curve. A run of the curve therefore
covers a narrow range of every column, and readers that filter on any of them skip most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import ranked, read_table, sql_type, stored

SHARDS = 40
#: Each column is cut into 2 ** BITS ranges that hold about as many rows each.
BITS = 5
#: Distinct strings whose counts are added up in one task.
STRINGS = 1_000_000


def text_order(rows: DataFrame, column: str, bits: int = BITS, strings: int = STRINGS) -> Column:
    """A number that orders strings: how many cut points, taken from whole strings, are not above them.

    The cut points are the quantiles of all rows. Each distinct string is counted once and only the cut points
    reach the driver, with one total per ``strings`` distinct strings. Nulls count as empty.
    """
    text = F.coalesce(column, F.lit(""))
    counts = ranked(rows.groupBy(text.alias("text")).agg(F.count("*").alias("n")), ["text"], "string-counts")
    counts = counts.withColumn("part", F.expr(f"cast(rank div {strings} as int)"))
    sizes = [r["n"] for r in counts.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()]
    if not sizes:
        return F.lit(0.0)
    before = [sum(sizes[:part]) for part in range(len(sizes))]
    end = F.get(F.lit(before), F.col("part")) + F.sum("n").over(Window.partitionBy("part").orderBy("rank"))
    quantiles = F.lit([sum(sizes) * i // 2**bits for i in range(1, 2**bits)])
    holds = F.exists(quantiles, lambda place: (place < F.col("end")) & (place >= F.col("end") - F.col("n")))
    cuts = counts.withColumn("end", end).where(holds).select("text").collect()
    return sum(((text >= F.lit(cut)).cast("double") for cut, in cuts), F.lit(0.0))


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, whose columns are coordinates below
    ``2 ** bits`` (Skilling's transform: undo the excess rotations, then Gray-decode)."""
    x = cells.T.astype(np.int64).copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        low = q - 1
        for axis in x:
            turned = (axis & q) != 0
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = top
    while q > 1:
        flip ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis >> bit & 1)
    return place


def curve_order(rows: DataFrame, dimensions: list[str], bits: int = BITS) -> Column:
    """Place on the curve of each row by numeric columns, each cut at its own quantiles.

    Only the cut points, ``2 ** bits - 1`` per column, reach the driver. Nulls take the first range.
    """
    shares = [i / 2**bits for i in range(1, 2**bits)]
    found = rows.agg(*(F.percentile_approx(c, shares, 10_000).alias(c) for c in dimensions)).first()
    cuts = [np.unique(np.array(found[c] or [], dtype=float)) for c in dimensions]

    @F.pandas_udf("long")
    def place(values: pd.DataFrame) -> pd.Series:
        cells = [np.searchsorted(cut, values[c].fillna(-np.inf).to_numpy(), side="right") for c, cut in zip(dimensions, cuts)]
        return pd.Series(hilbert_index(np.stack(cells, axis=1), bits))

    return place(F.struct(*dimensions))


def curve_shards(documents: DataFrame, dimensions: dict[str, Column], shards: int = SHARDS) -> DataFrame:
    """Assign each document a shard and a slot in it by cutting the curve into runs of equal count.

    Counts of shards differ by one row at most. Documents in one cell of the curve are ordered by
    their text's checksum, so copies stand together, then by id. Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
                            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
                            *(c.alias(f"dimension_{n}") for n, c in dimensions.items()))
    rows = stored(rows, "document-metadata")
    names = [c for c in rows.columns if c.startswith("dimension_")]
    rows = rows.withColumns({c: text_order(rows, c) if sql_type(rows, c) == "string" else F.col(c).cast("double") for c in names})
    rows = ranked(rows.withColumn("curve", curve_order(rows, names)).drop(*names), ["curve", "text_crc32", "doc_id"], "curve-order")
    total = rows.count()
    shard = F.expr(f"cast(rank * {shards} div {max(total, 1)} as int)")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return rows.withColumn("shard", shard).withColumn("slot", F.col("rank") - first)


def write_shards(documents: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write the documents as one sorted Parquet file per shard, under ``path/shard=N``."""
    rows = documents.join(assigned.select("doc_id", F.col("shard").alias("_shard"), F.col("slot").alias("_slot")), "doc_id")
    shards = rows.repartition("_shard").sortWithinPartitions("_shard", "_slot")
    shards.drop("_slot").withColumnRenamed("_shard", "shard").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards along a curve over source, language and length."""
    shards = curve_shards(read_table(spark, folder, "documents"), {
        "source": F.col("source"), "lang": F.col("lang"), "length": F.col("n_chars")})
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")
