"""Best-fit-decreasing packing of a whole corpus into an id matrix.

The packing depends only on how many pieces there are of each length. One small plan, made from those
counts, therefore packs any number of pieces exactly as best-fit-decreasing over the sorted corpus
would; tasks then look their pieces up in it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import read_table, stored
from paddock.llm.token_ids import ROW_TOKENS, token_pieces, vocabulary


class CapacityTree:
    """A segment tree over free-space values; finds the least one in use that is large enough."""

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.size)

    def set(self, space: int, used: bool) -> None:
        node = space + self.size
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def least(self, need: int) -> int | None:
        """The least value in use that is at least ``need``."""
        node = need + self.size
        if self.used[node]:
            return need
        while node > 1:
            if node % 2 == 0 and self.used[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.used[2 * node] else 2 * node + 1
                return node - self.size
            node //= 2
        return None


class Run(NamedTuple):
    """Pieces of one length placed side by side: piece ``first_rank + i`` stands in row
    ``first_row + i // per_row``, ``i % per_row`` lengths after ``offset``."""

    length: int
    first_rank: int
    first_row: int
    per_row: int
    offset: int


def packing_plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Best-fit-decreasing for ``counts`` pieces of each length, as runs ordered by length and rank."""
    tree, open_rows = CapacityTree(capacity), [[] for _ in range(capacity + 1)]
    plan: list[Run] = []
    next_row = 0

    def put(space: int, first: int, rows: int) -> None:
        if space and rows:
            open_rows[space].append((first, rows))
            tree.set(space, True)

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            space = tree.least(length)
            if space is None:
                space, first, rows = capacity, next_row, -(-left // (capacity // length))
                next_row += rows
            else:
                first, rows = open_rows[space].pop()
                if not open_rows[space]:
                    tree.set(space, False)
            per_row = space // length
            placed = min(left, rows * per_row)
            plan.append(Run(length, rank, first, per_row, capacity - space))
            full, part = divmod(placed, per_row)
            put(space - per_row * length, first, full)
            if part:
                put(space - part * length, first + full, 1)
            put(space, first + full + bool(part), rows - full - bool(part))
            left, rank = left - placed, rank + placed
    return plan


def place_pieces(pieces: DataFrame, capacity: int = ROW_TOKENS) -> DataFrame:
    """Add ``row_id`` and ``offset`` to a stored table of pieces (see ``token_pieces``).

    Only one count per length reaches the driver, at most ``capacity`` numbers. Pieces are numbered
    within their length by the task that cut them plus the pieces of earlier tasks, so no length has
    to be gathered in one place.
    """
    by_chunk = pieces.groupBy("length", "chunk").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_chunk.select("length", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("chunk_start"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = np.array(packing_plan(counts, capacity), dtype=np.int64).reshape(-1, 5)
    runs = {int(n): plan[plan[:, 0] == n] for n in np.unique(plan[:, 0])}

    @F.pandas_udf("row_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
        for n, at in length.groupby(length).indices.items():
            own, ranks = runs[int(n)], rank.to_numpy()[at]
            run = own[np.searchsorted(own[:, 1], ranks, side="right") - 1]
            row[at] = run[:, 2] + (ranks - run[:, 1]) // run[:, 3]
            offset[at] = run[:, 4] + (ranks - run[:, 1]) % run[:, 3] * n
        return pd.DataFrame({"row_id": row, "offset": offset})

    numbered = pieces.join(starts, ["length", "chunk"]).withColumn("place", placed("length", F.col("chunk_start") + F.col("chunk_rank")))
    return numbered.select("*", "place.*").drop("place", "chunk", "chunk_rank", "chunk_start")


def id_matrix(placed: DataFrame, capacity: int = ROW_TOKENS, pad_id: int = 0) -> DataFrame:
    """One row of the matrix per ``row_id``, all of the same width.

    ``ids`` holds ``capacity`` little-endian 2-byte ids, padded at the end with ``pad_id``.
    ``cumulative_lengths`` starts at 0 and ends with the tokens in use. ``position_starts`` has, for
    each segment, the position its first token takes: 0 for a document's start, and the tokens before
    it for a later piece of a cut document. ``doc_ids`` names the segments' documents.
    """
    padding = F.lit(bytearray(pad_id.to_bytes(2, "little") * capacity))
    segment = F.struct("offset", "length", "start", "doc_id", "ids")
    full = F.col("length") == capacity  # such a piece is a row by itself and needn't be moved
    rows = placed.where(~full).groupBy("row_id").agg(F.array_sort(F.collect_list(segment)).alias("s"))
    rows = rows.union(placed.where(full).select("row_id", F.array(segment)))
    joined = F.aggregate("s", F.lit(bytearray()), lambda acc, x: F.concat(acc, x["ids"]))
    return rows.select(
        "row_id",
        F.substring(F.concat(joined, padding), 1, 2 * capacity).alias("ids"),
        F.concat(F.array(F.lit(0).cast("long")), F.transform("s", lambda x: x["offset"] + x["length"])).alias("cumulative_lengths"),
        F.transform("s", lambda x: x["start"]).alias("position_starts"),
        F.transform("s", lambda x: x["doc_id"]).alias("doc_ids"),
    )


def packed_id_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed best-fit-decreasing into rows of 1,024 token ids."""
    pieces = token_pieces(read_table(spark, folder, "documents"), vocabulary(), with_ids=True)
    return id_matrix(place_pieces(stored(pieces.drop("ids_crc32", "piece"), "token-pieces")))
