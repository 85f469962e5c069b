"""Bounded-space best-fit packing of token pieces into training rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import read_table, sql_type, stored
from paddock.llm.token_ids import ROW_TOKENS, token_pieces, vocabulary

OPEN_ROWS = 8192
PIECES_PER_TASK = 500_000
#: Pieces that are put in order, longest first, before they are placed.
LOOK_AHEAD = 8192


class OpenRows:
    """A fixed number of part-filled rows, found by free space in a bitset.

    Bit ``f`` of ``free`` is set while a row with ``f`` free tokens is open. A piece goes to the row
    it fills best. When none has room, a new row opens; at the limit the fullest row closes first.
    """

    def __init__(self, capacity: int, limit: int) -> None:
        self.capacity, self.limit = capacity, limit
        self.free, self.count, self.next_row = 0, 0, 0
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, space: int) -> int:
        row = self.rows[space].pop()
        if not self.rows[space]:
            self.free ^= 1 << space
        self.count -= 1
        return row

    def place(self, length: int) -> tuple[int, int]:
        """The row of a piece and its offset there."""
        if fitting := self.free >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            row = self._take(space)
        else:
            if self.count >= self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            row, space = self.next_row, self.capacity
            self.next_row += 1
        if left := space - length:
            self.rows[left].append(row)
            self.free |= 1 << left
            self.count += 1
        return row, self.capacity - space


def pack_lengths(lengths: Iterable[int], capacity: int, limit: int = OPEN_ROWS) -> list[tuple[int, int]]:
    """(row, offset) of each length, in order."""
    rows = OpenRows(capacity, limit)
    return [rows.place(n) for n in lengths]


def pack_stream(pieces: DataFrame, capacity: int = ROW_TOKENS, open_rows: int = OPEN_ROWS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Each task packs its share of the pieces in a fixed shuffled order, so a task that runs again
    packs them alike. It reads a block of ``LOOK_AHEAD`` pieces, places them longest first and keeps
    ``open_rows`` rows open at most. ``pieces`` should be a stored table: it is counted first, to give
    each task enough pieces to fill its rows well.
    """
    tasks = max(1, round(pieces.count() / PIECES_PER_TASK))
    columns = pieces.columns
    order = F.xxhash64("doc_id", "piece")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, first = OpenRows(capacity, open_rows), TaskContext.get().partitionId() << 40
        for batch in (whole.slice(at, LOOK_AHEAD) for whole in batches for at in range(0, len(whole), LOOK_AHEAD)):
            batch = batch.take(pc.sort_indices(batch.column("length"), sort_keys=[("", "descending")]))
            placed = [rows.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + r for r, _ in placed], pa.int64()),
                 pa.array([o for _, o in placed], pa.int64())],
                names=[*columns, "sequence_id", "offset"])

    schema = ", ".join(f"{c} {sql_type(pieces, c)}" for c in columns) + ", sequence_id long, offset long"
    return pieces.repartition(tasks).sortWithinPartitions(order, *columns).mapInArrow(pack, schema)


def pack_documents(documents: DataFrame, ranks: bytes, capacity: int = ROW_TOKENS) -> DataFrame:
    """Cut documents into pieces of at most ``capacity`` ids and pack them into sequences.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset per piece. Null and
    empty texts are packed as their end id; an empty table gives no rows.
    """
    pieces = token_pieces(documents, ranks, capacity).drop("chunk", "chunk_rank")
    return pack_stream(stored(pieces, "token-pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document stands in training sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary())
