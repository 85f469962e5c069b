"""Passages that repeat across documents, found by content-defined chunks.

A gear hash rolls over each text and cuts it where the last 16 bytes say so. The same passage is
therefore cut alike wherever it stands, and an insertion only changes the chunks it touches. Chunks are
matched over the whole corpus by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from paddock.llm.hash_ranges import by_range, gathered, in_blocks, record
from paddock.llm.tables import read_table, stored

#: A random number for each byte value, the same in every run.
GEAR = np.array([xxh3_64_intdigest(bytes([b])) & 0xFFFFFFFF for b in range(256)], np.uint32)
#: One place in 32 is a cut; chunks have at least LEAST_CHUNK bytes.
CUT_MASK = np.uint32(31 << 11)
LEAST_CHUNK = 12
#: A stretch without a cut that is longer than this is cut where its hash is highest.
LONG_STRETCH = 128
#: Bytes of repeated chunks in a row that make a passage.
LEAST_PASSAGE = 96
#: Room for the places of a document's chunks in a chunk's number.
PLACE_BITS = 23
#: Room for the documents of a partition in a row number; the bits left number the partitions.
ROW_BITS = 26
MOST_PARTITIONS = 1 << 63 - PLACE_BITS - ROW_BITS
#: What is found out about chunks returns to documents in blocks of 2,048.
BLOCK_BITS = 11

CHUNKS = "row_number long, doc_id long, ends binary, repeated binary, range int, tokens binary, rows binary"


def chunk_ends(data: bytes) -> list[int]:
    """Where each chunk of a UTF-8 text ends; never inside a character."""
    if not data:
        return []
    values = np.frombuffer(data, np.uint8)
    rolled = GEAR[values]
    for step in (1, 2, 4, 8):  # sums of 2, 4, 8 and 16 bytes, each shifted by its distance
        rolled[step:] += rolled[:-step] << np.uint32(step)
    inside = (values[1:] & 0xC0) == 0x80
    cuts = np.flatnonzero(((rolled[:-1] & CUT_MASK) == 0) & ~inside) + 1
    # Text that repeats a few words all along may have no cut, or one for each repeat; this gives it the latter.
    bounds, height = np.concatenate([[0], cuts, [len(data)]]), np.where(inside, -1, rolled[:-1].astype(np.int64))
    while len(long := np.flatnonzero(np.diff(bounds) > LONG_STRETCH)):
        peaks = []
        for start, end in zip(bounds[long] + 15, bounds[long + 1]):  # from 15 on, the hash covers this stretch alone
            stretch = height[start:end - 1]
            peaks.append(start + 1 + np.flatnonzero(stretch == stretch.max()))
        bounds = np.sort(np.concatenate([bounds, *peaks]))
    cuts = bounds[1:-1]
    ends, last = [], 0
    for end in cuts.tolist():
        if end - last >= LEAST_CHUNK:
            ends.append(end)
            last = end
    return [*ends, len(data)]


def chunk_digests(documents: DataFrame) -> DataFrame:
    """Two kinds of rows. Per document: where its chunks end and which repeat within its batch (1: an
    earlier chunk has the same digest, 2: only later ones). Per batch and range of digests: each
    digest once, with the first chunk that has it.

    Chunks are numbered ``row_number << PLACE_BITS | place``.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << ROW_BITS
        most = number + (1 << ROW_BITS)
        for batch in (whole.slice(at, 2000) for whole in batches for at in range(0, len(whole), 2000)):
            ends, digests = [], []
            for text in batch.column(1).to_pylist():
                data = (text or "").encode()
                own = chunk_ends(data)
                ends.append(np.array(own, np.int32))
                digests.append(np.fromiter((xxh3_64_intdigest(data[a:b]) for a, b in zip([0, *own], own)), np.uint64, len(own)))
            rows = number + np.arange(len(ends), dtype=np.int64)
            number += len(ends)
            if number > most:
                raise OverflowError(f"a partition has more than {1 << ROW_BITS} documents; repartition them first")
            sizes = np.array(list(map(len, ends)))
            place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            chunk = np.repeat(rows, sizes) << PLACE_BITS | place
            tokens, first, same, n = np.unique(np.concatenate(digests), return_index=True, return_inverse=True, return_counts=True)
            repeated = np.where(n[same] > 1, np.where(first[same] == np.arange(len(same)), 2, 1), 0).astype(np.uint8)
            yield record(CHUNKS, row_number=rows, doc_id=batch.column(0).to_pylist(), ends=[e.tobytes() for e in ends],
                         repeated=[r.tobytes() for r in np.split(repeated, np.cumsum(sizes)[:-1])])
            dealt = list(by_range(tokens, chunk[first]))
            if dealt:
                ranges, parts, owners = zip(*dealt)
                yield record(CHUNKS, range=ranges, tokens=parts, rows=owners)

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.coalesce(MOST_PARTITIONS).mapInArrow(spread, CHUNKS)


def repeated_elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, chunks, copies) per block of documents: the numbers of chunks that other batches have
    too, and for each whether one of those is earlier."""
    tokens, chunks = gathered(batches)
    _, same, n = np.unique(tokens, return_inverse=True, return_counts=True)
    least = np.full(len(n), np.iinfo(np.int64).max)
    np.minimum.at(least, same, chunks)
    hit = n[same] > 1
    chunks, copy = chunks[hit], (least[same] != chunks)[hit]
    order = np.argsort(chunks)
    chunks, copy = chunks[order], copy[order]
    found = [(block, chunks[at].tobytes(), copy[at].tobytes()) for block, at in in_blocks(chunks, PLACE_BITS + BLOCK_BITS)]
    yield record("block long, chunks binary, copies binary", block=[f[0] for f in found], chunks=[f[1] for f in found], copies=[f[2] for f in found])


def passages(ends: np.ndarray, repeated: np.ndarray, least: int = LEAST_PASSAGE) -> list[tuple[int, int]]:
    """(start, end) in bytes of each run of repeated chunks that is long enough."""
    flags = np.concatenate([[False], repeated, [False]])
    edges = np.flatnonzero(flags[1:] != flags[:-1]).reshape(-1, 2)
    bounds = np.concatenate([[0], ends])
    return [(int(bounds[a]), int(bounds[b])) for a, b in edges if bounds[b] - bounds[a] >= least]


def repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per document that shares passages with others, or repeats one itself.

    ``passages`` are the (start, end) in UTF-8 bytes of all repeated passages, ``copies`` those of which
    an earlier copy stands elsewhere; without the copies, each passage is there once. Documents count
    as earlier in the order in which they are stored. Null and empty texts have no passages.
    """
    chunks = stored(chunk_digests(documents), "chunk-digests")
    far = chunks.where("range is not null").select("range", "tokens", "rows").repartition("range").mapInArrow(
        repeated_elsewhere, "block long, chunks binary, copies binary")
    block = F.shiftright("row_number", BLOCK_BITS).alias("block")
    rows = chunks.where("row_number is not null").select(block, "row_number", "doc_id", "ends", "repeated")

    def spans(near: pa.Table, far: pa.Table) -> pa.Table:
        chunk = np.frombuffer(b"".join(far["chunks"].to_pylist()), np.int64)
        copy = np.frombuffer(b"".join(far["copies"].to_pylist()), bool)
        order = np.argsort(chunk)
        chunk, copy = chunk[order], copy[order]
        out = []
        for row, doc, ends, repeated in zip(*(near[c].to_pylist() for c in ("row_number", "doc_id", "ends", "repeated"))):
            state, ends = np.frombuffer(repeated, np.uint8).copy(), np.frombuffer(ends, np.int32)
            own = slice(*np.searchsorted(chunk, [row << PLACE_BITS, row + 1 << PLACE_BITS]))
            place = chunk[own] & (1 << PLACE_BITS) - 1
            state[place] = np.where(copy[own] | (state[place] == 1), 1, 2)
            if found := passages(ends, state > 0):
                out.append((doc, found, passages(ends, state == 1)))
        pair = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        named = [[[{"start": a, "end": b} for a, b in row[i]] for row in out] for i in (1, 2)]
        return pa.table({"doc_id": pa.array([r[0] for r in out], pa.int64()), "passages": pa.array(named[0], pair), "copies": pa.array(named[1], pair)})

    kind = "array<struct<start:int,end:int>>"
    return rows.groupBy("block").cogroup(far.groupBy("block")).applyInArrow(spans, f"doc_id long, passages {kind}, copies {kind}")


def cut_copies(documents: DataFrame) -> DataFrame:
    """The documents with all but the first copy of each repeated passage cut from their texts."""

    @F.pandas_udf("string")
    def without(texts: pd.Series, copies: pd.Series) -> pd.Series:
        def rest(text: str | None, spans) -> str | None:
            if text is None or spans is None or not len(spans):
                return text
            data, starts = text.encode(), [0, *(s["end"] for s in spans)]
            return b"".join(data[a:b] for a, b in zip(starts, [*(s["start"] for s in spans), len(data)])).decode()

        return pd.Series([rest(t, c) for t, c in zip(texts, copies)], dtype=object)

    found = repeated_passages(documents).select(F.col("doc_id").alias("_doc_id"), F.col("copies").alias("_copies"))
    rows = documents.join(found, F.col("doc_id") == F.col("_doc_id"), "left")
    return rows.withColumn("text", without("text", "_copies")).select(*documents.columns)


def passages_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that have a passage in common with another, and where it stands."""
    found = repeated_passages(read_table(spark, folder, "documents"))
    size = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return found.select("doc_id", size.alias("repeated_bytes"), "passages", "copies")
