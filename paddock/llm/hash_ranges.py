"""Packing many hashes into few rows, dealt by range, so that shuffles move bytes instead of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RANGES = 4096


def by_range(tokens: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """(range, tokens, rows) of sorted tokens for each range of hashes."""
    at = np.searchsorted(tokens, np.arange(RANGES + 1, dtype=np.uint64) << np.uint64(52)) if len(tokens) else np.zeros(RANGES + 1, int)
    at[-1] = len(tokens)
    for r in np.flatnonzero(np.diff(at)):
        yield int(r), tokens[at[r]:at[r + 1]].tobytes(), rows[at[r]:at[r + 1]].tobytes()


def gathered(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """All shingles that a task was dealt, sorted, and the row of each."""
    tokens, rows = [np.array([], np.uint64)], [np.array([], np.int64)]
    for batch in batches:
        tokens += [np.frombuffer(t, np.uint64) for t in batch.column("tokens").to_pylist()]
        rows += [np.frombuffer(r, np.int64) for r in batch.column("rows").to_pylist()]
    tokens, rows = np.concatenate(tokens), np.concatenate(rows)
    order = np.argsort(tokens, kind="stable")
    return tokens[order], rows[order]


def record(schema: str, **columns) -> pa.RecordBatch:
    """A batch with the given columns of a schema; the others are null."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}
    n = len(next(iter(columns.values())))
    arrays = {}
    for name, kind in (field.split() for field in schema.split(", ")):
        arrays[name] = pa.array(columns[name], kinds[kind]) if name in columns else pa.nulls(n, kinds[kind])
    return pa.RecordBatch.from_pydict(arrays)


def in_blocks(rows: np.ndarray, block_bits: int) -> Iterator[tuple[int, slice]]:
    """(block, where its rows are) of sorted row numbers; a block holds ``2 ** block_bits`` numbers."""
    blocks, start = np.unique(rows >> block_bits, return_index=True)
    for block, a, b in zip(blocks.tolist(), start, [*start[1:], len(rows)]):
        yield block, slice(a, b)


def planes(values: np.ndarray) -> bytes:
    """Numbers as all their first bytes, then all their second ones and so on. Small numbers then leave
    long runs of zeros, which shuffles and files compress."""
    return values.reshape(-1).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``planes`` packed."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)
