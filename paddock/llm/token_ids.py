"""Token ids of whole documents, cut losslessly into pieces that fit a training row."""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from paddock.llm.tables import sql_type

# Split pattern that belongs to the byte-level BPE vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Its id follows those of the ranks.
SPECIAL_TOKEN = "<|endoftext|>"
END_ID = 2
ROW_TOKENS = 1024


def vocabulary(path: str | None = None) -> bytes:
    """The rank file of the byte-level BPE vocabulary, read once where the job is planned.

    ``path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names. The bytes
    travel with the tasks, so executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encoder(ranks: bytes):
    """Text to token ids; the vocabulary's one special token is a single id wherever a text spells it."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={SPECIAL_TOKEN: len(table)})
    return partial(encoding.encode, allowed_special="all")


def cut_points(length: int, most: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: all hold ``most`` ids but perhaps the first."""
    first = length % most or most
    return [(0, first), *((start, most) for start in range(first, length, most))]


def token_pieces(documents: DataFrame, ranks: bytes, most: int = ROW_TOKENS, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """One row per piece of each document's ids, which end with ``end_id``.

    Only documents of more than ``most`` ids are cut. A null or empty text gives the end id alone;
    repeated rows give repeated pieces. ``chunk`` is the task that cut the piece and ``chunk_rank``
    counts the pieces of equal length in it, from 0. ``ids`` (little-endian, 2 bytes each) is there
    if ``with_ids``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks)
        chunk = TaskContext.get().partitionId()
        seen: dict[int, int] = {}
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                rows: list[tuple] = []
                owner: list[int] = []
                for i, text in enumerate(batch.column(1).to_pylist()):
                    ids = np.array([*encode(text or ""), end_id], dtype="<u4")
                    for piece, (start, length) in enumerate(cut_points(len(ids), most)):
                        own = ids[start:start + length]
                        rank = seen.get(length, 0)
                        seen[length] = rank + 1
                        rows.append((piece, start, length, zlib.crc32(own.tobytes()), chunk, rank,
                                     own.astype("<u2").tobytes() if with_ids else None))
                        owner.append(i)
                columns = list(zip(*rows))[:6 + with_ids]
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    names=["doc_id", *NAMES[:6 + with_ids]])

    schema = (f"doc_id {sql_type(documents, 'doc_id')}, piece int, start long, length long, ids_crc32 long, "
              "chunk int, chunk_rank long" + ", ids binary" * with_ids)
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


NAMES = ("piece", "start", "length", "ids_crc32", "chunk", "chunk_rank", "ids")
