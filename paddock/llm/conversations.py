"""Streaming whole conversations through tasks, one turn at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
#: Rows turned into Python values, or back, at a time.
ROWS_AT_ONCE = 500


def turns_in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation's rows next to one another, by ``first``, then turn (nulls first), role and text.

    Spark sorts on disk where it must, so a conversation may be longer than memory. Rows of one turn
    come in the order of their hash; equal rows are therefore neighbours.
    """
    content = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    keyed = turns if "content" in turns.columns else turns.withColumn("content", content)
    return keyed.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "content")


def for_each_conversation(rows: DataFrame, use: Callable[[int | None, Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """The rows that ``use(conv_id, its rows)`` yields for each conversation.

    ``conv_id`` is the first column, and a conversation's rows are neighbours. They are handed over one
    by one, so that only what ``use`` keeps of them takes memory.
    """
    fields = [field.split() for field in schema.split(", ")]
    target = pa.schema([(name, KINDS[kind]) for name, kind in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[tuple]:
            for batch in batches:
                for at in range(0, len(batch), ROWS_AT_ONCE):
                    yield from zip(*(c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns))

        made = chain.from_iterable(use(conv_id, own) for conv_id, own in groupby(read(), itemgetter(0)))
        while block := list(islice(made, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), target)], schema=target)

    return rows.mapInArrow(run, schema)
