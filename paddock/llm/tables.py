"""Reading the corpus tables and cutting lineage through the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import work_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table of a folder, such as ``documents`` or ``benchmark``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back.

    Later steps then start from files every executor can read, whatever happens to the executors
    that made them, and values such as generated row numbers stay as they were.
    """
    return stored_for_now(df, name)[0]


def stored_for_now(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """The same for a large table that a later one replaces, and a function that deletes its files."""
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)

    def delete() -> None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), delete


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps. It only does so once its driver has collected
    garbage, which may take until the disks of the executors are full."""
    spark._jvm.System.gc()


def ranked(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add ``rank``, gapless from 0 in the order of ``keys``.

    Rows are sorted by range over all tasks and stored with their number within the task; the rows of
    earlier tasks are then added. No task sees more than its own range.
    """
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()), name)
    task = F.shiftrightunsigned("place", 33)
    sizes = {r["task"]: r["n"] for r in placed.groupBy(task.alias("task")).agg(F.count("*").alias("n")).collect()}
    before, starts = 0, []
    for t in range(max(sizes, default=-1) + 1):
        starts.append(before)
        before += sizes.get(t, 0)
    start = F.get(F.lit(starts) if starts else F.array(F.lit(0)), task.cast("int"))
    return placed.withColumn("rank", start + F.col("place").bitwiseAND(2**33 - 1)).drop("place")


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; every other character stays. Null is taken as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def text_blocks(batches: Iterable[pa.RecordBatch], column: int, rows: int, most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Batches in slices of at most so many rows and about so many bytes in one column of texts."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        before = np.cumsum(sizes, dtype=np.int64) // most_bytes
        starts = np.union1d(np.flatnonzero(np.diff(before, prepend=-1)), np.arange(0, len(batch), rows)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def sql_type(df: DataFrame, column: str) -> str:
    """A column's type as it is written in a schema string."""
    return df.schema[column].dataType.simpleString()
