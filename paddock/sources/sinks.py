"""Sinks: partition-replacing writes, full table rewrites, catalog registration and a
transactional JDBC refresh.

Writes never read and overwrite the same location in one step; partition replacement uses Spark's
dynamic partition overwrite, so only the partitions present in a batch are replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paddock.operators.dedup import latest_per_key

#: Rows to store are dealt over so many parts, which adaptive execution merges into tasks. With few parts each
#: would hold many partitions; once such a part is too large it is split, and every piece has a file for each of them.
STORED_PARTS = 2000


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet") -> bool:
    """Replace only the partitions present in ``df``; create the table when missing.

    An empty batch leaves stored data as it is, and a missing table is created empty. Returns whether
    any rows were written.
    Writing the same batch twice leaves the same stored table as writing it once. Rows are gathered by
    partition first, so each one gets a single file however large the batch is; adaptive execution splits those
    that are very large themselves. The write itself counts the rows, so the batch is computed once.
    """
    obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    (
        df.hint("rebalance", STORED_PARTS, *partition_cols)
        .observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .save(path)
    )
    return obs.get["rows"] > 0


def overwrite_table(df: DataFrame, path: str, partition_cols: Sequence[str] = (), fmt: str = "parquet") -> int:
    """Replace a whole table (data and schema) and return the rows written.

    The count comes from an observation of the write itself, not a second pass over the input.
    """
    obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode("overwrite")
    writer = writer.option("partitionOverwriteMode", "static")  # partitions of the previous version go too
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.save(path)
    return int(obs.get["rows"])


def read_stored(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Read a stored table back with the column order and types of ``like`` (partition columns
    would otherwise come back last, with inferred types)."""
    return spark.read.format(fmt).schema(like.schema).load(path).select(*like.columns)


def register_table(spark: SparkSession, name: str, path: str, like: DataFrame, partition_cols: Sequence[str] = ()) -> None:
    """Idempotently register a stored location as a catalog table and discover its partitions."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{parts} LOCATION '{path}'")
    if partition_cols:
        spark.catalog.recoverPartitions(name)


def point_table(spark: SparkSession, name: str, path: str, like: DataFrame, partition_cols: Sequence[str] = ()) -> None:
    """Register a stored location under a name that may already stand for an earlier version.

    The earlier version's files stay. A name taken by a view, or by a table that owns its files, is an error.
    """
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{name} is taken by a table or view of type {kind}")
        spark.sql(f"DROP TABLE {name}")
    register_table(spark, name, path, like, partition_cols)


def clear_partition(spark: SparkSession, table: str, like: DataFrame, spec: dict) -> None:
    """Empty one static partition of a registered table by overwriting it with no rows."""
    data_cols = [c for c in like.columns if c not in spec]
    view = f"__empty_{uuid.uuid4().hex[:8]}"
    like.select(*data_cols).limit(0).createOrReplaceTempView(view)
    spec_sql = ", ".join(f"{k}={_sql_literal(v)}" for k, v in spec.items())
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec_sql}) SELECT * FROM {view}")
    spark.catalog.dropTempView(view)


def _sql_literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return str(v)


def jdbc_refresh(
    df: DataFrame,
    url: str,
    table: str,
    key: Sequence[str],
    order: Sequence = (),
    properties: dict | None = None,
    batch_size: int = 500,
    num_partitions: int = 8,
) -> int | None:
    """Full refresh of one database table: last row per conflict key, swapped in one transaction.

    Rows are deduplicated on ``key`` (the first row under ``order`` stays; without one, the greatest by the
    other columns from left to right), loaded in parallel into a
    staging table by Spark's JDBC writer, then the target is emptied and refilled from staging in a
    single transaction, so readers see either the old or the new table. An empty input leaves the
    target untouched and returns None; otherwise returns the rows now in the target.
    """
    props = dict(properties or {})
    if df.isEmpty():
        return None
    one = latest_per_key(df, list(key), list(order) or [F.col(c).desc() for c in df.columns if c not in key]) if key else df
    staging = f"{table}_STAGING"
    writer = (
        one.repartition(num_partitions)
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", staging)
        .option("batchsize", batch_size)
        .option("truncate", "true")
        .mode("overwrite")
    )
    for k, v in props.items():
        writer = writer.option(k, v)
    writer.save()
    spark = df.sparkSession
    if not _table_exists(spark, url, table, props):
        empty = one.limit(0).write.format("jdbc").option("url", url).option("dbtable", table).mode("overwrite")
        for k, v in props.items():
            empty = empty.option(k, v)
        empty.save()
    jvm = spark._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, _java_props(jvm, props))
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        st.executeUpdate(f"DELETE FROM {table}")
        cols = ", ".join(f'"{c}"' for c in one.columns)
        st.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        rs = st.executeQuery(f"SELECT COUNT(*) FROM {table}")
        rs.next()
        rows = int(rs.getLong(1))
        rs.close()
        conn.commit()
        return rows
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def _java_props(jvm, props: dict):
    p = jvm.java.util.Properties()
    for k, v in props.items():
        if k in ("user", "password"):
            p.setProperty(k, v)
    return p


def _table_exists(spark: SparkSession, url: str, table: str, props: dict) -> bool:
    jvm = spark._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, _java_props(jvm, props))
    try:
        md = conn.getMetaData()
        for name in (table, table.upper(), table.lower()):
            rs = md.getTables(None, None, name, None)
            if rs.next():
                return True
        return False
    finally:
        conn.close()
