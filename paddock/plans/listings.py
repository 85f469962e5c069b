"""Every version of each session's listing, so that the calendar can be read as it once stood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import parse_instant
from paddock.lake import RaceLake
from paddock.session import path_exists, work_path

SPAN = ["version", "valid_from", "valid_to", "changed"]


def listing_versions(listings: DataFrame) -> DataFrame:
    """Versions of each session's listing, in the order of delivery.

    ``listings`` has raw rows, and may also have current versions found before: rows with ``version`` and
    ``changed``, under the ``fetch_id`` that brought them. A version lasts until a delivery with other values.
    """
    values = sorted(c for c in listings.columns if c not in ("session_key", "fetch_id", *SPAN))
    if "version" not in listings.columns:
        listings = listings.withColumns({"version": F.lit(None).cast("int"), "changed": F.lit(None).cast("array<string>")})
    session = Window.partitionBy("session_key").orderBy("fetch_id", F.col("version").asc_nulls_last())
    first = F.lag("session_key").over(session).isNull()
    differing = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.lag(c).over(session)), F.lit(c)) for c in values)))
    told = listings.withColumn("changes", F.when(first, F.coalesce("changed", F.array().cast("array<string>"))).otherwise(differing))
    starts = told.withColumn("first", first).where(F.col("first") | (F.size("changes") > 0))
    number = F.first("version").over(session.rowsBetween(Window.unboundedPreceding, 0))
    return starts.select(
        "session_key", *values,
        (F.coalesce(number, F.lit(1)) + F.row_number().over(session) - 1).cast("int").alias("version"),
        F.col("fetch_id").alias("valid_from"),
        F.lead("fetch_id").over(session).alias("valid_to"),
        F.col("changes").alias("changed"),
    )


class ListingHistory:
    """Listing versions stored under ``base``, extended delivery by delivery.

    Versions that have ended are only ever added to. The current ones, one row per session, are written
    anew for each batch, and a batch counts once they are complete; one that was cut short is redone.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def known(self) -> int | None:
        """The last delivery that is stored completely."""
        path = f"{self.base}/batches"
        return self.spark.read.schema("upto long").json(path).agg(F.max("upto")).first()[0] if path_exists(self.spark, path) else None

    def add(self, listings: DataFrame) -> None:
        """Take in all deliveries that are newer than those stored."""
        known = self.known()
        new = listings if known is None else listings.where(F.col("fetch_id") > known)
        upto = new.agg(F.max("fetch_id")).first()[0]
        if upto is None:
            return
        if known is not None:
            current = self.spark.read.parquet(f"{self.base}/current/upto={known}")
            new = current.withColumnRenamed("valid_from", "fetch_id").drop("valid_to").unionByName(new, allowMissingColumns=True)
        versions = listing_versions(new)
        versions.where("valid_to is not null").write.mode("overwrite").parquet(f"{self.base}/ended/upto={upto}")
        versions.where("valid_to is null").write.mode("overwrite").parquet(f"{self.base}/current/upto={upto}")
        self.spark.createDataFrame([(upto,)], "upto long").coalesce(1).write.mode("append").json(f"{self.base}/batches")

    def versions(self, known_at: int | None = None) -> DataFrame:
        """All versions, or those that were current right after the delivery ``known_at``."""
        known = self.known()
        current = self.spark.read.parquet(f"{self.base}/current/upto={known}")
        ended = self.spark.read.schema(current.schema).parquet(f"{self.base}/ended").where(F.col("valid_to") <= known)
        rows = current.unionByName(ended.select(current.columns))
        if known_at is None:
            return rows
        return rows.where((F.col("valid_from") <= known_at) & (F.col("valid_to").isNull() | (F.col("valid_to") > known_at)))


def listing_history(spark: SparkSession, root: str, known_at: int | None = None) -> DataFrame:
    """Store the versions of all listings, the newest delivery last, and read them back."""
    listings = RaceLake(spark, root).race_sessions
    history = ListingHistory(spark, work_path(spark, "listings"))
    newest = listings.agg(F.max("fetch_id")).first()[0]
    history.add(listings.where(F.col("fetch_id") < newest))
    history.add(listings)
    return history.versions(known_at).select(
        "session_key", "version", "valid_from", "valid_to", parse_instant("date_start").alias("date_start"), parse_instant("date_end").alias("date_end"), "changed")
