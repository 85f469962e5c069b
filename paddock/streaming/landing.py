"""Landing zone for feed deliveries read as a stream.

Deliveries land in the order of their ``fetch_id``, as many to a file as fit an ordinary one, so a file
stream source picks them up as they appear and a long backlog makes few files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def land_deliveries(feed: DataFrame, path: str) -> None:
    """Append feed rows under ``path``; each delivery (one ``fetch_id``) stays in one file."""
    feed.repartitionByRange("fetch_id").write.mode("append").parquet(path)


def delivery_stream(spark: SparkSession, feed_schema: T.StructType, path: str, files_per_batch: int = 32) -> DataFrame:
    """Stream the landed deliveries under ``path``, a bounded number of files per micro-batch."""
    return spark.readStream.schema(feed_schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)
