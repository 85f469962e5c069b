"""Drivers-endpoint payloads: raw HTTP bodies to typed driver rows.

A 200 body is a JSON array of driver objects. Failed fetches (error objects, HTML), empty arrays and
unparseable text give no rows. Parsing is one ``from_json`` per body; the array position is kept as
the arrival order within a payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators.dedup import latest_per_key

# Declared driver element schema of the timing feed.
DRIVER_ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField("meeting_key", T.LongType()),
        T.StructField("session_key", T.LongType()),
        T.StructField("driver_number", T.IntegerType()),
        T.StructField("broadcast_name", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("name_acronym", T.StringType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("team_colour", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("headshot_url", T.StringType()),
        T.StructField("country_code", T.StringType()),
    ]
)
DRIVER_FIELDS = [f.name for f in DRIVER_ELEMENT_SCHEMA.fields]


def payload_elements(payloads: DataFrame) -> DataFrame:
    """One row per element of every body that is a JSON array (HTTP status not checked here).

    Columns: payload_id, session_key (of the payload), http_status, fetched_at, element_index,
    element_json: compact JSON with its keys in the order delivered. Text elements keep their quotes and
    a null element is the word null.
    """
    texts = body_array("array<string>")
    # Parsing to text unquotes strings, so bodies that hold any element but objects are parsed to typed values too.
    plain = F.exists("texts", lambda t: t.isNull() | ~t.startswith("{"))
    parsed = payloads.withColumn("texts", texts).filter(F.col("texts").isNotNull())
    parsed = parsed.withColumn("typed", F.when(plain, body_array("array<variant>")))

    def as_json(text: Column, index: Column) -> Column:
        value = F.get("typed", index)
        return F.when(text.isNull(), "null").when(F.schema_of_variant(value) == "STRING", F.to_json(value)).otherwise(text)

    return parsed.select(
        "payload_id",
        "session_key",
        "http_status",
        "fetched_at",
        F.posexplode(F.transform("texts", as_json)).alias("element_index", "element_json"),
    )


def body_array(kind: str) -> Column:
    """The body as an array of ``kind``; null when the text is no JSON array from end to end."""
    body = F.regexp_replace("body", r"^\s+|\s+$", "")
    return F.when(body.startswith("[") & body.endswith("]"), F.from_json(body, kind))


def read_timing_payloads_frame(payloads: DataFrame) -> DataFrame:
    """Element rows with their arrival position (payload_id, element_index)."""
    return payload_elements(payloads).select(
        "payload_id", F.col("element_index").cast("int").alias("element_index"), "fetched_at", "element_json"
    )


def stabilise_driver_elements(elements: DataFrame) -> DataFrame:
    """Project object elements onto the declared driver schema.

    Missing keys and JSON nulls give typed nulls (never ''); extra keys are dropped; a number that
    does not fit its declared type gives null for that field only.
    """
    objects = elements.filter(F.ltrim(F.col("element_json")).startswith("{"))
    parsed = objects.withColumn("__d", F.from_json(F.col("element_json"), DRIVER_ELEMENT_SCHEMA))
    return parsed.select(
        "payload_id",
        F.col("element_index").cast("int").alias("element_index"),
        *[F.col(f"__d.{f}").alias(f) for f in DRIVER_FIELDS],
    )


def bronze_drivers_frame(payloads: DataFrame) -> DataFrame:
    """Driver rows of successful payloads, the last arrival winning per session and car.

    Arrival order is fetched_at, then payload_id, then the position in the array.
    """
    ok = payloads.filter(F.col("http_status") == 200)
    elements = payload_elements(ok).select("payload_id", "fetched_at", "element_index", "element_json")
    rows = _typed_with_arrival(elements)
    latest = latest_per_key(
        rows,
        ["session_key", "driver_number"],
        [F.col("fetched_at").desc(), F.col("payload_id").desc(), F.col("element_index").desc()],
    )
    return latest.select(
        "session_key",
        "meeting_key",
        "driver_number",
        "broadcast_name",
        "full_name",
        "name_acronym",
        "team_name",
        "team_colour",
        "first_name",
        "last_name",
        "headshot_url",
        "country_code",
        "payload_id",
    )


def _typed_with_arrival(elements: DataFrame) -> DataFrame:
    """Typed driver fields of object elements, keeping fetched_at for the arrival order."""
    objects = elements.filter(F.ltrim(F.col("element_json")).startswith("{"))
    parsed = objects.withColumn("__d", F.from_json(F.col("element_json"), DRIVER_ELEMENT_SCHEMA))
    return parsed.select(
        "payload_id",
        "fetched_at",
        "element_index",
        *[F.col(f"__d.{f}").alias(f) for f in DRIVER_FIELDS],
    )


def payload_counts(payloads: DataFrame) -> DataFrame:
    """Parsed and rejected payload counts: a payload is parsed when it is a 200 JSON array."""
    parsed = F.coalesce((F.col("http_status") == 200) & body_array("array<string>").isNotNull(), F.lit(False))
    return payloads.agg(
        F.count_if(parsed).alias("parsed_payloads"),
        F.count_if(~parsed).alias("rejected_payloads"),
    )
