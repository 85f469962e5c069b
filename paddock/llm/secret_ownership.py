"""Secrets in text, told apart by who has them.

A credential copied into many owners' repositories is an example; one that a single owner has looks
live. Candidate values are hashed where they are found, and the hashes are counted over the whole
corpus by distinct repository and owner.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import read_table, sql_type, stored

KINDS = ("assign", "access", "hex", "opaque")
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{24,}")

#: A value that this many owners share is taken for a widely copied example.
EXAMPLE_OWNERS = 3
#: Bits per character from which an unnamed string looks random.
RANDOM_BITS = 3.5

SPAN = "struct<start:int,kind:int,end:int,value:string>"


def entropy(text: str) -> float:
    """Bits per character of a string."""
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of every candidate, ordered by start and kind.

    Matches of a kind are leftmost and don't overlap; those that are too short are dropped after
    matching. Unnamed random-looking strings count only outside the other spans.
    """
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    named = list(found)
    found += [(m.start(), 3, m.end(), m[0]) for m in OPAQUE.finditer(text)
              if entropy(m[0]) >= RANDOM_BITS and not any(s < m.end() and m.start() < e for s, _, e, _ in named)]
    return sorted(found)


def scan(documents: DataFrame, owner: Column, repository: Column, key: Column | None = None) -> DataFrame:
    """One row per document: row_number (or ``key``), doc_id, owner, repository and its candidates.

    Values leave the task only as hashes. A null text has no candidates; a null owner or repository
    counts as one unnamed owner or repository.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 1000) for at in range(0, len(whole), 1000)):
                spans = [[{"start": s, "kind": k, "end": e, "value": hashlib.sha256(v.encode()).hexdigest()}
                          for s, k, e, v in candidates(text or "")] for text in batch.column(4).to_pylist()]
                kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
                yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(spans, kind)],
                                                 names=["row_number", "doc_id", "owner", "repository", "spans"])

    rows = documents.select((F.monotonically_increasing_id() if key is None else key).alias("row_number"), "doc_id",
                            F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
                            F.coalesce(repository.cast("string"), F.lit("")).alias("repository"), "text")
    return rows.mapInArrow(find, f"row_number long, doc_id {sql_type(documents, 'doc_id')}, owner string, repository string, spans array<{SPAN}>")


def value_owners(scanned: DataFrame) -> DataFrame:
    """Per candidate value: the documents, distinct repositories and distinct owners that have it.

    Rows are first summed per value, owner and repository, so a value that very many documents share
    reaches the second sum as one row for each of its repositories.
    """
    found = scanned.select("owner", "repository", F.explode("spans.value").alias("value"))
    held = found.groupBy("value", "owner", "repository").agg(F.count("*").alias("n"))
    return held.groupBy("value").agg(
        F.sum("n").alias("occurrences"),
        F.count_distinct("owner", "repository").alias("repositories"),
        F.count_distinct("owner").alias("owners"),
    )


def secret_findings(scanned: DataFrame, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """One row per finding, with how widely its value is held and whether it is an ``example``.

    Unnamed random-looking strings are findings only while they are specific to few owners.
    """
    found = scanned.select("row_number", "doc_id", F.explode("spans").alias("s")).select("row_number", "doc_id", "s.*")
    held = found.join(value_owners(scanned), "value").withColumn("example", F.col("owners") >= example_owners)
    return held.where((F.col("kind") != KINDS.index("opaque")) | ~F.col("example"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(documents: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """One row per document with its secrets: how many of each kind, where, and which look live."""
    scanned = stored(scan(documents, owner, repository), "secret-candidates")
    found = secret_findings(scanned).groupBy("row_number").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end", "example"))).alias("findings"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,example:boolean>>")
    rows = scanned.select("row_number", "doc_id").join(found, "row_number", "left").withColumn("findings", F.coalesce("findings", none))
    base = F.filter("findings", lambda s: s["kind"] < 3)

    def counted(kind: int) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")

    return rows.select(
        "doc_id",
        *(counted(i).alias(f"n_{KINDS[i]}") for i in range(3)),
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("findings")).alias("spans"),
        F.size(F.filter("findings", lambda s: ~s["example"])).cast("long").alias("n_live"),
        F.size(F.filter("findings", lambda s: s["example"])).cast("long").alias("n_example"),
    )


def redact_secrets(documents: DataFrame, owner: Column, repository: Column, mark: str = "[secret]") -> DataFrame:
    """The documents with every live-looking secret in their texts replaced by ``mark``.

    Rows, columns and all other text stay as they are, examples included.
    """
    key = F.xxhash64("doc_id", "text")
    live = secret_findings(stored(scan(documents, owner, repository, key), "secret-candidates")).where(~F.col("example"))
    edits = live.groupBy(F.col("row_number").alias("edit_key")).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("edits"))

    @F.pandas_udf("string")
    def redacted(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else mark_spans(text, [(s["start"], s["end"]) for s in cut], mark)
                          for text, cut in zip(texts, spans)], dtype=object)

    rows = documents.select(F.struct("*").alias("document"), key.alias("edit_key")).join(edits, "edit_key", "left")
    edited = F.col("edits").isNotNull()
    new = redacted(F.when(edited, F.col("document.text")), F.coalesce("edits", F.array().cast("array<struct<start:int,end:int>>")))
    rows = rows.withColumn("new_text", new)
    return rows.select(*(F.when(edited, F.col("new_text")).otherwise(F.col("document.text")).alias("text") if c == "text"
                         else F.col("document").getField(c).alias(c) for c in documents.columns))


def mark_spans(text: str, spans: list[tuple[int, int]], mark: str) -> str:
    """A text with each run of overlapping spans, given in order, replaced by one mark."""
    out, done = [], 0
    for start, end in spans:
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents. A source is an owner, and its part in one language a repository."""
    documents = read_table(spark, folder, "documents")
    return document_secrets(documents, F.col("source"), F.col("lang"))
