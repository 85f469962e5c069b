"""Benchmark passages in training text, found and removed with DataFrame functions only.

Benchmark texts are cut into windows of 13 words. Their hashes travel with the plan as a set that every
row of the corpus is checked against where it lies, so no document is moved. Only the windows that hit
are compared word by word. A benchmark with more windows than one set may hold is joined with the
windows of the corpus instead; the results are the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import lower_ascii, read_table, stored

WINDOW = 13
#: The most window hashes that travel with the plan. A larger benchmark is joined.
SET_SIZE = 200_000
#: In that join, the documents with one window are dealt to so many tasks.
SALTS = 16
WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A document is contaminated if this share of its words, or more, lies in benchmark windows.
CONTAMINATED_PERCENT = 5


def words(text: Column) -> Column:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(WORDS), F.lit(0))


def window_hash(column: str, at: str, length: int) -> str:
    """SQL for the hash of ``length`` word hashes of an array from position ``at`` (0 is the first)."""
    return f"xxhash64({', '.join(f'{column}[{at} + {i}]' for i in range(length))})"


def item_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """(item_id, length, gram) of every distinct window of each item.

    An item with fewer words is one window; an item without words has none.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(size))
    at = items.select("item_id", "w", length.alias("length"), F.explode(F.sequence(F.lit(1), F.size("w") - length + 1)).alias("at"))
    return at.select("item_id", "length", F.array_join(F.slice("w", F.col("at"), F.col("length")), " ").alias("gram")).distinct()


def window_hashes(windows: DataFrame) -> DataFrame:
    """(length, x) of every distinct window: its number of words and its hash."""
    hashed = windows.select("length", F.transform(F.split("gram", " "), lambda w: F.xxhash64(w)).alias("h"))
    cases = " ".join(f"when {n} then {window_hash('h', '0', n)}" for n in range(1, WINDOW + 1))
    return hashed.select("length", F.expr(f"case length {cases} end").alias("x")).distinct()


def window_set(hashes: DataFrame, most: int) -> dict[int, list[int]] | None:
    """Hashes by window length, or None if there are more than ``most``."""
    rows = hashes.limit(most + 1).collect()
    if len(rows) > most:
        return None
    return {n: [r["x"] for r in rows if r["length"] == n] for n in sorted({r["length"] for r in rows})}


def places(length: int) -> str:
    """SQL for the places, from 0, at which a window of so many words starts in ``h``."""
    return f"if(size(h) >= {length}, sequence(0, size(h) - {length}), array())"


def suspects(rows: DataFrame, hashes: dict[int, list[int]]) -> DataFrame:
    """Add ``suspects``, the (at, length, gram) of windows of the words ``w`` whose hash is in the set."""
    found = [
        f"transform(filter({places(n)}, i -> {window_hash('h', 'i', n)} in ({', '.join(f'{v}L' for v in values)})),"
        f" i -> struct(i as at, {n} as length, array_join(slice(w, i + 1, {n}), ' ') as gram))"
        for n, values in hashes.items()
    ]
    none = "cast(array() as array<struct<at:int,length:int,gram:string>>)"
    hashed = rows.withColumn("h", F.expr("transform(w, x -> xxhash64(x))"))
    return hashed.withColumn("suspects", F.expr(f"concat({', '.join([none, *found])})")).drop("h")


def joined_suspects(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """The same as ``suspects``, for any number of hashes.

    Only row keys, places and hashes are shuffled; the words come back in for windows that hit.
    """
    lengths = [r["length"] for r in hashes.select("length").distinct().collect()]
    windows = [f"transform({places(n)}, i -> struct(i as at, {n} as length, {window_hash('h', 'i', n)} as x))" for n in lengths]
    salt = F.pmod(F.xxhash64("row_key", "at"), F.lit(SALTS)).alias("salt")
    probes = rows.select("row_key", F.expr("transform(w, x -> xxhash64(x))").alias("h"))
    probes = probes.select("row_key", F.inline(F.expr(f"concat({', '.join(windows)})"))).select("*", salt)
    known = hashes.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    hits = probes.join(known, ["x", "length", "salt"], "left_semi").groupBy("row_key").agg(F.collect_set(F.struct("at", "length")).alias("hits"))
    gram = F.transform("hits", lambda s: F.struct(
        s["at"].alias("at"), s["length"].alias("length"), F.array_join(F.slice("w", s["at"] + 1, s["length"]), " ").alias("gram")))
    return rows.join(hits, "row_key", "left").withColumn("suspects", F.coalesce(gram, F.expr("array()"))).drop("hits")


def contamination(documents: DataFrame, benchmark: DataFrame, key: Column | None = None, set_size: int = SET_SIZE) -> DataFrame:
    """One row per document: row_key (its number, or ``key``), doc_id, n_words, hit_words and item_ids.

    ``hit_words`` are the places, from 0, of words inside a benchmark window. Null texts have no words.
    Repeated rows are judged one by one, unless ``key`` is the same for them. A benchmark with more than
    ``set_size`` windows is joined.
    """
    windows = stored(item_windows(benchmark), "benchmark-windows")
    row_key = (F.monotonically_increasing_id() if key is None else key).alias("row_key")
    rows = documents.select(row_key, "doc_id", words(F.col("text")).alias("w"))
    hashes = window_hashes(windows)
    small = window_set(hashes, set_size)
    found = joined_suspects(stored(rows, "document-words"), hashes) if small is None else suspects(rows, small)
    scanned = stored(found.select("row_key", "doc_id", F.size("w").cast("long").alias("n_words"), "suspects"), "suspect-windows")
    hits = scanned.select("row_key", F.explode("suspects").alias("s")).select("row_key", "s.at", "s.length", "s.gram")
    true_hits = hits.join(windows.select("item_id", "gram", "length"), ["gram", "length"])
    found = true_hits.groupBy("row_key").agg(
        F.collect_set(F.struct("at", "length")).alias("windows"), F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
    hit = F.flatten(F.transform("windows", lambda w: F.sequence(w["at"], w["at"] + w["length"] - 1)))
    found = found.select("row_key", F.array_sort(F.array_distinct(hit)).alias("hit_words"), F.array_sort("item_ids").alias("item_ids"))
    return scanned.drop("suspects").join(found, "row_key", "left").withColumns({
        "hit_words": F.coalesce("hit_words", F.array().cast("array<int>")),
        "item_ids": F.coalesce("item_ids", F.array().cast("array<string>"))})


def is_contaminated() -> Column:
    """The decision on a row of ``contamination``: hit words make up the stated share or more."""
    hits = F.size("hit_words")
    return (hits > 0) & (hits * 100 >= F.col("n_words") * CONTAMINATED_PERCENT)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with their columns as they are."""
    key = F.xxhash64("doc_id", "text")
    bad = contamination(documents, benchmark, key).where(is_contaminated()).select(F.col("row_key").alias("_row_key")).distinct()
    return documents.join(bad, key == F.col("_row_key"), "left_anti")


def cut_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with the words inside benchmark windows taken out of their texts.

    A word goes together with the characters before it; the rest of the text stays as it is.
    """
    key = F.xxhash64("doc_id", "text")
    hits = contamination(documents, benchmark, key).where(F.size("hit_words") > 0).select(F.col("row_key").alias("_row_key"), "hit_words").distinct()
    rows = documents.select(F.struct("*").alias("document"), key.alias("_row_key")).join(hits, "_row_key", "left")
    # Each part is a word, in either case, with what stands before it; the last is what follows the last word.
    other, letters = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    parts = F.regexp_extract_all("document.text", F.lit(f"{other}*{letters}+|{other}+$"), F.lit(0))
    rows = rows.withColumn("parts", F.when(F.col("hit_words").isNotNull(), parts))
    kept = F.filter("parts", lambda part, i: ~F.array_contains("hit_words", i))
    text = F.when(F.col("hit_words").isNull(), F.col("document.text")).otherwise(F.array_join(kept, ""))
    return rows.select(*(text.alias(c) if c == "text" else F.col("document").getField(c).alias(c) for c in documents.columns))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
