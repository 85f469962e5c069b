"""Links from articles to the drivers and races that they name."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import concat_name
from paddock.functions.text import words
from paddock.operators.dedup import latest_per_key
from paddock.session import work_path
from paddock.sources.sinks import overwrite_table, read_stored

#: The same words as ``paddock.functions.text.WORD`` finds.
WORD = re.compile(r"[^\W_]+")
#: Names in one trie, about 200 bytes each; more names are sought in several goes.
NAMES_AT_ONCE = 500_000


def name_trie(names: list[list[str]]) -> dict:
    """Names as nested dictionaries, one level for each word. The key '' marks where a name ends."""
    trie: dict = {}
    for name in names:
        node = trie
        for word in name:
            node = node.setdefault(word, {})
        node[""] = True
    return trie


def names_at(text: list[str], trie: dict) -> Iterator[tuple[int, int]]:
    """(place, words) of the longest name that starts at each word."""
    for start, word in enumerate(text):
        node, at, longest = trie.get(word), start + 1, 0
        while node:
            if "" in node:
                longest = at - start
            node = node.get(text[at]) if at < len(text) else None
            at += 1
        if longest:
            yield start, longest


def names_in_articles(articles: DataFrame, names: DataFrame) -> DataFrame:
    """Each name that an article mentions, and how often: doc_id, dates, name, mentions.

    ``articles`` has doc_id, text and published, which comes back in ``dates`` so that no article is looked up again; ``names`` has ``name``, lower-case words with one space between them.
    Reading from the left, the longest name that starts at a word counts and reading goes on after it.
    Texts stay where they are; only the few words that may be names are shuffled, in one row per article.
    """
    names = names.select("name").where("name <> ''").distinct()
    rounds = -(-names.count() // NAMES_AT_ONCE)
    texts = articles.select("doc_id", "published", F.lower(F.coalesce("text", F.lit(""))).alias("text"))
    hits = F.array().cast("array<struct<at: int, length: int, name: string>>")
    found = texts.select("doc_id", "published", hits.alias("hits")).limit(0)
    schema = found.schema
    hit_type = pa.list_(pa.struct([("at", pa.int32()), ("length", pa.int32()), ("name", pa.string())]))

    def search(trie: dict):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, dates, rows = [], [], []
                for doc_id, published, text in zip(*(c.to_pylist() for c in batch.columns)):
                    own = WORD.findall(text)
                    named = [(at, n, " ".join(own[at:at + n])) for at, n in names_at(own, trie)]
                    if named:
                        ids.append(doc_id)
                        dates.append(published)
                        rows.append(named)
                kinds = (batch.schema.field(0).type, batch.schema.field(1).type, hit_type)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip((ids, dates, rows), kinds)], names=schema.names)

        return run

    for part in range(rounds):
        # All names with the same first word share a trie, so the longest one at a word is known at once.
        own = names.where(F.pmod(F.xxhash64(F.substring_index("name", " ", 1)), F.lit(rounds)) == part)
        found = found.union(texts.mapInArrow(search(name_trie([r["name"].split(" ") for r in own.collect()])), schema))
    names_read = without_overlaps(found)
    counted = F.transform(F.array_distinct("names"), lambda name: F.struct(
        name.alias("name"), F.size(F.filter("names", lambda other: other == name)).cast("long").alias("mentions")))
    return names_read.select("doc_id", "dates", F.inline(counted))


def without_overlaps(found: DataFrame) -> DataFrame:
    """The names of each article, without those that start within one that counts, from left to right."""
    start = F.struct(F.lit(0).alias("free"), F.array().cast("array<string>").alias("names"))
    read = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("hits"))), start,
        lambda done, x: F.when(x["at"] < done["free"], done).otherwise(
            F.struct((x["at"] + x["length"]).alias("free"), F.concat(done["names"], F.array(x["name"])).alias("names"))))
    return found.groupBy("doc_id").agg(F.collect_set("published").alias("dates"), read["names"].alias("names"))


def named_drivers(results: DataFrame) -> DataFrame:
    """name, series, driver_id for every name that a driver has raced under."""
    full = F.array_join(words(concat_name("driver_given_name", "driver_family_name")), " ")
    return results.select(full.alias("name"), "series", "driver_id").distinct()


def named_races(results: DataFrame) -> DataFrame:
    """name, series, year, round, race_date of every race."""
    races = results.select(F.array_join(words("race_name"), " ").alias("name"), "series", "year", "round", "race_date")
    return races.where(F.col("race_date").isNotNull()).distinct()


def link_articles(articles: DataFrame, results: DataFrame) -> DataFrame:
    """One row per article and driver or race that it names, with the number of mentions.

    ``articles`` has doc_id, text and published (a date). A driver's name stands for everyone who has
    borne it. A race's name stands for the latest race of that name in each series up to the article's
    date; an article without a date names no races.
    """
    drivers, races = named_drivers(results), named_races(results)
    mentioned = names_in_articles(articles, drivers.select("name").union(races.select("name")))
    # Stored, since both kinds of links use it and articles should be read through only once.
    path = work_path(articles.sparkSession, "mentions")
    overwrite_table(mentioned, path)
    # Dealt out anew: a file holds so many mentions that their sums would fill a task's memory.
    found = read_stored(articles.sparkSession, path, mentioned).repartition("doc_id")
    people = found.join(drivers, "name").select("doc_id", F.lit("driver").alias("kind"), "series", F.col("driver_id").alias("target"), "mentions")
    # Each race counts from its own date until the next one of its name.
    latest = latest_per_key(races, ["name", "series", "race_date"], [F.col("year").desc(), F.col("round").desc()])
    following = F.lead("race_date").over(Window.partitionBy("name", "series").orderBy("race_date"))
    spans = latest.withColumn("following", following)
    # Races are few beside mentions. The other way round, all mentions would be held by the one task that has the races.
    dated = found.withColumn("published", F.explode("dates")).join(F.broadcast(spans), "name")
    current = (F.col("race_date") <= F.col("published")) & (F.col("following").isNull() | (F.col("published") < F.col("following")))
    events = dated.where(current).select("doc_id", F.lit("race").alias("kind"), "series", F.concat_ws("-", "year", "round").alias("target"), "mentions")
    return people.union(events).groupBy("doc_id", "kind", "series", "target").agg(F.sum("mentions").alias("mentions"))
