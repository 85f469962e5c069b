"""Links between the timing feed's drivers and teams and those of the results feed, by similar names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.columns import concat_name
from paddock.lake import RaceLake

GROUP = ["series", "year", "kind"]
LEAST_SIMILARITY = 0.8


def plain_name(name: str | None) -> str | None:
    """A name without accents, in lower case, with single spaces between words and none around them."""
    if name is None:
        return None
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).lower().split())


def clean_name(column: str) -> Column:
    """``plain_name`` of a column; Spark has no function that takes characters apart."""

    @F.pandas_udf(T.StringType())
    def clean(names: pd.Series) -> pd.Series:
        return names.map(plain_name)

    return clean(column)


def timing_names(drivers: DataFrame, sessions: DataFrame) -> DataFrame:
    """series, year, kind, name: the distinct cleaned names of drivers and teams in the timing feed."""
    listed = drivers.drop("year").join(sessions.select("session_key", "series", "year"), "session_key")
    kinds = [listed.select("series", "year", F.lit(kind).alias("kind"), F.col(column).alias("name")).distinct()
             for kind, column in (("driver", "full_name"), ("team", "team_name"))]
    return kinds[0].union(kinds[1]).withColumn("name", clean_name("name")).where("name <> ''").distinct()


def results_names(results: DataFrame) -> DataFrame:
    """series, year, kind, results_id, name: the last name that each driver and team used in a season."""
    def last(kind: str, key: str, name) -> DataFrame:
        rows = results.select("series", "year", F.lit(kind).alias("kind"), F.col(key).alias("results_id"), "round", "driver_id", name.alias("name"))
        newest = F.struct(F.col("round").isNull(), -F.col("round"), F.col("driver_id"))
        return rows.where("name is not null and results_id is not null").groupBy(*GROUP, "results_id").agg(F.min_by("name", newest).alias("name"))

    both = last("driver", "driver_id", concat_name("driver_given_name", "driver_family_name")).union(
        last("team", "constructor_id", F.col("constructor_name")))
    return both.withColumn("name", clean_name("name")).where("name <> ''")


def signatures(names: DataFrame, least: float) -> DataFrame:
    """Names with pairs of letters of which any two names that are similar enough have one in common.

    With k edits between them, two names differ in at most 2k distinct pairs of neighbouring letters. The
    first 2k + 1 pairs of both, in one order for all, therefore meet.
    """
    padded = F.concat(F.lit("^"), "name")
    grams = F.array_sort(F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.substring(padded, i, F.lit(2)))))
    most_edits = F.floor(F.length("name") * ((1 - least) / least) + 1e-9)
    return names.withColumn("gram", F.explode(F.slice(grams, 1, (2 * most_edits + 1).cast("int"))))


def link_names(timing: DataFrame, results: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """One row per timing name with the results id that it is linked to, if any.

    Names are linked one to one within a series, season and kind, the most similar pair first; ties go to
    the lower id, then the lower timing name. Only names that share a signature are compared. The pairs
    gathered in one list are the similar names of one season's entrants.
    """
    if not 0.5 < least <= 1:
        raise ValueError("least must be above 0.5 and at most 1")
    names = timing.select(*GROUP, F.col("name").alias("timing_name"))
    pairs = signatures(timing, least).withColumnRenamed("name", "timing_name").join(signatures(results, least), [*GROUP, "gram"]).drop("gram").distinct()
    longer = F.greatest(F.length("timing_name"), F.length("name"))
    edits = F.levenshtein("timing_name", "name")
    near = pairs.withColumn("similarity", 1 - edits / longer).where(edits <= longer * (1 - least) + 1e-9)
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("similarity")).alias("rank"), "results_id", "timing_name")))
    free = lambda links, x: ~F.exists(links, lambda y: (y["results_id"] == x["results_id"]) | (y["timing_name"] == x["timing_name"]))
    linked = near.groupBy(*GROUP).agg(ranked.alias("pairs")).select(*GROUP, F.explode(F.aggregate(
        "pairs", F.slice("pairs", 1, 0), lambda links, x: F.when(free(links, x), F.concat(links, F.array(x))).otherwise(links))).alias("link"))
    links = linked.select(*GROUP, "link.timing_name", "link.results_id", (-F.col("link.rank")).alias("similarity"))
    return names.join(links, [*GROUP, "timing_name"], "left")


def feed_name_links(spark: SparkSession, root: str, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Which results-feed driver or team each name of the timing feed stands for, season by season."""
    lake = RaceLake(spark, root)
    links = link_names(timing_names(lake.drivers, lake.sessions), results_names(lake.results), least)
    return links.select(*GROUP, "timing_name", "results_id", "similarity")
