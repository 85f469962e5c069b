"""Free-text search over the records of all races, ranked by BM25."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import concat_name
from paddock.functions.text import words
from paddock.lake import RaceLake
from paddock.operators.topk import top_k

RACE = ["series", "year", "round"]
#: BM25: how soon repeats of a word stop counting, and how much long records are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def race_records(results: DataFrame) -> DataFrame:
    """series, year, round and the words that a race can be found by.

    These are its year, name and circuit, the winner and their team, and the drivers on pole and with the
    fastest lap. Of several candidates the one with the lowest driver_id counts.
    """
    name = concat_name("driver_given_name", "driver_family_name")

    def of(condition: Column, *values: Column | str) -> Column:
        return F.min_by(F.concat_ws(" ", *values), F.when(condition, F.col("driver_id")))

    return results.groupBy(*RACE).agg(
        of(F.lit(True), "race_name", "circuit_name").alias("race"),
        of(F.col("position") == 1, name, "constructor_name").alias("winner"),
        of(F.col("grid") == 1, name).alias("pole"),
        of(F.col("fastest_lap_rank") == 1, name).alias("fastest"),
    ).select(*RACE, words(F.concat_ws(" ", "year", "race", "winner", "pole", "fastest")).alias("words"))


def search_index(records: DataFrame) -> DataFrame:
    """The inverted index of records: for each word and record what the word adds to the record's score.

    Scores need no other data than this, so the index can be stored and searched later.
    """
    total, mean_words = records.agg(F.count("*")).scalar(), records.agg(F.avg(F.size("words"))).scalar()
    found = records.select(*RACE, F.size("words").alias("length"), F.explode("words").alias("word")).groupBy(*RACE, "length", "word").agg(
        F.count("*").alias("times"))
    spread = found.groupBy("word").agg(F.count("*").alias("holders"))
    rarity = F.log(1 + (total - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean_words)
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + damping)
    return found.join(spread, "word").select("word", *RACE, weight.alias("weight"))


def search(index: DataFrame, searches: DataFrame, most: int = 10) -> DataFrame:
    """The best records for each text in ``searches.search``, numbered from 1.

    Scores that agree to six places are put in order by the newest year, then round, then series.
    """
    sought = searches.select("search").distinct().select("search", F.explode(F.array_distinct(words("search"))).alias("word"))
    scored = sought.join(index, "word").groupBy("search", *RACE).agg(F.sum("weight").alias("score"))
    best = [F.round("score", 6).desc(), F.col("year").desc(), F.col("round").desc(), F.col("series").asc()]
    return top_k(scored, ["search"], best, most).select("search", "rank", *RACE, "score")


def record_search(spark: SparkSession, root: str, searches: Sequence[str] | None = None, most: int = 10) -> DataFrame:
    """The races that best match each search; by default every driver's name is searched for."""
    results = RaceLake(spark, root).results
    if searches is None:
        texts = results.select(concat_name("driver_given_name", "driver_family_name").alias("search"))
    else:
        texts = spark.createDataFrame([(text,) for text in searches], "search string")
    return search(search_index(race_records(results)), texts, most)
