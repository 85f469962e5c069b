"""Where the pace of a stint breaks, and how each driver's race pace is spread over a season."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.lake import RaceLake
from paddock.plans import gold
from paddock.plans.studies import FUEL_EFFECT, corrected_laps
from paddock.session import work_path
from paddock.sources.sinks import replace_partitions

STINT = ["session_key", "driver_number", "stint_number"]
#: Fewest laps in a phase, and the squared seconds that another phase must save.
LEAST_LAPS, PENALTY = 3, 1.0
#: Lap times that are split together.
TIMES_AT_ONCE = 1 << 20


def phase_ends(times: np.ndarray, penalty: float) -> list[int]:
    """Where to split the lap times of one stint into phases: the number of laps up to the end of each."""
    return alike_phase_ends(times[np.newaxis], penalty)[0]


def alike_phase_ends(times: np.ndarray, penalty: float) -> list[list[int]]:
    """The same for several stints of equally many laps, one to a row.

    Every phase costs its squared distance from its mean plus ``penalty``. Working back from the last lap,
    the best split of the rest is known for each lap at which a phase may begin. Ties go to fewer phases, then to
    the earliest break.
    """
    stints, laps = times.shape
    if laps < LEAST_LAPS:
        return [[laps] if laps else [] for _ in times]
    centred = times - times.mean(axis=1, keepdims=True)
    sums, squares = (np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (centred, centred * centred))
    cost, phases, ends = np.zeros((stints, laps + 1)), np.zeros((stints, laps + 1), int), np.full((stints, laps + 1), laps)
    for start in range(laps - LEAST_LAPS, -1, -1):
        stops = np.append(np.arange(start + LEAST_LAPS, laps - LEAST_LAPS + 1), laps)
        own = squares[:, stops] - squares[:, [start]] - (sums[:, stops] - sums[:, [start]]) ** 2 / (stops - start)
        total = np.round(own + penalty + cost[:, stops], 9)
        cost[:, start] = total.min(axis=1)
        count = np.where(total == cost[:, [start]], 1 + phases[:, stops], laps + 1)
        phases[:, start] = count.min(axis=1)
        ends[:, start] = stops[count.argmin(axis=1)]
    out = []
    for row in ends.tolist():
        own_ends = [row[0]]
        while own_ends[-1] < laps:
            own_ends.append(row[own_ends[-1]])
        out.append(own_ends)
    return out


def pace_phases(laps: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Phases of steady pace in each stint, from laps with ``corrected`` times.

    The times in one list are those of one stint. Each phase has its laps, their mean time and how much
    slower it is than the phase before.
    """

    @F.pandas_udf("array<int>")
    def split(times: pd.Series) -> pd.Series:
        ends = pd.Series(index=times.index, dtype=object)
        for laps, alike in times.groupby(times.map(len)):
            for at in range(0, len(alike), step := max(1, TIMES_AT_ONCE // max(laps, 1))):
                part = alike.iloc[at:at + step]
                ends[part.index] = pd.Series(alike_phase_ends(np.stack(part.to_list()).astype(float), penalty), part.index)
        return ends

    runs = laps.groupBy(*STINT).agg(F.array_sort(F.collect_list(F.struct("lap_number", "corrected"))).alias("laps"))
    cut = runs.select(*STINT, "laps", split("laps.corrected").alias("ends"))
    phases = cut.select(*STINT, "laps", "ends", F.posexplode("ends").alias("place", "end"))
    begin = F.when(F.col("place") == 0, 0).otherwise(F.get("ends", F.col("place") - 1))
    phases = phases.withColumn("own", F.slice("laps", begin + 1, F.col("end") - begin))
    mean = F.aggregate("own.corrected", F.lit(0.0), lambda total, x: total + x) / F.size("own")
    phases = phases.select(*STINT, (F.col("place") + 1).alias("phase"), F.get("own.lap_number", F.lit(0)).alias("first_lap"),
                           F.element_at("own.lap_number", -1).alias("last_lap"), F.size("own").cast("long").alias("laps"), mean.alias("mean_corrected"))
    return phases.withColumn("change", F.col("mean_corrected") - F.lag("mean_corrected").over(Window.partitionBy(*STINT).orderBy("phase")))


def stint_pace_breaks(spark: SparkSession, root: str, penalty: float = PENALTY, fuel_effect: float = FUEL_EFFECT) -> DataFrame:
    """The laps at which the pace of each Grand Prix stint breaks."""
    lake = RaceLake(spark, root)
    races = lake.only_sessions(gold.race_sessions_only(lake.sessions))
    return pace_phases(corrected_laps(races.laps, races.stints, fuel_effect), penalty)


#: Size parameter of the stored sketches: ranks are off by a quarter of a percent or so.
SKETCH_SIZE = 1024
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
SUMMARY = "series string, driver_number int, laps long, paces binary, year int, session_key long"


def pace_summaries(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per session and car the number of laps and a sketch of their pace, in percent of the session's best lap."""
    timed = laps.drop("year").where((F.col("lap_duration") > 0) & ~F.coalesce("is_pit_out_lap", F.lit(False)))
    best = timed.groupBy("session_key").agg(F.min("lap_duration").alias("best"))
    paced = timed.join(best, "session_key").withColumn("pace", 100 * F.col("lap_duration") / F.col("best"))
    cars = paced.groupBy("session_key", "driver_number").agg(F.count("*").alias("laps"), F.kll_sketch_agg_double("pace", SKETCH_SIZE).alias("paces"))
    return cars.join(sessions.select("session_key", "series", "year"), "session_key").select("series", "driver_number", "laps", "paces", "year", "session_key")


def store_summaries(spark: SparkSession, summaries: DataFrame, path: str) -> None:
    """Store summaries by season and session; those of sessions in the batch are replaced, others stay."""
    replace_partitions(summaries, path, ["year", "session_key"])


def season_pace(spark: SparkSession, path: str, years: Sequence[int] | None = None) -> DataFrame:
    """How each driver's pace was spread over a season, from stored summaries of the chosen years alone."""
    stored = spark.read.schema(SUMMARY).parquet(path)
    chosen = stored if years is None else stored.where(F.col("year").isin(list(years)))
    merged = chosen.groupBy("series", "year", "driver_number").agg(F.sum("laps").alias("laps"), F.kll_merge_agg_double("paces", SKETCH_SIZE).alias("paces"))
    return merged.select("series", "year", "driver_number", "laps",
                         *(F.kll_sketch_get_quantile_double("paces", F.lit(q).cast("double")).alias(name) for name, q in QUANTILES.items()))


def lap_time_distribution(spark: SparkSession, root: str, years: Sequence[int] | None = None) -> DataFrame:
    """Summarise every Grand Prix, store the summaries, and answer from them."""
    lake = RaceLake(spark, root)
    grand_prix = gold.race_sessions_only(lake.sessions)
    path = work_path(spark, "pace-summaries")
    store_summaries(spark, pace_summaries(lake.only_sessions(grand_prix).laps, grand_prix), path)
    return season_pace(spark, path, years)
