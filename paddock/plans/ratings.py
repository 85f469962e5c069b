"""Driver ratings from duels between team-mates, who have equal cars."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.lake import RaceLake
from paddock.plans import gold

#: Newton steps end when no rating moves by more than this.
TOLERANCE = 1e-7


def duels(pairs: DataFrame) -> DataFrame:
    """series, winner, loser and ``duels``: how often one driver has beaten another in the same team."""
    first, second = F.col("driver1_position"), F.col("driver2_position")
    decided = pairs.where(first != second)
    one, two = F.col("driver1_id"), F.col("driver2_id")
    return decided.groupBy("series", F.when(first < second, one).otherwise(two).alias("winner"), F.when(first < second, two).otherwise(one).alias("loser")).agg(
        F.count("*").alias("duels"))


def fitted_ratings(winner: np.ndarray, loser: np.ndarray, times: np.ndarray, drivers: int) -> np.ndarray:
    """Ratings under which the duels are likeliest, each also held to 0 with weight 1.

    Newton's method; each step is solved by conjugate gradients, which only pass over the list of duels.
    """

    def objective(r: np.ndarray) -> float:
        return -(times * np.logaddexp(0, r[loser] - r[winner])).sum() - (r * r).sum() / 2

    def spread(per_duel: np.ndarray) -> np.ndarray:
        return np.bincount(winner, per_duel, drivers) - np.bincount(loser, per_duel, drivers)

    ratings = np.zeros(drivers)
    while True:
        upset = 1 / (1 + np.exp(ratings[winner] - ratings[loser]))
        weight = times * upset * (1 - upset)
        residual = spread(times * upset) - ratings
        step, direction, size = np.zeros(drivers), residual.copy(), residual @ residual
        while size > 1e-22 * drivers:
            curved = spread(weight * (direction[winner] - direction[loser])) + direction
            length = size / (direction @ curved)
            step += length * direction
            residual = residual - length * curved
            size, before = residual @ residual, size
            direction = residual + size / before * direction
        while objective(ratings + step) < objective(ratings) - 1e-9:
            step /= 2
        ratings = ratings + step
        if np.abs(step).max() < TOLERANCE:
            return ratings


def rate_drivers(results_of_duels: DataFrame) -> DataFrame:
    """Duels, wins and strength of each driver of a series.

    A driver of strength s beats one of strength t in s / (s + t) of their duels. A task fits one series from
    one row per pair of team-mates, of which even a century of racing has only thousands.
    """

    def fit(pairs: pd.DataFrame) -> pd.DataFrame:
        at, names = pd.factorize(pd.concat([pairs["winner"], pairs["loser"]]))
        winner, loser = at[:len(pairs)], at[len(pairs):]
        times = pairs["duels"].to_numpy()
        wins = np.bincount(winner, times, len(names))
        return pd.DataFrame({
            "series": pairs["series"].iloc[0], "driver_id": names, "duels": (wins + np.bincount(loser, times, len(names))).astype("int64"),
            "wins": wins.astype("int64"), "strength": np.exp(fitted_ratings(winner, loser, times, len(names)))})

    return results_of_duels.groupBy("series").applyInPandas(fit, "series string, driver_id string, duels long, wins long, strength double")


def driver_ratings(spark: SparkSession, root: str) -> DataFrame:
    """All drivers of each series, rated by their results against team-mates."""
    return rate_drivers(duels(gold.head_to_head(RaceLake(spark, root).results)))
