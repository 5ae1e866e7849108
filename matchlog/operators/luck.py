"""How likely a record was, given the probabilities before the matches."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def wins_distribution(chances: Sequence[float], games: Sequence[int]) -> np.ndarray:
    """The probability of 0, 1, 2, ... wins, with ``games[i]`` games won with ``chances[i]`` each.

    Only products and sums of positive numbers, so small probabilities are as
    exact as large ones. Equal chances are combined by repeated squaring.
    """
    total = np.ones(1)
    for chance, count in zip(chances, games):
        power = np.array([1 - chance, chance])
        while count:
            if count & 1:
                total = np.convolve(total, power)
            count >>= 1
            if count:
                power = np.convolve(power, power)
    return total


@F.pandas_udf(T.DoubleType())
def _at_least(thousandths: pd.Series, games: pd.Series, wins: pd.Series) -> pd.Series:
    return pd.Series([1.0 if w == 0 else min(1.0, float(np.sort(wins_distribution(np.asarray(t) / 1000.0, list(map(int, g)))[w:]).sum()))
                      for t, g, w in zip(thousandths, games, wins)])


def chance_of_record(rated: DataFrame, dims: Sequence[str], keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Per log and ``dims`` group: ``games``, ``wins`` and ``p_at_least``, the chance of winning that often or more.

    Every match is won with its own ``p_win_pre`` (3 places), independently
    of the others. Matches are first counted by that probability, so a group
    has at most 1001 entries however many matches it holds.
    """
    group = [*keys, *dims]
    counted = rated.groupBy(*group, F.rint(F.col("p_win_pre") * 1000).cast("int").alias("_p")).agg(
        F.count("*").alias("_n"), F.count_if(F.col("result") == "W").alias("_w"))
    entries = counted.groupBy(*group).agg(F.sum("_n").alias("games"), F.sum("_w").alias("wins"), F.array_sort(F.collect_list(F.struct("_p", "_n"))).alias("_e"))
    return entries.select(*group, "games", "wins", _at_least(F.col("_e._p"), F.col("_e._n"), F.col("wins")).alias("p_at_least"))
