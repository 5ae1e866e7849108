"""Elo as column expressions, for scoring tables of rating pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def expected_score(rating_a: Column, rating_b: Column) -> Column:
    """Chance that side A beats side B: 1 / (1 + 10^((rb - ra) / 400))."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (rating_b - rating_a) / F.lit(400.0)))


def elo_update(rating_a: Column, rating_b: Column, score_a: Column, k: float = 20.0) -> Column:
    """One zero-sum rating step; returns struct(rating_a, rating_b) after the match.

    ``score_a`` is 1 for a win of A, 0 for a loss and 0.5 for a tie.
    """
    step = F.lit(float(k)) * (score_a - expected_score(rating_a, rating_b))
    return F.struct((rating_a + step).alias("rating_a"), (rating_b - step).alias("rating_b"))
