"""Calibration jobs: how well the rating probabilities match results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlog.operators import calibration as cal
from matchlog.plans.common import clean_lines, rated_lines
from matchlog.session import materialize


def _pairs(spark, tables_dir):
    return cal.forecast_pairs(rated_lines(spark, tables_dir))


def forecast_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome and probability pairs of every rated match."""
    return _pairs(spark, tables_dir)


def brier_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team, the Brier score of its pre-match win probabilities."""
    return cal.brier(_pairs(spark, tables_dir))


def reliability_table(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Per team, equal-width reliability bins, empty bins included."""
    return cal.reliability_table(_pairs(spark, tables_dir), bins)


def nonempty_bins(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """The reliability bins holding at least one match."""
    return cal.reliability_table(_pairs(spark, tables_dir), bins).filter(F.col("n") > 0)


def reliability_quantile(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Per team, equal-frequency bins from exact quantiles, with the Brier score."""
    return cal.reliability_quantile(_pairs(spark, tables_dir), bins)


def calibration_summary(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Per team: scored matches, Brier to 4 places, bin count and non-empty bins."""
    logs = clean_lines(spark, tables_dir, ["row_id", "team_id"])
    return cal.calibration_summary(materialize(_pairs(spark, tables_dir)), logs, bins)


def approx_reliability_quantile(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Equal-frequency bins over all teams pooled, with approximate decile edges."""
    return cal.approx_quantile_bins(_pairs(spark, tables_dir), bins)
