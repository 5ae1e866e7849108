"""Cross-team views: the league table and player scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlog.operators import calibration as cal
from matchlog.operators import performance as perf
from matchlog.operators import ratings as elo
from matchlog.operators.ordering import position_in_order
from matchlog.plans.common import rated_lines
from matchlog.session import materialize
from matchlog.sources.tables import read_table


def team_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team ranked by current rating, overall and within its league, with record and Brier.

    All inputs come from one rating walk, checkpointed once. The two rankings are computed by
    range-partitioned numbering, so no single task ever holds all teams.
    """
    rated = materialize(rated_lines(spark, tables_dir, extra=["goals_for", "goals_against", "player_1_goals", "player_2_goals"]))
    kpis = perf.overall_kpis(rated).select("team_id", "games", "wins", "win_pct")
    current = elo.current_rating(rated).select("team_id", "current_rating")
    brier = cal.rounded_brier(cal.forecast_pairs(rated)).select("team_id", "brier")
    teams = read_table(spark, tables_dir, "teams").select("team_id", "team_name", "league")
    board = kpis.join(current, "team_id").join(brier, "team_id", "left").join(teams, "team_id", "left")
    order = [F.col("current_rating").desc_nulls_last(), F.col("team_id").asc()]
    ranked = position_in_order(board, [], order, "overall_rank")
    ranked = position_in_order(ranked, ["league"], order, "league_rank")
    return ranked.select(
        "team_id", "team_name", "league", "games", "wins", "win_pct", "current_rating", "brier",
        F.col("overall_rank").cast("int").alias("overall_rank"), F.col("league_rank").cast("int").alias("league_rank"),
    )
