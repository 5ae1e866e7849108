"""Recent form, upsets and scouting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlog.operators import form, streaks
from matchlog.operators.clean import normalize
from matchlog.operators.ordering import last_n
from matchlog.plans.common import CLEAN_LOG_SQL, clean_lines, rated_lines, sql_rnd
from matchlog.sources.tables import read_table

CARD_COLUMNS = ["map", "score", "ot", "goals_for", "goals_against"]


def last_n_matches(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per team, its ``n`` most recent matches in match order."""
    log = clean_lines(spark, tables_dir, ["row_id", "team_id", "date", "tournament_no", "game_no"])
    return last_n(log, n).select("row_id", "team_id", "seq", F.col("recency").cast("int").alias("recency"))


def recent_matches(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per team, the last ``n`` matches with probability, surprise and upset flags.

    Only what the ratings need is walked; the card's other columns join the
    few rows that are shown.
    """
    recent = form.latest_by_seq(rated_lines(spark, tables_dir), n).withColumn("recency", F.col("recency").cast("int"))
    cards = normalize(read_table(spark, tables_dir, "match_rows").select("row_id", *CARD_COLUMNS)).select("row_id", *CARD_COLUMNS)
    return form.recent_matches(recent.join(cards, "row_id").distinct())


def recent_matches_unrated(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The recent-matches card with ratings switched off."""
    log = clean_lines(spark, tables_dir, [
        "row_id", "team_id", "date", "tournament_no", "game_no", "opponent", "home_or_away", "result", *CARD_COLUMNS,
    ])
    recent = last_n(log, n, with_seq=False).withColumn("recency", F.col("recency").cast("int"))
    return form.recent_matches(recent, rated=False)


def upset_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rated match: surprise and upset flags."""
    return form.upset_flags(rated_lines(spark, tables_dir))


def upset_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upset over each team's whole history."""
    return form.upset_matches(rated_lines(spark, tables_dir))


def recent_form(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per team, the form line over its last ``n`` matches."""
    return form.recent_form(recent_matches(spark, tables_dir, n))


def rolling_form(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    """For every match, form over the team's latest ``size`` matches up to it."""
    return form.rolling_form(rated_lines(spark, tables_dir), size)


def _scouting(spark, tables_dir, n):
    log = clean_lines(spark, tables_dir, ["row_id", "team_id", "date", "tournament_no", "game_no", "opponent", "result"])
    return form.scouting(last_n(log, n, with_seq=False))


def scouting(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per team, the opponents met in its last ``n`` matches."""
    return _scouting(spark, tables_dir, n)


def rank_scouting(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each team's scouting table in display order."""
    return form.rank_scouting(_scouting(spark, tables_dir, n))


def form_vs_expectation_by_tournament(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and tournament, wins against the wins the probabilities expected."""
    rated = rated_lines(spark, tables_dir).filter(F.col("tournament_no").isNotNull())
    return form.expectation_by(rated, ["tournament_no"]).select(
        "team_id", "tournament_no", "games", "wins", "exp_wins", "over_under")


def opponent_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and opponent: head-to-head record, opponent rating and latest meeting."""
    return form.head_to_head(rated_lines(spark, tables_dir))


# DuckDB SQL stating what the jobs that need no ratings return, used by tests.
_RECENT_WINDOW_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY date DESC NULLS FIRST, tournament_no DESC NULLS FIRST,
                                                     game_no DESC NULLS FIRST, row_id DESC) AS recency,
       count(*) OVER (PARTITION BY team_id) AS log_rows
FROM ({CLEAN_LOG_SQL})
"""

LAST_N_MATCHES_SQL = f"""
SELECT row_id, team_id, log_rows - recency + 1 AS seq, CAST(recency AS INTEGER) AS recency
FROM ({_RECENT_WINDOW_SQL}) WHERE recency <= 10
"""

SCOUTING_SQL = f"""
SELECT team_id, opponent, count(*) AS n, count(*) FILTER (WHERE result = 'W') AS wins,
  {sql_rnd("count(*) FILTER (WHERE result = 'W') / count(*)", 3)} AS win_pct,
  arg_min(result, recency) FILTER (WHERE result IS NOT NULL) AS last_result,
  max(date) AS last_date
FROM ({_RECENT_WINDOW_SQL}) WHERE recency <= 10
GROUP BY team_id, opponent
"""

RANK_SCOUTING_SQL = f"""
SELECT team_id, opponent, n, wins, win_pct,
  CAST(row_number() OVER (PARTITION BY team_id ORDER BY n DESC, win_pct DESC, opponent COLLATE "binary" ASC NULLS LAST) AS INTEGER) AS rank
FROM ({SCOUTING_SQL})
"""

RECENT_MATCHES_UNRATED_SQL = f"""
SELECT team_id, row_id, CAST(recency AS INTEGER) AS recency, strftime(date, '%Y-%m-%d') AS date_str, opponent,
  home_or_away, result, NULL::DOUBLE AS p_win_pre, NULL::INTEGER AS p_win_pct, NULL::DOUBLE AS delta,
  false AS favored_loss, false AS underdog_win, map, score, ot, goals_for, goals_against
FROM ({_RECENT_WINDOW_SQL}) WHERE recency <= 10
"""


def result_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every winning and losing streak of each team, with its length and dates."""
    return streaks.result_streaks(clean_lines(spark, tables_dir, ["row_id", "team_id", "date", "tournament_no", "game_no", "result"]))


RESULT_STREAKS_SQL = f"""
WITH numbered AS (
  SELECT team_id, result, date, row_number() OVER (
    PARTITION BY team_id ORDER BY date NULLS LAST, tournament_no NULLS LAST, game_no NULLS LAST, row_id) AS seq
  FROM ({CLEAN_LOG_SQL})),
grouped AS (
  SELECT *, seq - row_number() OVER (PARTITION BY team_id, result ORDER BY seq) AS streak, max(seq) OVER (PARTITION BY team_id) AS last_seq
  FROM numbered)
SELECT team_id, min(seq) AS start_seq, max(seq) AS end_seq, result, count(*) AS length,
  min(date) AS first_date, max(date) AS last_date, max(seq) = any_value(last_seq) AS is_current
FROM grouped WHERE result IS NOT NULL GROUP BY team_id, result, streak
"""
