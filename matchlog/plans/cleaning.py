"""Cleaning jobs over landed match lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlog.functions import iso_timestamp, lenient_int, overtime_flag, phase_label, result_label, venue_code
from matchlog.operators import clean as clean_ops
from matchlog.operators.ordering import match_sequence as number_matches
from matchlog.plans.common import (
    CLEAN_LOG_SQL, sql_date, sql_int, sql_ot, sql_phase, sql_result, sql_strip, sql_venue, clean_lines,
    full_clean_log,
)
from matchlog.schema import NUMERIC_COLUMNS
from matchlog.sources.tables import match_lines


def clean_match_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed match log with result, goal difference and phase, one row per row_id."""
    return full_clean_log(spark, tables_dir)


def _raw_and_clean(spark, tables_dir, column, rule, out_name):
    lines = match_lines(spark, tables_dir, ["team_id", column])
    return lines.select("row_id", "team_id", F.col(column).alias("raw"), rule(F.col(column)).alias(out_name))


def clean_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-text win_or_loss mapped to W, L or null."""
    return _raw_and_clean(spark, tables_dir, "win_or_loss", result_label, "result")


def clean_overtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-text overtime flags mapped to true, false or null."""
    return _raw_and_clean(spark, tables_dir, "ot", overtime_flag, "ot")


def clean_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO match dates parsed to TIMESTAMP_NTZ; other forms are null."""
    return _raw_and_clean(spark, tables_dir, "date", iso_timestamp, "date")


def clean_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-text venue labels mapped to H, A or null."""
    return _raw_and_clean(spark, tables_dir, "home_or_away", venue_code, "home_or_away")


def clean_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight numeric text columns coerced to nullable BIGINT."""
    lines = match_lines(spark, tables_dir, ["team_id", *NUMERIC_COLUMNS])
    return lines.select("row_id", "team_id", *[lenient_int(F.col(c)).alias(c) for c in NUMERIC_COLUMNS])


def goal_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goal difference from the coerced goal columns (score text is never read)."""
    return clean_lines(spark, tables_dir, ["row_id", "team_id", "goals_for", "goals_against", "goal_diff"])


def derive_phase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group or Knockout from the free-text round label."""
    lines = match_lines(spark, tables_dir, ["team_id", "round"])
    return lines.select("row_id", "team_id", "round", phase_label(F.col("round")).alias("phase"))


def coercion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and checked column: rows, present raw values, values cleaning turned into null."""
    cols = [c for c, _ in clean_ops.COERCED_COLUMNS]
    return clean_ops.coercion_report(match_lines(spark, tables_dir, ["team_id", *cols]))


def match_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-based position of every match in its team's match order."""
    log = clean_lines(spark, tables_dir, ["row_id", "team_id", "date", "tournament_no", "game_no"])
    return number_matches(log).select("row_id", "team_id", "seq")


# DuckDB SQL stating what the cleaning jobs return, used by tests.
CLEAN_MATCH_LOG_SQL = CLEAN_LOG_SQL

CLEAN_RESULT_SQL = f"SELECT row_id, team_id, win_or_loss AS raw, {sql_result('win_or_loss')} AS result FROM (SELECT DISTINCT * FROM match_rows)"

CLEAN_OVERTIME_SQL = f"SELECT row_id, team_id, ot AS raw, {sql_ot('ot')} AS ot FROM (SELECT DISTINCT * FROM match_rows)"

CLEAN_DATE_SQL = f"SELECT row_id, team_id, date AS raw, {sql_date('date')} AS date FROM (SELECT DISTINCT * FROM match_rows)"

CLEAN_VENUE_SQL = (f"SELECT row_id, team_id, home_or_away AS raw, {sql_venue('home_or_away')} AS home_or_away "
                   "FROM (SELECT DISTINCT * FROM match_rows)")

CLEAN_INTEGERS_SQL = ("SELECT row_id, team_id, " + ", ".join(f"{sql_int(c)} AS {c}" for c in NUMERIC_COLUMNS)
                      + " FROM (SELECT DISTINCT * FROM match_rows)")

GOAL_DIFF_SQL = f"SELECT row_id, team_id, goals_for, goals_against, goal_diff FROM ({CLEAN_LOG_SQL})"

DERIVE_PHASE_SQL = f"SELECT row_id, team_id, round, {sql_phase('round')} AS phase FROM (SELECT DISTINCT * FROM match_rows)"

MATCH_SEQUENCE_SQL = f"""
SELECT row_id, team_id,
  row_number() OVER (PARTITION BY team_id ORDER BY date ASC NULLS LAST, tournament_no ASC NULLS LAST,
                     game_no ASC NULLS LAST, row_id) AS seq
FROM ({CLEAN_LOG_SQL})
"""


def _coercion_sql_part(raw: str, cleaned_sql: str) -> str:
    present = f"({raw} IS NOT NULL AND {sql_strip(raw)} <> '')"
    return (f"SELECT team_id, '{raw}' AS column_name, count(*) AS rows, count_if({present}) AS present, "
            f"count_if({present} AND {cleaned_sql} IS NULL) AS lost FROM d GROUP BY team_id")


COERCION_REPORT_SQL = "WITH d AS (SELECT DISTINCT * FROM match_rows)\n" + "\nUNION ALL\n".join(
    [_coercion_sql_part("date", sql_date("date"))]
    + [_coercion_sql_part(c, sql_int(c)) for c in NUMERIC_COLUMNS]
    + [_coercion_sql_part("ot", sql_ot("ot")), _coercion_sql_part("home_or_away", sql_venue("home_or_away")),
       _coercion_sql_part("win_or_loss", sql_result("win_or_loss"))]
)
