"""Jobs over outside forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlog.operators import forecasts as fc
from matchlog.operators.curation import repair_dates
from matchlog.operators.intervals import bootstrap_scores
from matchlog.operators.performance import overall_kpis
from matchlog.operators.recalibration import correct, learn_corrections
from matchlog.plans.common import CLEAN_LOG_SQL, clean_lines, rated_lines
from matchlog.plans.curation import DATE_FORMAT_REPAIR_SQL
from matchlog.session import keep, run_dir
from matchlog.sources.store import CommittedTable
from matchlog.sources.tables import match_lines, read_table


def _messages(spark, tables_dir):
    return read_table(spark, tables_dir, "forecasts").select("forecast_id", "row_id", "model", "p_win", "issued_at")


def latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest forecast per match and model."""
    return fc.latest_forecasts(_messages(spark, tables_dir))


def probability_clip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest forecasts made displayable: filled, clipped, whole percent."""
    return fc.clipped_probabilities(latest(spark, tables_dir))


def _pairs(spark, tables_dir):
    return fc.scored_forecasts(latest(spark, tables_dir), clean_lines(spark, tables_dir, ["row_id", "team_id", "result"]))


def forecast_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outside model, Brier score of its latest forecasts against results."""
    return fc.model_calibration(_pairs(spark, tables_dir))


def forecast_reliability(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Per outside model, equal-width reliability bins."""
    return fc.model_reliability(_pairs(spark, tables_dir), bins)


def _common_errors(spark, tables_dir):
    """The models present and their errors on the matches they share, stored as two results read them."""
    messages = _messages(spark, tables_dir)
    models = sorted(r["model"] for r in messages.select("model").distinct().collect())
    return keep(fc.common_errors(fc.latest_forecasts(messages), rated_lines(spark, tables_dir), models), "common-errors"), models


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outside models and the ratings compared on the same matches."""
    return fc.compare_models(*_common_errors(spark, tables_dir))


def score_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same comparison with 95% intervals for the scores and for their differences from the ratings' score."""
    return bootstrap_scores(*_common_errors(spark, tables_dir))


def forecast_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match and outside model, the last forecast issued before the match."""
    dates = repair_dates(match_lines(spark, tables_dir, ["team_id", "date"]))
    return fc.forecasts_in_force(_messages(spark, tables_dir), dates)


def isotonic_recalibration(spark: SparkSession, tables_dir: str, since: str = "2026-01-01", out: str | None = None) -> DataFrame:
    """Outside models' probabilities for matches from ``since`` on, corrected by how earlier ones turned out.

    The corrections are stored as a new version of the table in ``out``.
    """
    matches = clean_lines(spark, tables_dir, ["row_id", "date", "result"]).filter("date is not null")
    valid = latest(spark, tables_dir).filter("p_win >= 0 and p_win <= 1").join(matches, "row_id").select(
        "row_id", "model", "p_win", F.col("result").eqNullSafe("W").cast("double").alias("won"), (F.col("date") >= F.lit(since).cast("timestamp_ntz")).alias("later"))
    pairs = keep(valid, "dated-forecasts")
    table = CommittedTable(spark, out or f"{run_dir(spark, 'corrections')}/corrections")
    corrections = table.commit(table.next_batch(), learn_corrections(pairs.filter("not later")))
    return correct(pairs.filter("later"), corrections).select("row_id", "model", "p_win", "p_fixed")


def supplied_probability_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and outside model: the team's record and the fit of the model's probabilities, without ratings."""
    clean = clean_lines(spark, tables_dir, ["row_id", "team_id", "result", "goals_for", "goals_against", "player_1_goals", "player_2_goals"])
    record = overall_kpis(clean).select("team_id", "games", "wins", "losses", "win_pct")
    return record.join(fc.supplied_summary(latest(spark, tables_dir), clean), "team_id").select(
        "team_id", "model", "games", "wins", "losses", "win_pct", "n", "mean_p", "emp_rate", "brier", "nonempty")


# DuckDB SQL stating what the forecast jobs return, used by tests.
FORECAST_LATEST_SQL = """
SELECT row_id, model, best.fid AS forecast_id, best.p AS p_win, best.ts AS issued_at, revisions FROM (
  SELECT row_id, model,
    arg_max({'fid': forecast_id, 'p': p_win, 'ts': issued_at}, (issued_at, forecast_id)) AS best,
    count(DISTINCT forecast_id) AS revisions
  FROM forecasts GROUP BY row_id, model
)
"""

PROBABILITY_CLIP_SQL = f"""
WITH l AS ({FORECAST_LATEST_SQL}),
c AS (SELECT row_id, model, p_win,
  least(1.0, greatest(0.0, CASE WHEN p_win IS NULL OR isnan(p_win) THEN 0.0 ELSE p_win END)) AS p_clipped FROM l)
SELECT row_id, model, p_win, p_clipped, CAST(round_even(p_clipped * 100.0, 0) AS INTEGER) AS p_win_pct FROM c
"""

_FORECAST_PAIRS_SQL = f"""
SELECT l.row_id, l.model, l.p_win AS p, CASE WHEN c.result = 'W' THEN 1.0 ELSE 0.0 END AS y
FROM ({FORECAST_LATEST_SQL}) l JOIN ({CLEAN_LOG_SQL}) c ON l.row_id = c.row_id
WHERE l.p_win IS NOT NULL AND NOT isnan(l.p_win)
"""

FORECAST_CALIBRATION_SQL = f"""
SELECT model, count(*) AS n,
  CAST(round_even(avg(CAST(CAST(p - y AS DECIMAL(18,8)) AS DECIMAL(38,8)) * CAST(p - y AS DECIMAL(18,8))), 4) AS DOUBLE) AS brier,
  count_if(p < 0 OR p > 1) AS out_of_range
FROM ({_FORECAST_PAIRS_SQL}) GROUP BY model
"""

FORECAST_RELIABILITY_SQL = f"""
WITH pr AS ({_FORECAST_PAIRS_SQL}),
b AS (SELECT *, CASE WHEN p >= 0 AND p <= 1 THEN
        (SELECT count(*) FROM range(1, 10) r(i) WHERE i / 10.0 < p) END AS bin_idx FROM pr),
spine AS (SELECT DISTINCT model, i AS bin_idx FROM pr, range(0, 10) r(i)),
agg AS (SELECT model, bin_idx, count(*) AS n, avg(p) AS mean_p, avg(y) AS emp_rate FROM b WHERE bin_idx IS NOT NULL GROUP BY model, bin_idx)
SELECT s.model, CAST(s.bin_idx AS INTEGER) AS bin_idx, s.bin_idx / 10.0 AS lo, (s.bin_idx + 1) / 10.0 AS hi,
  coalesce(a.n, 0) AS n, a.mean_p, a.emp_rate, a.emp_rate - a.mean_p AS gap
FROM spine s LEFT JOIN agg a ON s.model = a.model AND s.bin_idx = a.bin_idx
"""

FORECAST_IN_FORCE_SQL = f"""
WITH f AS (SELECT DISTINCT f.*, d.date FROM forecasts f JOIN ({DATE_FORMAT_REPAIR_SQL}) d ON f.row_id = d.row_id WHERE d.date IS NOT NULL),
t AS (SELECT *, issued_at AT TIME ZONE 'UTC' < date AS early FROM f)
SELECT row_id, model, best.fid AS forecast_id, best.ts AS issued_at, best.p AS p_win, too_late FROM (
  SELECT row_id, model, arg_max({{'fid': forecast_id, 'p': p_win, 'ts': issued_at}}, (issued_at, forecast_id)) FILTER (early) AS best,
    count(*) FILTER (NOT early) AS too_late
  FROM t GROUP BY row_id, model HAVING count(*) FILTER (early) > 0)
"""
