"""Shared inputs of the jobs: cleaned and rated match logs from landed lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchlog.operators.clean import normalize
from matchlog.operators.long_logs import rate_with_long_logs
from matchlog.operators.ratings import RatingParams
from matchlog.session import run_dir
from matchlog.schema import CLEAN_LOG_COLUMNS
from matchlog.sources.tables import match_lines, read_table

# Raw columns that feed each derived column.
_DERIVED_FROM = {"result": "win_or_loss", "phase": "round", "goal_diff": ("goals_for", "goals_against")}


def raw_columns_for(columns: Sequence[str]) -> list[str]:
    """The raw match_rows columns needed to produce cleaned ``columns``."""
    raw: list[str] = []
    for c in columns:
        src = _DERIVED_FROM.get(c, c)
        for s in (src if isinstance(src, tuple) else (src,)):
            if s not in raw:
                raw.append(s)
    return raw


def clean_lines(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Cleaned match log, one row per distinct row_id, with ``columns`` (all by default)."""
    wanted = list(columns) if columns is not None else list(CLEAN_LOG_COLUMNS)
    raw = raw_columns_for(["row_id", "team_id", *[c for c in wanted if c not in ("row_id", "team_id")]])
    cleaned = normalize(match_lines(spark, tables_dir, raw))
    return cleaned.select(*wanted)


# Rows of a log that one round of the rating walk takes; a task sorts them in memory.
MAX_LOG_ROWS = 4_000_000


def rated_lines(
    spark: SparkSession, tables_dir: str, extra: Sequence[str] = (), params: RatingParams = RatingParams(),
    max_log_rows: int = MAX_LOG_ROWS,
) -> DataFrame:
    """Rated match log: the rating inputs, ``extra`` cleaned columns and the fold outputs.

    Raw lines go into the fold without a separate de-duplication shuffle:
    repeated lines are identical, so they sit next to each other after the
    sort into match order and the fold rates each row_id once. A round of the
    walk takes ``max_log_rows`` rows of every log (see
    ``matchlog.operators.long_logs``).
    """
    needed = ["row_id", "team_id", "date", "tournament_no", "game_no", "opponent", "home_or_away", "result"]
    if params.mov == "simple":
        needed += ["goals_for", "goals_against"]
    needed += [c for c in extra if c not in needed]
    raw = read_table(spark, tables_dir, "match_rows").select(*raw_columns_for(needed))
    return rate_with_long_logs(normalize(raw).select(*needed), lambda: run_dir(spark, "long_logs"), params,
                               max_log_rows=max_log_rows)


def full_clean_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned column in canonical order."""
    return clean_lines(spark, tables_dir, CLEAN_LOG_COLUMNS)



# DuckDB SQL stating what the cleaned match log holds, used by tests to check
# the jobs. The fragments below spell out each cleaning rule in SQL.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def sql_strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def sql_int(col: str) -> str:
    s = sql_strip(col)
    d = f"TRY_CAST({s} AS DECIMAL(38,18))"
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND {d} = floor({d}) AND {d} BETWEEN -9223372036854775808 AND 9223372036854775807 "
        f"THEN CAST({d} AS BIGINT) END)"
    )


def sql_date(col: str) -> str:
    s = sql_strip(col)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?)?') "
        f"THEN try_strptime(replace({s}, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) END)"
    )


def sql_result(col: str) -> str:
    s = f"upper({sql_strip(col)})"
    return f"(CASE WHEN starts_with({s}, 'W') THEN 'W' WHEN starts_with({s}, 'L') THEN 'L' END)"


def sql_ot(col: str) -> str:
    s = f"upper({sql_strip(col)})"
    return (f"(CASE WHEN {s} IN ('YES','Y','1','OT','O/T','T','TRUE') THEN true "
            f"WHEN {s} IN ('NO','N','0','F','FALSE') THEN false END)")


def sql_venue(col: str) -> str:
    s = f"upper(substring({sql_strip(col)}, 1, 1))"
    return f"(CASE WHEN {s} IN ('H','A') THEN {s} END)"


def sql_phase(col: str) -> str:
    s = f"upper({sql_strip(col)})"
    return f"(CASE WHEN {s} IN ('SF','SEMIFINAL','SEMI-FINAL','FINAL','F') THEN 'Knockout' ELSE 'Group' END)"


def sql_rnd(expr: str, places: int) -> str:
    """Half-even rounding at ``places`` decimals, in DuckDB SQL."""
    scale = 10**places
    return f"(round_even(({expr}) * {scale}.0, 0) / {scale}.0)"


CLEAN_LOG_SQL = f"""
SELECT row_id, team_id, source_file, line_no, loaded_at,
  {sql_date('date')} AS date,
  {sql_int('tournament_no')} AS tournament_no,
  round,
  {sql_int('game_no')} AS game_no,
  map, opponent,
  {sql_venue('home_or_away')} AS home_or_away,
  win_or_loss,
  {sql_ot('ot')} AS ot,
  score,
  {sql_int('goals_for')} AS goals_for,
  {sql_int('goals_against')} AS goals_against,
  {sql_int('player_1_goals')} AS player_1_goals,
  {sql_int('player_2_goals')} AS player_2_goals,
  {sql_int('shots_for')} AS shots_for,
  {sql_int('shots_against')} AS shots_against,
  notes,
  {sql_result('win_or_loss')} AS result,
  {sql_int('goals_for')} - {sql_int('goals_against')} AS goal_diff,
  {sql_phase('round')} AS phase
FROM (SELECT DISTINCT * FROM match_rows)
"""
