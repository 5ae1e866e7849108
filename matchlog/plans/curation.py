"""Jobs that make landed match logs trustworthy: repair, merge, de-duplicate, audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlog.operators import curation
from matchlog.operators.long_logs import rate_with_long_logs
from matchlog.plans.common import CLEAN_LOG_SQL, MAX_LOG_ROWS, clean_lines, sql_date, sql_strip
from matchlog.schema import REQUIRED_COLUMNS
from matchlog.session import keep, run_dir
from matchlog.sources.store import CommittedTable
from matchlog.sources.tables import match_lines, read_table


def date_format_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match dates read in each team's own format."""
    return curation.repair_dates(match_lines(spark, tables_dir, ["team_id", "date"]))


def opponent_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every opponent text with the name that all its spellings share."""
    return curation.merge_spellings(match_lines(spark, tables_dir, ["opponent"]))


def reupload_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches uploaded again under a new row_id, each with the row to keep."""
    return curation.repeated_uploads(read_table(spark, tables_dir, "match_rows"))


def match_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches whose result, score text and goal columns contradict each other."""
    return curation.contradictions(clean_lines(spark, tables_dir, [
        "row_id", "team_id", "result", "score", "goals_for", "goals_against", "player_1_goals", "player_2_goals"]))


CURATED_COLUMNS = ("row_id", "team_id", "seq", "date", "tournament_no", "game_no", "opponent", "home_or_away", "result",
                   "elo_pre", "elo_post", "p_win_pre")


def curated_match_log_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One rated log per team with repaired dates, merged opponent names and no repeated uploads.

    Stores two tables in ``out``: ``matches``, which is returned, and
    ``dropped`` with the repeated rows and the row kept instead of each. A
    rerun publishes new versions of both.
    """
    out = out or run_dir(spark, "curated")
    dropped = CommittedTable(spark, f"{out}/dropped")
    repeats = dropped.commit(dropped.next_batch(), reupload_duplicates(spark, tables_dir))
    dates = date_format_repair(spark, tables_dir).select("row_id", "date")
    names = opponent_identity(spark, tables_dir).select("opponent", "opponent_name")
    log = clean_lines(spark, tables_dir, ["row_id", "team_id", "tournament_no", "game_no", "opponent", "home_or_away", "result"])
    log = (log.join(repeats, "row_id", "left_anti").join(dates, "row_id").join(names, "opponent", "left")
           .drop("opponent").withColumnRenamed("opponent_name", "opponent"))
    rated = rate_with_long_logs(keep(log, "curated-log"), lambda: run_dir(spark, "long_logs"), max_log_rows=MAX_LOG_ROWS)
    matches = CommittedTable(spark, f"{out}/matches")
    return matches.commit(matches.next_batch(), rated.select(*CURATED_COLUMNS))


# DuckDB SQL stating what the jobs return, used by tests.
_SLASHED = "regexp_full_match(s, '[0-9]{2}/[0-9]{2}/[0-9]{4}')"

DATE_FORMAT_REPAIR_SQL = f"""
WITH d AS (SELECT DISTINCT row_id, team_id, date AS raw, {sql_strip('date')} AS s, {sql_date('date')} AS iso FROM match_rows),
r AS (SELECT *, CASE WHEN {_SLASHED} THEN try_strptime(s, '%d/%m/%Y') END AS df, CASE WHEN {_SLASHED} THEN try_strptime(s, '%m/%d/%Y') END AS mf FROM d),
t AS (SELECT team_id, count(df) > count(mf) AS day_first FROM r WHERE {_SLASHED} GROUP BY team_id)
SELECT row_id, r.team_id, raw, coalesce(iso,
    CASE WHEN regexp_full_match(s, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN try_strptime(s, '%Y/%m/%d') END,
    CASE WHEN day_first THEN df ELSE mf END) AS date, day_first
FROM r LEFT JOIN t USING (team_id)
"""

OPPONENT_IDENTITY_SQL = f"""
WITH c AS (SELECT opponent, count(DISTINCT row_id) AS matches FROM match_rows WHERE opponent IS NOT NULL GROUP BY opponent),
k AS (SELECT *, regexp_replace({sql_strip('nfc_normalize(lower(opponent))')}, '\\s+', ' ', 'g') AS spelling FROM c)
SELECT opponent, first_value(opponent) OVER (PARTITION BY spelling ORDER BY matches DESC, opponent) AS opponent_name, matches FROM k
"""

REUPLOAD_DUPLICATES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM match_rows),
k AS (SELECT row_id, team_id, first_value(row_id) OVER (
        PARTITION BY team_id, {', '.join(REQUIRED_COLUMNS)}, notes ORDER BY loaded_at, row_id) AS kept_row_id FROM d)
SELECT * FROM k WHERE row_id <> kept_row_id
"""

_SCORE = r"'^([0-9]+)\s*[-:]\s*([0-9]+)$'"

MATCH_CONSISTENCY_AUDIT_SQL = f"""
WITH c AS (SELECT *, regexp_extract({sql_strip('score')}, {_SCORE}, 1) AS a, regexp_extract({sql_strip('score')}, {_SCORE}, 2) AS b FROM ({CLEAN_LOG_SQL}))
SELECT row_id, team_id, 'result_goals' AS check_name FROM c
WHERE (result = 'W' AND goals_for < goals_against) OR (result = 'L' AND goals_for > goals_against)
UNION ALL
SELECT row_id, team_id, 'score_goals' FROM c
WHERE a <> '' AND goals_for IS NOT NULL AND goals_against IS NOT NULL
  AND (TRY_CAST(a AS HUGEINT) IS DISTINCT FROM goals_for OR TRY_CAST(b AS HUGEINT) IS DISTINCT FROM goals_against)
UNION ALL
SELECT row_id, team_id, 'player_goals' FROM c WHERE player_1_goals::HUGEINT + player_2_goals > goals_for
"""
