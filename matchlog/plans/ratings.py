"""Rating jobs: the Elo walk and everything derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlog.operators import rating_history as history
from matchlog.operators import ratings as elo
from matchlog.operators.clean import normalize
from matchlog.operators.curation import merge_spellings
from matchlog.operators.joint_strength import joint_ratings
from matchlog.operators.long_logs import rate_with_long_logs
from matchlog.operators.luck import chance_of_record
from matchlog.operators.ratings import RatingParams
from matchlog.operators.sweep import fit_per_log, sweep_scores
from matchlog.plans.common import MAX_LOG_ROWS, clean_lines, rated_lines
from matchlog.session import keep, materialize, run_dir
from matchlog.sources.tables import match_lines, read_table


def elo_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pre-match rating, post-match rating and win probability for every match."""
    return elo.elo_columns(rated_lines(spark, tables_dir))


def elo_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As elo_ratings, with each step scaled by the margin of victory."""
    return elo.elo_columns(rated_lines(spark, tables_dir, params=RatingParams(mov="simple")))


def elo_final_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team, the final rating of the team and of every opponent it met."""
    return elo.final_ratings(rated_lines(spark, tables_dir))


def elo_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team, the rating after its latest match (1 place) and its rated games."""
    return elo.current_rating(rated_lines(spark, tables_dir))


def rank_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's final rating table ranked best first."""
    return elo.rank_ratings(elo.final_ratings(rated_lines(spark, tables_dir)))


def rating_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match, the move of the team's and the opponent's ratings."""
    return elo.rating_changes(rated_lines(spark, tables_dir))


def matchup_win_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and opponent met, the chance of winning a next match by venue."""
    return elo.matchup_probabilities(materialize(elo.final_ratings(rated_lines(spark, tables_dir))))


def elo_home_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match, the venue offset and the effective ratings behind the probability."""
    return elo.home_advantage(rated_lines(spark, tables_dir))


# Rows of a log that one round of the parameter sweep takes.
SWEEP_LOG_ROWS = 20_000_000


def _sweep_inputs(spark, tables_dir):
    lines = read_table(spark, tables_dir, "match_rows")
    params = read_table(spark, tables_dir, "rating_params")
    return lines, params


def elo_parameter_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brier score of every rating parameter set over all logs."""
    lines, params = _sweep_inputs(spark, tables_dir)
    return sweep_scores(lines, params, work_dir=lambda: run_dir(spark, "sweep"), max_log_rows=SWEEP_LOG_ROWS)


def elo_parameter_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team, the rating parameter set whose probabilities fit its results best."""
    lines, params = _sweep_inputs(spark, tables_dir)
    return fit_per_log(lines, params, work_dir=lambda: run_dir(spark, "sweep"), max_log_rows=SWEEP_LOG_ROWS)


def strength_of_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team, the strength of the opponents it met and its record against higher-rated ones."""
    return elo.strength_of_schedule(rated_lines(spark, tables_dir))


def rating_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team, how much its rating moves per rated match."""
    return elo.rating_volatility(rated_lines(spark, tables_dir))


def single_log_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole match table rated as one log of one team, whose column is left out."""
    columns = ["row_id", "date", "tournament_no", "game_no", "opponent", "home_or_away", "win_or_loss"]
    log = normalize(read_table(spark, tables_dir, "match_rows").select(*columns))
    rated = rate_with_long_logs(log, lambda: run_dir(spark, "single_log"), keys=(), max_log_rows=MAX_LOG_ROWS)
    return rated.select("row_id", "seq", "opponent", "home_or_away", "result", "elo_pre", "elo_post", "p_win_pre")


def head_to_head_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meeting with a named opponent, the rating gap before it and its change since earlier meetings."""
    return elo.rating_gaps(rated_lines(spark, tables_dir))


def joint_strength_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team and every opponent, whatever the spelling, rated on one scale over all logs."""
    names = merge_spellings(match_lines(spark, tables_dir, ["opponent"])).select("opponent", "opponent_name")
    met = (clean_lines(spark, tables_dir, ["row_id", "team_id", "opponent", "home_or_away", "result"])
           .groupBy("team_id", "opponent", "home_or_away", "result").agg(F.count("*").alias("n")))
    return joint_ratings(met.join(names, "opponent").drop("opponent").withColumnRenamed("opponent_name", "opponent"))


def ratings_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and day with new lines, the team's rating as it stood then."""
    lines = read_table(spark, tables_dir, "match_rows").select(
        "row_id", "team_id", "loaded_at", "date", "tournament_no", "game_no", "opponent", "home_or_away", "win_or_loss")
    return history.ratings_as_known(normalize(lines))


def tournament_luck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and tournament, how likely it was to win at least as often as it did."""
    return chance_of_record(rated_lines(spark, tables_dir).filter(F.col("tournament_no").isNotNull()), ["tournament_no"])


def tournament_seeding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and tournament, its rating at the first match beside those of the opponents it met there."""
    rated = rated_lines(spark, tables_dir).select("team_id", "tournament_no", "opponent", "seq", "elo_pre", "opp_elo_post")
    return elo.tournament_seeding(keep(rated, "rated"))
