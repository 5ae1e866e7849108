"""Column names and types shared by every stage."""

from pyspark.sql import types as T

# The sixteen columns every match log must carry, in their canonical order.
REQUIRED_COLUMNS = (
    "date", "tournament_no", "round", "game_no", "map", "opponent",
    "home_or_away", "win_or_loss", "ot", "score", "goals_for", "goals_against",
    "player_1_goals", "player_2_goals", "shots_for", "shots_against",
)

# Text columns coerced to nullable 64-bit integers during cleaning.
NUMERIC_COLUMNS = (
    "tournament_no", "game_no", "goals_for", "goals_against",
    "player_1_goals", "player_2_goals", "shots_for", "shots_against",
)

# Columns that define match order inside one log (each ascending, nulls last).
MATCH_ORDER_COLUMNS = ("date", "tournament_no", "game_no")

# Landing metadata carried by stored match lines.
LANDING_COLUMNS = ("row_id", "team_id", "source_file", "line_no", "loaded_at")

# Column order of a cleaned match log built from landed lines.
CLEAN_LOG_COLUMNS = (
    "row_id", "team_id", "source_file", "line_no", "loaded_at", "date",
    "tournament_no", "round", "game_no", "map", "opponent", "home_or_away",
    "win_or_loss", "ot", "score", "goals_for", "goals_against",
    "player_1_goals", "player_2_goals", "shots_for", "shots_against", "notes",
    "result", "goal_diff", "phase",
)

RATING_COLUMNS = ("seq", "elo_pre", "elo_post", "p_win_pre")

RATED_LOG_COLUMNS = CLEAN_LOG_COLUMNS + RATING_COLUMNS

CLEAN_TYPES = {
    "date": T.TimestampNTZType(),
    "ot": T.BooleanType(),
    **{c: T.LongType() for c in NUMERIC_COLUMNS},
    "goal_diff": T.LongType(),
}
