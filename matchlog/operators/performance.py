"""Results and goals: headline KPIs and breakdowns by any grouping.

All of these are hash aggregates with a map-side partial step, so a log
holding a large share of all rows is reduced on every mapper before the
shuffle and never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlog.functions import rnd, safe_ratio
from matchlog.functions.text import strip
from matchlog.operators.ordering import match_order_key

GOAL_COLUMNS = ("goals_for", "goals_against", "player_1_goals", "player_2_goals")

BREAKDOWN_MEASURES = (
    "games", "wins", "losses", "goals_for", "goals_against", "player_1_goals",
    "player_2_goals", "goal_diff", "win_pct", "p1_goal_pct", "p2_goal_pct",
)

KPI_MEASURES = (
    "games", "wins", "losses", "goals_for", "goals_against", "player_1_goals",
    "player_2_goals", "goal_diff", "win_pct", "goals_per_game",
    "player_1_goal_share_percentage", "player_2_goal_share_percentage",
)


def _goal_sums() -> list[Column]:
    """Sums over all rows; 0 without any goal count, null if the sum is out of range."""
    return [F.when(F.count(c) > 0, F.try_sum(c)).otherwise(0).cast("bigint").alias(c) for c in GOAL_COLUMNS]


def _share(goals: str, places: int) -> Column:
    return F.when(F.col("goals_for") > 0, rnd(F.col(goals) * 100.0 / F.col("goals_for"), places)).otherwise(F.lit(0.0))


def win_loss_counts(clean: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Per log: wins, losses and rows without a usable result."""
    return clean.groupBy(*keys).agg(
        F.count_if(F.col("result") == "W").alias("wins"),
        F.count_if(F.col("result") == "L").alias("losses"),
        F.count_if(F.col("result").isNull()).alias("no_result"),
    )


def kpi_totals(clean: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Per log: games, wins, losses and goal sums (the additive part of the KPIs)."""
    return clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("result") == "W").alias("wins"),
        F.count_if(F.col("result") == "L").alias("losses"),
        *_goal_sums(),
    )


def overall_kpis(clean: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Per log, the headline numbers.

    ``games`` counts every row, with or without a result; goals are summed
    over all rows; rates are rounded half-even (win rate to 3 places as a
    fraction, goals per game and goal shares to 2).
    """
    return kpis_from_totals(kpi_totals(clean, keys), keys)


def kpis_from_totals(agg: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """The headline numbers from additive totals (see ``kpi_totals``)."""
    return agg.select(
        *keys, "games", "wins", "losses", *GOAL_COLUMNS,
        F.try_subtract("goals_for", "goals_against").alias("goal_diff"),
        rnd(safe_ratio(F.col("wins"), F.col("games")), 3).alias("win_pct"),
        rnd(safe_ratio(F.col("goals_for"), F.col("games")), 2).alias("goals_per_game"),
        _share("player_1_goals", 2).alias("player_1_goal_share_percentage"),
        _share("player_2_goals", 2).alias("player_2_goal_share_percentage"),
    )


def _breakdown_measures() -> list[Column]:
    return [
        F.count(F.col("result")).alias("games"),
        F.count_if(F.col("result") == "W").alias("wins"),
        F.count_if(F.col("result") == "L").alias("losses"),
        *_goal_sums(),
    ]


def _breakdown_rates(group: Sequence[str]) -> list:
    return [
        *group, "games", "wins", "losses", *GOAL_COLUMNS,
        F.try_subtract("goals_for", "goals_against").alias("goal_diff"),
        rnd(safe_ratio(F.col("wins"), F.col("games")), 3).alias("win_pct"),
        _share("player_1_goals", 1).alias("p1_goal_pct"),
        _share("player_2_goals", 1).alias("p2_goal_pct"),
    ]


def breakdown(clean: DataFrame, dims: Sequence[str], keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Results and goals per log and group of ``dims``.

    ``games`` counts rows that have a result; goal sums cover every row of
    the group; ``win_pct`` is rounded to 3 places, goal shares to 1.
    """
    group = [*keys, *dims]
    return clean.groupBy(*group).agg(*_breakdown_measures()).select(*_breakdown_rates(group))


# The five display breakdowns: dimension name, the grouping column, and
# whether rows with a null key are left out.
DISPLAY_DIMENSIONS = (
    ("opponent", "opponent", True),
    ("map", "map", True),
    ("tournament", "tournament_no", True),
    ("phase", "phase", False),
    ("venue", "venue", False),
)


def display_breakdowns(clean: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """The five display breakdowns as one long table: ``dimension``, ``key``, ``number`` (of a tournament) and the measures.

    Grouping sets expand each row once per dimension before the map-side
    partial aggregate, so the log is read and shuffled once instead of five
    times; ``grouping_id`` tells the dimensions apart (a real null key
    cannot be confused with an aggregated-away column).
    """
    keys = list(keys)
    cols = [c for _, c, _ in DISPLAY_DIMENSIONS]
    with_venue = clean.withColumn("venue", F.coalesce(F.col("home_or_away"), F.lit("Unknown")))
    agg = with_venue.groupingSets([[*keys, c] for c in cols], *keys, *cols).agg(*_breakdown_measures(), F.grouping_id().alias("_gid"))
    dimension, key = F.lit(None).cast("string"), F.lit(None).cast("string")
    for i, (name, col, _) in enumerate(DISPLAY_DIMENSIONS):
        is_this = F.col("_gid") == sum(1 << (len(cols) - 1 - j) for j in range(len(cols)) if j != i)
        dimension, key = F.when(is_this, F.lit(name)).otherwise(dimension), F.when(is_this, F.col(col).cast("string")).otherwise(key)
    named = agg.withColumns({"dimension": dimension, "key": key, "number": F.col("tournament_no")})
    with_null = [name for name, _, drop_null in DISPLAY_DIMENSIONS if not drop_null]
    return named.filter(F.col("key").isNotNull() | F.col("dimension").isin(with_null)).select(*_breakdown_rates([*keys, "dimension", "key", "number"]))


def by_opponent(clean: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Breakdown by exact opponent text; rows without an opponent are left out."""
    return breakdown(clean.filter(F.col("opponent").isNotNull()), ["opponent"], keys)


def by_map(clean: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Breakdown by exact map text; rows without a map are left out."""
    return breakdown(clean.filter(F.col("map").isNotNull()), ["map"], keys)


def by_tournament(clean: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Breakdown by cleaned tournament number; rows without one are left out."""
    return breakdown(clean.filter(F.col("tournament_no").isNotNull()), ["tournament_no"], keys)


def by_phase(clean: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Breakdown by phase ('Group' or 'Knockout')."""
    return breakdown(clean, ["phase"], keys)


def by_venue(clean: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Breakdown by venue: 'H', 'A', and 'Unknown' for rows without one."""
    with_venue = clean.withColumn("venue", F.coalesce(F.col("home_or_away"), F.lit("Unknown")))
    return breakdown(with_venue, ["venue"], keys)


def by_tournament_phase(clean: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Breakdown by tournament number and phase; rows without a tournament are left out."""
    return breakdown(clean.filter(F.col("tournament_no").isNotNull()), ["tournament_no", "phase"], keys)


def rank_breakdowns(breakdowns: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Display order of the ``display_breakdowns``.

    Opponents and maps rank by win rate (descending, ties by key);
    tournaments by number; phases and venues by key. Ranks are 1-based and
    gapless within log and dimension.
    """
    by_rate = F.when(F.col("dimension").isin("opponent", "map"), -F.col("win_pct"))
    w = Window.partitionBy(*keys, "dimension").orderBy(by_rate.asc_nulls_last(), F.col("number").asc_nulls_last(), F.col("key").asc())
    return breakdowns.select(*keys, "dimension", "key", F.row_number().over(w).alias("rank"), "games", "win_pct")


def tournament_progress(clean: DataFrame, keys: Sequence[str] = ("team_id",), order: Sequence[str] = ("row_id",)) -> DataFrame:
    """Per log and tournament, the furthest round reached and the latest known result in it.

    ``round_reached`` is ``Final``, ``Semifinal`` or ``Group``; the result of
    the group stage is always null. The latest row is found inside the
    aggregate by comparing match order, so no log is numbered.
    """
    label = F.upper(strip(F.col("round")))
    stage = F.when(label.isin("FINAL", "F"), 2).when(label.isin("SF", "SEMIFINAL", "SEMI-FINAL"), 1).otherwise(0)
    last = lambda n: F.max_by("result", F.when((F.col("stage") == n) & F.col("result").isNotNull(), match_order_key(order)))
    reached = (clean.filter(F.col("tournament_no").isNotNull()).withColumn("stage", stage).groupBy(*keys, "tournament_no")
               .agg(F.max("stage").alias("stage"), last(2).alias("final"), last(1).alias("semifinal")))
    return reached.select(
        *keys, "tournament_no", F.when(F.col("stage") == 2, "Final").when(F.col("stage") == 1, "Semifinal").otherwise("Group").alias("round_reached"),
        F.when(F.col("stage") == 2, F.col("final")).when(F.col("stage") == 1, F.col("semifinal")).alias("result"))
