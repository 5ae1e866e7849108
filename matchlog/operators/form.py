"""Recent form, upsets and scouting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlog.functions import format_day, rnd

# Fixed-point scale of the 3-place probabilities, used to sum them exactly.
_THOUSANDTHS = 1000.0


def won(result: str = "result") -> Column:
    """1.0 for a win, else 0.0 (rows without a result count as not won)."""
    return F.when(F.col(result) == "W", 1.0).otherwise(0.0)


def exact_probability_sum(p: Column) -> Column:
    """Sum of 3-place probabilities in integer thousandths.

    Summing doubles gives results that depend on row order; summing the
    thousandths as integers makes the total independent of partitioning.
    """
    return F.sum(F.rint(p * F.lit(_THOUSANDTHS)).cast("bigint")) / F.lit(_THOUSANDTHS)


def upset_columns(p: Column, result: str = "result") -> dict[str, Column]:
    """delta, favored_loss and underdog_win for probability ``p``."""
    res = F.col(result)
    return {
        "delta": won(result) - p,
        "favored_loss": F.coalesce((res == "L") & (p > 0.5), F.lit(False)),
        "underdog_win": F.coalesce((res == "W") & (p < 0.5), F.lit(False)),
    }


def shown_probability(p: Column) -> Column:
    """A displayable probability: null and NaN read as 0, then clipped to [0, 1]."""
    filled = F.when(p.isNull() | F.isnan(p), F.lit(0.0)).otherwise(p)
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), filled))


def whole_percent(p: Column) -> Column:
    """100 * p rounded half-even to an integer."""
    return F.rint(p * 100.0).cast("int")


def upset_flags(rated: DataFrame) -> DataFrame:
    """Per rated match: surprise size and the two upset flags."""
    cols = upset_columns(F.col("p_win_pre"))
    return rated.select("row_id", "team_id", cols["delta"].alias("delta"),
                        cols["favored_loss"].alias("favored_loss"), cols["underdog_win"].alias("underdog_win"))


def upset_matches(rated: DataFrame) -> DataFrame:
    """Every upset over the whole history, with its surprise."""
    p = F.col("p_win_pre")
    res = F.col("result")
    kind = F.when((res == "L") & (p > 0.5), F.lit("favored_loss")).when((res == "W") & (p < 0.5), F.lit("underdog_win"))
    return (
        rated.withColumn("upset", kind)
        .filter(F.col("upset").isNotNull())
        .select("row_id", "team_id", "seq", "opponent", "result", "p_win_pre", "upset",
                F.abs(won() - p).alias("surprise"))
    )


def latest_by_seq(rated: DataFrame, n: int, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """The ``n`` highest-seq rows of every log with ``recency`` (1 = latest).

    The window gets a map-side group limit, so at most ``n`` rows per log
    and mapper are shuffled.
    """
    if n < 0:
        raise ValueError(f"the number of recent matches must not be negative, got {n}")
    w = Window.partitionBy(*keys).orderBy(F.col("seq").desc())
    return rated.withColumn("recency", F.row_number().over(w)).filter(F.col("recency") <= n)


RECENT_COLUMNS = (
    "recency", "date_str", "opponent", "home_or_away", "result", "p_win_pre", "p_win_pct",
    "delta", "favored_loss", "underdog_win", "map", "score", "ot", "goals_for", "goals_against",
)


def recent_matches(recent: DataFrame, rated: bool = True, keys: Sequence[str] = ("team_id",),
                   ids: Sequence[str] = ("row_id",)) -> DataFrame:
    """The recent-matches card: date text, probability shown and upset flags.

    With ``rated`` false the probability columns are null, the flags false,
    and nothing is filled in. ``ids`` name the columns identifying a match.
    """
    if rated:
        p = F.col("p_win_pre")
        flags = upset_columns(p)
        shown = shown_probability(p)
        extra = {
            "p_win_pre": shown, "p_win_pct": whole_percent(shown), "delta": flags["delta"],
            "favored_loss": flags["favored_loss"], "underdog_win": flags["underdog_win"],
        }
        out = recent.withColumns({"delta": extra["delta"], "favored_loss": extra["favored_loss"],
                                  "underdog_win": extra["underdog_win"]})
        out = out.withColumns({"p_win_pre": extra["p_win_pre"], "p_win_pct": extra["p_win_pct"]})
    else:
        out = recent.withColumns({
            "p_win_pre": F.lit(None).cast("double"), "p_win_pct": F.lit(None).cast("int"),
            "delta": F.lit(None).cast("double"), "favored_loss": F.lit(False), "underdog_win": F.lit(False),
        })
    return out.withColumn("date_str", format_day(F.col("date"))).select(*keys, *ids, *RECENT_COLUMNS)


def recent_form(recent_card: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Per log, the form line over the recent-matches card."""
    agg = recent_card.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("result") == "W").alias("wins"),
        exact_probability_sum(F.col("p_win_pre")).alias("exp_wins"),
    )
    return agg.select(
        *keys, "n", "wins", (F.col("n") - F.col("wins")).alias("losses"),
        (F.col("exp_wins") / F.col("n")).alias("avg_p"), "exp_wins",
        (F.col("wins") - F.col("exp_wins")).alias("over_under"),
    )


def rolling_form(rated: DataFrame, size: int = 10, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """For every match, form over the ``size`` latest matches up to and including it."""
    w = Window.partitionBy(*keys).orderBy("seq").rowsBetween(-(size - 1), Window.currentRow)
    p_thousandths = F.rint(F.col("p_win_pre") * F.lit(_THOUSANDTHS)).cast("bigint")
    out = rated.select(
        "row_id", *keys, "seq",
        F.count(F.lit(1)).over(w).alias("n_window"),
        F.sum(F.when(F.col("result") == "W", 1).otherwise(0)).over(w).cast("bigint").alias("wins_window"),
        (F.sum(p_thousandths).over(w) / F.lit(_THOUSANDTHS)).alias("exp_wins_window"),
    )
    return out.withColumn("over_under", F.col("wins_window") - F.col("exp_wins_window"))


def scouting(window_rows: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Per log and opponent within the recent window: meetings, wins, rate, last result and date.

    ``window_rows`` carry ``recency`` (1 = latest). The latest result is that
    of the most recent row with a result.
    """
    agg = window_rows.groupBy(*keys, "opponent").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("result") == "W").alias("wins"),
        F.min_by("result", F.when(F.col("result").isNotNull(), F.col("recency"))).alias("last_result"),
        F.max("date").alias("last_date"),
    )
    return agg.select(*keys, "opponent", "n", "wins", rnd(F.col("wins") / F.col("n"), 3).alias("win_pct"),
                      "last_result", "last_date")


def rank_scouting(scout: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Scouting order: most meetings, then best win rate, then opponent (null last)."""
    w = Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col("win_pct").desc(), F.col("opponent").asc_nulls_last())
    return scout.select(*keys, "opponent", "n", "wins", "win_pct", F.row_number().over(w).alias("rank"))


def head_to_head(rated: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Per log and non-null opponent, in one aggregate over the rated log.

    Meetings, record and win rate, the opponent's final rating, the latest
    meeting's date and the latest non-null result.
    """
    agg = rated.filter(F.col("opponent").isNotNull()).groupBy(*keys, "opponent").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count(F.col("result")).alias("games"),
        F.count_if(F.col("result") == "W").alias("wins"),
        F.count_if(F.col("result") == "L").alias("losses"),
        F.max_by("opp_elo_post", "seq").alias("opponent_rating"),
        F.max("date").alias("last_date"),
        F.max_by("result", F.when(F.col("result").isNotNull(), F.col("seq"))).alias("last_result"),
    )
    return agg.select(
        *keys, "opponent", "meetings", "games", "wins", "losses",
        rnd(F.coalesce(F.try_divide(F.col("wins").cast("double"), F.col("games").cast("double")), F.lit(0.0)), 3).alias("win_pct"),
        "opponent_rating", "last_date", "last_result",
    )


def expectation_by(rated: DataFrame, dims: Sequence[str], keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Per log and ``dims`` group: games, wins, expected wins and over/under."""
    agg = rated.groupBy(*keys, *dims).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("result") == "W").alias("wins"),
        exact_probability_sum(F.col("p_win_pre")).alias("exp_wins"),
    )
    return agg.withColumn("over_under", F.col("wins") - F.col("exp_wins"))
