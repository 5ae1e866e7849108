"""Display formatting: the report's sections as one long table of strings.

Every section becomes rows of (log keys, section, rank, label, value) with
percentages and rounded figures already formatted, so a page or a
dashboard only lays them out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlog.functions import rnd

REPORT_COLUMNS = ("section", "rank", "label", "value")


def fixed(x: Column, places: int) -> Column:
    """``x`` rounded half-even to ``places`` and printed with exactly that many decimals; null stays null."""
    return F.when(x.isNotNull(), F.format_string(f"%.{places}f", rnd(x, places)))


def pct(x: Column, places: int = 1) -> Column:
    """A fraction shown as a percentage, e.g. 0.7917 -> '79.2%'."""
    return F.concat(fixed(x * 100.0, places), F.lit("%"))


def _rows(df: DataFrame, keys: Sequence[str], section: str, rank: Column, label: Column, value: Column) -> DataFrame:
    return df.select(*keys, F.lit(section).alias("section"), rank.cast("int").alias("rank"),
                     label.cast("string").alias("label"), value.cast("string").alias("value"))


def kpi_section(kpis: DataFrame, current: DataFrame | None, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Headline cards: games, record, win rate, goals, shares and current rating."""
    keys = list(keys)
    base = kpis if current is None else kpis.join(current, keys, "left")
    cards = [
        ("Games", F.col("games").cast("string")),
        ("Record", F.concat_ws("-", F.col("wins").cast("string"), F.col("losses").cast("string"))),
        ("Win rate", pct(F.col("win_pct"))),
        ("Goal difference", F.when(F.col("goal_diff").isNotNull(), F.format_string("%+d", F.col("goal_diff")))),
        ("Goals per game", fixed(F.col("goals_per_game"), 2)),
        ("Player 1 share", F.concat(fixed(F.col("player_1_goal_share_percentage"), 2), F.lit("%"))),
        ("Player 2 share", F.concat(fixed(F.col("player_2_goal_share_percentage"), 2), F.lit("%"))),
    ]
    if current is not None:
        cards.append(("Current rating", F.when(F.col("current_rating").isNotNull(), fixed(F.col("current_rating"), 0))))
    entries = F.array(*[F.struct(F.lit(i + 1).alias("rank"), F.lit(label).alias("label"), value.alias("value"))
                        for i, (label, value) in enumerate(cards)])
    return base.select(*keys, F.lit("kpis").alias("section"), F.inline(entries)).select(*keys, *REPORT_COLUMNS)


def breakdown_section(ranked: DataFrame, breakdowns: dict[str, DataFrame], keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Ranked breakdown rows: 'W-L · rate' per opponent, map, tournament, phase and venue."""
    keys = list(keys)
    parts = []
    for dimension, (df, key_col) in breakdowns.items():
        keyed = df.select(*keys, F.col(key_col).cast("string").alias("key"), "wins", "losses")
        joined = ranked.filter(F.col("dimension") == dimension).join(keyed, [*keys, "key"])
        value = F.concat(F.col("wins").cast("string"), F.lit("-"), F.col("losses").cast("string"), F.lit(" · "),
                         pct(F.col("win_pct")))
        parts.append(_rows(joined, keys, dimension, F.col("rank"), F.col("key"), value))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def form_section(form: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """The form line: record over the recent window, mean probability, expected wins, over/under."""
    # concat_ws leaves out what is null: without ratings only the record remains.
    value = F.concat_ws(
        " · ", F.concat_ws("-", F.col("wins").cast("string"), F.col("losses").cast("string")),
        F.concat(F.lit("mean p "), pct(F.col("avg_p"))), F.concat(F.lit("expected "), fixed(F.col("exp_wins"), 2)),
        F.when(F.col("over_under").isNotNull(), F.format_string("%+.2f", rnd(F.col("over_under"), 2))),
    )
    return _rows(form, keys, "form", F.lit(1), F.lit("Recent form"), value)


def ratings_section(ranked: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Final ratings, best first, to whole points; the focal team is labelled 'team'."""
    label = F.when(F.col("is_focal"), F.lit("team")).otherwise(F.coalesce(F.col("entity"), F.lit("(unknown)")))
    return _rows(ranked, keys, "ratings", F.col("rank"), label, fixed(F.col("rating"), 0))


def recent_section(card: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Recent matches, latest first: date and opponent, result, probability and upset class."""
    label = F.concat_ws(" vs ", F.coalesce(F.col("date_str"), F.lit("undated")), F.coalesce(F.col("opponent"), F.lit("(unknown)")))
    upset = F.when(F.col("underdog_win"), F.lit(" · up-win")).when(F.col("favored_loss"), F.lit(" · up-loss")).otherwise(F.lit(""))
    prob = F.when(F.col("p_win_pct").isNotNull(), F.concat(F.lit(" · p "), F.col("p_win_pct").cast("string"), F.lit("%"))) \
        .otherwise(F.lit(""))
    value = F.concat(F.coalesce(F.col("result"), F.lit("-")), prob, upset)
    return _rows(card, keys, "recent", F.col("recency"), label, value)


def calibration_section(bins: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Non-empty reliability bins: count, mean probability, win rate and gap in points."""
    label = F.concat(F.lit("("), fixed(F.col("lo"), 2), F.lit(", "), fixed(F.col("hi"), 2), F.lit("]"))
    value = F.concat(
        F.lit("n "), F.col("n").cast("string"), F.lit(" · mean "), pct(F.col("mean_p")),
        F.lit(" · rate "), pct(F.col("emp_rate")), F.lit(" · gap "), fixed(F.col("gap") * 100.0, 1),
    )
    return _rows(bins.filter(F.col("n") > 0), keys, "calibration", F.col("bin_idx") + 1, label, value)


def scouting_section(ranked: DataFrame, scout: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Scouting rows in display order: meetings, wins, win rate, latest result and date."""
    keys = list(keys)
    joined = ranked.join(scout.select(*keys, "opponent", "last_result", "last_date"),
                         [ranked[k].eqNullSafe(scout[k]) for k in keys] + [ranked["opponent"].eqNullSafe(scout["opponent"])])
    joined = joined.select(*[ranked[k] for k in keys], ranked["opponent"], "n", "wins", "win_pct", "rank", "last_result", "last_date")
    value = F.concat(
        F.col("n").cast("string"), F.lit(" met · "), F.col("wins").cast("string"), F.lit(" W · "),
        pct(F.col("win_pct"), 0), F.lit(" · last "), F.coalesce(F.col("last_result"), F.lit("-")),
        F.lit(" "), F.coalesce(F.date_format("last_date", "yyyy-MM-dd"), F.lit("undated")),
    )
    return _rows(joined, keys, "scouting", F.col("rank"), F.coalesce(F.col("opponent"), F.lit("(unknown)")), value)
