"""The per-team summary bundle and the display-ready report built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlog.operators import calibration as cal
from matchlog.operators import form
from matchlog.operators import performance as perf
from matchlog.operators import ratings as elo
from matchlog.operators import report
from matchlog.plans.common import rated_lines
from matchlog.session import materialize

SUMMARY_INPUTS = ["map", "score", "ot", "goals_for", "goals_against", "player_1_goals", "player_2_goals", "phase"]


def build_summary(
    rated: DataFrame, *, per_tournament: bool = True, split_phase: bool = True, bins: int = 10,
    scout_recent: int = 10, recent: int = 10, with_ratings: bool = True, keys: Sequence[str] = ("team_id",),
    ids: Sequence[str] = ("row_id",),
) -> dict[str, DataFrame]:
    """Named lazy DataFrames for every part of a team's summary.

    ``rated`` is a match log with ``seq`` (and rating columns when
    ``with_ratings``). Parts: overall, opponents, maps, tournaments,
    phases, home_away, ranks, recent, form, ratings, current, calibration,
    bins, scouting. Optional parts are absent when switched off.
    """
    keys = list(keys)
    parts: dict[str, DataFrame] = {
        "overall": perf.overall_kpis(rated, keys),
        "opponents": perf.by_opponent(rated, keys),
        "maps": perf.by_map(rated, keys),
        "home_away": perf.by_venue(rated, keys),
    }
    if per_tournament:
        parts["tournaments"] = perf.by_tournament(rated, keys)
    if split_phase:
        parts["phases"] = perf.by_phase(rated, keys)
    off = [name for name, shown in (("tournament", per_tournament), ("phase", split_phase)) if not shown]
    parts["ranks"] = perf.rank_breakdowns(perf.display_breakdowns(rated, keys).filter(~F.col("dimension").isin(off)), keys)
    recent_rows = form.latest_by_seq(rated, recent, keys).withColumn("recency", F.col("recency").cast("int"))
    parts["recent"] = form.recent_matches(recent_rows, rated=with_ratings, keys=keys, ids=ids)
    parts["form"] = form.recent_form(parts["recent"], keys)
    scout = form.scouting(form.latest_by_seq(rated, scout_recent, keys), keys)
    parts["scouting"] = scout
    parts["scouting_ranked"] = form.rank_scouting(scout, keys)
    if with_ratings:
        finals = elo.final_ratings(rated, keys)
        parts["ratings"] = elo.rank_ratings(finals, keys)
        parts["current"] = elo.current_rating(rated, keys)
        pairs = cal.forecast_pairs(rated, keep=[*keys])
        parts["bins"] = cal.reliability_table(pairs, bins, keys)
        parts["calibration"] = cal.calibration_summary(pairs, rated, bins, keys)
    return parts


def nest_summary(parts: dict[str, DataFrame], keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """One row per team: the overall KPIs as a struct and every other part as an array of structs.

    Each part is already aggregated per team, so the arrays hold summary
    rows (opponents, maps, bins ...), never raw matches.
    """
    keys = list(keys)
    value_cols = [c for c in parts["overall"].columns if c not in keys]
    out = parts["overall"].select(*keys, F.struct(*value_cols).alias("overall"))
    for name, df in parts.items():
        if name == "overall":
            continue
        cols = [c for c in df.columns if c not in keys]
        nested = df.groupBy(*keys).agg(F.collect_list(F.struct(*cols)).alias(name))
        out = out.join(nested, keys, "left")
    return out


def report_rows(parts: dict[str, DataFrame], keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """The report's sections as one long display table."""
    keys = list(keys)
    breakdowns = {"opponent": (parts["opponents"], "opponent"), "map": (parts["maps"], "map"),
                  "venue": (parts["home_away"], "venue")}
    if "tournaments" in parts:
        breakdowns["tournament"] = (parts["tournaments"], "tournament_no")
    if "phases" in parts:
        breakdowns["phase"] = (parts["phases"], "phase")
    sections = [
        report.kpi_section(parts["overall"], parts.get("current"), keys),
        report.breakdown_section(parts["ranks"], breakdowns, keys),
        report.form_section(parts["form"], keys),
        report.recent_section(parts["recent"], keys),
        report.scouting_section(parts["scouting_ranked"], parts["scouting"], keys),
    ]
    if "ratings" in parts:
        sections.append(report.ratings_section(parts["ratings"], keys))
        sections.append(report.calibration_section(parts["bins"], keys))
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def _rated(spark, tables_dir):
    return materialize(rated_lines(spark, tables_dir, extra=SUMMARY_INPUTS))


def match_summary_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team, every summary part nested in one row."""
    return nest_summary(build_summary(_rated(spark, tables_dir)))


def report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team, the display-ready report sections as one long table."""
    return report_rows(build_summary(_rated(spark, tables_dir)))
