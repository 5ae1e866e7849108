"""Cleaning: typed match log with result, goal difference and phase.

Cleaning is duck-typed: it converts whichever known columns are present and
passes every other column through, so it serves full tables and narrow
projections alike. It is one projection, fused into the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlog.functions import iso_timestamp, lenient_int, overtime_flag, phase_label, result_label, venue_code
from matchlog.functions.text import strip
from matchlog.schema import NUMERIC_COLUMNS


def clean_column(name: str, col: Column) -> Column:
    """The cleaned value of raw match column ``name``."""
    if name in NUMERIC_COLUMNS:
        return lenient_int(col)
    if name == "ot":
        return overtime_flag(col)
    if name == "date":
        return iso_timestamp(col)
    if name == "home_or_away":
        return venue_code(col)
    raise ValueError(f"column {name!r} has no cleaning rule")


CLEANED_IN_PLACE = NUMERIC_COLUMNS + ("ot", "date", "home_or_away")


def normalize(df: DataFrame) -> DataFrame:
    """Clean the known columns of a raw match log and derive the rest.

    Converts the numeric columns, ``ot``, ``date`` and ``home_or_away`` in
    place; adds ``result`` (from ``win_or_loss``), ``goal_diff`` (when both
    goal columns are present; null if out of range) and ``phase`` (from ``round``, or 'Group' for
    every row when there is no round column). Rows are never dropped.
    """
    present = set(df.columns)
    converted = {c: clean_column(c, F.col(c)) for c in CLEANED_IN_PLACE if c in present}
    if "win_or_loss" in present:
        converted["result"] = result_label(F.col("win_or_loss"))
    converted["phase"] = phase_label(F.col("round")) if "round" in present else F.lit("Group")
    out = df.withColumns(converted)
    if {"goals_for", "goals_against"} <= present:
        out = out.withColumn("goal_diff", F.try_subtract("goals_for", "goals_against"))
    return out


def present_text(col: Column) -> Column:
    """True when a raw value is non-null and not blank after stripping."""
    return col.isNotNull() & (strip(col) != F.lit(""))


# Columns inspected by the coercion report, with the cleaned column that
# holds each one's converted value.
COERCED_COLUMNS = (
    ("date", "date"), ("tournament_no", "tournament_no"), ("game_no", "game_no"),
    ("goals_for", "goals_for"), ("goals_against", "goals_against"),
    ("player_1_goals", "player_1_goals"), ("player_2_goals", "player_2_goals"),
    ("shots_for", "shots_for"), ("shots_against", "shots_against"),
    ("ot", "ot"), ("home_or_away", "home_or_away"), ("win_or_loss", "result"),
)


def coercion_report(raw: DataFrame, keys=("team_id",)) -> DataFrame:
    """Per log and checked column: rows, present raw values, values lost to null.

    A single aggregate pass computes all twelve columns' counts; the result is
    then unpivoted to one row per log and column, zeros included.
    """
    keys = list(keys)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for raw_name, clean_name in COERCED_COLUMNS:
        raw_col = F.col(raw_name)
        cleaned = clean_column(raw_name, raw_col) if raw_name != "win_or_loss" else result_label(raw_col)
        present = present_text(raw_col)
        aggs.append(F.count_if(present).alias(f"present__{raw_name}"))
        aggs.append(F.count_if(present & cleaned.isNull()).alias(f"lost__{raw_name}"))
    wide = raw.groupBy(*keys).agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(raw_name).alias("column_name"),
                 F.col(f"present__{raw_name}").alias("present"),
                 F.col(f"lost__{raw_name}").alias("lost"))
        for raw_name, _ in COERCED_COLUMNS
    ])
    return (
        wide.select(*keys, "rows", F.inline(entries))
        .select(*keys, "column_name", "rows", "present", "lost")
    )
