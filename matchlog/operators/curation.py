"""Repairs that span several lines of a log: dates, opponent names, repeated uploads, contradictions.

Each function takes raw match lines, one per distinct ``row_id``, and decides
over all of them. What a decision rests on is aggregated first, so that only
small rows are joined back, however many lines one team or opponent has.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlog.functions import iso_timestamp
from matchlog.functions.text import WHITESPACE_CHARS, strip
from matchlog.schema import REQUIRED_COLUMNS


def _day(text: Column, shape: str, year: int, month: int, day: int) -> Column:
    """The day that ``text`` of ``shape`` names, with its parts at these positions; null if there is none."""
    parts = [F.substring(text, year, 4), F.substring(text, month, 2), F.substring(text, day, 2)]
    return F.when(text.rlike(shape), F.concat_ws("-", *parts)).try_cast("timestamp_ntz")


def repair_dates(lines: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Dates read in each log's own format: ``row_id``, ``keys``, ``raw``, ``date`` and ``day_first``.

    ISO dates and YYYY/MM/DD read the same everywhere. NN/NN/YYYY is read day
    first where that makes more of the log's dates real days than month
    first, which also wins ties. ``day_first`` is null for a log without such
    dates. Anything else, and days that don't exist, become null.
    """
    keys = list(keys)
    text, either = strip(F.col("date")), r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
    read = lines.select(
        "row_id", *keys, F.col("date").alias("raw"),
        F.coalesce(iso_timestamp(F.col("date")), _day(text, r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", 1, 6, 9)).alias("_plain"),
        text.rlike(either).alias("_either"), _day(text, either, 7, 4, 1).alias("_day_first"), _day(text, either, 7, 1, 4).alias("_month_first"))
    orders = read.filter("_either").groupBy(*keys).agg((F.count("_day_first") > F.count("_month_first")).alias("day_first"))
    return read.join(orders, keys, "left").select(
        "row_id", *keys, "raw",
        F.coalesce("_plain", F.when(F.col("day_first"), F.col("_day_first")).otherwise(F.col("_month_first"))).alias("date"), "day_first")


@F.pandas_udf(T.StringType())
def _plain_spelling(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: " ".join(unicodedata.normalize("NFC", t.lower()).split()))


def merge_spellings(lines: DataFrame) -> DataFrame:
    """Every distinct non-null ``opponent`` text with its ``opponent_name`` and its number of ``matches``.

    Texts that differ only in case, white space or composed against
    decomposed characters are one opponent, named by the spelling with the
    most rows, then by the first in code-point order. Only distinct texts are
    normalised, in Arrow batches: Spark has no function for it.
    """
    texts = (lines.filter("opponent IS NOT NULL").groupBy("opponent").agg(F.count("*").alias("matches"))
             .withColumn("_spelling", _plain_spelling("opponent")))
    names = texts.groupBy("_spelling").agg(F.min(F.struct(-F.col("matches"), "opponent"))["opponent"].alias("opponent_name"))
    return texts.join(names, "_spelling").select("opponent", "opponent_name", "matches")


def repeated_uploads(lines: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Rows that repeat another row of their log: ``row_id``, ``keys`` and the ``kept_row_id``.

    Rows repeat each other if all required columns and ``notes`` are equal,
    null only equalling null. The one that landed first is kept, then the
    smallest ``row_id``. Contents are compared by their SHA-256, in binary form,
    so that wide text isn't shuffled.
    """
    keys = list(keys)
    content = F.unhex(F.sha2(F.to_json(F.struct(*REQUIRED_COLUMNS, "notes")), 256))
    rows = lines.select("row_id", *keys, "loaded_at", content.alias("_content")).distinct()
    kept = (rows.groupBy(*keys, "_content").agg(F.min(F.struct("loaded_at", "row_id"))["row_id"].alias("kept_row_id"), F.count("*").alias("_n"))
            .filter("_n > 1"))
    return rows.join(kept, [*keys, "_content"]).filter("row_id <> kept_row_id").select("row_id", *keys, "kept_row_id")


def contradictions(clean: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Cleaned matches whose values contradict each other: ``row_id``, ``keys`` and the failed ``check_name``.

    ``result_goals``: the winner scored less. ``score_goals``: the score text
    names other goals than the goal columns. ``player_goals``: the two
    players scored more than their team. A check with a null value passes.
    """
    space = f"[{WHITESPACE_CHARS}]*"
    score, shape = strip(F.col("score")), f"^([0-9]+){space}[-:]{space}([0-9]+)$"
    ours, theirs = F.col("goals_for"), F.col("goals_against")

    def differs(part: int, goals: Column) -> Column:
        # As text without leading zeros, since a score may exceed every number type.
        return F.regexp_replace(F.regexp_extract(score, shape, part), "^0+(?=[0-9])", "") != goals.cast("string")

    wide = "decimal(38,0)"
    failed = {
        "result_goals": ((F.col("result") == "W") & (ours < theirs)) | ((F.col("result") == "L") & (ours > theirs)),
        "score_goals": score.rlike(shape) & ours.isNotNull() & theirs.isNotNull() & (differs(1, ours) | differs(2, theirs)),
        "player_goals": F.col("player_1_goals").cast(wide) + F.col("player_2_goals").cast(wide) > ours.cast(wide),
    }
    names = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in failed.items()]))
    return clean.select("row_id", *keys, F.explode(names).alias("check_name"))
