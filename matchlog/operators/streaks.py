"""Winning and losing streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlog.operators.ordering import match_sequence, position_in_order
from matchlog.session import keep


def result_streaks(log: DataFrame) -> DataFrame:
    """Every run of wins or of losses in each team's log, with its length and dates.

    A match without a result ends a streak. Neighbours meet by an equality
    join on their number, and the n-th start belongs to the n-th end, so a
    long log is spread over many tasks. Dates rise in match order with undated
    matches last, so a streak's last date is that of its end or the log's last.
    """
    numbered = keep(match_sequence(log).select("team_id", "seq", "result", "date"), "numbered")
    logs = numbered.groupBy("team_id").agg(F.max("seq").alias("last_seq"), F.max("date").alias("log_end"))

    def borders(step: int, name: str) -> DataFrame:
        """The matches whose neighbour ``step`` places on has another result."""
        beside = numbered.select("team_id", (F.col("seq") - step).alias("seq"), F.col("result").alias("beside"))
        found = numbered.filter("result is not null").join(beside, ["team_id", "seq"], "left").filter("not result <=> beside").drop("beside")
        placed = position_in_order(found, ["team_id"], [F.col("seq").asc()], "streak")
        return placed.select("team_id", "streak", F.col("seq").alias(f"{name}_seq"), F.col("date").alias(f"{name}_date"), F.col("result").alias(f"{name}_result"))

    streaks = borders(-1, "start").join(borders(1, "end"), ["team_id", "streak"]).join(logs, "team_id")
    return streaks.select(
        "team_id", "start_seq", "end_seq", F.col("start_result").alias("result"), (F.col("end_seq") - F.col("start_seq") + 1).alias("length"),
        F.col("start_date").alias("first_date"),
        F.when(F.col("start_date").isNotNull(), F.coalesce("end_date", "log_end")).alias("last_date"),
        (F.col("end_seq") == F.col("last_seq")).alias("is_current"))
