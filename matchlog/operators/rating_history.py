"""Ratings as they stood on past days, when later lines hadn't arrived yet."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlog.operators.ordering import match_order
from matchlog.operators.ratings import RatingParams

_DAY = 86_400_000_000
_UNDATED = np.iinfo(np.int64).min


class _Days:
    """The ratings of one log on each of ``count`` days in a row, while its matches pass in match order.

    A match counts from the day on which it landed, so it moves the ratings of
    that day and all later ones at once.
    """

    def __init__(self, count: int, params: RatingParams):
        self.params, self.slope = params, math.log(10) / 400
        self.own, self.opponents = np.full(count, params.base), {}
        self.matches, self.latest = np.zeros(count, np.int64), np.full(count, _UNDATED)
        self.landed: set[int] = set()
        self._room = np.empty(count)

    def add(self, day: int, date: int | None, opponent: str | None, offset: int, outcome: float | None) -> None:
        """Take a match that landed on ``day``; one from before the first day has a negative number."""
        if day >= 0:
            self.landed.add(day)
        start = max(day, 0)
        self.matches[start] += 1
        if date is not None and date > self.latest[start]:
            self.latest[start] = date
        if outcome is None:
            return
        if opponent not in self.opponents:
            self.opponents[opponent] = np.full(len(self.own), self.params.base)
        own, other, step = self.own[start:], self.opponents[opponent][start:], self._room[start:]
        np.subtract(other, own, out=step)
        step -= offset * self.params.home_adv
        step *= self.slope
        np.exp(step, out=step)
        step += 1.0
        np.divide(-self.params.k, step, out=step)
        step += self.params.k * outcome
        own += step
        other -= step

    def rows(self, team: int | None, first_day: int) -> pa.RecordBatch:
        """A row per day on which matches landed."""
        days = np.array(sorted(self.landed), np.int64)
        latest = np.maximum.accumulate(self.latest)[days]
        return pa.RecordBatch.from_arrays([
            pa.array([team] * len(days), pa.int64()), pa.array(days + first_day, pa.int32()).cast(pa.date32()), pa.array(np.cumsum(self.matches)[days]),
            pa.array(latest, pa.int64(), mask=latest == _UNDATED).cast(pa.timestamp("us")), pa.array(self.own[days])],
            ["team_id", "known_on", "matches", "last_date", "rating"])


def ratings_as_known(clean: DataFrame, params: RatingParams = RatingParams(), span: int = 256) -> DataFrame:
    """Per team and day on which lines landed, the team's rating over all lines landed by then.

    ``clean`` has the columns of the rating walk and ``loaded_at``; copies of
    a row count once. Returns ``known_on`` and ``known_until`` (UTC days, the
    latter null on the last row), ``matches`` known, their latest ``last_date``
    and ``rating``.

    A log is walked once for every ``span`` days, in tasks of their own, and
    each walk keeps the ratings of all its days side by side. However late
    lines land, the work grows with the rows. A task holds ``span`` numbers
    per opponent, never the log.
    """
    if params.mov != "none":
        raise ValueError("ratings as known are computed without margin scaling")
    rows = clean.select(
        "team_id", "row_id", "date", "tournament_no", "game_no", "opponent", F.floor(F.unix_micros("loaded_at") / _DAY).cast("int").alias("day"),
        F.when(F.col("home_or_away") == "H", 1).when(F.col("home_or_away") == "A", -1).otherwise(0).alias("offset"),
        F.when(F.col("result") == "W", 1.0).when(F.col("result") == "L", 0.0).alias("outcome"))
    number = lambda day: F.floor(F.col(day) / span).cast("int")
    spans = rows.select(F.col("team_id").alias("_team"), number("day").alias("span")).distinct()
    walks = spans.groupBy("_team").agg(F.collect_set("span").alias("_spans"))
    spread = (rows.join(walks, F.col("team_id").eqNullSafe(F.col("_team")))
              .withColumn("span", F.explode(F.filter("_spans", lambda s: s >= number("day")))).drop("_team", "_spans"))

    def walk_logs(batches):
        log, days, last_id = None, None, None
        for batch in batches:
            column = lambda name: batch.column(name).to_pylist()
            dates = batch.column("date").cast(pa.int64()).to_pylist()
            for team, part, row_id, day, date, *match in zip(column("team_id"), column("span"), column("row_id"), column("day"), dates,
                                                             column("opponent"), column("offset"), column("outcome")):
                if (team, part) != log:
                    if days is not None:
                        yield days.rows(log[0], log[1] * span)
                    log, days = (team, part), _Days(span, params)
                elif row_id == last_id:
                    continue
                last_id = row_id
                days.add(day - part * span, date, *match)
        if days is not None:
            yield days.rows(log[0], log[1] * span)

    known = (spread.repartition("team_id", "span").sortWithinPartitions("team_id", "span", *match_order())
             .mapInArrow(walk_logs, "team_id bigint, known_on date, matches bigint, last_date timestamp_ntz, rating double"))
    following = F.lead("known_on").over(Window.partitionBy("team_id").orderBy("known_on"))
    return known.select("team_id", "known_on", following.alias("known_until"), "matches", "last_date", "rating")
