"""Ratings of all teams and opponents on one scale, fitted to all logs together.

With R and O the ratings of a team and an opponent and h the home offset, a
match is won with probability p = 1 / (1 + 10 ** ((O - R - h) / 400)). A rating
stands as far above the base as ``pull`` times the wins its holder had beyond
the expected ones, which fixes all ratings at once.

The equations are solved by Newton steps, each of them by conjugate gradients.
Ratings stay in tables: a step joins the table of who met whom with the present
values and adds up per entity. What is left over in the equations bounds the
error: their slope is at least 1 / ``pull`` in every direction, so no rating is
further from the solution than ``pull`` times the length of the remainder.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlog.functions.elo import expected_score
from matchlog.session import keep

_SLOPE = math.log(10) / 400
_MOST_STEPS = 200


@dataclass(frozen=True)
class JointParams:
    """No rating is further than ``tolerance`` from the solution."""

    base: float = 1500.0
    home_adv: float = 50.0
    pull: float = 200.0
    tolerance: float = 0.1


def _meetings(matches: DataFrame, params: JointParams) -> DataFrame:
    """Matches and wins per team, opponent and home offset."""
    venue, won = F.col("home_or_away"), F.when(F.col("result") == "W", F.col("n")).otherwise(0)
    offset = F.when(venue == "H", params.home_adv).when(venue == "A", -params.home_adv).otherwise(0.0)
    return (matches.filter(F.col("result").isin("W", "L") & F.col("opponent").isNotNull() & F.col("team_id").isNotNull())
            .groupBy("team_id", "opponent", offset.alias("offset")).agg(F.sum("n").alias("n"), F.sum(won).alias("wins")))


def _entities(meetings: DataFrame) -> DataFrame:
    """Every team and every opponent with a number of its own and its matches."""
    teams = meetings.groupBy("team_id").agg(F.sum("n").alias("matches")).select(
        F.lit(True).alias("is_team"), "team_id", F.lit(None).cast("string").alias("opponent"), "matches")
    opponents = meetings.groupBy("opponent").agg(F.sum("n").alias("matches")).select(
        F.lit(False).alias("is_team"), F.lit(None).cast("bigint").alias("team_id"), "opponent", "matches")
    return teams.unionByName(opponents).withColumn("entity", F.monotonically_increasing_id())


def _joined(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """``rows`` with the ``values`` of their entity, always by a shuffle.

    Every step joins new values. Broadcasts would send each of them through
    the driver, which adds up to many times the table.
    """
    return rows.join(values.hint("shuffle_hash"), key)


class _Equations:
    """The equations at given ratings: what is left over of each, and how they change."""

    def __init__(self, edges: DataFrame, ratings: DataFrame, params: JointParams):
        team, other = (ratings.select(F.col("entity").alias(name), F.col("above").alias(f"{name}_above")) for name in ("team", "other"))
        p = expected_score(F.col("team_above") + F.col("offset"), F.col("other_above"))
        beyond, slope = F.col("wins") - F.col("n") * p, F.col("n") * p * (1 - p) * _SLOPE
        side = lambda a, b, sign: F.struct(F.col(a).alias("entity"), F.col(b).alias("met"), (sign * beyond).alias("beyond"), slope.alias("slope"))
        both = _joined(_joined(edges, team, "team"), other, "other").select(F.inline(F.array(side("team", "other", 1), side("other", "team", -1))))
        self.links = keep(both, "joint-links")
        sums = self.links.groupBy("entity").agg(F.sum("beyond").alias("beyond"), F.sum("slope").alias("slope"))
        self.state = keep(_joined(ratings, sums, "entity").select(
            "entity", "above", (F.col("beyond") - F.col("above") / params.pull).alias("rest"), (F.col("slope") + 1 / params.pull).alias("diagonal")), "joint-state")
        self.rest = math.sqrt(self.state.agg(F.sum(F.col("rest") * F.col("rest"))).first()[0] or 0.0)

    def newton_step(self, enough: float) -> DataFrame:
        """``entity`` and the ``step`` that solves the equations linearised here, up to a remainder of ``enough``.

        Conjugate gradients in the form that needs one round of sums per step.
        """
        zero = F.lit(0.0)
        now = self.state.select("entity", "diagonal", "rest", (F.col("rest") / F.col("diagonal")).alias("u"), zero.alias("p"), zero.alias("s"), zero.alias("step"))
        last, rate = None, None
        for _ in range(_MOST_STEPS):
            pulled = _joined(self.links, now.select(F.col("entity").alias("met"), "u"), "met").groupBy("entity").agg(F.sum(F.col("slope") * F.col("u")).alias("pulled"))
            now = keep(_joined(now, pulled, "entity").withColumn("w", F.col("diagonal") * F.col("u") - F.col("pulled")).drop("pulled"), "joint-direction")
            dot = lambda a, b: F.sum(F.col(a) * F.col(b))
            left, fall, bend = now.agg(dot("rest", "rest"), dot("rest", "u"), dot("w", "u")).first()
            if math.sqrt(left) <= enough:
                break
            turn = fall / last if last else 0.0
            rate = fall / (bend - turn * fall / rate) if last else fall / bend
            last = fall
            now = now.withColumns({"p": F.col("u") + turn * F.col("p"), "s": F.col("w") + turn * F.col("s")}).withColumns({
                "step": F.col("step") + rate * F.col("p"), "rest": F.col("rest") - rate * F.col("s")}).withColumn("u", F.col("rest") / F.col("diagonal")).drop("w")
        return now.select("entity", "step")


def joint_ratings(matches: DataFrame, params: JointParams = JointParams()) -> DataFrame:
    """The joint rating of every team and opponent in ``matches``.

    ``matches`` has ``team_id``, ``opponent``, ``home_or_away``, ``result`` and
    ``n`` (how many such matches there were); rows without a win or loss or
    without an opponent are left out. Returns ``is_team``, ``team_id``,
    ``opponent``, ``matches`` and ``rating``.
    """
    meetings = keep(_meetings(matches, params), "joint-meetings")
    entities = keep(_entities(meetings), "joint-entities")
    number = lambda key, name: entities.filter(F.col(key).isNotNull()).select(key, F.col("entity").alias(name))
    edges = keep(meetings.join(number("team_id", "team"), "team_id").join(number("opponent", "other"), "opponent")
                 .select("team", "other", "offset", "n", "wins"), "joint-edges")
    enough = params.tolerance / params.pull
    now = _Equations(edges, entities.select("entity", F.lit(0.0).alias("above")), params)
    while now.rest > enough:
        step, share = now.newton_step(max(0.01 * now.rest, 0.2 * enough)), 1.0
        while True:
            moved = _joined(now.state, step, "entity").select("entity", (F.col("above") + share * F.col("step")).alias("above"))
            after = _Equations(edges, moved, params)
            if after.rest <= (1 - 0.1 * share) * now.rest:
                break
            share /= 2
            if share < 1e-6:
                raise ArithmeticError("the ratings can't be computed to the tolerance asked for")
        now = after
    return entities.join(now.state, "entity").select("is_team", "team_id", "opponent", "matches", (F.col("above") + params.base).alias("rating"))
