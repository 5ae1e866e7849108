"""Joint ratings against a direct solution of their equations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from matchlog.operators import joint_strength
from matchlog.operators.joint_strength import JointParams, joint_ratings


def direct(rows):
    """Newton's method on all ratings at once, written for small cases."""
    names = sorted({("team", r[0]) for r in rows} | {("opponent", r[1]) for r in rows}, key=str)
    above = np.zeros(len(names))
    for _ in range(100):
        rest, slope = -above / 200, np.eye(len(names)) / 200
        for team, opponent, venue, result, n in rows:
            i, j = names.index(("team", team)), names.index(("opponent", opponent))
            p = 1 / (1 + 10 ** ((above[j] - above[i] - {"H": 50, "A": -50}.get(venue, 0)) / 400))
            beyond, c = n * ((result == "W") - p), n * p * (1 - p) * np.log(10) / 400
            rest[i], rest[j] = rest[i] + beyond, rest[j] - beyond
            slope[np.ix_([i, j], [i, j])] += c * np.array([[1, -1], [-1, 1]])
        above = above + np.linalg.solve(slope, rest)
    return {name: 1500 + a for name, a in zip(names, above)}


@pytest.mark.parametrize("much", [1, 400])
def test_ratings_equal_the_direct_solution(spark, much):
    rng = random.Random(much)
    rows = [(t, rng.choice("abcdef"), rng.choice(["H", "A", None]), rng.choice("WWL" if t % 2 else "LLW"), rng.randint(1, much))
            for t in range(7) for _ in range(6)] + [(50, "only 50", "H", "W", 3 * much), (7, "7", None, "L", 1)]
    extra = [(1, None, "H", "W", 5), (1, "a", "H", None, 5), (99, "a", "H", None, 5)]
    data = spark.createDataFrame(rows + extra, "team_id bigint, opponent string, home_or_away string, result string, n bigint")
    found = joint_ratings(data, JointParams(tolerance=0.01)).collect()
    expected = direct(rows)
    assert len(found) == len(expected)
    for r in found:
        key = ("team", r["team_id"]) if r["is_team"] else ("opponent", r["opponent"])
        assert r["rating"] == pytest.approx(expected[key], abs=0.01)
        assert r["matches"] == sum(x[4] for x in rows if x[0 if r["is_team"] else 1] == key[1])


def test_no_matches_give_no_ratings(spark):
    assert joint_ratings(spark.createDataFrame([], "team_id bigint, opponent string, home_or_away string, result string, n bigint")).count() == 0


def test_steps_send_no_table_through_the_driver(spark, monkeypatch):
    plans = {}

    def noted(df, name, keep=joint_strength.keep):
        plans.setdefault(name, []).append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df, name)

    monkeypatch.setattr(joint_strength, "keep", noted)
    rows = [(1, "a", "H", "W", 3), (1, "b", "A", "L", 2), (2, "a", None, "L", 1)]
    assert joint_ratings(spark.createDataFrame(rows, "team_id bigint, opponent string, home_or_away string, result string, n bigint")).count() == 4
    steps = [p for name in ("joint-links", "joint-state", "joint-direction") for p in plans[name]]
    assert all("Join" in p and "Broadcast" not in p for p in steps)
