"""Chances of a record, score intervals and corrected probabilities against direct computations."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from matchlog.operators.intervals import bootstrap_scores
from matchlog.operators.luck import chance_of_record
from matchlog.operators.recalibration import correct, learn_corrections


def test_chance_of_a_record_equals_all_outcomes(spark):
    rng = np.random.default_rng(0)
    rows = [(t, 1 + t % 3, float(rng.choice([0.0, 0.001, 0.25, 0.5, 0.777, 1.0])), str(rng.choice(["W", "L", ""])) or None) for t in range(6) for _ in range(2 * t + 1)]
    rows += [(9, 1, 0.5, "W"), (9, 1, 0.2, "L")]
    data = spark.createDataFrame(rows, "team_id bigint, tournament_no bigint, p_win_pre double, result string")
    for r in chance_of_record(data, ["tournament_no"]).collect():
        games = [(p, result == "W") for team, _, p, result in rows if team == r["team_id"]]
        wins = sum(w for _, w in games)
        chance = sum(np.prod([p if won else 1 - p for (p, _), won in zip(games, outcome)]) for outcome in product([0, 1], repeat=len(games)) if sum(outcome) >= wins)
        assert (r["games"], r["wins"]) == (len(games), wins) and r["p_at_least"] == pytest.approx(chance, rel=1e-12)
        assert r["team_id"] != 9 or r["p_at_least"] == pytest.approx(0.6)


def test_small_chances_stay_exact(spark):
    data = spark.range(400).selectExpr("1L team_id", "1L tournament_no", "0.001D p_win_pre", "'W' result")
    assert chance_of_record(data, ["tournament_no"]).first()["p_at_least"] == 0.0
    data = data.limit(100)
    assert chance_of_record(data, ["tournament_no"]).first()["p_at_least"] == pytest.approx(1e-300, rel=1e-9)


@pytest.mark.parametrize("n", [3, 500])
def test_interval_ends_lie_near_their_share_of_all_draws(spark, n):
    rng = np.random.default_rng(n)
    errors = np.round(rng.random((n, 3)) ** 4, 3)
    data = spark.createDataFrame([(i, e.tolist()) for i, e in enumerate(errors)], "row_id bigint, errors array<double>")
    found = {r["model"]: r for r in bootstrap_scores(data, ["a", "b"], bucket_rows=100).collect()}
    means = np.stack([errors[rng.integers(0, n, n)].mean(axis=0) for _ in range(20_000)])
    for i, name in enumerate(["a", "b", "elo"]):
        r = found[name]
        assert r["n"] == n and r["brier"] == pytest.approx(errors[:, i].mean()) and r["diff"] == pytest.approx((errors[:, i] - errors[:, 2]).mean())
        for values, low, high in ((means[:, i], r["brier_low"], r["brier_high"]), (means[:, i] - means[:, 2], r["diff_low"], r["diff_high"])):
            assert (values < low - 1e-12).mean() <= 0.04 and (values <= low + 1e-12).mean() >= 0.01
            assert (values < high - 1e-12).mean() <= 0.99 and (values <= high + 1e-12).mean() >= 0.96


def test_intervals_without_matches_are_null(spark):
    rows = bootstrap_scores(spark.createDataFrame([], "row_id bigint, errors array<double>"), ["a"]).collect()
    assert [tuple(r) for r in rows] == [("a", 0, *[None] * 6), ("elo", 0, *[None] * 6)]


def pooled(points: dict[float, list[float]]) -> tuple[list[float], list[float]]:
    """The closest never falling values, by the largest of the least means over all spans of neighbours."""
    xs = sorted(points)
    mean = lambda a, b: np.mean([y for x in xs[a:b + 1] for y in points[x]])
    return xs, [max(min(mean(a, b) for b in range(i, len(xs))) for a in range(i + 1)) for i in range(len(xs))]


def test_corrections_equal_the_closest_rising_values(spark):
    rng, points, rows = np.random.default_rng(3), {}, []
    for model in ("one", "two"):
        for _ in range(60):
            p = float(rng.integers(0, 25)) / 25
            won = float(rng.random() < p * 0.6 + 0.2)
            points.setdefault(model, {}).setdefault(p, []).append(won)
            rows.append((model, p, won))
    corrections = learn_corrections(spark.createDataFrame(rows, "model string, p_win double, won double").repartition(5))
    later = [(i, m, p) for i, (m, p) in enumerate(product(["one", "two", "new"], [0.0, 0.013, 0.2, 0.555, 0.99, 1.0]))]
    found = correct(spark.createDataFrame(later, "row_id bigint, model string, p_win double"), corrections).collect()
    assert {r["row_id"] for r in found} == {i for i, m, _ in later if m != "new"}
    for r in found:
        assert r["p_fixed"] == pytest.approx(np.interp(r["p_win"], *pooled(points[r["model"]])), abs=1e-12)
