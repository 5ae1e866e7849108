"""Ratings as they stood on past days against walks over the lines known then."""

from __future__ import annotations

import pandas as pd
import pytest

from matchlog.operators import rating_history
from matchlog.plans import ratings
from matchlog.plans.common import clean_lines
from tests.brute_force import walk

COLUMNS = ["row_id", "team_id", "loaded_at", "date", "tournament_no", "game_no", "opponent", "home_or_away", "result", "goals_for", "goals_against"]


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_every_day_equals_a_walk_over_the_known_lines(spark, request, which):
    tables = request.getfixturevalue(which)
    found = ratings.ratings_as_known(spark, tables).toPandas()
    lines = clean_lines(spark, tables, COLUMNS).toPandas()
    lines["day"] = pd.to_datetime(lines["loaded_at"]).dt.date
    chosen = found.groupby("team_id").filter(lambda g: len(g) < 60).sort_values(["team_id", "known_on"])[::7].head(40)
    # Each known set becomes a log of its own, so that one walk rates them all.
    logs = pd.concat([lines[(lines["team_id"] == r.team_id) & (lines["day"] <= r.known_on)].assign(team_id=i) for i, r in enumerate(chosen.itertuples())])
    rated = walk(logs)
    last = rated.sort_values("seq").groupby("team_id").tail(1).set_index("team_id")
    for i, r in enumerate(chosen.itertuples()):
        known = logs[logs["team_id"] == i]
        assert r.rating == pytest.approx(last.loc[i, "elo_post"], abs=1e-9) and r.matches == len(known)
        assert (pd.isna(r.last_date) and known["date"].isna().all()) or r.last_date == known["date"].max()
    now = ratings.elo_ratings(spark, tables).toPandas().sort_values("seq").groupby("team_id").tail(1).set_index("team_id")["elo_post"]
    ends = found[found["known_until"].isna()].set_index("team_id")["rating"]
    assert set(ends.index) == set(now.index) and (ends - now).abs().max() < 1e-9
    ordered = found.sort_values(["team_id", "known_on"])
    assert (ordered["known_until"] == ordered.groupby("team_id")["known_on"].shift(-1))[ordered["known_until"].notna()].all()


def test_seeding_equals_a_search_through_the_log(spark, tables_small):
    rated = walk(clean_lines(spark, tables_small, COLUMNS).toPandas())
    rated["opponent"] = rated["opponent"].fillna("(none)")
    expected = {}
    for team, log in rated.groupby("team_id"):
        rows = log.sort_values("seq").to_dict("records")
        for number in {r["tournament_no"] for r in rows if not pd.isna(r["tournament_no"])}:
            first = next(r for r in rows if r["tournament_no"] == number)
            for opponent in {r["opponent"] for r in rows if r["tournament_no"] == number}:
                earlier = [r["opp_elo_post"] for r in rows if r["seq"] < first["seq"] and r["opponent"] == opponent]
                expected[team, int(number), opponent] = (first["elo_pre"], (earlier or [1500.0])[-1])
    found = ratings.tournament_seeding(spark, tables_small).collect()
    assert len(found) == len(expected)
    for r in found:
        assert (r["team_rating"], r["opponent_rating"]) == pytest.approx(expected[r["team_id"], r["tournament_no"], r["opponent"] or "(none)"], abs=1e-9)


def test_walks_over_few_days_equal_those_over_many(spark, tables_small):
    clean = clean_lines(spark, tables_small, COLUMNS)
    found = [rating_history.ratings_as_known(clean, span=span).toPandas().sort_values(["team_id", "known_on"], ignore_index=True) for span in (7, 4000)]
    pd.testing.assert_frame_equal(*found, check_exact=False, rtol=1e-12)
