"""The rating walk and everything built on it, against a plain-Python walk."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from matchlog.plans import calibration, form, league, ratings
from matchlog.sources.tables import read_table
from tests import brute_force as bf
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module", params=["tables_small", "tables_odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def expected(tables):
    clean = bf.clean_log(tables)
    return clean, bf.walk(clean), bf.walk(clean, mov="simple")


def test_elo_ratings(spark, tables, expected):
    _, rated, _ = expected
    cols = ["row_id", "team_id", "seq", "opponent", "home_or_away", "result", "elo_pre", "elo_post", "p_win_pre"]
    assert_same_rows(ratings.elo_ratings(spark, tables).toPandas(), rated[cols], ["row_id"], cols)


def test_elo_margin(spark, tables, expected):
    _, _, rated = expected
    cols = ["row_id", "team_id", "seq", "opponent", "home_or_away", "result", "elo_pre", "elo_post", "p_win_pre"]
    assert_same_rows(ratings.elo_margin(spark, tables).toPandas(), rated[cols], ["row_id"], cols)


def test_rating_changes_and_home_advantage(spark, tables, expected):
    _, rated, _ = expected
    exp = rated.assign(delta=rated["elo_post"] - rated["elo_pre"])
    cols = ["row_id", "team_id", "seq", "opponent", "elo_pre", "elo_post", "opp_elo_pre", "opp_elo_post", "delta"]
    assert_same_rows(ratings.rating_changes(spark, tables).toPandas(), exp[cols], ["row_id"], cols)
    ha = ratings.elo_home_advantage(spark, tables).toPandas().merge(rated[["row_id", "p_win_pre"]], on="row_id")
    p = 1.0 / (1.0 + 10.0 ** ((ha["opponent_effective"] - ha["focal_effective"]) / 400.0))
    assert np.allclose(np.rint(p * 1000) / 1000, ha["p_win_pre"], atol=1.01e-3)
    assert set(ha["h"]) <= {50.0, -50.0, 0.0}


def test_final_ratings_ranked_and_current(spark, tables, expected):
    _, rated, _ = expected
    finals = bf.final_ratings(rated)
    assert_same_rows(ratings.elo_final_ratings(spark, tables).toPandas(), finals,
                     ["team_id", "is_focal", "entity"], ["team_id", "entity", "is_focal", "rating"])
    ranked = ratings.rank_ratings(spark, tables).toPandas()
    for team, g in ranked.groupby("team_id"):
        assert sorted(g["rank"]) == list(range(1, len(g) + 1))
        top = g.sort_values("rank")
        assert (top["rating"].diff().dropna() <= 1e-12).all()
        n_entities = len(g)
        assert abs(g["rating"].sum() - 1500.0 * n_entities) < 1e-6
    current = ratings.elo_current(spark, tables).toPandas().set_index("team_id")
    last = rated.sort_values("seq").groupby("team_id").last()
    for team, r in current.iterrows():
        assert r["current_rating"] == bf.rnd(last.loc[team, "elo_post"], 1)


def test_matchup_probabilities(spark, tables, expected):
    m = ratings.matchup_win_probability(spark, tables).toPandas()
    assert (m["p_away"] < m["p_neutral"]).all() and (m["p_neutral"] < m["p_home"]).all()
    p = 1.0 / (1.0 + 10.0 ** ((m["opponent_rating"] - m["focal_rating"]) / 400.0))
    assert np.allclose(p, m["p_neutral"], rtol=0, atol=1e-12)


def test_calibration(spark, tables, expected):
    _, rated, _ = expected
    pr = bf.pairs(rated)
    brier = pr.assign(e=(pr["p"] - pr["y"]) ** 2).groupby("team_id").agg(n=("e", "size"), brier=("e", "mean")).reset_index()
    assert_same_rows(calibration.brier_score(spark, tables).toPandas(), brier, ["team_id"])
    rel = bf.reliability(pr)
    assert_same_rows(calibration.reliability_table(spark, tables).toPandas(), rel, ["team_id", "bin_idx"])
    assert_same_rows(calibration.nonempty_bins(spark, tables).toPandas(), rel[rel["n"] > 0], ["team_id", "bin_idx"])
    assert_same_rows(calibration.reliability_quantile(spark, tables).toPandas(), bf.quantile_bins(pr),
                     ["team_id", "bin_idx"])


def test_recent_and_rolling_form(spark, tables, expected):
    clean, rated, _ = expected
    last = rated[rated.groupby("team_id")["seq"].transform("max") - rated["seq"] < 10]
    card = form.recent_matches(spark, tables).toPandas()
    assert set(card["row_id"]) == set(last["row_id"])
    merged = card.merge(last[["row_id", "p_win_pre", "result"]], on="row_id", suffixes=("", "_x"))
    y = (merged["result"] == "W").astype(float)
    assert np.allclose(merged["delta"], y - merged["p_win_pre_x"])
    assert ((merged["p_win_pct"] >= 0) & (merged["p_win_pct"] <= 100)).all()
    rf = form.recent_form(spark, tables).toPandas().set_index("team_id")
    roll = form.rolling_form(spark, tables).toPandas()
    tail = roll.loc[roll.groupby("team_id")["seq"].idxmax()].set_index("team_id")
    for team, r in rf.iterrows():
        assert r["n"] == tail.loc[team, "n_window"]
        assert r["wins"] == tail.loc[team, "wins_window"]
        assert abs(r["exp_wins"] - tail.loc[team, "exp_wins_window"]) < 1e-9


def test_upsets(spark, tables, expected):
    _, rated, _ = expected
    up = form.upset_matches(spark, tables).toPandas()
    want = rated[((rated["result"] == "L") & (rated["p_win_pre"] > 0.5)) | ((rated["result"] == "W") & (rated["p_win_pre"] < 0.5))]
    assert set(up["row_id"]) == set(want["row_id"])
    assert (up["surprise"] > 0.5).all()
    flags = form.upset_flags(spark, tables).toPandas()
    assert len(flags) == len(rated)
    assert not (flags["favored_loss"] & flags["underdog_win"]).any()


def test_parameter_sweep_and_fit(spark, tables_small):
    clean = bf.clean_log(tables_small)
    params = read_table(spark, tables_small, "rating_params").toPandas().sort_values("param_id")
    assert set(params["mov"]) == {"none", "simple"}
    scores = bf.sweep(clean, params)
    totals = scores.groupby("param_id").agg(n=("n", "sum"), sse=("sse", "sum")).reset_index()
    totals["brier"] = totals["sse"] / totals["n"]
    got = ratings.elo_parameter_sweep(spark, tables_small).toPandas()
    assert_same_rows(got, totals[["param_id", "n", "brier"]], ["param_id"])
    scores["brier"] = scores["sse"] / scores["n"]
    fits = []
    for team, g in scores[scores["n"] > 0].groupby("team_id"):
        best = g["brier"].min()
        pick = g[g["brier"] <= best + 1e-12].sort_values("param_id").iloc[0]
        setting = params.set_index("param_id").loc[pick["param_id"]]
        fits.append({"team_id": team, "param_id": pick["param_id"], "k": setting["k"], "home_adv": setting["home_adv"],
                     "mov": setting["mov"], "n": pick["n"], "brier": pick["brier"]})
    assert_same_rows(ratings.elo_parameter_fit(spark, tables_small).toPandas(), pd.DataFrame(fits), ["team_id"])


def test_head_to_head_and_expectation(spark, tables, expected):
    clean, rated, _ = expected
    rated = rated.merge(clean[["row_id", "date"]].rename(columns={"date": "d"}), on="row_id")
    rows, exp_rows = [], []
    for (team, opp), g in rated[rated["opponent"].notna()].groupby(["team_id", "opponent"]):
        g = g.sort_values("seq")
        res = g[g["result"].notna()]
        wins, losses = (g["result"] == "W").sum(), (g["result"] == "L").sum()
        rows.append({"team_id": team, "opponent": opp, "meetings": len(g), "games": len(res), "wins": wins,
                     "losses": losses, "win_pct": bf.rnd(wins / len(res), 3) if len(res) else 0.0,
                     "opponent_rating": g["opp_elo_post"].iloc[-1],
                     "last_date": g["d"].max() if g["d"].notna().any() else None,
                     "last_result": res["result"].iloc[-1] if len(res) else None})
    assert_same_rows(form.opponent_report(spark, tables).toPandas(), pd.DataFrame(rows), ["team_id", "opponent"])
    for (team, tn), g in rated[rated["tournament_no"].notna()].groupby(["team_id", "tournament_no"]):
        wins = int((g["result"] == "W").sum())
        exp = float(np.rint(g["p_win_pre"] * 1000).sum() / 1000)
        exp_rows.append({"team_id": team, "tournament_no": int(tn), "games": len(g), "wins": wins,
                         "exp_wins": exp, "over_under": wins - exp})
    assert_same_rows(form.form_vs_expectation_by_tournament(spark, tables).toPandas(), pd.DataFrame(exp_rows),
                     ["team_id", "tournament_no"])


def test_approximate_quantile_bins(spark, tables, expected):
    _, rated, _ = expected
    ps = np.sort(rated["p_win_pre"].to_numpy())
    n = len(ps)
    bins = calibration.approx_reliability_quantile(spark, tables).toPandas().sort_values("bin_idx")
    assert bins["n"].sum() == n
    assert bins["lo"].iloc[0] == ps.min() and bins["hi"].iloc[-1] == ps.max()
    for v in bins["hi"].iloc[:-1]:
        below, upto = (ps < v).sum(), (ps <= v).sum()
        assert any(below - 0.001 * n <= j * n / 10 <= upto + 0.001 * n for j in range(1, 10))
    for r in bins.itertuples():
        sel = rated[(rated["p_win_pre"] > r.lo) & (rated["p_win_pre"] <= r.hi)] if r.bin_idx > 0 else \
            rated[(rated["p_win_pre"] >= r.lo) & (rated["p_win_pre"] <= r.hi)]
        assert len(sel) == r.n



def test_leaderboard_ranks(spark, tables):
    board = league.team_leaderboard(spark, tables).toPandas()
    assert sorted(board["overall_rank"]) == list(range(1, len(board) + 1))
    expected_order = board.sort_values(["current_rating", "team_id"], ascending=[False, True])["team_id"].tolist()
    assert board.sort_values("overall_rank")["team_id"].tolist() == expected_order
    for _, g in board.groupby(board["league"].fillna("\u0000")):
        assert sorted(g["league_rank"]) == list(range(1, len(g) + 1))


def test_schedule_strength_and_volatility(spark, tables, expected):
    _, rated, _ = expected
    rows, vol = [], []
    for team, g in rated.groupby("team_id"):
        tough = g[g["opp_elo_pre"] > g["elo_pre"]]
        games = tough[tough["result"].notna()]
        wins = int((tough["result"] == "W").sum())
        rows.append({"team_id": team, "matches": len(g), "mean_opponent_rating": g["opp_elo_pre"].mean(),
                     "tougher_matches": len(tough), "tougher_games": len(games), "tougher_wins": wins,
                     "tougher_win_pct": bf.rnd(wins / len(games), 3) if len(games) else None})
        moved = g[g["result"].isin(["W", "L"])]
        if len(moved):
            ch = moved["elo_post"] - moved["elo_pre"]
            vol.append({"team_id": team, "rated_games": len(moved), "mean_abs_change": ch.abs().mean(),
                        "stddev_change": ch.std(ddof=1) if len(moved) > 1 else None,
                        "max_gain": max(ch.max(), 0.0), "max_drop": max(-ch.min(), 0.0)})
    got = ratings.strength_of_schedule(spark, tables).toPandas()
    assert_same_rows(got, pd.DataFrame(rows), ["team_id"])
    got = ratings.rating_volatility(spark, tables).toPandas()
    assert_same_rows(got, pd.DataFrame(vol), ["team_id"])


def test_long_logs_walked_in_pieces_equal_one_walk(spark, tables, expected):
    import tempfile

    from matchlog.operators.clean import normalize
    from matchlog.operators.long_logs import rate_with_long_logs

    _, rated, _ = expected
    cols = ["row_id", "team_id", "date", "tournament_no", "game_no", "opponent", "home_or_away", "win_or_loss"]
    clean = normalize(read_table(spark, tables, "match_rows").select(*cols))
    # Pieces small enough that the longest logs are split into several.
    limit = max(120, len(rated) // 25)
    pieces = rate_with_long_logs(clean, tempfile.mkdtemp(prefix="matchlog-test-"), max_log_rows=limit)
    out = ["row_id", "team_id", "seq", "elo_pre", "elo_post", "p_win_pre", "opp_elo_pre", "opp_elo_post"]
    assert_same_rows(pieces.select(*out).toPandas(), rated[out], ["row_id"], out)


def test_sweep_in_pieces_equals_one_walk(spark, tables_small):
    import tempfile

    from matchlog.operators.sweep import log_scores

    lines = read_table(spark, tables_small, "match_rows")
    params = read_table(spark, tables_small, "rating_params")
    whole = log_scores(lines, params).toPandas()
    pieces = log_scores(lines, params, work_dir=tempfile.mkdtemp(prefix="matchlog-test-"), max_log_rows=150).toPandas()
    assert_same_rows(pieces, whole, ["team_id", "param_id"], ["team_id", "param_id", "n", "sse"])


def test_sweep_in_blocks_of_parameter_sets_equals_one_walk(spark, tables_small):
    from matchlog.operators.sweep import log_scores

    lines = spark.read.parquet(f"{tables_small}/match_rows.parquet")
    params = spark.read.parquet(f"{tables_small}/rating_params.parquet")
    whole = log_scores(lines, params).toPandas()
    assert len(whole)
    assert_same_rows(log_scores(lines, params, sets_per_walk=25).toPandas(), whole, ["team_id", "param_id"])


def test_only_long_logs_are_cut(spark, tmp_path):
    from matchlog.operators.long_logs import rate_with_long_logs

    lengths = {1: 9, 2: 3, None: 8}
    rows = [(i + 100 * (team or 0), team, i, "X", "H", "W") for team, n in lengths.items() for i in range(n)]
    clean = spark.createDataFrame(rows, "row_id bigint, team_id bigint, game_no bigint, opponent string, home_or_away string, result string").selectExpr(
        "*", "cast(null as timestamp_ntz) as date", "1L as tournament_no")
    rated = rate_with_long_logs(clean, str(tmp_path), max_log_rows=4).toPandas()
    assert sorted(rated["seq"]) == sorted(seq for n in lengths.values() for seq in range(1, n + 1))
    cut = spark.read.parquet(str(next(tmp_path.glob("rounds-*")) / "rows"))
    assert {r["team_id"] for r in cut.select("team_id").distinct().collect()} == {1, None}
