"""Plain-Python versions of the rating-based jobs, row by row, for tests.

They read the cleaned log produced by the DuckDB SQL (checked
separately against the cleaning job) and follow the written rules
directly, one log at a time, with no Spark.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd

from matchlog.plans.common import CLEAN_LOG_SQL
from tests.conftest import duck_tables


def clean_log(tables_dir: str) -> pd.DataFrame:
    con = duck_tables(tables_dir, ["match_rows"])
    return con.execute(CLEAN_LOG_SQL).df()


def _order_key(r):
    def nl(v):
        return (1, 0) if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else (0, v)
    date = r["date"]
    date = None if pd.isna(date) else pd.Timestamp(date)
    tn = None if pd.isna(r["tournament_no"]) else int(r["tournament_no"])
    gn = None if pd.isna(r["game_no"]) else int(r["game_no"])
    return (nl(date), nl(tn), nl(gn), int(r["row_id"]))


def walk(clean: pd.DataFrame, k=20.0, base=1500.0, home_adv=50.0, mov="none") -> pd.DataFrame:
    """Rate every log; returns one row per match with seq, ratings, probability and opponent ratings."""
    out = []
    records = clean.to_dict("records")
    logs = defaultdict(list)
    for r in records:
        logs[int(r["team_id"])].append(r)
    for team, rows in logs.items():
        rows.sort(key=_order_key)
        R = base
        opp = {}
        for seq, r in enumerate(rows, start=1):
            name = r["opponent"] if isinstance(r["opponent"], str) else None
            O = opp.get(name, base)
            venue = r["home_or_away"] if isinstance(r["home_or_away"], str) else None
            h = home_adv if venue == "H" else (-home_adv if venue == "A" else 0.0)
            p = 1.0 / (1.0 + 10.0 ** ((O - R - h) / 400.0))
            res = r["result"] if isinstance(r["result"], str) else None
            pre, opre = R, O
            if res in ("W", "L"):
                y = 1.0 if res == "W" else 0.0
                g = 1.0
                gf, ga = r["goals_for"], r["goals_against"]
                if mov == "simple" and not (pd.isna(gf) or pd.isna(ga)):
                    g = math.log(abs(gf - ga) + 1.0) * 2.2 / (0.001 * abs(R + h - O) + 2.2)
                d = k * g * (y - p)
                R += d
                O -= d
                opp[name] = O
            out.append({
                "row_id": int(r["row_id"]), "team_id": team, "seq": seq, "opponent": name, "home_or_away": venue,
                "result": res, "elo_pre": pre, "elo_post": R, "p_win_pre": float(np.rint(p * 1000) / 1000),
                "opp_elo_pre": opre, "opp_elo_post": O, "date": r["date"], "tournament_no": r["tournament_no"],
            })
    return pd.DataFrame(out)


def final_ratings(rated: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for team, g in rated.groupby("team_id"):
        g = g.sort_values("seq")
        rows.append({"team_id": team, "entity": None, "is_focal": True, "rating": g["elo_post"].iloc[-1]})
        last = {}
        for r in g.itertuples():
            last[r.opponent] = r.opp_elo_post
        for name, rating in last.items():
            rows.append({"team_id": team, "entity": name, "is_focal": False, "rating": rating})
    return pd.DataFrame(rows)


def pairs(rated: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"row_id": rated["row_id"], "team_id": rated["team_id"],
                         "y": (rated["result"] == "W").astype(float), "p": rated["p_win_pre"]})


def reliability(pr: pd.DataFrame, bins=10) -> pd.DataFrame:
    rows = []
    for team, g in pr.groupby("team_id"):
        idx = [sum(1 for i in range(1, bins) if i / bins < p) if 0 <= p <= 1 else None for p in g["p"]]
        g = g.assign(b=idx)
        for b in range(bins):
            s = g[g["b"] == b]
            n = len(s)
            mp = s["p"].mean() if n else None
            er = s["y"].mean() if n else None
            rows.append({"team_id": team, "bin_idx": b, "lo": b / bins, "hi": (b + 1) / bins, "n": n,
                         "mean_p": mp, "emp_rate": er, "gap": (er - mp) if n else None})
    return pd.DataFrame(rows)


def rnd(x, d):
    return float(np.rint(x * 10**d) / 10**d)


def exact_mean(values, d):
    """Mean of decimal values, computed exactly and rounded half-even at ``d`` places."""
    from decimal import ROUND_HALF_EVEN, Decimal

    vals = [Decimal(repr(float(v))) for v in values]
    mean = sum(vals) / Decimal(len(vals))
    return float(mean.quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_EVEN))


def quantile_bins(pr: pd.DataFrame, bins=10) -> pd.DataFrame:
    rows = []
    for team, g in pr.groupby("team_id"):
        ps = np.sort(g["p"].to_numpy())
        edges = list(dict.fromkeys(np.quantile(ps, [j / bins for j in range(bins + 1)]).tolist()))
        if len(edges) < 2:
            continue
        err = exact_mean_sq(g["p"], g["y"])
        for i in range(len(edges) - 1):
            lo, hi = edges[i], edges[i + 1]
            sel = g[(g["p"] > lo) & (g["p"] <= hi)] if i > 0 else g[(g["p"] >= lo) & (g["p"] <= hi)]
            n = len(sel)
            rows.append({"team_id": team, "bin_idx": i, "lo": lo, "hi": hi, "n": n,
                         "p_mean": exact_mean(sel["p"], 3) if n else None,
                         "win_rate": rnd(sel["y"].mean(), 3) if n else None, "brier": err})
    return pd.DataFrame(rows)


def sweep(clean: pd.DataFrame, params: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for pr in params.itertuples():
        rated = walk(clean, k=pr.k, base=pr.base, home_adv=pr.home_adv, mov=pr.mov)
        for team, g in rated.groupby("team_id"):
            y = (g["result"] == "W").astype(float)
            rows.append({"param_id": pr.param_id, "team_id": team, "n": len(g),
                         "sse": float(((g["p_win_pre"] - y) ** 2).sum())})
    return pd.DataFrame(rows)


def exact_mean_sq(ps, ys, d=4):
    """Mean squared error of decimal probabilities, exact, rounded half-even."""
    from decimal import ROUND_HALF_EVEN, Decimal

    errs = [(Decimal(repr(float(p))) - Decimal(int(y))) ** 2 for p, y in zip(ps, ys)]
    mean = sum(errs) / Decimal(len(errs))
    return float(mean.quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_EVEN))
