"""Every job with DuckDB SQL returns exactly what the SQL returns, on real and odd tables."""

from __future__ import annotations

import pandas as pd
import pytest

from matchlog.plans import  forecasts
from tests.conftest import assert_same_rows, duck_tables

TABLES = ["match_rows", "teams", "forecasts"]


def test_model_comparison_brute_force(spark, tables_small):
    from matchlog.plans import ratings as rating_jobs
    from tests import brute_force as bf

    con = duck_tables(tables_small, TABLES)
    latest = con.execute(forecasts.FORECAST_LATEST_SQL).df()
    clean = bf.clean_log(tables_small)[["row_id", "result"]]
    models = sorted(con.execute("SELECT DISTINCT model FROM forecasts").df()["model"])
    valid = latest[(latest["p_win"] >= 0) & (latest["p_win"] <= 1)].merge(clean, on="row_id")
    counts = valid.groupby("row_id")["model"].nunique()
    common = set(counts[counts == len(models)].index)

    def y(df):
        return (df["result"] == "W").astype(float)

    expected = []
    for m in models:
        sel = valid[(valid["model"] == m) & valid["row_id"].isin(common)]
        expected.append({"model": m, "n": len(common), "brier": ((sel["p_win"] - y(sel)) ** 2).mean() if common else None})
    rated = rating_jobs.elo_ratings(spark, tables_small).toPandas()
    sel = rated[rated["row_id"].isin(common)]
    expected.append({"model": "elo", "n": len(common), "brier": ((sel["p_win_pre"] - y(sel)) ** 2).mean() if common else None})
    got = forecasts.model_comparison(spark, tables_small).toPandas()
    assert_same_rows(got, pd.DataFrame(expected), ["model"])
