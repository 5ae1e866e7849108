"""The win probability model: quality on later matches, and nothing learned from the future."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from matchlog.plans.prediction import win_probability_model
from tests.conftest import duck_tables


def test_beats_the_share_of_wins_and_is_stored(spark, tables_mid, tmp_path):
    scored = win_probability_model(spark, tables_mid, out=str(tmp_path)).toPandas()
    run = spark.read.parquet(f"{tmp_path}/runs").first()
    assert scored["row_id"].is_unique and scored["p_win"].between(0, 1).all()
    assert run["error"] < 0.95 * run["error_of_share"]
    decided = scored[scored["result"].notna()]
    assert abs((((decided["result"] == "W") - decided["p_win"]) ** 2).mean() - run["error"]) < 1e-9
    assert len(PipelineModel.load(run["model"]).stages) == 2


def test_later_results_change_nothing_before_them(spark, tables_small, tmp_path):
    lines = spark.read.parquet(f"{tables_small}/match_rows.parquet")
    last = "2026-06-01"
    changed = lines.withColumns({c: F.when(F.col("date") >= last, F.lit(v)).otherwise(F.col(c)) for c, v in [("win_or_loss", "L"), ("goals_for", "0")]})
    changed.write.parquet(f"{tmp_path}/match_rows.parquet")
    before = {r.row_id: r.p_win for r in win_probability_model(spark, tables_small).collect()}
    after = {r.row_id: r.p_win for r in win_probability_model(spark, str(tmp_path)).collect()}
    early = duck_tables(tables_small, ["match_rows"]).execute(f"SELECT DISTINCT row_id FROM match_rows WHERE date >= '2026-01-01' AND date < '{last}'").fetchall()
    early = [i for i, in early if i in before]
    assert early and before.keys() == after.keys()
    assert all(abs(before[i] - after[i]) < 1e-9 for i in early)


def test_without_matches_to_learn_from(spark, tables_small):
    scored = win_probability_model(spark, tables_small, first_scored="1990-01-01").toPandas()
    assert len(scored) and scored["p_win"].between(0, 1).all()
