"""Learning win probabilities from past matches and scoring later ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlog.operators import prediction
from matchlog.plans.common import rated_lines
from matchlog.session import materialize, run_dir


def win_probability_model(spark: SparkSession, tables_dir: str, first_scored: str = "2026-01-01", out: str | None = None) -> DataFrame:
    """Learn from matches dated before ``first_scored`` and give each later one its probability of a win.

    Undated matches are left out. ``out`` receives the fitted model (none if
    the learned matches are all won, all lost or missing) and a line in
    ``runs`` with the run's settings, the model's folder and its mean squared
    error beside that of always answering the learned share of wins.
    """
    out = out or run_dir(spark, "win_probability")
    rated = materialize(rated_lines(spark, tables_dir, extra=["phase"]).select(
        "row_id", "team_id", "date", "home_or_away", "phase", "result", "elo_pre", "opp_elo_pre", "p_win_pre"))
    cut = F.lit(first_scored).cast("timestamp_ntz")
    learned, later = rated.filter(F.col("date") < cut), rated.filter(F.col("date") >= cut)
    model = prediction.fit(learned)
    folder = None
    if model is not None:
        folder = f"{out}/model-{uuid.uuid4().hex[:12]}"
        model.save(folder)
    scored = prediction.predict(model, later)

    y = prediction.won()
    share = learned.agg(F.avg(y)).first()[0]
    error = lambda p: F.avg(F.pow(p - y, F.lit(2)))
    (scored.agg(F.count(y).alias("matches"), error(F.col("p_win")).alias("error"), error(F.lit(share).cast("double")).alias("error_of_share"))
     .select(F.lit(first_scored).alias("first_scored"), F.lit(",".join(prediction.TRAITS)).alias("traits"),
             F.lit(folder).cast("string").alias("model"), "*")
     .write.mode("append").parquet(f"{out}/runs"))
    return scored.select("row_id", "team_id", "result", "p_win")
