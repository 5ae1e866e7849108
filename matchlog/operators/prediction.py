"""A learned model of pre-match win probability on top of the rating walk.

The ratings before a match rest on earlier matches alone, so the model sees
nothing of the match itself or of later ones. A logistic regression weighs
them with the venue and the phase; Spark fits it over all learned rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAITS = ("own_rating", "opponent_rating", "at_home", "away", "knockout")


def won() -> Column:
    """1 for a win, 0 for a loss, null for a match without a result."""
    return F.when(F.col("result") == "W", 1.0).when(F.col("result") == "L", 0.0)


def with_traits(rated: DataFrame) -> DataFrame:
    """Add what the model reads: ratings before the match in units of 400 points, venue and phase."""
    is_true = lambda test: F.coalesce(test.cast("double"), F.lit(0.0))
    return rated.withColumns({
        "own_rating": F.col("elo_pre") / 400 - 3.75, "opponent_rating": F.col("opp_elo_pre") / 400 - 3.75,
        "at_home": is_true(F.col("home_or_away") == "H"), "away": is_true(F.col("home_or_away") == "A"),
        "knockout": is_true(F.col("phase") == "Knockout")})


def fit(learned: DataFrame, regularization: float = 1e-4) -> PipelineModel | None:
    """Fit on the rows of ``learned`` with a result; None unless both wins and losses occur."""
    decided = with_traits(learned).withColumn("label", won()).filter("label IS NOT NULL")
    if decided.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=list(TRAITS), outputCol="traits"),
                            LogisticRegression(featuresCol="traits", regParam=regularization)]).fit(decided)


def predict(model: PipelineModel | None, rated: DataFrame) -> DataFrame:
    """Add ``p_win`` to ``rated``; without a model it is the rating walk's own probability."""
    if model is None:
        return rated.withColumn("p_win", F.col("p_win_pre"))
    return model.transform(with_traits(rated)).select(*rated.columns, vector_to_array("probability")[1].alias("p_win"))
