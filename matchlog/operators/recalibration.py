"""Correcting forecast probabilities by past results, without ever changing their order."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SCHEMA = "model string, p double, fixed double"


def learn_corrections(pairs: DataFrame) -> DataFrame:
    """Per ``model``, the never falling function of ``p_win`` that is closest to ``won`` (1 or 0), by least squares.

    Returns its corner points ``p`` and ``fixed``; in between it is straight.
    Equal probabilities are summed up first, and Spark pools neighbours that
    are out of order within every partition before it joins the partitions.
    """
    counts = pairs.groupBy("model", "p_win").agg(F.avg("won").alias("label"), F.count("*").cast("double").alias("weight")).persist()
    models = [r["model"] for r in counts.select("model").distinct().collect()]
    fitted = []
    for name in models:
        found = IsotonicRegression(featuresCol="p_win", weightCol="weight").fit(counts.filter(F.col("model") == name))
        fitted.append(pairs.sparkSession.createDataFrame(
            [(name, float(p), float(v)) for p, v in zip(found.boundaries, found.predictions)], _SCHEMA))
    counts.unpersist()
    return reduce(DataFrame.unionByName, fitted) if fitted else pairs.sparkSession.createDataFrame([], _SCHEMA)


def correct(forecasts: DataFrame, corrections: DataFrame) -> DataFrame:
    """``forecasts`` with ``p_fixed``, the value of their model's correction at ``p_win``.

    Beyond the learned range the nearest value holds. Models without a
    correction are left out.
    """
    corners = corrections.toPandas().sort_values(["model", "p"])
    curves = forecasts.sparkSession.sparkContext.broadcast({m: (c["p"].to_numpy(), c["fixed"].to_numpy()) for m, c in corners.groupby("model")})

    @F.pandas_udf(T.DoubleType())
    def fixed(model: pd.Series, p: pd.Series) -> pd.Series:
        return p.groupby(model, group_keys=False).transform(lambda some: np.interp(some, *curves.value[model[some.index[0]]]))

    return forecasts.join(F.broadcast(corrections.select("model").distinct()), "model").withColumn("p_fixed", fixed("model", "p_win"))
