"""How far a score would vary over other matches drawn by chance."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MOST_BUCKETS = 2000


def bootstrap_scores(errors: DataFrame, models: Sequence[str], draws: int = 2000, bucket_rows: int = 20_000) -> DataFrame:
    """Mean squared error per model and 'elo' with 95% intervals, and the same for differences from 'elo'.

    ``errors`` has ``row_id`` and ``errors`` (one per model in order, then that
    of 'elo'). Each of ``draws`` samples as many matches as there are, with
    replacement and the same ones for all models. The driver only decides how
    many matches a sample takes from each bucket; the matches themselves are
    drawn, and their errors added up, where the bucket lies. Without matches
    all values but ``n`` are null.
    """
    names, spark = [*models, "elo"], errors.sparkSession
    schema = "model string, n bigint, brier double, brier_low double, brier_high double, diff double, diff_low double, diff_high double"
    n = errors.count()
    if n == 0:
        return spark.createDataFrame([(m, 0, *[None] * 6) for m in names], schema)
    buckets = min(n // bucket_rows + 1, _MOST_BUCKETS)
    placed = errors.withColumn("bucket", F.pmod(F.xxhash64("row_id"), F.lit(buckets)).cast("int"))
    sizes = {r["bucket"]: r["count"] for r in placed.groupBy("bucket").count().collect()}
    order = sorted(sizes)
    share = np.random.default_rng(1).multinomial(n, np.array([sizes[b] for b in order]) / n, size=draws)
    taken = spark.sparkContext.broadcast({b: share[:, i].astype(np.int64) for i, b in enumerate(order)})

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        bucket = int(rows["bucket"].iloc[0])
        values, rng = np.stack(rows.sort_values("row_id")["errors"].to_list()), np.random.default_rng([2, bucket])
        sums = [np.bincount(rng.integers(0, len(values), k), minlength=len(values)) @ values for k in taken.value[bucket]]
        return pd.DataFrame({"draw": np.arange(-1, draws), "sums": [values.sum(axis=0), *sums]})

    each = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(len(names))]
    sums = placed.groupBy("bucket").applyInPandas(draw, "draw int, sums array<double>").groupBy("draw").agg(*each).orderBy("draw").toPandas()
    means = sums[[f"s{i}" for i in range(len(names))]].to_numpy() / n
    apart = means - means[:, -1:]
    points = lambda values: np.quantile(values[1:], [0.025, 0.975], axis=0, method="inverted_cdf").T.tolist()
    rows = [(m, n, float(means[0, i]), *points(means)[i], float(apart[0, i]), *points(apart)[i]) for i, m in enumerate(names)]
    return spark.createDataFrame(rows, schema)
