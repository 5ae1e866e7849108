"""Scoring win probabilities: Brier score and reliability bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlog.functions import rnd
from matchlog.functions.numbers import exact_mean_rounded, exact_squared_error
from matchlog.session import materialize


def forecast_pairs(rated: DataFrame, prob: str = "p_win_pre", keep: Sequence[str] = ("row_id", "team_id")) -> DataFrame:
    """Outcome and probability pairs: ``y`` 1.0 for a win, else 0.0; ``p`` the probability.

    Rows whose probability is null or NaN are dropped; rows without a
    result count as not won and are kept.
    """
    p = F.col(prob).cast("double")
    return rated.filter(p.isNotNull() & ~F.isnan(p)).select(
        *keep,
        F.when(F.col("result") == "W", 1.0).otherwise(0.0).alias("y"),
        p.alias("p"),
    )


def brier(pairs: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Per group: number of pairs and mean squared error, unrounded."""
    err = F.col("p") - F.col("y")
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("brier"))


def equal_width_bin(p: Column, bins: int) -> Column:
    """0-based bin: the number of inner edges i/bins strictly below ``p``.

    Bins are closed on the right and the first includes 0; a ``p`` outside
    [0, 1] (or null) gets a null bin.
    """
    inner = F.filter(F.sequence(F.lit(1), F.lit(bins - 1)), lambda i: (i.cast("double") / F.lit(float(bins))) < p) \
        if bins > 1 else F.array().cast("array<int>")
    return F.when((p >= 0) & (p <= 1), F.size(inner)).cast("int")


def reliability_table(pairs: DataFrame, bins: int = 10, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Per group, exactly ``bins`` equal-width rows: n, mean_p, emp_rate, gap.

    One aggregate computes every bin's count and sums as conditional
    aggregates, so empty bins come out without joining a spine of bins; an
    ``inline`` then turns the bins into rows.
    """
    if not 1 <= bins <= 1000:
        raise ValueError(f"bins must be between 1 and 1000, got {bins}")
    keys = list(keys)
    b = F.col("_bin")
    aggs = []
    for i in range(bins):
        hit = b == F.lit(i)
        aggs += [
            F.count_if(hit).alias(f"n{i}"),
            F.sum(F.when(hit, F.col("p"))).alias(f"p{i}"),
            F.sum(F.when(hit, F.col("y"))).alias(f"y{i}"),
        ]
    wide = pairs.withColumn("_bin", equal_width_bin(F.col("p"), bins)).groupBy(*keys).agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(i).alias("bin_idx"),
            F.lit(i / bins).alias("lo"),
            F.lit((i + 1) / bins).alias("hi"),
            F.col(f"n{i}").alias("n"),
            (F.col(f"p{i}") / F.col(f"n{i}")).alias("mean_p"),
            (F.col(f"y{i}") / F.col(f"n{i}")).alias("emp_rate"),
        )
        for i in range(bins)
    ])
    return (
        wide.select(*keys, F.inline(entries))
        .withColumn("mean_p", F.when(F.col("n") > 0, F.col("mean_p")))
        .withColumn("emp_rate", F.when(F.col("n") > 0, F.col("emp_rate")))
        .withColumn("gap", F.col("emp_rate") - F.col("mean_p"))
    )


def _bins_from_edges(edges: Column, p: Column) -> Column:
    """0-based bin among distinct sorted ``edges``: e_i < p <= e_(i+1); the first also holds e_0."""
    return F.greatest(F.lit(0), F.size(F.filter(edges, lambda e: e < p)) - 1)


def _quantile_edges(hist: DataFrame, bins: int, keys: list[str]) -> DataFrame:
    """Exact linearly interpolated quantile edges at j/bins from a (keys, p, _n) histogram.

    The order statistic positions j(n-1)/bins are split into an integer
    index and a remainder with integer arithmetic, so an edge that falls on
    an order statistic equals that value exactly. Each histogram row knows
    the range of order statistics it holds (a running sum over the log's
    distinct values), and one aggregate picks the two values around every
    position. Interpolation follows numpy's linear method.
    """
    by_p = Window.partitionBy(*keys).orderBy("p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    ranged = hist.select(
        *keys, "p", "_n",
        (F.sum("_n").over(by_p) - F.col("_n")).alias("_first"),
        F.sum("_n").over(whole).alias("_total"),
    )

    def holds(idx: Column) -> Column:
        return (F.col("_first") <= idx) & (idx < F.col("_first") + F.col("_n"))

    aggs = []
    for j in range(bins + 1):
        num = F.lit(j) * (F.col("_total") - 1)
        lower = F.floor(num / F.lit(bins)).cast("bigint")
        aggs += [
            F.max(F.when(holds(lower), F.col("p"))).alias(f"_a{j}"),
            F.max(F.when(holds(lower + 1), F.col("p"))).alias(f"_b{j}"),
            F.max(F.pmod(num, F.lit(bins))).alias(f"_r{j}"),
        ]
    per_log = ranged.groupBy(*keys).agg(*aggs)
    edges = []
    for j in range(bins + 1):
        a, b = F.col(f"_a{j}"), F.col(f"_b{j}")
        t = F.col(f"_r{j}").cast("double") / F.lit(float(bins))
        lerp = F.when(t < 0.5, a + (b - a) * t).otherwise(b - (b - a) * (F.lit(1.0) - t))
        edges.append(F.when(F.col(f"_r{j}") == 0, a).otherwise(lerp))
    return per_log.select(*keys, F.array_distinct(F.array(*edges)).alias("_edges"))


def reliability_quantile(pairs: DataFrame, bins: int = 10, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Per group, equal-frequency bins from exact quantiles of ``p``, with the Brier score.

    Edges are linearly interpolated quantiles at j/bins, duplicates kept
    once; a group whose ``p`` is constant gets no rows. The pairs are first
    reduced to a histogram of distinct (group, p) values with partial
    aggregation and checkpointed (it has at most one row per group and
    distinct probability), and everything else runs on that histogram, so
    no group's raw rows are gathered in one place and the pairs are computed
    once. Means are rounded to 3 places and Brier to 4.
    """
    keys = list(keys)
    hist = materialize(pairs.groupBy(*keys, "p").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("y").alias("_y"),
        F.sum(exact_squared_error(F.col("p"), F.col("y"))).alias("_se"),
    ))
    edges = _quantile_edges(hist, bins, keys).filter(F.size("_edges") > 1)
    scores = hist.groupBy(*keys).agg(
        F.bround(F.sum("_se") / F.sum("_n"), 4).cast("double").alias("_brier"))
    binned = hist.join(edges, keys).withColumn("bin_idx", _bins_from_edges(F.col("_edges"), F.col("p")))
    agg = binned.groupBy(*keys, "bin_idx").agg(
        F.sum("_n").alias("n"),
        F.sum(F.col("p").cast("decimal(38,16)") * F.col("_n")).alias("_ps"),
        F.sum("_y").alias("_ys"),
    )
    spine = edges.select(
        *keys, "_edges", F.posexplode(F.slice(F.col("_edges"), 1, F.size("_edges") - 1)).alias("bin_idx", "lo"),
    ).withColumn("hi", F.element_at(F.col("_edges"), F.col("bin_idx") + 2))
    out = spine.join(agg, [*keys, "bin_idx"], "left").join(scores, keys)
    return out.select(
        *keys, F.col("bin_idx").cast("int").alias("bin_idx"), "lo", "hi",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.bround(F.col("_ps") / F.col("n"), 3).cast("double").alias("p_mean"),
        rnd(F.col("_ys") / F.col("n"), 3).alias("win_rate"),
        F.col("_brier").alias("brier"),
    )


def approx_quantile_bins(pairs: DataFrame, bins: int = 10, accuracy: int = 10_000) -> DataFrame:
    """Equal-frequency bins over all pairs pooled, with approximate inner edges.

    ``percentile_approx`` with relative error 1/``accuracy`` picks the inner
    edges in one pass with a bounded sketch per partition; the minimum and
    maximum are exact. The edges are one small row, so they are read back
    and used as literals; each pair is then binned exactly against them.
    """
    fractions = [j / bins for j in range(1, bins)]
    row = pairs.agg(
        F.min("p").alias("lo"), F.max("p").alias("hi"),
        F.percentile_approx("p", fractions, accuracy).alias("inner"),
    ).first()
    if row is None or row["lo"] is None:
        return pairs.sparkSession.createDataFrame(
            [], "bin_idx int, lo double, hi double, n bigint, p_mean double, win_rate double")
    edges = sorted(set([row["lo"], *row["inner"], row["hi"]]))
    if len(edges) < 2:
        edges = [edges[0], edges[0]]
    edge_col = F.array(*[F.lit(float(e)) for e in edges])
    agg = pairs.groupBy(_bins_from_edges(edge_col, F.col("p")).alias("bin_idx")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("p_mean"), F.avg("y").alias("win_rate"),
    )
    spine = pairs.sparkSession.createDataFrame(
        [(i, float(edges[i]), float(edges[i + 1])) for i in range(len(edges) - 1)], "bin_idx int, lo double, hi double")
    return spine.join(F.broadcast(agg), "bin_idx", "left").select(
        "bin_idx", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "p_mean", "win_rate",
    )


def rounded_brier(pairs: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Per group: number of pairs and mean squared error to 4 places, exact before rounding."""
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), exact_mean_rounded(exact_squared_error(F.col("p"), F.col("y")), 4).alias("brier"))


def calibration_summary(pairs: DataFrame, logs: DataFrame, bins: int = 10, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Per log in ``logs``: pairs, Brier to 4 places, bin count and non-empty bins."""
    keys = list(keys)
    table = reliability_table(pairs, bins, keys)
    nonempty = table.groupBy(*keys).agg(F.count_if(F.col("n") > 0).alias("nonempty"))
    scores = rounded_brier(pairs, keys)
    return (
        logs.select(*keys).distinct()
        .join(scores, keys, "left")
        .join(nonempty, keys, "left")
        .select(
            *keys,
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            F.when(F.col("n") > 0, F.col("brier")).alias("brier"),
            F.when(F.col("n") > 0, F.lit(bins)).cast("int").alias("bins_count"),
            F.coalesce(F.col("nonempty"), F.lit(0)).cast("bigint").alias("nonempty"),
        )
    )
