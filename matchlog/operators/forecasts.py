"""Outside forecasts: current value per match and model, and their scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlog.functions.numbers import exact_mean_rounded, exact_squared_error
from matchlog.operators.calibration import equal_width_bin, reliability_table
from matchlog.operators.form import shown_probability, whole_percent

LATEST_COLUMNS = ("row_id", "model", "forecast_id", "p_win", "issued_at", "revisions")


def latest_forecasts(messages: DataFrame) -> DataFrame:
    """One row per (row_id, model): the latest-issued message, ties to the largest forecast_id.

    Resent copies share a forecast_id and count once in ``revisions``. The
    value is copied as sent (null, NaN and out-of-range values stay). A
    ``max`` over a struct ordered by (issued_at, forecast_id) picks the
    message in the same aggregate that counts revisions.
    """
    agg = messages.groupBy("row_id", "model").agg(
        F.max(F.struct("issued_at", "forecast_id", "p_win")).alias("_best"),
        F.count_distinct("forecast_id").alias("revisions"),
    )
    return agg.select("row_id", "model", "_best.forecast_id", "_best.p_win", "_best.issued_at", "revisions")


def latest_state(messages: DataFrame) -> DataFrame:
    """Latest forecast per (row_id, model) plus the set of forecast_ids seen.

    Keeping the seen ids (a handful per match and model) makes merges
    idempotent: merging the same messages again changes nothing.
    """
    agg = messages.groupBy("row_id", "model").agg(
        F.max(F.struct("issued_at", "forecast_id", "p_win")).alias("_best"),
        F.collect_set("forecast_id").alias("seen_ids"),
    )
    return agg.select("row_id", "model", "_best.forecast_id", "_best.p_win", "_best.issued_at",
                      F.size("seen_ids").cast("bigint").alias("revisions"), "seen_ids")


def merge_latest_state(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Fold new messages into a stored latest-state table.

    A later issued_at (then a larger forecast_id) replaces the stored value;
    revisions count distinct forecast_ids over everything merged so far.
    ``stored`` has one row per match and model already, so it is joined with
    the new messages' state and not aggregated again.
    """
    fresh = latest_state(incoming)
    if stored is None:
        return fresh
    same = F.col("old.row_id").eqNullSafe(F.col("new.row_id")) & F.col("old.model").eqNullSafe(F.col("new.model"))
    either = lambda c: F.coalesce(f"old.{c}", f"new.{c}").alias(c)
    value = lambda side: F.struct(*[f"{side}.{c}" for c in ("issued_at", "forecast_id", "p_win")])
    seen = lambda side: F.coalesce(f"{side}.seen_ids", F.array().cast("array<bigint>"))
    both = stored.alias("old").join(fresh.alias("new"), same, "full").select(
        either("row_id"), either("model"), F.greatest(value("old"), value("new")).alias("_best"),
        F.array_union(seen("old"), seen("new")).alias("seen_ids"))
    return both.select("row_id", "model", "_best.forecast_id", "_best.p_win", "_best.issued_at",
                       F.size("seen_ids").cast("bigint").alias("revisions"), "seen_ids")


def clipped_probabilities(latest: DataFrame) -> DataFrame:
    """Displayable probabilities: null and NaN as 0, clipped to [0, 1], whole percent."""
    clipped = shown_probability(F.col("p_win"))
    return latest.select("row_id", "model", "p_win", clipped.alias("p_clipped"),
                         whole_percent(clipped).alias("p_win_pct"))


def scored_forecasts(latest: DataFrame, clean: DataFrame) -> DataFrame:
    """Latest forecasts matched to cleaned matches: (row_id, model, p, y).

    Null and NaN probabilities are dropped; rows without a result count as
    not won.
    """
    p = F.col("p_win")
    return (
        latest.filter(p.isNotNull() & ~F.isnan(p))
        .join(clean.select("row_id", "result"), "row_id")
        .select("row_id", "model", p.alias("p"), F.when(F.col("result") == "W", 1.0).otherwise(0.0).alias("y"))
    )


def model_calibration(pairs: DataFrame) -> DataFrame:
    """Per model: pairs, Brier to 4 places and out-of-range probabilities."""
    return pairs.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        exact_mean_rounded(exact_squared_error(F.col("p"), F.col("y")), 4).alias("brier"),
        F.count_if((F.col("p") < 0) | (F.col("p") > 1)).alias("out_of_range"),
    )


def model_reliability(pairs: DataFrame, bins: int = 10) -> DataFrame:
    """Per model, equal-width reliability bins."""
    return reliability_table(pairs, bins, keys=("model",))


def common_errors(latest: DataFrame, rated: DataFrame, models: Sequence[str]) -> DataFrame:
    """Squared errors on the matches that every one of ``models`` forecast: ``row_id`` and ``errors``.

    Only latest forecasts from 0 to 1 count. ``errors`` follows the order of
    ``models``, and ends with that of the ratings' own ``p_win_pre``.
    """
    columns = [f"_p{i}" for i in range(len(models))]
    valid = latest.filter((F.col("p_win") >= 0) & (F.col("p_win") <= 1))
    by_match = valid.groupBy("row_id").agg(F.lit(1), *[F.max(F.when(F.col("model") == m, F.col("p_win"))).alias(c) for m, c in zip(models, columns)])
    y = F.when(F.col("result") == "W", 1.0).otherwise(0.0)
    return by_match.dropna(subset=columns).join(rated.select("row_id", "result", "p_win_pre"), "row_id").select(
        "row_id", F.array(*[(F.col(c) - y) * (F.col(c) - y) for c in (*columns, "p_win_pre")]).alias("errors"))


def compare_models(errors: DataFrame, models: Sequence[str]) -> DataFrame:
    """Brier score of every outside model and of the ratings ('elo') on their ``common_errors``."""
    means = errors.agg(F.count("*").alias("n"), *[F.avg(F.col("errors")[i]).alias(f"_{i}") for i in range(len(models) + 1)])
    rows = F.array(*[F.struct(F.lit(m).alias("model"), "n", F.col(f"_{i}").alias("brier")) for i, m in enumerate([*models, "elo"])])
    return means.select(F.inline(rows))


def forecasts_in_force(messages: DataFrame, dates: DataFrame) -> DataFrame:
    """Per match and model, the last forecast issued before the match.

    ``dates`` gives each ``row_id`` its ``date`` in UTC without time zone.
    Later forecasts only count in ``too_late``. Pairs without an earlier one,
    and matches without a date, are left out. The forecast is picked inside
    the aggregate, so no match's forecasts are sorted or joined by range.
    """
    start = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col("date")).cast("timestamp")
    early = F.col("issued_at") < start
    picked = messages.distinct().join(dates.filter("date is not null").select("row_id", "date"), "row_id").groupBy("row_id", "model").agg(
        F.max(F.when(early, F.struct("issued_at", "forecast_id", "p_win"))).alias("last"), F.count_if(~early).alias("too_late"))
    return picked.filter("last is not null").select("row_id", "model", "last.forecast_id", "last.issued_at", "last.p_win", "too_late")


def supplied_summary(latest: DataFrame, clean: DataFrame, bins: int = 10) -> DataFrame:
    """Per team and outside model: how its probabilities fit the team's results.

    Every matched row counts as a win or not; probabilities that are null or
    NaN are left out, others are taken as sent. ``nonempty`` counts the
    equal-width bins in use.
    """
    p, y = F.col("p_win"), F.col("result").eqNullSafe("W").cast("double")
    scored = lambda value: F.when(p.isNotNull() & ~F.isnan(p), value)
    return latest.join(clean.select("row_id", "team_id", "result"), "row_id").groupBy("team_id", "model").agg(
        F.count(scored(p)).alias("n"), F.avg(scored(p)).alias("mean_p"), F.avg(scored(y)).alias("emp_rate"),
        F.avg(scored((p - y) * (p - y))).alias("brier"),
        F.size(F.collect_set(scored(equal_width_bin(p, bins)))).cast("bigint").alias("nonempty"))
