"""Rating walks in rounds, so that no task holds more than a bounded piece of a log.

The Elo recurrence is sequential within a log, so a log that holds a large
share of all rows can't be rated in parallel. What can be bounded is the work
of a task: every long log is cut into pieces of ``max_log_rows`` rows in match
order, and round i walks piece i of all of them together. A round starts from
seed rows with the state where the round before it ended (focal rating, rows
walked, every opponent's rating), so the result is exactly that of one walk.
Logs of a single piece are not cut: they are walked apart from the long ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlog.operators.ordering import match_sequence
from matchlog.operators.ratings import RatingParams, rate_logs


def rounds_needed(rows: DataFrame, keys: Sequence[str], max_log_rows: int) -> int:
    """How many pieces the longest log has."""
    longest = rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    return max(1, -(-longest // max_log_rows))


def cut_into_pieces(rows: DataFrame, folder: str, keys: Sequence[str], tiebreak: Sequence[str], max_log_rows: int) -> DataFrame:
    """``rows`` with the number ``_piece`` of each row's piece, stored by piece."""
    numbered = match_sequence(rows, keys, tiebreak).withColumn("_piece", F.floor((F.col("seq") - 1) / max_log_rows).cast("int"))
    numbered.drop("seq").write.partitionBy("_piece").parquet(f"{folder}/rows")
    return rows.sparkSession.read.parquet(f"{folder}/rows")


def _apart(rows: DataFrame, folder: str, keys: list[str], max_log_rows: int) -> tuple[DataFrame, DataFrame]:
    """The rows of logs with more than ``max_log_rows`` rows, and those of all others."""
    long = rows.groupBy(*keys).count().filter(F.col("count") > max_log_rows).select(*[F.col(k).alias(f"_long_{k}") for k in keys])
    long.write.parquet(f"{folder}/long")
    stored = F.broadcast(rows.sparkSession.read.schema(long.schema).parquet(f"{folder}/long"))
    same = [F.col(k).eqNullSafe(F.col(f"_long_{k}")) for k in keys]
    return rows.join(stored, same, "left_semi"), rows.join(stored, same, "left_anti")


def _seeds_after(rated: DataFrame, previous: DataFrame | None, keys: list[str]) -> DataFrame:
    """The walk's state after ``rated`` (one round), carrying forward ``previous`` seeds."""
    focal = rated.groupBy(*keys).agg(
        F.max_by("elo_post", "seq").alias("_seed_rating"), F.max("seq").alias("_seed_seq"),
    ).select(*keys, F.lit(None).cast("string").alias("opponent"), F.lit("focal").alias("_seed_kind"),
             "_seed_rating", "_seed_seq").filter("_seed_seq is not null")
    opponents = rated.groupBy(*keys, "opponent").agg(F.max_by("opp_elo_post", "seq").alias("_seed_rating")).select(
        *keys, "opponent", F.lit("opponent").alias("_seed_kind"), "_seed_rating",
        F.lit(None).cast("bigint").alias("_seed_seq"),
    )
    fresh = focal.unionByName(opponents)
    if previous is None:
        return fresh
    kept = previous.join(
        fresh.select(*keys, "opponent", "_seed_kind"),
        [previous[k].eqNullSafe(fresh[k]) for k in [*keys, "opponent", "_seed_kind"]],
        "left_anti",
    )
    return kept.unionByName(fresh)


def rate_with_long_logs(
    clean: DataFrame,
    work_dir: str | Callable[[], str],
    params: RatingParams = RatingParams(),
    keys: Sequence[str] = ("team_id",),
    tiebreak: Sequence[str] = ("row_id",),
    dedupe_key: str | None = "row_id",
    max_log_rows: int = 4_000_000,
) -> DataFrame:
    """``rate_logs`` in as many rounds as the longest log has pieces of ``max_log_rows`` rows.

    ``work_dir`` is a shared folder for the pieces and their results (or a
    function returning one); each call makes a new folder in it.
    """
    keys = list(keys)
    rounds = rounds_needed(clean, keys, max_log_rows)
    if rounds == 1:
        return rate_logs(clean, params, keys, tiebreak, dedupe_key)
    folder = f"{work_dir() if callable(work_dir) else work_dir}/rounds-{uuid.uuid4().hex[:12]}"
    others = None
    if keys:
        clean, others = _apart(clean, folder, keys, max_log_rows)
    # Copies of a line are dropped first, as they could end up in different pieces.
    placed = cut_into_pieces(clean.distinct() if dedupe_key else clean, folder, keys, tiebreak, max_log_rows)
    seeds, schema = None, None
    for i in range(rounds):
        rated = rate_logs(placed.filter(F.col("_piece") == i).drop("_piece"), params, keys, tiebreak, None, seeds=seeds)
        schema = rated.schema
        rated.write.parquet(f"{folder}/rated/round={i}")
        state = _seeds_after(clean.sparkSession.read.schema(schema).parquet(f"{folder}/rated/round={i}"), seeds, keys)
        state.write.parquet(f"{folder}/state-{i}")
        seeds = clean.sparkSession.read.schema(state.schema).parquet(f"{folder}/state-{i}")
    walked = clean.sparkSession.read.schema(schema).parquet(*[f"{folder}/rated/round={i}" for i in range(rounds)])
    return walked if others is None else walked.unionByName(rate_logs(others, params, keys, tiebreak, dedupe_key))
