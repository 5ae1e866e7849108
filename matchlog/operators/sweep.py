"""Rating parameter sweep: score many parameter sets in one walk.

Re-walking every log once per parameter set would shuffle and sort the
match log once per set, and joining the sets onto the matches would
multiply the shuffled data by their number. Instead each log is walked
once, and every row updates all parameter sets together: the focal
rating and each opponent's rating are numpy vectors with one entry per
set. The walk emits, per log and set, the number of scored rows and the
sum of squared errors of the 3-place probability, which later aggregates
combine into Brier scores.

The parameter sets don't grow with the data. They are shipped to the tasks
inside the fold's closure, in blocks of bounded size with a walk for each.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlog.operators.clean import normalize
from matchlog.operators.long_logs import cut_into_pieces, rounds_needed
from matchlog.operators.ordering import match_order
from matchlog.operators.ratings import MARGIN_MODES, by_log

# Parameter sets that one walk scores; more take more walks.
SETS_PER_WALK = 10_000

SCORE_SCHEMA_FIELDS = (
    ("param_id", T.LongType()),
    ("n", T.LongType()),
    ("sse", T.DoubleType()),
    ("_seed_kind", T.StringType()),
    ("opponent", T.StringType()),
    ("_seed_vec", T.ArrayType(T.DoubleType())),
)


def _load_params(params: DataFrame):
    rows = params.select("param_id", "k", "home_adv", "base", "mov").collect()
    for r in rows:
        if r["mov"] not in MARGIN_MODES:
            raise ValueError(f"unknown margin mode {r['mov']!r} in parameter set {r['param_id']}")
    return sorted(rows, key=lambda r: r["param_id"])


def _sweep_fold(keys, param_rows, seeded: bool = False, emit_state: bool = False):
    ids = [int(r["param_id"]) for r in param_rows]
    ks = [float(r["k"]) for r in param_rows]
    advs = [float(r["home_adv"]) for r in param_rows]
    bases = [float(r["base"]) for r in param_rows]
    simple = [r["mov"] == "simple" for r in param_rows]

    def fold(batches):
        import numpy as np
        import pyarrow as pa

        pid = np.array(ids, dtype=np.int64)
        k = np.array(ks)
        adv = np.array(advs)
        base = np.array(bases)
        use_margin = np.array(simple)
        any_margin = bool(use_margin.any())
        width = len(ids)

        state = {"key": object(), "R": None, "opp": None, "n": 0, "sse": None, "last": object()}
        out_keys = [[] for _ in keys]
        out_pid, out_n, out_sse, out_kind, out_opp, out_vec = [], [], [], [], [], []

        def add(key, count, param_ids, ns, sses, kind, opponent, vectors):
            for j, kv in enumerate(key):
                out_keys[j].extend([kv] * count)
            out_pid.extend(param_ids)
            out_n.extend(ns)
            out_sse.extend(sses)
            out_kind.extend([kind] * count)
            out_opp.extend([opponent] * count)
            out_vec.extend(vectors)

        def flush():
            if state["R"] is None:
                return
            key = state["key"] if len(keys) > 1 else (state["key"],)
            if state["n"] > 0:
                add(key, width, pid.tolist(), [state["n"]] * width, state["sse"].tolist(), None, None, [None] * width)
            if emit_state:
                add(key, 1, [None], [None], [None], "focal", None, [state["R"].tolist()])
                for name, vec in state["opp"].items():
                    add(key, 1, [None], [None], [None], "opponent", name, [vec.tolist()])

        def emit():
            arrays = [pa.array(v) for v in out_keys] + [
                pa.array(out_pid, pa.int64()), pa.array(out_n, pa.int64()), pa.array(out_sse, pa.float64()),
                pa.array(out_kind, pa.string()), pa.array(out_opp, pa.string()),
                pa.array(out_vec, pa.list_(pa.float64())),
            ]
            names = list(keys) + ["param_id", "n", "sse", "_seed_kind", "opponent", "_seed_vec"]
            batch = pa.RecordBatch.from_arrays(arrays, names=names)
            for v in (*out_keys, out_pid, out_n, out_sse, out_kind, out_opp, out_vec):
                v.clear()
            return batch

        for batch in batches:
            if batch.num_rows == 0:
                continue
            key_vals = [batch.column(c).to_pylist() for c in keys]
            log_keys = key_vals[0] if len(keys) == 1 else list(zip(*key_vals))
            row_ids = batch.column("row_id").to_pylist()
            opps = batch.column("opponent").to_pylist()
            hs = batch.column("_h").to_pylist()
            ys = batch.column("_y").to_pylist()
            margins = batch.column("_margin").to_pylist()
            kinds = batch.column("_seed_kind").to_pylist() if seeded else None
            vecs = batch.column("_seed_vec").to_pylist() if seeded else None
            for i in range(batch.num_rows):
                key = log_keys[i]
                if key != state["key"]:
                    flush()
                    state.update(key=key, R=base.copy(), opp={}, n=0, sse=np.zeros(width), last=object())
                if kinds is not None and kinds[i] is not None:
                    if kinds[i] == "focal":
                        state["R"] = np.array(vecs[i])
                    else:
                        state["opp"][opps[i]] = np.array(vecs[i])
                    continue
                if row_ids[i] == state["last"]:
                    continue
                state["last"] = row_ids[i]
                R = state["R"]
                opp = opps[i]
                O = state["opp"].get(opp)
                if O is None:
                    O = base.copy()
                h = hs[i] * adv
                p = 1.0 / (1.0 + np.power(10.0, (O - R - h) / 400.0))
                y = ys[i]
                err = np.rint(p * 1000.0) / 1000.0 - (1.0 if y == 1.0 else 0.0)
                state["sse"] += err * err
                state["n"] += 1
                if y is not None:
                    step = k * (y - p)
                    m = margins[i]
                    if any_margin and m is not None:
                        g = np.log(abs(m) + 1.0) * 2.2 / (0.001 * np.abs(R + h - O) + 2.2)
                        step = np.where(use_margin, step * g, step)
                    R += step
                    O = O - step
                    state["opp"][opp] = O
            if len(out_pid) >= 65536:
                yield emit()
        flush()
        if out_pid:
            yield emit()

    return fold


def _prepare(lines: DataFrame, keys: list[str]) -> DataFrame:
    clean = normalize(lines.select(
        *keys, "row_id", "date", "tournament_no", "game_no", "opponent", "home_or_away", "win_or_loss",
        "goals_for", "goals_against",
    ))
    return clean.select(
        *keys, "row_id", "date", "tournament_no", "game_no", "opponent",
        F.when(F.col("home_or_away") == "H", 1).when(F.col("home_or_away") == "A", -1).otherwise(0).cast("int").alias("_h"),
        F.when(F.col("result") == "W", 1.0).when(F.col("result") == "L", 0.0).cast("double").alias("_y"),
        (F.col("goals_for").cast("double") - F.col("goals_against").cast("double")).alias("_margin"),
    )


def _walk(prepared: DataFrame, keys: list[str], param_rows, seeds: DataFrame | None = None,
          emit_state: bool = False) -> DataFrame:
    key_fields = [f for f in prepared.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [T.StructField(n, t, True) for n, t in SCORE_SCHEMA_FIELDS])
    order = [F.col(k) for k in keys]
    if seeds is not None:
        prepared = prepared.withColumn("_seed_first", F.lit(1)).unionByName(
            seeds.select(*keys, "opponent", "_seed_kind", "_seed_vec", F.lit(0).alias("_seed_first")),
            allowMissingColumns=True)
        order.append(F.col("_seed_first"))
    ordered = by_log(prepared, keys).sortWithinPartitions(*order, *match_order(("row_id",)))
    return ordered.mapInArrow(_sweep_fold(keys, param_rows, seeds is not None, emit_state), schema)


def _scores(walked: DataFrame, keys: list[str]) -> DataFrame:
    return walked.filter(F.col("_seed_kind").isNull()).select(*keys, "param_id", "n", "sse")


def log_scores(lines: DataFrame, params: DataFrame, keys: Sequence[str] = ("team_id",),
               work_dir=None, max_log_rows: int = 20_000_000, sets_per_walk: int = SETS_PER_WALK) -> DataFrame:
    """Per log and parameter set: rows scored (``n``) and sum of squared errors (``sse``).

    ``lines`` are raw landed match lines; they are cleaned here, and
    repeated row_ids are scored once. With ``work_dir`` (a shared folder, or
    a function returning one), the walk takes as many rounds as the longest log
    has pieces of ``max_log_rows`` rows: each starts from the vectors of
    ratings where the one before it ended, and the rounds' scores add up.
    Every ``sets_per_walk`` parameter sets take a walk of their own.
    """
    keys, param_rows = list(keys), _load_params(params)
    prepared = _prepare(lines, keys)
    blocks = [param_rows[i:i + sets_per_walk] for i in range(0, max(len(param_rows), 1), sets_per_walk)]
    return reduce(DataFrame.unionByName, [_block_scores(prepared, keys, block, work_dir, max_log_rows) for block in blocks])


def _block_scores(prepared: DataFrame, keys: list[str], param_rows, work_dir, max_log_rows: int) -> DataFrame:
    """The scores of one block of parameter sets."""
    if work_dir is None:
        return _scores(_walk(prepared, keys, param_rows), keys)
    rounds = rounds_needed(prepared, keys, max_log_rows)
    if rounds == 1:
        return _scores(_walk(prepared, keys, param_rows), keys)
    folder = f"{work_dir() if callable(work_dir) else work_dir}/rounds-{uuid.uuid4().hex[:12]}"
    placed = cut_into_pieces(prepared.distinct(), folder, keys, ("row_id",), max_log_rows)
    seeds = None
    for i in range(rounds):
        walked = _walk(placed.filter(F.col("_piece") == i).drop("_piece"), keys, param_rows, seeds, emit_state=True)
        schema = walked.schema
        walked.write.parquet(f"{folder}/walked/round={i}")
        seeds = prepared.sparkSession.read.schema(schema).parquet(f"{folder}/walked/round={i}").filter(F.col("_seed_kind").isNotNull())
    walked = prepared.sparkSession.read.schema(schema).parquet(*[f"{folder}/walked/round={i}" for i in range(rounds)])
    return _scores(walked, keys).groupBy(*keys, "param_id").agg(F.sum("n").alias("n"), F.sum("sse").alias("sse"))


def sweep_scores(lines: DataFrame, params: DataFrame, work_dir=None, max_log_rows: int = 20_000_000) -> DataFrame:
    """Per parameter set over all logs: ``n`` and Brier score (null when ``n`` is 0)."""
    totals = log_scores(lines, params, work_dir=work_dir, max_log_rows=max_log_rows).groupBy("param_id").agg(F.sum("n").alias("n"), F.sum("sse").alias("sse"))
    return (
        params.select("param_id")
        .join(totals, "param_id", "left")
        .select("param_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                F.try_divide(F.col("sse"), F.col("n").cast("double")).alias("brier"))
    )


def fit_per_log(lines: DataFrame, params: DataFrame, keys: Sequence[str] = ("team_id",), tolerance: float = 1e-12,
                work_dir=None, max_log_rows: int = 20_000_000) -> DataFrame:
    """Per log with scored rows, the parameter set with the lowest Brier score.

    Scores within ``tolerance`` of the best count as tied; ties go to the
    smallest param_id.
    """
    keys = list(keys)
    scored = log_scores(lines, params, keys, work_dir, max_log_rows).filter(F.col("n") > 0).withColumn("brier", F.col("sse") / F.col("n"))
    best = Window.partitionBy(*keys)
    pick = Window.partitionBy(*keys).orderBy("param_id")
    chosen = (
        scored.withColumn("_best", F.min("brier").over(best))
        .filter(F.col("brier") <= F.col("_best") + F.lit(tolerance))
        .withColumn("_pick", F.row_number().over(pick))
        .filter(F.col("_pick") == 1)
    )
    settings = params.select("param_id", "k", "home_adv", "mov")
    return chosen.join(F.broadcast(settings), "param_id").select(*keys, "param_id", "k", "home_adv", "mov", "n", "brier")
