"""Elo ratings: an ordered fold over every log.

Each log is walked in match order. The focal team and every opponent start
at ``base``; before each match the focal win probability is

    p = 1 / (1 + 10 ** ((O - R - h) / 400))

with R the focal rating, O this opponent's rating and h the home offset
(+home_adv at home, -home_adv away, 0 otherwise). A win (y = 1) or loss
(y = 0) moves the ratings by d = k * g * (y - p): R += d, O -= d, where g is
1, or with margin scaling ln(|goals_for - goals_against| + 1) * 2.2 /
(0.001 * |R + h - O| + 2.2) (1 when a goal count is missing). A row without
a result changes no rating. Ratings carried forward never include h.

Every match changes the focal rating, so no window or partial aggregate can
express the recurrence. The plan is one hash shuffle on the log key, a
local sort into match order, and one ``mapInArrow`` pass per partition that
streams Arrow batches through the fold. Memory per task is one float per
opponent of the current log, never the log itself; logs run in parallel,
and one log is always one sequential walk.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlog.functions import rnd
from matchlog.functions.elo import expected_score
from matchlog.operators.ordering import match_order

MARGIN_MODES = ("none", "simple")


@dataclass(frozen=True)
class RatingParams:
    """Parameters of the rating walk."""

    k: float = 20.0
    base: float = 1500.0
    home_adv: float = 50.0
    mov: str = "none"

    def __post_init__(self):
        if self.mov not in MARGIN_MODES:
            raise ValueError(f"unknown margin mode {self.mov!r}; expected one of {MARGIN_MODES}")


FOLD_FIELDS = (
    ("seq", T.LongType()),
    ("elo_pre", T.DoubleType()),
    ("elo_post", T.DoubleType()),
    ("p_win_pre", T.DoubleType()),
    ("opp_elo_pre", T.DoubleType()),
    ("opp_elo_post", T.DoubleType()),
)

_HELPERS = ("_h", "_y", "_margin", "_seed_kind", "_seed_rating", "_seed_seq", "_seed_first")

# Seed rows resume a walk part-way: 'focal' sets the focal rating and the
# number of rows already walked, 'opponent' sets one opponent's rating.
SEED_COLUMNS = ("_seed_kind", "_seed_rating", "_seed_seq")

# The outputs of an earlier walk, on rows that it has rated.
_EARLIER = tuple(f"_earlier_{name}" for name, _ in FOLD_FIELDS)


def _fold_batches(keys, dedupe_key, params: RatingParams, out_names, seeded: bool = False, resumed: bool = False):
    """Build the per-partition fold. Self-contained: workers need only pyarrow."""
    k, base, home_adv, simple = params.k, params.base, params.home_adv, params.mov == "simple"

    def fold(batches):
        import math

        import pyarrow as pa

        current = object()
        rating = base
        opponents = {}
        seq = 0
        last_id = object()
        as_before = resumed
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            key_vals = [batch.column(c).to_pylist() for c in keys]
            log_keys = key_vals[0] if len(keys) == 1 else list(zip(*key_vals)) if keys else [()] * n
            ids = batch.column(dedupe_key).to_pylist() if dedupe_key else None
            opps = batch.column("opponent").to_pylist()
            hs = batch.column("_h").to_pylist()
            ys = batch.column("_y").to_pylist()
            margins = batch.column("_margin").to_pylist() if simple else None
            kinds = batch.column("_seed_kind").to_pylist() if seeded else None
            seed_ratings = batch.column("_seed_rating").to_pylist() if seeded else None
            seed_seqs = batch.column("_seed_seq").to_pylist() if seeded else None
            earlier = list(zip(*[batch.column(c).to_pylist() for c in _EARLIER])) if resumed else None
            keep = [True] * n
            o_seq = [0] * n
            o_pre = [0.0] * n
            o_post = [0.0] * n
            o_p = [0.0] * n
            o_opre = [0.0] * n
            o_opost = [0.0] * n
            for i in range(n):
                key = log_keys[i]
                if key != current:
                    current = key
                    rating = base
                    opponents = {}
                    seq = 0
                    last_id = object()
                    as_before = resumed
                if kinds is not None and kinds[i] is not None:
                    keep[i] = False
                    if kinds[i] == "focal":
                        rating = seed_ratings[i]
                        seq = seed_seqs[i]
                    else:
                        opponents[opps[i]] = seed_ratings[i]
                    continue
                if ids is not None:
                    rid = ids[i]
                    if rid == last_id:
                        keep[i] = False
                        continue
                    last_id = rid
                opp = opps[i]
                if as_before:
                    if earlier[i][0] is not None:
                        o_seq[i], o_pre[i], o_post[i], o_p[i], o_opre[i], o_opost[i] = earlier[i]
                        seq, rating, opponents[opp] = o_seq[i], o_post[i], o_opost[i]
                        continue
                    as_before = False
                seq += 1
                o_rating = opponents.get(opp, base)
                h = hs[i] * home_adv
                p = 1.0 / (1.0 + 10.0 ** ((o_rating - rating - h) / 400.0))
                o_seq[i] = seq
                o_pre[i] = rating
                o_opre[i] = o_rating
                o_p[i] = round(p * 1000.0) / 1000.0
                y = ys[i]
                if y is not None:
                    g = 1.0
                    if simple:
                        m = margins[i]
                        if m is not None:
                            g = math.log(abs(m) + 1.0) * 2.2 / (0.001 * abs(rating + h - o_rating) + 2.2)
                    d = k * g * (y - p)
                    rating += d
                    o_rating -= d
                    opponents[opp] = o_rating
                o_post[i] = rating
                o_opost[i] = o_rating
            cols = [batch.column(name) for name in out_names]
            cols += [
                pa.array(o_seq, pa.int64()), pa.array(o_pre, pa.float64()), pa.array(o_post, pa.float64()),
                pa.array(o_p, pa.float64()), pa.array(o_opre, pa.float64()), pa.array(o_opost, pa.float64()),
            ]
            names = list(out_names) + ["seq", "elo_pre", "elo_post", "p_win_pre", "opp_elo_pre", "opp_elo_post"]
            out = pa.RecordBatch.from_arrays(cols, names=names)
            if not all(keep):
                out = out.filter(pa.array(keep))
            yield out

    return fold


def by_log(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with each log in one partition; without keys the whole table is one log."""
    return rows.repartition(*keys) if keys else rows.repartition(1)


def _with_inputs(rows: DataFrame, margin: Column) -> DataFrame:
    """``rows`` with what the walk reads of a match: home offset, outcome and margin."""
    return rows.withColumns({
        "_h": F.when(F.col("home_or_away") == "H", 1).when(F.col("home_or_away") == "A", -1).otherwise(0).cast("int"),
        "_y": F.when(F.col("result") == "W", 1.0).when(F.col("result") == "L", 0.0).cast("double"),
        "_margin": margin,
    })


def rate_logs(
    clean: DataFrame,
    params: RatingParams = RatingParams(),
    keys: Sequence[str] = ("team_id",),
    tiebreak: Sequence[str] = ("row_id",),
    dedupe_key: str | None = "row_id",
    seeds: DataFrame | None = None,
    rated: DataFrame | None = None,
) -> DataFrame:
    """Walk every log in match order and attach its ratings.

    ``clean`` needs the log keys, the tie-break columns, ``date``,
    ``tournament_no``, ``game_no``, ``opponent``, ``home_or_away`` and
    ``result`` (plus ``goals_for`` and ``goals_against`` for margin scaling);
    every other column passes through unchanged, so select only what is
    needed before calling. Adds ``seq``, ``elo_pre``, ``elo_post``,
    ``p_win_pre`` (3 places, half-even), ``opp_elo_pre`` and ``opp_elo_post``.

    Opponents are told apart by exact text; all null opponents share one
    entity. With ``dedupe_key``, repeated rows with the same key (identical
    copies, adjacent after the sort) are rated once.

    ``seeds`` resumes walks part-way: rows of (keys, ``_seed_kind``,
    ``opponent``, ``_seed_rating``, ``_seed_seq``) sort ahead of their log's
    matches and set the state the walk starts from (see ``SEED_COLUMNS``).

    ``rated`` holds the result of an earlier walk, to which ``clean`` adds
    rows. Its rows keep their ratings up to the first added row of their log
    and are rated anew after it. With ``dedupe_key``, an added copy of a rated
    row is ignored.
    """
    keys = list(keys)
    margin = (
        F.col("goals_for").cast("double") - F.col("goals_against").cast("double")
        if params.mov == "simple" else F.lit(None).cast("double")
    )
    prepared = _with_inputs(clean, margin)
    if rated is not None:
        walked = _with_inputs(rated, margin).withColumnsRenamed({name: f"_earlier_{name}" for name, _ in FOLD_FIELDS})
        prepared = walked.unionByName(prepared, allowMissingColumns=True)
    out_names = [c for c in prepared.columns if c not in _HELPERS + _EARLIER]
    schema = T.StructType(
        [f for f in prepared.schema.fields if f.name not in _HELPERS + _EARLIER]
        + [T.StructField(name, dtype, False) for name, dtype in FOLD_FIELDS]
    )
    order = [F.col(k) for k in keys]
    if seeds is not None:
        seed_rows = seeds.select(
            *keys, "opponent", F.col("_seed_kind").cast("string"), F.col("_seed_rating").cast("double"),
            F.col("_seed_seq").cast("bigint"), F.lit(0).alias("_seed_first"),
        )
        prepared = prepared.withColumn("_seed_first", F.lit(1)).unionByName(seed_rows, allowMissingColumns=True)
        order.append(F.col("_seed_first").asc())
    rated_first = [F.col(_EARLIER[0]).asc_nulls_last()] if rated is not None else []
    ordered = by_log(prepared, keys).sortWithinPartitions(*order, *match_order(tiebreak), *rated_first)
    fold = _fold_batches(keys, dedupe_key, params, out_names, seeded=seeds is not None, resumed=rated is not None)
    return ordered.mapInArrow(fold, schema)


def elo_columns(rated: DataFrame) -> DataFrame:
    """The per-match rating columns of a rated log."""
    return rated.select(
        "row_id", "team_id", "seq", "opponent", "home_or_away", "result", "elo_pre", "elo_post", "p_win_pre",
    )


def final_ratings(rated: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Per log, the final rating of the focal team and of every opponent entity.

    The focal team (``is_focal``, entity null) takes the last ``elo_post``;
    each opponent takes its rating after its last row. One partial
    aggregate per (log, opponent) also keeps the focal rating at that
    opponent's last row; a second, small aggregate picks the latest of those
    per log. Both outputs come from the same shuffle, so the walk runs once.
    """
    keys = list(keys)
    per_opponent = rated.groupBy(*keys, "opponent").agg(
        F.max_by("opp_elo_post", "seq").alias("rating"),
        F.max("seq").alias("_last_seq"),
        F.max_by("elo_post", "seq").alias("_focal_then"),
    )
    focal = per_opponent.groupBy(*keys).agg(F.max_by("_focal_then", "_last_seq").alias("rating")).select(
        *keys, F.lit(None).cast("string").alias("entity"), F.lit(True).alias("is_focal"), "rating"
    )
    others = per_opponent.select(*keys, F.col("opponent").alias("entity"), F.lit(False).alias("is_focal"), "rating")
    return focal.unionByName(others)


def rank_ratings(finals: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Rank each log's final ratings, best first; ties focal first, then entity."""
    w = Window.partitionBy(*keys).orderBy(
        F.col("rating").desc(), F.col("is_focal").desc(), F.col("entity").asc_nulls_first()
    )
    return finals.withColumn("rank", F.row_number().over(w))


def current_rating(rated: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Per log, the focal rating after the latest match (1 place) and rated games."""
    return rated.groupBy(*keys).agg(
        rnd(F.max_by("elo_post", "seq"), 1).alias("current_rating"),
        F.count_if(F.col("result").isin("W", "L")).alias("games_rated"),
    )


def rating_changes(rated: DataFrame) -> DataFrame:
    """Per match, how the focal and the opponent ratings moved."""
    return rated.select(
        "row_id", "team_id", "seq", "opponent", "elo_pre", "elo_post", "opp_elo_pre", "opp_elo_post",
        (F.col("elo_post") - F.col("elo_pre")).alias("delta"),
    )


def home_advantage(rated: DataFrame, home_adv: float = 50.0) -> DataFrame:
    """Per match, the venue offset and the effective ratings behind ``p_win_pre``."""
    venue = F.col("home_or_away")
    adv = F.lit(float(home_adv))
    return rated.select(
        "row_id", "team_id", "home_or_away",
        F.when(venue == "H", adv).when(venue == "A", -adv).otherwise(F.lit(0.0)).alias("h"),
        F.when(venue == "H", F.col("elo_pre") + adv).otherwise(F.col("elo_pre")).alias("focal_effective"),
        F.when(venue == "A", F.col("opp_elo_pre") + adv).otherwise(F.col("opp_elo_pre")).alias("opponent_effective"),
    )


def win_probability(rating: str, opponent_rating: str, offset: float):
    """Column: focal win probability for a rating pair and a venue offset."""
    return expected_score(F.col(rating) + F.lit(float(offset)), F.col(opponent_rating))


def matchup_probabilities(finals: DataFrame, home_adv: float = 50.0, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """For each log and non-null opponent entity, the next-match win chance by venue."""
    keys = list(keys)
    focal = finals.filter(F.col("is_focal")).select(*keys, F.col("rating").alias("focal_rating"))
    opps = finals.filter(~F.col("is_focal") & F.col("entity").isNotNull()).select(
        *keys, F.col("entity").alias("opponent"), F.col("rating").alias("opponent_rating")
    )
    return opps.join(focal, keys).select(
        *keys, "opponent", "focal_rating", "opponent_rating",
        win_probability("focal_rating", "opponent_rating", home_adv).alias("p_home"),
        win_probability("focal_rating", "opponent_rating", 0.0).alias("p_neutral"),
        win_probability("focal_rating", "opponent_rating", -home_adv).alias("p_away"),
    )


RATING_OUTPUTS = ("seq", "elo_pre", "elo_post", "p_win_pre", "opp_elo_pre", "opp_elo_post")


def strength_of_schedule(rated: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Per log: how strong the opponents were, judged by their ratings before each match.

    ``mean_opponent_rating`` averages the opponent's pre-match rating over
    all rows; ``tougher_matches`` counts rows where the opponent was rated
    above the team before the match, ``tougher_games`` those with a result,
    ``tougher_wins`` the wins among them and ``tougher_win_pct`` their rate
    (3 places, null without such games). One partial aggregate per log.
    """
    tougher = F.col("opp_elo_pre") > F.col("elo_pre")
    agg = rated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("opp_elo_pre").alias("mean_opponent_rating"),
        F.count_if(tougher).alias("tougher_matches"),
        F.count_if(tougher & F.col("result").isNotNull()).alias("tougher_games"),
        F.count_if(tougher & (F.col("result") == "W")).alias("tougher_wins"),
    )
    return agg.withColumn(
        "tougher_win_pct",
        F.when(F.col("tougher_games") > 0, rnd(F.col("tougher_wins") / F.col("tougher_games"), 3)),
    )


def rating_volatility(rated: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Per log: how much the team's rating moves on its rated (W or L) matches.

    ``rated_games`` counts them; ``mean_abs_change`` is the mean absolute
    rating change, ``stddev_change`` the sample standard deviation of the
    signed change (null below two games), ``max_gain`` and ``max_drop`` the
    largest rise and fall (``max_drop`` as a positive number, 0 if none).
    """
    change = F.col("elo_post") - F.col("elo_pre")
    moved = rated.filter(F.col("result").isin("W", "L"))
    return moved.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rated_games"),
        F.avg(F.abs(change)).alias("mean_abs_change"),
        F.stddev_samp(change).alias("stddev_change"),
        F.greatest(F.max(change), F.lit(0.0)).alias("max_gain"),
        F.greatest(-F.min(change), F.lit(0.0)).alias("max_drop"),
    )


def rating_gaps(rated: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Per match with a named opponent, the rating gap before it and how it moved between meetings.

    ``rating_gap`` is the team's rating less the opponent's. ``gap_change``
    compares it with the previous meeting of the two (null for the first),
    ``gap_since_first`` with their first.
    """
    meetings = Window.partitionBy(*keys, "opponent").orderBy("seq")
    gap = F.col("rating_gap")
    return rated.filter(F.col("opponent").isNotNull()).withColumn("rating_gap", F.col("elo_pre") - F.col("opp_elo_pre")).select(
        "row_id", *keys, "opponent", "seq", F.row_number().over(meetings).cast("bigint").alias("meeting_no"), "rating_gap",
        (gap - F.lag(gap).over(meetings)).alias("gap_change"),
        (gap - F.first(gap).over(meetings)).alias("gap_since_first"))


def tournament_seeding(rated: DataFrame, base: float = 1500.0, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Per log, tournament and opponent met there: both ratings just before the tournament's first match.

    An opponent's rating is the one after its last earlier match, from any
    tournament, or ``base``. The start of every tournament takes its place
    among the opponent's matches, so the last value before it is found in
    order, without a range join. ``rated`` should be a stored table, as it is
    read three times.
    """
    keys, placed = list(keys), rated.filter(F.col("tournament_no").isNotNull())
    starts = placed.groupBy(*keys, "tournament_no").agg(F.min_by("elo_pre", "seq").alias("team_rating"), F.min("seq").alias("seq"))
    asked = placed.select(*keys, "tournament_no", "opponent").distinct().join(starts, [*keys, "tournament_no"])
    known = rated.select(*keys, "opponent", "seq", F.col("opp_elo_post").alias("_after"))
    order = Window.partitionBy(*keys, "opponent").orderBy("seq", F.col("_after").isNotNull())
    found = asked.unionByName(known, allowMissingColumns=True).withColumn("opponent_rating", F.coalesce(F.last("_after", ignorenulls=True).over(order), F.lit(base)))
    return found.filter("_after is null").select(*keys, "tournament_no", "opponent", "team_rating", "opponent_rating")
