"""Writers: the rated match table, ratings CSV, summary CSVs, and the full job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlog.operators import performance as perf
from matchlog.operators import ratings as elo
from matchlog.operators.clean import normalize
from matchlog.operators.ordering import match_sequence
from matchlog.operators.long_logs import rate_with_long_logs
from matchlog.operators.ratings import RatingParams
from matchlog.plans.common import MAX_LOG_ROWS, clean_lines, rated_lines
from matchlog.plans.summary import build_summary, report_rows
from matchlog.schema import CLEAN_LOG_COLUMNS, RATED_LOG_COLUMNS, REQUIRED_COLUMNS
from matchlog.session import materialize, run_dir, version_dir
from matchlog.sources import csv_text
from matchlog.sources.store import CommittedTable
from matchlog.sources.tables import read_table

RATINGS_CSV_SCHEMA = "team_id bigint, entity string, is_focal boolean, rating double"

# CSV options for text that must survive a round trip: Spark trims leading
# and trailing spaces on write unless told not to, escapes quotes with a
# backslash unless told to double them (the standard form), and reads a
# field holding a line break only in multi-line mode. Nulls are written as
# empty fields and empty text as "", so the reader must not treat "" as
# null: it gets a null token no field holds.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "escape": '"'}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0000", "emptyValue": ""}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_ratings_csv(finals: DataFrame, path: str) -> None:
    """Final ratings as CSV with a header, ordered by team then best first.

    The global sort is a range-partitioned distributed sort, so part files
    follow each other in order.
    """
    ordered = finals.select("team_id", "entity", "is_focal", "rating").orderBy(
        F.col("team_id").asc(), F.col("rating").desc(), F.col("is_focal").desc(), F.col("entity").asc_nulls_first(),
    )
    ordered.write.options(**CSV_OPTIONS).csv(path)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """The ratings that ``write_ratings_csv`` wrote to ``path``, typed."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(RATINGS_CSV_SCHEMA).csv(path)


def write_summary_csvs(outputs: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each non-empty summary as CSV with a header; return (kind, rows) per written one."""
    written = []
    for kind, df in outputs.items():
        df = materialize(df)
        if df.isEmpty():
            continue
        path = f"{folder}/{kind}"
        df.write.options(**CSV_OPTIONS).csv(path)
        rows = df.sparkSession.read.options(**CSV_READ_OPTIONS).csv(path).count()
        written.append((kind, rows))
    spark = next(iter(outputs.values())).sparkSession
    return spark.createDataFrame(written, "kind string, rows bigint")


def rated_full_log(spark: SparkSession, tables_dir: str, params: RatingParams = RatingParams()) -> DataFrame:
    """Every cleaned column plus the ratings, one row per distinct row_id.

    Wide rows are shuffled once, by row_id, where copies are dropped and the
    ratings join them. The walk reads its few columns by itself.
    """
    raw_cols = [c for c in CLEAN_LOG_COLUMNS if c not in ("result", "goal_diff", "phase")]
    lines = read_table(spark, tables_dir, "match_rows").select(*raw_cols).repartition("row_id").distinct()
    walked = rated_lines(spark, tables_dir, params=params).select("row_id", *elo.RATING_OUTPUTS)
    return normalize(lines).select(*CLEAN_LOG_COLUMNS).join(walked, "row_id").select(*RATED_LOG_COLUMNS)


def matches_table_write(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store the cleaned and rated match log as the new version of the table in ``out``, and return it as read back.

    A rerun replaces the rows that ``CommittedTable(spark, out).current()``
    returns; it never adds to them. There is no folder per team, which would
    mean millions of small folders at scale.
    """
    table = CommittedTable(spark, out or f"{run_dir(spark, 'matches_table')}/matches")
    return table.commit(table.next_batch(), rated_full_log(spark, tables_dir))


def export_ratings(spark: SparkSession, tables_dir: str, out: str | None = None) -> str:
    """Write every team's final ratings as CSV, best first, to a new folder in ``out``; returns that folder."""
    path = f"{version_dir(out or run_dir(spark, 'ratings_csv'))}/ratings"
    write_ratings_csv(elo.final_ratings(rated_lines(spark, tables_dir)), path)
    return path


def ratings_csv_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every team's final ratings as read back from the CSV that ``export_ratings`` writes."""
    return read_ratings_csv(spark, export_ratings(spark, tables_dir, out))


def summary_csv_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the opponent, map and tournament breakdowns as CSV, skipping empty ones."""
    folder = version_dir(out or run_dir(spark, "summary_csv"))
    log = clean_lines(spark, tables_dir, ["row_id", "team_id", "result", "goals_for", "goals_against",
                                          "player_1_goals", "player_2_goals", "opponent", "map", "tournament_no"])
    return write_summary_csvs(
        {"opponents": perf.by_opponent(log), "maps": perf.by_map(log), "tournaments": perf.by_tournament(log)}, folder,
    )


@dataclass(frozen=True)
class JobOptions:
    """Options of the report job."""

    k: float = 20.0
    home_adv: float = 50.0
    base: float = 1500.0
    mov: str = "none"
    use_elo: bool = True
    per_tournament: bool = True
    split_phase: bool = True
    calibration_bins: int = 10
    scout_recent: int = 10
    recent: int = 10

    def __post_init__(self):
        if not 2 <= self.calibration_bins <= 50:
            raise ValueError("calibration_bins must be between 2 and 50")
        if self.scout_recent < 0 or self.recent < 0:
            raise ValueError("recent-match windows must not be negative")
        RatingParams(self.k, self.base, self.home_adv, self.mov)


JOB_COLUMNS = ("file_id", "line_no", "team_id") + tuple(c for c in REQUIRED_COLUMNS) + (
    "notes", "result", "goal_diff", "phase", "seq", "elo_pre", "elo_post", "p_win_pre")


def run_report_job(files: DataFrame, out: str, options: JobOptions = JobOptions()) -> dict[str, str]:
    """Validate, clean and rate uploaded files; write every output to a new folder in ``out``.

    Writes ``rejected`` (file_id, team_id, reason), ``matches`` (Parquet,
    the rated log), ``ratings`` (CSV), ``summary_*`` (CSV, non-empty only)
    and ``report`` (Parquet). The rated log is materialised once and every
    summary reads it back, so the fold runs once. Returns the output paths.
    """
    spark, out = files.sparkSession, version_dir(out)
    lines, checked = csv_text.accepted_lines(files)
    rejected = checked.filter(~F.col("ok")).select("file_id", "team_id", csv_text.rejection_reason().alias("reason"))
    rejected.write.parquet(f"{out}/rejected")

    clean = normalize(csv_text.bind_by_name(lines))
    tiebreak = ("file_id", "line_no")
    if options.use_elo:
        params = RatingParams(options.k, options.base, options.home_adv, options.mov)
        # The cleaned rows come from parsing file text, which is costly to
        # repeat, so they pass through the fold instead of being joined back.
        rated = rate_with_long_logs(clean, lambda: run_dir(spark, "long_logs"), params, tiebreak=tiebreak, dedupe_key=None,
                                    max_log_rows=MAX_LOG_ROWS)
    else:
        rated = match_sequence(clean, tiebreak=tiebreak).withColumns({
            c: F.lit(None).cast("double") for c in ("elo_pre", "elo_post", "p_win_pre", "opp_elo_pre", "opp_elo_post")})
    # The written table keeps the opponent ratings too, so the final ratings
    # and summaries read it instead of walking the logs again.
    stored = write_table(rated, f"{out}/matches")

    paths = {"rejected": f"{out}/rejected", "matches": f"{out}/matches"}
    if options.use_elo:
        write_ratings_csv(elo.final_ratings(stored), f"{out}/ratings")
        paths["ratings"] = f"{out}/ratings"
    parts = build_summary(stored, per_tournament=options.per_tournament, split_phase=options.split_phase,
                          bins=options.calibration_bins, scout_recent=options.scout_recent, recent=options.recent,
                          with_ratings=options.use_elo, ids=tiebreak)
    summaries = {"opponents": parts["opponents"], "maps": parts["maps"]}
    if "tournaments" in parts:
        summaries["tournaments"] = parts["tournaments"]
    write_summary_csvs({f"summary_{k}": v for k, v in summaries.items()}, out)
    report_rows(parts).write.parquet(f"{out}/report")
    paths["report"] = f"{out}/report"
    return paths


def match_report_job(spark: SparkSession, tables_dir: str, out: str | None = None,
                     options: JobOptions = JobOptions()) -> DataFrame:
    """The whole job over uploaded files; returns the rated match table as written."""
    folder = out or run_dir(spark, "match_report")
    files = read_table(spark, tables_dir, "log_files").select("file_id", "team_id", "content")
    paths = run_report_job(files, folder, options)
    return spark.read.parquet(paths["matches"]).select(*JOB_COLUMNS)
