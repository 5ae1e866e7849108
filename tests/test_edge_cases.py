"""Awkward values, large numberings, new data on stored tables, and logs without a key, against hand-written results."""

import csv
import tempfile

import pytest
from pyspark.sql import functions as F

from matchlog.functions import lenient_int
from matchlog.operators.clean import normalize
from matchlog.operators.ordering import position_in_order
from matchlog.operators.performance import overall_kpis
from matchlog.operators.ratings import rate_logs
from matchlog.plans import forecasts, outputs, ratings
from matchlog.sources.csv_text import split_fields
from matchlog.sources.store import CommittedTable
from matchlog.sources.tables import read_table


@pytest.mark.parametrize("text,value", [
    ("1e-30", None), ("5.0000000000000000000001", None), ("2.50e1", 25), ("0.05e2", 5), ("0.05e1", None), ("1e2", 100), ("100e-2", 1),
    ("100e-3", None), ("0e-5", 0), ("-0.0", 0), (".5e1", 5), ("9223372036854775807", 2**63 - 1), ("9223372036854775808", None),
    ("9.223372036854775807e18", 2**63 - 1), ("-9223372036854775808.00", -(2**63)), ("1e400", None), ("1e99999999999999999999", None),
    (" 3. ", 3), ("00012", 12), ("+7", 7), ("5d", None), ("", None), (None, None),
])
def test_whole_numbers(spark, text, value):
    assert spark.createDataFrame([(text,)], "v string").select(lenient_int(F.col("v"))).first()[0] == value


def test_differences_and_sums_out_of_range_are_null(spark):
    rows = [(1, 1, str(2**63 - 1), "-1", "W"), (2, 1, str(2**63 - 1), "1", "L"), (3, 2, "3", "1", "W"), (4, 3, None, None, "W")]
    raw = spark.createDataFrame(rows, "row_id bigint, team_id bigint, goals_for string, goals_against string, win_or_loss string")
    clean = normalize(raw).withColumns({"player_1_goals": F.lit(0), "player_2_goals": F.lit(0)})
    assert [r.goal_diff for r in clean.orderBy("row_id").collect()] == [None, 2**63 - 2, 2, None]
    assert [(r.goals_for, r.goal_diff) for r in overall_kpis(clean).orderBy("team_id").collect()] == [(None, None), (3, 2), (0, 0)]


def test_quoted_lines_equal_the_csv_module(spark):
    lines = ['a,5" b,c', '"a""b",c', '"open, no end', '"a"b,c', 'a,"b" ,c', '""', '"",', 'x,"' + '""' * 50_000 + '",y', ' "a,b"', None, "plain, text"]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "v string").select(split_fields(F.col("v"))).collect()]
    assert got == [None if x is None else next(csv.reader([x])) for x in lines]


@pytest.mark.parametrize("keys", [("g",), ()])
def test_numbering_of_many_wide_rows(spark, keys):
    n = 1_200_000
    rows = spark.range(0, n, 1, 6).select(
        F.xxhash64("id").alias("v"), "id", (F.col("id") % 3).alias("g"), F.repeat(F.hex("id"), 3).alias("words"), F.lit("text").alias("more"))
    got = position_in_order(rows, keys, [F.col("v"), F.col("id")], "pos").groupBy(*keys).agg(
        F.count("*"), F.min("pos"), F.max("pos"), F.count_distinct("pos"))
    size = n // 3 if keys else n
    assert {tuple(r)[-4:] for r in got.collect()} == {(size, 1, size, size)}


@pytest.fixture(scope="module")
def landed(spark, tables_small):
    """Folders with the first part of the match lines and with all of them; late lines land in the second part."""
    folder = tempfile.mkdtemp(prefix="matchlog-test-")
    lines = read_table(spark, tables_small, "match_rows")
    cut = lines.selectExpr("percentile_approx(unix_micros(loaded_at), 0.6)").first()[0]
    messages = read_table(spark, tables_small, "forecasts")
    for name, share in (("part", F.unix_micros("loaded_at") <= cut), ("all", F.lit(True))):
        lines.filter(share).write.parquet(f"{folder}/{name}/match_rows.parquet")
        messages.filter((F.col("forecast_id") % 2 == 0) | F.lit(name == "all")).write.parquet(f"{folder}/{name}/forecasts.parquet")
    return folder


def test_one_log_without_a_key(spark, tables_small):
    got = ratings.single_log_ratings(spark, tables_small).toPandas().sort_values("seq")
    assert list(got["seq"]) == list(range(1, len(got) + 1)) and got["row_id"].is_unique
    assert got["elo_pre"].iloc[0] == 1500 and (got["elo_pre"].to_numpy()[1:] == got["elo_post"].to_numpy()[:-1]).all()
    assert rate_logs(normalize(read_table(spark, tables_small, "match_rows").limit(0)), keys=()).count() == 0


def test_rating_gaps(spark, tables_small):
    got = ratings.head_to_head_trend(spark, tables_small).toPandas().sort_values(["team_id", "opponent", "seq"])
    for _, pair in got.groupby(["team_id", "opponent"]):
        gaps = pair["rating_gap"].to_numpy()
        assert list(pair["meeting_no"]) == list(range(1, len(pair) + 1))
        assert abs(pair["gap_since_first"].to_numpy() - (gaps - gaps[0])).max() < 1e-9
        assert pair["gap_change"].isna().sum() == 1 and abs(pair["gap_change"].sum() - (gaps[-1] - gaps[0])) < 1e-6


def test_supplied_probabilities(spark, tables_small):
    got = forecasts.supplied_probability_summary(spark, tables_small).toPandas()
    assert not got.duplicated(["team_id", "model"]).any() and got["nonempty"].between(0, 10).all()
    pairs = forecasts.latest(spark, tables_small).join(
        normalize(read_table(spark, tables_small, "match_rows")).select("row_id", "team_id", "result").distinct(), "row_id").toPandas()
    pairs = pairs[pairs["p_win"].notna()]
    pairs["error"] = (pairs["p_win"] - (pairs["result"] == "W")) ** 2
    plain = pairs.groupby(["team_id", "model"])["error"].agg(["count", "mean"])
    for r in got.itertuples():
        n, brier = plain.loc[(r.team_id, r.model)] if (r.team_id, r.model) in plain.index else (0, None)
        assert r.n == n and (n == 0 or abs(r.brier - brier) < 1e-9)


def test_report_without_ratings_can_run_twice(spark, tables_small):
    files = read_table(spark, tables_small, "log_files").select("file_id", "team_id", "content")
    out = tempfile.mkdtemp(prefix="matchlog-test-")
    for _ in range(2):
        paths = outputs.run_report_job(files, out, outputs.JobOptions(use_elo=False))
    values = [r.value for r in spark.read.parquet(paths["report"]).filter("section = 'form'").collect()]
    assert values and all(v.replace("-", "").isdigit() for v in values)
    matches = spark.read.parquet(paths["matches"]).groupBy("team_id").agg(F.max("seq").alias("last"), F.count("*").alias("n"))
    assert matches.filter("last <> n").isEmpty()


def test_rerun_replaces_the_stored_match_table(spark, tables_small):
    out = tempfile.mkdtemp(prefix="matchlog-test-")
    for _ in range(2):
        outputs.matches_table_write(spark, tables_small, out)
    stored = CommittedTable(spark, out).current()
    assert stored.count() == read_table(spark, tables_small, "match_rows").select("row_id").distinct().count()


def test_lines_without_copies_are_not_shuffled(spark, tmp_path):
    from matchlog.sources.tables import match_lines

    ids = [5, 3, None, 9, 1, 7, 3, None, 2, 8]
    spark.createDataFrame([(i, "a") for i in ids], "row_id bigint, opponent string").coalesce(1).write.parquet(str(tmp_path / "match_rows.parquet"))
    found = [r["row_id"] for r in match_lines(spark, str(tmp_path), ["opponent"]).collect()]
    assert found[:6] == [5, 9, 1, 7, 2, 8] and set(found[6:]) == {3, None} and len(found) == 8
