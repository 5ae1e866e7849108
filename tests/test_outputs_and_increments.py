"""Writers round-trip; incremental and streaming jobs equal a full recompute."""

from __future__ import annotations

import os
import tempfile
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from matchlog.operators.forecasts import latest_state, merge_latest_state
from matchlog.plans import cleaning, outputs, ratings
from matchlog.sources.store import CommittedTable
from tests.conftest import assert_same_rows


def fresh_dir():
    return tempfile.mkdtemp(prefix="matchlog-test-")


def same(df_a, df_b, keys):
    assert_same_rows(df_a.toPandas(), df_b.toPandas(), keys, list(df_b.columns))


def test_matches_table_write_replaces_and_equals_clean_and_rated_logs(spark, tables_small):
    out = f"{fresh_dir()}/matches"
    first_count = outputs.matches_table_write(spark, tables_small, out).count()
    again = outputs.matches_table_write(spark, tables_small, out)
    assert again.count() == first_count == again.select("row_id").distinct().count()
    elo = ratings.elo_ratings(spark, tables_small)
    same(again.select(*elo.columns), elo, ["row_id"])
    clean = cleaning.clean_match_log(spark, tables_small)
    same(again.select(*clean.columns), clean, ["row_id"])


def test_ratings_csv_round_trip_and_order(spark, tables_small):
    out = outputs.export_ratings(spark, tables_small, fresh_dir())
    back = outputs.read_ratings_csv(spark, out)
    same(back, ratings.elo_final_ratings(spark, tables_small), ["team_id", "is_focal", "entity"])
    header = spark.read.text(out).filter(F.col("value").startswith("team_id")).first()
    assert header["value"] == "team_id,entity,is_focal,rating"
    ordered = spark.read.option("header", True).csv(out).collect()
    keys = [(int(r["team_id"]), -float(r["rating"])) for r in ordered]
    assert keys == sorted(keys)


def test_forecast_merge_aggregates_only_new_messages(spark):
    # Made-up messages, some without a match or model, resent or out of order.
    schema = "row_id bigint, model string, forecast_id bigint, p_win double, issued_at timestamp"
    at = [datetime(2024, 1, day) for day in range(1, 5)]
    old = [(1, "m", 1, 0.1, at[2]), (1, "m", 2, None, at[1]), (2, "m", 3, float("nan"), at[0]), (None, "m", 4, 0.4, at[0]), (5, None, 5, 0.5, at[0])]
    new = [(1, "m", 1, 0.1, at[2]), (1, "m", 6, 0.6, at[0]), (2, "m", 7, 0.7, at[0]), (None, "m", 8, 0.8, at[3]), (5, None, 5, 0.5, at[0]), (9, "m", 9, 0.9, at[0])]
    stored = latest_state(spark.createDataFrame(old, schema))
    table = spark.createDataFrame(stored.collect(), stored.schema)
    merged = merge_latest_state(table, spark.createDataFrame(new, schema))
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1
    found = {(r["row_id"], r["model"]): (r["forecast_id"], r["revisions"], sorted(r["seen_ids"])) for r in merged.collect()}
    assert found == {(1, "m"): (1, 3, [1, 2, 6]), (2, "m"): (7, 2, [3, 7]), (None, "m"): (8, 2, [4, 8]), (5, None): (5, 1, [5]), (9, "m"): (9, 1, [9])}


# Upload files made up for this test: a valid log with reordered columns, CRLF
# line ends, a byte-order mark and a quoted field; and one missing a column.
HEADER = "opponent,date,tournament_no,round,game_no,map,home_or_away,win_or_loss,ot,score,goals_for,goals_against,player_1_goals,player_2_goals,shots_for,shots_against,notes"
GOOD = ("﻿" + HEADER + "\r\n"
        "\"Rivals, FC\",2025-01-02,1,Group,1,Dome,H,W,no,2-1,2,1,1,1,5,3,first\r\n"
        "\r\n"
        "Others,2025-01-01,1,Final,2,Dome,away,L,yes,0-1,0,1,0,0,2,4,NA\r\n")
BAD = "date,opponent\n2025-01-01,Someone\n"


def test_report_job_over_made_up_files(spark):
    files = spark.createDataFrame([(1, 10, GOOD), (2, 10, BAD)], "file_id bigint, team_id bigint, content string")
    out = fresh_dir()
    paths = outputs.run_report_job(files, out)
    matches = spark.read.parquet(paths["matches"]).orderBy("seq").collect()
    assert [(r["line_no"], r["opponent"], r["seq"]) for r in matches] == [(4, "Others", 1), (2, "Rivals, FC", 2)]
    assert matches[0]["phase"] == "Knockout" and matches[0]["notes"] is None and matches[1]["notes"] == "first"
    assert matches[0]["p_win_pre"] == 0.429 and matches[1]["elo_pre"] < 1500
    rejected = spark.read.parquet(paths["rejected"]).collect()
    assert [(r["file_id"], r["reason"].startswith("missing: tournament_no")) for r in rejected] == [(2, True)]
    ratings_back = spark.read.option("header", True).csv(paths["ratings"]).collect()
    assert len(ratings_back) == 3
    report = spark.read.parquet(paths["report"])
    assert report.filter("section = 'kpis' AND label = 'Record'").first()["value"] == "1-1"


def _lines(spark, rows):
    cols = ("row_id", "team_id", "source_file", "line_no", "loaded_at", "date", "tournament_no", "round", "game_no",
            "map", "opponent", "home_or_away", "win_or_loss", "ot", "score", "goals_for", "goals_against",
            "player_1_goals", "player_2_goals", "shots_for", "shots_against", "notes")
    import datetime as dt

    full = []
    for row_id, team, day, opp, venue, res, landed in rows:
        full.append((row_id, team, "made-up.csv", row_id, dt.datetime(2025, 1, landed), f"2025-01-{day:02d}", "1",
                     "Group", str(day), "Dome", opp, venue, res, "no", "1-0", "1", "0", "1", "0", "3", "2", None))
    schema = ", ".join(f"{c} {'bigint' if c in ('row_id', 'team_id', 'line_no') else 'timestamp' if c == 'loaded_at' else 'string'}"
                       for c in cols)
    return spark.createDataFrame(full, schema)


def test_a_stored_batch_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: set(disk.getAllFiles().mkString("\n").split("\n"))
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    known, before = files(), spark.conf.get(setting)
    table = CommittedTable(spark, f"{fresh_dir()}/rated")
    table.replace_buckets(0, spark.range(1000).repartition(3, "id"), "id", list(range(32)))
    # The first write's files go in the background; those of reading back the list of buckets are tiny.
    deadline = time.time() + 10
    left = lambda: sum(os.path.getsize(f) for f in files() - known if f.endswith(".data") and os.path.exists(f))
    while left() > 2000 and time.time() < deadline:
        time.sleep(0.2)
    assert left() <= 2000 and spark.conf.get(setting) == before
    assert table.current().count() == 1000


def test_report_job_with_ratings_off(spark):
    files = spark.createDataFrame([(1, 10, GOOD)], "file_id bigint, team_id bigint, content string")
    paths = outputs.run_report_job(files, fresh_dir(), outputs.JobOptions(use_elo=False))
    matches = spark.read.parquet(paths["matches"]).orderBy("seq").collect()
    assert [r["seq"] for r in matches] == [1, 2]
    assert all(r["p_win_pre"] is None and r["elo_pre"] is None for r in matches)
    assert "ratings" not in paths
    recent = spark.read.parquet(paths["report"]).filter("section = 'recent'").collect()
    assert len(recent) == 2 and all("p " not in r["value"] for r in recent)


def test_empty_summaries_are_not_written(spark):
    full = spark.createDataFrame([(1, "x")], "team_id bigint, map string")
    empty = full.limit(0)
    folder = fresh_dir()
    got = {r["kind"]: r["rows"] for r in outputs.write_summary_csvs({"maps": full, "opponents": empty}, folder).collect()}
    assert got == {"maps": 1}
    assert not os.path.exists(f"{folder}/opponents")


def test_ratings_csv_keeps_awkward_names(spark):
    # Made-up entity names with quotes, commas, a line break, padding and an empty name.
    names = ['He said "hi", FC', "Two\nLines", "  padded  ", "", None]
    finals = spark.createDataFrame([(1, n, n is None, 1500.0 + i) for i, n in enumerate(names)],
                                   "team_id bigint, entity string, is_focal boolean, rating double")
    out = f"{fresh_dir()}/ratings"
    outputs.write_ratings_csv(finals, out)
    back = outputs.read_ratings_csv(spark, out).collect()
    assert sorted((r["entity"] is None, r["entity"] or "") for r in back) == \
        sorted((n is None, n or "") for n in names)
    text = "".join(r["value"] + "\n" for r in spark.read.text(out).collect())
    assert '"He said ""hi"", FC"' in text
