"""What the report says, for a log small enough to work out by hand."""

from __future__ import annotations

import os

import pytest

from matchlog.operators.ratings import rate_logs
from matchlog.plans import outputs
from matchlog.plans.summary import build_summary, nest_summary, report_rows

SCHEMA = ("row_id bigint, team_id bigint, date timestamp_ntz, tournament_no bigint, game_no bigint, opponent string, home_or_away string, result string, "
          "map string, score string, ot boolean, goals_for bigint, goals_against bigint, player_1_goals bigint, player_2_goals bigint, phase string")


@pytest.fixture(scope="module")
def parts(spark):
    # Made-up matches: at home to Reds, against Blues on neutral ground, at home to Reds again.
    rows = [(1, 7, "2025-01-01", 1, 1, "Reds", "H", "W", "Park", "3-1", False, 3, 1, 2, 1, "Group"),
            (2, 7, "2025-01-02", 1, 2, "Blues", None, "L", "Hill", "0-2", False, 0, 2, 0, 0, "Group"),
            (3, 7, "2025-01-03", 2, 1, "Reds", "H", "W", "Park", "2-1", True, 2, 1, 0, 2, "Knockout")]
    text = SCHEMA.replace("timestamp_ntz", "string")
    log = spark.createDataFrame(rows, text).selectExpr("* except (date)", "cast(date as timestamp_ntz) date")
    return build_summary(rate_logs(log))


def test_report_sections(parts):
    found = {}
    for r in sorted(report_rows(parts).collect(), key=lambda r: r["rank"]):
        found.setdefault(r["section"], []).append((r["label"], r["value"]))
    assert found == {
        "kpis": [("Games", "3"), ("Record", "2-1"), ("Win rate", "66.7%"), ("Goal difference", "+1"), ("Goals per game", "1.67"),
                 ("Player 1 share", "40.00%"), ("Player 2 share", "60.00%"), ("Current rating", "1507")],
        "opponent": [("Reds", "2-0 · 100.0%"), ("Blues", "0-1 · 0.0%")],
        "map": [("Park", "2-0 · 100.0%"), ("Hill", "0-1 · 0.0%")],
        "tournament": [("1", "1-1 · 50.0%"), ("2", "1-0 · 100.0%")],
        "phase": [("Group", "1-1 · 50.0%"), ("Knockout", "1-0 · 100.0%")],
        "venue": [("H", "2-0 · 100.0%"), ("Unknown", "0-1 · 0.0%")],
        "form": [("Recent form", "2-1 · mean p 55.5% · expected 1.66 · +0.34")],
        "ratings": [("Blues", "1510"), ("team", "1507"), ("Reds", "1483")],
        "recent": [("2025-01-03 vs Reds", "W · p 58%"), ("2025-01-02 vs Blues", "L · p 51% · up-loss"), ("2025-01-01 vs Reds", "W · p 57%")],
        "calibration": [("(0.50, 0.60]", "n 3 · mean 55.5% · rate 66.7% · gap 11.2")],
        "scouting": [("Reds", "2 met · 2 W · 100% · last W 2025-01-03"), ("Blues", "1 met · 0 W · 0% · last L 2025-01-02")],
    }


def test_calibration_summary(parts):
    assert [tuple(r) for r in parts["calibration"].collect()] == [(7, 3, 0.2072, 10, 1)]


def test_summary_bundle(parts):
    [bundle] = nest_summary(parts).collect()
    assert bundle["team_id"] == 7 and (bundle["overall"]["games"], bundle["overall"]["goal_diff"]) == (3, 1)
    assert {r["opponent"]: (r["wins"], r["goals_for"]) for r in bundle["opponents"]} == {"Reds": (2, 5), "Blues": (0, 0)}
    assert [len(bundle[name]) for name in ("maps", "tournaments", "phases", "home_away", "ranks", "recent", "ratings", "scouting", "form")] == [2, 2, 2, 2, 10, 3, 3, 2, 1]


def test_a_missing_goal_difference_is_not_text(spark, parts):
    from matchlog.operators.report import kpi_section

    cards = kpi_section(parts["overall"].selectExpr("* except (goal_diff)", "cast(null as bigint) goal_diff"), None).collect()
    assert {r["label"]: r["value"] for r in cards}["Goal difference"] is None


@pytest.mark.skipif("SAMPLE_LOG" not in os.environ, reason="SAMPLE_LOG names no CSV file with the sample log")
def test_published_figures_of_the_sample_log(spark, tmp_path):
    with open(os.environ["SAMPLE_LOG"], encoding="utf-8") as file:
        uploads = spark.createDataFrame([(1, 1, file.read())], "file_id bigint, team_id bigint, content string")
    paths = outputs.run_report_job(uploads, str(tmp_path))
    shown = {(r["section"], r["label"]): r["value"] for r in spark.read.parquet(paths["report"]).collect()}
    cards = {label: value for (section, label), value in shown.items() if section == "kpis"}
    assert cards == {"Games": "48", "Record": "38-10", "Win rate": "79.2%", "Goal difference": "+56", "Goals per game": "2.21",
                     "Player 1 share": "53.77%", "Player 2 share": "46.23%", "Current rating": "1664"}
    assert shown["form", "Recent form"] == "10-0 · mean p 71.0% · expected 7.10 · +2.90"
    ratings = {r["entity"]: round(r["rating"]) for r in outputs.read_ratings_csv(spark, paths["ratings"]).collect()}
    assert ratings == {None: 1664, "Wario": 1504, "Waluigi": 1492, "Yoshi": 1480, "Daisy": 1474, "Mario": 1473, "DK": 1467, "Luigi": 1446}
    bins = [(label, value.split(" · gap")[0]) for (section, label), value in shown.items() if section == "calibration"]
    assert sorted(bins) == [("(0.40, 0.50]", "n 5 · mean 47.9% · rate 100.0%"), ("(0.50, 0.60]", "n 15 · mean 54.3% · rate 60.0%"),
                            ("(0.60, 0.70]", "n 20 · mean 66.4% · rate 80.0%"), ("(0.70, 0.80]", "n 7 · mean 73.8% · rate 100.0%"),
                            ("(0.80, 0.90]", "n 1 · mean 81.8% · rate 100.0%")]
    stored = spark.read.parquet(paths["matches"])
    assert build_summary(stored, ids=("file_id", "line_no"))["calibration"].first()["brier"] == 0.1912
