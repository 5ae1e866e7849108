"""Scalar cleaning rules on small hand-made rows, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchlog.functions import (
    iso_timestamp, lenient_int, overtime_flag, phase_label, result_label, rnd, strip, venue_code,
)
from matchlog.operators.calibration import equal_width_bin
from matchlog.sources.csv_text import field_count, split_fields


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strip_removes_tabs_and_unicode_spaces(spark):
    assert one_column(spark, ["\t a b  ", "　x\n", None, ""], strip) == ["a b", "x", None, ""]


def test_lenient_int(spark):
    values = [" 5 ", "5.0", "5e0", "1e2", "2.5", "5d", "3+", "NA", "n/a", "-", "", None, "+7", "-0",
              "\t12\t", "9223372036854775807", "9223372036854775808", "1.5e1", "3.", "1e-2", "0x10"]
    expected = [5, 5, 5, 100, None, None, None, None, None, None, None, None, 7, 0,
                12, 9223372036854775807, None, 15, 3, None, None]
    assert one_column(spark, values, lenient_int) == expected


def test_iso_dates(spark):
    values = ["2025-08-01", " 2024-05-05", "2025-08-01 19:30", "2025-08-01T19:30:05", "2025/08/01",
              "01/08/2025", "08/01/2025", "TBD", "2024-02-30", "", None, "2025-08-01 24:00", "2025-8-1"]
    got = [None if v is None else v.isoformat(sep=" ") for v in one_column(spark, values, iso_timestamp)]
    assert got == ["2025-08-01 00:00:00", "2024-05-05 00:00:00", "2025-08-01 19:30:00", "2025-08-01 19:30:05",
                   None, None, None, None, None, None, None, None, None]


def test_result_labels(spark):
    values = ["W", " Won ", "walkover", "Lose", "l", "D", "Tie", "draw", "forfeit", "", None, "\tw\t"]
    assert one_column(spark, values, result_label) == ["W", "W", "W", "L", "L", None, None, None, None, None, None, "W"]


def test_overtime_flags(spark):
    values = ["yes", " Y", "1", "ot", "O/T", "t", "TRUE", "no", "n", "0", "F", "false", "2OT", "?", "NA", "", "1.0", None]
    expected = [True] * 7 + [False] * 5 + [None] * 6
    assert one_column(spark, values, overtime_flag) == expected


def test_venues(spark):
    values = ["home", " Home", "h", "away", "AWAY", "a ", "neutral", "N", "N/A", "?", "", None]
    assert one_column(spark, values, venue_code) == ["H", "H", "H", "A", "A", "A"] + [None] * 6


def test_phases(spark):
    values = ["SF", " semifinal ", "Semi-Final", "final", "f", "QF", "Quarterfinal", "Round of 16", "Semi",
              "Grand Final", "", None]
    assert one_column(spark, values, phase_label) == ["Knockout"] * 5 + ["Group"] * 7


def test_rounding_is_half_even(spark):
    values = [68.75, 31.25, 0.5, 1.5, 2.5]
    assert one_column(spark, values, lambda c: rnd(c, 1), "double")[:2] == [68.8, 31.2]
    assert one_column(spark, values, lambda c: rnd(c, 0), "double")[2:] == [0.0, 2.0, 2.0]


def test_equal_width_bins_are_right_closed(spark):
    values = [0.0, 0.1, 0.1000001, 0.28, 0.5, 1.0, 1.2, -0.1, None]
    assert one_column(spark, values, lambda c: equal_width_bin(c, 10), "double") == [0, 0, 1, 2, 4, 9, None, None, None]
    assert one_column(spark, [0.28], lambda c: equal_width_bin(c, 25), "double") == [6]


@pytest.mark.parametrize("line,fields", [
    ('a,"b,c",,"d ""q"" e", f ', ["a", "b,c", "", 'd "q" e', " f "]),
    ("x", ["x"]),
    ("", [""]),
    ('"",NA, ', ["", "NA", " "]),
    ("a,b,", ["a", "b", ""]),
])
def test_csv_fields(spark, line, fields):
    df = spark.createDataFrame([(line,)], "v string")
    row = df.select(split_fields(F.col("v")).alias("f"), field_count(F.col("v")).alias("n")).first()
    assert row["f"] == fields
    assert row["n"] == len(fields)


def test_elo_expressions(spark):
    from matchlog.functions.elo import elo_update, expected_score

    df = spark.createDataFrame([(1500.0, 1500.0, 1.0), (1600.0, 1500.0, 0.5)], "a double, b double, s double")
    rows = df.select(expected_score(F.col("a"), F.col("b")).alias("e"),
                     elo_update(F.col("a"), F.col("b"), F.col("s")).alias("u")).collect()
    assert rows[0]["e"] == 0.5 and rows[0]["u"]["rating_a"] == 1510.0 and rows[0]["u"]["rating_b"] == 1490.0
    assert round(rows[1]["e"], 3) == 0.64
    assert abs(rows[1]["u"]["rating_a"] + rows[1]["u"]["rating_b"] - 3100.0) < 1e-9
