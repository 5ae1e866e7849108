"""CSV scan, header validation and ingestion against Python's csv module."""

from __future__ import annotations

import csv

import pandas as pd
import pytest

from matchlog.functions.text import NULL_TOKENS
from matchlog.plans import files
from matchlog.schema import REQUIRED_COLUMNS
from matchlog.sources import csv_text
from matchlog.sources.tables import read_table
from tests.conftest import assert_same_rows


def parse(line: str) -> list[str]:
    return next(csv.reader([line])) if line else [""]


def brute_force(uploads: pd.DataFrame):
    checks, cells, rows = [], [], []
    for f in uploads.itertuples():
        content = f.content[1:] if f.content.startswith("﻿") else f.content
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in content.split("\n")]
        names = parse(lines[0])
        missing = [c for c in REQUIRED_COLUMNS if c not in names]
        duplicated = list(dict.fromkeys(n for n in names if names.count(n) > 1))
        extra = list(dict.fromkeys(n for n in names if n not in REQUIRED_COLUMNS))
        ok = not missing and not duplicated
        checks.append({"file_id": f.file_id, "team_id": f.team_id, "ok": ok, "missing": missing,
                       "duplicated": duplicated, "extra": extra})
        for no, line in enumerate(lines[1:], start=2):
            if line == "":
                continue
            fields = parse(line)

            def value(i):
                v = fields[i] if i < len(fields) else None
                return None if v in NULL_TOKENS else v

            for pos, name in enumerate(names, start=1):
                cells.append({"file_id": f.file_id, "line_no": no, "col_pos": pos, "col_name": name, "value": value(pos - 1)})
            if ok:
                row = {"file_id": f.file_id, "team_id": f.team_id, "line_no": no}
                for c in (*REQUIRED_COLUMNS, "notes"):
                    row[c] = value(names.index(c)) if c in names else None
                rows.append(row)
    return pd.DataFrame(checks), pd.DataFrame(cells), pd.DataFrame(rows)


@pytest.fixture(scope="module", params=["tables_small", "tables_odd"])
def case(request, spark):
    tables = request.getfixturevalue(request.param)
    uploads = read_table(spark, tables, "log_files").select("file_id", "team_id", "content").toPandas()
    return tables, brute_force(uploads)


def test_schema_check(spark, case):
    tables, (checks, _, _) = case
    got = files.schema_check(spark, tables).toPandas()
    assert_same_rows(got, checks, ["file_id"], list(got.columns))


def test_csv_scan(spark, case):
    tables, (_, cells, _) = case
    got = files.csv_scan(spark, tables).toPandas()
    assert_same_rows(got, cells, ["file_id", "line_no", "col_pos"], list(got.columns))


def test_csv_ingest(spark, case):
    tables, (_, _, rows) = case
    got = files.csv_ingest(spark, tables).toPandas()
    assert_same_rows(got, rows, ["file_id", "line_no"], list(got.columns))


def test_report_job_rows_equal_a_plain_walk_over_ingested_lines(spark, case):
    import tempfile

    from pyspark.sql import functions as F

    from matchlog.operators.clean import normalize
    from matchlog.plans import outputs
    from tests import brute_force as bf

    tables, _ = case
    ingested = normalize(files.csv_ingest(spark, tables))
    # The plain walk breaks ties by row_id; file_id and line_no fold into one id in the same order.
    keyed = ingested.withColumn("row_id", F.col("file_id") * 10_000_000 + F.col("line_no")).toPandas()
    walked = bf.walk(keyed)
    job = outputs.match_report_job(spark, tables, tempfile.mkdtemp(prefix="matchlog-test-"))
    got = job.withColumn("row_id", F.col("file_id") * 10_000_000 + F.col("line_no")).toPandas()
    cols = ["row_id", "team_id", "seq", "opponent", "home_or_away", "result", "elo_pre", "elo_post", "p_win_pre"]
    assert_same_rows(got[cols], walked[cols], ["row_id"], cols)
    assert len(got) == len(ingested.toPandas())


def test_carriage_returns_within_a_line_are_text(spark):
    content = "\n".join([",".join([*REQUIRED_COLUMNS, "notes"]), 'x\ry,"c"', "x\ry,c", '"p\rq","a ""b"" \ue000",\r', '"open\r,x', "\r"]) + "\n"
    scanned = csv_text.scan_fields(csv_text.file_lines(csv_text.headers(
        spark.createDataFrame([(1, 2, content)], "file_id bigint, team_id bigint, content string")))).filter("col_pos <= 3").collect()
    lines = {no: [r["value"] for r in sorted(scanned, key=lambda r: r["col_pos"]) if r["line_no"] == no] for no in range(2, 7)}
    assert lines == {2: ["x\ry", "c", None], 3: ["x\ry", "c", None], 4: ["p\rq", 'a "b" \ue000', None], 5: ["open\r,x", None, None], 6: []}
