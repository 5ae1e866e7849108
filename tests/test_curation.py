"""Repaired dates, merged names, repeated uploads and contradictions: against SQL and by hand."""

from __future__ import annotations

import pytest

from matchlog.operators import curation as ops
from matchlog.plans import curation
from matchlog.sources.store import CommittedTable
from tests.conftest import assert_same_rows, duck_tables

CASES = [
    (curation.date_format_repair, curation.DATE_FORMAT_REPAIR_SQL, ["row_id"]),
    (curation.opponent_identity, curation.OPPONENT_IDENTITY_SQL, ["opponent"]),
    (curation.reupload_duplicates, curation.REUPLOAD_DUPLICATES_SQL, ["row_id"]),
    (curation.match_consistency_audit, curation.MATCH_CONSISTENCY_AUDIT_SQL, ["row_id", "check_name"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_mid", "tables_odd"])
def test_job_matches_sql(spark, request, which, job, sql, keys):
    tables_dir = request.getfixturevalue(which)
    expected = duck_tables(tables_dir, ["match_rows"]).execute(sql).df()
    actual = job(spark, tables_dir).toPandas()
    assert len(actual)
    assert_same_rows(actual, expected, keys, columns=list(actual.columns))


def test_slashed_dates_follow_the_log(spark):
    rows = [(1, 1, "25/12/2024"), (2, 1, "03/04/2025"), (3, 2, "03/04/2025"), (4, 2, " 2025/08/01\t"), (5, 2, "31/31/2025"), (6, 3, None), (7, 3, "TBD")]
    lines = spark.createDataFrame(rows, "row_id bigint, team_id bigint, date string")
    found = {r.row_id: (r.date and r.date.strftime("%Y-%m-%d"), r.day_first) for r in ops.repair_dates(lines).collect()}
    assert found == {1: ("2024-12-25", True), 2: ("2025-04-03", True), 3: ("2025-03-04", False), 4: ("2025-08-01", False),
                     5: (None, False), 6: (None, None), 7: (None, None)}


def test_contradictions_by_exact_value(spark):
    big = 2**63 - 1
    rows = [
        (1, 1, "W", "1-2", 1, 2, 1, 0), (2, 1, "L", " 02 : 1 ", 2, 1, None, 5), (3, 1, None, "0-0", 0, 0, big, big),
        (4, 1, "W", "9" * 50 + "-0", 3, 0, 1, 1), (5, 1, "W", "3-0 ot", 1, 0, 1, 0), (6, 1, "W", "7-0", None, 0, 9, 9),
    ]
    clean = spark.createDataFrame(rows, "row_id bigint, team_id bigint, result string, score string, goals_for bigint, goals_against bigint, "
                                        "player_1_goals bigint, player_2_goals bigint")
    found = {(r.row_id, r.check_name) for r in ops.contradictions(clean).collect()}
    assert found == {(1, "result_goals"), (2, "result_goals"), (3, "player_goals"), (4, "score_goals")}


def test_curated_log_and_dropped_rows_make_up_all_rows(spark, tables_small, tmp_path):
    for _ in range(2):
        log = curation.curated_match_log_job(spark, tables_small, str(tmp_path)).toPandas()
    dropped = CommittedTable(spark, f"{tmp_path}/dropped").current().toPandas()
    con = duck_tables(tables_small, ["match_rows"])
    everything = [r[0] for r in con.execute("SELECT DISTINCT row_id FROM match_rows").fetchall()]
    assert sorted([*log["row_id"], *dropped["row_id"]]) == sorted(everything)
    names = dict(con.execute(f"SELECT opponent, opponent_name FROM ({curation.OPPONENT_IDENTITY_SQL})").fetchall())
    dates = con.execute(curation.DATE_FORMAT_REPAIR_SQL).df().set_index("row_id")["date"]
    raw = dict(con.execute("SELECT DISTINCT row_id, opponent FROM match_rows").fetchall())
    assert all((names[raw[i]] if raw[i] is not None else None) == o for i, o in zip(log["row_id"], log["opponent"]))
    assert (log.set_index("row_id")["date"].fillna(0) == dates.loc[log["row_id"]].fillna(0)).all()
    for _, team in log.groupby("team_id"):
        assert sorted(team["seq"]) == list(range(1, len(team) + 1))
        in_order = team.sort_values("seq")
        assert (in_order["elo_pre"].iloc[1:].to_numpy() == in_order["elo_post"].iloc[:-1].to_numpy()).all()
