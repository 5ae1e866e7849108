"""Loading a folder of CSV files in several deliveries equals reading the uploads at once."""

from __future__ import annotations

import pytest

from matchlog.plans import files
from matchlog.sources.store import CommittedTable
from matchlog.sources.tables import read_table
from matchlog.streaming import folders
from matchlog.streaming.folders import FolderTable
from tests.conftest import assert_same_rows


def write(uploads, folder):
    for upload in uploads:
        path = folder / f"team_id={upload['team_id']}"
        path.mkdir(parents=True, exist_ok=True)
        (path / f"file_id={upload['file_id']}.csv").write_bytes(upload["content"].encode())


@pytest.mark.parametrize("cuts", [(0, 1, 40), (13,)])
def test_any_deliveries_and_a_stop_midway_load_each_file_once(spark, tables_small, tmp_path, monkeypatch, cuts):
    uploads = read_table(spark, tables_small, "log_files").collect()[::-1]
    folder, table = tmp_path / "files", str(tmp_path / "table")
    folder.mkdir()
    (folder / "readme.txt").write_text("not a match file")
    for low, high in zip([0, *cuts], [*cuts, len(uploads)]):
        write(uploads[low:high], folder)
        FolderTable(spark, table).load_new(str(folder))
    write([{"team_id": 1, "file_id": 2, "content": "date,opponent\n1,2\n"}], folder)
    commit = CommittedTable.commit

    def stop(self, *args, **kwargs):
        if self.path.endswith("rows"):
            raise RuntimeError("stopped between the two tables")
        return commit(self, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(CommittedTable, "commit", stop)
        with pytest.raises(Exception, match="stopped between"):
            FolderTable(spark, table).load_new(str(folder))
    loaded = FolderTable(spark, table)
    rows = loaded.load_new(str(folder))
    expected = files.csv_ingest(spark, tables_small)
    assert_same_rows(rows.toPandas(), expected.toPandas(), ["file_id", "line_no"], expected.columns)
    rejected = {r["file_id"]: r["reason"] for r in loaded.rejected.current().collect()}
    bad = {r["file_id"] for r in files.schema_check(spark, tables_small).filter("not ok").collect()}
    assert loaded.rejected.current().count() == len(rejected) and set(rejected) == bad | {2} and rejected[2].startswith("missing: tournament_no")
    assert loaded.load_new(str(folder)).count() == rows.count()


def test_many_folders_are_listed_in_few_tasks(spark, tmp_path, monkeypatch):
    (tmp_path / "files").mkdir()
    write([{"team_id": i, "file_id": i, "content": "date\n"} for i in range(3)], tmp_path / "files")
    name, seen = "spark.sql.sources.parallelPartitionDiscovery.parallelism", []
    before, run = spark.conf.get(name), folders.run_available
    monkeypatch.setattr(folders, "run_available", lambda *args: (seen.append(int(spark.conf.get(name))), run(*args)))
    FolderTable(spark, str(tmp_path / "table")).load_new(str(tmp_path / "files"))
    assert seen == [4 * spark.sparkContext.defaultParallelism] and spark.conf.get(name) == before
