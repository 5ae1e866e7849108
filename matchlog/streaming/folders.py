"""Loading CSV files from a folder that keeps receiving new ones."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlog.sources import csv_text
from matchlog.sources.store import CommittedTable
from matchlog.streaming.sources import run_available

# Where a file's path names its team and the file itself.
TEAM_IN_PATH, FILE_IN_PATH = r"team_id=(\d+)", r"file_id=(\d+)"


class FolderTable:
    """The raw match rows of all CSV files found in a folder so far, stored at ``path``.

    ``rows`` holds the data lines of accepted files, ``rejected`` the other
    files with their reasons. Which files have been read is kept beside them,
    in the progress log of a Spark file stream: it lists a batch's files before
    they are read, so a run that stopped midway is repeated with the same files
    and publishes each of them once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.rows = CommittedTable(spark, f"{self.path}/rows")
        self.rejected = CommittedTable(spark, f"{self.path}/rejected")

    def _publish(self, files: DataFrame, batch_id: int) -> None:
        lines, checked = csv_text.accepted_lines(files)
        if not self.rejected.committed(batch_id):
            reasons = checked.filter(~F.col("ok")).select("file_id", "team_id", csv_text.rejection_reason().alias("reason"))
            self.rejected.commit(batch_id, reasons, append=True)
        if not self.rows.committed(batch_id):
            self.rows.commit(batch_id, csv_text.bind_by_name(lines), append=True)

    @contextmanager
    def _listed_in_few_tasks(self):
        """Let Spark list many folders in a few tasks; by default it starts one per folder, which takes far longer than listing it."""
        name, tasks = "spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * self.spark.sparkContext.defaultParallelism
        before = self.spark.conf.get(name)
        self.spark.conf.set(name, str(tasks))
        try:
            yield
        finally:
            self.spark.conf.set(name, before)

    def load_new(self, folder: str, files_per_batch: int = 100_000) -> DataFrame | None:
        """Load the files under ``folder`` that no earlier run has loaded; returns all rows, or None before the first file.

        A file's path must name its team and itself, as in
        ``team_id=7/file_id=12.csv``; other files are passed over. A file is
        known by its path: one that changes later isn't read again.
        """
        with self._listed_in_few_tasks():
            self._load(folder, files_per_batch)
        return self.rows.current()

    def _load(self, folder: str, files_per_batch: int) -> None:
        name = F.col("_metadata.file_path")
        number = lambda pattern: F.regexp_extract(name, pattern, 1).try_cast("bigint")
        stream = (self.spark.readStream.option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", "36500d")
                  .text(folder, wholetext=True, recursiveFileLookup=True))
        files = stream.select(number(FILE_IN_PATH).alias("file_id"), number(TEAM_IN_PATH).alias("team_id"), F.col("value").alias("content"))
        named = files.filter("file_id is not null and team_id is not null")
        run_available(named.writeStream.foreachBatch(self._publish), f"{self.path}/progress")
