"""A Parquet table whose versions are published by commit records.

Each batch writes into a fresh folder: a complete new version, rows added to
the current one, or new content for some of its buckets; only when that write has finished is a
commit record (batch id, folder, schema, and the folders that make up the
table) appended under ``_commits``. Readers take the highest committed batch. A
batch that stopped midway left no record, so running it again simply
writes another folder; a batch that committed is skipped on rerun. This
gives restartable, exactly-once batch merges on any file system Spark
writes to, with Spark's own writers only. Folders of failed attempts are
left in place for the operator to remove.
"""

from __future__ import annotations

import json
import uuid
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = "batch_id bigint, folder string, schema string, parts string, landed string"

BUCKETS = 32
_FOLDER = "/_bucket="
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_removed(spark: SparkSession):
    """Let Spark remove the shuffle files of what runs in here as soon as it has ended.

    Otherwise they stay until the driver collects garbage, and those of many
    batches add up to several times the table.
    """
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _number(part: str) -> int | None:
    """The bucket that a part of a table holds, or None if it isn't in buckets."""
    return int(part.split(_FOLDER)[1]) if _FOLDER in part else None


def _new_folder(batch_id: int) -> str:
    return f"v{batch_id:09d}-{uuid.uuid4().hex[:12]}"


class CommittedTable:
    """Versioned Parquet table at ``path`` with a commit log.

    One writer at a time: the object remembers the commits it has read or
    made; a restarted job builds a new object and reads the log again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._known = None

    def _commits(self):
        """Commit records, read once per table object and extended by its own commits."""
        if self._known is None:
            try:
                rows = self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.path}/_commits").collect()
            except AnalysisException as e:
                if e.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._known = sorted(((r["batch_id"], r["folder"], r["schema"], json.loads(r["parts"]), r["landed"]) for r in rows),
                                 key=lambda r: r[0])
        return self._known

    def committed(self, batch_id: int) -> bool:
        """Whether ``batch_id`` has been committed."""
        return any(r[0] == batch_id for r in self._commits())

    def last_batch(self) -> int | None:
        """The highest committed batch id, or None."""
        commits = self._commits()
        return commits[-1][0] if commits else None

    def next_batch(self) -> int:
        """The id for a batch after all committed ones."""
        commits = self._commits()
        return commits[-1][0] + 1 if commits else 0

    def landed(self) -> str | None:
        """How far the committed batches reach, as recorded by their ``commit``."""
        return max((c[4] for c in self._commits() if c[4]), default=None)

    def current(self) -> DataFrame | None:
        """The latest committed version, or None before the first commit."""
        commits = self._commits()
        return self._read(commits[-1][3]) if commits else None

    def _read(self, parts: list[str]) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(self._commits()[-1][2]))
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{p}" for p in parts]) if parts else self.spark.createDataFrame([], schema)

    def touched(self, rows: DataFrame, key: str) -> list[int]:
        """The buckets that hold the ``key`` values of ``rows``; all of them if the current version isn't in buckets."""
        commits = self._commits()
        if commits and not all(_FOLDER in p for p in commits[-1][3]):
            return list(range(BUCKETS))
        return sorted(r[0] for r in rows.select(_bucket(key)).distinct().collect())

    def within(self, buckets: list[int]) -> DataFrame | None:
        """The latest version's rows in ``buckets``, reading only those; None before the first commit."""
        commits = self._commits()
        return self._read([p for p in commits[-1][3] if _number(p) in {None, *buckets}]) if commits else None

    def replace_buckets(self, batch_id: int, rows: DataFrame, key: str, buckets: list[int], landed: str | None = None) -> DataFrame:
        """Publish ``rows`` as the whole new content of ``buckets``; the others stay as they are, files included.

        Rows are spread by bucket before they are written, and Spark splits a
        bucket that is much larger than the rest.
        """
        folder = _new_folder(batch_id)
        name = _FOLDER.strip("/=")
        with _shuffles_removed(rows.sparkSession):
            rows.withColumn(name, _bucket(key)).hint("rebalance", name).write.partitionBy(name).parquet(f"{self.path}/{folder}")
        written = self.spark.read.schema(f"{name} int").parquet(f"{self.path}/{folder}").distinct().collect()
        commits = self._commits()
        kept = [p for p in commits[-1][3] if _number(p) not in {None, *buckets}] if commits else []
        self._publish(batch_id, folder, rows.schema.json(), kept + [f"{folder}{_FOLDER}{r[0]}" for r in written], landed)
        return self.current()

    def commit(self, batch_id: int, rows: DataFrame, append: bool = False, landed: str | None = None) -> DataFrame:
        """Write ``rows`` for batch ``batch_id`` and publish; returns the table as read back.

        By default ``rows`` is the complete new version. With ``append`` the
        rows are added to the current version: only the new folder is
        written, and the commit record lists it beside the earlier ones.
        ``landed`` notes up to which landing time rows have been merged.
        """
        folder = _new_folder(batch_id)
        rows.write.mode("errorifexists").parquet(f"{self.path}/{folder}")
        commits = self._commits()
        self._publish(batch_id, folder, rows.schema.json(), (commits[-1][3] if append and commits else []) + [folder], landed)
        return self.current()

    def _publish(self, batch_id: int, folder: str, schema_json: str, parts: list[str], landed: str | None) -> None:
        record = self.spark.createDataFrame([(batch_id, folder, schema_json, json.dumps(parts), landed)], _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(f"{self.path}/_commits")
        commits = self._commits()
        commits.append((batch_id, folder, schema_json, parts, landed))
        commits.sort(key=lambda r: r[0])
