"""Stored Parquet tables.

Every reader takes the folder that holds the tables as an argument; nothing
here knows where data lives.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlog.session import keep


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def distinct_lines(lines: DataFrame, columns: Iterable[str] | None = None, key: str = "row_id") -> DataFrame:
    """One row per distinct ``key``, keeping only ``columns``.

    Lines delivered twice carry the same key and are identical copies, so a
    ``distinct`` over the projected columns keeps exactly one row per key.
    Projecting first keeps the scan narrow (only the needed Parquet columns
    are read) and lets Spark use a hash aggregate with a map-side combine;
    ``dropDuplicates`` on string columns falls back to a sort aggregate.
    """
    if columns is not None:
        cols = [key] + [c for c in columns if c != key]
        lines = lines.select(*cols)
    return lines.distinct()


def match_lines(spark: SparkSession, tables_dir: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Landed match lines, one per distinct row_id, restricted to ``columns``.

    Only lines whose row_id occurs again are compared with each other. Their
    row_ids are found first and stored, so that all other lines pass straight
    through, neither shuffled nor held in memory.
    """
    lines = read_table(spark, tables_dir, "match_rows")
    repeated = keep(lines.groupBy("row_id").count().filter("count > 1").select(F.col("row_id").alias("_repeated")), "repeated-lines")
    is_repeated = F.col("row_id").eqNullSafe(F.col("_repeated"))
    narrow = lines if columns is None else lines.select("row_id", *[c for c in columns if c != "row_id"])
    once = distinct_lines(narrow.join(repeated, is_repeated, "left_semi"))
    return narrow.join(repeated, is_repeated, "left_anti").unionByName(once)
