"""Jobs over uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlog.sources import csv_text
from matchlog.sources.tables import read_table


def _files(spark, tables_dir):
    return read_table(spark, tables_dir, "log_files").select("file_id", "team_id", "content")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data field of every uploaded file, with its header name as written."""
    return csv_text.scan_fields(csv_text.file_lines(csv_text.headers(_files(spark, tables_dir))))


def schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file: missing, duplicated and extra header names, and the verdict."""
    return csv_text.validate_headers(csv_text.headers(_files(spark, tables_dir)))


def csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of accepted files as raw text rows bound by header name."""
    lines, _ = csv_text.accepted_lines(_files(spark, tables_dir))
    return csv_text.bind_by_name(lines)
