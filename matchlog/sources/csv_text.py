"""Uploaded CSV files stored as text: scan, header validation and ingestion.

A file is one row holding its whole content. The header is parsed from the
file's own row, so validation needs no join; the content is then split
into lines with ``split``/``posexplode`` (LF or CRLF) carrying the header
names along, and fields are split on commas outside double quotes
(standard quoting, doubled quotes inside). Header names compare as
written. Files are processed in parallel.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlog.functions.text import NULL_TOKENS, null_tokens_to_null
from matchlog.schema import REQUIRED_COLUMNS

INGEST_COLUMNS = REQUIRED_COLUMNS + ("notes",)


def parse_line(line: str) -> list[str]:
    """The fields of one CSV line; a carriage return within it is ordinary text.

    The csv reader takes a bare carriage return for a line end, so a character
    that the line doesn't hold stands in for it.
    """
    if "\r" not in line:
        return next(csv.reader([line]), [""])
    stand_in = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in line)
    return [field.replace(stand_in, "\r") for field in next(csv.reader([line.replace("\r", stand_in)]))]


@F.pandas_udf(T.ArrayType(T.StringType()))
def _quoted_fields(lines: pd.Series) -> pd.Series:
    csv.field_size_limit(2**31 - 1)
    return lines.map(lambda line: None if line is None else parse_line(line))


def field_count(line: Column) -> Column:
    """Number of fields on a CSV line."""
    return F.size(split_fields(line))


def split_fields(line: Column) -> Column:
    """The fields of one CSV line as an array of strings.

    Quoting is standard: a field that starts with a double quote ends at the
    next single one, and doubled quotes inside stand for one; a quote further
    on in a field is ordinary text. Text is otherwise kept verbatim, spaces
    included. Lines without any quote, the common case, are split on commas;
    only quoted lines go to Python's csv reader, in Arrow batches.
    """
    quoted = F.instr(line, '"') > 0
    return F.when(quoted, _quoted_fields(F.when(quoted, line))).otherwise(F.split(line, ",", -1))


def headers(files: DataFrame) -> DataFrame:
    """Per file, the header names as written, keeping the content.

    A leading byte-order mark is dropped before the header is read; the
    header is the file's first line, read from the file's own row.
    """
    content = F.regexp_replace(F.col("content"), "^\ufeff", "")
    head = F.regexp_replace(F.regexp_extract(content, "^([^\n]*)", 1), "\r$", "")
    return files.select("file_id", "team_id", content.alias("content"), split_fields(head).alias("names"))


def file_lines(heads: DataFrame) -> DataFrame:
    """Non-blank data lines (after the header) of every file, with the file's header names.

    Lines end at LF or CRLF; ``line_no`` is the physical 1-based line number,
    the header being line 1. Returns (file_id, team_id, names, line_no, fields).
    """
    lines = heads.select("file_id", "team_id", "names",
                         F.posexplode(F.split("content", "\n", -1)).alias("_pos", "_raw"))
    text = F.regexp_replace(F.col("_raw"), "\r$", "")
    data = lines.select("file_id", "team_id", "names", (F.col("_pos") + 1).cast("bigint").alias("line_no"),
                        text.alias("_text"))
    data = data.filter((F.col("line_no") > 1) & (F.col("_text") != ""))
    return data.select("file_id", "team_id", "names", "line_no", split_fields(F.col("_text")).alias("fields"))


def validate_headers(heads: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Per file: ok, missing required names, duplicated names and extra names.

    Names compare exactly. ``missing`` follows the required order;
    ``duplicated`` lists each repeated name once in order of first
    occurrence; ``extra`` lists the non-required names once each, in header
    order. A file is ok when nothing is missing or duplicated.
    """
    req = F.array(*[F.lit(c) for c in required])
    names = F.col("names")
    missing = F.filter(req, lambda r: ~F.array_contains(names, r))
    duplicated = F.array_distinct(F.filter(names, lambda x: F.size(F.filter(names, lambda y: y == x)) > 1))
    extra = F.array_distinct(F.filter(names, lambda x: ~F.array_contains(req, x)))
    return heads.select(
        "file_id", "team_id",
        ((F.size(missing) == 0) & (F.size(duplicated) == 0)).alias("ok"),
        missing.alias("missing"), duplicated.alias("duplicated"), extra.alias("extra"),
    )


def rejection_reason() -> Column:
    """Readable reason for a rejected file, from its verdict columns."""
    return F.concat_ws(
        "; ",
        F.when(F.size("missing") > 0, F.concat(F.lit("missing: "), F.array_join("missing", ", "))),
        F.when(F.size("duplicated") > 0, F.concat(F.lit("duplicated: "), F.array_join("duplicated", ", "))),
    )


def scan_fields(lines: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """One row per data line and header position: (file_id, line_no, col_pos, col_name, value)."""
    cells = F.transform(
        F.sequence(F.lit(1), F.size("names")),
        lambda i: F.struct(i.alias("col_pos"), F.element_at("names", i).alias("col_name"),
                           F.when(i <= F.size("fields"), F.element_at("fields", i)).alias("value")),
    )
    return lines.select("file_id", "line_no", F.inline(cells)).select(
        "file_id", "line_no", F.col("col_pos").cast("int").alias("col_pos"), "col_name",
        null_tokens_to_null(F.col("value"), tokens).alias("value"),
    )


def bind_by_name(lines: DataFrame, columns: Sequence[str] = INGEST_COLUMNS, tokens=NULL_TOKENS) -> DataFrame:
    """Data lines with fields bound to ``columns`` by header name.

    Missing trailing fields and null tokens are null; a column the header
    lacks (such as ``notes``) is null; other extra columns are dropped. The
    caller passes only lines of accepted files.
    """
    def bound(c: str) -> Column:
        pos = F.array_position("names", F.lit(c)).cast("int")
        value = F.when((pos > 0) & (pos <= F.size("fields")), F.element_at("fields", F.greatest(pos, F.lit(1))))
        return null_tokens_to_null(value, tokens)

    return lines.select("file_id", "team_id", "line_no", *[bound(c).alias(c) for c in columns])


def accepted_lines(files: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS):
    """(data lines of accepted files, per-file header verdicts).

    The verdict filter is evaluated on each file's own row, before its
    lines are exploded.
    """
    heads = headers(files)
    checked = validate_headers(heads, required)
    verdict = F.size(F.filter(F.array(*[F.lit(c) for c in required]),
                              lambda r: ~F.array_contains(F.col("names"), r))) == 0
    unique = F.size(F.array_distinct("names")) == F.size("names")
    return file_lines(heads.filter(verdict & unique)), checked
