"""Shared fixtures: a local Spark session, table folders, and frame comparison."""

from __future__ import annotations

import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="matchlog-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("matchlog-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoint)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoint)
    yield session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def tables_mid():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tables_odd():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no table copy with odd rows")
    return path


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def to_rows(pdf: pd.DataFrame, columns, keys):
    pdf = pdf[list(columns)].astype(object).where(pdf[list(columns)].notna(), None)
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    idx = [list(columns).index(k) for k in keys]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in (r[i] for i in idx)))


def close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(actual_pdf: pd.DataFrame, expected_pdf: pd.DataFrame, keys, columns=None):
    """Row-for-row equality after sorting on ``keys``; floats within 1e-9."""
    columns = list(columns or expected_pdf.columns)
    assert list(actual_pdf.columns) == columns or set(columns) <= set(actual_pdf.columns), actual_pdf.columns
    left = to_rows(actual_pdf, columns, keys)
    right = to_rows(expected_pdf, columns, keys)
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    for a, b in zip(left, right):
        for name, x, y in zip(columns, a, b):
            assert close(x, y), f"column {name}: {x!r} != {y!r} in {a} vs {b}"


def duck_tables(tables_dir: str, names):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con
