"""Shared fixtures: one local Spark session and the sample table folders.

The folder holding the sample tables (sf0.001, sf0.01, sf0.1 and the small
``odd`` copy with NULLs and repeats) comes from the TEST_DATA_DIR variable.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from tillroll.schemas import TABLES
from tillroll.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sample_dirs() -> list[str]:
    """The smallest scale plus the odd-rows copy, when present."""
    base = data_dir()
    out = [os.path.join(base, "sf0.001")]
    odd = os.path.join(base, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillroll-tests-")
    session = build_session(
        master="local[4]",
        shuffle_partitions=4,
        extra={
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="tillroll-run-")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each retail table as a view of its Parquet file."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 4)
    if isinstance(value, pd.Timestamp):
        return value.date()
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    if isinstance(value, datetime.datetime):
        return value.date() if (value.hour, value.minute, value.second) == (0, 0, 0) else value
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None
                         for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9):
    """Multiset equality of a Spark result and a pandas frame, column by column."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for col, va, vb in zip(cols, ra, rb):
            if isinstance(va, float) and isinstance(vb, (int, float)):
                assert math.isclose(va, float(vb), rel_tol=1e-6, abs_tol=1e-6), (col, ra, rb)
            else:
                assert va == vb, (col, ra, rb)
