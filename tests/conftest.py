"""Shared fixtures: one local Spark session and DuckDB over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from tallysheet.schemas import TABLES
from tallysheet.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, app_name="tallysheet-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with a view per table of ``folder``, under the table's name."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    """One comparable form for values coming from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return canon(v.item())
    return v


def spark_rows(df) -> tuple[list[str], collections.Counter]:
    rows = df.collect()
    cols = df.columns
    return cols, collections.Counter(tuple(canon(r[c]) for c in cols) for r in rows)


def assert_same(df, sql: str, folder: str):
    """The Spark result equals the SQL result over the same tables, as multisets of rows."""
    cols, got = spark_rows(df)
    rel = duck(folder).sql(sql)
    assert list(rel.columns) == cols, (list(rel.columns), cols)
    want = collections.Counter(tuple(canon(v) for v in row) for row in rel.fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
