"""Shared fixtures: a local Spark session, the test tables and a DuckDB connection over them.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets is taken from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd
import pytest

from kassa.session import local_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app="kassa-tests")


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(DATA_DIR, "sf0.01")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_over(sf_dir)


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "as_tuple"):
        return float(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def rows_of(pdf: pd.DataFrame) -> list:
    rows = [tuple(_norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-6):
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows_of(got), rows_of(expected)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for i, (rg, re_) in enumerate(zip(g, e)):
        for col, a, b in zip(got.columns, rg, re_):
            if a is None or b is None:
                assert a is None and b is None, f"row {i} col {col}: {a!r} != {b!r}\n{rg}\n{re_}"
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), \
                    f"row {i} col {col}: {a!r} != {b!r}\n{rg}\n{re_}"
            else:
                assert a == b, f"row {i} col {col}: {a!r} != {b!r}\n{rg}\n{re_}"
