"""Shared fixtures: one local session, DuckDB views of the sf0.01 tables, comparisons."""

from __future__ import annotations

import glob
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from landlens.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF = os.path.join(DATA_ROOT, "sf0.01")
SF_SMALL = os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="landlens-test-"))
    yield session


@pytest.fixture(scope="session")
def duck():
    con = duckdb.connect()
    for path in glob.glob(os.path.join(SF, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="landlens-run-")


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is None:
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    return v


def rows_of(pdf, columns):
    return [tuple(_norm(v) for v in row) for row in pdf[columns].itertuples(index=False, name=None)]


def assert_same_rows(spark_df, expected_pdf, float_tol: float = 0.011):
    """Order-insensitive comparison; doubles may differ by ``float_tol``."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    a = sorted(rows_of(got, cols), key=repr)
    b = sorted(rows_of(expected_pdf, cols), key=repr)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    float_cols = [i for i, c in enumerate(cols) if got[c].dtype.kind == "f" or expected_pdf[c].dtype.kind == "f"]
    if not float_cols:
        assert a == b
        return
    keyed = [i for i in range(len(cols)) if i not in float_cols]

    def key(r):
        return repr(tuple(r[i] for i in keyed))
    a, b = sorted(a, key=key), sorted(b, key=key)
    for ra, rb in zip(a, b):
        assert key(ra) == key(rb), (ra, rb)
        for i in float_cols:
            x, y = ra[i], rb[i]
            assert (x is None) == (y is None), (ra, rb)
            if x is not None:
                assert abs(float(x) - float(y)) <= float_tol, (ra, rb)
