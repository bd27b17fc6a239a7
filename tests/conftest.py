"""Shared fixtures: one local Spark session, the table folders and DuckDB views over them."""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest

from replytone.session import build_session


def tables(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "4", "spark.ui.showConsoleProgress": "false"}
    session = build_session("local[4]", "replytone-tests", conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="replytone-tests-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch():
    """A new folder for one test's files."""
    return tempfile.mkdtemp(prefix="replytone-test-", dir="/tmp")


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables(scale), "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=_key)


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def normalise(rows, digits: int = 6) -> list[tuple]:
    def one(v):
        if isinstance(v, float):
            return round(v, digits)
        if isinstance(v, list):
            return tuple(one(x) for x in v)
        if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
            return v.replace(tzinfo=None)
        if v.__class__.__name__ == "Decimal":
            return round(float(v), digits)
        return v
    return sorted((tuple(one(v) for v in r) for r in rows), key=_key)
