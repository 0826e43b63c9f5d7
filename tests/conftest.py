"""Shared fixtures: one local Spark session, the test tables folder, and a
helper that compares a Spark result with SQL run on DuckDB."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "circuits", "constructors", "races", "drivers", "results", "pit_stops", "lap_times",
    "qualifying", "driver_updates", "borrowers", "loans", "loan_accounts",
)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="strata-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("strata-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "16")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="strata-test-")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, cols=None) -> list[tuple]:
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()),
                  key=repr)


def sql_rows(tables_dir: str, sql: str, cols=None) -> list[tuple]:
    rel = duck(tables_dir).sql(sql)
    names = rel.columns
    out = []
    for rec in rel.fetchall():
        d = dict(zip(names, rec))
        out.append(tuple(_norm(d[c]) for c in (cols or names)))
    return sorted(out, key=repr)


def assert_same(df, tables_dir: str, sql: str, cols=None) -> None:
    cols = cols or df.columns
    got = rows_of(df, cols)
    want = sql_rows(tables_dir, sql, cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
