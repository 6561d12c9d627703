"""Shared fixtures: one local Spark session, test-data folders and DuckDB statements to compare with."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("feed_actions", "message_actions", "posts", "report_runs")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="dailypulse-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("dailypulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoint"))
        .config("spark.dailypulse.warehouse", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoint"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def bind(sql: str, as_of: str) -> str:
    return sql.replace(":as_of", f"DATE '{as_of}'")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def rows_of(df) -> list[tuple]:
    return sorted(
        (tuple(_norm(v) for v in r) for r in df.collect()),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted(
        (tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )


def assert_same(df, con, sql: str):
    got = rows_of(df)
    want = sql_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
