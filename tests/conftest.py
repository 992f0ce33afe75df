"""Shared fixtures: one local Spark session with scratch checkpoint and warehouse folders, the test
data folder (from TEST_DATA_DIR, which holds sf0.001, sf0.01, sf0.1 and odd) and a DuckDB
connection over a scale's tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from tarmac.session import build_session

TABLES = ["ontime", "ontime_lines", "flight_cells", "corpus_lines", "documents", "aircraft_legs"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base = tmp_path_factory.mktemp("spark")
    session = build_session("local[4]", "tarmac-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base / "warehouse"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(base / "checkpoints"))
    yield session
    session.stop()


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> list[tuple]:
    cols = df.columns
    return sorted((tuple(_norm(r.asDict(recursive=True)[c]) for c in cols) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()), key=repr)
