from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("incidents_2010_2019", "incidents_2020_on", "geocodes", "incomes", "stations", "incomes_by_year", "division_boundaries")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="blotter-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("blotter-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def canonical(rows, digits: int = 6):
    """Rows as sorted tuples with floats rounded, for order-free comparison.

    Floats of a million or more keep as many significant digits as those just below.
    """

    def rounded(v: float) -> float:
        return round(v, digits - max(0, int(math.log10(abs(v))) - 5)) if abs(v) >= 1e6 else round(v, digits)

    out = []
    for r in rows:
        out.append(tuple(rounded(v) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)
