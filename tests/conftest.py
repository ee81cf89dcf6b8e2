from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest

from atelier.session import build_session

TABLES = [
    "staff_members", "studio_rooms", "tariff_packages", "studio_clients", "bookings",
    "booking_services", "payments", "csv_uploads", "api_requests", "members",
    "content_items", "ratings", "equipment", "maintenance_log", "additional_services", "dated_ratings",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="atelier-test-ckpt-")
    session = build_session(
        "atelier-tests", master="local[8]", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "8g",
                    "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="atelier-test-warehouse-")},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(base_dir: str, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in duck(base_dir).sql(sql).fetchall()]


def assert_same_rows(spark_rows, sql_rows, ordered: bool = False):
    assert len(spark_rows) == len(sql_rows)
    if ordered:
        assert spark_rows == sql_rows
    else:
        assert sorted(spark_rows, key=_sort_key) == sorted(sql_rows, key=_sort_key)


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)
