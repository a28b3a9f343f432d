"""Shared fixtures: a local Spark session, the table folders, DuckDB views of the tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import sys
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[1])
sys.path.insert(0, ROOT)
# Spark's Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

TABLES = ["sale_fact", "goods", "customer_info", "src_customers", "customer_xref",
          "goods_xref", "erp_sale_docs", "erp_sale_rows", "erp_ledger", "areas",
          "type_rules", "cdc_log", "erp_sale_settlements", "erp_shipments",
          "erp_purchase_receipts", "erp_purchase_settlements"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    warehouse = tmp_path_factory.mktemp("warehouse")
    session = (SparkSession.builder.master("local[*]")
               .appName("patronage-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.warehouse.dir", str(warehouse))
               .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


def duck_views(base: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck01():
    con = duck_views(data_dir("sf0.01"))
    yield con
    con.close()


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="session")
def duck_odd():
    con = duck_views(data_dir("odd"))
    yield con
    con.close()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.0001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck_con, sql: str):
    expected = rows_of(duck_con.execute(sql).fetchall())
    actual = rows_of(spark_df.collect())
    assert len(actual) == len(expected)
    assert actual == expected
