"""Every report with reference SQL against DuckDB running that SQL on the same tables."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from salesmart.jobs import quality, reports
from salesmart.model import WAREHOUSE_TABLES
from salesmart.plans.report_sql import REPORT_SQL

ORDERED = {"sales_by_category", "revenue_by_category", "top_products", "top_products_by_units",
           "sales_by_pet", "top_stores", "monthly_seasonality", "avg_check_by_country",
           "avg_check_by_store", "table_row_counts"}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (dt.date, str, int)) or v is None:
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


@pytest.fixture(scope="module")
def con(data_dir):
    c = duckdb.connect()
    for t in WAREHOUSE_TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/sf0.01/{t}.parquet'")
    return c


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql(spark, con, data_dir, name):
    job = getattr(reports, name, None) or getattr(quality, name)
    got = [tuple(_norm(v) for v in r) for r in job(spark, f"{data_dir}/sf0.01").collect()]
    want = [tuple(_norm(v) for v in r) for r in con.execute(REPORT_SQL[name]).fetchall()]
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=_key) == sorted(want, key=_key)
