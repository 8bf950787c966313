"""Each job against its DuckDB reference SQL over the sf0.01 tables."""

import decimal

import duckdb
import pytest

from shoplake.plans import after_sales, after_sales_sql, change_sql, changes, log_reports, log_sql, logs, mixed_sql, order_reports, orders

JOBS = {}
for module in (logs, log_reports, changes, orders, order_reports, after_sales):
    for name in dir(module):
        if not name.startswith("_"):
            JOBS.setdefault(name, getattr(module, name))

ORACLES = {**log_sql.LOG_ORACLES, **change_sql.CHANGE_ORACLES, **mixed_sql.MIXED_ORACLES, **after_sales_sql.AFTER_SALES_ORACLES}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("log_lines", "db_changes", "after_sales_changes", "routing_rules"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(name, spark, sf001, duck):
    df = JOBS[name](spark, sf001)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    res = duck.execute(ORACLES[name])
    assert df.columns == [d[0] for d in res.description]
    expected = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=repr)
    assert got == expected
