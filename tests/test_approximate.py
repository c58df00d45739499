"""Approximate reports stay within their stated bounds of the exact values."""

from __future__ import annotations

import math

from rmaledger import jobs

from .conftest import data_dir, duckdb_views


def _exact_quantile(values, q):
    values = sorted(values)
    k = max(1, math.ceil(q * len(values)))
    return values[k - 1]


def test_posting_lag_quantiles(spark):
    location = data_dir("sf0.01")
    got = {r.source: r for r in jobs.posting_lag_quantiles(spark, location).collect()}
    con = duckdb_views(location)
    rows = con.execute("""
        SELECT upper(rtrim(source)), date_diff('microsecond', posted_at, created_at) / 3600e6
        FROM gl_posting WHERE posted_at IS NOT NULL AND created_at IS NOT NULL""").fetchall()
    by_source: dict = {}
    for s, lag in rows:
        by_source.setdefault(s, []).append(lag)
    assert set(got) == set(by_source)
    for s, lags in by_source.items():
        assert got[s].row_count == len(lags)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = _exact_quantile(lags, q)
            value = getattr(got[s], name)
            if exact == 0:
                assert value == 0
            else:
                assert abs(value - exact) <= 0.02 * abs(exact), (s, name, value, exact)


def test_approx_customers_by_month(spark):
    location = data_dir("sf0.01")
    got = {r.month: r.approx_customers for r in jobs.approx_customers_by_month(spark, location).collect()}
    con = duckdb_views(location)
    exact = dict(con.execute("""
        SELECT CAST(date_trunc('month', h.returned_at) AS DATE), count(DISTINCT s.customer_id)
        FROM return_header h JOIN customer_site s ON s.site_id = h.bill_to_id
        WHERE s.customer_id IS NOT NULL AND h.returned_at IS NOT NULL
        GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n
