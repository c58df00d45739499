"""Each query with a SQL statement returns the same rows as that statement on DuckDB."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from rmaledger import jobs
from rmaledger.sqlcheck import check_queries

from .conftest import data_dir, duckdb_views

STATEMENTS = check_queries()


def _value(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    return v


def _bag(rows) -> Counter:
    return Counter(tuple(_value(v) for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql(spark, name, folder):
    location = data_dir(folder)
    df = getattr(jobs, name)(spark, location)
    got = _bag(df.collect())
    con = duckdb_views(location)
    rel = con.execute(STATEMENTS[name])
    columns = [d[0] for d in rel.description]
    want = _bag(rel.fetchall())
    assert columns == df.columns
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
