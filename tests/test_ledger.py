"""The fact table: layout, row types, balances, stored-stage runs and run comparison."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rmaledger.functions import round_cents
from rmaledger.operators.reconciliation import TOLERANCE
from rmaledger.plans import ledger as L
from rmaledger.plans.runs import compare_ledger_runs, return_ledger_resumable
from rmaledger.sources import load_tables


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return load_tables(spark, odd_dir)


@pytest.fixture(scope="module")
def ledger(tables):
    return L.return_ledger(tables).cache()


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_layout_and_row_types(ledger):
    assert [f.name for f in ledger.schema.fields] == [n for n, _, _ in L.FACT_COLUMNS]
    types = {r.row_type for r in ledger.select("row_type").distinct().collect()}
    assert types <= {3, 4, 5} and {3, 4} <= types
    assert ledger.where(F.col("amount").isNull() | (F.col("amount") == 0)).count() == 0
    assert ledger.where(F.col("reason_code").isNull() | F.col("product_id").isNull()).count() == 0


def test_one_type5_row_per_flagged_posting(tables, ledger):
    matched = L.staged_matches(tables).postings
    flagged = (matched.where(F.col("flagged") & (F.col("amount") != 0))
               .select("subpost", "sequence").distinct().count())
    type5 = ledger.where(F.col("row_type") == 5)
    assert type5.count() == flagged
    assert type5.select("subpost", "sequence").distinct().count() == flagged


def test_flag_rule(tables):
    rows = L.staged_matches(tables).postings.where(F.col("detail_rows").isNotNull()).select(
        "gl_amount", "calculated_amount", "flagged").distinct().collect()
    for r in rows:
        gl, calc = r.gl_amount, r.calculated_amount
        want = (gl is not None and calc is not None and gl != calc and gl > 0
                and abs(gl - calc) >= TOLERANCE * gl)
        assert r.flagged == want


def test_reconciled_rows_add_up_to_posting(tables):
    full = L.return_ledger(tables, include_reconciled=True, fan_out_returns=False)
    split = full.where(F.col("row_type").isin(1, 2))
    per_posting = split.groupBy("subpost", "sequence").agg(
        F.sum("rounded_gl_amount").alias("total"), F.first(round_cents("amount")).alias("gl"),
        F.sum(F.when(F.col("line_credit").isNull(), 1).otherwise(0)).alias("placeholders"))
    sound = per_posting.where(F.col("placeholders") == 0)
    assert sound.count() > 0
    assert sound.where(F.col("total") != F.col("gl")).count() == 0


def test_without_fanout_one_row_per_posting(tables, ledger):
    plain = L.return_ledger(tables, fan_out_returns=False)
    per_posting = plain.groupBy("subpost", "sequence").count()
    assert per_posting.where(F.col("count") > 1).count() == 0
    # With fan-out a memo spanning several returns repeats its postings.
    assert ledger.count() >= plain.count()


def test_resumable_run_resumes_with_same_rows(spark, tables, ledger, tmp_path):
    run_dir = str(tmp_path / "run")
    for stage in ("staged", "context", "detail", "allocated", "matched", "inventory"):
        assert return_ledger_resumable(spark, tables, run_dir, stop_after=stage) is None
        assert os.path.exists(os.path.join(run_dir, stage if stage != "staged" else "staged"))
    result = return_ledger_resumable(spark, tables, run_dir)
    assert _bag(result) == _bag(ledger)
    again = return_ledger_resumable(spark, tables, run_dir)
    assert _bag(again) == _bag(ledger)


def test_compare_runs(tables, ledger):
    same = {r.row_type: r for r in compare_ledger_runs(ledger, ledger).collect()}
    assert all(r.only_in_first == 0 and r.only_in_second == 0 for r in same.values())
    other = L.return_ledger(tables, fan_out_returns=False)
    for r in compare_ledger_runs(ledger, other).collect():
        assert r.rows_first - r.only_in_first == r.rows_second - r.only_in_second
    counts = Counter(r.row_type for r in ledger.select("row_type").collect())
    assert {k: r.rows_first for k, r in same.items()} == dict(counts)
