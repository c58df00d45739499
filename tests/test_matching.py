"""Posting queries on one memo worked out by hand: two returns, an untied lot and placeholders."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from rmaledger import jobs
from rmaledger.operators import reconciliation
from rmaledger.operators.ranking import number_rows
from rmaledger.plans import ledger
from rmaledger.plans.runs import ledger_differences
from rmaledger.plans.stages import temporary_stages, write_stage
from rmaledger.session import work_path
from rmaledger.sources import SCHEMAS, load_tables, read_staged, write_staged

DAY = datetime(2024, 3, 1)


def _posting(sequence, account, debit):
    return (1, sequence, "C1", "B01", "AR", "C", 100, account, D(debit), None, DAY, DAY, "made up", 1, "U1", 7,
            None, None, None, None, None, 1, None)


def _lot(return_id, product, memo_line, credit):
    return ("C1", "B01", return_id, 1, product, "C", 100, memo_line, None, None, D(credit), D(1), "EA", D(1), "EA", D(1), "EA",
            "DAM", "T1", "W1", "L1")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Memo 100 has products P1 to P3.  Return 500 ties a lot to its first line; a lot of return 501 names the memo only.

    That makes an untied row of P2 and placeholders of P1 and P3.  P1's line has an allowance of 1.00."""
    rows = {
        "memo_header": [("C1", "B01", "C", 100, DAY, DAY, "BT1", D(30), "SH1")],
        "memo_line": [("C1", "B01", "C", 100, k, f"P{k}", D(1), "EA", D(1), "EA", None, DAY, "SH1") for k in (1, 2, 3)],
        "memo_adjustment": [("C1", "B01", "C", 100, 1, 1, D("1.00"))],
        "return_header": [("C1", "B01", r, "BT1", DAY, "CU1", None, "SH1", "USD") for r in (500, 501)],
        "return_line": [_lot(500, "P1", 1, "10.00"), _lot(501, "P2", None, "20.00")],
        "branch_product": [("C1", "B01", f"P{k}", f"4{k}-@@", "50") for k in (1, 2, 3)],
        "product": [("C1", f"P{k}", 1, "made up", "I1", None) for k in (1, 2, 3)],
        "sales_type": [("T1", "07", "standard")],
        "sales_order_line": [],
        "gl_posting": [_posting(1, "41-07", "18.00"), _posting(2, "42-07", "41.00"), _posting(3, "43-00", "5.00"),
                       _posting(4, "99", "7.00"), _posting(5, "41-00", "3.00")],
        "gl_document_type": [("AR", "C", "Receivables", "Credit memo")],
        "customer_site": [("BT1", "BILL", "CU1", "Customer one")],
    }
    root = str(tmp_path_factory.mktemp("memo"))
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def matches(spark, folder):
    return ledger.staged_matches(load_tables(spark, folder))


@pytest.fixture
def matched_once(monkeypatch, matches):
    """All queries read one stored match, which each would otherwise work out again."""
    monkeypatch.setattr(ledger, "staged_matches", lambda *args, **kwargs: matches)


def _values(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_each_posting_counts_once_per_return(spark, folder, matched_once):
    # 18.00 is twice 10.00 less the allowance; 41.00 is off from twice 20.00.
    assert _values(jobs.reconcile_postings(spark, folder), "sequence", "gl_amount", "calculated_amount", "difference",
                   "last_row_number", "flagged", "row_count") == [
        (1, D("18.00"), D("18.00"), D("0.00"), 2, False, 2), (2, D("41.00"), D("40.00"), D("1.00"), 2, True, 2),
        (3, D("5.00"), None, None, 2, False, 2), (5, D("3.00"), None, None, 2, False, 2)]


def test_matched_rows(spark, folder, matched_once):
    columns = ("sequence", "gl_row_number", "row_type", "product_id", "line_credit", "settled")
    tied, untied = (2, "P1", D("10.00"), D("-1.00")), (1, "P2", D("20.00"), D("0.00"))
    expected = [(1, 1, *tied), (1, 2, *tied), (2, 1, *untied), (2, 2, *untied), (3, 1, 1, "P3", None, None), (3, 2, 1, "P3", None, None),
                (4, 1, None, None, None, None), (4, 2, None, None, None, None), (5, 1, 1, "P1", None, None), (5, 2, 1, "P1", None, None)]
    assert _values(jobs.match_postings(spark, folder), *columns) == expected
    assert _values(jobs.unflagged_postings(spark, folder), "sequence", "gl_row_number", "row_type", "line_credit") == [
        (1, 1, 2, D("10.00")), (1, 2, 2, D("10.00")), (3, 1, 1, None), (3, 2, 1, None), (5, 1, 1, None), (5, 2, 1, None)]


def test_large_accounts_are_numbered_alike(spark, folder, matched_once, monkeypatch):
    columns = ("sequence", "gl_row_number", "row_type", "product_id", "line_credit", "settled")
    usual = _values(jobs.match_postings(spark, folder), *columns)
    monkeypatch.setattr(reconciliation, "LARGE_ACCOUNT", 0)
    assert _values(jobs.match_postings(spark, folder), *columns) == usual and len(usual) == 10


def test_matching_stores_no_descriptions(spark, folder):
    """Amounts and keys suffice to match; descriptions would be shuffled and stored with every posting."""
    before = os.listdir(work_path(spark, "stages"))
    jobs.match_postings(spark, folder)
    stored = [n for n in set(os.listdir(work_path(spark, "stages"))) - set(before) if n.startswith("matched_postings")]
    columns = spark.read.parquet(work_path(spark, "stages", *stored)).columns
    assert "amount" in columns and not {"description", "user_id", "entered_at", "last_line"} & set(columns)


def test_rows_of_each_type(spark, folder, matched_once):
    columns = ("natural_id", "row_type", "gl_row_number", "return_id", "rounded_gl_amount", "line_credit", "reason_code")
    assert _values(jobs.non_revenue_postings(spark, folder), *columns) == [
        ("1-4_0", 4, k, 0, D("7.0000"), None, "Unspecific") for k in (1, 2)]
    assert _values(jobs.out_of_tolerance_postings(spark, folder), *columns) == [
        ("1-2_1", 5, 2, 501, D("41.0000"), None, "Unspecific")]
    # A placeholder takes the whole posting amount.
    assert _values(jobs.reconciled_postings(spark, folder), *columns) == [
        *(("1-1_1", 2, k, 500, D("9.0000"), D("10.0000"), "DAM") for k in (1, 2)),
        *(("1-3_0", 1, k, 0, D("5.0000"), None, "Unspecific") for k in (1, 2)),
        *(("1-5_0", 1, k, 0, D("3.0000"), None, "Unspecific") for k in (1, 2))]


def test_lots_are_looked_up_for_ledger_rows_only(matches):
    """Matching carries keys and amounts; what describes a lot would multiply what is stored and shuffled."""
    assert not set(ledger.LOT_COLUMNS) & {*matches.detail.columns, *matches.postings.select("last_line.*").columns}


def test_compared_runs_share_their_detail(spark, folder, matches):
    before = os.listdir(work_path(spark, "stages"))
    assert {r.row_type: (r.rows_first, r.rows_second, r.only_in_first, r.only_in_second)
            for r in jobs.compare_ledger_runs(spark, folder).collect()} == {4: (2, 1, 1, 0), 5: (1, 2, 1, 2)}
    made = [n.rsplit("-", 1)[0] for n in set(os.listdir(work_path(spark, "stages"))) - set(before)]
    assert sorted(made) == ["allocated_detail", "matched_postings", "matched_postings", "return_detail"]


def test_compact_layout(spark, folder, matched_once):
    compact, full = jobs.return_ledger_compact(spark, folder), jobs.return_ledger(spark, folder)
    left_out = {"line_credit", "allocated_adjustment", "gl_row_number", "rounded_gl_amount", "ordering_customer_id", "receiving_customer_id"}
    assert len(compact.columns) == 40 and set(compact.columns) == set(full.columns) - left_out
    assert compact.columns[4:8] == ["source_code", "document_type_code", "source_name", "document_type_name"]
    assert _values(compact, *compact.columns) == _values(full, *compact.columns) and compact.count() == 3


def test_numbers_of_a_group_that_spans_many_parts(spark):
    rows = [(1, k * 7919 % 1000 // 2, k) for k in range(1000)] + [(2, None, 1), (2, 5, 2), (None, 3, 1), (None, None, 2)]
    df = spark.createDataFrame(rows, "g int, value int, id int").repartition(5)
    found = number_rows(df, ["g"], ["value", "id"], "n").collect()
    for group in (1, 2, None):
        own = sorted((r for r in found if r.g == group), key=lambda r: (r.value is not None, r.value or 0, r.id))
        assert [r.n for r in own] == list(range(1, len(own) + 1))
    # Ties share a range of numbers.
    tied = number_rows(df, ["g"], ["value"], "n").where("g = 1").collect()
    assert sorted(r.n for r in tied) == list(range(1, 1001)) and all((r.n - 1) // 2 == r.value for r in tied)


def test_differences_count_repeats(spark):
    first = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (2, "b")], "row_type int, x string")
    second = spark.createDataFrame([(1, "a"), (1, None), (3, "c"), (3, "c")], "row_type int, x string")
    assert _values(ledger_differences(first, second), "row_type", "x", "run") == [
        (1, "a", "first"), (2, "b", "first"), (3, "c", "second"), (3, "c", "second")]


def test_staged_postings_are_read_by_source(spark, folder, tmp_path):
    write_staged(load_tables(spark, folder), str(tmp_path))
    postings = read_staged(spark, str(tmp_path))["gl_posting"]
    assert postings.columns == SCHEMAS["gl_posting"].names and postings.count() == 5
    plan = postings.where(F.col("source") == "AR")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(source" in plan


def test_descriptions_are_not_read_for_accounts(spark, folder):
    plan = jobs.derived_gl_account(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "shippable" in plan and "item_id" not in jobs.derived_gl_account(spark, folder)._jdf.queryExecution().executedPlan().toString()


def test_temporary_stages_are_removed(spark):
    kept = write_stage(spark, spark.range(3), "kept")
    with pytest.raises(ZeroDivisionError), temporary_stages(spark):
        assert write_stage(spark, spark.range(3), "passing").count() == 3
        raise ZeroDivisionError
    names = os.listdir(work_path(spark, "stages"))
    assert kept.count() == 3 and not [n for n in names if n.startswith("passing")]
