"""One credit memo, one return and four postings, through the whole fact table."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from rmaledger.plans.ledger import return_ledger
from rmaledger.sources import SCHEMAS, Tables

D = Decimal
TS = datetime(2024, 3, 1, 10, 0)


def _posting(subpost, seq, source, doc_type, doc_id, account, debit, credit, origin_line=None):
    origin = ("C1", "B01", 500, origin_line) if origin_line else (None, None, None, None)
    return (subpost, seq, "C1", "B01", source, doc_type, doc_id, account, debit, credit, TS, TS,
            "posting", 1, "U1", 7, *origin, None, 1, "P1")


def _tables(spark, receivable_debit: str, allowance: str = "10.00") -> Tables:
    # Codes come in mixed case and with trailing blanks, as the sources allow.
    rows = {
        "memo_header": [("C1", "B01", "c ", 100, TS, TS, "BT1", D("-10.00"), "SH1")],
        "memo_line": [("C1", "B01", "C", 100, 1, "P1", D(3), "EA", D(3), "EA", None, TS, "SH1")],
        "memo_adjustment": [("C1", "B01", "C", 100, 1, 1, D(allowance)),
                            ("C1", "B01", "C", 100, 1, 0, D("9.00"))],
        "return_header": [("C1", "B01", 500, "BT1", TS, "CU1", None, "SH1", "USD")] * 2,
        "return_line": [("C1", "B01", 500, n, "P1", "c", 100, 1, None, None, D("10.00"), D(1), "EA",
                         D(1), "EA", D(1), "EA", "dam", "T1", "W1", f"L{n}") for n in (1, 2, 3)],
        "branch_product": [("C1", "B01", "P1", "4000-@@", "4500-@@")],
        "product": [("C1", "P1", 1, "widget", "I1", None)],
        "sales_type": [("T1", "07", "standard")],
        "sales_order_line": [("C1", "B01", 1, 1, "CU1", "EA", "W1", "SH1")],
        "gl_posting": [
            _posting(900, 1, "AR", "C", 100, "4000-07", D(receivable_debit), None),
            _posting(900, 2, "ar ", "c", 100, "1200-00", None, D("20.00")),
            _posting(901, 1, "IN", "S", None, "1400-00", D("4.00"), None, origin_line=2),
            _posting(901, 2, "IN", "s", None, "1400-00", D("0.00"), D("0.00"), origin_line=3),
        ],
        "gl_document_type": [("AR", "C", "Receivables", "Credit memo"),
                             ("IN", "S", "Inventory", "Stock return")],
        "customer_site": [("BT1", "BILL", "CU1", "Customer one"), ("SH1", "SHIP", "CU1", "Dock")],
    }
    frames = {n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()}
    return Tables.from_frames(spark, frames)


def _rows(df):
    return sorted((r.natural_id, r.row_type, r.gl_row_number, r.rounded_gl_amount)
                  for r in df.collect())


@pytest.fixture(scope="module")
def balanced(spark):
    return _tables(spark, "20.00")


def test_default_rows(balanced):
    assert _rows(return_ledger(balanced)) == [
        ("900-2_0", 4, 1, D("20.00")),
        ("901-1_2", 3, None, None),
    ]


def test_with_reconciled_rows(balanced):
    got = _rows(return_ledger(balanced, include_reconciled=True))
    assert got == [
        ("900-1_1", 2, 2, D("6.67")),
        ("900-1_2", 2, 3, D("6.67")),
        ("900-1_3", 2, 1, D("6.66")),
        ("900-2_0", 4, 1, D("20.00")),
        ("901-1_2", 3, None, None),
    ]


def test_fact_values(balanced):
    rows = {r.natural_id: r for r in return_ledger(balanced, include_reconciled=True).collect()}
    line = rows["900-1_1"]
    assert line.gl_account == "4000-07" and line.reason_code == "dam"
    assert line.billing_customer_id == "CU1" and line.allocated_adjustment == D("-3.33")
    assert rows["900-1_3"].allocated_adjustment == D("-3.34")
    inventory = rows["901-1_2"]
    assert inventory.amount == D("4.00") and inventory.amount_side == "debit"
    assert inventory.source_name == "Inventory" and inventory.sales_type_code == "T1"


def test_out_of_tolerance(spark):
    off = _tables(spark, "21.00")
    expected = [("900-1_2", 5, 3, D("21.00")), ("900-2_0", 4, 1, D("20.00")),
                ("901-1_2", 3, None, None)]
    assert _rows(return_ledger(off)) == expected
    assert _rows(return_ledger(off, include_reconciled=True)) == expected


# Detail is credit 30.00 less the allowance; the flag needs |gl - detail| >= 0.5% of a positive gl.
@pytest.mark.parametrize("gl, allowance, flagged", [
    ("20.09", "10.00", False),   # 0.45% off
    ("20.11", "10.00", True),    # 0.55% off
    ("20.00", "10.10", True),    # exactly 0.5% off
    ("-20.00", "10.00", False),  # a negative posting is never flagged
])
def test_tolerance_boundaries(spark, gl, allowance, flagged):
    t = _tables(spark, gl, allowance)
    default = _rows(return_ledger(t))
    split = [r for r in _rows(return_ledger(t, include_reconciled=True)) if r[1] == 2]
    out_of_tolerance = [r for r in default if r[1] == 5]
    if flagged:
        # The type 5 row is the posting's last row by credit plus settled allowance.
        assert [r[2:] for r in out_of_tolerance] == [(3, D(gl))] and not split
    else:
        assert not out_of_tolerance
        assert sum(r[3] for r in split) == D(gl)
        assert len(split) == 3


def test_zero_posting_gives_no_row(spark):
    t = _tables(spark, "0.00")
    ids = [r[0] for r in _rows(return_ledger(t, include_reconciled=True))]
    assert not [i for i in ids if i.startswith("900-1_")]
