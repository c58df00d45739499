"""Margins and causes agree with the details, links and postings they are drawn from."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from rmaledger import jobs
from rmaledger.operators.reconciliation import allocated_detail
from rmaledger.sources import load_tables

from .conftest import data_dir

LINE = ("company", "branch", "return_id", "return_line_no")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_margins_equal_sums_over_lines(spark, folder):
    location = data_dir(folder)
    t = load_tables(spark, location)
    allowances, stock = defaultdict(Decimal), defaultdict(Decimal)
    for r in allocated_detail(t).where("return_id is not null").collect():
        allowances[tuple(r[c] for c in LINE)] += r.settled or 0
    for r in jobs.inventory_return_links(spark, location).collect():
        stock[tuple(r[c] for c in LINE)] += r.amount or 0
    returned = {(r.company, r.branch, r.return_id): r.returned_at for r in t["return_header"].collect()}
    want: dict = defaultdict(lambda: [0, Decimal(0), Decimal(0), Decimal(0)])
    for r in t["return_line"].collect():
        at, line = returned.get((r.company, r.branch, r.return_id)), tuple(r[c] for c in LINE)
        group = (r.company, r.branch, r.product_id, at and at.date().replace(day=1))
        for level in range(5):
            sums = want[level, *group[:level], *[None] * (4 - level)]
            for k, v in enumerate((1, r.credit or 0, allowances[line], stock[line])):
                sums[k] += v
    rows = jobs.return_margin(spark, location).collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in rows} == {k: (*v, v[1] + v[2] - v[3]) for k, v in want.items()}
    assert len(rows) == len(want)


def _fits(x: Decimal, y: Decimal) -> bool:
    x, y = (v.quantize(Decimal("0.01"), "ROUND_HALF_UP") for v in (x, y))
    return x == y or abs(x - y) < Decimal("0.005") * abs(x)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_causes_follow_from_the_memo(spark, folder):
    location = data_dir(folder)
    t = load_tables(spark, location)
    by_account, by_memo, credits = defaultdict(Decimal), defaultdict(Decimal), defaultdict(Decimal)
    for r in allocated_detail(t).where("credit is not null").collect():
        memo = (r.company, r.branch, r.memo_id)
        by_account[*memo, r.gl_account] += r.credit + r.settled
        by_memo[memo] += r.credit + r.settled
        credits[memo] += r.credit
    returns, on_return = defaultdict(set), defaultdict(list)
    for r in t["return_line"].collect():
        on_return[r.company, r.branch, r.return_id].append((r.memo_id, r.credit or 0))
        if r.memo_id is not None:
            returns[r.company, r.branch, r.memo_id].add(r.return_id)
    documents = {(r.company, r.branch, r.memo_id): r for r in jobs.credit_memo_match(spark, location).collect()}

    got = jobs.out_of_tolerance_causes(spark, location).collect()
    ledger = jobs.return_ledger(spark, location).where("row_type = 5").collect()
    assert sorted((r.subpost, r.sequence) for r in got) == sorted((r.subpost, r.sequence) for r in ledger) and got
    for r in got:
        memo = (r.company, r.branch, r.memo_id)
        posted, allowed = documents[memo].posted_debit, documents[memo].adjustment_total
        nearby = sum((c for back in returns[memo] for m, c in on_return[*memo[:2], back] if m in (None, r.memo_id)), Decimal(0))
        once = by_account[*memo, r.account]
        want = ("repeated returns" if _fits(r.amount, once) else "other account" if _fits(posted, by_memo[memo])
                else "allowances" if _fits(posted, credits[memo] + allowed)
                else "missing lines" if _fits(posted, allowed + nearby) else "amount")
        assert (r.calc, r.calc_once, r.detail_total, r.posted_debit, r.cause) == (
            once * len(returns[memo]), once, by_memo[memo], posted, want)
