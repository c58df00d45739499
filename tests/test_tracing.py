"""Reports that tie documents to the ledger agree with the details they are traced from."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from rmaledger import jobs

from .conftest import data_dir

LINE = ("company", "branch", "return_id", "return_line_no")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_coverage_names_exactly_the_lines_of_the_details(spark, folder):
    location = data_dir(folder)
    rows = jobs.return_line_ledger_coverage(spark, location).collect()
    lines = spark.read.parquet(f"{location}/return_line.parquet")
    assert Counter(tuple(r[c] for c in LINE) for r in rows) == Counter(map(tuple, lines.select(*LINE).collect()))

    postings = {(g.company, g.entity, g.document_id, g.account) for g in spark.read.parquet(
        f"{location}/gl_posting.parquet").collect()
        if g.account is not None and (g.source or "").rstrip().upper() == "AR" and (g.document_type or "").rstrip().upper() == "C"}
    want: dict = defaultdict(bool)
    for detail in (jobs.tied_return_detail, jobs.untied_return_detail):
        for d in detail(spark, location).where("return_id is not null").collect():
            want[tuple(d[c] for c in LINE)] |= (d.company, d.branch, d.memo_id, d.gl_account) in postings
    got = {tuple(r[c] for c in LINE): r.outcome == "posted" for r in rows if r.outcome in ("posted", "no posting")}
    assert got == dict(want)

    stocked = {tuple(r[c] for c in LINE) for r in jobs.inventory_return_links(spark, location).collect()}
    assert {tuple(r[c] for c in LINE) for r in rows if r.stock_posted} == stocked


def test_periods_add_up_to_the_ledger(spark):
    location = data_dir("odd")
    want: dict = defaultdict(lambda: [0, 0, 0, {}])
    for r in jobs.return_ledger(spark, location).collect():
        month = r.transaction_at and r.transaction_at.date().replace(day=1)
        sums = want[r.gl_company, r.gl_account, month, r.row_type]
        debit = r.amount_side == "debit"
        sums[0] += 1
        sums[1 if debit else 2] += r.amount
        sums[3][r.subpost, r.sequence] = r.amount if debit else -r.amount
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.ledger_by_period(spark, location).collect()}
    assert got == {k: (n, d, c, len(p), sum(p.values())) for k, (n, d, c, p) in want.items()}
