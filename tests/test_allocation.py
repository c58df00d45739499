"""Pro-rata shares and settling, on worked cases built here."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rmaledger.functions import round_cents
from rmaledger.operators.allocation import allocate

D = Decimal
# (credits in lot order, total, expected shares, expected settled)
CASES = {
    "exact": ([10, 20, 70], "-5.00", ["-0.50", "-1.00", "-3.50"], ["-0.50", "-1.00", "-3.50"]),
    "tie": ([10, 10, 10], "-10.00", ["-3.33", "-3.33", "-3.33"], ["-3.33", "-3.33", "-3.34"]),
    "half_cent": ([1, 1], "-0.05", ["-0.03", "-0.03"], ["-0.03", "-0.02"]),
    "one_zero": ([0, 50, 50], "10.00", ["0.10", "5.00", "5.00"], ["0.10", "5.00", "4.90"]),
    "all_zero": ([0, 0, 0], "9.00", ["9.00", "9.00", "9.00"], ["9.00", "9.00", "-9.00"]),
    "cancel": ([-50, 50], "2.00", ["-100.00", "100.00"], ["-100.00", "102.00"]),
    "negative": ([-20, -20, -20, -10], "1.00", ["0.29", "0.29", "0.29", "0.14"],
                 ["0.29", "0.29", "0.29", "0.13"]),
    "null_credit": ([None, 40], "4.00", [None, "4.00"], [None, "4.00"]),
    "placeholder": ([None], "4.00", [None], [None]),
    "double_rounding": (["49999.99", "50000.01"], "0.01", ["0.00", "0.01"], ["0.00", "0.01"]),
    "four_decimal_total": ([1, 2], "-1.0050", ["-0.34", "-0.67"], ["-0.34", "-0.67"]),
}


def _dec(v):
    return None if v is None else D(str(v))


@pytest.fixture(scope="module")
def allocated(spark):
    rows = []
    for name, (credits, total, _, _) in CASES.items():
        for i, c in enumerate(credits):
            rows.append((name, 500, i + 1, _dec(c), D(total)))
    df = spark.createDataFrame(
        rows, "case string, return_id bigint, return_line_no bigint, credit_raw decimal(19,4), "
              "total decimal(29,4)")
    df = df.withColumn("credit", round_cents("credit_raw"))
    out = allocate(df, ["case"], "total", "credit", ["credit_raw", "return_id", "return_line_no"])
    got = {}
    for r in out.orderBy("case", "return_line_no").collect():
        got.setdefault(r.case, []).append(r)
    return got


@pytest.mark.parametrize("name", sorted(CASES))
def test_case(allocated, name):
    _, _, shares, settled = CASES[name]
    rows = allocated[name]
    assert [r.share for r in rows] == [_dec(s) for s in shares]
    assert [r.settled for r in rows] == [_dec(s) for s in settled]


def test_settled_balances_on_tables(spark, mid_dir):
    from rmaledger.plans.reports import settled_lot_shares
    from rmaledger.sources import load_tables
    lots = settled_lot_shares(load_tables(spark, mid_dir))
    keys = ["company", "branch", "memo_id", "memo_line_no"]
    settling_credit = F.max(F.when(F.col("is_settling_lot"), F.col("credit").isNotNull()))
    groups = lots.groupBy(*keys).agg(F.sum("settled").alias("s"), F.first(round_cents("total")).alias("t"),
                                     settling_credit.alias("ok"), F.count(F.lit(1)).alias("n"))
    bad = groups.where(F.col("ok") & ((F.col("s") != F.col("t")) | F.col("s").isNull()))
    assert bad.count() == 0
    assert groups.where(F.col("n") > 1).count() > 0
