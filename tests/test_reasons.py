"""Reason classifier: held-out accuracy on lines whose reason follows their product."""

from __future__ import annotations

import random
from decimal import Decimal

from rmaledger.plans.reasons import held_out_accuracy, reason_features, return_reason_classifier
from rmaledger.sources import SCHEMAS, Tables

REASONS = ["DAM", "WRG", "OVR", "QLT", "EXP", "REC"]


def _tables(spark, n=1500, noise=0.05, seed=3):
    """Made-up return lines: the reason is set by the product, with a little noise,
    and about one line in ten has a NULL, blank or lower-case reason."""
    rnd = random.Random(seed)
    products = [f"P{i}" for i in range(12)]
    lines = []
    for i in range(n):
        p = rnd.choice(products)
        reason = REASONS[int(p[1:]) % len(REASONS)]
        if rnd.random() < noise:
            reason = rnd.choice(REASONS)
        roll = rnd.random()
        if roll < 0.05:
            reason = None
        elif roll < 0.08:
            reason = "  "
        elif roll < 0.12:
            reason = reason.lower() + "  "
        credit = None if rnd.random() < 0.03 else Decimal(rnd.randint(-500, 50000)) / 100
        lines.append(("C1", "B01", i // 3, i % 3 + 1, p, "C", None, None, None, None, credit,
                      None, None, None, None, None, None, reason, rnd.choice(["T1", "T2", None]),
                      rnd.choice(["W1", "W2"]), None))
    rl = spark.createDataFrame(lines, SCHEMAS["return_line"])
    prod = spark.createDataFrame([("C1", p, i % 2, "", p, None) for i, p in enumerate(products)],
                                 SCHEMAS["product"])
    return Tables.from_frames(spark, {"return_line": rl, "product": prod})


def test_held_out_accuracy_learns_product_reason(spark):
    t = _tables(spark)
    accuracy, baseline = held_out_accuracy(reason_features(t))
    assert accuracy > 0.85 and accuracy > baseline


def test_every_line_gets_a_reason(spark):
    t = _tables(spark, n=300)
    out = return_reason_classifier(t)
    rows = out.collect()
    assert len(rows) == 300
    assert all(r.filled_reason in REASONS for r in rows)
    for r in rows:
        if r.reason is not None:
            assert r.filled_reason == r.reason and not r.reason_was_missing
        else:
            assert r.reason_was_missing
    assert any(r.reason_was_missing for r in rows)


def test_no_worse_than_majority_on_tables(spark, small_dir):
    from rmaledger.sources import load_tables
    accuracy, baseline = held_out_accuracy(reason_features(load_tables(spark, small_dir)))
    assert accuracy >= baseline - 0.02
