"""The audit of streamed ledger changes equals whole ledgers compared batch by batch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rmaledger.plans.ledger import return_ledger
from rmaledger.sources import KEYS, SCHEMAS, load_tables, table_path
from rmaledger.streaming import run_ledger_changes
from rmaledger.streaming.ledger_changes import BATCH, EXTENDED, FEEDS, LedgerState


def _summary(ledger) -> dict:
    """(type, rows, customer) and amount of each posting with ledger rows."""
    rows = ledger.groupBy("subpost", "sequence").agg(
        F.max("row_type").alias("t"), F.count("*").alias("n"), F.max("billing_customer_id").alias("c"), F.max("amount").alias("a"))
    return {(r.subpost, r.sequence): ((r.t, r.n, r.c if r.t == 3 and r.c != "0" else None), r.a) for r in rows.collect()}


def _compared(spark, tables, feeds, batches) -> set:
    """Changes found by working out the whole ledger before and after every batch."""
    changes, before = set(), _summary(return_ledger(tables))
    for batch in batches:
        new = {}
        for name, (feed, rows) in EXTENDED.items():
            arrived = feeds[feed].where((F.col(BATCH) == batch) & F.expr(rows)).select(*SCHEMAS[name].names).dropDuplicates(KEYS[name])
            new[name] = tables.raw(name).union(arrived.join(tables.raw(name), list(KEYS[name]), "left_anti").select(*SCHEMAS[name].names))
        tables = tables.with_raw(**new)
        after = _summary(return_ledger(tables))
        for key in before.keys() | after.keys():
            (old, amount), (now, amount_now) = before.get(key, ((None, 0, None), None)), after.get(key, ((None, 0, None), None))
            if old != now:
                changes.add((batch, *key, old[0], now[0], old[1], now[1], old[2], now[2], amount_now if now[1] else amount))
        before = after
    return changes


def test_changes_survive_stops_and_repeated_deliveries(spark, small_dir, tmp_path):
    tables = load_tables(spark, small_dir)
    feeds = {name: spark.read.schema(schema).parquet(table_path(small_dir, name)).withColumn(
        BATCH, F.ceil(F.col(BATCH) / 4).cast("long")) for name, schema in FEEDS.items()}  # two batches instead of eight
    landing = {name: os.path.join(tmp_path, name) for name in feeds}
    for name, rows in feeds.items():
        rows.write.parquet(landing[name])
    root = os.path.join(tmp_path, "state")
    assert run_ledger_changes(spark, tables, landing, root, most_batches=1).select(BATCH).distinct().count() <= 1
    # The second batch stops after its changes are written, before the ledger is.
    state = LedgerState(spark, tables, root)
    finish, LedgerState._finish = LedgerState._finish, lambda self, batch: None
    try:
        state.apply(2, [1])
    finally:
        LedgerState._finish = finish
    for name, rows in feeds.items():
        rows.write.mode("append").parquet(landing[name])
    found = run_ledger_changes(spark, tables, landing, root)
    expected = _compared(spark, tables, feeds, [1, 2])
    assert expected and {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
    again = run_ledger_changes(spark, tables, landing, root)
    assert {tuple(r) for r in again.collect()} == expected
