"""The ledger kept current from four feeds, with an audit of what each batch changed.

Late memos, returns, return lines and postings arrive in numbered batches.
Each feed is a stream that lands its rows in an inbox exactly once.  Then every
batch that has not been applied yet is applied, in ascending order, all feeds
together:

1. rows whose key is new are added to the table that their feed extends;
2. the batch names memos and return lines, whose postings may change: a late
   return header, say, brings its lines' memos into the ledger;
3. the ledger rows of these postings are worked out anew from the tables cut
   down to them;
4. old and new rows are compared, and the differences appended to the audit;
5. the new rows are added to the stored ledger, where they replace the old.

Every step writes a folder of its batch and is skipped or repeated as a whole,
so a run that stops anywhere goes on without losing or repeating a change.
Finding the postings reads the keys of the stored tables in each batch; all
further work grows with the postings that the batch touches.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.ledger import return_ledger
from ..plans.runs import stage_done, stored_stage
from ..plans.stages import temporary_stages, write_stage
from ..sources import KEYS, SCHEMAS, Tables
from .ledger_refresh import (
    MEMO, POSTING_KEY, RETURN, affected_keys, affected_postings, affected_tables, store_rows, stored_ledger,
)
from .postings import DEFAULT_MAX_FILES, stream_path

BATCH = "batch_no"
_NUMBER = T.StructField(BATCH, T.LongType())


def _memo_feed_schema() -> T.StructType:
    """Headers and lines in one feed: both tables' columns once, and which of the two a row is."""
    fields = {f.name: f for name in ("memo_header", "memo_line") for f in SCHEMAS[name].fields}
    return T.StructType([*fields.values(), T.StructField("is_header", T.IntegerType()), _NUMBER])


FEEDS = {
    "memo_feed": _memo_feed_schema(),
    **{f"{name}_feed": T.StructType([*SCHEMAS[name].fields, _NUMBER]) for name in ("return_header", "return_line", "gl_posting")},
}
# The table that each kind of arriving row extends: its feed, and which rows of it.
EXTENDED = {
    "memo_header": ("memo_feed", "is_header = 1"),
    "memo_line": ("memo_feed", "not (is_header <=> 1)"),
    "return_header": ("return_header_feed", "true"),
    "return_line": ("return_line_feed", "true"),
    "gl_posting": ("gl_posting_feed", "true"),
}
CHANGES = ("subpost long, sequence long, type_before int, type_after int, rows_before long, rows_after long, "
           "customer_before string, customer_after string, amount decimal(19,4)")


def land_feeds(spark: SparkSession, feeds: Mapping[str, str], root: str, max_files: int) -> None:
    """Append what is new in the feeds to the inbox under `root`, each row once."""
    queries = [(spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(stream_path(spark, feeds[name]))
                .writeStream.format("parquet").option("path", os.path.join(root, "inbox", name))
                .option("checkpointLocation", os.path.join(root, "checkpoints", name)).trigger(availableNow=True).start())
               for name, schema in FEEDS.items()]
    for query in queries:
        query.awaitTermination()


class LedgerState:
    """The tables, the ledger and the audit as they stand after a batch."""

    def __init__(self, spark: SparkSession, tables: Tables, root: str):
        self.spark, self.tables, self.root = spark, tables, root
        self.ledger = os.path.join(root, "ledger")

    def _folder(self, kind: str, batch: int) -> str:
        return os.path.join(self.root, kind, f"{BATCH}={batch}")

    def _inbox(self, feed: str) -> DataFrame:
        return self.spark.read.schema(FEEDS[feed]).parquet(os.path.join(self.root, "inbox", feed))

    def batches(self) -> list[int]:
        """Batch numbers that have arrived, in order; there are few."""
        numbers = reduce(DataFrame.union, [self._inbox(feed).select(BATCH) for feed in FEEDS])
        return sorted(r[0] for r in numbers.where(F.col(BATCH).isNotNull()).distinct().collect())

    def done(self, batch: int) -> bool:
        return stage_done(self.spark, self._folder("applied", batch))

    def _with_rows(self, batches: list[int]) -> Tables:
        """The tables with the rows that some batches added."""
        if not batches:
            return self.tables
        return self.tables.with_raw(**{name: reduce(DataFrame.unionByName, [
            self.tables.raw(name), *(self.spark.read.schema(SCHEMAS[name]).parquet(os.path.join(self._folder("added", b), name))
                                     for b in batches)]) for name in EXTENDED})

    def _add(self, before: Tables, batch: int) -> dict[str, DataFrame]:
        """Rows with new keys, one of each, stored per table: the batch's, and those that came late for an earlier one."""
        added = {}
        for name, (feed, rows) in EXTENDED.items():
            keys = list(KEYS[name])

            def build(name=name, feed=feed, rows=rows, keys=keys) -> DataFrame:
                new = self._inbox(feed).where(f"{BATCH} <= {batch} and ({rows})").select(*SCHEMAS[name].names)
                new = write_stage(self.spark, new.dropDuplicates(keys), "arrived")
                # The stored table is searched for the few new keys, so it isn't shuffled.
                present = write_stage(self.spark, before.raw(name).select(*keys).join(new.select(*keys), keys, "left_semi"), "present_keys")
                return new.join(present, keys, "left_anti").select(*SCHEMAS[name].names)
            added[name] = stored_stage(self.spark, os.path.join(self._folder("added", batch), name), build)
        return added

    def start(self) -> None:
        """The ledger of the tables alone."""
        if not self.done(0):
            store_rows(self.ledger, 0, return_ledger(self.tables))
            self._finish(0)

    def apply(self, batch: int, earlier: list[int]) -> None:
        """Bring tables, ledger and audit from the state after the `earlier` batches to that after this one."""
        spark, before = self.spark, self._with_rows(earlier)
        added = self._add(before, batch)
        after = self._with_rows([*earlier, batch])
        lines = after.raw("return_line")
        # A late header concerns all lines of its return.
        late = lines.join(added["return_header"].select(*RETURN), RETURN, "left_semi").select(*lines.columns)
        memos, named = affected_keys(added["gl_posting"], added["return_line"].unionByName(late))
        memos = memos.union(added["memo_header"].select(*MEMO)).union(added["memo_line"].select(*MEMO)).distinct()
        # Stored keys have a known size; where they are few, the stored tables needn't be shuffled to find their rows.
        memos, named = write_stage(spark, memos, "affected_memos"), write_stage(spark, named, "affected_lines")
        affected = write_stage(spark, affected_postings(after.raw("gl_posting"), memos, named), "affected_postings")
        fresh = write_stage(spark, return_ledger(affected_tables(after, affected, lines)), "fresh_ledger_rows")
        keys = write_stage(spark, affected.select(*POSTING_KEY).distinct(), "affected_keys")
        old = stored_ledger(spark, self.ledger, batch).join(keys, POSTING_KEY, "left_semi")
        stored_stage(spark, self._folder("changes", batch), lambda: ledger_changes(old, fresh))
        store_rows(self.ledger, batch, fresh, keys)
        self._finish(batch)

    def _finish(self, batch: int) -> None:
        self.spark.range(1).write.mode("overwrite").parquet(self._folder("applied", batch))

    def audit(self, batches: list[int]) -> DataFrame:
        """The changes of all applied batches."""
        parts = [self.spark.read.schema(CHANGES).parquet(self._folder("changes", b)).select(F.lit(b).cast("long").alias(BATCH), "*")
                 for b in batches]
        return reduce(DataFrame.union, parts) if parts else self.spark.createDataFrame([], f"{BATCH} long, {CHANGES}")


def ledger_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Postings whose ledger rows differ in number, type or billing customer.

    Only stock-return postings (type 3) have a customer of their own; 0 stands
    for none in the ledger."""
    customer = F.when(F.col("row_type") == 3, F.nullif("billing_customer_id", F.lit("0")))

    def summed(rows: DataFrame, when: str) -> DataFrame:
        return rows.groupBy(*POSTING_KEY).agg(
            F.max("row_type").alias(f"type_{when}"), F.count("*").alias(f"rows_{when}"),
            F.max(customer).alias(f"customer_{when}"), F.max("amount").alias(f"amount_{when}"))

    both = summed(before, "before").join(summed(after, "after"), POSTING_KEY, "full").fillna(0, ["rows_before", "rows_after"])
    same = reduce(lambda a, b: a & b, [F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")) for c in ("type", "rows", "customer")])
    return both.where(~same).select(
        *POSTING_KEY, "type_before", "type_after", "rows_before", "rows_after", "customer_before", "customer_after",
        F.coalesce("amount_after", "amount_before").alias("amount"))


def run_ledger_changes(spark: SparkSession, tables: Tables, feeds: Mapping[str, str], root: str,
                       max_files: int = DEFAULT_MAX_FILES, most_batches: int | None = None) -> DataFrame:
    """Apply what has arrived in the feeds to the ledger under `root`; returns the audit of all batches.

    `tables` hold what was there before the first batch, and `feeds` names the
    folder or file of each of FEEDS.  A batch is applied once: rows that arrive
    for it later join the next one.  Rows without a batch number wait.  Rows with
    equal keys are copies of each other, and a key that is already present is
    ignored.  With `most_batches` a run ends after so many new batches.
    """
    land_feeds(spark, feeds, root, max_files)
    state = LedgerState(spark, tables, root)
    with temporary_stages(spark):
        state.start()
    applied = []
    for batch in state.batches():
        if not state.done(batch):
            if most_batches == 0:
                break
            most_batches = None if most_batches is None else most_batches - 1
            with temporary_stages(spark):
                state.apply(batch, applied)
        applied.append(batch)
    return state.audit(applied)
