"""Following up on returns that the books don't show as they should.

Which memo line an unlinked return line probably belongs to, what returned
goods still wait for their credit, what returns cost by product and month, and
why a posting disagrees with its return lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.detail import (
    CREDIT_MEMO, RETURN_KEY, adjustments_by_line, amount_lots, credit_memo_lines, return_detail,
)
from ..operators.reconciliation import ACCOUNT, ALLOCATION_GROUP, LOT_ORDER, MEMO as POSTED_MEMO, TOLERANCE, allocated_detail
from ..sources import Tables
from .ledger import RECONCILED_COLUMNS, staged_matches
from .stages import write_stage
from .tracing import MEMO, RETURN_LINE, TOTAL, memo_postings, month_start, stock_origins, money_total

# What would make a flagged posting agree with its return lines, in the order of the tests.
CAUSES = ("repeated returns", "other account", "allowances", "missing lines", "amount")


# --- links for return lines without a memo ------------------------------------

def _offers_from(asked: DataFrame, offers: DataFrame, key: list[str]) -> DataFrame:
    """For each (key, at) asked for: `first`, the first offer at that time or later, and `n`, their number.

    Running aggregates within each day and over the days after it, so the
    offers of one key spread over as many tasks as they have days.
    """
    moments = (offers.select(*key, "at", "n", F.struct("at", "memo_id", "memo_line_no").alias("first"))
               .unionByName(asked.select(*key, "at").distinct().withColumn("asked", F.lit(True)), allowMissingColumns=True)
               .groupBy(*key, "at").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("asked").alias("asked"))
               .withColumn("day", F.to_date("at")))
    today = Window.partitionBy(*key, "day").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    afterwards = Window.partitionBy(*key).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (moments.groupBy(*key, "day").agg(F.sum("n").alias("n"), F.min("first").alias("first"))
            .select(*key, "day", F.sum("n").over(afterwards).alias("later_n"), F.min("first").over(afterwards).alias("later_first")))
    return (moments.withColumns({"n": F.sum("n").over(today), "first": F.min("first").over(today)}).where("asked")
            .join(days, [*key, "day"])
            .select(*key, "at", F.coalesce("first", "later_first").alias("first"),
                    (F.coalesce("n", F.lit(0)) + F.coalesce("later_n", F.lit(0))).alias("n")))


def propose_memo_links(t: Tables) -> DataFrame:
    """The credit memo line to which each return line without a memo probably belongs.

    Memo lines of the same branch and product qualify if another line of the
    return names their memo or, where there is none, if the memo went to the
    return's customer on the day of return or later.  A line of the same order
    line goes before others, then the earliest memo.  Lines are never paired
    with all their candidates: those are summed up per return or customer.
    """
    product = ["company", "branch", "product_id"]
    lines = t["return_line"].where(F.col("memo_id").isNull()).select(*RETURN_LINE, "product_id", "order_line_no", "credit")
    headers = t["memo_header"].where(F.col("memo_type") == CREDIT_MEMO).select(*MEMO, "bill_to_id", F.col("memo_date").alias("at"))
    offers = write_stage(t.spark, credit_memo_lines(t).select(
        *MEMO, "memo_line_no", "product_id", F.col("order_line_ref").alias("order_line_no")).join(headers, MEMO), "memo_offers")

    named = t["return_line"].where(F.col("memo_id").isNotNull()).select(*RETURN_KEY, "memo_id").distinct()
    wanted = lines.select(*RETURN_KEY, "product_id").distinct()
    beside = wanted.join(named, RETURN_KEY).join(offers, [*product, "memo_id"])
    place = F.min(F.struct(F.col("at").isNull(), "at", "memo_id", "memo_line_no"))
    any_line = beside.groupBy(*RETURN_KEY, "product_id").agg(
        place.alias("any"), F.count_distinct("memo_id", "memo_line_no").alias("n"))
    same_line = beside.where("order_line_no is not null").groupBy(*RETURN_KEY, "product_id", "order_line_no").agg(place.alias("same"))
    linked = write_stage(t.spark, lines.join(any_line, [*RETURN_KEY, "product_id"], "left")
                         .join(same_line, [*RETURN_KEY, "product_id", "order_line_no"], "left"), "return_offers")

    customer = [*product, "bill_to_id"]
    returned = t.distinct("return_header", *RETURN_KEY, "bill_to_id", "returned_at").withColumnRenamed("returned_at", "at")
    rest = linked.where("n is null").drop("any", "same", "n").join(returned, RETURN_KEY, "left")
    asked = rest.dropna(subset=[*customer, "at"])
    dated = offers.dropna(subset=[*customer, "at"])
    # A memo whose header is stored under several spellings of its type counts once, by its latest date.
    latest = Window.partitionBy(*customer, "memo_id", "memo_line_no").orderBy(F.desc("at"))
    once = dated.withColumn("n", (F.row_number().over(latest) == 1).cast("bigint"))
    same_order = _offers_from(asked.dropna(subset=["order_line_no"]), dated.dropna(subset=["order_line_no"]).withColumn("n", F.lit(1)),
                              [*customer, "order_line_no"])
    found = (rest.join(_offers_from(asked, once, customer).withColumnRenamed("first", "any"), [*customer, "at"], "left")
             .join(same_order.drop("n").withColumnRenamed("first", "same"), [*customer, "order_line_no", "at"], "left"))

    def proposed(rows: DataFrame, basis: str) -> DataFrame:
        def chosen(c: str) -> Column:
            return F.coalesce(F.col(f"same.{c}"), F.col(f"any.{c}")).alias(c)
        return rows.select(*RETURN_LINE, "credit", chosen("memo_id"), chosen("memo_line_no"),
                           F.when(F.col("any").isNotNull(), F.lit(basis)).alias("basis"),
                           F.coalesce("n", F.lit(0)).cast("bigint").alias("candidate_count"))
    return proposed(linked.where("n is not null"), "return").unionByName(proposed(found, "customer"))


# --- returns awaiting their credit ---------------------------------------------

def returns_awaiting_credit(t: Tables) -> DataFrame:
    """Per customer and month, the value of goods returned but not yet credited in receivables.

    Lines are first summed up by the months of return and credit; everything
    else follows from these sums, of which a customer has few.
    """
    owner = ["company", "customer_id"]
    headers = t.distinct("return_header", *RETURN_KEY, "bill_to_id", "returned_at").where("returned_at is not null")
    sites = t["customer_site"].select(F.col("site_id").alias("bill_to_id"), "customer_id")
    postings = t["gl_posting"].where((F.col("source") == "AR") & (F.col("document_type") == CREDIT_MEMO))
    posted = postings.groupBy("company", F.col("entity").alias("branch"), F.col("document_id").alias("memo_id")).agg(
        F.min("posted_at").alias("posted_at"))
    lines = (t["return_line"].select(*RETURN_KEY, "memo_id", "credit")
             .join(headers.join(sites, "bill_to_id", "left"), RETURN_KEY).join(posted, MEMO, "left"))
    credited_at = F.when(F.col("posted_at").isNotNull(), F.greatest("posted_at", "returned_at"))
    spans = write_stage(t.spark, lines.withColumn("credited_at", credited_at).groupBy(
        *owner, month_start("returned_at").alias("start"), month_start("credited_at").alias("end")).agg(
        money_total("credit").alias("credit"), F.count(F.lit(1)).alias("n"), F.min("returned_at").alias("oldest")), "credit_spans")

    # A span gives the oldest open line from when older ones are credited until it is credited itself.
    older = Window.partitionBy(*owner).orderBy("oldest", F.desc("until")).rowsBetween(Window.unboundedPreceding, -1)
    waiting = (spans.withColumn("until", F.coalesce("end", F.lit("9999-12-31").cast("date"))).where("start < until")
               .withColumn("before", F.max("until").over(older)).where("before is null or before < until")
               .select(*owner, F.greatest("start", "before").alias("month"), F.struct("until", "oldest").alias("waiting")))
    received = spans.select(*owner, F.col("start").alias("month"), F.col("credit").alias("received"), "n")
    credited = spans.where("end is not null").select(
        *owner, F.col("end").alias("month"), F.col("credit").alias("credited"), F.negative("n").alias("n"))
    months = (received.unionByName(credited, allowMissingColumns=True).unionByName(waiting, allowMissingColumns=True)
              .groupBy(*owner, "month").agg(money_total("received").alias("received"), money_total("credited").alias("credited"),
                                            F.sum("n").alias("n"), F.max("waiting").alias("waiting")))
    so_far = Window.partitionBy(*owner).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.col("received") - F.col("credited")
    return (months.withColumns({"closing": F.sum(change).over(so_far).cast(TOTAL), "open_lines": F.sum("n").over(so_far),
                                "oldest": F.last("waiting", ignorenulls=True).over(so_far)})
            .select(*owner, "month", (F.col("closing") - change).cast(TOTAL).alias("opening"), "received", "credited", "closing",
                    "open_lines", F.when(F.col("month") < F.col("oldest.until"), F.col("oldest.oldest")).alias("oldest_open")))


# --- what returns cost ---------------------------------------------------------

def return_margin(t: Tables) -> DataFrame:
    """Credit and allowances granted against the stock value recovered, with subtotals.

    `level` counts the group columns that a row is broken down by: company,
    branch, product and month of return; 0 is the grand total.  Without return
    lines there are no rows.
    """
    used = dict.fromkeys([*(c for c in ALLOCATION_GROUP if c != "group_line"), "memo_line_no", "total_adjustment", "credit", *LOT_ORDER])
    # Allocation reads the detail three times.
    detail = write_stage(t.spark, return_detail(t, amount_lots(t)).select(*used), "return_detail")
    parts = [
        t["return_line"].select(*RETURN_LINE, "product_id", "credit", F.lit(1).alias("line")),
        allocated_detail(t, detail).where("return_id is not null").select(*RETURN_LINE, "settled"),
        stock_origins(t).select(*RETURN_LINE, "stock_amount"),
    ]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    lines = stacked.groupBy(*RETURN_LINE).agg(
        F.max("product_id").alias("product_id"), F.count("line").alias("lines"), money_total("credit").alias("credit"),
        money_total("settled").alias("settled"), money_total("stock_amount").alias("stock")).where("lines > 0")
    months = t.distinct("return_header", *RETURN_KEY, "returned_at").select(*RETURN_KEY, month_start("returned_at").alias("month"))
    group = ["company", "branch", "product_id", "month"]
    finest = lines.join(months, RETURN_KEY, "left").groupBy(*group).agg(*(F.sum(c).alias(c) for c in ("lines", "credit", "settled", "stock")))
    totals = finest.rollup(*group).agg(
        (F.lit(4) - F.bit_count(F.grouping_id())).cast("int").alias("level"), F.sum("lines").alias("line_count"),
        money_total("credit").alias("credit_total"), money_total("settled").alias("allowance_total"), money_total("stock").alias("stock_value"))
    lost = F.col("credit_total") + F.col("allowance_total") - F.col("stock_value")
    return totals.select("level", *group, "line_count", "credit_total", "allowance_total", "stock_value",
                         lost.cast("decimal(31,4)").alias("margin_lost"))


# --- why postings disagree -------------------------------------------------------

def _fits(x: str, y: str | Column) -> Column:
    """Whether y, in cents, is x or differs by less than the tolerance."""
    a, b = F.round(F.col(x), 2), F.round(F.col(y) if isinstance(y, str) else y, 2)
    return (a == b) | (F.abs(a - b) < F.lit(TOLERANCE) * F.abs(a))


def _lines_on_returns(t: Tables) -> DataFrame:
    """Per memo, the credit of all lines on its returns that name the memo or none."""
    named = t["return_line"].where(F.col("memo_id").isNotNull()).groupBy(*RETURN_KEY, "memo_id").agg(F.sum("credit").alias("own"))
    unnamed = t["return_line"].where(F.col("memo_id").isNull()).groupBy(*RETURN_KEY).agg(F.sum("credit").alias("open"))
    both = named.join(unnamed, RETURN_KEY, "left")
    return both.select(*MEMO, (F.coalesce("own", F.lit(0)) + F.coalesce("open", F.lit(0))).alias("on_returns"))


def out_of_tolerance_causes(t: Tables) -> DataFrame:
    """Each posting flagged by reconciliation with the likely cause: what would make it agree.

    In this order: its return lines were counted once per return; the detail is
    booked on other accounts too; allowances were posted in full; return lines
    that name no memo belong to it; otherwise the amount itself.
    """
    matches = staged_matches(t, last_lines=False, columns=RECONCILED_COLUMNS, only="flagged")
    flagged = matches.postings.where("flagged").select(
        "subpost", "sequence", *ACCOUNT, "amount", F.col("calculated_amount").cast("decimal(38,2)").alias("calc"))
    once = matches.detail.groupBy(*ACCOUNT).agg(F.sum("line_amount").cast("decimal(29,2)").alias("calc_once"))
    memo = [F.col(a).alias(b) for a, b in zip(POSTED_MEMO, MEMO)]
    parts = [
        matches.detail.select(*memo, "line_amount", "line_credit"),
        memo_postings(t).select(*MEMO, "debit"),
        adjustments_by_line(t).where(F.col("memo_type") == CREDIT_MEMO).select(*MEMO, "total_adjustment"),
        _lines_on_returns(t),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    sums = stacked.groupBy(*MEMO).agg(
        money_total("line_amount").cast("decimal(29,2)").alias("detail_total"), money_total("line_credit").alias("credits"),
        money_total("debit").alias("posted_debit"), money_total("total_adjustment").alias("adjustments"), money_total("on_returns").alias("on_returns"))
    rows = flagged.join(once, ACCOUNT).withColumnsRenamed(
        {"gl_company": "company", "gl_entity": "branch", "gl_document_id": "memo_id", "gl_account": "account"}).join(sums, MEMO)
    tests = [_fits("amount", "calc_once"), _fits("posted_debit", "detail_total"),
             _fits("posted_debit", F.col("credits") + F.col("adjustments")),
             _fits("posted_debit", F.col("adjustments") + F.col("on_returns"))]
    cause = F.coalesce(*(F.when(test, F.lit(name)) for test, name in zip(tests, CAUSES)), F.lit(CAUSES[-1]))
    return rows.select("subpost", "sequence", "company", "branch", "memo_id", "account", "amount", "calc", "calc_once",
                       "detail_total", "posted_debit", cause.alias("cause"))
