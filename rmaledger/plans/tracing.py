"""Tying documents and the ledger together.

Reports that follow amounts from one document to the next: what a credit memo
promised against what came back and was posted, how far each return line got
on its way into the ledger, and how the ledger adds up by period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import derive_gl_account, side_amount
from ..operators.detail import (
    CREDIT_MEMO, RETURN_KEY, adjustments_by_line, branch_products, credit_memo_keys, products,
    sales_segment,
)
from ..operators.postings import RECEIVABLES, inventory_postings
from ..sources import Tables
from .ledger import return_ledger

MEMO = ["company", "branch", "memo_id"]
RETURN_LINE = [*RETURN_KEY, "return_line_no"]
TOTAL = "decimal(29,4)"

# How far a return line gets towards the ledger; each step needs the ones before it.
OUTCOMES = ("no memo", "no credit memo", "no memo line", "no return header", "no product setup",
            "no posting", "posted")


def month_start(c: str) -> Column:
    return F.trunc(F.to_date(F.col(c)), "month")


def money_total(c: str | Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def memo_postings(t: Tables) -> DataFrame:
    """Receivables postings of credit memos, with the memo's key."""
    gl = t["gl_posting"].where((F.col("source") == RECEIVABLES) & (F.col("document_type") == CREDIT_MEMO))
    return gl.select("company", F.col("entity").alias("branch"), F.col("document_id").alias("memo_id"),
                     "account", "debit", "credit")


def stock_origins(t: Tables) -> DataFrame:
    """Stock-return postings with the return line that they name."""
    return inventory_postings(t).select(
        F.col("origin_company").alias("company"), F.col("origin_entity").alias("branch"),
        F.col("origin_document").alias("return_id"), F.col("origin_line").alias("return_line_no"),
        side_amount().alias("stock_amount"))


def credit_memo_match(t: Tables) -> DataFrame:
    """Each credit memo's amount beside its returns, allowances and postings.

    The documents' amounts are stacked and summed in one grouping, so none is
    repeated by the number of the others, and a memo with very many lines is
    summed up before the shuffle.
    """
    lines = t["return_line"].where(F.col("memo_id").isNotNull())
    stock = lines.select(*RETURN_LINE, "memo_id").join(stock_origins(t), RETURN_LINE)
    parts = [
        t["memo_header"].where(F.col("memo_type") == CREDIT_MEMO).select(
            *MEMO, "memo_amount", F.lit(True).alias("is_memo")),
        lines.select(*MEMO, F.col("credit").alias("returned")),
        adjustments_by_line(t).where(F.col("memo_type") == CREDIT_MEMO).select(*MEMO, "total_adjustment"),
        memo_postings(t).select(*MEMO, "debit", "credit"),
        stock.select(*MEMO, "stock_amount"),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    sums = stacked.groupBy(*MEMO).agg(
        F.max("is_memo").alias("is_memo"), F.max("memo_amount").alias("memo_amount"),
        money_total("returned").alias("returned_credit"), money_total("total_adjustment").alias("adjustment_total"),
        money_total("debit").alias("posted_debit"), money_total("credit").alias("posted_credit"),
        money_total("stock_amount").alias("stock_amount"))
    return sums.where("is_memo").drop("is_memo").withColumn(
        "difference", F.col("posted_debit") - (F.col("returned_credit") + F.col("adjustment_total")))


def return_line_ledger_coverage(t: Tables) -> DataFrame:
    """Every return line with the first missing link that keeps it out of the ledger.

    A line tied to a memo line follows that line's product; an untied one needs
    a line of the memo with its own product.  Lines that name no memo take no
    part in the joins, where they would all share one key.
    """
    setups = branch_products(t).join(products(t), ["company", "product_id"]).withColumn("set_up", F.lit(True))
    memo_lines = (t["memo_line"].where(F.col("memo_type") == CREDIT_MEMO)
                  .select(*MEMO, "memo_line_no", "product_id")
                  .join(setups, ["company", "branch", "product_id"], "left")
                  .withColumn("line_found", F.lit(True)))
    lines = t["return_line"].select(*RETURN_LINE, "memo_id", "memo_line_no", "product_id", "credit", "sales_type_id")
    named = sales_segment(lines.where(F.col("memo_id").isNotNull()), t)
    tied = (named.where(F.col("memo_line_no").isNotNull()).drop("product_id")
            .join(memo_lines, [*MEMO, "memo_line_no"], "left"))
    untied = (named.where(F.col("memo_line_no").isNull())
              .join(memo_lines.drop("memo_line_no").distinct(), [*MEMO, "product_id"], "left"))
    memos = credit_memo_keys(t).distinct().withColumn("memo_found", F.lit(True))
    headers = t["return_header"].select(*RETURN_KEY).distinct().withColumn("header_found", F.lit(True))
    posted = (memo_postings(t).select(*MEMO, F.col("account").alias("gl_account")).distinct()
              .withColumn("posting_found", F.lit(True)))
    linked = (tied.unionByName(untied).join(memos, MEMO, "left").join(headers, RETURN_KEY, "left")
              .withColumn("gl_account", derive_gl_account("shippable", "sales_template", "service_template", "segment"))
              .join(posted, [*MEMO, "gl_account"], "left"))
    step = (F.when(F.col("memo_found").isNull(), 1).when(F.col("line_found").isNull(), 2)
            .when(F.col("memo_line_no").isNotNull() & F.col("header_found").isNull(), 3)
            .when(F.col("set_up").isNull(), 4).when(F.col("posting_found").isNull(), 5).otherwise(6))
    # Memo lines whose types differ only in case share a key; the one that gets furthest counts.
    reached = linked.groupBy(*RETURN_LINE).agg(F.max("credit").alias("credit"), F.max(step).alias("step"))
    reached = reached.unionByName(lines.where(F.col("memo_id").isNull()).select(
        *RETURN_LINE, "credit", F.lit(0).alias("step")))
    stocked = stock_origins(t).select(*RETURN_LINE).distinct().withColumn("stocked", F.lit(True))
    return reached.join(stocked, RETURN_LINE, "left").select(
        *RETURN_LINE, "credit",
        F.element_at(F.array(*map(F.lit, OUTCOMES)), F.col("step") + 1).alias("outcome"),
        F.coalesce("stocked", F.lit(False)).alias("stock_posted"))


def ledger_by_period(t: Tables) -> DataFrame:
    """The return ledger summed per company, account, month and row type.

    A posting can have several ledger rows; posting_count and posting_net take
    it once.
    """
    key = ["company", "account", "month", "type"]
    debit = F.col("amount_side") == "debit"
    rows = return_ledger(t).select(
        F.col("gl_company").alias("company"), F.col("gl_account").alias("account"),
        month_start("transaction_at").alias("month"), F.col("row_type").alias("type"), "subpost", "sequence",
        F.when(debit, F.col("amount")).alias("debit"), F.when(~debit, F.col("amount")).alias("credit"))
    postings = rows.groupBy(*key, "subpost", "sequence").agg(
        F.count(F.lit(1)).alias("n"), F.sum("debit").alias("debits"), F.sum("credit").alias("credits"),
        F.coalesce(F.max("debit"), F.negative(F.max("credit"))).alias("net"))
    return postings.groupBy(*key).agg(
        F.sum("n").alias("row_count"), money_total("debits").alias("debit_total"), money_total("credits").alias("credit_total"),
        F.count(F.lit(1)).alias("posting_count"), F.sum("net").cast("decimal(30,4)").alias("posting_net"))


def period_balance_history(t: Tables) -> DataFrame:
    """Each account's monthly balance as it stood after each month of entry.

    The running sum goes over months of entry, of which an account's month has
    few, not over postings.
    """
    gl = t["gl_posting"].where(F.col("posted_at").isNotNull() & F.col("created_at").isNotNull())
    entered = gl.groupBy("company", "account", month_start("posted_at").alias("month"),
                         month_start("created_at").alias("entry_month")).agg(
        F.count(F.lit(1)).alias("row_count"), (money_total("debit") - money_total("credit")).alias("change"))
    so_far = Window.partitionBy("company", "account", "month").orderBy("entry_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return entered.withColumn("balance", F.sum("change").over(so_far).cast("decimal(38,4)"))
