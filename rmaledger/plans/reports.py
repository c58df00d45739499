"""Checks and reports over the source tables and the allocation.

Each function takes staged tables and returns a DataFrame; they are the
smaller questions a returns-accounting team asks around the fact table:
which lots belong to which memo line, which postings lack a counterpart,
how credit spreads over customers, reasons and products, and so on.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (
    CENTS, UNSPECIFIED, amount_side, material_id as material_id_expr, natural_id, posted_flag,
    round_cents, side_amount,
)
from ..operators.allocation import allocate
from ..operators.detail import (
    CREDIT_MEMO, LINE_KEY, MEMO_KEY, RETURN_KEY, adjustments_by_line, billing_context,
    order_context, price_allowances, tied_return_detail, tied_return_lines,
    untied_return_detail, untied_return_lines,
)
from ..operators.postings import RECEIVABLES, inventory_postings
from ..operators.ranking import number_rows
from ..operators.relational import anti_join, last_by, referenced_dimension, semi_join
from ..sources import Tables
from .stages import write_stage

TIED_GROUP = ["company", "branch", "memo_id", "memo_line_no"]
LOT_ORDER = ["credit", "return_id", "return_line_no"]
DEFAULT_CUTOFF = datetime(2025, 1, 1)
LATE_AFTER_DAYS = 30
TOP_PRODUCTS = 20


def _month(c: str) -> F.Column:
    return F.trunc(F.to_date(F.col(c)), "month")


# --- memo and return links ---------------------------------------------------

def memo_lines_with_header(t: Tables) -> DataFrame:
    """Memo lines whose memo header exists."""
    lines = semi_join(t["memo_line"], t["memo_header"], MEMO_KEY)
    return lines.select(*LINE_KEY, "product_id")


def branch_products_on_memos(t: Tables) -> DataFrame:
    """Branch product setups used by at least one memo line."""
    return referenced_dimension(t["branch_product"], t.raw("memo_line"),
                                ["company", "branch", "product_id"])


def memo_return_bridge(t: Tables) -> DataFrame:
    """Distinct memo-to-return pairs on return lines, with their line count."""
    rl = t["return_line"].where(F.col("memo_id").isNotNull())
    return (rl.groupBy("company", "branch", "memo_id", "return_id")
            .agg(F.count(F.lit(1)).alias("line_count")))


def untied_return_line_list(t: Tables) -> DataFrame:
    """Return lines naming a memo but no memo line."""
    return untied_return_lines(t).select("company", "branch", "return_id", "return_line_no",
                                         "memo_id", "product_id", "credit")


def return_lines_without_header(t: Tables) -> DataFrame:
    """Return lines whose return has no header."""
    orphans = anti_join(t["return_line"], t["return_header"], RETURN_KEY)
    return orphans.select("company", "branch", "return_id", "return_line_no", "memo_id",
                          F.col("memo_line_no").isNotNull().alias("tied"), "credit")


def returns_with_lines(t: Tables) -> DataFrame:
    """Distinct return headers that some return line names."""
    return semi_join(t["return_header"], t.raw("return_line"), RETURN_KEY)


def returns_after_cutoff(t: Tables, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Distinct return headers dated strictly after `cutoff`."""
    rh = t["return_header"].where(F.col("returned_at") > F.lit(cutoff).cast("timestamp_ntz"))
    return rh.select("company", "branch", "return_id", "bill_to_id", "returned_at")


def stock_uom_fallback(t: Tables) -> DataFrame:
    """Effective stock unit per return line (blank takes the order line's unit)."""
    from ..functions import blank_fallback
    rl = t["return_line"].select("company", "branch", "return_id", "return_line_no",
                                 "order_id", "order_line_no", "stock_uom")
    ol = t["sales_order_line"].select("company", "branch", "order_id", "order_line_no",
                                      "product_uom")
    out = rl.join(ol, ["company", "branch", "order_id", "order_line_no"], "left")
    return out.select("company", "branch", "return_id", "return_line_no",
                      blank_fallback("stock_uom", "product_uom").alias("stock_uom"))


def return_line_order_context(t: Tables) -> DataFrame:
    """Each return line's sales order line, ordering and receiving customer."""
    rl = t["return_line"].select("company", "branch", "return_id", "return_line_no",
                                 "order_id", "order_line_no")
    out = order_context(rl, t)
    return out.select("company", "branch", "return_id", "return_line_no", "sales_order_id",
                      "ship_warehouse", "ordering_customer_id", "receiving_customer_id")


def material_ids(t: Tables) -> DataFrame:
    """Material identifier per product: item, then `-pack` when there is a pack."""
    return t["product"].select("company", "product_id",
                               material_id_expr("item_id", "pack_id").alias("material_id"))


# --- adjustments -------------------------------------------------------------

def memo_rollup(t: Tables) -> DataFrame:
    """Per memo with allowances: negated total, quantity sums per pair, greatest units."""
    lines = t["memo_line"].select(*LINE_KEY, "fill_qty", "stock_qty", "fill_uom", "stock_uom")
    pairs = price_allowances(t).select(*LINE_KEY, "amount").join(lines, LINE_KEY)
    return pairs.groupBy(*MEMO_KEY).agg(
        F.negative(F.sum("amount")).alias("total_adjustment"),
        F.sum("fill_qty").alias("fill_qty_sum"),
        F.sum("stock_qty").alias("stock_qty_sum"),
        F.max("fill_uom").alias("fill_uom_max"),
        F.max("stock_uom").alias("stock_uom_max"))


# --- lots of a memo line ------------------------------------------------------

def tied_lots(t: Tables) -> DataFrame:
    return tied_return_lines(t).select("company", "branch", "return_id", "return_line_no",
                                       "memo_id", "memo_line_no", "credit")


def lot_credit_rank(t: Tables) -> DataFrame:
    """Number each memo line's tied lots by credit (NULLs first), ties by return and line."""
    lots = tied_lots(t)
    counts = lots.groupBy(*TIED_GROUP).agg(F.count(F.lit(1)).alias("lot_count"))
    ranked = number_rows(lots, TIED_GROUP, LOT_ORDER, "rank").join(counts, TIED_GROUP)
    return ranked.select("company", "branch", "return_id", "return_line_no", "memo_id",
                         "memo_line_no", F.col("rank").cast("int").alias("rank"), "lot_count",
                         (F.col("rank") == F.col("lot_count")).alias("is_last"))


def largest_credit_lot(t: Tables) -> DataFrame:
    """Per memo line, the tied lot with the greatest credit (NULLs lowest)."""
    grouped = tied_lots(t).groupBy(*TIED_GROUP).agg(
        last_by(LOT_ORDER).alias("last"), F.sum("credit").alias("total_credit"))
    return grouped.select(*TIED_GROUP, F.col("last.return_id").alias("return_id"),
                          F.col("last.return_line_no").alias("return_line_no"),
                          F.col("last.credit").alias("credit"), "total_credit")


def memo_line_credit_totals(t: Tables) -> DataFrame:
    """Each tied lot with its memo line's total credit and lot count."""
    lots = tied_lots(t)
    totals = lots.groupBy(*TIED_GROUP).agg(F.sum("credit").alias("total_credit"),
                                           F.count(F.lit(1)).alias("lot_count"))
    return lots.join(totals, TIED_GROUP).select(
        "company", "branch", "return_id", "return_line_no", "memo_id", "memo_line_no", "credit",
        "total_credit", "lot_count")


def credit_memo_line_lots(t: Tables) -> DataFrame:
    """Tied lots of credit memo lines with the line's allowance total (0 if none)."""
    memo_lines = (t["memo_line"].where(F.col("memo_type") == CREDIT_MEMO)
                  .select(*TIED_GROUP))
    lots = semi_join(tied_lots(t), memo_lines, TIED_GROUP)
    totals = (adjustments_by_line(t).where(F.col("memo_type") == CREDIT_MEMO)
              .select(*TIED_GROUP, "total_adjustment"))
    return (lots.join(totals, TIED_GROUP, "left")
            .withColumn("total", F.coalesce(F.col("total_adjustment"),
                                            F.lit(0).cast("decimal(29,4)")).cast("decimal(29,4)"))
            .withColumn("credit_raw", F.col("credit"))
            .withColumn("credit", round_cents("credit_raw")))


def settled_lot_shares(t: Tables) -> DataFrame:
    """Pro-rata and settled allowance shares of each tied lot of a credit memo line.

    Allocation reads the lots three times, so they are stored once."""
    lots = write_stage(t.spark, credit_memo_line_lots(t), "memo_line_lots")
    return allocate(lots, TIED_GROUP, "total", "credit",
                    ["credit_raw", "return_id", "return_line_no"])


def pro_rata_shares(t: Tables) -> DataFrame:
    return settled_lot_shares(t).select(
        "company", "branch", "memo_id", "memo_line_no", "return_id", "return_line_no",
        "credit", "total", "share")


def settled_shares(t: Tables) -> DataFrame:
    return settled_lot_shares(t).select(
        "company", "branch", "memo_id", "memo_line_no", "return_id", "return_line_no",
        "share", "settled", "is_settling_lot")


def allocation_balance_check(t: Tables) -> DataFrame:
    """Memo lines whose settled shares do not add up to the rounded allowance total."""
    groups = settled_lot_shares(t).groupBy(*TIED_GROUP).agg(
        F.first(round_cents("total")).alias("rounded_total"),
        F.sum("settled").alias("settled_sum"),
        F.count(F.lit(1)).alias("lot_count"))
    bad = F.col("settled_sum").isNull() | (F.col("settled_sum") != F.col("rounded_total"))
    return groups.where(bad).select(*TIED_GROUP, F.col("rounded_total").cast(CENTS),
                                    F.col("settled_sum").cast("decimal(29,2)"), "lot_count")


def tied_detail_report(t: Tables) -> DataFrame:
    """Tied detail: memo line, lot, account, line allowance total, stock unit."""
    return tied_return_detail(t).select(
        "company", "branch", "memo_id", "memo_line_no", "return_id", "return_line_no",
        "product_id", "credit", "total_adjustment", "gl_account", "stock_uom", "memo_stock_qty")


def untied_detail_report(t: Tables) -> DataFrame:
    """Untied detail: memo product, lot or placeholder, account, billing customer."""
    return untied_return_detail(t).select(
        "company", "branch", "memo_id", "product_id", "return_id", "return_line_no", "credit",
        "total_adjustment", "gl_account", "billing_customer_id")


# --- postings ----------------------------------------------------------------

def ar_postings_without_memo(t: Tables) -> DataFrame:
    """Receivables memo postings that point at no memo header."""
    from ..operators.postings import ar_memo_postings
    posts = ar_memo_postings(t)
    headers = t["memo_header"].select(F.col("company"), F.col("branch").alias("entity"),
                                      F.col("memo_type").alias("document_type"),
                                      F.col("memo_id").alias("document_id"))
    return anti_join(posts, headers, ["company", "entity", "document_type", "document_id"]).select(
        "subpost", "sequence", "company", "entity", "document_type", "document_id")


def memos_without_ar_posting(t: Tables) -> DataFrame:
    """Credit memos with tied return lines but no receivables posting."""
    memos = t["memo_header"].where(F.col("memo_type") == CREDIT_MEMO).select(
        "company", "branch", "memo_type", "memo_id")
    memos = semi_join(memos, tied_return_lines(t).select("company", "branch", "memo_id"),
                      ["company", "branch", "memo_id"])
    ar = t["gl_posting"].where(F.col("source") == RECEIVABLES).select(
        "company", F.col("entity").alias("branch"), F.col("document_type").alias("memo_type"),
        F.col("document_id").alias("memo_id"))
    return anti_join(memos, ar, MEMO_KEY).select("company", "branch", "memo_id")


def inventory_return_links(t: Tables) -> DataFrame:
    """Stock-return postings tied to the return lines they record."""
    posts = inventory_postings(t).select(
        "subpost", "sequence", F.col("origin_company").alias("company"),
        F.col("origin_entity").alias("branch"), F.col("origin_document").alias("return_id"),
        F.col("origin_line").alias("return_line_no"),
        amount_side("debit").alias("amount_side"), side_amount().alias("amount"),
        posted_flag().alias("posted_flag"))
    lines = billing_context(
        t["return_line"].select("company", "branch", "return_id", "return_line_no", "product_id"), t)
    joined = posts.join(lines, ["company", "branch", "return_id", "return_line_no"])
    return joined.select(
        F.concat(natural_id(), F.lit("_"), F.col("return_line_no").cast("string")).alias("natural_id"),
        "subpost", "sequence", "company", "branch", "return_id", "return_line_no", "product_id",
        "amount_side", "amount", "posted_flag", "billing_customer_id")


def inventory_postings_without_return(t: Tables) -> DataFrame:
    """Stock-return postings whose origin names no return line."""
    posts = inventory_postings(t).select("subpost", "sequence", "origin_company", "origin_entity",
                                         "origin_document", "origin_line")
    lines = t["return_line"].select(
        F.col("company").alias("origin_company"), F.col("branch").alias("origin_entity"),
        F.col("return_id").alias("origin_document"), F.col("return_line_no").alias("origin_line"))
    return anti_join(posts, lines, ["origin_company", "origin_entity", "origin_document",
                                    "origin_line"]).select(
        "subpost", "sequence", "origin_company", "origin_entity", "origin_document", "origin_line")


def unposted_inventory_value(t: Tables) -> DataFrame:
    """Value of stock-return postings not yet posted, per company and entity."""
    posts = inventory_postings(t).where(F.coalesce(F.col("posted") != F.lit(1), F.lit(True)))
    return posts.groupBy("company", "entity").agg(
        F.count(F.lit(1)).alias("posting_count"), F.sum(side_amount()).alias("amount_total"))


def account_period_balances(t: Tables) -> DataFrame:
    """Debit and credit totals per company, account and posting month."""
    gl = t["gl_posting"]
    zero = F.lit(0).cast("decimal(19,4)")
    out = gl.groupBy("company", "account", _month("posted_at").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.coalesce("debit", zero)).alias("debit_total"),
        F.sum(F.coalesce("credit", zero)).alias("credit_total"))
    return out.withColumn("net", F.col("debit_total") - F.col("credit_total"))


def unbalanced_subposts(t: Tables) -> DataFrame:
    """Posting batches whose debits and credits differ."""
    zero = F.lit(0).cast("decimal(19,4)")
    out = t["gl_posting"].groupBy("subpost").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.coalesce("debit", zero)).alias("debit_total"),
        F.sum(F.coalesce("credit", zero)).alias("credit_total"))
    return (out.where(F.col("debit_total") != F.col("credit_total"))
            .withColumn("difference", F.col("debit_total") - F.col("credit_total")))


def late_postings(t: Tables, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Postings entered more than `days` days after their posting date."""
    gl = t.raw("gl_posting")
    late = F.col("created_at") > F.col("posted_at") + F.expr(f"INTERVAL {int(days)} DAYS")
    lag = F.expr("timestampdiff(MICROSECOND, posted_at, created_at)")
    return gl.where(late).select(
        "subpost", "sequence", "source", "posted_at", "created_at",
        F.floor(lag / F.lit(86_400_000_000)).cast("bigint").alias("lag_days"))


def posting_lag_quantiles(t: Tables, step: float = 0.01) -> DataFrame:
    """Median, 90th and 99th percentile of posting-to-entry delay per source, each within `step` of the exact value.

    Delays are counted in bins whose width is a share of the delay, so the
    running counts go over a few thousand bins however many postings there are.
    """
    gl = t["gl_posting"].where(F.col("posted_at").isNotNull() & F.col("created_at").isNotNull())
    hours = (F.expr("timestampdiff(MICROSECOND, posted_at, created_at)").cast("double")
             / F.lit(3_600_000_000.0))
    size = F.floor(F.log(F.abs("hours")) / F.log(F.lit(1 + step)))
    bins = (gl.select("source", hours.alias("hours"))
            .groupBy("source", F.signum("hours").alias("sign"), size.alias("size"))
            .agg(F.max("hours").alias("top"), F.count(F.lit(1)).alias("n")))
    whole = Window.partitionBy("source")
    bins = bins.select("source", "top", F.sum("n").over(whole).alias("row_count"),
                       F.sum("n").over(whole.orderBy("top")).alias("below"))
    return bins.groupBy("source", "row_count").agg(*(
        F.min(F.when(F.col("below") * 100 >= F.col("row_count") * q, F.col("top"))).alias(f"p{q}")
        for q in (50, 90, 99)))


# --- credit reports ------------------------------------------------------------

def _reason(c: str) -> F.Column:
    return F.coalesce(F.rtrim(F.upper(F.col(c))), F.lit(UNSPECIFIED))


def credit_by_reason_month(t: Tables) -> DataFrame:
    """Returned credit and line count per normalised reason and month of return."""
    rl = t["return_line"].select(*RETURN_KEY, "reason", "credit")
    rh = t["return_header"].select(*RETURN_KEY, "returned_at")
    out = rl.join(rh, RETURN_KEY)
    return out.groupBy(_reason("reason").alias("reason"), _month("returned_at").alias("month")).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("credit").alias("credit_total"))


def credit_by_billing_customer(t: Tables) -> DataFrame:
    """Returned credit, returns and lines per billing customer."""
    rl = billing_context(t["return_line"].select(*RETURN_KEY, "return_line_no", "credit"), t)
    return rl.groupBy("billing_customer_id").agg(
        F.count_distinct(*RETURN_KEY).alias("return_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("credit").alias("credit_total")).withColumnRenamed("billing_customer_id",
                                                                  "customer_id")


def top_products_by_credit(t: Tables, k: int = TOP_PRODUCTS) -> DataFrame:
    """The `k` products with the most returned credit, ranked."""
    totals = (t["return_line"].groupBy("product_id")
              .agg(F.sum("credit").alias("credit_total"), F.count(F.lit(1)).alias("line_count"))
              .where(F.col("credit_total").isNotNull()))
    top = totals.orderBy(F.col("credit_total").desc(), F.col("product_id").asc()).limit(k)
    # The window runs over the k rows left after the top-k, not over the table.
    rank = F.row_number().over(Window.orderBy(F.col("credit_total").desc(), F.col("product_id")))
    return top.select("product_id", "credit_total", "line_count", rank.cast("int").alias("rank"))


def approx_customers_by_month(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct billing customers with returns per month."""
    rh = t["return_header"].select(F.col("bill_to_id"), "returned_at")
    sites = t["customer_site"].select(F.col("site_id").alias("bill_to_id"), "customer_id")
    out = (rh.join(sites, "bill_to_id")
           .where(F.col("customer_id").isNotNull() & F.col("returned_at").isNotNull()))
    return out.groupBy(_month("returned_at").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))


# --- memo and return groups -------------------------------------------------------

def memo_return_components(t: Tables) -> DataFrame:
    """Memos and returns that share return lines, grouped into connected sets.

    One row per memo on some return line: the smallest memo id of its set and
    the set's number of memos and returns.
    """
    from ..operators.components import component_sizes, connected_components
    group = ["company", "branch"]
    edges = t["return_line"].where(F.col("memo_id").isNotNull()).select(
        *group, "memo_id", "return_id")
    labels = connected_components(edges, group, "memo_id", "return_id", "component_memo_id")
    sizes = component_sizes(edges, labels, group, "memo_id", "return_id", "component_memo_id")
    return (labels.join(sizes, group + ["component_memo_id"])
            .select(*group, "memo_id", "component_memo_id", "memo_id_count", "return_id_count")
            .withColumnRenamed("memo_id_count", "memo_count")
            .withColumnRenamed("return_id_count", "return_count"))
