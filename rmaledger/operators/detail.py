"""Linking credit memos to returned lots (the allocation detail).

Two kinds of detail feed the ledger:

* tied detail (row type 2): a memo line and the lots whose return line names
  that memo line;
* untied detail (row type 1): a memo product and the lots of that memo that
  name no memo line but carry the product, or one placeholder row when the
  product has no such lot.

Both carry the lot's context (order line, customers, stock unit) so that the
later posting match needs no further lookups on the order tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (
    CENTS, blank_fallback, derive_gl_account, round_cents, typed_null,
)
from ..sources import Tables
from .relational import code_lookup, semi_join

CREDIT_MEMO = "C"
PRICE_ALLOWANCE = 1

MEMO_KEY = ["company", "branch", "memo_type", "memo_id"]
LINE_KEY = MEMO_KEY + ["memo_line_no"]
RETURN_KEY = ["company", "branch", "return_id"]
ORDER_LINE_KEY = ["company", "branch", "order_id", "order_line_no"]


# --- adjustments -----------------------------------------------------------

def price_allowances(t: Tables) -> DataFrame:
    """Distinct price-allowance rows (staging already removed repeated rows)."""
    return t["memo_adjustment"].where(F.col("adjustment_type") == PRICE_ALLOWANCE)


def adjustments_by_line(t: Tables) -> DataFrame:
    """Per memo line, minus the sum of its distinct price allowances.

    NULL amounts are skipped; a line whose allowances are all NULL gets NULL.
    """
    return (price_allowances(t)
            .groupBy(*LINE_KEY)
            .agg(F.negative(F.sum("amount")).alias("total_adjustment")))


def credit_memo_keys(t: Tables) -> DataFrame:
    """(company, branch, memo_id) of credit memo headers."""
    return (t["memo_header"].where(F.col("memo_type") == CREDIT_MEMO)
            .select("company", "branch", "memo_id"))


def credit_memo_lines(t: Tables) -> DataFrame:
    """Memo lines of credit memos that have a header."""
    lines = t["memo_line"].where(F.col("memo_type") == CREDIT_MEMO)
    return semi_join(lines, credit_memo_keys(t), ["company", "branch", "memo_id"])


def products(t: Tables) -> DataFrame:
    return t.distinct("product", "company", "product_id", "shippable")


def branch_products(t: Tables) -> DataFrame:
    return t.distinct("branch_product", "company", "branch", "product_id", "sales_template", "service_template")


def adjustments_by_product(t: Tables) -> DataFrame:
    """Per credit memo and product, minus the sum of its lines' distinct allowances.

    Lines count when their product exists in the catalog; a NULL amount counts
    0 and a product without allowances gets 0.
    """
    lines = semi_join(credit_memo_lines(t), products(t), ["company", "product_id"])
    allowances = price_allowances(t).select(*LINE_KEY, "amount")
    return (lines.select(*LINE_KEY, "product_id")
            .join(allowances, LINE_KEY, "left")
            .groupBy("company", "branch", "memo_id", "product_id")
            .agg(F.negative(F.sum(F.coalesce(F.col("amount"), F.lit(0)))).alias("total_adjustment")))


# --- lot context -------------------------------------------------------------

def order_context(df: DataFrame, t: Tables) -> DataFrame:
    """Follow return lines to their sales order line and receiving customer.

    Adds product_uom, ship_warehouse, ordering_customer_id, sales_order_id,
    sales_order_line_no and receiving_customer_id.  A missing order line nulls
    all of them; a missing ship-to site nulls the receiving customer.  Customers
    are looked up for the order lines, so return lines aren't shuffled by site.
    """
    order_lines = t["sales_order_line"].select(
        *ORDER_LINE_KEY,
        F.col("order_id").alias("sales_order_id"),
        F.col("order_line_no").alias("sales_order_line_no"),
        "product_uom", "ship_warehouse",
        F.col("customer_id").alias("ordering_customer_id"),
        F.col("ship_to_id").alias("_ship_to_id"),
    )
    ship_sites = t["customer_site"].select(
        F.col("site_id").alias("_ship_to_id"),
        F.col("customer_id").alias("receiving_customer_id"))
    orders = order_lines.join(ship_sites, "_ship_to_id", "left").drop("_ship_to_id")
    return df.join(orders, ORDER_LINE_KEY, "left")


def billing_context(df: DataFrame, t: Tables) -> DataFrame:
    """Add the return header's presence and its bill-to site's customer.

    `header_found` is true when the return has a header; billing_customer_id
    is NULL when the header, its bill-to or the site is missing.
    """
    headers = t.distinct("return_header", *RETURN_KEY, "bill_to_id").select(
        *RETURN_KEY, F.col("bill_to_id").alias("_bill_to_id"), F.lit(True).alias("header_found"))
    bill_sites = t["customer_site"].select(
        F.col("site_id").alias("_bill_to_id"),
        F.col("customer_id").alias("billing_customer_id"))
    return (df.join(headers.join(bill_sites, "_bill_to_id", "left").drop("_bill_to_id"), RETURN_KEY, "left")
            .withColumn("header_found", F.coalesce(F.col("header_found"), F.lit(False))))


def sales_segment(df: DataFrame, t: Tables) -> DataFrame:
    """Add the segment of the line's sales type (NULL when unknown)."""
    types = code_lookup(t["sales_type"].select("sales_type_id", "segment"))
    return df.join(types, "sales_type_id", "left")


def lot_context(t: Tables, lines: DataFrame | None = None) -> DataFrame:
    """Return lines with everything the fact table reports about a lot.

    The effective stock unit falls back to the order line's unit when the
    line's unit is blank; NULL stays NULL.
    """
    rl = t["return_line"] if lines is None else lines
    rl = rl.select(
        "company", "branch", "return_id", "return_line_no", "product_id",
        "memo_id", "memo_line_no", "order_id", "order_line_no",
        F.col("credit").alias("credit_raw"), "return_qty", "return_uom",
        F.col("stock_qty").alias("return_stock_qty"),
        F.col("stock_uom").alias("_stock_uom"),
        F.col("fill_qty").alias("return_fill_qty"), "fill_uom", "reason",
        "sales_type_id", "return_warehouse", "lot_id",
    )
    out = billing_context(order_context(sales_segment(rl, t), t), t)
    return (out.withColumn("stock_uom", blank_fallback("_stock_uom", "product_uom"))
            .drop("_stock_uom", "product_uom"))


def amount_lots(t: Tables) -> DataFrame:
    """Return lines as the detail needs them for accounts and amounts; what only describes a lot stays NULL."""
    headers = t.distinct("return_header", *RETURN_KEY).withColumn("header_found", F.lit(True))
    lines = t["return_line"].select(*RETURN_KEY, "return_line_no", "product_id", "memo_id", "memo_line_no", "sales_type_id",
                                    F.col("credit").alias("credit_raw"))
    lots = (sales_segment(lines, t).join(headers, RETURN_KEY, "left")
            .withColumn("header_found", F.coalesce("header_found", F.lit(False))))
    return lots.select("*", *(typed_null(f.dataType).alias(f.name) for f in lot_context(t).schema if f.name not in lots.columns))


# --- detail ------------------------------------------------------------------

# Columns of the allocation detail, in order.
DETAIL_COLUMNS = [
    "row_type", "company", "branch", "memo_type", "memo_id", "memo_line_no", "product_id",
    "gl_account", "return_id", "return_line_no", "order_id", "order_line_no", "lot_id",
    "sales_type_id", "reason", "credit_raw", "credit", "total_adjustment",
    "return_qty", "return_uom", "return_stock_qty", "stock_uom", "return_fill_qty",
    "fill_uom", "memo_stock_qty", "memo_stock_uom", "memo_fill_qty", "memo_fill_uom",
    "billing_customer_id", "return_warehouse", "ship_warehouse", "ordering_customer_id",
    "receiving_customer_id", "sales_order_id", "sales_order_line_no",
]


# Those that tell amounts, accounts and the lot's key; the lot's other columns follow from its return line.
AMOUNT_COLUMNS = [
    "row_type", "company", "branch", "memo_type", "memo_id", "memo_line_no", "product_id", "gl_account", "return_id",
    "return_line_no", "credit_raw", "credit", "total_adjustment", "memo_stock_qty", "memo_stock_uom", "memo_fill_qty", "memo_fill_uom",
]


def untied_return_lines(t: Tables) -> DataFrame:
    """Return lines that name a memo but no memo line."""
    return t["return_line"].where(F.col("memo_id").isNotNull() & F.col("memo_line_no").isNull())


def tied_return_lines(t: Tables) -> DataFrame:
    """Return lines that name a memo line."""
    return t["return_line"].where(F.col("memo_id").isNotNull() & F.col("memo_line_no").isNotNull())


def untied_return_detail(t: Tables, context: DataFrame | None = None) -> DataFrame:
    """Row type 1: memo products matched to the memo's untied lots.

    Memos qualify when they have any untied lot, whatever its product; each of
    their catalogued products then gets one row per untied lot of that
    product, or one placeholder when it has none.
    """
    untied = untied_return_lines(t)
    memos = untied.select("company", "branch", "memo_id").distinct()
    memo_products = (semi_join(adjustments_by_product(t), memos, ["company", "branch", "memo_id"])
                     .join(branch_products(t), ["company", "branch", "product_id"])
                     .join(products(t), ["company", "product_id"]))
    lots = lot_context(t, untied) if context is None else context.where(
        F.col("memo_id").isNotNull() & F.col("memo_line_no").isNull())
    lots = lots.drop("memo_line_no")
    joined = memo_products.join(lots, ["company", "branch", "memo_id", "product_id"], "left")
    return joined.select(
        F.lit(1).alias("row_type"), "company", "branch", F.lit(CREDIT_MEMO).alias("memo_type"),
        "memo_id", F.lit(None).cast("bigint").alias("memo_line_no"), "product_id",
        derive_gl_account("shippable", "sales_template", "service_template", "segment")
        .alias("gl_account"),
        "return_id", "return_line_no", "order_id", "order_line_no", "lot_id",
        "sales_type_id", "reason", "credit_raw", round_cents("credit_raw").alias("credit"),
        F.col("total_adjustment").cast("decimal(29,4)").alias("total_adjustment"),
        "return_qty", "return_uom", "return_stock_qty", "stock_uom", "return_fill_qty",
        "fill_uom",
        typed_null("decimal(19,4)").alias("memo_stock_qty"), typed_null("string").alias("memo_stock_uom"),
        typed_null("decimal(19,4)").alias("memo_fill_qty"), typed_null("string").alias("memo_fill_uom"),
        "billing_customer_id", "return_warehouse", "ship_warehouse", "ordering_customer_id",
        "receiving_customer_id", "sales_order_id", "sales_order_line_no",
    )


def tied_return_detail(t: Tables, context: DataFrame | None = None) -> DataFrame:
    """Row type 2: credit memo lines matched to the lots tied to them.

    The lot's return must have a header, and the memo line's product must have
    branch-product and catalog rows; other pairs drop out.
    """
    lines = (credit_memo_lines(t)
             .select("company", "branch", "memo_type", "memo_id", "memo_line_no", "product_id",
                     F.col("stock_qty").alias("memo_stock_qty"),
                     F.col("stock_uom").alias("memo_stock_uom"),
                     F.col("fill_qty").alias("memo_fill_qty"),
                     F.col("fill_uom").alias("memo_fill_uom"))
             .join(branch_products(t), ["company", "branch", "product_id"])
             .join(products(t), ["company", "product_id"]))
    line_adj = (adjustments_by_line(t).where(F.col("memo_type") == CREDIT_MEMO)
                .drop("memo_type"))
    lots = lot_context(t, tied_return_lines(t)) if context is None else context.where(
        F.col("memo_id").isNotNull() & F.col("memo_line_no").isNotNull())
    lots = lots.where(F.col("header_found")).drop("product_id")
    joined = (lines.join(lots, ["company", "branch", "memo_id", "memo_line_no"])
              .join(line_adj, ["company", "branch", "memo_id", "memo_line_no"], "left"))
    return joined.select(
        F.lit(2).alias("row_type"), "company", "branch", "memo_type", "memo_id", "memo_line_no",
        "product_id",
        derive_gl_account("shippable", "sales_template", "service_template", "segment")
        .alias("gl_account"),
        "return_id", "return_line_no", "order_id", "order_line_no", "lot_id",
        "sales_type_id", "reason", "credit_raw", round_cents("credit_raw").alias("credit"),
        F.coalesce(F.col("total_adjustment"), F.lit(0).cast("decimal(29,4)"))
        .cast("decimal(29,4)").alias("total_adjustment"),
        "return_qty", "return_uom", "return_stock_qty", "stock_uom", "return_fill_qty",
        "fill_uom", "memo_stock_qty", "memo_stock_uom", "memo_fill_qty", "memo_fill_uom",
        "billing_customer_id", "return_warehouse", "ship_warehouse", "ordering_customer_id",
        "receiving_customer_id", "sales_order_id", "sales_order_line_no",
    )


def return_detail(t: Tables, context: DataFrame | None = None) -> DataFrame:
    """Untied and tied detail together (row types 1 and 2).

    `context`, when given, is `lot_context` over all return lines, computed
    once and shared with the inventory rows.
    """
    return untied_return_detail(t, context).unionByName(tied_return_detail(t, context))


def derived_gl_account(t: Tables) -> DataFrame:
    """Each return line's revenue account from its own product's setup.

    Lines whose product lacks a branch-product or catalog row are left out.
    """
    rl = t["return_line"].select("company", "branch", "return_id", "return_line_no",
                                 "product_id", "sales_type_id")
    out = (sales_segment(rl, t)
           .join(branch_products(t), ["company", "branch", "product_id"])
           .join(products(t), ["company", "product_id"]))
    return out.select(
        "company", "branch", "return_id", "return_line_no", "product_id", "sales_type_id",
        derive_gl_account("shippable", "sales_template", "service_template", "segment")
        .alias("gl_account"))


__all__ = [
    "CENTS", "DETAIL_COLUMNS", "adjustments_by_line", "adjustments_by_product",
    "billing_context", "credit_memo_lines", "derived_gl_account", "lot_context",
    "order_context", "price_allowances", "return_detail", "tied_return_detail",
    "tied_return_lines", "untied_return_detail", "untied_return_lines",
]
