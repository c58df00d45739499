"""The returns accounting fact table.

`return_ledger` unions three kinds of rows and gives them one 46-column
layout:

* row type 3: inventory stock-return postings, one per return line they record;
* row type 4: receivables postings of memos with detail whose account matches
  none of the memo's detail lines;
* row type 5: receivables postings whose detail is off by 0.5% or more, one
  row each, carrying the last detail line's keys.

With `include_reconciled` the postings that do reconcile come back as row
types 1 and 2, one row per detail line.  Rows with a zero or missing amount
are dropped at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import UNSPECIFIED, natural_id, null_default
from ..operators.detail import AMOUNT_COLUMNS, amount_lots, lot_context, return_detail
from ..operators.postings import code_names, fact_postings, inventory_postings
from ..operators.reconciliation import (
    ACCOUNT, Matches, allocated_detail, classify_postings, non_revenue_rows, out_of_tolerance_rows,
    posting_matches, reconciled_rows,
)
from ..sources import Tables
from .stages import write_stage

Q = T.DecimalType(19, 4)

# The fact table: column name, type, default for NULL (None keeps NULL).
FACT_COLUMNS: list[tuple[str, str, object]] = [
    ("natural_id", "string", None),
    ("company", "string", None),
    ("transaction_at", "timestamp_ntz", None),
    ("reason_code", "string", UNSPECIFIED),
    ("source_code", "string", None),
    ("document_type_name", "string", None),
    ("branch", "string", None),
    ("sequence", "bigint", None),
    ("return_line_no", "bigint", 0),
    ("return_id", "bigint", 0),
    ("return_qty", "decimal(19,4)", 0),
    ("return_uom", "string", "0"),
    ("return_stock_qty", "decimal(19,4)", 0),
    ("return_stock_uom", "string", "0"),
    ("return_fill_qty", "decimal(19,4)", 0),
    ("return_fill_uom", "string", "0"),
    ("memo_stock_qty", "decimal(19,4)", 0),
    ("memo_stock_uom", "string", "0"),
    ("memo_fill_qty", "decimal(19,4)", 0),
    ("memo_fill_uom", "string", "0"),
    ("sales_type_code", "string", UNSPECIFIED),
    ("billing_customer_id", "string", "0"),
    ("product_id", "string", "0"),
    ("ship_warehouse", "string", "0"),
    ("return_warehouse", "string", "0"),
    ("sales_order_id", "bigint", 0),
    ("sales_order_line_no", "bigint", 0),
    ("row_type", "int", None),
    ("gl_company", "string", None),
    ("gl_account", "string", None),
    ("amount_side", "string", None),
    ("description", "string", None),
    ("entered_at", "timestamp_ntz", None),
    ("amount", "decimal(19,4)", None),
    ("posted_flag", "string", None),
    ("user_id", "string", None),
    ("group_id", "bigint", None),
    ("subpost", "bigint", None),
    ("line_credit", "decimal(19,4)", None),
    ("allocated_adjustment", "decimal(19,2)", None),
    ("document_type_code", "string", None),
    ("source_name", "string", None),
    ("gl_row_number", "int", None),
    ("rounded_gl_amount", "decimal(19,4)", None),
    ("ordering_customer_id", "string", None),
    ("receiving_customer_id", "string", None),
]

# Where each fact column comes from in the matched or inventory rows.
_SOURCE = {
    "company": "gl_company",
    "reason_code": "reason",
    "branch": "fact_branch",
    "return_stock_uom": "stock_uom",
    "return_fill_uom": "fill_uom",
    "sales_type_code": "sales_type_id",
    "allocated_adjustment": "settled",
}

# The earlier 40-column layout: no line credit, allocation, row number, ledger
# amount or customers; document type code and source name follow the source.
COMPACT_COLUMNS = (
    ["natural_id", "company", "transaction_at", "reason_code", "source_code",
     "document_type_code", "source_name", "document_type_name"]
    + [c for c, _, _ in FACT_COLUMNS[6:38]]
)


def fact_schema() -> str:
    """The fact table's schema as a DDL string."""
    return ", ".join(f"{n} {d}" for n, d, _ in FACT_COLUMNS)


def to_fact(rows: DataFrame) -> DataFrame:
    """Project rows into the fact layout with typed defaults.

    The natural id gains `_` and the return line number (0 when none).
    """
    cols = []
    for name, dtype, default in FACT_COLUMNS:
        if name == "natural_id":
            c = F.concat(natural_id(), F.lit("_"),
                         F.coalesce(F.col("return_line_no"), F.lit(0).cast("bigint")).cast("string"))
        else:
            src = _SOURCE.get(name, name)
            c = F.col(src).cast(dtype)
            if default is not None:
                c = null_default(c, default, dtype)
        cols.append(c.alias(name))
    return rows.select(*cols)


# What the fact table reports about a lot; the rest of a row comes from its posting and detail line.
LOT_COLUMNS = [
    "lot_id", "sales_type_id", "reason", "return_qty", "return_uom", "return_stock_qty", "stock_uom", "return_fill_qty",
    "fill_uom", "billing_customer_id", "return_warehouse", "ship_warehouse", "ordering_customer_id", "receiving_customer_id",
    "sales_order_id", "sales_order_line_no",
]
# The return line that a row reports on.
LOT_KEY = ["lot_company", "lot_branch", "return_id", "return_line_no"]


def inventory_rows(t: Tables) -> DataFrame:
    """Row type 3 before its lot is looked up: stock-return postings with the return line they name."""
    return fact_postings(t, inventory_postings(t)).withColumns({
        "row_type": F.lit(3), "lot_company": F.col("gl_origin_company"), "lot_branch": F.col("gl_origin_entity"),
        "return_id": F.col("gl_origin_document"), "return_line_no": F.col("gl_origin_line")})


def detail_rows(rows: DataFrame) -> DataFrame:
    """Rows of receivables postings before their lot is looked up."""
    return rows.drop("last_line", "fan_copy", "flagged", "difference", "gl_amount", "calculated_amount").withColumns(
        {"lot_company": F.col("gl_company"), "lot_branch": F.col("gl_entity")})


def with_lots(t: Tables, rows: DataFrame, context: DataFrame | None = None) -> DataFrame:
    """Rows in fact layout, with their lots' columns; a row whose return line doesn't exist drops out.

    All rows are joined to the return lines at once, so these wide rows are
    shuffled once.  Rows without a return line take no part in that join.
    """
    lots = lot_context(t) if context is None else context
    lots = lots.select(F.col("company").alias("lot_company"), F.col("branch").alias("lot_branch"), "return_id", "return_line_no",
                       F.col("product_id").alias("_product"), F.col("credit_raw").alias("_credit"), *LOT_COLUMNS)
    stock = F.col("row_type") == 3
    found = rows.where(F.col("return_id").isNotNull()).join(lots, LOT_KEY).withColumns({
        "product_id": F.when(stock, F.col("_product")).otherwise(F.col("product_id")),
        "line_credit": F.when(stock, F.col("_credit")).otherwise(F.col("line_credit")),
        "reason": F.when(F.col("row_type") != 5, F.col("reason"))})
    none = rows.where(F.col("return_id").isNull() & ~stock).withColumns(
        {c: F.lit(None).cast(lots.schema[c].dataType) for c in LOT_COLUMNS})
    sources, documents = code_names(t)
    named = (found.unionByName(none, allowMissingColumns=True)
             .join(sources.withColumnRenamed("source", "source_code"), "source_code", "left")
             .join(documents.toDF("source_code", "document_type_code", "document_type_name"), ["source_code", "document_type_code"], "left"))
    return to_fact(named)


def staged_detail(t: Tables, stage: bool = True) -> DataFrame:
    """The allocated detail, stored once when `stage`."""
    detail = return_detail(t, amount_lots(t)).select(*AMOUNT_COLUMNS)
    if stage:
        # Allocation reads the detail three times.
        detail = write_stage(t.spark, detail, "return_detail")
    alloc = allocated_detail(t, detail).select(*AMOUNT_COLUMNS, "settled")
    return write_stage(t.spark, alloc, "allocated_detail") if stage else alloc


# What tells a posting from others, and how it was reconciled.
RECONCILED_COLUMNS = [
    "subpost", "sequence", *ACCOUNT, "document_type_code", "amount", "fan_out", "detail_rows", "calculated_amount", "gl_amount",
    "difference", "last_row_number", "flagged",
]


def staged_matches(t: Tables, fan_out_returns: bool = True, stage: bool = True, allocated: DataFrame | None = None,
                   last_lines: bool = True, columns: Sequence[str] = ("*",), only: str = "true") -> Matches:
    """Postings reconciled with the allocated detail, by default that of `staged_detail`.

    `last_lines`, `columns` and the condition `only` limit what is shuffled and stored of the postings to what is used later."""
    matched = posting_matches(t, staged_detail(t, stage) if allocated is None else allocated, fan_out_returns, last_lines=last_lines)
    postings = matched.postings.where(only).select(*columns)
    return Matches(write_stage(t.spark, postings, "matched_postings") if stage else postings, matched.detail)


def non_revenue_postings(t: Tables, fan_out_returns: bool = True) -> DataFrame:
    """Row type 4 in fact layout."""
    return with_lots(t, detail_rows(non_revenue_rows(staged_matches(t, fan_out_returns, last_lines=False, only="detail_rows is null"))))


def out_of_tolerance_postings(t: Tables, fan_out_returns: bool = True) -> DataFrame:
    """Row type 5 in fact layout."""
    return with_lots(t, detail_rows(out_of_tolerance_rows(staged_matches(t, fan_out_returns, only="flagged"))))


def reconciled_postings(t: Tables, fan_out_returns: bool = True) -> DataFrame:
    """Row types 1 and 2 in fact layout."""
    return with_lots(t, detail_rows(reconciled_rows(staged_matches(t, fan_out_returns, last_lines=False, only="detail_rows is not null and not flagged"))))


def nonzero(df: DataFrame) -> DataFrame:
    """Drop rows whose amount is zero or NULL; negative amounts stay."""
    return df.where(F.col("amount") != F.lit(0))


def ledger_from(t: Tables, matched: Matches, include_reconciled: bool = False,
                inventory: DataFrame | None = None, context: DataFrame | None = None) -> DataFrame:
    """The fact table from reconciled matched postings and inventory rows."""
    receivables = nonzero(detail_rows(classify_postings(matched, include_reconciled)))
    stock = nonzero(inventory_rows(t) if inventory is None else inventory)
    return with_lots(t, receivables.unionByName(stock, allowMissingColumns=True), context)


def return_ledger(t: Tables, include_reconciled: bool = False,
                  fan_out_returns: bool = True, stage: bool = True, allocated: DataFrame | None = None) -> DataFrame:
    """The fact table; see the module docstring.  Runs over the same tables can share their `allocated` detail.

    With `stage`, the allocated detail and the matched postings are written
    once to the shared checkpoint folder and read back: several consumers
    read each of them, and a lost executor then recomputes from the stored
    stage rather than from the sources.
    """
    only = "true" if include_reconciled else "detail_rows is null or flagged"
    return ledger_from(t, staged_matches(t, fan_out_returns, stage, allocated, only=only), include_reconciled)


def return_ledger_compact(t: Tables) -> DataFrame:
    """The fact table in the earlier 40-column layout."""
    return return_ledger(t).select(*COMPACT_COLUMNS)
