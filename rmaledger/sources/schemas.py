"""Declared schemas of the twelve source tables.

Reading with a declared schema keeps types stable across files and lets the
Parquet reader prune columns and push filters without inferring anything.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
QTY = T.DecimalType(19, 4)
S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "memo_header": _schema(
        ("company", S), ("branch", S), ("memo_type", S), ("memo_id", L),
        ("memo_date", TS), ("complete_date", TS), ("bill_to_id", S),
        ("memo_amount", MONEY), ("ship_to_id", S),
    ),
    "memo_line": _schema(
        ("company", S), ("branch", S), ("memo_type", S), ("memo_id", L),
        ("memo_line_no", L), ("product_id", S), ("fill_qty", QTY), ("fill_uom", S),
        ("stock_qty", QTY), ("stock_uom", S), ("order_line_ref", L),
        ("ship_date", TS), ("ship_to_id", S),
    ),
    "memo_adjustment": _schema(
        ("company", S), ("branch", S), ("memo_type", S), ("memo_id", L),
        ("memo_line_no", L), ("adjustment_type", I), ("amount", MONEY),
    ),
    "return_header": _schema(
        ("company", S), ("branch", S), ("return_id", L), ("bill_to_id", S),
        ("returned_at", TS), ("customer_id", S), ("order_id", L),
        ("ship_to_id", S), ("currency", S),
    ),
    "return_line": _schema(
        ("company", S), ("branch", S), ("return_id", L), ("return_line_no", L),
        ("product_id", S), ("memo_type", S), ("memo_id", L), ("memo_line_no", L),
        ("order_id", L), ("order_line_no", L), ("credit", MONEY),
        ("return_qty", QTY), ("return_uom", S), ("stock_qty", QTY),
        ("stock_uom", S), ("fill_qty", QTY), ("fill_uom", S), ("reason", S),
        ("sales_type_id", S), ("return_warehouse", S), ("lot_id", S),
    ),
    "branch_product": _schema(
        ("company", S), ("branch", S), ("product_id", S),
        ("sales_template", S), ("service_template", S),
    ),
    "product": _schema(
        ("company", S), ("product_id", S), ("shippable", I), ("description", S),
        ("item_id", S), ("pack_id", S),
    ),
    "sales_type": _schema(("sales_type_id", S), ("segment", S), ("description", S)),
    "sales_order_line": _schema(
        ("company", S), ("branch", S), ("order_id", L), ("order_line_no", L),
        ("customer_id", S), ("product_uom", S), ("ship_warehouse", S),
        ("ship_to_id", S),
    ),
    "gl_posting": _schema(
        ("subpost", L), ("sequence", L), ("company", S), ("entity", S),
        ("source", S), ("document_type", S), ("document_id", L), ("account", S),
        ("debit", MONEY), ("credit", MONEY), ("posted_at", TS), ("created_at", TS),
        ("description", S), ("posted", I), ("user_id", S), ("group_id", L),
        ("origin_company", S), ("origin_entity", S), ("origin_document", L),
        ("origin_line", L), ("reference2", S), ("period_seq", I), ("product_id", S),
    ),
    "gl_document_type": _schema(
        ("source", S), ("document_type", S), ("source_name", S),
        ("document_type_name", S),
    ),
    "customer_site": _schema(
        ("site_id", S), ("site_role", S), ("customer_id", S), ("site_name", S),
    ),
}

# Code columns that compare upper-cased without trailing blanks.
CODE_COLUMNS: dict[str, tuple[str, ...]] = {
    "memo_header": ("memo_type",),
    "memo_line": ("memo_type",),
    "memo_adjustment": ("memo_type",),
    "return_line": ("memo_type",),
    "gl_posting": ("source", "document_type"),
    "gl_document_type": ("source", "document_type"),
}

# Tables whose staging keeps one copy of rows equal in all columns.
DEDUPLICATED = ("return_header", "branch_product", "product", "memo_adjustment")

# Natural keys of the keyed tables.
KEYS: dict[str, tuple[str, ...]] = {
    "memo_header": ("company", "branch", "memo_type", "memo_id"),
    "memo_line": ("company", "branch", "memo_type", "memo_id", "memo_line_no"),
    "return_header": ("company", "branch", "return_id"),
    "return_line": ("company", "branch", "return_id", "return_line_no"),
    "branch_product": ("company", "branch", "product_id"),
    "product": ("company", "product_id"),
    "sales_type": ("sales_type_id",),
    "sales_order_line": ("company", "branch", "order_id", "order_line_no"),
    "gl_posting": ("subpost", "sequence"),
    "gl_document_type": ("source", "document_type"),
    "customer_site": ("site_id",),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)
