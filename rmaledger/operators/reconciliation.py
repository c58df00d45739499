"""Matching allocated detail to receivables postings and reconciling them.

A receivables posting of a credit memo that has detail is matched to the
detail lines of that memo booked on the posting's account.  Reconciliation
compares the rounded posting amount with the rounded detail sum and flags the
posting when they differ by 0.5% or more of a positive posting amount.

A memo's posting counts once per return that the memo spans.  These copies are
never made to be counted: the detail of a memo and account is summed up once,
and sums and row numbers follow from the number of copies.  Rows multiply only
where they are returned.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import CENTS, natural_id, round_cents, typed_null
from ..sources import Tables
from .allocation import allocate
from .detail import CREDIT_MEMO, return_detail
from .postings import RECEIVABLES, fact_postings
from .ranking import number_rows
from .relational import last_by

# Relative difference at or above which a posting is flagged.
TOLERANCE = Decimal("0.005")

ALLOCATION_GROUP = ["company", "branch", "memo_id", "row_type", "group_line", "product_id"]
LOT_ORDER = ["credit_raw", "return_id", "return_line_no"]
# All detail belongs to credit memos, so the document type is no part of the key.
MEMO = ["gl_company", "gl_entity", "gl_document_id"]
ACCOUNT = [*MEMO, "gl_account"]
# The order of a posting's rows; `line_amount` is credit plus settled allowance.
ROW_ORDER = ["line_amount", "return_id", "return_line_no", "row_type", "memo_line_no", "product_id"]
# What a posting's row tells about its detail line.
LINE_COLUMNS = ["row_type", "memo_line_no", "product_id", "return_id", "return_line_no", "line_credit", "settled",
                "memo_stock_qty", "memo_stock_uom", "memo_fill_qty", "memo_fill_uom"]
# An account with more detail lines than this is numbered in several tasks.
LARGE_ACCOUNT = 200_000


def allocated_detail(t: Tables, detail: DataFrame | None = None) -> DataFrame:
    """Return detail with pro-rata and settled allowance shares.

    The allocation group is the memo line for tied lots and the memo product
    for untied ones; `group_line` with the row type encodes the untied (NULL)
    memo line, so the group key has no NULL part and is a plain hash key.
    """
    d = return_detail(t) if detail is None else detail
    d = d.withColumn("group_line", F.coalesce(F.col("memo_line_no"), F.lit(0).cast("bigint")))
    out = allocate(d, ALLOCATION_GROUP, "total_adjustment", "credit", LOT_ORDER)
    return out.drop("group_line")


def bridge_fan_out(t: Tables) -> DataFrame:
    """Number of distinct returns on each memo's return lines."""
    rl = t["return_line"].where(F.col("memo_id").isNotNull())
    return (rl.select("company", "branch", "memo_id", "return_id").distinct()
            .groupBy("company", "branch", "memo_id").agg(F.count(F.lit(1)).alias("fan_out")))


@dataclass(frozen=True)
class Matches:
    """Receivables postings of memos with detail, one row each, and the detail by memo and account.

    A posting has `fan_out` (its number of copies), the reconciliation columns
    of `posting_matches`, and in `last_line`, where kept, the last detail line on its account.
    """

    postings: DataFrame
    detail: DataFrame


def account_detail(allocated: DataFrame) -> DataFrame:
    """Allocated detail under the names of the postings' match keys."""
    return allocated.withColumns({"line_credit": F.col("credit"), "line_amount": F.col("credit") + F.col("settled")}).select(
        F.col("company").alias("gl_company"), F.col("branch").alias("gl_entity"), F.col("memo_id").alias("gl_document_id"),
        "gl_account", "line_amount", *LINE_COLUMNS)


def posting_matches(t: Tables, allocated: DataFrame | None = None, fan_out_returns: bool = True,
                    tolerance: Decimal = TOLERANCE, last_lines: bool = True) -> Matches:
    """Match postings to their detail and reconcile them, without a row per pair.

    With `fan_out_returns`, a credit memo posting counts once per distinct return
    that names the memo, as the original statement does by joining a
    memo-to-return bridge that supplies no column.

    Where a posting's account has detail: `detail_rows` is the number of its
    lines, `calculated_amount` = round(copies x sum of credit + settled, 2),
    `gl_amount` = round(posting amount, 2), `difference` = gl - calculated,
    `last_row_number` the highest row number.  `flagged` is set when the amounts
    differ and |difference| >= tolerance x gl for gl > 0; postings rounding to
    zero or negative are never flagged.  Only rows of flagged postings need `last_line`;
    without `last_lines` it isn't carried along.
    """
    detail = account_detail(allocated_detail(t) if allocated is None else allocated)
    rest = [c for c in LINE_COLUMNS if c not in ROW_ORDER]
    sums = detail.groupBy(*ACCOUNT).agg(
        F.count(F.lit(1)).alias("detail_rows"), F.sum("line_amount").alias("sum"),
        *([last_by([*ROW_ORDER, *rest]).alias("last")] if last_lines else []))
    # A memo has few accounts; with all of them in one row, postings are shuffled once, by memo.
    account = F.when(F.col("gl_account").isNotNull(), F.struct("gl_account", F.struct(*sums.columns[len(ACCOUNT):])))
    memos = sums.groupBy(*MEMO).agg(F.map_from_entries(F.collect_list(account)).alias("_accounts"))
    one = F.lit(1).cast("bigint")
    if fan_out_returns:
        bridge = bridge_fan_out(t).toDF(*MEMO, "_returns")
        memos = memos.join(bridge, MEMO, "left").select(*MEMO, "_accounts", F.coalesce("_returns", one).alias("fan_out"))
    else:
        memos = memos.withColumn("fan_out", one)
    keys = ["company", "entity", "document_id"]
    ar = (t["gl_posting"].where((F.col("source") == RECEIVABLES) & (F.col("document_type") == CREDIT_MEMO))
          .join(memos.withColumnsRenamed(dict(zip(MEMO, keys))), keys))
    matched = fact_postings(t, ar.withColumn("_own", F.col("_accounts")[F.col("account")]), ["fan_out", "_own"])
    typed = F.col("_own").isNotNull()
    out = matched.withColumns({
        "detail_rows": F.col("_own.detail_rows"),
        "calculated_amount": round_cents(F.col("_own.sum") * F.col("fan_out")),
        "gl_amount": F.when(typed, round_cents("amount")),
        **({"last_line": F.when(typed, F.struct(*(F.col(f"_own.last.{c}") for c in LINE_COLUMNS)))} if last_lines else {}),
        "last_row_number": (F.col("_own.detail_rows") * F.col("fan_out")).cast("int")}).drop("_own")
    difference = F.col("gl_amount") - F.col("calculated_amount")
    flagged = ((F.col("gl_amount") != F.col("calculated_amount")) & (F.col("gl_amount") > F.lit(0))
               & (F.abs(difference) >= F.lit(tolerance) * F.col("gl_amount")))
    return Matches(out.withColumns({"difference": difference.cast(CENTS), "flagged": F.coalesce(flagged, F.lit(False))}), detail)


def _copies(postings: DataFrame) -> DataFrame:
    return postings.withColumn("fan_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("fan_out"))))


def _numbered_lines(postings: DataFrame, detail: DataFrame) -> DataFrame:
    """The detail lines with their number on their account, `_line`.

    Lines are shuffled by account, as the join with the postings needs them.  Only
    very large accounts, which one task would have to sort, are dealt by range."""
    place = F.row_number().over(Window.partitionBy(*ACCOUNT).orderBy(*(F.col(c).asc_nulls_first() for c in ROW_ORDER)))
    large = postings.where(F.col("detail_rows") > LARGE_ACCOUNT).select(*ACCOUNT).distinct()
    if large.isEmpty():
        return detail.withColumn("_line", place)
    usual = detail.join(F.broadcast(large), ACCOUNT, "left_anti").withColumn("_line", place)
    return usual.unionByName(number_rows(detail.join(F.broadcast(large), ACCOUNT, "left_semi"), ACCOUNT, ROW_ORDER, "_line"))


def _with_lines(postings: DataFrame, detail: DataFrame) -> DataFrame:
    """Every copy of the postings with every detail line on its account, numbered by `ROW_ORDER`, then copy."""
    lines = _numbered_lines(postings, detail).drop("line_amount")
    number = (F.col("_line") - 1) * F.col("fan_out") + F.col("fan_copy")
    return _copies(postings.drop("last_line").join(lines, ACCOUNT)).withColumn("gl_row_number", number.cast("int")).drop("_line")


def _without_lines(m: Matches) -> DataFrame:
    """Copies of the postings whose account has no detail; the line's columns are NULL."""
    rows = _copies(m.postings.where(F.col("detail_rows").isNull())).drop("last_line")
    none = (typed_null(m.detail.schema[c].dataType).alias(c) for c in LINE_COLUMNS)
    return rows.select("*", *none, F.col("fan_copy").cast("int").alias("gl_row_number"))


def match_postings(m: Matches) -> DataFrame:
    """All copies of the postings with their detail lines.

    Postings whose account matches no detail line have NULL detail.
    `gl_row_number` is the row's place within its posting by credit plus
    settled adjustment.
    """
    return _with_lines(m.postings, m.detail).unionByName(_without_lines(m))


def reconcile_postings(m: Matches) -> DataFrame:
    """One row per posting with detail: amounts, difference and flag."""
    return m.postings.where(F.col("detail_rows").isNotNull()).select(
        natural_id().alias("natural_id"), "subpost", "sequence", "gl_amount", "calculated_amount", "difference", "last_row_number", "flagged",
        (F.col("detail_rows") * F.col("fan_out")).alias("row_count"))


def non_revenue_rows(m: Matches) -> DataFrame:
    """Row type 4: matched postings whose account matched no detail line."""
    return _typed(_without_lines(m), F.lit(4), F.col("amount"))


def out_of_tolerance_rows(m: Matches) -> DataFrame:
    """Row type 5: one row per flagged posting, its last detail row.

    The row keeps that line's keys and quantities; credit and adjustment are
    cleared.
    """
    last = m.postings.where("flagged").withColumns({"gl_row_number": F.col("last_row_number"), "fan_copy": F.col("fan_out")})
    cleared = {"line_credit": F.lit(None).cast(CENTS), "settled": F.lit(None).cast(CENTS)}
    return _typed(last.select("*", "last_line.*").drop("last_line").withColumns(cleared), F.lit(5), F.col("amount"))


def unflagged_rows(m: Matches) -> DataFrame:
    """Matched rows with detail whose posting was not flagged."""
    return _with_lines(m.postings.where(F.col("detail_rows").isNotNull() & ~F.col("flagged")), m.detail)


def reconciled_rows(m: Matches) -> DataFrame:
    """Row types 1 and 2: unflagged postings split into their detail lines.

    Each line carries credit plus settled adjustment; the posting's last line
    also takes the rounded difference when the amounts differ; a line without
    credit (a placeholder) takes the whole posting amount.
    """
    base = F.col("line_credit") + F.col("settled")
    last = F.col("gl_row_number") == F.col("last_row_number")
    amount = (F.when(F.col("line_credit").isNull(), F.col("amount"))
              .when(last & (F.col("gl_amount") != F.col("calculated_amount")), base + F.col("difference")).otherwise(base))
    return _typed(unflagged_rows(m), F.col("row_type"), amount)


def _typed(rows: DataFrame, row_type: Column, amount: Column) -> DataFrame:
    return rows.withColumns({"row_type": row_type, "rounded_gl_amount": amount.cast("decimal(19,4)")})


def classify_postings(m: Matches, include_reconciled: bool = False) -> DataFrame:
    """Row types 4 and 5, and 1 and 2 with `include_reconciled`."""
    rows = non_revenue_rows(m).unionByName(out_of_tolerance_rows(m))
    return rows.unionByName(reconciled_rows(m)) if include_reconciled else rows
