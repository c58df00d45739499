"""Runnable jobs: each takes a session and the folder holding the source
tables (`<folder>/<table>.parquet`) and returns the result DataFrame.

These are the entry points a scheduler or notebook calls; the operators they
compose live in `operators/` and `plans/`.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from .functions import natural_id as _natural_id
from .operators import detail as _detail
from .operators import postings as _postings
from .operators import reconciliation as _recon
from .plans import followup as _followup
from .plans import ledger as _ledger
from .plans import reasons as _reasons
from .plans import reports as _reports
from .plans import runs as _runs
from .plans import tracing as _tracing
from .session import checkpoint_root, new_run_id, work_path
from .sources import load_tables, table_path
from .sources import staging as _staging
from .streaming.ledger_changes import FEEDS
from . import streaming as _streaming


def _t(spark: SparkSession, location: str):
    return load_tables(spark, location)


def _run_key(location: str, *options: object) -> str:
    """A key of the location, the same from any working directory, and the options."""
    where = location if "://" in location or location.startswith("file:") else os.path.abspath(location)
    text = "|".join([where, *map(str, options)])
    return hashlib.sha1(text.encode()).hexdigest()[:16]


# --- the fact table -----------------------------------------------------------

def return_ledger(spark: SparkSession, location: str) -> DataFrame:
    return _ledger.return_ledger(_t(spark, location))


def return_ledger_with_reconciled(spark: SparkSession, location: str) -> DataFrame:
    return _ledger.return_ledger(_t(spark, location), include_reconciled=True)


def return_ledger_without_fanout(spark: SparkSession, location: str) -> DataFrame:
    return _ledger.return_ledger(_t(spark, location), fan_out_returns=False)


def return_ledger_compact(spark: SparkSession, location: str) -> DataFrame:
    return _ledger.return_ledger_compact(_t(spark, location))


def return_ledger_resumable(spark: SparkSession, location: str, include_reconciled: bool = False,
                            fan_out_returns: bool = True) -> DataFrame:
    """Stored-stage run under the shared checkpoint folder.

    A run of the same unchanged files with the same options resumes."""
    tables = _t(spark, location)
    files = _runs.source_files(spark, [table_path(location, name) for name in tables])
    run_dir = work_path(spark, "ledger_runs", _run_key(location, files, include_reconciled, fan_out_returns))
    return _runs.return_ledger_resumable(spark, tables, run_dir, include_reconciled, fan_out_returns)


def compare_ledger_runs(spark: SparkSession, location: str) -> DataFrame:
    """Compare the default ledger with the ledger computed without return fan-out.

    Both have the same detail; each run is read once, so neither is stored."""
    t = _t(spark, location)
    detail = _ledger.staged_detail(t)
    return _runs.compare_ledger_runs(_ledger.return_ledger(t, allocated=detail),
                                     _ledger.return_ledger(t, fan_out_returns=False, allocated=detail))


def _amounts(spark: SparkSession, location: str) -> _recon.Matches:
    """Reconciled postings without what only describes them."""
    return _ledger.staged_matches(_t(spark, location), last_lines=False, columns=_ledger.RECONCILED_COLUMNS)


def match_postings(spark: SparkSession, location: str) -> DataFrame:
    m = _recon.match_postings(_amounts(spark, location))
    return m.select(_natural_id().alias("natural_id"), "subpost", "sequence", "gl_company", "gl_entity",
                    "document_type_code", "gl_document_id", "gl_account", "amount", "row_type",
                    "memo_line_no", "product_id", "return_id", "return_line_no", "line_credit",
                    "settled", "fan_copy", "gl_row_number")


def reconcile_postings(spark: SparkSession, location: str) -> DataFrame:
    return _recon.reconcile_postings(_amounts(spark, location))


def non_revenue_postings(spark: SparkSession, location: str) -> DataFrame:
    return _ledger.non_revenue_postings(_t(spark, location))


def out_of_tolerance_postings(spark: SparkSession, location: str) -> DataFrame:
    return _ledger.out_of_tolerance_postings(_t(spark, location))


def reconciled_postings(spark: SparkSession, location: str) -> DataFrame:
    return _ledger.reconciled_postings(_t(spark, location))


def unflagged_postings(spark: SparkSession, location: str) -> DataFrame:
    rows = _recon.unflagged_rows(_amounts(spark, location))
    return rows.select(_natural_id().alias("natural_id"), "subpost", "sequence", "gl_account", "amount", "row_type",
                       "return_id", "return_line_no", "line_credit", "settled", "gl_row_number",
                       "gl_amount", "calculated_amount", "difference")


# --- staging and checks -----------------------------------------------------------

def stage_sources(spark: SparkSession, location: str) -> DataFrame:
    target = work_path(spark, "staged", new_run_id())
    return _staging.stage_sources(spark, _t(spark, location), target)


def validate_source_keys(spark: SparkSession, location: str) -> DataFrame:
    return _staging.validate_source_keys(_t(spark, location))


# --- detail and allocation -------------------------------------------------------------

def derived_gl_account(spark: SparkSession, location: str) -> DataFrame:
    return _detail.derived_gl_account(_t(spark, location))


def adjustments_by_product(spark: SparkSession, location: str) -> DataFrame:
    return _detail.adjustments_by_product(_t(spark, location))


def adjustments_by_line(spark: SparkSession, location: str) -> DataFrame:
    return _detail.adjustments_by_line(_t(spark, location))


def untied_return_detail(spark: SparkSession, location: str) -> DataFrame:
    return _reports.untied_detail_report(_t(spark, location))


def tied_return_detail(spark: SparkSession, location: str) -> DataFrame:
    return _reports.tied_detail_report(_t(spark, location))


def pro_rata_shares(spark: SparkSession, location: str) -> DataFrame:
    return _reports.pro_rata_shares(_t(spark, location))


def settled_shares(spark: SparkSession, location: str) -> DataFrame:
    return _reports.settled_shares(_t(spark, location))


def allocation_balance_check(spark: SparkSession, location: str) -> DataFrame:
    return _reports.allocation_balance_check(_t(spark, location))


def memo_rollup(spark: SparkSession, location: str) -> DataFrame:
    return _reports.memo_rollup(_t(spark, location))


def material_id(spark: SparkSession, location: str) -> DataFrame:
    return _reports.material_ids(_t(spark, location))


def returns_after_cutoff(spark: SparkSession, location: str) -> DataFrame:
    return _reports.returns_after_cutoff(_t(spark, location))


def memo_lines_with_header(spark: SparkSession, location: str) -> DataFrame:
    return _reports.memo_lines_with_header(_t(spark, location))


def branch_products_on_memos(spark: SparkSession, location: str) -> DataFrame:
    return _reports.branch_products_on_memos(_t(spark, location))


def memo_return_bridge(spark: SparkSession, location: str) -> DataFrame:
    return _reports.memo_return_bridge(_t(spark, location))


def untied_return_lines(spark: SparkSession, location: str) -> DataFrame:
    return _reports.untied_return_line_list(_t(spark, location))


def lot_credit_rank(spark: SparkSession, location: str) -> DataFrame:
    return _reports.lot_credit_rank(_t(spark, location))


def largest_credit_lot(spark: SparkSession, location: str) -> DataFrame:
    return _reports.largest_credit_lot(_t(spark, location))


def memo_line_credit_totals(spark: SparkSession, location: str) -> DataFrame:
    return _reports.memo_line_credit_totals(_t(spark, location))


def stock_uom_fallback(spark: SparkSession, location: str) -> DataFrame:
    return _reports.stock_uom_fallback(_t(spark, location))


def return_lines_without_header(spark: SparkSession, location: str) -> DataFrame:
    return _reports.return_lines_without_header(_t(spark, location))


def returns_with_lines(spark: SparkSession, location: str) -> DataFrame:
    return _reports.returns_with_lines(_t(spark, location))


def return_line_order_context(spark: SparkSession, location: str) -> DataFrame:
    return _reports.return_line_order_context(_t(spark, location))


# --- postings -----------------------------------------------------------------------

def ar_memo_postings(spark: SparkSession, location: str) -> DataFrame:
    return _postings.ar_memo_postings(_t(spark, location))


def inventory_return_links(spark: SparkSession, location: str) -> DataFrame:
    return _reports.inventory_return_links(_t(spark, location))


def posting_code_names(spark: SparkSession, location: str) -> DataFrame:
    return _postings.posting_code_names(_t(spark, location))


def posting_amounts(spark: SparkSession, location: str) -> DataFrame:
    return _postings.posting_amounts(_t(spark, location))


def unposted_inventory_value(spark: SparkSession, location: str) -> DataFrame:
    return _reports.unposted_inventory_value(_t(spark, location))


def inventory_postings_without_return(spark: SparkSession, location: str) -> DataFrame:
    return _reports.inventory_postings_without_return(_t(spark, location))


def memos_without_ar_posting(spark: SparkSession, location: str) -> DataFrame:
    return _reports.memos_without_ar_posting(_t(spark, location))


def ar_postings_without_memo(spark: SparkSession, location: str) -> DataFrame:
    return _reports.ar_postings_without_memo(_t(spark, location))


def account_period_balances(spark: SparkSession, location: str) -> DataFrame:
    return _reports.account_period_balances(_t(spark, location))


def unbalanced_subposts(spark: SparkSession, location: str) -> DataFrame:
    return _reports.unbalanced_subposts(_t(spark, location))


def late_postings(spark: SparkSession, location: str) -> DataFrame:
    return _reports.late_postings(_t(spark, location))


def posting_lag_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return _reports.posting_lag_quantiles(_t(spark, location))


def memo_return_components(spark: SparkSession, location: str) -> DataFrame:
    return _reports.memo_return_components(_t(spark, location))


def credit_memo_match(spark: SparkSession, location: str) -> DataFrame:
    return _tracing.credit_memo_match(_t(spark, location))


def return_line_ledger_coverage(spark: SparkSession, location: str) -> DataFrame:
    return _tracing.return_line_ledger_coverage(_t(spark, location))


def ledger_by_period(spark: SparkSession, location: str) -> DataFrame:
    return _tracing.ledger_by_period(_t(spark, location))


def period_balance_history(spark: SparkSession, location: str) -> DataFrame:
    return _tracing.period_balance_history(_t(spark, location))


def propose_memo_links(spark: SparkSession, location: str) -> DataFrame:
    return _followup.propose_memo_links(_t(spark, location))


def returns_awaiting_credit(spark: SparkSession, location: str) -> DataFrame:
    return _followup.returns_awaiting_credit(_t(spark, location))


def return_margin(spark: SparkSession, location: str) -> DataFrame:
    return _followup.return_margin(_t(spark, location))


def out_of_tolerance_causes(spark: SparkSession, location: str) -> DataFrame:
    return _followup.out_of_tolerance_causes(_t(spark, location))


def return_reason_classifier(spark: SparkSession, location: str) -> DataFrame:
    return _reasons.return_reason_classifier(_t(spark, location))


# --- streaming ---------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str, location: str) -> tuple[str, str]:
    """Output table and checkpoint of a streaming job, stable per input folder,
    so running the job again resumes from its checkpoint."""
    root = work_path(spark, "streams", name, _run_key(location))
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def posting_stream_stage(spark: SparkSession, location: str) -> DataFrame:
    target, checkpoint = _stream_dirs(spark, "posting_stage", location)
    return _streaming.run_posting_stage(spark, table_path(location, "gl_posting"), target,
                                        checkpoint)


def streaming_daily_posting_totals(spark: SparkSession, location: str) -> DataFrame:
    target, checkpoint = _stream_dirs(spark, "daily_posting_totals", location)
    return _streaming.run_daily_posting_totals(spark, table_path(location, "gl_posting"), target,
                                               checkpoint)


def streaming_inventory_links(spark: SparkSession, location: str) -> DataFrame:
    target, checkpoint = _stream_dirs(spark, "inventory_links", location)
    return _streaming.run_inventory_links(spark, table_path(location, "gl_posting"),
                                          _t(spark, location)["return_line"], target, checkpoint)


def streaming_ledger_refresh(spark: SparkSession, location: str) -> DataFrame:
    root = work_path(spark, "streams", "ledger_refresh", _run_key(location))
    return _streaming.run_ledger_refresh(spark, _t(spark, location),
                                         table_path(location, "gl_posting"),
                                         table_path(location, "return_line"), root)


def ledger_refresh_changes(spark: SparkSession, location: str) -> DataFrame:
    """Per arriving batch, the postings whose ledger rows changed; running it again applies what is new."""
    root = work_path(spark, "streams", "ledger_changes", _run_key(location))
    return _streaming.run_ledger_changes(spark, _t(spark, location),
                                         {name: table_path(location, name) for name in FEEDS}, root)


# --- credit reports --------------------------------------------------------------------

def credit_by_reason_month(spark: SparkSession, location: str) -> DataFrame:
    return _reports.credit_by_reason_month(_t(spark, location))


def credit_by_billing_customer(spark: SparkSession, location: str) -> DataFrame:
    return _reports.credit_by_billing_customer(_t(spark, location))


def top_products_by_credit(spark: SparkSession, location: str) -> DataFrame:
    return _reports.top_products_by_credit(_t(spark, location))


def approx_customers_by_month(spark: SparkSession, location: str) -> DataFrame:
    return _reports.approx_customers_by_month(_t(spark, location))


__all__ = [n for n in dir() if not n.startswith("_") and n not in {
    "annotations", "hashlib", "os", "DataFrame", "SparkSession", "checkpoint_root",
    "new_run_id", "work_path", "load_tables", "table_path", "FEEDS"}]
