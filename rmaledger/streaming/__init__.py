"""Structured Streaming jobs over the GL interface.

Postings arrive as files in a landing folder.  Each job reads them with the
declared schema, keeps its progress in a checkpoint, and writes to a table
that readers query with plain `spark.read`; a job stopped at any point and
started again with the same checkpoint neither loses nor repeats rows.
"""

from .ledger_changes import run_ledger_changes
from .postings import (
    daily_posting_totals, inventory_link_rows, posting_stream, run_daily_posting_totals,
    run_inventory_links, run_posting_stage, staged_posting_rows,
)

__all__ = [
    "daily_posting_totals", "inventory_link_rows", "posting_stream", "run_daily_posting_totals",
    "run_inventory_links", "run_ledger_changes", "run_posting_stage",
    "staged_posting_rows",
]
