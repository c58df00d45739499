"""Returns-to-ledger reconciliation on Spark.

The package links credit memos to returned lots, derives each lot's revenue
account, spreads price allowances over lots exact to the cent, matches the
result to receivables postings, flags postings that disagree with their
detail, and emits one enriched fact table.  Everything is DataFrame work that
Catalyst plans; no rows pass through Python.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
