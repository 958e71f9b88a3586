"""Ledger analytics on Spark: balances, class totals and statements of financial position.

The package turns a general ledger (daily account movements plus a three-level
chart of accounts) into account balances, class totals, net results and a full
statement of financial position, for one company or all of them, with exact
decimal arithmetic and built-in Spark expressions throughout.
"""

from ledgerlens.plans.report import financial_position
from ledgerlens.sources.tables import Ledger, read_ledger

__all__ = ["Ledger", "financial_position", "read_ledger"]
