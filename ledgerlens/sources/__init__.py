"""Table sources and durable sinks."""

from ledgerlens.sources.schemas import TABLE_SCHEMAS
from ledgerlens.sources.storage import new_run_dir, shared_root
from ledgerlens.sources.tables import Ledger, read_ledger, read_requests, read_table

__all__ = [
    "TABLE_SCHEMAS",
    "Ledger",
    "new_run_dir",
    "read_ledger",
    "read_requests",
    "read_table",
    "shared_root",
]
