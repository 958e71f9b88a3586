"""A hand-sized ledger of two companies, both in balance.

Account 3 nets to zero, account 5 never moves, ids 10 and 2 expose text
ordering of ids, and one posting falls exactly on the usual cutoff.
"""

from datetime import date
from decimal import Decimal

from ledgerlens.sources.schemas import ACCOUNT_CLASSES, ACCOUNT_TYPES, DAILY_MOVEMENTS, LEDGER_ACCOUNTS
from ledgerlens.sources.tables import Ledger

CLASSES = [(1, "Income"), (2, "Cost"), (3, "Assets"), (4, "Liabilities"), (5, "Expense"), (6, "Equity")]
TYPES = [
    (10, "Current Assets", 3),
    (11, "Fixed Assets", 3),
    (20, "Payables", 4),
    (30, "Equity", 6),
    (40, "Sales", 1),
    (50, "Cost of Sales", 2),
    (60, "Overheads", 5),
]
ACCOUNTS = [
    (2, "1000", "Cash", 10, 1),
    (10, "1100", "Receivables", 10, 1),
    (3, "1200", "Clearing", 10, 1),
    (4, "1500", "Equipment", 11, 1),
    (5, "1600", "Vehicles", 11, 1),
    (6, "2000", "Trade Payables", 20, 1),
    (7, "3000", "Capital", 30, 1),
    (8, "4000", "Revenue", 40, 1),
    (9, "5000", "Materials", 50, 1),
    (11, "6000", "Rent", 60, 1),
    (21, "1000", "Cash", 10, 2),
    (22, "3000", "Capital", 30, 2),
    (23, "6000", "Rent", 60, 2),
]
MOVES = [
    (2, "2024-01-01", "1000.00"), (7, "2024-01-01", "1000.00"),
    (4, "2024-01-10", "400.00"), (2, "2024-01-10", "-400.00"),
    (10, "2024-01-15", "500.00"), (8, "2024-01-15", "500.00"),
    (9, "2024-01-15", "200.00"), (6, "2024-01-15", "200.00"),
    (3, "2024-01-20", "50.00"), (2, "2024-01-20", "-50.00"),
    (3, "2024-01-21", "-50.00"), (2, "2024-01-21", "50.00"),
    (11, "2024-01-31", "100.25"), (2, "2024-01-31", "-100.25"),
    (11, "2024-02-05", "300.00"), (2, "2024-02-05", "-300.00"),
    (21, "2024-01-01", "300.00"), (22, "2024-01-01", "300.00"),
    (23, "2024-01-31", "80.00"), (21, "2024-01-31", "-80.00"),
]


def movement_rows(moves=MOVES):
    from datetime import datetime, timezone

    out = []
    for i, (acc, d, v) in enumerate(moves):
        entry = None if d is None else date.fromisoformat(d)
        amount = None if v is None else Decimal(v)
        loaded = datetime(2024, 3, 1, tzinfo=timezone.utc).replace(microsecond=i)
        out.append((acc, entry, amount, loaded))
    return out


def mini_ledger(spark, classes=CLASSES, types=TYPES, accounts=ACCOUNTS, moves=MOVES) -> Ledger:
    return Ledger(
        movements=spark.createDataFrame(movement_rows(moves), DAILY_MOVEMENTS),
        accounts=spark.createDataFrame(accounts, LEDGER_ACCOUNTS),
        types=spark.createDataFrame(types, ACCOUNT_TYPES),
        classes=spark.createDataFrame(classes, ACCOUNT_CLASSES),
    )
