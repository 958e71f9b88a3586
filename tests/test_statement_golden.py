"""Golden statements on the hand-sized ledger, row by row in printed order."""

from decimal import Decimal

import pytest

from ledgerlens.plans.report import financial_position
from mini_ledger import ACCOUNTS, CLASSES, MOVES, TYPES, mini_ledger

N = None
FOOT = ("99999999", "Total Liability and Equity", 99999999, N, "Total Liability and Equity")

G1 = [
    ("Assets", "Current Assets", 10, "1100", "Receivables", "500.00"),
    ("Assets", "Current Assets", 2, "1000", "Cash", "499.75"),
    ("Assets", "Current Assets", N, N, N, "999.75"),
    ("Assets", "Fixed Assets", 4, "1500", "Equipment", "400.00"),
    ("Assets", "Fixed Assets", N, N, N, "400.00"),
    (N, N, N, N, N, "1399.75"),
    ("Liabilities", "Payables", 6, "2000", "Trade Payables", "200.00"),
    ("Liabilities", "Payables", N, N, N, "200.00"),
    ("Equity", "Equity", -1, "-1", "NET PROFIT", "199.75"),
    ("Equity", "Equity", 7, "3000", "Capital", "1000.00"),
    ("Equity", "Equity", N, N, N, "1199.75"),
    FOOT + ("1399.75",),
]
G2 = [
    ("Assets", "Current Assets", 21, "1000", "Cash", "220.00"),
    ("Assets", "Current Assets", N, N, N, "220.00"),
    ("Equity", "Equity", -1, "-1", "NET LOSS", "-80.00"),
    ("Equity", "Equity", 22, "3000", "Capital", "300.00"),
    ("Equity", "Equity", N, N, N, "220.00"),
    FOOT + ("220.00",),
]
G3 = [
    ("Assets", "Current Assets", 2, "1000", "Cash", "600.00"),
    ("Assets", "Current Assets", N, N, N, "600.00"),
    ("Assets", "Fixed Assets", 4, "1500", "Equipment", "400.00"),
    ("Assets", "Fixed Assets", N, N, N, "400.00"),
    (N, N, N, N, N, "1000.00"),
    ("Equity", "Equity", 7, "3000", "Capital", "1000.00"),
    FOOT + ("1000.00",),
]
G4 = [
    ("Assets", "Current Assets", 10, "1100", "Receivables", "500.00"),
    ("Assets", "Current Assets", 2, "1000", "Cash", "199.75"),
    ("Assets", "Current Assets", 21, "1000", "Cash", "220.00"),
    ("Assets", "Current Assets", N, N, N, "919.75"),
    ("Assets", "Fixed Assets", 4, "1500", "Equipment", "400.00"),
    ("Assets", "Fixed Assets", N, N, N, "400.00"),
    (N, N, N, N, N, "1319.75"),
    ("Liabilities", "Payables", 6, "2000", "Trade Payables", "200.00"),
    ("Liabilities", "Payables", N, N, N, "200.00"),
    ("Equity", "Equity", -1, "-1", "NET LOSS", "-180.25"),
    ("Equity", "Equity", 22, "3000", "Capital", "300.00"),
    ("Equity", "Equity", 7, "3000", "Capital", "1000.00"),
    ("Equity", "Equity", N, N, N, "1119.75"),
    FOOT + ("1319.75",),
]


def report(spark, as_of, company_id, **changes):
    ledger = mini_ledger(spark, **changes)
    rows = financial_position(ledger, as_of, company_id).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.total_rows == len(rows) for r in rows)
    return [(r.account, r.account_type, r.id, r.acc_id, r.description, str(r.amount)) for r in rows]


@pytest.mark.parametrize(
    "as_of,company,expected",
    [("2024-01-31", 1, G1), ("2024-01-31", 2, G2), ("2024-01-10", 1, G3), (None, None, G4), ("2023-12-31", 1, [])],
)
def test_golden(spark, as_of, company, expected):
    assert report(spark, as_of, company) == expected


@pytest.mark.parametrize("company", [0, None])
@pytest.mark.parametrize("as_of", ["", None])
def test_all_companies_spellings(spark, company, as_of):
    assert report(spark, as_of, company) == G4


def test_null_description_hides_line_not_totals(spark):
    accounts = [(a, c, None if a == 10 else d, t, co) for a, c, d, t, co in ACCOUNTS]
    got = report(spark, "2024-01-31", 1, accounts=accounts)
    assert got == [r for r in G1 if r[2] != 10]


def test_renamed_equity_type_splits_net_line(spark):
    types = [(t, "Owner Funds" if t == 30 else n, c) for t, n, c in TYPES]
    got = report(spark, "2024-01-31", 1, types=types)
    assert len(got) == 12
    assert ("Equity", "Owner Funds", N, N, N, "1000.00") not in got
    assert ("Equity", "Equity", N, N, N, "199.75") not in got
    assert (N, N, N, N, N, "1199.75") in got


def test_class_named_liability_joins_first_section(spark):
    classes = [(c, "Liability" if c == 4 else n) for c, n in CLASSES]
    got = report(spark, "2024-01-31", 1, classes=classes)
    assert len(got) == 12
    assert (N, N, N, N, N, "1599.75") in got
    assert got[-1] == FOOT + ("1399.75",)


def test_null_type_name_gives_unlabelled_total_first(spark):
    types = [(t, None if t == 11 else n, c) for t, n, c in TYPES]
    got = report(spark, "2024-01-31", 1, types=types)
    assert len(got) == 11
    assert got[0] == (N, N, N, N, N, "400.00")
    assert not any(r[4] == "Equipment" for r in got)


def test_unknown_account_and_undated_rows_change_nothing(spark):
    moves = MOVES + [(999, "2024-01-05", "77.00"), (2, None, "5.00")]
    assert report(spark, "2024-01-31", 1, moves=moves) == G1


def test_cutoff_with_time_of_day(spark):
    assert report(spark, "2024-01-31 18:00:00", 1) == G1


def test_amounts_are_exact_decimals(spark):
    ledger = mini_ledger(spark)
    row = financial_position(ledger, "2024-01-31", 1).where("id = -1").collect()[0]
    assert row.amount == Decimal("199.75")
