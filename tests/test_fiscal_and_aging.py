"""Fiscal-year reports and open balances against hand-worked figures."""

from datetime import date, datetime, timezone
from decimal import Decimal

from mini_ledger import mini_ledger

from ledgerlens.operators.aging import aged_open_balances
from ledgerlens.operators.fiscal import cash_flow_statement, close_fiscal_years
from ledgerlens.plans.fiscal_statements import statement_by_fiscal_year
from ledgerlens.sources.schemas import CASH_FLOW_TYPES, FISCAL_YEARS, STATEMENT_REQUESTS

JAN, FEB = date(2024, 1, 31), date(2024, 2, 29)
# Made-up years: company 1 closes in January and has a short year after it; company 3 has no accounts.
YEARS = [(11, 1, 2024, date(2023, 2, 1), JAN), (12, 1, 2025, date(2024, 2, 1), FEB), (21, 2, 2024, date(2024, 1, 1), FEB), (31, 3, 2024, date(2024, 1, 1), FEB)]


def test_closing_entries_empty_the_year(spark):
    years = spark.createDataFrame(YEARS, FISCAL_YEARS)
    got = {(r[0], r[1]): (r[2], float(r[3])) for r in close_fiscal_years(mini_ledger(spark), years).collect()}
    assert got == {
        (11, 8): (JAN, -500), (11, 9): (JAN, -200), (11, 11): (JAN, -100.25), (11, 7): (JAN, 199.75),
        (12, 11): (FEB, -300), (12, 7): (FEB, -300),
        (21, 23): (FEB, -80), (21, 22): (FEB, -80),
    }


def test_cash_flow_explains_the_change_in_cash(spark):
    # Types 10 and 11 hold assets; here the fixed assets count as the cash.
    activities = spark.createDataFrame([(11, "cash"), (20, "operating")], CASH_FLOW_TYPES)
    rows = cash_flow_statement(mini_ledger(spark), spark.createDataFrame(YEARS, FISCAL_YEARS), activities).collect()
    first = {(r.line, r.activity, r.type_id): float(r.amount) for r in rows if r.fiscal_year_id == 11}
    assert first == {
        ("opening cash", None, None): 0, ("closing cash", None, None): 400, ("net result", None, None): 199.75,
        ("unexplained", None, None): 0, ("change", "unclassified", 10): -999.75, ("change", "operating", 20): 200,
        ("change", "unclassified", 30): 1000,
    }
    assert {r.line: float(r.amount) for r in rows if r.fiscal_year_id == 31} == dict.fromkeys(
        ["opening cash", "closing cash", "net result", "unexplained"], 0
    )


def test_statement_of_a_requested_year_and_its_printed_form(spark, tmp_path):
    asked = [(1, "2025", 1), (2, " 2024", 0), (3, "2024", 2)]
    t = datetime(2024, 3, 1, tzinfo=timezone.utc)
    requests = spark.createDataFrame([(i, t, "u", c, None, None, y) for i, y, c in asked], STATEMENT_REQUESTS)
    path = str(tmp_path / "printed")
    rows = statement_by_fiscal_year(mini_ledger(spark), requests, spark.createDataFrame(YEARS, FISCAL_YEARS), path).collect()
    assert {r.fiscal_year_id for r in rows} == {12, 21}
    got = {r.id: (r.kind, float(r.amount), float(r.year_change)) for r in rows if r.fiscal_year_id == 12}
    assert got == {
        2: ("line", 199.75, -300), 10: ("line", 500, 0), 4: ("line", 400, 0), 6: ("line", 200, 0), 7: ("line", 1000, 0),
        -1: ("result", -100.25, -300), 99999999: ("closing", 1099.75, -300),
    }
    printed = spark.read.parquet(path).where("fiscal_year_id = 12").orderBy("line_no").collect()
    assert [r.line_no for r in printed] == list(range(1, len(printed) + 1))
    assert printed[-1].amount == Decimal("1099.75") and any(r.id is None for r in printed)


def test_payments_settle_the_oldest_amounts(spark):
    moves = [
        (10, "2024-01-01", "100"), (10, "2024-03-05", "50"), (10, "2024-03-31", "30"), (10, "2024-04-01", "-110"),
        (6, "2024-04-10", "-5"), (6, "2024-04-10", "5"),  # settled
        (4, "2024-01-11", "-20"), (4, "2024-01-10", "-7"),  # a negative balance, 90 and 91 days old
        (8, "2024-04-01", "9"),  # income has no open balance
        (2, "2024-04-11", "1"), (2, None, "1"), (2, "2024-04-10", None),  # too late, undated, no amount
    ]
    got = {r[0]: [float(v) for v in r[3:]] for r in aged_open_balances(mini_ledger(spark, moves=moves), "2024-04-10").collect()}
    assert got == {10: [70, 30, 40, 0, 0], 4: [-27, 0, 0, -20, -7]}
