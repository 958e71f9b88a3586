"""Statement pieces on empty input and NULL-heavy rows."""

from datetime import date, datetime, timezone
from decimal import Decimal

from ledgerlens.operators.balances import account_balances, dormant_accounts
from ledgerlens.operators.scope import company_accounts, movements_as_of
from ledgerlens.operators.totals import class_totals, equity_anchor_type, liabilities_and_equity_total, net_result
from ledgerlens.plans.report import StatementParts, financial_position
from ledgerlens.sources.schemas import DAILY_MOVEMENTS
from ledgerlens.sources.tables import Ledger
from mini_ledger import ACCOUNTS, TYPES, mini_ledger

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)


def _with_moves(spark, rows, **changes):
    base = mini_ledger(spark, **changes)
    return Ledger(spark.createDataFrame(rows, DAILY_MOVEMENTS), base.accounts, base.types, base.classes)


def test_empty_ledger_gives_empty_statement_and_null_totals(spark):
    ledger = _with_moves(spark, [])
    assert financial_position(ledger, "2024-01-31", 1).collect() == []
    totals = class_totals(account_balances(ledger, "2024-01-31", 1)).collect()
    assert len(totals) == 1 and all(v is None for v in totals[0])
    parts = StatementParts(ledger, "2024-01-31", 1)
    assert [tuple(r) for r in net_result(parts.totals).collect()] == [(Decimal("0.00"), "NET LOSS")]
    assert liabilities_and_equity_total(parts.totals).collect()[0].total == Decimal("0.00")
    line = parts.net_line.collect()
    assert len(line) == 1 and line[0].description == "NET LOSS" and line[0].amount == Decimal("0.00")


def test_no_equity_type_files_the_result_under_type_zero(spark):
    types = [(t, n, 5 if c == 6 else c) for t, n, c in TYPES]
    ledger = mini_ledger(spark, types=types)
    assert equity_anchor_type(ledger.accounts, ledger.types, 1).collect()[0].type_id == 0
    assert StatementParts(ledger, "2024-01-31", 1).net_line.collect()[0].type_id == 0


def test_undated_rows_count_only_without_cutoff(spark):
    rows = [(2, None, Decimal("7.00"), T0), (2, date(2024, 1, 1), Decimal("1.00"), T0)]
    ledger = _with_moves(spark, rows)
    assert movements_as_of(ledger.movements, "2024-12-31").count() == 1
    assert movements_as_of(ledger.movements, None).count() == 2
    with_cut = {r.account_id: r.balance for r in account_balances(ledger, "2024-12-31", 1).collect()}
    without = {r.account_id: r.balance for r in account_balances(ledger, None, 1).collect()}
    assert with_cut == {2: Decimal("1.00")} and without == {2: Decimal("8.00")}


def test_all_null_amounts_keep_the_account_but_print_nothing(spark):
    rows = [(2, date(2024, 1, 1), None, T0), (7, date(2024, 1, 1), None, T0)]
    ledger = _with_moves(spark, rows)
    balances = {r.account_id: r.balance for r in account_balances(ledger, "2024-01-31", 1).collect()}
    assert balances == {2: None, 7: None}
    totals = class_totals(account_balances(ledger, "2024-01-31", 1)).collect()[0]
    assert totals.asset == Decimal("0.00") and totals.income == Decimal("0.00")
    assert financial_position(ledger, "2024-01-31", 1).collect() == []


def test_scope_and_dormancy(spark):
    ledger = mini_ledger(spark)
    assert company_accounts(ledger.accounts, 2).count() == 3
    assert company_accounts(ledger.accounts, 0).count() == len(ACCOUNTS)
    assert company_accounts(ledger.accounts, 999).count() == 0
    dormant = {r.account_id for r in dormant_accounts(ledger.accounts, ledger.movements, "2024-01-31").collect()}
    later = {r.account_id for r in dormant_accounts(ledger.accounts, ledger.movements, "2024-12-31").collect()}
    assert 5 in dormant and later <= dormant
