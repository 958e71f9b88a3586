"""Properties of the statement and checks of the physical plan."""

from datetime import date, datetime, timezone
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.operators.totals import class_totals_by_company
from ledgerlens.plans.report import financial_position
from ledgerlens.sources.schemas import DAILY_MOVEMENTS
from ledgerlens.sources.tables import Ledger, read_ledger
from mini_ledger import mini_ledger

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)
# Debit-side and credit-side accounts of the hand-sized ledger, company 1.
DEBITS = [2, 10, 3, 4, 9, 11]
CREDITS = [6, 7, 8]

postings = st.lists(
    st.tuples(
        st.sampled_from(DEBITS),
        st.sampled_from(CREDITS),
        st.integers(min_value=1, max_value=28),
        st.integers(min_value=-10**9, max_value=10**9),
    ),
    min_size=1,
    max_size=12,
)


def _ledger_with(spark, moves):
    base = mini_ledger(spark)
    rows = [(a, d, amt, T0) for a, d, amt in moves]
    return Ledger(spark.createDataFrame(rows, DAILY_MOVEMENTS), base.accounts, base.types, base.classes)


def _moves(ps):
    out = []
    for debit, credit, day, cents in ps:
        amt = Decimal(cents).scaleb(-2)
        out.append((debit, date(2024, 1, day), amt))
        out.append((credit, date(2024, 1, day), amt))
    return out


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ps=postings)
def test_balanced_postings_balance_the_statement(spark, ps):
    ledger = _ledger_with(spark, _moves(ps))
    rows = financial_position(ledger, "2024-01-31", 1).collect()
    t = class_totals_by_company(ledger, "2024-01-31").collect()
    if not t:
        assert rows == []
        return
    t = t[0]
    assert t.asset == t.liability + t.equity + t.income - t.cost - t.expense
    assert all(r.amount != 0 for r in rows)
    assert all(r.total_rows == len(rows) for r in rows)
    footer = [r for r in rows if r.id == 99999999]
    assert footer == [] or footer[0].amount == t.asset


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ps=postings)
def test_splitting_reordering_and_later_rows_change_nothing(spark, ps):
    moves = _moves(ps)
    base = sorted(map(tuple, financial_position(_ledger_with(spark, moves), "2024-01-31", 1).collect()))
    split = []
    for a, d, amt in reversed(moves):
        half = (amt / 2).quantize(Decimal("0.01"))
        split += [(a, d, half), (a, d, amt - half)]
    split.append((2, date(2024, 2, 1), Decimal("123.45")))
    again = sorted(map(tuple, financial_position(_ledger_with(spark, split), "2024-01-31", 1).collect()))
    assert again == base


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cutoff_is_pushed_and_columns_pruned(spark, sf_small):
    ledger = read_ledger(spark, sf_small)
    df = class_totals_by_company(ledger, "2023-12-31")
    df.collect()
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(entry_date), LessThanOrEqual(entry_date," in plan
    assert "ReadSchema: struct<account_id:bigint,entry_date:date,amount:decimal(22,2)>" in plan
    assert "loaded_at" not in plan


def test_statement_runs_without_python(spark, sf_small):
    df = financial_position(read_ledger(spark, sf_small), "2023-12-31", 1)
    df.collect()
    plan = _plan(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
